"""Hard negatives for contrastive training, read from blocks in Hilbert order.

Vectors are stored in blocks: sorted by label, then along a Hilbert curve
through their most varied dimensions, so that a block's vectors lie close
together. Each block has a zone map with the least and greatest value of every
dimension. Interval arithmetic on it bounds an anchor's scores with all vectors
of the block, and an anchor reads only the blocks that may hold one of its
positives or a negative within the score window that a positive sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.products import NO_SCORE, best, matrices, products, search_blocks, whole_vectors
from sparkwright.llm.storage import stored
from sparkwright.sources import read_table

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of its positive's.
WINDOW = (30, 90)
BLOCK_VECTORS = 4096
#: Zone maps, which every task gets, at most.
MOST_ZONES = 4096
CURVE_DIMENSIONS = 8
CURVE_BITS = 7
ANCHORS_AT_ONCE = 256


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Each row's place on the Hilbert curve through a grid with ``2**bits`` cells a side."""
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in reversed(range(1, bits)):  # turn and mirror the parts of the grid, largest first
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            mirrored = (axis >> bit) & 1 == 1
            swap = np.where(mirrored, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(mirrored, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    for bit in range(1, bits):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            place = (place << 1) | (((axis ^ turn) >> bit) & 1)
    return place


def _spread(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The dimensions that vary most, with their means and deviations."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrices(batch["vector"])[0].astype(float)
            yield pa.RecordBatch.from_arrays([np.arange(x.shape[1]), x.sum(axis=0), (x * x).sum(axis=0)], ["dimension", "total", "squares"])

    size = max(1, rows.count())
    of = (rows.mapInArrow(sums, "dimension long, total double, squares double").groupBy("dimension")
          .agg((F.sum("total") / size).alias("mean"), (F.sum("squares") / size).alias("square"))
          .select("dimension", "mean", F.sqrt(F.greatest(F.col("square") - F.col("mean") ** 2, F.lit(1.0))).alias("deviation"))
          .orderBy(F.desc("deviation"), "dimension").limit(CURVE_DIMENSIONS).toArrow())
    return tuple(of[c].to_numpy() for c in ("dimension", "mean", "deviation"))


def _blocks(rows: DataFrame) -> DataFrame:
    """``rows`` stored in the order of labels and the curve, with a zone for each part of that order and a block number."""
    dimension, mean, deviation = _spread(rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side = 1 << CURVE_BITS
        for batch in batches:
            x = matrices(batch["vector"], pa.array([[0] * (int(dimension.max(initial=0)) + 1)]))[0][:, dimension]
            cells = np.clip((x - mean) / deviation * side / 6 + side / 2, 0, side - 1).astype(np.int64)
            yield batch.append_column("curve", pa.array(hilbert_index(cells, CURVE_BITS)))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zone, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            block = (seen + np.arange(len(batch))) // BLOCK_VECTORS
            seen += len(batch)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("vec_id", "label", "vector")), pa.array(np.full(len(batch), zone)),
                                              pa.array(block + (zone << 32))], ["vec_id", "label", "vector", "zone", "block"])

    zones = min(MOST_ZONES, rows.count() // BLOCK_VECTORS + 1)
    columns = "vec_id long, label string, vector array<long>"
    placed = stored(rows.mapInArrow(place, columns + ", curve long"), "vectors-on-curve")
    order = ["label", "curve", "vec_id"]
    return stored(placed.repartitionByRange(zones, *order).sortWithinPartitions(*order).mapInArrow(number, columns + ", zone long, block long"), "vector-blocks")


class ZoneMaps:
    """The least and greatest values of each zone, and what they say about scores with its vectors."""

    def __init__(self, blocks: DataFrame):
        def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, zone = matrices(batch["vector"])[0], batch["zone"].to_numpy()
                for z in np.unique(zone):
                    some = x[zone == z]
                    yield pa.RecordBatch.from_arrays([np.full(x.shape[1], z), np.arange(x.shape[1]), some.min(axis=0), some.max(axis=0)],
                                                     ["zone", "dimension", "low", "high"])

        ranges = (blocks.select("zone", "vector").mapInArrow(extremes, "zone long, dimension long, low long, high long")
                  .groupBy("zone", "dimension").agg(F.min("low").alias("low"), F.max("high").alias("high")).toArrow())
        about = blocks.groupBy("zone").agg(F.min("label").alias("first"), F.max("label").alias("last"), F.count("*").alias("n")).orderBy("zone").toArrow()
        self.zone, self.size = about["zone"].to_numpy(), about["n"].to_numpy()
        self.first, self.last = (np.array(about[c].to_pylist(), str) for c in ("first", "last"))
        self.low, self.high = np.zeros((2, len(self.zone), int(ranges["dimension"].to_numpy().max(initial=-1)) + 1), np.int64)
        at = np.searchsorted(self.zone, ranges["zone"].to_numpy()), ranges["dimension"].to_numpy()
        self.low[at], self.high[at] = ranges["low"].to_numpy(), ranges["high"].to_numpy()

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each anchor may have in each zone."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return products(up, self.low) + products(down, self.high), products(up, self.high) + products(down, self.low)

    def for_positives(self, anchors: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
        """Which zones may hold one of each anchor's ``k`` best of the same label."""
        least, greatest = self.bounds(anchors)
        same = (self.first <= labels[:, None]) & (labels[:, None] <= self.last)
        # Enough vectors of the label score at least the bar, the anchor itself not counted.
        sure = np.where(same & (self.first == self.last), least, NO_SCORE)
        order = np.argsort(-sure, axis=1)
        enough = np.cumsum(self.size[order], axis=1) > k
        at = np.take_along_axis(order, np.where(enough.any(axis=1), enough.argmax(axis=1), -1)[:, None], 1)
        bar = np.where(enough.any(axis=1)[:, None], np.take_along_axis(sure, at, 1), NO_SCORE)
        return same & (greatest >= bar)

    def for_negatives(self, anchors: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which zones may hold a vector of another label with a score from ``low`` to ``high``."""
        least, greatest = self.bounds(anchors)
        other = (self.first != labels[:, None]) | (self.last != labels[:, None])
        return other & (greatest >= low[:, None]) & (least <= high[:, None])


def _asking(anchors: DataFrame, zones: ZoneMaps, blocks: DataFrame, wanted, columns: str) -> DataFrame:
    """A row for each anchor and block of the zones that ``wanted`` chooses."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), ANCHORS_AT_ONCE):
                batch = whole.slice(start, ANCHORS_AT_ONCE)
                vectors = matrices(batch["vector"], pa.array([[0] * zones.low.shape[1]]))[0]
                row, zone = np.nonzero(wanted(vectors, np.array(batch["label"].to_pylist(), str), batch))
                for i in range(0, len(row), 4096):
                    yield batch.take(pa.array(row[i : i + 4096])).append_column("zone", pa.array(zones.zone[zone[i : i + 4096]]))

    return anchors.mapInArrow(ask, columns + ", zone long").join(blocks.select("zone", "block").distinct(), "zone").drop("zone")


def _scored(queries: pa.Table, rows: pa.Table, same_label: bool) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores of a few anchors at a time with a block's vectors of the same label, or of others."""
    if len(queries) and len(rows):
        q, v = matrices(queries["vector"], rows["vector"])
        labels, theirs = (np.array(t["label"].to_pylist(), str) for t in (queries, rows))
        ids, vec_ids = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
        for start in range(0, len(q), ANCHORS_AT_ONCE):
            some = slice(start, start + ANCHORS_AT_ONCE)
            scores = products(q[some], v)
            scores[((labels[some, None] == theirs) != same_label) | (ids[some, None] == vec_ids)] = NO_SCORE
            yield some, scores


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows of ``vectors(vec_id, embedding, label)`` that meet the
    SQL condition ``is_anchor`` on ``vec_id``. Scores are inner products of the
    vectors, whose components count times ``scale``, rounded down. An anchor's
    positives are the ``positives`` best others of its label. For each of them,
    the ``negatives`` best vectors of other labels are returned whose scores lie
    between the percentages ``window`` of the positive's. Equal scores rank by
    smaller ``vec_id``; where there are fewer, all are returned, so an anchor
    alone with its label has no rows. Rows with a null id, label or vector, or
    with a null or non-finite component, take no part. Shorter vectors count as
    if they ended in zeros; an id that repeats counts once. Further columns are
    ignored, and an empty table gives no rows.
    """
    rows = stored(whole_vectors(vectors.select("vec_id", "label", "embedding").where("label is not null"), scale)
                  .withColumn("vec_id", F.col("vec_id").cast("long")), "labelled-vectors")
    blocks = _blocks(rows)
    zones = ZoneMaps(blocks)
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("query_id"), "label", "vector")
    n_anchors, columns = anchors.count(), "query_id long, label string, vector array<long>"

    def find_positives(queries: pa.Table, some_rows: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        for some, scores in _scored(queries, some_rows, same_label=True):
            ids = some_rows["vec_id"].to_numpy()
            row, column = best(scores, ids, positives)
            found.append(np.stack([queries["query_id"].to_numpy()[some][row], ids[column], scores[row, column]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["query_id", "vec_id", "score"])

    asking = _asking(anchors, zones, blocks, lambda x, labels, _: zones.for_positives(x, labels, positives), columns)
    near = search_blocks(asking, blocks, n_anchors, find_positives, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best_near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    # No whole score fits below a negative positive score: its window is empty.
    windows = stored(best_near.where("score >= 0").groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
                     .select("query_id", F.col("near.vec_id").alias("positive"), F.col("near.score").alias("positive_score")), "positives")

    def bounds(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest whole scores within the window, without products that pass 64 bits."""
        whole, rest = score // 100, score % 100
        return whole * window[0] - (-rest * window[0] // 100), whole * window[1] + rest * window[1] // 100

    def wanted(x: np.ndarray, labels: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        score = [np.array(s) for s in batch["positive_score"].to_pylist()]
        return zones.for_negatives(x, labels, np.array([bounds(s.min())[0] for s in score]), np.array([bounds(s.max())[1] for s in score]))

    def find_negatives(queries: pa.Table, some_rows: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        ids = some_rows["vec_id"].to_numpy()
        for some, scores in _scored(queries, some_rows, same_label=False):
            anchor = queries["query_id"].to_numpy()[some]
            near, near_score = (queries[c].to_pylist()[some] for c in ("positive", "positive_score"))
            for i in range(max(map(len, near))):
                has = np.flatnonzero([len(x) > i for x in near])
                positive, score = np.array([(near[j][i], near_score[j][i]) for j in has]).T
                low, high = bounds(score)
                within = np.where((scores[has] >= low[:, None]) & (scores[has] <= high[:, None]), scores[has], NO_SCORE)
                row, column = best(within, ids, negatives)
                found.append(np.stack([anchor[has][row], positive[row], ids[column], score[row], within[row, column]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    more = columns + ", positive array<long>, positive_score array<long>"
    asking = _asking(anchors.join(windows, "query_id"), zones, blocks, wanted, more)
    found = search_blocks(asking, blocks, n_anchors, find_negatives,
                          "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def hard_negatives_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh has its label moved on by one of ten."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, sf_dir, "embeddings").withColumn("label", moved), "vec_id % 100 = 0")
