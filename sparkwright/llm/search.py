"""Exact search for the vectors with the largest inner products, in buckets of similar length.

Every query first meets the longest vectors, which gives a score that its k-th
best result can't be below. A bucket whose longest vector is too short to reach
it is not searched. In the others, that score and the bucket's greatest length
give the least cosine a result must have. It bounds both a result's length and
each of its coordinates; whichever leaves fewer vectors chooses those whose
products are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.products import NO_SCORE, best, lengths, matrices, products, search_blocks, whole_vectors
from sparkwright.llm.storage import stored
from sparkwright.sources import read_table

SCALE = 1024
RESULTS = 10
#: Vectors in a block; a bucket has one or more blocks.
BLOCK_VECTORS = 8192
MOST_BUCKETS = 256
#: The longest vectors, which every query meets first.
LONGEST = 2048
QUERIES_AT_ONCE = 256
#: One product of a batch costs about this part of a product by itself.
BATCH_GAIN = 8
ROUNDING = 1e-9


def coordinate_range(coordinate: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Between which values a unit vector's coordinate lies if its cosine with another is at least ``cosine``.

    ``coordinate`` is the other's. Both are cosines of angles, and angles to a
    third direction differ by no more than the angle between the two vectors.
    """
    to_axis, apart = np.arccos(np.clip(coordinate, -1, 1)), np.arccos(np.clip(cosine, -1, 1))
    return np.cos(np.minimum(to_axis + apart, np.pi)) - ROUNDING, np.cos(np.maximum(to_axis - apart, 0)) + ROUNDING


def _search(k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The best results of each query in one block, if they can be among its best anywhere."""
        rows = rows.sort_by([("length", "descending")])
        q, v = matrices(queries["vector"], rows["vector"])
        query_ids, ids, length = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy(), rows["length"].to_numpy()
        bar, query_length = queries["bar"].to_numpy().astype(float), lengths(q)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def take(some: np.ndarray, columns: np.ndarray | slice) -> None:
            scores = products(q[some], v[columns])
            scores[query_ids[some][:, None] == ids[columns]] = NO_SCORE
            row, column = best(scores, ids[columns], k)
            found.append((query_ids[some][row], ids[columns][column], scores[row, column]))

        if len(q) and len(v):
            with np.errstate(divide="ignore", invalid="ignore"):
                needed = np.where(bar > 0, bar / query_length * (1 - ROUNDING), 0)  # length of a vector in the query's direction
                cosine = np.where(bar > 0, needed / length[0], -1)
                units, directions = v / np.maximum(length, 1)[:, None], q / np.maximum(query_length, 1)[:, None]
            long_enough = np.searchsorted(-length, -needed, side="right")
            axis = np.abs(directions).argmax(axis=1) if q.shape[1] else np.zeros(len(q), int)
            alone = np.zeros(len(q), bool)
            for a in np.unique(axis[cosine > 0]):
                order = np.argsort(units[:, a])
                some = np.flatnonzero((axis == a) & (cosine > 0))
                low, high = coordinate_range(directions[some, a], cosine[some])
                first, last = (np.searchsorted(units[order, a], bound) for bound in (low, high))
                for i in np.flatnonzero((last - first) * BATCH_GAIN < long_enough[some]):
                    alone[some[i]] = True
                    take(some[i : i + 1], order[first[i] : last[i]])
            batch = np.flatnonzero(~alone)
            batch = batch[np.argsort(long_enough[batch])]
            for i in range(0, len(batch), QUERIES_AT_ONCE):
                some = batch[i : i + QUERIES_AT_ONCE]
                take(some, slice(0, long_enough[some].max()))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return search


def top_products(vectors: DataFrame, is_query: str, k: int = RESULTS, scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` other vectors with the largest inner products.

    Queries are the rows of ``vectors(vec_id, embedding)`` that meet the SQL
    condition ``is_query`` on ``vec_id``. Components count times ``scale``,
    rounded down. Equal scores rank by smaller ``vec_id``; with fewer than ``k``
    other vectors all are returned. Vectors that are null or hold null or
    non-finite components, and rows without an id, take no part. Shorter vectors
    count as if they ended in zeros; an id that repeats counts once. Further
    columns are ignored, and an empty table gives no rows.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = stored(whole_vectors(vectors.select("vec_id", "embedding"), scale).select(F.col("vec_id").cast("long"), "vector", length.alias("length")), "vectors-by-length")
    shares = [i / MOST_BUCKETS for i in range(1, MOST_BUCKETS)]
    size, quantiles = rows.agg(F.count("*"), F.percentile_approx("length", shares, 10_000)).first()
    step = max(1, BLOCK_VECTORS * MOST_BUCKETS // max(1, size))
    edges = sorted(set((quantiles or [])[step - 1 :: step]))
    bucket = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda edge: edge <= F.col("length")))
    bucketed = rows.withColumn("bucket", bucket)
    sizes = sorted(tuple(r) for r in bucketed.groupBy("bucket").agg(F.count("*"), F.max("length")).collect())
    blocks = {b: -(-n // BLOCK_VECTORS) for b, n, _ in sizes}
    longest = rows.orderBy(F.desc("length"), "vec_id").limit(LONGEST).select("vec_id", "vector").toArrow()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each query and block that may hold one of its results."""
        for batch in batches:
            q, v = matrices(batch["vector"], longest["vector"])
            query_length = lengths(q)
            for start in range(0, len(q), QUERIES_AT_ONCE):
                some = slice(start, start + QUERIES_AT_ONCE)
                scores = products(q[some], v)
                scores[batch["query_id"].to_numpy()[some][:, None] == longest["vec_id"].to_numpy()] = NO_SCORE
                bar = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(scores), NO_SCORE)
                asking = batch.slice(start, QUERIES_AT_ONCE).append_column("bar", pa.array(bar))
                for b, _, greatest in sizes:
                    reached = asking.filter(pa.array((bar <= 0) | (bar <= query_length[some] * greatest * (1 + ROUNDING))))
                    for block in range(blocks[b]):
                        yield reached.append_column("block", pa.array([f"{b}/{block}"] * len(reached)))

    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    asking = queries.mapInArrow(ask, "query_id long, vector array<long>, bar long, block string")
    pieces = F.element_at(F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair)), F.col("bucket")) if blocks else F.lit(1)
    placed = bucketed.select("vec_id", "vector", "length", F.concat_ws("/", "bucket", F.pmod(F.xxhash64("vec_id"), pieces)).alias("block"))
    found = search_blocks(asking, placed, queries.count(), _search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_products_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_products(read_table(spark, sf_dir, "embeddings"), "vec_id % 100 = 0")
