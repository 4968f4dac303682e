"""Near-duplicate vectors by an exact metric range join.

Vectors of unit length at most a fixed distance apart are linked. Pivots split
each label's vectors into cells, one for each nearest pivot. How far a vector
lies from the plane between two pivots changes by no more than the distance
moved (the triangle inequality), so a vector is compared with a neighbouring
cell only if that plane is within reach. The vectors are stored once, sorted by
cell, and every task reads from there what its own vectors are compared with:
disk grows with the vectors, however many cells are within reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.components import components, local_roots
from sparkwright.llm.storage import new_folder, open_folder, stored
from sparkwright.sources import read_table

MIN_COSINE = 0.93
#: Vectors for each pivot, and the pivots of all labels together (about; they are broadcast).
CELL_VECTORS = 4096
MOST_PIVOTS = 1024
#: Vectors read at a time; a task compares up to four times as many of its own with them.
BLOCK_VECTORS = 2048
ROUNDING = 1e-9


def _unit(vectors: np.ndarray) -> np.ndarray:
    x = vectors.astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _pivots(rows: DataFrame) -> dict[str, np.ndarray]:
    """Some different vectors of every space that holds more than a cell's worth."""
    sizes = {r[0]: r[1] for r in rows.groupBy("space").count().where(F.col("count") > CELL_VECTORS).collect()}
    share = min(1 / CELL_VECTORS, MOST_PIVOTS / max(1, sum(sizes.values())))
    chosen = rows.where(F.col("space").isin([*sizes]) & (F.abs(F.xxhash64("key", F.lit("pivot")) / 2.0**63) < share))
    found = chosen.groupBy("space", "key").agg(F.first("vector").alias("vector")).toPandas().sort_values("key")
    return {space: _unit(np.stack(g["vector"])) for space, g in found.groupby("space")}


def _placed(rows: DataFrame, pivots: dict[str, np.ndarray]) -> DataFrame:
    """``rows(vec_id, space, key, vector)`` with the number of the nearest pivot as ``cell``, and vectors as bytes."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = pd.Series(batch["space"].to_pylist())
            for space, at in spaces.groupby(spaces).indices.items():
                some = batch.take(pa.array(at))
                x = some["vector"].flatten().to_numpy().reshape(len(at), -1)
                cell = (_unit(x) @ pivots[space].T).argmax(axis=1) if space in pivots else np.zeros(len(at), np.int64)
                yield pa.RecordBatch.from_arrays([some["vec_id"], some["space"], some["key"], pa.array(cell), pa.array([v.tobytes() for v in x], pa.binary())],
                                                 ["vec_id", "space", "key", "cell", "vector"])

    return rows.mapInArrow(place, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, space string, key string, cell long, vector binary")


class _Asking:
    """Some vectors of one space, their links to others and the groups that these links join them to."""

    def __init__(self, rows: pa.Table, pivots: np.ndarray | None, min_cosine: float, kind: type):
        self.min_cosine, self.kind = min_cosine, kind
        self.node, self.vectors = rows["node"].to_numpy(), self.read(rows["vector"])
        self.short = self.vectors.astype(np.float32)
        self.links, self.root = np.zeros(len(self.node), np.int64), np.arange(len(self.node))
        self.within = None
        if pivots is not None:
            home, near = rows["cell"].to_numpy(), self.vectors @ pivots.T
            apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
            reach = np.sqrt(2 - 2 * min_cosine) + ROUNDING
            self.within = near.max(axis=1)[:, None] - near <= reach * apart + ROUNDING

    def read(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return _unit(np.frombuffer(b"".join(column.to_pylist()), self.kind).reshape(len(column), -1))

    def compare(self, block: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Count the links to the vectors of ``block``; yields edges from linked ones to an own vector."""
        cells, vectors = block["cell"].to_numpy(), self.read(block["vector"])
        node, copies, short = block["node"].to_numpy(), block["copies"].to_numpy(), vectors.astype(np.float32)
        for cell in np.unique(cells):
            theirs = np.flatnonzero(cells == cell)
            own = np.arange(len(self.node)) if self.within is None else np.flatnonzero(self.within[:, cell])
            for i in range(0, len(own), 1024):
                x, y = self._linked(own[i : i + 1024], theirs, short, vectors)
                other = self.node[x] != node[y]
                x, y = x[other], y[other]
                np.add.at(self.links, x, copies[y])
                # Both vectors of a link meet the other one; the later one tells of it.
                later = self.node[x] > node[y]
                x, y = x[later], y[later]
                if len(x):
                    linked, first, which = np.unique(y, return_index=True, return_inverse=True)
                    yield node[linked], self.node[x[first]]
                    self._join(x, x[first][which])

    def _linked(self, own: np.ndarray, theirs: np.ndarray, short: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs at ``min_cosine`` or more: found in single precision, decided in double where that may err."""
        error = 2.0**-22 * (vectors.shape[1] + 2)
        near = self.short[own] @ short[theirs].T
        x, y = np.nonzero(near >= self.min_cosine - error)
        keep = near[x, y] >= self.min_cosine + error
        x, y = own[x], theirs[y]
        for some in np.split(np.flatnonzero(~keep), range(1 << 16, np.count_nonzero(~keep), 1 << 16)):
            keep[some] = np.einsum("ij,ij->i", self.vectors[x[some]], vectors[y[some]]) >= self.min_cosine
        return x[keep], y[keep]

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        new = self.root[a] != self.root[b]
        if new.any():
            every = np.arange(len(self.root))
            self.root = local_roots(np.append(every, a[new]), np.append(self.root, b[new]), len(every))


def _links(distinct: DataFrame, folder: str, pivots: dict[str, np.ndarray], min_cosine: float, kind: type) -> DataFrame:
    """``node, links, root``: links of each vector stored in ``folder``, and edges that connect all linked ones."""
    asking = stored(distinct.groupBy("space", F.floor(F.col("node") / (4 * BLOCK_VECTORS)).alias("part"))
                    .agg(F.min("node").alias("first"), F.max("node").alias("last")), "asking")
    columns = ["node", "cell", "copies", "vector"]

    def rows(node: np.ndarray, links: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(links), pa.array(root)], ["node", "links", "root"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        table, field = pa.dataset.dataset(base, filesystem=store, format="parquet"), pa.dataset.field
        for part in (p for batch in batches for p in batch.to_pylist()):
            same = field("space") == part["space"]
            mine = table.to_table(columns, filter=same & (field("node") >= part["first"]) & (field("node") <= part["last"]), use_threads=False)
            own = _Asking(mine, pivots.get(part["space"]), min_cosine, kind)
            for block in table.to_batches(columns=columns, filter=same, batch_size=BLOCK_VECTORS, batch_readahead=1, fragment_readahead=1, use_threads=False):
                if len(block):
                    for node, root in own.compare(block):
                        yield rows(node, np.zeros(len(node), np.int64), root)
            found = own.links > 0
            yield rows(own.node[found], own.links[found], own.node[own.root[found]])

    parts = asking.repartition(max(1, asking.count()))
    return stored(parts.mapInArrow(link, "node long, links long, root long"), "links")


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept, label`` of each row of ``vectors(vec_id, embedding, label)``.

    Vectors of one label link if their cosine is ``min_cosine`` or more. Rows
    whose label or vector is null, or whose vector is empty, zero or holds null
    or non-finite components, link with nothing. Vectors of different lengths
    do not compare. Repeated vectors are compared once and counted each.
    """
    value = F.col("embedding")
    usable = (F.col("label").isNotNull() & F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
              & F.exists(value, lambda x: x != 0))
    space = F.concat_ws("/", F.col("label").cast("string"), F.size(value).cast("string"))
    key = F.concat(F.hex(F.xxhash64("label", value)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), value, "label")))
    single = vectors.schema["embedding"].dataType.elementType.typeName() == "float"
    marked = vectors.select("vec_id", "label", F.when(usable, key).alias("key"), F.when(usable, space).alias("space"),
                            value.cast("array<float>" if single else "array<double>").alias("vector"))
    rows = marked.where("key is not null").drop("label")
    pivots = _pivots(rows)
    # Equal vectors lie in one range, so they are counted without another shuffle.
    order = ["space", "cell", "key"]
    distinct = (_placed(rows, pivots).repartitionByRange(*order).groupBy(*order)
                .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"), F.first("vector").alias("vector"))
                .sortWithinPartitions(*order).withColumn("node", F.monotonically_increasing_id()))
    folder = new_folder(vectors.sparkSession, "distinct-vectors")
    distinct.write.option("parquet.block.size", 16 << 20).parquet(folder)
    distinct = vectors.sparkSession.read.schema(distinct.schema).parquet(folder)
    found = _links(distinct, folder, pivots, min_cosine, np.float32 if single else np.float64)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    rooted = (distinct.select("node", "key", "copies", "least_id").join(links, "node", "left").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    least = stored(rooted.groupBy("root").agg(F.min("least_id").alias("component")), "least-ids")
    groups_of = stored(rooted.join(least, "root").select("key", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "vector-groups")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return (marked.select("vec_id", "label", "key").join(groups_of, "key", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept"), "label"))


def near_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
