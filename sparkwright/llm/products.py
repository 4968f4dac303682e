"""Whole-number vectors and their exact inner products, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Queries that meet a block of vectors in one task, at most about.
TASK_QUERIES = 65_536
#: Stands for pairs that don't compare; below every score.
NO_SCORE = np.iinfo(np.int64).min


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with the components times ``scale``, rounded down.

    Rows without an id and vectors that are null or hold null or non-finite
    components are left out. Of rows that share an id, the one with the smallest
    label and vector counts. Without a column ``label`` it is null.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    label = F.col("label").cast("string") if "label" in vectors.columns else F.lit(None).cast("string")
    row = F.struct(label.alias("label"), F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    return vectors.where(F.col("vec_id").isNotNull() & finite).groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")


def matrices(*vectors: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    """Each column of vectors as a matrix, all of the same width; shorter vectors end in zeros."""
    lengths = [pc.list_value_length(v).to_numpy().astype(np.int64) for v in vectors]
    width = max((int(n.max()) for n in lengths if len(n)), default=0)
    out = []
    for v, n in zip(vectors, lengths):
        row = np.repeat(np.arange(len(n)), n)
        whole = np.zeros((len(n), width), np.int64)
        whole[row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)] = pc.list_flatten(v).to_numpy()
        out.append(whole)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b``, exact; those beyond 64 bits become the nearest 64-bit number."""
    x, y = a.astype(float), b.astype(float)
    if lengths(x).max(initial=0) * lengths(y).max(initial=0) < 2**53:  # no sum on the way is larger
        return (x @ y.T).astype(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), NO_SCORE + 1, 2**63 - 1).astype(np.int64)


def lengths(a: np.ndarray) -> np.ndarray:
    return np.sqrt((a.astype(float) ** 2).sum(axis=1))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest ``scores`` in each row, ties by smaller ``ids`` of the columns."""
    least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else NO_SCORE
    row, column = np.nonzero((scores >= least) & (scores > NO_SCORE))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], column[keep]


def search_blocks(queries: DataFrame, blocks: DataFrame, n_queries: int, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search`` of each block's queries in its rows, matched by the column ``block``.

    ``queries`` holds a row for each of the ``n_queries`` queries (column
    ``query_id``) and block that it must see. If they are many, each part of
    them meets its own copy of the block, so a task's size is bounded.
    """
    parts = -(-n_queries // TASK_QUERIES) or 1
    asking = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)))
    renamed = blocks.select(*(F.col(c).alias(c) for c in blocks.columns))  # the queries may stem from the same table
    asked = renamed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return asking.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, schema)
