"""Top-k, rank filters and rows-at-the-maximum, without collecting anything.

* ``top_k`` is ``orderBy().limit()``, which Spark plans as
  ``TakeOrderedAndProject``: each partition keeps its own k best rows and only
  those reach the final task.
* ``rank_top_n`` ranks the few largest values and joins their ranks back.
* ``rows_at_max`` compares every row with the maximum, ties included, without
  gathering rows or pulling the maximum to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; pass a tie-breaker to make it total."""
    return df.orderBy(*_order(order)).limit(k)


def rank_top_n(df: DataFrame, col: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` by descending ``col`` is at most ``n``: ties share a rank and leave gaps.

    Rows are counted per value, and the n largest values get their ranks and
    are joined back, so tied rows stay in their partitions. NULLs come last.
    """
    largest = top_k(df.groupBy(F.col(col).alias("__value")).agg(F.count(F.lit(1)).alias("__n")),
                    [F.desc_nulls_last("__value")], n)
    larger = Window.orderBy(F.desc_nulls_last("__value")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (largest.select("__value", (F.coalesce(F.sum("__n").over(larger), F.lit(0)) + 1).cast("int").alias(rank_col))
             .where(F.col(rank_col) <= n))
    return df.join(F.broadcast(ranks), F.col(col).eqNullSafe(F.col("__value"))).drop("__value")


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the global maximum (NULLs never match).

    The maximum is a scalar subquery, so the rows stay in their partitions
    however many of them tie.
    """
    return df.where(F.col(col) == df.agg(F.max(col)).scalar())
