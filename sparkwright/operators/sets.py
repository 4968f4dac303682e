"""Multiset reconciliation of two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows whose multiplicities differ, tagged with the side holding the extra copies."""
    return (left.exceptAll(right).withColumn("side", F.lit("left"))
            .unionByName(right.exceptAll(left).withColumn("side", F.lit("right"))))


def multiset_equal(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: ``same`` is true when both hold the same rows with the same counts."""
    diff = multiset_difference(left, right)
    return diff.agg((F.count(F.lit(1)) == 0).alias("same"))


def multiplicity_differences(left: DataFrame, right: DataFrame, left_rows: str = "left_rows",
                             right_rows: str = "right_rows", buckets: int = 1 << 16) -> DataFrame:
    """Distinct rows that the two tables hold a different number of times, with both numbers.

    NULLs are equal to each other. Rows fall into buckets by their hash, and
    signed sums of each bucket tell whether the tables differ there. Only rows
    of such buckets are shuffled and compared, so tables that are nearly equal
    cost two scans and little else. Both need the same columns.
    """
    columns = left.columns
    # Hashing skips NULLs, so their places are hashed as well.
    code = F.xxhash64(*columns, F.array(*[F.col(f"`{c}`").isNull() for c in columns]))
    both = (left.withColumn("__side", F.lit(1)).unionByName(right.withColumn("__side", F.lit(-1)))
            .withColumn("__code", code).withColumn("__bucket", F.pmod("__code", F.lit(buckets))))
    halves = F.shiftrightunsigned("__code", 32), F.col("__code").bitwiseAND(F.lit(0xFFFFFFFF))
    sums = [F.sum(F.col("__side") * part).alias(f"__s{i}") for i, part in enumerate((F.lit(1), *halves))]
    differing = both.groupBy("__bucket").agg(*sums).where("__s0 <> 0 or __s1 <> 0 or __s2 <> 0").select("__bucket")
    return (both.join(F.broadcast(differing), "__bucket", "left_semi").groupBy(*columns)
            .agg(F.count_if(F.col("__side") == 1).alias(left_rows), F.count_if(F.col("__side") == -1).alias(right_rows))
            .where(F.col(left_rows) != F.col(right_rows)))
