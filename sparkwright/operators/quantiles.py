"""Exact, linearly interpolated quantiles of a whole column, computed distributedly.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which for a global quantile over a large continuous column
means one task holding the column. Here instead:

1. values are counted per distinct value (map-side combined, so a value held
   by a third of all rows becomes one row);
2. the distinct values are range-partitioned; each range's row count gives
   its rank offset (one small row per range);
3. a running count inside each range gives every distinct value its rank
   interval, and the values at ranks ``floor(h)`` and ``ceil(h)``
   (``h = (n - 1) q``, with ``n`` a scalar subquery) are picked by one global,
   combinable aggregate: exactly one distinct value holds each rank.

The result equals ``percentile(col, q)``: linear interpolation between the
closest ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.session import checkpoint_root


def exact_quantiles(df: DataFrame, col: str, quantiles: Sequence[float],
                    names: Sequence[str] | None = None, ranges: int | None = None) -> DataFrame:
    """One row with the interpolated quantiles of the non-NULL ``col`` values."""
    names = list(names or [f"q{i}" for i in range(len(quantiles))])
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    distinct = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    n_ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Kept with their range: planned twice, the sampled ranges could differ.
    checkpoint_root(spark)
    ranged = distinct.repartitionByRange(n_ranges, "v").withColumn("r", F.spark_partition_id()).checkpoint()
    per_range = ranged.groupBy("r").agg(F.min("v").alias("lo"), F.sum("c").alias("rc"))
    offsets = per_range.select(
        "r", F.coalesce(F.sum("rc").over(
            Window.orderBy("lo").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("off"))
    within = Window.partitionBy("r").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (ranged.join(F.broadcast(offsets), "r")
              .withColumn("end", F.col("off") + F.sum("c").over(within))
              .withColumn("start", F.col("end") - F.col("c")))
    n = ranged.agg(F.sum("c")).scalar()
    picks = []
    for i, q in enumerate(quantiles):
        h = (n - 1) * F.lit(float(q))
        for side, rank in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            holds = (F.col("start") <= rank) & (rank < F.col("end"))
            picks.append(F.max(F.when(holds, F.col("v"))).alias(f"__{side}{i}"))
    picked = ranked.agg(*picks)
    out = []
    for i, q in enumerate(quantiles):
        h = (n - 1) * F.lit(float(q))
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        out.append((lo + (h - F.floor(h)) * (hi - lo)).alias(names[i]))
    return picked.select(*out)


def grouped_quantiles(df: DataFrame, keys: Sequence[str], col: str, quantiles: Sequence[float],
                      names: Sequence[str] | None = None, ranges: int | None = None) -> DataFrame:
    """``keys`` and the interpolated quantiles of the non-NULL ``col`` values of each group.

    Exact like ``percentile``, but without a buffer that holds a group: a large
    group lies in several ranges of (group, value), each of which knows how many
    of the group's values come before it. NULL keys form groups.
    """
    names = list(names or [f"q{i}" for i in range(len(quantiles))])
    spark = df.sparkSession
    at = [f"__k{i}" for i in range(len(keys))]
    values = df.select(*[F.col(k).alias(a) for k, a in zip(keys, at)], F.col(col).cast("double").alias("v")).where("v is not null")
    n_ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Kept with their range: planned twice, the sampled ranges could differ.
    checkpoint_root(spark)
    ranged = (values.groupBy(*at, "v").agg(F.count("*").alias("c")).repartitionByRange(n_ranges, *at, "v")
              .withColumn("r", F.spark_partition_id()).checkpoint())
    # One row for each group and range, at most as many as groups and ranges together.
    of_group = Window.partitionBy(*at)
    before = of_group.orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("r", *at).agg(F.sum("c").alias("n"))
             .select(F.col("r").alias("part"), *[F.col(a).alias(f"{a}_") for a in at],
                     F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(of_group).alias("n")))
    same = F.col("r") == F.col("part")
    for a in at:
        same &= F.col(a).eqNullSafe(F.col(f"{a}_"))
    within = Window.partitionBy("r", *at).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (ranged.withColumn("upto", F.sum("c").over(within)).join(parts, same)
              .withColumn("end", F.col("before") + F.col("upto")).withColumn("start", F.col("end") - F.col("c")))
    picks, out = [F.max("n").alias("n")], []
    for i, q in enumerate(quantiles):
        h = (F.col("n") - 1) * F.lit(float(q))
        for side, rank in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            picks.append(F.max(F.when((F.col("start") <= rank) & (rank < F.col("end")), F.col("v"))).alias(f"{side}{i}"))
        out.append((F.col(f"lo{i}") + (h - F.floor(h)) * (F.col(f"hi{i}") - F.col(f"lo{i}"))).alias(names[i]))
    return ranked.groupBy(*at).agg(*picks).select(*[F.col(a).alias(k) for a, k in zip(at, keys)], *out)
