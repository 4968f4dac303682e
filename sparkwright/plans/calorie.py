"""Profiling a numeric series against a baseline.

The series is a numeric column (``events.value`` in the shipped tables):
NULLs are skipped and repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.quantiles import exact_quantiles
from sparkwright.sources.tables import read_table

BASELINE = 60


def baseline_profile(series: DataFrame, col: str = "value", baseline: float = BASELINE) -> DataFrame:
    """Mean excess over ``baseline``, mean, median, 4th percentile, share above, population std.

    Moments are one combinable aggregate; the two percentiles are exact and
    interpolated, computed without gathering the series in one task.
    """
    v = F.col(col)
    moments = series.where(v.isNotNull()).agg(
        F.avg(v - baseline).alias("mean_excess"), F.avg(v).alias("mean"),
        F.try_divide(F.count_if(v > baseline), F.count(v)).cast("double").alias("share_above"),
        F.stddev_pop(v).alias("std_pop"))
    quantiles = exact_quantiles(series, col, [0.5, 0.04], ["median", "p4"])
    scalar = moments.select(F.struct(*moments.columns).alias("m")).scalar()
    return quantiles.select(scalar.alias("m"), "median", "p4").select(
        "m.mean_excess", "m.mean", "median", "p4", "m.share_above", "m.std_pop")


def percentiles_approx(series: DataFrame, col: str = "value", accuracy: int = 10_000) -> DataFrame:
    """Approximate 4th and 50th percentiles from a mergeable sketch (rank error ~1/accuracy)."""
    q = F.percentile_approx(F.col(col).cast("double"), [0.04, 0.5], accuracy)
    return (series.where(F.col(col).isNotNull()).agg(q.alias("q"))
            .select(F.col("q")[0].alias("p4"), F.col("q")[1].alias("p50")))


def baseline_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return baseline_profile(read_table(spark, base_dir, "events").select("value"))


def percentiles_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return percentiles_approx(read_table(spark, base_dir, "events").select("value"))


BASELINE_PROFILE_SQL = """
SELECT avg(value - 60) AS mean_excess, avg(value) AS mean,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.04) AS p4,
       count(*) FILTER (WHERE value > 60) / count(value) AS share_above,
       stddev_pop(value) AS std_pop
FROM events WHERE value IS NOT NULL
"""
