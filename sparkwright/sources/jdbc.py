"""Parallel range reads from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of the numeric ``key``.

    Bounds only shape the ranges (rows outside them land in the end ranges),
    so approximate bounds from the database's statistics are enough. The
    connection settings are always parameters.
    """
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))
