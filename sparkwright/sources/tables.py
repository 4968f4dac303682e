"""Reading the domain tables, one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Parquet keeps column pruning and predicate pushdown, so callers select and
    filter and let the scan read only what they use.
    """
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}
