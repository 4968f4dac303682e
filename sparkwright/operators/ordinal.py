"""Source positions of rows, without a global window.

``row_position`` gives each row its 0-based place in its input: files are
taken in path order, and a row's place is its file's offset (a running count
over one small row per file) plus its ``_metadata.row_index`` inside the file.
Only the per-file counts meet in one place; the rows never do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.session import checkpoint_root

MOST_BROADCAST_FILES = 100_000


def with_source_position(df: DataFrame, out: str = "index") -> DataFrame:
    """``df`` (a Parquet scan) plus the row's 0-based position in its input."""
    located = df.select("*", F.col("_metadata.file_path").alias("__file"),
                        F.col("_metadata.row_index").alias("__row"))
    return _placed(located, len(df.inputFiles()), out)


def with_record_position(df: DataFrame, staging: str, out: str = "index") -> DataFrame:
    """``df`` (a CSV scan with ``positions``) plus each record's 0-based position in its input.

    The records are stored once at ``staging``, a new path, as they are counted first.
    """
    df.write.parquet(staging)
    stored = df.sparkSession.read.schema(df.schema).parquet(staging)
    return _placed(stored, stored.select("__file").distinct().count(), out)


def _placed(located: DataFrame, n_files: int, out: str) -> DataFrame:
    """Rows numbered within their ``__file`` by ``__row``, from any start, get their place in all files."""
    per_file = located.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    earlier = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("__file", (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__off"))
    # A row per file: broadcast while the files are few enough, so the rows need no shuffle.
    if n_files <= MOST_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return (located.join(offsets, "__file")
            .withColumn(out, (F.col("__off") + F.col("__row")).cast("bigint"))
            .drop("__file", "__row", "__off"))


def with_ordinal(df: DataFrame, order_col: str, out: str = "position", base: int = 1,
                 ranges: int | None = None) -> DataFrame:
    """``df`` plus each row's place in ascending ``order_col`` order (ties by arrival).

    Rows are range-partitioned on ``order_col``; each range's row count gives
    its offset (one small row per range), and a ``row_number`` inside the
    range adds the local place. No window spans the whole table. The rows are
    checkpointed with their range first: ranges come from a sample, and planned
    twice they could differ between the offsets and the rows.
    """
    n_ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(n_ranges, order_col).withColumn("__r", F.spark_partition_id())
              .checkpoint())
    per_range = ranged.groupBy("__r").agg(F.min(order_col).alias("__lo"),
                                          F.count(F.lit(1)).alias("__n"))
    offsets = per_range.select("__r", F.coalesce(F.sum("__n").over(
        Window.orderBy("__lo").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__off"))
    local = F.row_number().over(Window.partitionBy("__r").orderBy(order_col))
    return (ranged.join(F.broadcast(offsets), "__r")
            .withColumn(out, (F.col("__off") + local - 1 + base).cast("int"))
            .drop("__r", "__off"))
