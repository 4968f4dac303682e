"""Streaming sources: new files under a folder, or a table's files as they appear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkwright.functions.csv import CSV_READ
from sparkwright.session import hadoop_fs
from sparkwright.sources.tables import table_path


def file_arrival_stream(spark: SparkSession, directory: str, schema: StructType | str,
                        fmt: str = "csv", header: bool = True, path_col: str | None = "log_file",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Every file arriving under ``directory`` (recursively), under a fixed schema.

    Columns are bound by position (the header, if any, is skipped). Files
    already present are processed on the first run. ``path_col`` carries the
    arriving file's path. Producers should move finished files into the
    folder, so a half-written file is never picked up.
    """
    reader = (spark.readStream.schema(schema).format(fmt)
              .option("recursiveFileLookup", "true"))
    if fmt == "csv":
        reader = reader.options(**{**CSV_READ, "header": str(header).lower(), "enforceSchema": "true"})
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(directory)
    if path_col:
        df = df.withColumn(path_col, F.col("_metadata.file_path"))
    return df


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``<base_dir>/<name>.parquet`` read as a stream of its files.

    A table that is a folder of part files streams from that folder, one that
    is a single file from the folder around it, by the file's name.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    fs, located, _ = hadoop_fs(spark, path)
    if not fs.getFileStatus(located).isDirectory():
        reader, path = reader.option("pathGlobFilter", f"{name}.parquet"), base_dir
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
