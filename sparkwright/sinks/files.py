"""File and table sinks on any Hadoop path (local, HDFS, object stores).

* Full refreshes overwrite; keyed refreshes use dynamic partition overwrite,
  so only the partitions (keys) present in the new data are replaced.
* Partitioned writes let every task write its own files per partition; no
  partition is funnelled through a single task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkwright.functions.csv import CSV_READ, CSV_WRITE
from sparkwright.functions.paths import period_prefix
from sparkwright.session import hadoop_fs, path_exists


def replace_empty_table(spark: SparkSession, schema: StructType | str, path: str,
                        fmt: str = "parquet") -> None:
    """Drop and recreate ``path`` as an empty, typed table."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    spark.createDataFrame([], schema).write.mode("overwrite").format(fmt).save(path)


def ensure_table(spark: SparkSession, path: str, schema: StructType,
                 partition_by: Sequence[str] = ()) -> None:
    """Create ``path`` as an empty table only if nothing is there yet.

    An unpartitioned table gets an empty typed file. A partitioned one is just
    its folder (an empty partitioned write leaves no file to carry a schema),
    so read it back with an explicit schema.
    """
    if path_exists(spark, path):
        return
    if partition_by:
        fs, p, _ = hadoop_fs(spark, path)
        fs.mkdirs(p)
    else:
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: Sequence[str] = (), options: dict | None = None) -> None:
    writer = df.write.mode(mode).format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows in bulk (one write job, files committed together)."""
    df.write.mode("append").format(fmt).save(path)


def document_sink(df: DataFrame, path: str, fmt: str = "json") -> None:
    """One document per row; NULL fields are written, not dropped; reruns overwrite."""
    (df.write.mode("overwrite").format(fmt).option("ignoreNullFields", "false")
     .save(path))


def month_partitioned_sink(df: DataFrame, path: str, fmt: str = "parquet",
                           keys: Sequence[str] = ("year", "month"),
                           options: dict | None = None) -> None:
    """One dataset per ``(year, month)``; a rerun replaces only the months it holds.

    Months without rows get no folder. Headers are written where the format
    has them.
    """
    opts = {"header": "true"} if fmt == "csv" else {}
    opts.update(options or {})
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**opts).format(fmt).partitionBy(*keys).save(path))


def keyed_upsert(df: DataFrame, path: str, keys: Sequence[str] = ("year", "month"),
                 fmt: str = "parquet", one_file_per_key: bool = False) -> None:
    """Insert or replace the whole item of each key present in ``df``.

    The table is created empty and typed on first use, so it can be read even
    before any key was written. ``one_file_per_key`` gathers each key's rows
    in one task first, for tables holding a small item per key.
    """
    if fmt == "parquet":
        ensure_table(df.sparkSession, path, df.schema, partition_by=keys)
    if one_file_per_key:
        df = df.repartition(*keys)
    month_partitioned_sink(df, path, fmt=fmt, keys=keys)


def month_fingerprints(df: DataFrame, keys: Sequence[str] = ("year", "month")) -> DataFrame:
    """Per month: row count and an order-independent content hash of its rows."""
    cols = [F.col(f"`{c}`") for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                 F.sum(F.xxhash64(*cols, *[c.isNull() for c in cols]).cast("decimal(38,0)")).alias("content")) \
        .select(F.col(keys[0]).cast("int").alias("year"), F.col(keys[1]).cast("int").alias("month"),
                "rows", "content")


def publish_monthly(df: DataFrame, root: str, name: str, fmt: str = "csv",
                    options: dict | None = None, parallelism: int = 8,
                    one_file_per_month: bool = False, fingerprints: DataFrame | None = None) -> list[str]:
    """Publish ``df`` as ``root/M-YYYY/<name>`` for every ``(year, month)`` it holds.

    A month is written only when its content differs from what was last
    published (per-month row counts and content hashes, kept as one small
    table in ``root/_fingerprints/<name>``) or its artifact is missing, so a
    rerun on unchanged input writes nothing.
    Changed months are written by one Spark job into a staging folder of this
    run, partitioned by period; a month published for the first time is then
    moved into place (a rename), and a month that already has an artifact is
    replaced through Spark's overwrite of that one month. Months not in ``df``
    are left untouched. Returns the periods written.

    ``one_file_per_month`` first gathers each month's rows in one task (a
    shuffle) and makes ``<name>`` a plain file, which suits small aggregated
    artifacts; for large datasets ``<name>`` is a folder of part files, written
    by many tasks per month. ``fingerprints`` are the ``month_fingerprints`` of
    ``df`` where they are known already, which saves a pass over it.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    fs, root_path, jvm = hadoop_fs(spark, root)
    Path = jvm.org.apache.hadoop.fs.Path
    prints_path = f"{root}/_fingerprints/{name.replace('.', '_')}"
    fresh = month_fingerprints(df) if fingerprints is None else fingerprints
    if fs.exists(Path(prints_path)):
        old = spark.read.parquet(prints_path).select(
            "year", "month", F.col("rows").alias("old_rows"), F.col("content").alias("old_content"))
        compared = fresh.join(old, ["year", "month"], "full_outer")
    else:
        compared = fresh.select("*", F.lit(None).cast("bigint").alias("old_rows"),
                                F.lit(None).cast("decimal(38,0)").alias("old_content"))
    # One row per month: the comparison is metadata-sized and read in one job.
    wanted, prints = [], []
    for r in compared.collect():
        year, month = int(r.year), int(r.month)
        if r.rows is None:
            prints.append((year, month, r.old_rows, r.old_content))
            continue
        prints.append((year, month, r.rows, r.content))
        same = r.rows == r.old_rows and r.content == r.old_content
        if not same or not fs.exists(Path(f"{root}/{month}-{year}/{name}")):
            wanted.append((year, month))
    if not wanted:
        return []
    months = spark.createDataFrame(wanted, "year INT, month INT")
    to_write = df.join(F.broadcast(months), ["year", "month"], "left_semi")
    written = _publish_periods(to_write, root, name, fmt, options, parallelism, one_file_per_month)
    (spark.createDataFrame(prints, "year INT, month INT, rows BIGINT, content DECIMAL(38,0)")
     .coalesce(1).write.mode("overwrite").parquet(prints_path))
    return written


def _publish_periods(df: DataFrame, root: str, name: str, fmt: str, options: dict | None,
                     parallelism: int, one_file_per_month: bool = False) -> list[str]:
    spark = df.sparkSession
    staging = f"{root}/_staging/{uuid.uuid4().hex}/{name}"
    staged = df.withColumn("__period", period_prefix("year", "month")).drop("year", "month")
    # Rebalancing merges a month's small parts and splits a large month.
    staged = staged.repartition("__period") if one_file_per_month else staged.hint("rebalance", "__period")
    opts = dict(CSV_WRITE) if fmt == "csv" else {}
    opts.update(options or {})
    (staged.write.mode("errorifexists").options(**opts).format(fmt)
     .partitionBy("__period").save(staging))
    fs, staging_path, jvm = hadoop_fs(spark, staging)
    periods = []
    for status in fs.listStatus(staging_path):
        folder = status.getPath()
        if status.isDirectory() and folder.getName().startswith("__period="):
            periods.append((folder.getName().split("=", 1)[1], folder))

    def place(item):
        period, folder = item
        target = f"{root}/{period}/{name}"
        target_path = jvm.org.apache.hadoop.fs.Path(target)
        if one_file_per_month:
            [part] = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")]
            conf = spark.sparkContext._jsc.hadoopConfiguration()
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, part, fs, target_path, False, True, conf)
            return period
        if not fs.exists(target_path):
            fs.mkdirs(target_path.getParent())
            if fs.rename(folder, target_path):
                return period
        reader = spark.read.format(fmt).options(**opts)
        if fmt == "csv":
            reader = reader.options(**CSV_READ).schema(staged.drop("__period").schema)
        (reader.load(folder.toString()).write.mode("overwrite").options(**opts)
         .format(fmt).save(target))
        return period

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        done = list(pool.map(place, periods))
    fs.delete(staging_path.getParent(), True)
    return sorted(done)


def report_document(sections: DataFrame, path: str, fmt: str = "json",
                    section_col: str = "report", root_tag: str = "report",
                    row_tag: str = "entry", names: Sequence[str] = ()) -> None:
    """Write report entries as one valid JSON or XML document.

    JSON: a single object whose keys are the sections, each an array of its
    entries in the order of their fields, one entry a line; ``names`` lists
    sections to write even if they have none. XML: ``<root_tag>`` wrapping one
    ``<row_tag>`` per entry. A document is a single file, so one task writes it,
    line by line; use it for report-sized data, not for facts.
    """
    if fmt == "json":
        _json_lines(sections, section_col, names).write.mode("overwrite").text(path)
    elif fmt == "xml":
        (sections.coalesce(1).write.mode("overwrite").format("xml")
         .option("rootTag", root_tag).option("rowTag", row_tag).save(path))
    else:
        raise ValueError(f"unsupported report format: {fmt}")


def _json_lines(sections: DataFrame, section_col: str, names: Sequence[str]) -> DataFrame:
    """The lines of a JSON object of arrays, in order, in one partition."""
    spark = sections.sparkSession
    entry = F.struct(*[c for c in sections.columns if c != section_col])
    entries = sections.select(F.lit(1).alias("part"), F.col(section_col).alias("section"), entry.alias("entry"))
    heads = (entries.select("part", "section")
             .union(spark.createDataFrame([(1, n) for n in names], "part INT, section STRING")).distinct())
    ends = spark.createDataFrame([(0, None), (2, None)], "part INT, section STRING")
    rows = entries.unionByName(heads.union(ends), allowMissingColumns=True)
    # NULL entries sort first, so each section's head comes before its entries.
    order = Window.orderBy("part", "section", "entry")
    after_start, after_entry = F.lag("part").over(order) == 0, F.lag("entry").over(order).isNotNull()
    name = F.btrim(F.to_json(F.array("section")), F.lit("[]"))
    return rows.select(
        F.when(F.col("part") == 0, "{")
        .when(F.col("part") == 2, F.when(after_start, "}").otherwise("]}"))
        .when(F.col("entry").isNull(), F.concat(F.when(after_start, "").otherwise("],"), name, F.lit(":[")))
        .otherwise(F.concat(F.when(after_entry, ",").otherwise(""), F.to_json("entry"))).alias("value"))
