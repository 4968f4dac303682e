"""CSV files without a schema: the type of every column, found over all records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.sources.files import EXPORT_NA_VALUES, csv_scan

_WHOLE = r"\A *[+-]?\d+ *\z"
_NUMBER = r"\A *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity) *\z"
_BOOLEAN = ("True", "TRUE", "true", "False", "FALSE", "false")


def csv_profile(spark: SparkSession, path: str, na_values: Sequence[str] = EXPORT_NA_VALUES) -> DataFrame:
    """``position, column_name, type, records, missing`` for each column of headered CSV files.

    ``type`` is the first of BIGINT, DOUBLE, BOOLEAN and STRING that fits every
    field; empty fields and ``na_values`` fit any. Whole numbers of which one
    exceeds 64 bits stay text, as DOUBLE would round them, and a column without
    values is DOUBLE. One aggregate reads all records, none is sampled.
    """
    names = spark.read.options(header="true", escape='"', multiLine="true").csv(path).columns
    values = csv_scan(spark, path, ", ".join(f"c{i} STRING" for i in range(len(names))), na_values, multi_line=True)

    # One row for each field: expressions for every column side by side would outgrow what the JVM compiles.
    c = F.col("value")
    whole, number = F.every(c.rlike(_WHOLE)), F.every(c.rlike(_NUMBER))
    # A failed cast costs an exception, so only whole numbers are tried.
    fitting = F.count(F.when(c.rlike(_WHOLE), c.try_cast("bigint")))
    kind = (F.when(F.count(c) == 0, "DOUBLE").when(whole, F.when(F.count(c) == fitting, "BIGINT").otherwise("STRING"))
            .when(number, "DOUBLE").when(F.every(c.isin(*_BOOLEAN)), "BOOLEAN").otherwise("STRING"))
    found = (values.select(F.posexplode(F.array(*values.columns)).alias("place", "value")).groupBy((F.col("place") + 1).alias("position"))
             .agg(kind.alias("type"), F.count("*").alias("records"), (F.count("*") - F.count(c)).alias("missing")))
    columns = spark.createDataFrame(list(enumerate(names, 1)), "position INT, column_name STRING")
    return columns.join(found, "position", "left").select(
        "position", "column_name", F.coalesce("type", F.lit("DOUBLE")).alias("type"),
        *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in ("records", "missing")])


def typed_csv_scan(spark: SparkSession, path: str, na_values: Sequence[str] = EXPORT_NA_VALUES) -> tuple[DataFrame, DataFrame]:
    """Headered CSV files under the types that fit all their records, and the profile that found them."""
    profile = csv_profile(spark, path, na_values)
    columns = profile.orderBy("position").collect()  # one row for each column of the files
    ddl = ", ".join("`{}` {}".format(c.column_name.replace("`", "``"), c.type) for c in columns)
    return csv_scan(spark, path, ddl, na_values, multi_line=True), spark.createDataFrame(columns, profile.schema)


def load_exports(spark: SparkSession, exports: dict[str, str], target: str) -> DataFrame:
    """Load CSV exports of unknown layout, given by name and path, as typed tables ``target/<name>.parquet``.

    Returns what was found: ``export, position, column_name, type, records, missing``.
    """
    profiles = []
    for name, path in exports.items():
        table, profile = typed_csv_scan(spark, path)
        table.write.mode("overwrite").parquet(f"{target}/{name}.parquet")
        profiles.append(profile.select(F.lit(name).alias("export"), "*"))
    found = profiles[0]
    for profile in profiles[1:]:
        found = found.union(profile)
    return found
