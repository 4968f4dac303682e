"""The app catalogue's history: every version of a row with the days on which it was valid.

Under a root, ``_taken`` names the deliveries taken in, and ``periods`` holds
one folder for each: the rows valid since then, and the periods that ended with
it. A delivery is compared only with the rows valid before it.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructType

from sparkwright.session import path_exists


def _taken(spark: SparkSession, root: str) -> dict[date, str]:
    """The folder of each delivery: one row a day."""
    if not path_exists(spark, f"{root}/_taken"):
        return {}
    return {r.day: r.version for r in spark.read.schema("day DATE, version STRING").json(f"{root}/_taken").collect()}


def _periods(spark: SparkSession, columns: StructType, root: str) -> DataFrame:
    schema = StructType([*columns, *StructType().add("valid_from", DateType()).add("valid_to", DateType())
                         .add("version", StringType()).add("ended", BooleanType())])
    return spark.read.schema(schema).parquet(f"{root}/periods") if path_exists(spark, f"{root}/periods") else spark.createDataFrame([], schema)


def history(spark: SparkSession, columns: StructType, root: str) -> DataFrame:
    """All periods stored under ``root``; ``valid_to`` is NULL while a row is still valid."""
    taken = _taken(spark, root)
    latest = taken[max(taken)] if taken else ""
    wanted = (F.col("ended") & F.col("version").isin([*taken.values()])) | (~F.col("ended") & (F.col("version") == latest))
    return _periods(spark, columns, root).where(wanted).drop("version", "ended")


def take_in(spark: SparkSession, delivery: DataFrame, day: date, root: str) -> None:
    """Bring the history under ``root`` up to the ``delivery`` of ``day``.

    Repeated rows count once. A day taken in before changes nothing; a day
    before the latest one is an error. The delivery counts only once all its
    periods are written, so a stopped run can be repeated.
    """
    taken = _taken(spark, root)
    if day in taken:
        return
    if taken and day < max(taken):
        raise ValueError(f"the delivery of {day} comes after that of {max(taken)}")
    version, columns = uuid.uuid4().hex, delivery.columns
    valid = history(spark, delivery.schema, root).where("valid_to is null").drop("valid_to").withColumn("__delivered", F.lit(False))
    new = delivery.withColumn("valid_from", F.lit(None).cast("date")).withColumn("__delivered", F.lit(True))
    today, ended = F.lit(day), ~F.col("__delivered")
    (valid.unionByName(new).groupBy(*columns).agg(F.max("valid_from").alias("valid_from"), F.max("__delivered").alias("__delivered"))
     .select(*columns, F.coalesce("valid_from", today).alias("valid_from"), F.when(ended, today).alias("valid_to"),
             F.lit(version).alias("version"), ended.alias("ended"))
     .write.partitionBy("version", "ended").mode("append").parquet(f"{root}/periods"))
    spark.createDataFrame([(day, version)], "day DATE, version STRING").coalesce(1).write.mode("append").json(f"{root}/_taken")
