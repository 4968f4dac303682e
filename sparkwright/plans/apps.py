"""App catalogue: a layered raw -> stage -> master load driven by change feeds.

* raw holds the 19 catalogue columns under upper-case names (``_id`` becomes
  ``ID``); a load appends only rows raw does not hold yet.
* stage is raw's change feed: raw columns plus ``METADATA_ACTION_RAW``,
  ``METADATA_ISUPDATE_RAW`` and ``METADATA_ROW_ID_RAW``.
* master is stage's change feed, adding the same three ``*_STAGE`` columns.

Each hop reads only rows added since its checkpointed offset, so a rerun on
unchanged input adds nothing and a stopped run resumes without loss or
copies. A full refresh starts a new generation of all three tables and their
checkpoints; the current generation is recorded in ``<root>/_current``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import checkpoint_root, path_exists
from sparkwright.sinks.files import ensure_table
from sparkwright.sources.files import EXPORT_NA_VALUES, csv_scan
from sparkwright.sources.tables import read_table
from sparkwright.streaming.change_feed import (
    append_new_rows,
    parquet_stream,
    row_id,
    run_change_feed,
    with_change_columns,
)

# Raw layer column names, in the catalogue export's order.
RAW_COLUMNS = [
    "ID", "IOS_APP_ID", "TITLE", "DEVELOPER_NAME", "DEVELOPER_IOS_ID", "IOS_STORE_URL",
    "SELLER_OFFICIAL_WEBSITE", "AGE_RATING", "TOTAL_AVERAGE_RATING", "TOTAL_NUMBER_OF_RATINGS",
    "AVERAGE_RATING_FOR_VERSION", "NUMBER_OF_RATINGS_FOR_VERSION", "ORIGINAL_RELEASE_DATE",
    "CURRENT_VERSION_RELEASE_DATE", "PRICE_USD", "PRIMARY_GENRE", "ALL_GENRES", "LANGUAGES",
    "DESCRIPTION",
]


EXPORT_DDL = """_id STRING, ios_app_id DECIMAL(38,0), title STRING, developer_name STRING, developer_ios_id DOUBLE,
ios_store_url STRING, seller_official_website STRING, age_rating STRING, total_average_rating DOUBLE,
total_number_of_ratings DECIMAL(38,0), average_rating_for_version DOUBLE, number_of_ratings_for_version DECIMAL(38,0),
original_release_date STRING, current_version_release_date STRING, price_usd DOUBLE, primary_genre STRING,
all_genres STRING, languages STRING, description STRING"""


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue from its headered CSV export; descriptions may hold line breaks."""
    return csv_scan(spark, path, EXPORT_DDL, EXPORT_NA_VALUES, multi_line=True)


def conform(catalogue: DataFrame) -> DataFrame:
    """Bind the 19 export columns to the raw names by position; a wrong count is an error."""
    if len(catalogue.columns) != len(RAW_COLUMNS):
        raise ValueError(f"expected {len(RAW_COLUMNS)} columns, got {len(catalogue.columns)}")
    return catalogue.toDF(*RAW_COLUMNS)


def raw_change_feed(rows: DataFrame) -> DataFrame:
    """Change columns for rows of the raw catalogue (lower-case names kept)."""
    return with_change_columns(rows, "raw", "action", "is_update", "row_id")


def _generation(spark: SparkSession, root: str, full_refresh: bool) -> str:
    marker = f"{root}/_current"
    if not full_refresh and path_exists(spark, marker):
        return spark.read.text(marker).first()[0]
    generation = uuid.uuid4().hex
    spark.createDataFrame([(generation,)], "value STRING").coalesce(1).write.mode(
        "overwrite").text(marker)
    return generation


def layered_load(spark: SparkSession, catalogue: DataFrame, root: str,
                 full_refresh: bool = False) -> DataFrame:
    """Load ``catalogue`` into raw, feed stage and master; return master."""
    gen = f"{root}/{_generation(spark, root, full_refresh)}"
    raw_path, stage_path, master_path = f"{gen}/raw", f"{gen}/stage", f"{gen}/master"
    raw_rows = conform(catalogue)
    _append_raw(raw_rows, raw_path)
    stage = run_change_feed(parquet_stream(spark, raw_path, raw_rows.schema), "raw", stage_path,
                            f"{gen}/_checkpoints/stage", "METADATA_ACTION_RAW",
                            "METADATA_ISUPDATE_RAW", "METADATA_ROW_ID_RAW")
    return run_change_feed(parquet_stream(spark, stage_path, stage.schema), "stage", master_path,
                           f"{gen}/_checkpoints/master", "METADATA_ACTION_STAGE",
                           "METADATA_ISUPDATE_STAGE", "METADATA_ROW_ID_STAGE")


def _append_raw(rows: DataFrame, raw_path: str) -> None:
    """Append catalogue rows that raw does not hold yet, each with a hash of its content.

    Later loads read only the hashes; the feeds read only the 19 columns.
    """
    keyed = rows.withColumn("CONTENT_HASH", row_id("raw-load", RAW_COLUMNS))
    ensure_table(rows.sparkSession, raw_path, keyed.schema)
    append_new_rows(keyed, raw_path, "CONTENT_HASH")


def catalogue_changes(catalogue: DataFrame, delivery: DataFrame) -> DataFrame:
    """Rows only in ``catalogue`` (``DELETE``) and only in ``delivery`` (``INSERT``), repeats counted.

    A changed row gives one of each. NULLs are equal to each other.
    """
    both = catalogue.withColumn("__n", F.lit(-1)).unionByName(delivery.withColumn("__n", F.lit(1)))
    surplus = both.groupBy(*delivery.columns).agg(F.sum("__n").cast("int").alias("__n")).where("__n <> 0")
    return (surplus.withColumn("action", F.when(F.col("__n") > 0, "INSERT").otherwise("DELETE"))
            .withColumn("__n", F.explode(F.sequence(F.lit(1), F.abs("__n")))).drop("__n"))


def take_delivery(spark: SparkSession, delivery: DataFrame, root: str) -> DataFrame:
    """Bring the catalogue stored under ``root`` up to ``delivery`` and return its changes.

    ``is_update`` marks ids with both deleted and inserted rows. The new
    version and its changes are complete before ``root/_version`` points to
    them, so a stopped run leaves the old catalogue in place, and taking the
    same delivery again gives no changes.
    """
    marker, version = f"{root}/_version", f"{root}/{uuid.uuid4().hex}"
    catalogue = delivery.limit(0)
    if path_exists(spark, marker):
        catalogue = spark.read.schema(delivery.schema).parquet(f"{spark.read.text(marker).first()[0]}/catalogue")
    delivery.write.parquet(f"{version}/catalogue")
    found = catalogue_changes(catalogue, spark.read.schema(delivery.schema).parquet(f"{version}/catalogue"))
    found.write.parquet(f"{version}/changes")
    spark.createDataFrame([(version,)], "value STRING").coalesce(1).write.mode("overwrite").text(marker)
    changes = spark.read.schema(found.schema).parquet(f"{version}/changes")
    updates = changes.groupBy(F.col("_id").alias("__id")).agg((F.min("action") < F.max("action")).alias("is_update"))
    return changes.join(updates, F.col("_id").eqNullSafe(F.col("__id"))).drop("__id")


# Runners -----------------------------------------------------------------------

def _root(spark: SparkSession, job: str, base_dir: str) -> str:
    import hashlib

    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/sparkwright/{job}/{tag}"


def layered_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    master = layered_load(spark, read_table(spark, base_dir, "ios_apps"),
                          _root(spark, "apps_layered_load", base_dir))
    return master


def raw_change_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``ios_apps`` read as a stream into a change-feed table; returns the feed so far."""
    from sparkwright.streaming.sources import table_stream

    root = _root(spark, "apps_raw_change_feed", base_dir)
    return run_change_feed(table_stream(spark, base_dir, "ios_apps"), "raw", f"{root}/feed",
                           f"{root}/_checkpoint", "action", "is_update", "row_id")


_RAW_SELECT = """
_id AS ID, ios_app_id AS IOS_APP_ID, title AS TITLE, developer_name AS DEVELOPER_NAME,
developer_ios_id AS DEVELOPER_IOS_ID, ios_store_url AS IOS_STORE_URL,
seller_official_website AS SELLER_OFFICIAL_WEBSITE, age_rating AS AGE_RATING,
total_average_rating AS TOTAL_AVERAGE_RATING, total_number_of_ratings AS TOTAL_NUMBER_OF_RATINGS,
average_rating_for_version AS AVERAGE_RATING_FOR_VERSION,
number_of_ratings_for_version AS NUMBER_OF_RATINGS_FOR_VERSION,
original_release_date AS ORIGINAL_RELEASE_DATE,
current_version_release_date AS CURRENT_VERSION_RELEASE_DATE, price_usd AS PRICE_USD,
primary_genre AS PRIMARY_GENRE, all_genres AS ALL_GENRES, languages AS LANGUAGES,
description AS DESCRIPTION
"""

# Row ids are content hashes whose exact values are open; the reference SQL
# states the rows and fixed columns and leaves the ids out.
LAYERED_LOAD_COLUMNS_SQL = "SELECT " + _RAW_SELECT + """,
'INSERT' AS METADATA_ACTION_RAW, false AS METADATA_ISUPDATE_RAW,
'INSERT' AS METADATA_ACTION_STAGE, false AS METADATA_ISUPDATE_STAGE
FROM ios_apps
"""
