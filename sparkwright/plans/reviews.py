"""App-store review cleaning, in the order the cleaning steps are defined.

1. drop rows repeated in every column (keeping the first position as ``index``),
2. fill every NULL with ``'-'`` (numbers become their decimal text first),
3. strip emoji code points from ``content`` (white space and other text stay),
4. order by the review time text ``at`` (so ``'-'`` sorts first), ties by index,
5. store one JSON document per review, overwriting earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.text import strip_emoji
from sparkwright.operators.ordinal import with_record_position, with_source_position
from sparkwright.operators.quality import distinct_with_first_position
from sparkwright.session import checkpoint_root
from sparkwright.sinks.files import document_sink
from sparkwright.sources.files import EXPORT_NA_VALUES, csv_scan
from sparkwright.sources.tables import read_table, table_path

REVIEW_COLUMNS = ["review_id", "user_name", "user_image", "content", "score", "thumbs_up_count",
                  "review_created_version", "at", "reply_content", "replied_at"]
FILL = "-"


def clean(positioned: DataFrame, text_col: str = "content", order_col: str = "at") -> DataFrame:
    """Clean reviews that carry their source position in ``index``."""
    distinct = distinct_with_first_position(positioned, "index")
    cols = [c for c in distinct.columns if c != "index"]
    filled = distinct.select("index", *[F.coalesce(F.col(c).cast("string"), F.lit(FILL)).alias(c)
                                        for c in cols])
    stripped = filled.withColumn(text_col, strip_emoji(F.col(text_col)))
    return stripped.orderBy(F.asc(order_col), F.asc("index"))


def clean_and_store(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Clean the reviews stored at ``path`` and store them as documents at ``target``."""
    return _store(with_source_position(spark.read.parquet(path)), target)


def clean_export(spark: SparkSession, path: str, staging: str, target: str) -> DataFrame:
    """The same for a CSV export; its numbered records are kept at ``staging``, a new path."""
    records = csv_scan(spark, path, ", ".join(f"`{c}` STRING" for c in REVIEW_COLUMNS), EXPORT_NA_VALUES,
                       multi_line=True, positions=True)
    return _store(with_record_position(records, staging), target)


def _store(reviews: DataFrame, target: str) -> DataFrame:
    cleaned = clean(reviews.select("index", *REVIEW_COLUMNS))
    document_sink(cleaned, target)
    schema = ", ".join(["`index` BIGINT"] + [f"`{c}` STRING" for c in REVIEW_COLUMNS])
    return reviews.sparkSession.read.schema(schema).json(target).orderBy("at", "index")


def clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    import hashlib

    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16]
    target = f"{checkpoint_root(spark)}/sparkwright/reviews_clean/{tag}"
    return clean_and_store(spark, table_path(base_dir, "app_reviews"), target)


def release_report(reviews: DataFrame) -> DataFrame:
    """Reviews, scores and the change of the mean score for each app release.

    A release is a version of three whole numbers. Reviews with the same id are
    copies and count once. The only ordering over all rows is that of the
    releases, of which an app has few.
    """
    version = F.col("review_created_version")
    once = (reviews.select("review_id", "review_created_version", "score")
            .where(version.rlike(r"\A[0-9]+\.[0-9]+\.[0-9]+\z")).distinct())
    release = F.regexp_replace(version, r"(\A|\.)0+(?=[0-9])", "$1")
    # Without leading zeros the longer number is the larger one, however long.
    order = F.transform(F.split("release", r"\."), lambda part: F.struct(F.length(part), part))
    means = once.groupBy(release.alias("release")).agg(
        F.count("*").alias("reviews"), F.count("score").alias("rated"), F.avg("score").alias("mean_score"))
    before = F.lag("mean_score").over(Window.orderBy(order))
    return means.withColumn("score_change", F.col("mean_score") - before)


def release_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return release_report(read_table(spark, base_dir, "app_reviews"))


RELEASE_REPORT_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM app_reviews
           WHERE regexp_full_match(review_created_version, '[0-9]+\.[0-9]+\.[0-9]+')),
v AS (SELECT list_transform(string_split(review_created_version, '.'), lambda x: CAST(x AS HUGEINT)) AS parts, score FROM d),
m AS (SELECT parts, count(*) AS reviews, count(score) AS rated, avg(score) AS mean_score FROM v GROUP BY parts)
SELECT array_to_string(parts, '.') AS release, reviews, rated, mean_score,
       mean_score - lag(mean_score) OVER (ORDER BY parts) AS score_change
FROM m
"""

CLEAN_SQL = r"""
WITH numbered AS (
  SELECT *, CAST(row_number() OVER () - 1 AS BIGINT) AS idx FROM app_reviews),
d AS (
  SELECT min(idx) AS idx, review_id, user_name, user_image, content, score, thumbs_up_count,
         review_created_version, "at", reply_content, replied_at
  FROM numbered GROUP BY ALL)
SELECT idx AS "index", coalesce(review_id, '-') AS review_id, coalesce(user_name, '-') AS user_name,
       coalesce(user_image, '-') AS user_image,
       regexp_replace(coalesce(content, '-'),
         '[\x{200D}\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{1F926}-\x{1F937}]+',
         '', 'g') AS content,
       coalesce(CAST(score AS VARCHAR), '-') AS score,
       coalesce(CAST(thumbs_up_count AS VARCHAR), '-') AS thumbs_up_count,
       coalesce(review_created_version, '-') AS review_created_version,
       coalesce("at", '-') AS "at", coalesce(reply_content, '-') AS reply_content,
       coalesce(replied_at, '-') AS replied_at
FROM d ORDER BY "at", "index"
"""
