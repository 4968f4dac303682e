"""City-bike trips: monthly split, per-month artifacts, gated catalogue and metrics.

The store under a root ``R`` holds, per month ``M-YYYY`` (month not
zero-padded): ``main.csv`` (the month's trips), ``departure.csv`` and
``return.csv`` (trip counts per station). ``R/_manifest`` and ``R/_metrics``
are tables keyed by ``(year, month)``; an upsert replaces a month's whole item.

Every step handles all months in one Spark job; nothing loops over months
with its own scan. ``main.csv`` is a folder of part files, so a large month is
written by many tasks; the two count artifacts are plain files.
"""

from __future__ import annotations

import functools
import hashlib
import operator
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkwright.functions.paths import period_key, period_uri, split_period_key
from sparkwright.functions.time import parse_iso_timestamp
from sparkwright.operators.aggregates import describe_large_groups
from sparkwright.operators.sets import multiplicity_differences
from sparkwright.session import checkpoint_root, path_exists
from sparkwright.sinks.files import keyed_upsert, month_fingerprints, publish_monthly
from sparkwright.sources.files import EXPORT_NA_VALUES, csv_scan, file_listing, month_files_scan
from sparkwright.sources.tables import read_table
from sparkwright.streaming.gate import completeness_gate, start_gate

FIRST_YEAR, LAST_YEAR = 2016, 2020
MAIN, DEPARTURE, RETURN = "main.csv", "departure.csv", "return.csv"
TRIP_COLUMNS = ["return_time", "departure_id", "departure_name", "return_id", "return_name",
                "distance_m", "duration_sec", "avg_speed_kmh", "departure_latitude",
                "departure_longitude", "return_latitude", "return_longitude", "air_temperature_c"]
MAIN_DDL = ("departure TIMESTAMP_NTZ, return_time STRING, departure_id BIGINT, "
            "departure_name STRING, return_id BIGINT, return_name STRING, distance_m DOUBLE, "
            "duration_sec DOUBLE, avg_speed_kmh DOUBLE, departure_latitude DOUBLE, "
            "departure_longitude DOUBLE, return_latitude DOUBLE, return_longitude DOUBLE, "
            "air_temperature_c DOUBLE")
# Headings of the original trips export where they differ from the column names.
EXPORT_HEADINGS = {"distance_m": "distance (m)", "duration_sec": "duration (sec.)",
                   "avg_speed_kmh": "avg_speed (km/h)", "air_temperature_c": "Air temperature (degC)"}
# The published "daily averages" divide month sums by a fixed 30 days.
DAYS_PER_MONTH = 30


def month_split(trips: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                months: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Trips with a parseable departure in ``first_year..last_year``, with year and month.

    ``months``, pairs of year and month, keeps only theirs, and the scan skips the rest.
    """
    text = F.col("departure")
    # ISO text sorts like time, so this range test is exact for valid texts and
    # reaches the Parquet scan as a pushed filter (row groups can be skipped).
    in_years = (text >= f"{first_year:04d}") & (text < f"{last_year + 1:04d}")
    if months is not None:
        in_years = functools.reduce(operator.or_, (text.startswith(f"{y:04d}-{m:02d}-") for y, m in months), F.lit(False)) & in_years
    parsed = (trips.where(in_years)
              .withColumn("departure", parse_iso_timestamp(text))
              .where(F.col("departure").isNotNull()))
    dated = parsed.select(F.year("departure").alias("year"), F.month("departure").alias("month"),
                          "departure", *TRIP_COLUMNS)
    return dated.where(F.col("year").between(first_year, last_year))


def station_counts(split: DataFrame, station: str) -> DataFrame:
    """Trips per departure month and ``station`` column, NULL station its own group."""
    return split.groupBy("year", "month", station).agg(F.count(F.lit(1)).alias("count"))


def both_station_counts(split: DataFrame) -> DataFrame:
    """Departure and return station counts from one scan and one aggregate.

    Each trip contributes ``("departure", departure_name)`` and
    ``("return", return_name)``; a single ``groupBy(year, month, kind,
    station)`` then yields both reports (NULL stations stay their own group).
    """
    pairs = F.array(F.struct(F.lit("departure").alias("kind"), F.col("departure_name").alias("station")),
                    F.struct(F.lit("return").alias("kind"), F.col("return_name").alias("station")))
    return (split.select("year", "month", F.explode(pairs).alias("p"))
            .groupBy("year", "month", "p.kind", "p.station")
            .agg(F.count(F.lit(1)).alias("count")))


def station_balance(split: DataFrame) -> DataFrame:
    """Departures, returns and returns minus departures per departure month and station.

    Bikes pile up where ``net`` is positive and run out where it is negative.
    """
    kinds = both_station_counts(split)
    departures, returns = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("count"))), F.lit(0))
                           for kind in ("departure", "return")]
    return kinds.groupBy("year", "month", "station").agg(
        departures.alias("departures"), returns.alias("returns"), (returns - departures).alias("net"))


def rebalancing_plan(split: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at midnight to serve the whole day.

    A trip takes a bike at its departure and brings one at its return, each on
    its own day. Events are first counted per second, so a station's day has at
    most 86,400 rows, however many trips it has.
    """
    events = F.array(F.struct(F.col("departure_name").alias("station"), F.col("departure").alias("at"), F.lit(True).alias("taken")),
                     F.struct(F.col("return_name").alias("station"), parse_iso_timestamp("return_time").alias("at"), F.lit(False).alias("taken")))
    seconds = (split.select(F.explode(events).alias("e")).where("e.station is not null and e.at is not null")
               .groupBy("e.station", "e.at").agg(F.count_if("e.taken").alias("departures"), F.count_if(~F.col("e.taken")).alias("returns"))
               .withColumn("day", F.col("at").cast("date")))
    since_midnight = Window.partitionBy("day", "station").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    excess = F.sum(F.col("departures") - F.col("returns")).over(since_midnight)
    return seconds.withColumn("excess", excess).groupBy("day", "station").agg(
        F.sum("departures").alias("departures"), F.sum("returns").alias("returns"),
        F.greatest(F.max("excess"), F.lit(0)).alias("bikes_needed"), F.greatest(-F.min("excess"), F.lit(0)).alias("docks_needed"))


def counts_of(both: DataFrame, kind: str) -> DataFrame:
    return (both.where(F.col("kind") == kind)
            .select("year", "month", F.col("station").alias(f"{kind}_name"), "count"))


def monthly_metrics(split: DataFrame, per: int | str = DAYS_PER_MONTH) -> DataFrame:
    """Month sums of distance, duration, speed and temperature divided by ``per``.

    ``per`` is a fixed number of days (30 by default, the published figure),
    ``"calendar_day"`` (the month's real length) or ``"trip"`` (a mean over the
    month's trips with a value). NULLs are skipped; an all-NULL month gives 0.
    """
    if per == "calendar_day":
        days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    elif per == "trip":
        days = None
    elif isinstance(per, (int, float)):
        days = F.lit(per)
    else:
        raise ValueError(f"unknown divisor: {per}")

    def metric(col, name):
        if days is None:
            return F.coalesce(F.avg(col), F.lit(0.0)).alias(name)
        return (F.coalesce(F.sum(col), F.lit(0.0)) / days).alias(name)
    return split.groupBy("year", "month").agg(
        metric("distance_m", "distance_day_m"), metric("duration_sec", "duration_day"),
        metric("avg_speed_kmh", "speed_day"), metric("air_temperature_c", "temperature"))


def manifest(ready_periods: DataFrame, root: str) -> DataFrame:
    """Locations of the three files of each ready period."""
    root = root.rstrip("/")
    return ready_periods.select(
        "year", "month", period_uri(root, "year", "month", MAIN).alias("main"),
        period_uri(root, "year", "month", RETURN).alias("return"),
        period_uri(root, "year", "month", DEPARTURE).alias("departure"))


def published_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every published object under the monthly prefixes: period, artifact and part file."""
    listing = file_listing(spark, root)
    object_key = F.regexp_extract("path", r"/([0-9]{1,2}-[0-9]{4}/[^/]+)(?:/[^/]+)?$", 1)
    year, month, artifact = split_period_key(object_key)
    return (listing.select(year.alias("year"), month.alias("month"), artifact.alias("artifact"),
                           "path", "length")
            .where(F.col("year").isNotNull()))


def arrived_keys(objects: DataFrame) -> DataFrame:
    """One object key ``M-YYYY/<artifact>`` per published artifact (part files merged)."""
    return (objects.select(period_key("year", "month", F.col("artifact")).alias("object_key"))
            .distinct())


def in_months_of(rows: DataFrame, split: DataFrame) -> DataFrame:
    """The rows of the months that ``split`` holds; a store may keep older ones."""
    return rows.join(split.select("year", "month").distinct(), ["year", "month"], "left_semi")


def publish(split: DataFrame, root: str) -> None:
    """Write ``main.csv``, ``departure.csv`` and ``return.csv`` for every month in ``split``.

    The two count artifacts come from one aggregate, kept for both writes (it
    holds one row per month and station, not per trip); the three artifacts
    are published concurrently.
    """
    both = both_station_counts(split).persist()
    try:
        # The three artifacts are independent: their jobs run side by side.
        with ThreadPoolExecutor(max_workers=3) as pool:
            jobs = [pool.submit(publish_monthly, split, root, MAIN),
                    pool.submit(publish_monthly, counts_of(both, "departure"), root, DEPARTURE,
                                one_file_per_month=True),
                    pool.submit(publish_monthly, counts_of(both, "return"), root, RETURN,
                                one_file_per_month=True)]
            for job in jobs:
                job.result()
    finally:
        both.unpersist()


def publish_job_run(spark: SparkSession, trips: DataFrame, root: str) -> DataFrame:
    """End to end: split, publish, gate on what is published, upsert manifest and metrics.

    Metrics are computed from each month's published main file, read back in
    one scan of the whole store. Returns the metrics table after the run.
    """
    split = month_split(trips)
    publish(split, root)
    # One row per released month, listed once and shared by both upserts.
    ready = in_months_of(completeness_gate(arrived_keys(published_objects(spark, root)))
                         .where("ready").select("year", "month"), split).persist()
    try:
        ready.count()
        main_rows = month_files_scan(spark, root, MAIN, MAIN_DDL)
        metrics = monthly_metrics(main_rows.join(ready, ["year", "month"], "left_semi"))
        with ThreadPoolExecutor(max_workers=2) as pool:
            jobs = [pool.submit(keyed_upsert, manifest(ready, root), f"{root}/_manifest",
                                one_file_per_key=True),
                    pool.submit(keyed_upsert, metrics, f"{root}/_metrics", one_file_per_key=True)]
            for job in jobs:
                job.result()
    finally:
        ready.unpersist()
    return in_months_of(read_keyed(spark, f"{root}/_metrics", metrics.schema), split)


def publish_audit(split: DataFrame, root: str) -> DataFrame:
    """Trips that the monthly files under ``root`` hold more or less often than ``split``.

    One row per distinct trip, with its number in both; none if nothing was lost or repeated.
    """
    files = month_files_scan(split.sparkSession, root, MAIN, MAIN_DDL)
    return multiplicity_differences(split, files, "source_rows", "file_rows")


def split_export(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Split the original trips CSV at ``path`` into ``root/M-YYYY/main.csv``, headings kept.

    Returns the split trips as read back, with the library's column names.
    """
    trips = csv_scan(spark, path, MAIN_DDL.replace("departure TIMESTAMP_NTZ", "departure STRING"),
                     EXPORT_NA_VALUES, multi_line=True)
    split = month_split(trips).withColumnsRenamed(EXPORT_HEADINGS)
    # One row for each month, read here: they also tell which months to read back, without parsing the export again.
    found = month_fingerprints(split)
    months = spark.createDataFrame(found.collect(), found.schema)
    publish_monthly(split, root, MAIN, fingerprints=months)
    return in_months_of(month_files_scan(spark, root, MAIN, MAIN_DDL), months)


def release_on_arrival(notifications: DataFrame, split: DataFrame, root: str,
                       of_months: Callable[[list[tuple[int, int]]], DataFrame] | None = None) -> DataFrame:
    """Release each month once storage notifications named its three files.

    The stream of ``notifications`` keeps which files arrived for each month. A
    micro-batch writes the manifest entry and the metrics of the months that it
    completes, and the months still waiting to ``root/_waiting``. Metrics are
    written last and mark a month as released, so a stopped run repeats at most
    the same replacement. ``of_months`` gives the trips of some months where
    that takes less than searching all of ``split``. Returns manifest and
    metrics of the released months.
    """
    spark, gate_path = split.sparkSession, f"{root}/_gate"
    manifest_path, metrics_path = f"{root}/_manifest", f"{root}/_metrics"
    metrics_schema = monthly_metrics(split).schema

    def release(changed: DataFrame) -> None:
        gate = spark.read.schema(changed.schema).parquet(gate_path)
        gate.where(~F.col("ready")).write.mode("overwrite").parquet(f"{root}/_waiting")
        ready = changed.where("ready").select("year", "month")
        if path_exists(spark, metrics_path):
            ready = ready.join(read_keyed(spark, metrics_path, metrics_schema), ["year", "month"], "left_anti")
        # A row per month: read here, for the tables it is compared with change below.
        months = [tuple(r) for r in ready.collect()]
        if months:
            new = spark.createDataFrame(months, "year INT, month INT")
            keyed_upsert(manifest(new, root), manifest_path, one_file_per_key=True)
            trips = of_months(months) if of_months else split.join(F.broadcast(new), ["year", "month"], "left_semi")
            keyed_upsert(monthly_metrics(trips), metrics_path, one_file_per_key=True)

    start_gate(notifications, gate_path, f"{root}/_checkpoint", on_change=release).awaitTermination()
    entries = manifest(spark.createDataFrame([], "year INT, month INT"), root)
    if not path_exists(spark, metrics_path):
        return entries.join(spark.createDataFrame([], metrics_schema), ["year", "month"])
    return (read_keyed(spark, manifest_path, entries.schema)
            .join(read_keyed(spark, metrics_path, metrics_schema), ["year", "month"]))


def read_keyed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A ``(year, month)``-keyed table, keys first; ``schema`` makes an empty table readable."""
    df = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    rest = [c for c in df.columns if c not in ("year", "month")]
    return df.select(F.col("year").cast("int"), F.col("month").cast("int"), *rest)


# Runners -----------------------------------------------------------------------

def store_root(spark: SparkSession, job: str, base_dir: str) -> str:
    """A stable store folder per job and table folder, so reruns update it in place
    and different jobs never write the same folder."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/sparkwright/{job}/{tag}"


def _trips(spark, base_dir):
    return read_table(spark, base_dir, "bike_trips")


def month_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each month's dataset to ``M-YYYY/main.csv`` and return the split rows read back."""
    root = store_root(spark, "trips_month_split", base_dir)
    split = month_split(_trips(spark, base_dir))
    publish_monthly(split, root, MAIN)
    scanned = in_months_of(month_files_scan(spark, root, MAIN, MAIN_DDL), split)
    return scanned.select("year", "month", "departure", *TRIP_COLUMNS)


def month_files_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = store_root(spark, "trips_month_files_scan", base_dir)
    split = month_split(_trips(spark, base_dir))
    publish_monthly(split, root, MAIN)
    return in_months_of(month_files_scan(spark, root, MAIN, MAIN_DDL), split).select(
        "year", "month", "departure", "departure_name", "return_name", "distance_m",
        "duration_sec", "avg_speed_kmh", "air_temperature_c")


def departure_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = station_counts(month_split(_trips(spark, base_dir)), "departure_name")
    publish_monthly(counts, store_root(spark, "trips_departure_counts", base_dir), DEPARTURE,
                    one_file_per_month=True)
    return counts


def return_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = station_counts(month_split(_trips(spark, base_dir)), "return_name")
    publish_monthly(counts, store_root(spark, "trips_return_counts", base_dir), RETURN,
                    one_file_per_month=True)
    return counts


def station_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_balance(month_split(_trips(spark, base_dir)))


def duration_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, quartiles and extremes of the trip duration for each departure station."""
    return describe_large_groups(month_split(_trips(spark, base_dir)), ["departure_name"], "duration_sec")


def rebalancing_plan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rebalancing_plan(month_split(_trips(spark, base_dir)))


def monthly_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{store_root(spark, 'trips_metrics', base_dir)}/_metrics"
    split = month_split(_trips(spark, base_dir))
    metrics = monthly_metrics(split)
    keyed_upsert(metrics, path, one_file_per_key=True)
    return in_months_of(read_keyed(spark, path, metrics.schema), split)


def manifest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = store_root(spark, "trips_manifest", base_dir)
    split = month_split(_trips(spark, base_dir))
    publish(split, root)
    ready = in_months_of(completeness_gate(arrived_keys(published_objects(spark, root)))
                         .where("ready").select("year", "month"), split)
    rows = manifest(ready, root)
    keyed_upsert(rows, f"{root}/_manifest", one_file_per_key=True)
    return in_months_of(read_keyed(spark, f"{root}/_manifest", rows.schema), split)


def publish_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_job_run(spark, _trips(spark, base_dir),
                           store_root(spark, "trips_publish", base_dir))


def published_object_listing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = store_root(spark, "trips_object_listing", base_dir)
    publish(month_split(_trips(spark, base_dir)), root)
    return published_objects(spark, root)


# Reference SQL (DuckDB dialect) -------------------------------------------------

SPLIT_CTE = """
s AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         d AS departure, * EXCLUDE (departure, d)
  FROM (SELECT *, CASE WHEN regexp_full_match(departure,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_cast(departure AS TIMESTAMP) END AS d FROM bike_trips)
  WHERE d IS NOT NULL AND year(d) BETWEEN 2016 AND 2020)
"""

MONTH_SPLIT_SQL = "WITH " + SPLIT_CTE + " SELECT * FROM s"

MONTH_FILES_SCAN_SQL = "WITH " + SPLIT_CTE + """
SELECT year, month, departure, departure_name, return_name, distance_m, duration_sec,
       avg_speed_kmh, air_temperature_c FROM s
"""

DEPARTURE_COUNTS_SQL = "WITH " + SPLIT_CTE + """
SELECT year, month, departure_name, count(*) AS count FROM s GROUP BY ALL
"""

RETURN_COUNTS_SQL = "WITH " + SPLIT_CTE + """
SELECT year, month, return_name, count(*) AS count FROM s GROUP BY ALL
"""

STATION_BALANCE_SQL = "WITH " + SPLIT_CTE + """
SELECT year, month, station, count(*) FILTER (kind = 'd') AS departures,
       count(*) FILTER (kind = 'r') AS returns, returns - departures AS net
FROM (SELECT year, month, departure_name AS station, 'd' AS kind FROM s
      UNION ALL SELECT year, month, return_name, 'r' FROM s)
GROUP BY year, month, station
"""

MONTHLY_METRICS_SQL = "WITH " + SPLIT_CTE + """
SELECT year, month, coalesce(sum(distance_m), 0) / 30 AS distance_day_m,
       coalesce(sum(duration_sec), 0) / 30 AS duration_day,
       coalesce(sum(avg_speed_kmh), 0) / 30 AS speed_day,
       coalesce(sum(air_temperature_c), 0) / 30 AS temperature
FROM s GROUP BY year, month
"""

PUBLISH_JOB_SQL = MONTHLY_METRICS_SQL

REBALANCING_PLAN_SQL = "WITH " + SPLIT_CTE + """,
e AS (SELECT departure_name AS station, departure AS t, 1 AS n FROM s
      UNION ALL
      SELECT return_name, CASE WHEN regexp_full_match(return_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                               THEN try_cast(return_time AS TIMESTAMP) END, -1 FROM s),
x AS (SELECT CAST(t AS DATE) AS day, station, n,
             sum(n) OVER (PARTITION BY CAST(t AS DATE), station ORDER BY t RANGE UNBOUNDED PRECEDING) AS excess
      FROM e WHERE station IS NOT NULL AND t IS NOT NULL)
SELECT day, station, count(*) FILTER (n = 1) AS departures, count(*) FILTER (n = -1) AS returns,
       greatest(max(excess), 0) AS bikes_needed, greatest(-min(excess), 0) AS docks_needed
FROM x GROUP BY day, station
"""

DURATION_PROFILE_SQL = "WITH " + SPLIT_CTE + """
SELECT departure_name, count(duration_sec) AS count, avg(duration_sec) AS mean, stddev_samp(duration_sec) AS std,
       min(duration_sec) AS min, quantile_cont(duration_sec, 0.25) AS p25, quantile_cont(duration_sec, 0.5) AS p50,
       quantile_cont(duration_sec, 0.75) AS p75, max(duration_sec) AS max
FROM s GROUP BY departure_name
"""
