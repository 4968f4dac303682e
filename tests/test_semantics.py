"""Edge cases of the domain rules, on small rows built here (made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkwright.functions.time import parse_iso_timestamp
from sparkwright.operators.arrays import cross_pairs
from sparkwright.plans import apps, census, logs, rentals, trips
from sparkwright.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows


def test_age_group_bounds(spark):
    ages = [15, 16, 34, 35, 36, 69, 70, 71, 100, 101, None]
    df = spark.createDataFrame([(a,) for a in ages], "age INT")
    got = [r.age_group for r in census.age_groups(df).collect()]
    assert got == [None, "young", "young", None, "adult", "adult", None, "retiree", "retiree",
                   None, None]


def test_occupation_filter_returns_every_occupation(spark):
    df = spark.createDataFrame([("a", 30, 10), ("a", 20, 10), ("b", 60, 40), ("c", None, 40),
                                ("d", 25, 3), (None, 20, 40)],
                               "occupation STRING, age INT, hours_per_week INT")
    got = {r.occupation: (r.mean_age, r.passes) for r in census.occupation_filter(df).collect()}
    assert got == {"a": (25.0, True), "b": (60.0, False), "c": (None, False)}


def test_marriage_counts_keep_null_status(spark):
    df = spark.createDataFrame([(">50K", "Married-civ-spouse"), (">50K", None),
                                (">50K", "Never-married"), ("<=50K", "Married-AF-spouse")],
                               "salary STRING, marital_status STRING")
    assert tuple(census.high_earners_by_marriage(df).first()) == (1, 2)


def test_monthly_metrics_all_null_is_zero(spark):
    df = spark.createDataFrame([(2018, 7, None, -5.0, None, None), (2018, 7, None, 65.0, 3.0, None)],
                               "year INT, month INT, distance_m DOUBLE, duration_sec DOUBLE, "
                               "avg_speed_kmh DOUBLE, air_temperature_c DOUBLE")
    got = trips.monthly_metrics(df).first()
    assert (got.distance_day_m, got.duration_day, got.speed_day, got.temperature) == (0.0, 2.0, 0.1, 0.0)


def test_city_activity_by_id_and_by_name(spark):
    renter = spark.createDataFrame([(1, 10, "Twin", 1), (2, 10, "Twin", 0), (3, 11, "Twin", 1),
                                    (4, 12, "Solo", 0)],
                                   "customer_id BIGINT, city_id BIGINT, city STRING, active INT")
    by_id = [tuple(r) for r in rentals.city_activity(renter).collect()]
    assert by_id == [(11, 1, 0), (10, 1, 1), (12, 0, 1)]
    by_name = [tuple(r) for r in rentals.city_activity_by_customer(renter).collect()]
    assert by_name == [(1, "Twin", 2, 1), (2, "Twin", 2, 1), (3, "Twin", 2, 1), (4, "Solo", 0, 1)]


def test_longest_rented_skips_unreturned(spark):
    film = spark.createDataFrame([(1, "ALPHA", "Drama"), (2, "AXE", None), (3, "BETA", "Drama")],
                                 "film_id BIGINT, title STRING, category STRING")
    inventory = spark.createDataFrame([(100, 1), (200, 2), (300, 3)], "inventory_id BIGINT, film_id BIGINT")
    renter = spark.createDataFrame([(7, "North-Side"), (8, "Plain")], "customer_id BIGINT, city STRING")
    t0 = dt.datetime(2005, 6, 1)
    rental = spark.createDataFrame([
        (1, 100, 7, t0, t0 + dt.timedelta(hours=2)), (2, 100, 7, t0, None),
        (3, 200, 7, t0, t0 + dt.timedelta(hours=2)), (4, 300, 7, t0, t0 + dt.timedelta(hours=9)),
        (5, 100, 8, t0, t0 + dt.timedelta(hours=9)), (6, 200, 7, t0, None)],
        "rental_id BIGINT, inventory_id BIGINT, customer_id BIGINT, rental_date TIMESTAMP_NTZ, "
        "return_date TIMESTAMP_NTZ")
    got = sorted(tuple(r) for r in rentals.longest_rented_category(rental, inventory, film, renter).collect())
    assert got == [("ALPHA", "North-Side", "Drama", 7200), ("AXE", "North-Side", None, 7200)]


def test_top_actors_merge_namesakes(spark):
    actor = spark.createDataFrame([(1, "ANN", "LEE"), (2, "ANN", "LEE"), (3, "BO", "KIM"), (4, "CY", "OX")],
                                  "actor_id BIGINT, first_name STRING, last_name STRING")
    film = spark.createDataFrame([(10, [1, 1, 3, 99]), (11, [2]), (12, [])],
                                 "film_id BIGINT, actor_ids ARRAY<BIGINT>")
    inventory = spark.createDataFrame([(100, 10), (101, 11)], "inventory_id BIGINT, film_id BIGINT")
    rental = spark.createDataFrame([(1, 100), (2, 100), (3, 101)], "rental_id BIGINT, inventory_id BIGINT")
    got = [tuple(r) for r in rentals.top_actors(rental, inventory, film, actor).collect()]
    assert got == [("ANN", "LEE", 3), ("BO", "KIM", 2), ("CY", "OX", 0)]


def test_raw_change_feed_matches_table(spark, sf_dir):
    feed = apps.raw_change_feed_job(spark, sf_dir)
    table = read_table(spark, sf_dir, "ios_apps")
    assert feed.drop("action", "is_update", "row_id").exceptAll(table).count() == 0
    assert table.exceptAll(feed.drop("action", "is_update", "row_id")).count() == 0
    assert feed.where((F.col("action") != "INSERT") | F.col("is_update")).count() == 0
    assert feed.select("row_id").distinct().count() == table.count()


def test_manifest_lists_every_split_month(spark, sf_dir):
    got = trips.manifest_job(spark, sf_dir).collect()
    _, months = duckdb_rows("WITH " + trips.SPLIT_CTE + " SELECT DISTINCT year, month FROM s", sf_dir)
    assert {(r.year, r.month) for r in got} == set(months)
    for r in got:
        prefix = f"/{r.month}-{r.year}/"
        assert r.main.endswith(prefix + "main.csv") and r["return"].endswith(prefix + "return.csv")
        assert r.departure.endswith(prefix + "departure.csv")


def test_rule_set_extra_rule_by_brute_force(spark, sf_dir):
    got = logs.rule_set_job(spark, sf_dir)
    standard = (got.where(F.col("rule") != "country_warning_hour")
                .withColumnRenamed("key", "bundle_id"))
    assert_same_rows(standard, logs.ALERT_STREAM_SQL, sf_dir)
    prepared = logs.prepare_job(spark, sf_dir).collect()
    counts = {}
    for r in prepared:
        if r.date is not None and r.severity is not None and r.severity.strip().lower() == "warning":
            key = (r.log_file, r.country_code, r.date[:13])
            counts[key] = counts.get(key, 0) + 1
    expected = {k: n for k, n in counts.items() if n > 10}
    extra = {(r.log_file, r.key, r.bucket): r.errors
             for r in got.where(F.col("rule") == "country_warning_hour").collect()}
    assert extra == expected


def test_profiles_of_empty_series_are_null(spark):
    from sparkwright.plans import calorie

    empty = spark.createDataFrame([(None,)], "value DOUBLE")
    got = calorie.baseline_profile(empty).first()
    assert all(v is None for v in got)
    assert all(v is None for v in calorie.percentiles_approx(empty).first())


def test_both_station_counts_equal_separate_counts(spark, sf_dir):
    split = trips.month_split(read_table(spark, sf_dir, "bike_trips"))
    both = trips.both_station_counts(split)
    for kind in ("departure", "return"):
        one = trips.counts_of(both, kind)
        two = trips.station_counts(split, f"{kind}_name")
        assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_metrics_divisors(spark):
    df = spark.createDataFrame([(2020, 2, 58.0), (2020, 2, None), (2020, 2, 0.0)],
                               "year INT, month INT, distance_m DOUBLE").selectExpr(
        "*", "2.0 AS duration_sec", "3.0 AS avg_speed_kmh", "CAST(NULL AS DOUBLE) AS air_temperature_c")
    assert trips.monthly_metrics(df, per="calendar_day").first().distance_day_m == 2.0
    got = trips.monthly_metrics(df, per="trip").first()
    assert (got.distance_day_m, got.duration_day, got.temperature) == (29.0, 2.0, 0.0)


def test_trips_jobs_on_an_empty_store(spark, sf_dir):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-")
    empty = read_table(spark, sf_dir, "bike_trips").where("false")
    metrics = trips.publish_job_run(spark, empty, root)
    assert metrics.count() == 0 and metrics.columns[:2] == ["year", "month"]
    assert trips.published_objects(spark, f"{root}/nothing-here").count() == 0


def test_publish_job_twice_gives_same_files_and_tables(spark, small_dir):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-")
    trips_df = read_table(spark, small_dir, "bike_trips")
    first = sorted(tuple(r) for r in trips.publish_job_run(spark, trips_df, root).collect())
    files = sorted((r.path, r.length) for r in trips.published_objects(spark, root).collect())
    second = sorted(tuple(r) for r in trips.publish_job_run(spark, trips_df, root).collect())
    again = sorted((r.path, r.length) for r in trips.published_objects(spark, root).collect())
    assert first == second and files == again and len(files) >= 3
    manifest = spark.read.parquet(f"{root}/_manifest")
    assert manifest.count() == len(first)


def test_a_date_ends_with_its_seconds(spark):
    texts = ["2017-01-01 00:00:00", "2017-01-01T00:00:00", "2017-01-01 00:00:00\n", "\n2017-01-01 00:00:00", "2017-13-01 00:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_timestamp("t").isNotNull().alias("valid")).collect()
    assert [r.valid for r in rows] == [True, True, False, False, False]


def test_largest_hours_are_one_row_without_any_hours(spark):
    for rows in ([], [(None, ">50K")]):
        people = spark.createDataFrame(rows, "hours_per_week int, salary string")
        assert [tuple(r) for r in census.max_hours(people).collect()] == [(None, 0, 0, None)]


def test_pairs_of_a_long_vector_are_an_error(spark):
    cells = spark.createDataFrame([(1, 0, 5), (1, 2, 7)], "matrix_id long, pos long, v long")
    assert {tuple(r) for r in cross_pairs(cells, 3).collect()} == {(1, 0, 0, 5, 5), (1, 0, 2, 5, 7), (1, 2, 0, 7, 5), (1, 2, 2, 7, 7)}
    with pytest.raises(Exception, match="over 2 cells"):
        cross_pairs(cells, 2).collect()
