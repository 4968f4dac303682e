"""Approximate percentiles within their rank tolerance; layered loads that only add new rows."""

import bisect
import math
import tempfile

from pyspark.sql import functions as F

from sparkwright.plans import apps, calorie, census
from sparkwright.sources.tables import read_table
from tests.compare import assert_same_rows


def _rank_ok(sorted_values, value, q, tolerance=0.01):
    n = len(sorted_values)
    exact = math.ceil(q * n)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    return value in sorted_values and lo - tolerance * n <= exact <= hi + tolerance * n


def test_calorie_percentiles_within_rank_tolerance(spark, sf_dir):
    values = sorted(r.value for r in read_table(spark, sf_dir, "events")
                    .where("value IS NOT NULL").select("value").collect())
    got = calorie.percentiles_approx_job(spark, sf_dir).first()
    assert _rank_ok(values, got.p4, 0.04) and _rank_ok(values, got.p50, 0.5)


def test_census_age_quartiles_within_rank_tolerance(spark, sf_dir):
    people = read_table(spark, sf_dir, "census")
    groups = (people.where("race IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL")
              .groupBy("race", "sex").agg(F.sort_array(F.collect_list("age")).alias("ages")))
    ages = {(r.race, r.sex): r.ages for r in groups.collect()}
    got = census.age_percentiles_approx_job(spark, sf_dir).collect()
    assert {(r.race, r.sex) for r in got} == set(ages)
    for r in got:
        a = ages[(r.race, r.sex)]
        assert _rank_ok(a, r.p25, 0.25) and _rank_ok(a, r.p50, 0.5) and _rank_ok(a, r.p75, 0.75)


def test_layered_load_matches_catalogue_and_is_incremental(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="run-")
    catalogue = read_table(spark, sf_dir, "ios_apps")
    master = apps.layered_load(spark, catalogue, root)
    fixed = [c for c in master.columns if "ROW_ID" not in c]
    assert_same_rows(master.select(*fixed), apps.LAYERED_LOAD_COLUMNS_SQL, sf_dir)
    for col in ("METADATA_ROW_ID_RAW", "METADATA_ROW_ID_STAGE"):
        ids = master.select(col)
        assert ids.distinct().count() == master.count()
        assert ids.where(F.col(col).rlike("^[0-9a-f]{40}$")).count() == master.count()
    before = {r.METADATA_ROW_ID_RAW for r in master.select("METADATA_ROW_ID_RAW").collect()}

    again = apps.layered_load(spark, catalogue, root)
    assert again.count() == master.count()
    assert {r.METADATA_ROW_ID_RAW for r in again.select("METADATA_ROW_ID_RAW").collect()} == before

    # Made-up catalogue row for the test.
    extra = catalogue.limit(1).withColumn("_id", F.lit("new-app-for-test"))
    grown = apps.layered_load(spark, catalogue.unionByName(extra), root)
    assert grown.count() == master.count() + 1
    assert grown.where(F.col("ID") == "new-app-for-test").count() == 1

    rebuilt = apps.layered_load(spark, catalogue, root, full_refresh=True)
    assert rebuilt.count() == master.count()
    assert {r.METADATA_ROW_ID_RAW for r in rebuilt.select("METADATA_ROW_ID_RAW").collect()} == before


def test_layered_load_of_an_empty_catalogue(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="run-")
    empty = read_table(spark, sf_dir, "ios_apps").where("false")
    master = apps.layered_load(spark, empty, root)
    assert master.count() == 0 and len(master.columns) == 25
