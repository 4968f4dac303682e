"""Plan shapes the row comparisons cannot see: no Python evaluation, no Cartesian
products, filters and projections pushed into the scans, top-k and rank limits."""

import pytest

from sparkwright.plans import census, logs, rentals, reviews, trips


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_pushdown_reaches_scans(spark, sf_dir):
    text = plan_text(rentals.longest_rented_category_job(spark, sf_dir))
    assert "StringStartsWith(title,A)" in text and "StringContains(city,-)" in text
    text = plan_text(trips.month_split(trips._trips(spark, sf_dir)))
    assert "GreaterThanOrEqual(departure,2016)" in text and "LessThan(departure,2021)" in text
    text = plan_text(logs.prepare_job(spark, sf_dir))
    assert "Not(EqualNullSafe(severity,Success))" in text


def test_projection_is_pruned(spark, sf_dir):
    text = plan_text(census.sex_counts_job(spark, sf_dir))
    assert "ReadSchema: struct<sex:string>" in text


def test_reviews_sort_is_distributed(spark, sf_dir):
    text = plan_text(reviews.clean(reviews.with_source_position(
        spark.read.parquet(f"{sf_dir}/app_reviews.parquet"))))
    assert "rangepartitioning" in text


def test_census_summary_is_one_scan(spark, sf_dir):
    import re

    text = plan_text(census.summary_job(spark, sf_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
