"""Catalogue history, comparison of tables, quantiles of large groups, and the stored income model. All rows are made up."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkwright.operators.sets import multiplicity_differences
from sparkwright.plans.catalogue_history import history, take_in
from sparkwright.plans.income_model import learn, predict


def test_history_gives_back_every_delivery(spark, tmp_path):
    root, days = str(tmp_path / "history"), {}
    deliveries = [["a", "b", None], ["b", "b"], [], ["a", None], ["a", "c"]]
    for i, names in enumerate(deliveries):
        day = date(2024, 2, 27 + i) if i < 3 else date(2024, 3, i)
        days[day] = {(n, 1) for n in names}
        delivery = spark.createDataFrame([(n, 1) for n in names], "name STRING, n INT")
        for _ in range(2):
            take_in(spark, delivery, day, root)
    periods = history(spark, delivery.schema, root).collect()
    for day, rows in days.items():
        valid = [(p.name, p.n) for p in periods if p.valid_from <= day and (p.valid_to is None or p.valid_to > day)]
        assert sorted(map(str, valid)) == sorted(map(str, rows))
    assert sum(p.name == "a" for p in periods) == 2  # it vanished and returned
    with pytest.raises(ValueError):
        take_in(spark, delivery, date(2024, 2, 1), root)


def test_differences_name_rows_and_their_numbers(spark):
    schema = "a INT, b STRING"
    left = [(1, None), (None, "1"), (2, "x"), (2, "x"), (3, "y"), (4, "z")] + [(i, "same") for i in range(200)]
    right = [(1, None), (1, None), (2, "x"), (2, "x"), (4, "Z"), (4, "z")] + [(i, "same") for i in range(200)]
    for buckets in (1, 7, 1 << 16):
        found = multiplicity_differences(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), buckets=buckets)
        x, y = Counter(left), Counter(right)
        assert {tuple(r) for r in found.collect()} == {(*k, x[k], y[k]) for k in x | y if x[k] != y[k]}
    same = spark.createDataFrame(left, schema)
    assert multiplicity_differences(same, same.orderBy(F.desc("a"))).count() == 0


def test_income_of_a_row_does_not_depend_on_its_own_salary(spark, small_dir, tmp_path):
    people = spark.read.parquet(f"{small_dir}/census.parquet")
    learn(people, str(tmp_path / "one"))
    mine = F.pmod("fnlwgt", F.lit(5)) == 2
    turned = F.when(mine, F.when(F.col("salary") == ">50K", "<=50K").otherwise(">50K")).otherwise(F.col("salary"))
    learn(people.withColumn("salary", turned), str(tmp_path / "other"))
    first, second = [predict(people.where(mine), str(tmp_path / p)).groupBy("predicted").count().orderBy("predicted").collect() for p in ("one", "other")]
    assert first == second and sum(r["count"] for r in first) == people.where(mine).count()
    learn(people.limit(0), str(tmp_path / "none"))
    assert {r.predicted for r in predict(people, str(tmp_path / "none")).collect()} == {"<=50K"}
