"""Large CSV files read in ranges give the same records as read whole."""

import os

import numpy as np
import pytest

from sparkwright.functions.csv import CSV_WRITE
from sparkwright.sources.csv_types import csv_profile

# Made-up fields with everything that CSV has to quote.
FIELDS = ["a", "", None, 'say "hi"', "two\nlines", "\n", '"\n"', "x,y", " spaced ", "tab\t", "back\\slash", "é日本😀", "CR\rin\r\nfield",
          "NA", "long " * 40 + "\n" + "text" * 30, '"', '""', "\n\n\n", "1.5"]


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    random = np.random.default_rng(6)
    rows = [(str(i), *(FIELDS[k] for k in random.integers(0, len(FIELDS), 3))) for i in range(600)]
    path = str(tmp_path_factory.mktemp("csv") / "export")
    spark.createDataFrame(rows, "id string, a string, b string, `c (x)` string").repartition(2).write.options(**CSV_WRITE).csv(path)
    return path


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_profile_of_wide_files_needs_no_more_expressions(spark, tmp_path):
    names = [f"c{i}" for i in range(40)]
    (tmp_path / "in.csv").write_text("\n".join([",".join(names), ",".join(["1"] * 39 + ["x"]), ",".join(["2"] * 38 + ["", "9"])]))
    profile = csv_profile(spark, str(tmp_path / "in.csv"))
    assert [tuple(r) for r in profile.orderBy("position").collect()] == [
        *[(i + 1, name, "BIGINT", 2, 0) for i, name in enumerate(names[:38])], (39, "c38", "BIGINT", 2, 1), (40, "c39", "STRING", 2, 0)]
    assert _plan(profile).count("RLIKE") < len(names)


def test_profile_of_files_without_records(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b\n")
    assert [tuple(r) for r in csv_profile(spark, str(tmp_path / "in.csv")).orderBy("position").collect()] == [(1, "a", "DOUBLE", 0, 0), (2, "b", "DOUBLE", 0, 0)]
