"""Rules with their own state, over lines that arrive in any order and several runs."""

import random

from pyspark.sql import functions as F

from sparkwright.plans import logs
from sparkwright.streaming.line_rules import LineRule, run_line_rules

LINE = "session_id string, date double, severity string"


class Gap:
    """A rule written as a user would: pauses of more than ten seconds between a key's lines."""

    last = None

    def update(self, at, value):
        before, self.last = self.last, at
        return [(before, at, 2)] if before is not None and at - before > 10 else []

    def report(self):
        return []


def plain_streaks(lines):
    found = []
    for session in {s for s, d, _ in lines if s is not None and d is not None}:
        run = []
        own = sorted((d, v != "Success") for s, d, v in lines if s == session and d is not None)
        for at, error in [*own, (None, False)]:
            if error:
                run.append(at)
            else:
                found += [(session, run[0], run[-1], len(run))] if len(run) >= 3 else []
                run = []
    return sorted(found)


def test_streaks_over_late_files_and_restarts(spark, tmp_path):
    # Made-up log lines, shuffled over the files.
    chance = random.Random(3)
    lines = [(chance.choice(["a", "b", "c", "d", None]), chance.choice([None, *map(float, range(40))]),
              chance.choice(["Success", "Error", "Error", "success", None])) for _ in range(300)]
    lines += [("late", 1.0, "Error"), ("late", 2.0, "Error"), ("late", 4.0, "Error")]
    parted = [("late", 3.0, "Success")]  # arrives last and parts the streak
    (tmp_path / "in").mkdir()
    for n, some in enumerate([lines[:100], lines[100:], parted, []]):
        spark.createDataFrame(some, LINE).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(LINE).parquet(str(tmp_path / "in"))
        got = sorted(map(tuple, logs.error_streaks(stream, str(tmp_path / "state")).collect()))
        seen = (lines[:100], lines, lines + parted, lines + parted)[n]
        assert got == plain_streaks(seen)
    assert not any(r[0] == "late" for r in got) and len(got) > 5


def test_several_rules_run_in_one_pass(spark, tmp_path):
    path = str(tmp_path / "in")
    spark.createDataFrame([("a", 1.0, "x"), ("a", 30.0, "y"), ("a", 35.0, "x"), ("b", 50.0, "x")], LINE).write.parquet(path)
    rules = [LineRule("pause of a session", F.col("session_id"), F.col("date"), F.lit(None), Gap),
             LineRule("pause of a severity", F.col("severity"), F.col("date"), F.lit(None), Gap)]
    got = run_line_rules(spark.readStream.schema(LINE).parquet(path), rules, str(tmp_path / "state"))
    assert {tuple(r) for r in got.collect()} == {("pause of a session", "a", 1.0, 30.0, 2), ("pause of a severity", "x", 1.0, 35.0, 2),
                                                 ("pause of a severity", "x", 35.0, 50.0, 2)}
