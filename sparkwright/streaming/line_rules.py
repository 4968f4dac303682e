"""Alert rules with a state of their own, for what counting can't express.

A rule sees the lines of each of its keys in time order, one by one, and keeps
whatever it needs in a Python object: ``update`` takes the next line, ``report``
ends the key's lines, and both may return alerts. All rules run in one pass.

Lines may arrive in any order and hours late. The stream therefore stores the
few values that rules need of a line, in buckets of keys, and plays the lines
of the buckets that a batch adds to again. Their alerts replace the earlier
ones, so storage holds each alert once, and a batch that runs again after a
restart writes the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkwright.session import path_exists

BUCKETS = 64
LINES = "rule STRING, key STRING, at DOUBLE, value BIGINT, bucket INT, batch_id BIGINT"
ALERTS = "rule STRING, key STRING, started DOUBLE, ended DOUBLE, lines BIGINT"

#: First and last time of the lines that an alert is about, and their number.
Alert = tuple[float, float, int]


class LineState(Protocol):
    """What a rule knows of one key."""

    def update(self, at: float, value: int | None) -> Iterable[Alert]: ...

    def report(self) -> Iterable[Alert]: ...


@dataclass(frozen=True)
class LineRule:
    """``key``, ``at`` and ``value`` are taken from a line; lines without a key or time are left out.

    Lines of equal time come by their value, smallest first. ``start`` makes a
    key's state.
    """

    name: str
    key: Column
    at: Column
    value: Column
    start: Callable[[], LineState]


class Streak:
    """Unbroken runs of lines with value 1, from ``least`` lines on."""

    def __init__(self, least: int):
        self.least, self.run = least, None

    def update(self, at: float, value: int | None) -> Iterable[Alert]:
        if value == 1:
            self.run = (self.run[0], at, self.run[2] + 1) if self.run else (at, at, 1)
            return ()
        ended, self.run = self.report(), None
        return ended

    def report(self) -> Iterable[Alert]:
        return (self.run,) if self.run and self.run[2] >= self.least else ()


def rule_lines(lines: DataFrame, rules: Sequence[LineRule]) -> DataFrame:
    """One row per line and rule that sees it: ``rule, key, at, value, bucket``."""
    seen = F.array(*(F.struct(F.lit(r.name).alias("rule"), r.key.cast("string").alias("key"), r.at.cast("double").alias("at"),
                              r.value.cast("bigint").alias("value")) for r in rules))
    return (lines.select(F.inline(F.filter(seen, lambda s: s["key"].isNotNull() & s["at"].isNotNull())))
            .withColumn("bucket", F.pmod(F.hash("rule", "key"), F.lit(BUCKETS))))


def play(lines: DataFrame, rules: Sequence[LineRule]) -> DataFrame:
    """The alerts of all ``rules`` over ``lines``, as ``rule_lines`` gives them.

    Each key's lines pass by in order and are never held together.
    """
    starts = {r.name: r.start for r in rules}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, state = None, None
        for batch in batches:
            found = []
            for rule, key, at, value in zip(*(batch[c].to_pylist() for c in ("rule", "key", "at", "value"))):
                if (rule, key) != of:
                    if state:
                        found += [(*of, *alert) for alert in state.report()]
                    of, state = (rule, key), starts[rule]()
                found += [(*of, *alert) for alert in state.update(at, value)]
            yield rows(found)
        yield rows([(*of, *alert) for alert in state.report()] if state else [])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        names, types = ("rule", "key", "started", "ended", "lines"), (pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64())
        columns = zip(*found) if found else ((),) * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    ordered = lines.select("rule", "key", "at", "value").repartition("rule", "key").sortWithinPartitions("rule", "key", "at", "value")
    return ordered.mapInArrow(run, ALERTS)


def start_line_rules(lines: DataFrame, rules: Sequence[LineRule], root: str, processing_time: str | None = None) -> StreamingQuery:
    """Start the ``rules`` over a stream of ``lines``; lines, alerts and progress are kept under ``root``.

    ``processing_time`` (such as ``"1 minute"``) keeps the query running as a
    service; without it, it processes what is available and stops.
    """
    spark = lines.sparkSession

    def batch(df: DataFrame, batch_id: int) -> None:
        # A bucket's rows meet before the write, so that it gets few files; large buckets are split again.
        (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).hint("rebalance", "bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id").parquet(f"{root}/lines"))
        stored = spark.read.schema(LINES).parquet(f"{root}/lines")
        changed = [r.bucket for r in stored.where(F.col("batch_id") == batch_id).select("bucket").distinct().collect()]  # BUCKETS at most
        if changed:
            alerts = play(stored.where(F.col("bucket").isin(changed)), rules).withColumn("bucket", F.pmod(F.hash("rule", "key"), F.lit(BUCKETS)))
            # An empty row for each bucket: one whose last alert is gone must be replaced too.
            empty = spark.createDataFrame([(None,) * 5 + (b,) for b in changed], ALERTS + ", bucket INT")
            (alerts.union(empty).hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket").parquet(f"{root}/alerts"))

    writer = rule_lines(lines, rules).writeStream.foreachBatch(batch).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def run_line_rules(lines: DataFrame, rules: Sequence[LineRule], root: str) -> DataFrame:
    """Run the ``rules`` over the available lines; returns all alerts so far: ``rule, key, started, ended, lines``."""
    start_line_rules(lines, rules, root).awaitTermination()
    spark = lines.sparkSession
    if not path_exists(spark, f"{root}/alerts"):  # no lines yet
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts").where("rule is not null").drop("bucket")
