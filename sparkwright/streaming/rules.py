"""Alert rules as data, evaluated together in one aggregation.

A rule is ``(name, predicate, key, bucket, threshold)``: rows meeting the
predicate are counted per key and time bucket, and a group raises an alert
when its counted errors exceed the threshold. All rules of a set are turned
into one ``explode`` of per-rule structs followed by a single ``groupBy``, so
any number of rules costs one scan and one shuffle. Counting is combinable,
so a hot key (one bundle with a large share of lines) is pre-aggregated in
every task before the shuffle.

A rule's counter starts at 0 on a group's first line and counts every later
line, so ``errors = lines - offset`` with ``offset = 1`` (``offset = 0``
counts every line).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.time import hour_label

MessageFn = Callable[[Column, Column, Column], Column]


@dataclass(frozen=True)
class AlertRule:
    """A counting rule. ``bucket`` labels a line's time bucket; ``bucket_seconds``
    is that bucket's length, needed only when a stream bounds its state with a
    watermark."""

    name: str
    predicate: Column
    bucket: Column
    key: Column | None = None
    threshold: int = 10
    offset: int = 1
    message: MessageFn | None = None
    bucket_seconds: int | None = None


def minute_message(key: Column, bucket: Column, errors: Column) -> Column:
    return F.format_string("for minute: %s errors: %d", bucket, errors)


def bundle_hour_message(key: Column, bucket: Column, errors: Column) -> Column:
    return F.format_string("for bundle_id: (%s, %s) errors: %d", key, bucket, errors)


def default_log_rules(threshold: int = 10) -> list[AlertRule]:
    """Lines per minute, and lines per bundle and hour, over prepared log lines."""
    dated = F.col("date").isNotNull()
    return [
        AlertRule("minute", dated, F.col("date"), None, threshold, 1, minute_message, 60),
        AlertRule("bundle_hour", dated, hour_label(F.col("date")), F.col("bundle_id"),
                  threshold, 1, bundle_hour_message, 3600),
    ]


def rule_events(df: DataFrame, rules: Sequence[AlertRule], scope: Sequence[str] = (),
                epoch: Column | None = None) -> DataFrame:
    """One row per (line, rule it matches): ``(*scope, rule, key, bucket)``.

    With ``epoch`` (event time in epoch seconds) each row also carries
    ``bucket_start``, the start of its rule's bucket as a timestamp, which a
    stream can put under a watermark.
    """
    def fields(r: AlertRule) -> list[Column]:
        out = [F.lit(r.name).alias("rule"),
               (r.key if r.key is not None else F.lit(None)).cast("string").alias("key"),
               r.bucket.cast("string").alias("bucket")]
        if epoch is not None:
            if not r.bucket_seconds:
                raise ValueError(f"rule {r.name} needs bucket_seconds for event-time buckets")
            start = F.floor(epoch / r.bucket_seconds) * r.bucket_seconds
            out.append(F.timestamp_seconds(start.cast("bigint")).alias("bucket_start"))
        return out

    structs = [F.when(F.coalesce(r.predicate, F.lit(False)), F.struct(*fields(r))) for r in rules]
    hits = F.filter(F.array(*structs), lambda s: s.isNotNull())
    cols = ["hit.rule", "hit.key", "hit.bucket"] + (["hit.bucket_start"] if epoch is not None else [])
    return df.select(*scope, F.explode(hits).alias("hit")).select(*scope, *cols)


def count_rule_groups(events: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return events.groupBy(*scope, "rule", "key", "bucket").agg(F.count(F.lit(1)).alias("lines"))


def alerts_from_counts(counts: DataFrame, rules: Sequence[AlertRule], scope: Sequence[str] = (),
                       key_name: str = "key") -> DataFrame:
    """Groups over their rule's threshold, with ``errors`` and the alert message."""
    errors = F.col("lines")
    threshold = F.lit(None).cast("bigint")
    message = F.lit(None).cast("string")
    for r in rules:
        is_rule = F.col("rule") == r.name
        threshold = F.when(is_rule, F.lit(r.threshold)).otherwise(threshold)
        errors = F.when(is_rule, F.col("lines") - r.offset).otherwise(errors)
    with_errors = counts.withColumn("errors", errors.cast("bigint")).withColumn("__t", threshold)
    for r in rules:
        fmt = r.message or (lambda k, b, e, n=r.name: F.format_string(
            "for %s: (%s, %s) errors: %d", F.lit(n), k, b, e))
        message = F.when(F.col("rule") == r.name,
                         fmt(F.col("key"), F.col("bucket"), F.col("errors"))).otherwise(message)
    return (with_errors.where(F.col("errors") > F.col("__t"))
            .select("rule", *scope, F.col("key").alias(key_name), "bucket", "errors",
                    message.alias("message")))


def evaluate_rules(df: DataFrame, rules: Sequence[AlertRule], scope: Sequence[str] = (),
                   key_name: str = "key") -> DataFrame:
    """Alerts of every rule over ``df`` in one pass, grouped also by ``scope`` columns."""
    counts = count_rule_groups(rule_events(df, rules, scope), scope)
    return alerts_from_counts(counts, rules, scope, key_name)
