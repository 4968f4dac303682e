"""Alert streams over arriving log lines.

* Both scopes keep one counter per ``(rule, key, bucket)``, and the per-file
  scope one for each file, in the state store and emit updated counters each
  batch (update mode). Lines of one log file may so arrive in several part
  files and batches. Late lines still
  reach their own bucket, since no watermark discards them; the state grows
  with the number of buckets (time span times keys), not with line volume.

Output rows are written to a table partitioned by ``batch_id`` with dynamic
partition overwrite, so a replayed batch rewrites its own partition. Counters
only grow, so the final alert of a group is its largest count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkwright.sinks.files import ensure_table
from sparkwright.streaming.rules import (
    AlertRule,
    alerts_from_counts,
    count_rule_groups,
    evaluate_rules,
    rule_events,
)


def _write_batch(df: DataFrame, batch_id: int, output: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(output))


def _ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create the (empty, batch-partitioned) output table on the first run only."""
    full = StructType(schema.fields + StructType.fromDDL("batch_id BIGINT").fields)
    ensure_table(spark, path, full, partition_by=["batch_id"])


def _read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    full = StructType(schema.fields + StructType.fromDDL("batch_id BIGINT").fields)
    return spark.read.schema(full).parquet(path)


def _trigger(writer, processing_time: str | None):
    return (writer.trigger(processingTime=processing_time) if processing_time
            else writer.trigger(availableNow=True))


def start_file_alerts(prepared: DataFrame, rules: Sequence[AlertRule], checkpoint: str,
                      output: str, scope: Sequence[str] = ("log_file",),
                      key_name: str = "bundle_id",
                      processing_time: str | None = None) -> StreamingQuery:
    """Start a per-file alert stream writing into ``output``; returns the running query.

    ``processing_time`` (e.g. ``"1 minute"``) keeps it running as a service;
    without it the query processes what is available and stops.
    """
    spark = prepared.sparkSession
    result_schema = file_alert_schema(prepared, rules, scope, key_name)
    _ensure_table(spark, output, result_schema)

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(alerts_from_counts(df, rules, scope, key_name), batch_id, output)

    counts = count_rule_groups(rule_events(prepared, rules, scope), scope)
    writer = (counts.writeStream.outputMode("update").foreachBatch(batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, processing_time).start()


def file_alert_schema(prepared: DataFrame, rules: Sequence[AlertRule],
                      scope: Sequence[str] = ("log_file",), key_name: str = "bundle_id") -> StructType:
    spark = prepared.sparkSession
    return evaluate_rules(spark.createDataFrame([], prepared.schema), rules, scope, key_name).schema


def read_file_alerts(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """Current alerts of a per-file alert stream: each group's largest count so far."""
    groups = [c for c in schema.names if c not in ("errors", "message")]
    return (_read_output(spark, output, schema).groupBy(*groups)
            .agg(F.max_by(F.struct("errors", "message"), "errors").alias("top"))
            .select(*[F.col(f"top.{c}") if c in ("errors", "message") else F.col(c) for c in schema.names]))


def run_file_alerts(prepared: DataFrame, rules: Sequence[AlertRule], checkpoint: str,
                    output: str, scope: Sequence[str] = ("log_file",),
                    key_name: str = "bundle_id") -> DataFrame:
    """Run a per-file alert stream to completion of the available input; return all alerts."""
    start_file_alerts(prepared, rules, checkpoint, output, scope, key_name).awaitTermination()
    return read_file_alerts(prepared.sparkSession, output,
                            file_alert_schema(prepared, rules, scope, key_name))


def _global_schema(spark: SparkSession, rules: Sequence[AlertRule], key_name: str) -> StructType:
    empty = spark.createDataFrame([], "rule STRING, key STRING, bucket STRING, lines BIGINT")
    return alerts_from_counts(empty, rules, (), key_name).schema


def start_global_alerts(prepared: DataFrame, rules: Sequence[AlertRule], checkpoint: str,
                        output: str, key_name: str = "bundle_id", watermark: str | None = None,
                        epoch_col: str = "epoch",
                        processing_time: str | None = None) -> StreamingQuery:
    """Start a global alert stream writing counter updates into ``output``.

    Without ``watermark`` every bucket's counter is kept, so a line arriving
    any time later still counts (exact). With ``watermark`` (e.g. ``"6 hours"``)
    the counters are keyed by each rule's bucket start under that watermark:
    once the watermark passes a bucket its counter leaves the state at the end
    of that micro-batch, and lines for it arriving afterwards no longer add to
    its alert (Spark drops them or starts a fresh counter). This bounds the
    state for endless streams at the cost of very late lines. ``epoch_col``
    then names the lines' event time in epoch seconds. ``processing_time``
    keeps the query running as a service.
    """
    spark = prepared.sparkSession
    if watermark:
        events = (rule_events(prepared, rules, epoch=F.col(epoch_col))
                  .withWatermark("bucket_start", watermark))
        counts = (events.groupBy("rule", "key", "bucket", "bucket_start")
                  .agg(F.count(F.lit(1)).alias("lines")))
    else:
        counts = count_rule_groups(rule_events(prepared, rules))
    _ensure_table(spark, output, _global_schema(spark, rules, key_name))

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(alerts_from_counts(df, rules, (), key_name), batch_id, output)

    writer = (counts.writeStream.outputMode("update").foreachBatch(batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, processing_time).start()


def read_global_alerts(spark: SparkSession, output: str, rules: Sequence[AlertRule],
                       key_name: str = "bundle_id") -> DataFrame:
    """Current alerts of a global alert stream: each group's largest count so far."""
    latest = (_read_output(spark, output, _global_schema(spark, rules, key_name))
              .groupBy("rule", key_name, "bucket")
              .agg(F.max_by(F.struct("errors", "message"), "errors").alias("top")))
    return latest.select("rule", key_name, "bucket", "top.errors", "top.message")


def run_global_alerts(prepared: DataFrame, rules: Sequence[AlertRule], checkpoint: str,
                      output: str, key_name: str = "bundle_id", watermark: str | None = None,
                      epoch_col: str = "epoch") -> DataFrame:
    """Run a global alert stream to completion of the available input; return current alerts.

    See ``start_global_alerts`` for the watermark trade-off.
    """
    start_global_alerts(prepared, rules, checkpoint, output, key_name, watermark,
                        epoch_col).awaitTermination()
    return read_global_alerts(prepared.sparkSession, output, rules, key_name)


def start_closing_alerts(prepared: DataFrame, rules: Sequence[AlertRule], checkpoint: str, output: str,
                         lateness: str = "6 hours", scope: Sequence[str] = (), key_name: str = "bundle_id",
                         epoch_col: str = "epoch", processing_time: str | None = None) -> StreamingQuery:
    """Start an alert stream that writes each alert once, when its bucket closes.

    A bucket closes when lines have arrived that are ``lateness`` younger than
    its end. Its counter then leaves the state, and still later lines of it
    don't count. ``epoch_col`` holds the lines' time in epoch seconds.
    """
    spark = prepared.sparkSession
    longest = max(r.bucket_seconds or 0 for r in rules)
    length = F.element_at(F.create_map(*(F.lit(x) for r in rules for x in (r.name, r.bucket_seconds))), F.col("rule"))
    ends = F.timestamp_seconds(F.unix_timestamp("bucket_start") + length)
    # Time is measured at the ends of buckets, which lie ahead of the lines by up to the longest bucket.
    events = (rule_events(prepared, rules, scope, F.col(epoch_col)).withColumn("bucket_end", ends)
              .withWatermark("bucket_end", f"{lateness} {longest} seconds"))
    counts = events.groupBy(*scope, "rule", "key", "bucket", "bucket_end").agg(F.count(F.lit(1)).alias("lines"))
    _ensure_table(spark, output, file_alert_schema(prepared, rules, scope, key_name))

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(alerts_from_counts(df, rules, scope, key_name), batch_id, output)

    writer = counts.writeStream.outputMode("append").foreachBatch(batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, processing_time).start()


def read_closed_alerts(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """The alerts of all closed buckets, as they were written."""
    return _read_output(spark, output, schema).select(*schema.names)
