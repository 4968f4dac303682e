"""Release a period once all of its required files have arrived.

Arrivals are object keys ``.../M-YYYY/<name>``; uploads finish in any order
and notifications may repeat. A period is ready when every required name has
arrived at least once. The check is one grouped aggregate with a boolean per
required name, so its state per period is constant in size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from sparkwright.functions.notifications import notification_keys
from sparkwright.functions.paths import split_period_key
from sparkwright.sinks.files import ensure_table, keyed_upsert

REQUIRED_FILES = ("main.csv", "departure.csv", "return.csv")


def completeness_gate(arrivals: DataFrame, key_col: str = "object_key",
                      required: Sequence[str] = REQUIRED_FILES) -> DataFrame:
    """``(year, month, ready, missing)`` per period seen in ``arrivals``.

    ``missing`` lists the absent required names, sorted; repeats change nothing.
    """
    year, month, name = split_period_key(F.col(key_col))
    keyed = arrivals.select(year.alias("year"), month.alias("month"), name.alias("name"))
    seen = [F.max(F.coalesce(F.col("name") == r, F.lit(False))).alias(f"__has{i}")
            for i, r in enumerate(required)]
    per_period = keyed.where(F.col("year").isNotNull()).groupBy("year", "month").agg(*seen)
    ordered = sorted(enumerate(required), key=lambda p: p[1])
    absent = F.filter(F.array(*[F.when(~F.col(f"__has{i}"), F.lit(r)) for i, r in ordered]),
                      lambda x: x.isNotNull())
    return per_period.select("year", "month", (F.size(absent) == 0).alias("ready"),
                             absent.alias("missing"))


def start_arrival_feed(notifications: DataFrame, arrivals_path: str, checkpoint: str,
                       message_col: str = "message", id_col: str = "message_id",
                       processing_time: str | None = None,
                       after_batch: Callable[[], None] | None = None) -> StreamingQuery:
    """Start streaming queue messages into the arrivals table; returns the running query.

    ``after_batch`` is called once a micro-batch's keys are stored.

    Every record of every message is kept (not only the first of a batch).
    Each micro-batch overwrites its own ``batch_id`` partition, so a replay
    rewrites the same keys; repeated keys are harmless to the gate.
    """
    spark = notifications.sparkSession
    ensure_table(spark, arrivals_path, StructType.fromDDL("object_key STRING, batch_id BIGINT"),
                 partition_by=["batch_id"])

    def batch(df: DataFrame, batch_id: int) -> None:
        keys = notification_keys(df, message_col, id_col).select("object_key")
        (keys.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(arrivals_path))
        if after_batch:
            after_batch()

    writer = (notifications.writeStream.foreachBatch(batch)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def gate_state(spark: SparkSession, arrivals_path: str,
               required: Sequence[str] = REQUIRED_FILES) -> DataFrame:
    """Every period's state from the arrivals recorded so far."""
    arrivals = spark.read.schema("object_key STRING, batch_id BIGINT").parquet(arrivals_path)
    return completeness_gate(arrivals, "object_key", required)


def run_arrival_gate(notifications: DataFrame, arrivals_path: str, checkpoint: str,
                     message_col: str = "message", id_col: str = "message_id",
                     required: Sequence[str] = REQUIRED_FILES) -> DataFrame:
    """Stream the available queue messages into the arrivals table, then report every period."""
    start_arrival_feed(notifications, arrivals_path, checkpoint, message_col,
                       id_col).awaitTermination()
    return gate_state(notifications.sparkSession, arrivals_path, required)


def start_gate(notifications: DataFrame, gate_path: str, checkpoint: str, message_col: str = "message",
               id_col: str = "message_id", required: Sequence[str] = REQUIRED_FILES, processing_time: str | None = None,
               on_change: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Start a gate whose state stays in the stream: which names arrived for each period.

    A micro-batch reads its own messages only. The periods that they name are
    replaced in the table ``gate_path`` (``year, month, ready, missing``) and
    then given to ``on_change``. A batch that runs again after a restart starts
    from the same state and does both again.
    """
    spark = notifications.sparkSession
    periods = completeness_gate(notification_keys(notifications, message_col, id_col), "object_key", required)
    ensure_table(spark, gate_path, periods.schema, partition_by=["year", "month"])

    def batch(df: DataFrame, batch_id: int) -> None:
        changed = spark.createDataFrame(df.collect(), periods.schema)  # a row for each period that the batch names
        keyed_upsert(changed, gate_path, one_file_per_key=True)
        if on_change:
            on_change(changed)

    writer = periods.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
