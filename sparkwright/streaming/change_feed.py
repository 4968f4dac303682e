"""Insert-only change feeds over append-only Parquet tables.

A table's change feed is the stream of rows added to it since the last
recorded offset: Structured Streaming's file source keeps the offsets (which
files were read) in a checkpoint, so a rerun with no new files emits nothing
and a stopped run resumes where it stopped. Each row gains three change
columns: the action (``INSERT``), an update flag (``false``) and a row id,
the 40-character SHA-1 of the layer name and the row's content, which is
stable across reruns and distinct for distinct rows.

Writes into the next table go through ``foreachBatch`` and skip rows whose id
the target already holds, so a replayed batch cannot add copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkwright.session import path_exists
from sparkwright.sinks.files import ensure_table


def row_id(layer: str, columns: Sequence[str]) -> Column:
    """SHA-1 hex of the layer name and the row's values (NULLs included as null)."""
    content = F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]),
                        {"ignoreNullFields": "false"})
    return F.sha1(F.concat(F.lit(layer + "\u0001"), content))


def with_change_columns(df: DataFrame, layer: str, action: str, is_update: str,
                        rid: str, columns: Sequence[str] | None = None) -> DataFrame:
    cols = list(columns or df.columns)
    return df.select("*", F.lit("INSERT").alias(action), F.lit(False).alias(is_update),
                     row_id(layer, cols).alias(rid))


def append_new_rows(df: DataFrame, target: str, key: str) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in ``target``.

    Only the target's key column is read; it is first narrowed to the keys of
    this batch (a semi join that adaptive execution broadcasts when the batch
    is small), so what meets the batch is at most the batch's own keys.
    """
    spark = df.sparkSession
    if path_exists(spark, target):
        batch_keys = df.select(key).distinct()
        present = spark.read.parquet(target).select(key).join(batch_keys, key, "left_semi")
        df = df.join(present, key, "left_anti")
    df.write.mode("append").parquet(target)


def feed_schema(schema: StructType, action: str, is_update: str, rid: str) -> StructType:
    extra = StructType.fromDDL(f"`{action}` STRING, `{is_update}` BOOLEAN, `{rid}` STRING")
    return StructType(schema.fields + extra.fields)


def start_change_feed(source: DataFrame, layer: str, target: str, checkpoint: str,
                      action: str, is_update: str, rid: str,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start feeding rows newly added to ``source`` (a stream) into ``target``.

    ``processing_time`` keeps the feed running as a service; without it the
    query processes what is available and stops.
    """
    spark = source.sparkSession
    columns = source.columns
    ensure_table(spark, target, feed_schema(source.schema, action, is_update, rid))

    def batch(df: DataFrame, batch_id: int) -> None:
        append_new_rows(with_change_columns(df, layer, action, is_update, rid, columns),
                        target, rid)

    writer = source.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def run_change_feed(source: DataFrame, layer: str, target: str, checkpoint: str,
                    action: str, is_update: str, rid: str) -> DataFrame:
    """Feed the rows newly added to ``source`` into ``target`` and stop; return the target.

    The target comes back typed, and empty rather than missing when nothing
    was ever fed.
    """
    start_change_feed(source, layer, target, checkpoint, action, is_update,
                      rid).awaitTermination()
    schema = feed_schema(source.schema, action, is_update, rid)
    return source.sparkSession.read.schema(schema).parquet(target)


def parquet_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.readStream.schema(schema).parquet(path)
