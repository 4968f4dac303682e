"""Decoding storage notifications delivered through a queue.

A queue message is JSON with a ``Records`` list; each record's ``body`` is a
JSON string holding its own ``Records`` list of storage events. Every message
and every record is read (not only the first of a batch).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "Records ARRAY<STRUCT<body: STRING>>"
BODY_SCHEMA = "Records ARRAY<STRUCT<s3: STRUCT<object: STRUCT<key: STRING>>>>"


def notification_keys(messages: DataFrame, message_col: str = "message",
                      id_col: str = "message_id") -> DataFrame:
    """One row per object key occurrence: ``(message_id, object_key)``."""
    parsed = messages.select(id_col, F.from_json(F.col(message_col), MESSAGE_SCHEMA).alias("m"))
    bodies = parsed.select(id_col, F.explode_outer("m.Records").alias("r"))
    events = bodies.select(id_col, F.from_json(F.col("r.body"), BODY_SCHEMA).alias("b"))
    records = events.select(id_col, F.explode("b.Records").alias("e"))
    return (records.select(id_col, F.col("e.s3.object.key").alias("object_key"))
            .where(F.col("object_key").isNotNull()))


def body_for_key(key: Column) -> Column:
    """The JSON body of a single storage event for ``key``."""
    record = F.struct(F.struct(F.struct(key.alias("key")).alias("object")).alias("s3"))
    return F.to_json(F.struct(F.array(record).alias("Records")))
