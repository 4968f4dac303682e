"""Time expressions that do not depend on the session time zone.

Labels are computed on ``TIMESTAMP_NTZ`` values built from epoch arithmetic,
so a job gives the same text whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
ISO_DATETIME = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_to_utc_ntz(epoch_seconds: Column | str) -> Column:
    """Epoch seconds (fraction ignored, floored) as a UTC wall-clock ``TIMESTAMP_NTZ``."""
    seconds = F.floor(_c(epoch_seconds)).cast("bigint")
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))


def epoch_minute_label(epoch_seconds: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` of epoch seconds in UTC, truncated to the minute."""
    return F.date_format(epoch_to_utc_ntz(epoch_seconds), "yyyy-MM-dd HH:mm")


def hour_label(minute_label: Column | str) -> Column:
    """``yyyy-MM-dd HH`` from a ``yyyy-MM-dd HH:mm`` label."""
    return F.substring(_c(minute_label), 1, 13)


def parse_iso_timestamp(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (or with ``T``) text as ``TIMESTAMP_NTZ``; NULL if invalid.

    The shape is checked first, then ``try_cast`` rejects impossible dates.
    """
    t = _c(text)
    return F.when(t.rlike(ISO_DATETIME), t.try_cast("timestamp_ntz"))


def datetime_number(ts: Column | str, precision: int = 14) -> Column:
    """A datetime read as the number ``YYYYMMDDhhmmss`` (decimal, exact)."""
    t = _c(ts)
    number = (F.year(t).cast("decimal(20,0)") * 10_000_000_000
              + F.month(t) * 100_000_000 + F.dayofmonth(t) * 1_000_000
              + F.hour(t) * 10_000 + F.minute(t) * 100 + F.second(t))
    return number.cast(f"decimal({precision},0)")
