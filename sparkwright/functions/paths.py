"""Monthly object keys such as ``7-2018/main.csv`` (month not zero-padded)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def period_prefix(year: Column | str, month: Column | str) -> Column:
    """``M-YYYY`` for a year and month."""
    return F.format_string("%d-%d", _c(month).cast("int"), _c(year).cast("int"))


def period_key(year: Column | str, month: Column | str, name: Column | str) -> Column:
    """``M-YYYY/name``; a string ``name`` is a literal file name."""
    n = F.lit(name) if isinstance(name, str) else name
    return F.concat_ws("/", period_prefix(year, month), n)


def period_uri(root: str, year: Column | str, month: Column | str, name: str) -> Column:
    """``root/M-YYYY/name``."""
    return F.concat_ws("/", F.lit(root.rstrip("/")), period_prefix(year, month), F.lit(name))


# ``.../M-YYYY/name``: one or two month digits, four year digits, a file name.
PERIOD_KEY_PATTERN = r"(?:^|/)([0-9]{1,2})-([0-9]{4})/([^/]+)$"


def split_period_key(key: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and file name from ``.../M-YYYY/name``; NULLs when malformed.

    Only the last two path parts are read, so a key may carry any prefix.
    """
    k = _c(key)
    month = F.regexp_extract(k, PERIOD_KEY_PATTERN, 1).try_cast("int")
    year = F.regexp_extract(k, PERIOD_KEY_PATTERN, 2).try_cast("int")
    name = F.regexp_extract(k, PERIOD_KEY_PATTERN, 3)
    valid = month.between(1, 12)
    return (F.when(valid, year), F.when(valid, month), F.when(valid, name))
