"""Element rules applied to native array columns with higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def negate_in_range(value: Column | str, lo=3, hi=8) -> Column:
    """``-x`` for ``lo < x < hi``, else ``x``; on arrays, applied to each element."""
    def rule(x: Column) -> Column:
        return F.when((x > lo) & (x < hi), -x).otherwise(x)
    return rule(_c(value))


def negate_in_range_array(values: Column | str, lo=3, hi=8) -> Column:
    return F.transform(_c(values), lambda x: negate_in_range(x, lo, hi))


def non_constant(values: Column | str) -> Column:
    """True when an array holds at least two distinct non-NULL elements."""
    distinct = F.array_distinct(F.filter(_c(values), lambda x: x.isNotNull()))
    return F.coalesce(F.size(distinct) >= 2, F.lit(False))
