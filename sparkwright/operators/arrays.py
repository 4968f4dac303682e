"""Vector and matrix operators over cell tables.

A collection of many short vectors or small matrices is a table of cells:
``(matrix_id, pos, v)`` for vectors, ``(matrix_id, i, j, v)`` for matrices.
Every operator is a grouped aggregate or an equi-join on the cell key, so the
work spreads over all vectors at once; no vector is ever collected to the
driver, and positional neighbours are found by joining on ``pos - 1`` rather
than by an ordered window over one vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zero_first_max(cells: DataFrame, key: str = "matrix_id", pos: str = "pos",
                   v: str = "v", out: str = "v_out") -> DataFrame:
    """Set only the first (lowest ``pos``) occurrence of each vector's maximum to 0.

    ``max(struct(v, -pos))`` finds the maximum and its first position in one
    combinable aggregate; the join back marks that single cell.
    """
    first_max = (cells.groupBy(key)
                 .agg(F.max(F.struct(F.col(v), (-F.col(pos)).alias("neg_pos"))).alias("__m"))
                 .select(key, (-F.col("__m.neg_pos")).alias("__max_pos")))
    return (cells.join(first_max, key, "left")
            .select(key, pos, F.when(F.col(pos) == F.col("__max_pos"), F.lit(0))
                    .otherwise(F.col(v)).cast(cells.schema[v].dataType).alias(out)))


def max_after_zero(cells: DataFrame, key: str = "matrix_id", pos: str = "pos",
                   v: str = "v", out: str = "max_after_zero") -> DataFrame:
    """Largest element directly after a zero in each vector; NULL if none.

    A cell follows a zero when the cell at ``pos - 1`` exists and holds 0, so
    zeros are shifted one place right and equi-joined to the cells.
    """
    after_zero = (cells.where(F.col(v) == 0)
                  .select(key, (F.col(pos) + 1).alias(pos)).distinct())
    best = (cells.join(after_zero, [key, pos], "inner")
            .groupBy(key).agg(F.max(v).alias(out)))
    return cells.select(key).distinct().join(best, key, "left")


def cross_pairs(cells: DataFrame, most: int, key: str = "matrix_id", pos: str = "pos", v: str = "v") -> DataFrame:
    """All ordered pairs of a short vector's cells, each with itself too: ``left_pos, right_pos, left_v, right_v``.

    A vector has at most ``most`` cells, one each at positions from 0; any other
    position is an error. So a vector fits in one row, and its pairs are made
    within that row, without a join.
    """
    place = F.when((F.col(pos) >= 0) & (F.col(pos) < most), F.col(pos)).otherwise(
        F.raise_error(F.concat(F.lit(f"a vector has over {most} cells: position "), F.col(pos).cast("string"))).cast(cells.schema[pos].dataType))
    vectors = cells.groupBy(key).agg(F.collect_list(F.struct(place.alias("pos"), F.col(v).alias("v"))).alias("cells"))
    pairs = F.flatten(F.transform("cells", lambda a: F.transform("cells", lambda b: F.struct(
        a["pos"].alias("left_pos"), b["pos"].alias("right_pos"), a["v"].alias("left_v"), b["v"].alias("right_v")))))
    return vectors.select(key, F.inline(pairs))


def value_counts(cells: DataFrame, v: str = "v") -> DataFrame:
    """Each distinct value with its total number of occurrences."""
    return cells.groupBy(v).agg(F.count(F.lit(1)).alias("count"))


def diagonal_product(cells: DataFrame, key: str = "matrix_id", i: str = "i",
                     j: str = "j", v: str = "v", out: str = "product") -> DataFrame:
    """Product of the non-zero diagonal cells of each matrix; 1 when there are none."""
    on_diag = F.when((F.col(i) == F.col(j)) & (F.col(v) != 0), F.col(v).cast("double"))
    return cells.groupBy(key).agg(F.coalesce(F.product(on_diag), F.lit(1.0)).alias(out))


def matrix_rows(cells: DataFrame, key: str = "matrix_id", i: str = "i", j: str = "j",
                v: str = "v", out: str = "row") -> DataFrame:
    """One row per ``(key, i)`` with the row's values ordered by ``j``.

    The array is the output itself, so its size is the matrix width.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col(j).alias("j"), F.col(v).alias("v"))))
    return (cells.groupBy(key, i)
            .agg(ordered.alias("__cells"), F.min(v).alias("__lo"), F.max(v).alias("__hi"))
            .select(key, i, F.transform("__cells", lambda c: c["v"]).alias(out),
                    (F.col("__lo") != F.col("__hi")).alias("__varies")))


def non_constant_matrix_rows(cells: DataFrame, key: str = "matrix_id", i: str = "i",
                             j: str = "j", v: str = "v") -> DataFrame:
    """Matrix rows holding at least two different values."""
    return (matrix_rows(cells, key, i, j, v).where(F.col("__varies"))
            .drop("__varies"))


def distinct_matrix_rows(cells: DataFrame, key: str = "matrix_id", i: str = "i",
                         j: str = "j", v: str = "v") -> DataFrame:
    """Distinct rows of each matrix, each with the first ``i`` holding it."""
    rows = matrix_rows(cells, key, i, j, v).drop("__varies")
    return (rows.groupBy(key, "row").agg(F.min(i).alias("first_" + i))
            .select(key, "first_" + i, "row"))


def multiset_equal_next(cells: DataFrame, key: str = "matrix_id", v: str = "v",
                        out: str = "same") -> DataFrame:
    """Whether vector ``m`` holds the same values, with counts, as vector ``m + 1``.

    Value counts of both vectors meet in a full outer join on ``(m, v)``; the
    vectors are equal as multisets when no value's counts differ. Only ids
    whose successor exists are returned.
    """
    counts = cells.groupBy(key, v).agg(F.count(F.lit(1)).alias("__n"))
    successor = counts.select((F.col(key) - 1).alias(key), v, F.col("__n").alias("__n_next"))
    mismatches = (counts.join(successor, [key, v], "full_outer")
                  .groupBy(key)
                  .agg(F.count_if(~F.col("__n").eqNullSafe(F.col("__n_next"))).alias("__bad")))
    ids = cells.select(key).distinct()
    with_next = ids.join(ids.select((F.col(key) - 1).alias(key)), key, "left_semi")
    return (with_next.join(mismatches, key, "left")
            .select(key, (F.coalesce(F.col("__bad"), F.lit(0)) == 0).alias(out)))



def explode_cells(df: DataFrame, key: str, array_col: str, v: str = "v") -> DataFrame:
    """A native array column as cells ``(key, pos, v)``, positions from 0; NULL arrays give none."""
    return df.select(key, F.posexplode(array_col).alias("pos", v)).select(
        key, F.col("pos").cast("bigint").alias("pos"), v)


def assemble_vectors(cells: DataFrame, key: str = "matrix_id", pos: str = "pos", v: str = "v",
                     out: str = "vector") -> DataFrame:
    """Cells back to one array per key, ordered by position (the inverse of ``explode_cells``).

    Each key's cells meet in one group, so use it for vectors of bounded length.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(v).alias("v"))))
    return cells.groupBy(key).agg(F.transform(ordered, lambda c: c["v"]).alias(out))
