"""Relational building blocks shared by the domain jobs."""

from sparkwright.operators.relational import rank_top_n, rows_at_max, top_k
from sparkwright.operators.arrays import (
    assemble_vectors,
    diagonal_product,
    distinct_matrix_rows,
    explode_cells,
    matrix_rows,
    non_constant_matrix_rows,
    max_after_zero,
    multiset_equal_next,
    value_counts,
    zero_first_max,
)
from sparkwright.operators.sets import multiset_difference, multiset_equal
from sparkwright.operators.ordinal import with_ordinal, with_source_position
from sparkwright.operators.quantiles import exact_quantiles

__all__ = [
    "rank_top_n", "rows_at_max", "top_k",
    
    "assemble_vectors", "diagonal_product", "distinct_matrix_rows", "explode_cells", "matrix_rows", "non_constant_matrix_rows",
    "max_after_zero", "multiset_equal_next", "value_counts", "zero_first_max",
    "multiset_difference", "multiset_equal", "with_ordinal", "with_source_position",
    "exact_quantiles",
]
