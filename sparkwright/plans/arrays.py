"""Native array columns: element rules applied to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.arrays import non_constant
from sparkwright.sources.tables import read_table


def non_constant_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose array holds at least two distinct non-NULL elements."""
    return df.where(non_constant(F.col(col)))


def embedding_non_constant_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    embeddings = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return non_constant_rows(embeddings, "embedding")


EMBEDDING_NON_CONSTANT_ROWS_SQL = """
SELECT vec_id, embedding FROM embeddings
WHERE len(list_distinct(list_filter(embedding, lambda x: x IS NOT NULL))) >= 2
"""
