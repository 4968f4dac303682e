"""Corpus pipeline: from raw documents to token ids for training a language model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkwright.llm.mixing import mixed_documents
from sparkwright.llm.pieces import default_model_path, encoded
from sparkwright.llm.quality import good_documents
from sparkwright.llm.simhash import one_of_each_group
from sparkwright.llm.storage import stored
from sparkwright.llm.toxicity import without_toxic
from sparkwright.sources import read_table

#: Text that goes to a Python worker at once. Spark's usual 64 MB are held several times over by each task, on both sides.
BATCH_BYTES = "4m"


def use_small_batches(spark: SparkSession) -> None:
    """Let the session's Arrow batches end at ``BATCH_BYTES``, however few long documents that is."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality scorer rejects."""
    use_small_batches(spark)
    return good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    use_small_batches(spark)
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    use_small_batches(spark)
    return one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out the sources to their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    use_small_batches(spark)
    return encoded(docs, default_model_path())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents table, each stored and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
