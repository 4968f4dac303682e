"""Toxic documents by a linear classifier on character n-grams.

Each n-gram that a document holds counts once, scaled by its naive Bayes
log-count ratio between toxic and clean documents; logistic regression weighs
the scaled features. Only n-grams whose frequency clearly differs between the
classes are features, so a long clean document gathers no score from noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.storage import stored
from sparkwright.llm.training import class_sample, fit_logistic
from sparkwright.sources import read_table

ORDERS = (3, 4, 5)
#: Bounds of the training sample, and so of the model.
TOXIC_ROWS = 1_500
CLEAN_ROWS = 4_500
#: Squared deviations (chi-squared, one degree of freedom) that make an n-gram a feature.
MIN_DEVIATION = 25
THRESHOLD = 0.7
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
#: Letters in lower case, other ASCII characters as spaces; zero only separates documents.
_PLAIN = np.array([ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)], np.uint64)


def blocks(texts: pa.Array, size: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Character codes of consecutive texts with five zeros after each, and where each text starts."""
    held, length = [], 0

    def block():
        points = np.frombuffer("".join(held).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum([0, *map(len, held)])[:-1]
        codes = points.astype(np.uint64)
        low = points < 128
        codes[low] = _PLAIN[points[low]]
        for k in range(1, 6):
            codes[np.append(starts[1:], len(codes)) - k] = 0
        return codes, starts

    for text in texts:
        held.append((text.as_py() or "") + "\0\0\0\0\0")
        length += len(held[-1])
        if length >= size:
            yield block()
            held, length = [], 0
    if held:
        yield block()


def ngrams(codes: np.ndarray) -> Iterator[np.ndarray]:
    """64-bit codes of the n-grams that start at each character, for each order."""
    total = np.zeros(len(codes), np.uint64)
    for n in range(1, max(ORDERS) + 1):
        total = total[: len(codes) - n + 1] + codes[n - 1:] * _PLACES[n - 1]
        if n in ORDERS:
            yield total * _MIX


@dataclass
class ToxicityModel:
    """Sorted n-gram codes with their weights."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.maybe = np.zeros(1 << 20, bool)  # most n-grams are ruled out here
        self.maybe[(self.codes >> np.uint64(44)).astype(np.int64)] = True

    def found(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each (document, feature) once."""
        pairs = []
        for grams in ngrams(codes):
            at = np.flatnonzero(self.maybe[(grams >> np.uint64(44)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.codes, grams[at]), max(0, len(self.codes) - 1))
            if len(self.codes):
                hit = self.codes[place] == grams[at]
                pairs.append((np.searchsorted(starts, at[hit], "right") - 1) * len(self.codes) + place[hit])
        both = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        return both // max(1, len(self.codes)), both % max(1, len(self.codes))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        out = [np.zeros(0)]
        for codes, starts in blocks(texts):
            document, feature = self.found(codes, starts)
            total = self.bias + np.bincount(document, self.weights[feature], len(starts))
            out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return np.concatenate(out)


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``labelled(text, toxic)``, a bounded sample that holds 0 and 1.

    Without rows of both classes every text scores the share of toxic rows, or 0.
    """
    rows = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    clean, toxic = rows.get(0, 0), rows.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 30.0 if toxic else -30.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy()
            done = 0
            for codes, starts in blocks(batch.column(0)):
                ends = np.append(starts[1:], len(codes))
                grams = [np.unique(np.concatenate([*ngrams(codes[a:b])])) for a, b in zip(starts, ends)]
                marks = np.repeat(label[done : done + len(starts)], [*map(len, grams)])
                done += len(starts)
                seen, place = np.unique(np.concatenate(grams), return_inverse=True)
                sums = np.bincount(place, marks, len(seen)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seen.view(np.int64)), pa.array(np.bincount(place).astype(np.int32) - sums), pa.array(sums)],
                    ["code", "clean", "toxic"])

    a, b = F.col("toxic"), F.col("clean")
    n = clean + toxic
    deviation = n * (a * clean - b * toxic) ** 2 / (F.lit(float(clean * toxic)) * (a + b) * (n - a - b + 1))
    counts = (labelled.select("text", "toxic").mapInArrow(count, "code long, clean int, toxic int").groupBy("code")
              .agg(F.sum("clean").cast("double").alias("clean"), F.sum("toxic").cast("double").alias("toxic"))
              .where(a + b >= 3).withColumn("deviation", deviation).where(F.col("deviation") >= MIN_DEVIATION)
              .toPandas())
    codes = counts["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    ratios = np.log((counts["toxic"] + 1) / (toxic + 2) / ((counts["clean"] + 1) / (clean + 2))).to_numpy()[order]
    model = ToxicityModel(codes[order], ratios, 0.0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, done = batch.column(1).to_numpy(), 0
            for text_codes, starts in blocks(batch.column(0)):
                document, feature = model.found(text_codes, starts)
                split = np.split(feature.astype(np.int32), np.searchsorted(document, np.arange(1, len(starts))))
                yield pa.RecordBatch.from_arrays([pa.array(label[done : done + len(starts)]), pa.array(split, pa.list_(pa.int32()))], ["toxic", "features"])
                done += len(starts)

    design = labelled.select("text", "toxic").mapInArrow(features, "toxic int, features array<int>").toPandas()
    feature = np.concatenate([np.asarray(x, np.int64) for x in design["features"]])
    row = np.repeat(np.arange(len(design)), design["features"].map(len))
    target = design["toxic"].to_numpy(float)
    # Few toxic rows among many clean ones would pull all scores down, so both classes count the same.
    importance = np.where(target == 1, clean / toxic, 1.0)
    weights, bias = fit_logistic(feature, row, ratios[feature], target, len(ratios), importance / importance.mean())
    return ToxicityModel(model.codes, weights * ratios, bias)


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_on(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, clean_rows: int = CLEAN_ROWS) -> ToxicityModel:
    """Fit on documents with a label outside the held-out third: about so many
    toxic and clean ones, or all where there are fewer. A document with several
    labels is toxic if one of them says so."""
    known = labels.where("toxic in (0, 1)").where(~_held_out()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = stored(class_sample(known, "toxic", {0: clean_rows, 1: toxic_rows}, "doc_id"), "toxicity-labels")
    return fit(stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"), "toxicity-sample"))


def score_column(model: ToxicityModel):
    """A column function from a text to its probability of being toxic; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Null texts count as empty. Repeated rows are scored each time, and an empty
    table gives no rows.
    """
    return (docs.select("doc_id", _held_out().alias("held_out"), score_column(fit_on(docs, labels))(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier does not call toxic, repeated rows each time.

    Null texts count as empty, and an empty table stays empty.
    """
    return docs.where(score_column(fit_on(docs, labels))(F.col("text")) < THRESHOLD)


def toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for toxicity."""
    return toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
