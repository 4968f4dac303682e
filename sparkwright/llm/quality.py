"""Document quality from heuristic labellers, without labelled data.

Several labellers vote good, bad or nothing on each document. Expectation
maximisation finds how accurate each one is and how likely each combination of
votes is to be good; it needs only the number of documents with each
combination, counted over all of them. These posterior labels then train a
linear scorer on hashed words and word shapes, which judges every document.
"""

from __future__ import annotations

import functools
import operator
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.storage import stored
from sparkwright.llm.training import class_sample, fit_logistic
from sparkwright.sources import read_table

GOOD, BAD, NOTHING = 1, 0, 2
#: Bound of the training sample, for good and bad documents each.
ROWS_PER_CLASS = 3_000
BUCKETS = 1 << 16
#: Share of good documents that a labeller votes bad, to start from.
FALSE_ALARMS = 0.001
#: Documents below this probability of being good are rejected.
MIN_QUALITY = 0.3
CACHED_WORDS = 200_000
_SYMBOLS = b"#$%&*|<>{}[]\\^~="
_SHAPE = bytes.maketrans(bytes(range(256)), bytes(
    b"A"[0] if chr(i).isupper() and i < 128 else b"a"[0] if i >= 128 or chr(i).isalpha() else b"0"[0] if chr(i).isdigit() else i
    for i in range(256)))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)


def _symbols(text: bytes, words: list[bytes]) -> int:
    share = 1 - len(text.translate(None, _SYMBOLS)) / len(text)
    return BAD if share > 0.03 else GOOD if share < 0.005 else NOTHING


def _marked_words(text: bytes, words: list[bytes]) -> int:
    share = sum(not w.translate(None, _SYMBOLS) for w in words) / len(words)
    return BAD if share > 0.1 else GOOD if share < 0.01 else NOTHING


def _echoes(text: bytes, words: list[bytes]) -> int:
    share = sum(map(operator.eq, words, words[1:])) / len(words)
    return BAD if share > 0.2 else GOOD if share < 0.05 else NOTHING


def _variety(text: bytes, words: list[bytes]) -> int:
    share = len(set(words)) / len(words) ** 0.8
    return NOTHING if len(words) < 40 else BAD if share < 0.4 else GOOD if share > 0.8 else NOTHING


def _repeated_lines(text: bytes, words: list[bytes]) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    share = 1 - len(set(lines)) / len(lines)
    return NOTHING if len(lines) < 4 else BAD if share > 0.5 else GOOD if share < 0.2 else NOTHING


def _word_length(text: bytes, words: list[bytes]) -> int:
    mean = len(text) / len(words) - 1
    return BAD if mean < 2 or mean > 15 else GOOD if 3 < mean < 11 else NOTHING


def _shouting(text: bytes, words: list[bytes]) -> int:
    share = (len(text) - len(text.translate(None, string.ascii_uppercase.encode()))) / len(text)
    return BAD if share > 0.4 else GOOD if share < 0.15 else NOTHING


LABELLERS = (_symbols, _marked_words, _echoes, _variety, _repeated_lines, _word_length, _shouting)


def votes(text: bytes) -> int:
    """All labellers' votes as the digits of a number to base 3; without words nobody votes."""
    words = text.split()
    return functools.reduce(lambda sum_, f: 3 * sum_ + (f(text, words) if words else NOTHING), LABELLERS, 0)


def posterior(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that documents with each row of votes are good, by expectation maximisation.

    Documents are good or of one kind of junk for each labeller, with the defect
    that it looks for. Each kind has its own rates of bad votes, so one defect is
    not outvoted by labellers that only miss theirs. ``FALSE_ALARMS`` and the
    other starting rates count as much as some documents do.
    """
    good, bad, n = patterns == GOOD, patterns == BAD, patterns.shape[1]
    start = np.vstack([np.full(n, FALSE_ALARMS), np.where(np.eye(n), 0.95, 0.1)])
    weight = np.vstack([np.full(n, 1 / FALSE_ALARMS), np.where(np.eye(n), 1000, 10)])
    rates, shares = start, np.append(0.9, np.full(n, 0.1 / n))
    for _ in range(rounds):
        like = np.log(shares) + bad @ np.log(rates).T + good @ np.log(1 - rates).T
        likely = np.exp(like - like.max(1, keepdims=True))
        likely /= likely.sum(1, keepdims=True)
        docs = (likely * counts[:, None]).T
        rates = (docs @ bad + weight * start) / (docs @ (good | bad) + weight)
        shares = (docs.sum(1) + 1) / (counts.sum() + n + 1)
    return likely[:, 0]


class Features:
    """Hashed features of words, kept for the words a worker has met."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights, self.known = weights, {}

    @staticmethod
    def of_word(word: bytes) -> tuple[int, int]:
        shape = _RUN.sub(rb"\1", word.translate(_SHAPE))
        return zlib.crc32(word.lower()) % BUCKETS, zlib.crc32(shape + b"/shape") % BUCKETS

    def of_text(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and their shares of the words; the last bucket has the share of echoed words."""
        words = text.split()
        found = [i for w in words for i in self.of_word(w)]
        bucket, n = np.unique(np.array(found, np.int64), return_counts=True)
        echoes = sum(map(operator.eq, words, words[1:]))
        return np.append(bucket, BUCKETS), np.append(n, echoes) / max(1, len(words))

    def score(self, text: bytes) -> float:
        """The weighted sum of a text's features."""
        words = text.split()
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        for w in [w for w in set(words) if w not in self.known]:
            a, b = self.of_word(w)
            self.known[w] = float(self.weights[a] + self.weights[b])
        echoes = sum(map(operator.eq, words, words[1:]))
        return (sum(map(self.known.__getitem__, words)) + echoes * float(self.weights[BUCKETS])) / max(1, len(words))


def quality_column(docs: DataFrame, rows_per_class: int = ROWS_PER_CLASS):
    """A column function, fitted on ``docs``, from a binary UTF-8 text to its probability of being good."""

    @F.arrow_udf("int")
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array([votes(t.as_py() or b"") for t in texts], pa.int32())

    voted = stored(docs.select("doc_id", vote(F.col("text").cast("binary")).alias("votes")), "votes")
    counts = voted.groupBy("votes").count().orderBy("votes").toPandas()  # at most 3 to the number of labellers
    digits = 3 ** np.arange(len(LABELLERS))[::-1]
    likely = posterior(counts["votes"].to_numpy()[:, None] // digits % 3, counts["count"].to_numpy(float)) if len(counts) else np.zeros(0)
    labels = docs.sparkSession.createDataFrame([(int(v), float(p), int(p >= 0.5)) for v, p in zip(counts["votes"], likely)],
                                               "votes int, good double, class int")
    chosen = stored(class_sample(voted.join(F.broadcast(labels), "votes"), "class", rows_per_class, "doc_id")
                    .groupBy("doc_id").agg(F.avg("good").alias("good")), "quality-labels")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Features().of_text(t or b"") for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([f[0] for f in found], pa.list_(pa.int64())),
                                              pa.array([f[1] for f in found], pa.list_(pa.float64()))], ["good", "bucket", "share"])

    sample = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id").select("text", "good")
              .mapInArrow(features, "good double, bucket array<long>, share array<double>").toPandas())
    weights, bias = np.zeros(BUCKETS + 1), 0.0
    if len(sample):
        rows = np.repeat(np.arange(len(sample)), sample["bucket"].map(len))
        good = sample["good"].to_numpy()
        # Good and bad documents count alike, however few of one kind there are.
        importance = good / max(1.0, good.sum()) + (1 - good) / max(1.0, (1 - good).sum())
        weights, bias = fit_logistic(np.concatenate(sample["bucket"]), rows, np.concatenate(sample["share"]), good,
                                     BUCKETS + 1, importance * len(good) / 2, penalty=1e-4, rate=0.3)
    packed = weights.tobytes()

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Features(np.frombuffer(packed))  # its words go with the task, not with the worker that later steps use
        for texts in batches:
            total = np.array([scorer.score(t.as_py() or b"") for t in texts]) + bias
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))), pa.float64())

    return score


def quality(docs: DataFrame) -> DataFrame:
    """``doc_id, quality, kept`` for every row of ``docs``.

    Null and empty texts have no features and score the model's bias; repeated
    rows score alike; no rows, no result.
    """
    score = quality_column(docs)(F.col("text").cast("binary"))
    return docs.select("doc_id", score.alias("quality")).withColumn("kept", F.col("quality") >= MIN_QUALITY)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the scorer does not reject."""
    return docs.where(quality_column(docs)(F.col("text").cast("binary")) >= MIN_QUALITY)


def quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the quality of all documents."""
    return quality(read_table(spark, sf_dir, "documents"))
