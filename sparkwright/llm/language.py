"""Language identification: known words first, then shorter and shorter n-grams.

A word seen in training scores by its log frequency in each language. An unseen
word scores by its longest known character n-grams, at a discount for every
step back. Frequencies come from a bounded sample of labelled documents.
"""

from __future__ import annotations

import functools
import itertools
import pickle
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.storage import stored
from sparkwright.llm.training import class_sample
from sparkwright.sources import read_table

#: Bounds of the training sample and of the model, for each language.
DOCS_PER_LANGUAGE = 2_000
KNOWN_WORDS = 30_000
LONGEST_GRAM = 5
#: Weight of an n-gram score for each step back from whole words.
DISCOUNT = 0.7
#: Words that count fully; beyond, more text makes the score no surer.
SURE_WORDS = 20
CACHED_WORDS = 300_000
#: Words of several texts whose new ones are scored in one step.
WORDS_TOGETHER = 5_000
UNDETERMINED = "und"
#: Letters only: digits, and numerals such as "½" that count as word characters, are none.
_NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
_WORD = re.compile(r"[^\W\d_]+")
_LETTERS = re.compile(rf"[^{_NUMERALS}]+")


def _words(text: str | None) -> list[str]:
    """The runs of letters in a text, in lower case."""
    words = _WORD.findall((text or "").lower())
    if "".join(words).isalpha():
        return words
    # The large set of numerals is slow to search, so only words that hold some are.
    return [part for word in words for part in ([word] if word.isalpha() else _LETTERS.findall(word))]


def _grams(word: str, n: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def _numbers() -> defaultdict[str, int]:
    """Numbers each new key by its order, from 0."""
    return defaultdict(itertools.count().__next__)


class Frequencies:
    """Centred log frequencies of words or n-grams in each language."""

    def __init__(self, place: dict[str, int], counts: np.ndarray):
        self.place = place
        table = counts + 0.5
        logs = np.log(table / table.sum(axis=0))
        self.scores = (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)


class LanguageModel:
    """Scores of words and n-grams for each of ``languages``, from ``counts[word][language]``."""

    def __init__(self, languages: list[str], counts: dict[str, np.ndarray]):
        self.languages = languages
        of_words = np.stack([*counts.values()]) if counts else np.zeros((0, len(languages)))
        self.levels = [Frequencies({word: i for i, word in enumerate(counts)}, of_words)]
        for size in range(LONGEST_GRAM, 0, -1):
            place = _numbers()
            grams = [[place[gram] for gram in _grams(word, size)] for word in counts]
            rows = np.fromiter(itertools.chain.from_iterable(grams), np.int64)
            words = np.repeat(np.arange(len(grams)), np.fromiter(map(len, grams), np.int64))
            of_grams = np.zeros((len(place), len(languages)))
            for i, n in enumerate(of_words.T):
                of_grams[:, i] = np.bincount(rows, n[words], len(place))
            self.levels.append(Frequencies(dict(place), of_grams))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row of scores for each of ``words``; zeros where no part of a word is known."""
        scores = np.zeros((len(words), len(self.languages)))
        unseen = range(len(words))
        for steps, level in enumerate(self.levels):
            known, starts, places, missing = [], [], [], []
            for i in unseen:
                names = _grams(words[i], LONGEST_GRAM + 1 - steps) if steps else [words[i]]
                found = [p for n in names if (p := level.place.get(n)) is not None]
                if found:
                    known.append(i)
                    starts.append(len(places))
                    places += found
                else:
                    missing.append(i)
            if known:
                sizes = np.diff([*starts, len(places)])[:, None]
                scores[known] = DISCOUNT**steps * np.add.reduceat(level.scores[places], starts, axis=0) / sizes
            unseen = missing
        return scores


class Identifier:
    """A model with a worker's table of the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        # A word that is looked up for the first time gets the next row of the table.
        self.place = _numbers()
        self.scored = 0
        self.table = np.zeros((1024, len(self.model.languages)))

    def identify(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """Each text's likeliest language and its probability; undetermined without letters."""
        held, size = [], 0
        for text in texts:
            words = _words(text)
            held.append(np.fromiter(map(self.place.__getitem__, words), np.int64, len(words)))
            size += len(words)
            if size >= WORDS_TOGETHER:
                yield from self._likeliest(held)
                held, size = [], 0
        yield from self._likeliest(held)

    def _likeliest(self, texts: list[np.ndarray]) -> list[tuple[str, float]]:
        """The same for texts given as rows of the table; new words of all of them are scored at once."""
        size = len(self.place)
        if size > self.scored:
            if size > len(self.table):
                self.table = np.concatenate([self.table, np.zeros((size, self.table.shape[1]))])
            new = [*itertools.islice(reversed(self.place), size - self.scored)][::-1]
            self.table[self.scored : size] = self.model.word_scores(new)
            self.scored = size
        found = [self._language(rows) for rows in texts]
        if size > CACHED_WORDS:
            self.forget()
        return found

    def _language(self, rows: np.ndarray) -> tuple[str, float]:
        if not len(rows) or not self.model.languages:
            return UNDETERMINED, 0.0
        mean = self.table[rows].mean(axis=0)
        likely = np.exp((mean - mean.max()) * min(len(rows), SURE_WORDS))
        best = int(mean.argmax())
        return self.model.languages[best], float(likely[best] / likely.sum())


@functools.lru_cache(maxsize=1)
def _identifier(model: bytes) -> Identifier:
    return Identifier(pickle.loads(model))


def fit(labelled: DataFrame, known_words: int = KNOWN_WORDS) -> LanguageModel:
    """Fit on ``labelled(text, lang)``, a bounded sample; ``lang`` has no nulls.

    The model knows each language's ``known_words`` most frequent words, however
    little text a language has beside the others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen.update((lang, w) for w in _words(text))
        keys = list(seen)
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
                                          pa.array([seen[k] for k in keys], pa.int64())], ["lang", "word", "n"])

    languages = sorted(r[0] for r in labelled.select("lang").distinct().collect())
    counts = (labelled.select("text", "lang").mapInArrow(count, "lang string, word string, n long")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    words = (counts.withColumn("place", place).groupBy("word")
             .agg(*[F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)).alias(f"n{i}") for i, name in enumerate(languages)],
                  F.min("place").alias("place")).where(F.col("place") <= known_words).drop("place").orderBy("word"))
    rows = words.toPandas() if languages else None
    return LanguageModel(languages, dict(zip(rows["word"], rows.drop(columns="word").to_numpy(float))) if languages else {})


def languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``.

    A fifth of the documents is held out of training. Null texts and texts
    without letters are undetermined (``und``, score 0); with no labelled rows
    at all every text is.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = docs.where(~held_out & F.col("doc_id").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    sample = stored(class_sample(known, "lang", docs_per_language, "doc_id").select("text", "lang"), "language-sample")
    model = pickle.dumps(fit(sample))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [*_identifier(model).identify(t.as_py() for t in texts)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          ["lang_pred", "score"])

    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")


def languages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of all documents."""
    return languages(read_table(spark, sf_dir, "documents"))
