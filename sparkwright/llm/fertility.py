"""Quality rules on tokeniser fertility.

Public vocabularies are fitted to natural text. On text unlike it they need
more tokens for each character, fall back to single bytes, or give a token
stream of unusually low or high entropy. Each vocabulary has bands for these
measures in each language and script, set from their spread over all documents;
fixed limits of the script hold besides. A document outside a band in any
vocabulary is rejected. Plain rules on length and repetition come first.
"""

from __future__ import annotations

import base64
import functools
import os
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.pieces import MODEL_FILE, blocks
from sparkwright.llm.storage import stored
from sparkwright.sources import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MIN_WORDS = 20
MOST_REPEATED = 0.3
WINDOW = 8
SYMBOLS = "#*$%&|<>"
CACHED_WORDS = 400_000
#: Bands end so many times the middle half's width beyond it.
FENCE = 3.0
#: The middle half counts as this wide at least, since some measures hardly vary.
LEAST_WIDTH = 0.02
#: So many documents count as much as what is known without them: a script's bands
#: are twice as wide with so many, and a language's lie halfway to its script's.
FIRM_DOCUMENTS = 10


@dataclass(frozen=True)
class Band:
    """Fixed limits of one script. Entropy is in bits and held against that of as many different tokens."""

    least_chars: float  # per token
    most_chars: float
    most_bytes: float  # share of single-byte tokens
    least_entropy: float  # as a share of the highest possible


#: First code point of each stretch of scripts, and the script that most letters there belong to.
SCRIPT_STARTS = {0x0: "latin", 0x370: "greek", 0x400: "cyrillic", 0x530: "other", 0x590: "semitic", 0x780: "other",
                 0x900: "indic", 0xE00: "other", 0x1E00: "latin", 0x2000: "other", 0x2E80: "east_asian", 0xA000: "other",
                 0xAC00: "east_asian", 0xD800: "other", 0x20000: "east_asian"}
BANDS = {"latin": Band(1.8, 12, 0.25, 0.45), "greek": Band(0.8, 10, 0.5, 0.35), "cyrillic": Band(0.8, 10, 0.4, 0.35),
         "semitic": Band(0.6, 10, 0.6, 0.35), "indic": Band(0.3, 10, 0.8, 0.3), "east_asian": Band(0.3, 6, 0.8, 0.35),
         "other": Band(0.2, 12, 1.0, 0.2)}
_STARTS, _SCRIPTS = np.array([*SCRIPT_STARTS]), [*BANDS]
_SCRIPT_AT = np.array([_SCRIPTS.index(s) for s in SCRIPT_STARTS.values()])


class Vocabulary:
    """Token ids of words, each with a space in front, kept for the words a worker has met."""

    def __init__(self, encode, is_byte: np.ndarray):
        self.encode, self.is_byte = encode, is_byte
        self.forget()

    def forget(self) -> None:
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0
        self.starts, self.counts = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def add(self, first: int, words: list[str]) -> None:
        """Encode new words, which get the places from ``first`` on."""
        encoded = self.encode(words)
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter((i for e in encoded for i in e), np.int32, int(counts.sum()))
        end = first + len(words)
        while end > len(self.starts):
            self.starts, self.counts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.counts))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.starts[first:end] = self.used + np.cumsum(counts) - counts
        self.counts[first:end] = counts
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)

    def measure(self, places: np.ndarray, document: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, single-byte tokens and relative token entropy of each of n documents' words."""
        counts = self.counts[places]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[places] - ends + counts, counts)
        tokens, owner = self.ids[at], np.repeat(document, counts)
        total = np.bincount(owner, minlength=n)
        single = np.bincount(owner, self.is_byte[tokens], n)
        both, times = np.unique(owner * len(self.is_byte) + tokens, return_counts=True)
        owner = both // len(self.is_byte)
        size = np.maximum(total, 1)
        entropy = np.log2(size) - np.bincount(owner, times * np.log2(times), n) / size
        return total, single, entropy / np.log2(np.maximum(size, 2))


def _vocabulary(name: str, data: bytes) -> Vocabulary:
    if name.endswith(".model"):
        import sentencepiece

        lib = sentencepiece.SentencePieceProcessor(model_proto=data)
        return Vocabulary(lambda words: lib.encode(words, num_threads=1), np.array([lib.is_byte(i) for i in range(lib.get_piece_size())]))
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    coder = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    single = np.zeros(max(ranks.values()) + 1, bool)
    single[[i for token, i in ranks.items() if len(token) == 1 and token[0] >= 128]] = True
    return Vocabulary(lambda words: [coder.encode_ordinary(" " + w) for w in words], single)


class Rules:
    """The rules with a worker's table of the words it has met."""

    def __init__(self, files: tuple[tuple[str, bytes], ...]):
        self.vocabularies = [_vocabulary(*f) for f in files]
        self.place: dict[bytes, int] = {}

    def places(self, split: list[list[bytes]]) -> np.ndarray:
        if len(self.place) > CACHED_WORDS:
            self.place = {}
            for v in self.vocabularies:
                v.forget()
        new = [w for w in set().union(*split) if w not in self.place]
        first = len(self.place)
        self.place.update(zip(new, range(first, first + len(new))))
        words = [w.decode() for w in new]
        for v in self.vocabularies:
            v.add(first, words)
        return np.fromiter((i for words in split for i in map(self.place.__getitem__, words)), np.int64)

    def judge(self, texts: list[str]) -> list[tuple]:
        """A row of ``RESULT`` for each text."""
        split = [t.encode().split() for t in texts]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        document, places = np.repeat(np.arange(len(texts)), lengths), self.places(split)
        base = [base_measures(t, words) for t, words in zip(texts, split)]
        chars = np.array([b[1] for b in base], float) + lengths  # with the space in front of each word
        scripts = [script(t) for t in texts]
        bands = [BANDS[s] for s in scripts]
        inside = np.ones(len(texts), bool)
        measured = []
        for v in self.vocabularies:
            tokens, single, entropy = v.measure(places, document, len(texts))
            size = np.maximum(tokens, 1)
            per_token, share = chars / size, single / size
            inside &= [b.least_chars <= c <= b.most_chars and s <= b.most_bytes and e >= b.least_entropy
                       for b, c, s, e in zip(bands, per_token, share, entropy)]
            measured.append((per_token, share, entropy))
        per_token, share, entropy = (np.stack(m) for m in zip(*measured))
        every = np.stack([x for m in measured for x in m], axis=1).tolist()
        return [(*b, failed := b[0] < MIN_WORDS or b[4] > MOST_REPEATED * b[0], bool(not failed and ok), float(c), float(s), float(e), name, m)
                for b, ok, c, s, e, name, m in zip(base, inside, per_token.min(0), share.max(0), entropy.min(0), scripts, every)]


RESULT = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, base_failed: boolean, "
          "kept: boolean, chars_per_token: double, byte_share: double, token_entropy: double, script: string, measures: array<double>>")
_FIELDS = [("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
           ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("chars_per_token", pa.float64()),
           ("byte_share", pa.float64()), ("token_entropy", pa.float64()), ("script", pa.string()), ("measures", pa.list_(pa.float64()))]


def base_measures(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows.

    ``words`` are the text's UTF-8 words between ASCII white space.
    """
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    return len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words in windows of so many words that the text holds twice or more, the first included."""
    if len(words) <= window:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    windows = [joined[a:b] for a, b in zip(starts.tolist(), ends[window - 1:].tolist())]
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    again = np.fromiter((times[w] > 1 for w in windows), np.int64, len(windows))
    return int((np.convolve(again, np.ones(window, np.int64)) > 0).sum())


def script(text: str) -> str:
    """The script of most characters outside ASCII's signs and spaces; Latin where there are none."""
    if text.isascii():
        return "latin"
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letters = points[(points > 127) | ((points | 32) - 97 < 26)]
    if not len(letters) or letters.max() < 0x370:
        return "latin"
    return _SCRIPTS[np.bincount(_SCRIPT_AT[np.searchsorted(_STARTS, letters, "right") - 1]).argmax()]


@functools.lru_cache(maxsize=1)
def _rules(files: tuple[tuple[str, bytes], ...]) -> Rules:
    return Rules(files)


def spread_bands(measured: DataFrame, n_measures: int) -> DataFrame:
    """``script, lang, bands``: the lowest and highest usual value of each of the ``measures``.

    The fewer documents a language has, the closer its bands are to those of its
    script; the fewer a script has, the wider they are.
    """
    def band(i: int, widening):
        ends = F.percentile_approx(F.col("measures")[i], [0.25, 0.75], 1000)
        width = FENCE * F.greatest(ends[1] - ends[0], F.lit(LEAST_WIDTH)) * widening
        return F.struct((ends[0] - width).alias("low"), (ends[1] + width).alias("high"))

    good, n = measured.where("not base_failed"), F.count("*")
    own = good.groupBy("script", "lang").agg(n.alias("n"), F.array(*[band(i, 1) for i in range(n_measures)]).alias("own"))
    shared = good.groupBy("script").agg(F.array(*[band(i, 1 + FIRM_DOCUMENTS / n) for i in range(n_measures)]).alias("shared"))
    weight = F.col("n") / (F.col("n") + FIRM_DOCUMENTS)

    def blend(a, b):
        return F.struct(*[(weight * a[end] + (1 - weight) * b[end]).alias(end) for end in ("low", "high")])

    return own.join(shared, "script").select("script", "lang", F.zip_with("own", "shared", blend).alias("bands"))


def judged(docs: DataFrame, vocabulary_paths: list[str]) -> DataFrame:
    """``doc_id`` and the measures and verdict of every row of ``docs``.

    ``chars_per_token``, ``byte_share`` and ``token_entropy`` are the worst over
    the vocabularies. Null texts are empty; they have no words and fail.
    """
    files = []
    for path in vocabulary_paths:
        with open(path, "rb") as f:
            files.append((os.path.basename(path), f.read()))
    files = tuple(files)

    @F.arrow_udf(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        rows = [r for block in blocks(texts.to_pylist()) for r in _rules(files).judge(block)]
        columns = [*zip(*rows)] if rows else [()] * len(_FIELDS)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _FIELDS)], [n for n, _ in _FIELDS])

    measured = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), judge(F.col("text")).alias("found"))
                      .select("doc_id", "lang", "found.*"), "fertility")
    bands = stored(spread_bands(measured, 3 * len(files)), "fertility-bands")
    usual = F.lit(True)
    for i in range(0, 3 * len(files), 3):
        chars, share, entropy = (F.col("measures")[i + k] for k in range(3))
        usual &= (chars.between(F.col("bands")[i]["low"], F.col("bands")[i]["high"])
                  & (share <= F.col("bands")[i + 1]["high"]) & (entropy >= F.col("bands")[i + 2]["low"]))
    return (measured.join(bands, ["script", "lang"], "left").withColumn("kept", F.col("kept") & F.coalesce(usual, F.lit(True)))
            .select("doc_id", *[name for name, _ in _FIELDS[:-2]]))


def fertility_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all documents by the base rules and two public vocabularies."""
    folder = os.environ["TOKENIZER_DIR"]
    return judged(read_table(spark, sf_dir, "documents"), [os.path.join(folder, f) for f in (MODEL_FILE, RANKS_FILE)])
