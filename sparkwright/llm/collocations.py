"""Phrases whose words occur together more often than apart, mined with FM-indexes.

Each shard of one language's texts gets a bidirectional FM-index over word ids:
the word before every position in suffix order, and the word after every
position in prefix order. A phrase is an interval of both orders, and one step
extends all phrases of a length by one word to the right or to the left, with
the counts of the longer ones. Counts are summed across shards.

A phrase is at most as frequent as its parts, so each length is counted over
all shards before the next, and only phrases whose parts may be frequent are
extended. Which may be is a bitmap of fixed size over hashes: it can let a rare
phrase pass, never lose a frequent one. The final counts are by text, not hash, and
only of phrases that may be frequent. These travel sorted: a phrase follows its
own beginning there, so that its last word is all that is new.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.storage import new_folder, open_folder, stored
from sparkwright.sources import read_table

MOST_WORDS = 4
MIN_COUNT = 30
#: A phrase gives way to a longer one that has at least this percentage of its occurrences.
ABSORBED_PERCENT = 80
BEST = 2000
#: Bytes of text in one index, at about.
SHARD_BYTES = 8_000_000
#: Bits of the map of phrases that may be frequent, as a power of two.
MAP_BITS = 27
#: Hashes are added up in so many ranges, as a power of two.
RANGE_BITS = 11
#: Texts are counted in so many ranges, as a power of two.
TEXT_RANGE_BITS = 9
#: Counts of a task that are packed together, at about.
PACKED_TOGETHER = 1_000_000

INDEX = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.binary())),
                   ("before", pa.binary()), ("after", pa.binary())])

BREAKS = b".,;:!?\n\v\f\r"
#: Every byte as it counts: A-Z in lower case, breaks as a line break, a tab as a space.
BYTES = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(BREAKS + b"\t", b"\n" * len(BREAKS) + b" ")), np.uint8)


def word_ids(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """The words of ``text`` as ids from 1, with 0 before, between and after its pieces, and the words by id (less 1)."""
    data = BYTES[np.frombuffer(text, np.uint8)]
    inside = (data != 32) & (data != 10)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.append(np.flatnonzero(first[inside]), np.count_nonzero(inside)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data[inside])]).dictionary_encode()
    piece = np.cumsum(data == 10, dtype=np.int32)[first]
    place = np.arange(1, len(piece) + 1) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
    ids = np.zeros(place[-1] + 2 if len(place) else 1, np.int32)
    ids[place] = words.indices.to_numpy() + 1
    return ids, words.dictionary


def _neighbours(ids: np.ndarray, step: int) -> np.ndarray:
    """The word behind each position, once positions are sorted by their word and the next ones in direction ``step``."""
    place = order = np.arange(len(ids))
    for ahead in (2, 1, 0):
        order = order[np.sort(np.roll(ids, -ahead * step)[order] * np.int64(len(ids)) + place) % len(ids)]
    return np.roll(ids, step)[order]


class PhraseIndex:
    """Phrases of a text in both orders of its positions, extended word by word, up to four words."""

    def __init__(self, before: np.ndarray, after: np.ndarray):
        self.words = np.int64(before.max()) + 1
        self.side = {"left": before, "right": after}
        place = np.arange(len(before))
        #: Sorted (word, position): how many smaller entries there are is where a word's interval goes on.
        self.sorted = {side: np.sort(words * np.int64(len(words)) + place) for side, words in self.side.items()}

    def single(self) -> dict:
        """The intervals of all words: where they begin in both orders, their sizes and the phrases' words."""
        size = np.bincount(self.side["left"], minlength=self.words)
        start = np.cumsum(size) - size
        return {"left": start[1:], "right": start[1:], "size": size[1:], "phrase": np.arange(1, self.words)[:, None]}

    def extended(self, found: dict, side: str) -> dict:
        """All phrases with one more word on ``side``."""
        other = "left" if side == "right" else "right"
        if "last" in found:  # where they begin on the side that grew last is looked up only now, for those still wanted
            found = found | {found["last"]: np.searchsorted(self.sorted[found["last"]], found[found["last"]])}
        begin = np.cumsum(found["size"]) - found["size"]
        row = np.repeat(np.arange(len(begin)), found["size"])
        word = self.side[side][np.arange(len(row)) + (found[side] - begin)[row]]
        key, size = np.unique(row * self.words + word, return_counts=True)
        row, word = key // self.words, key % self.words
        smaller = np.cumsum(size) - size - begin[row]
        phrase = found["phrase"][row]
        longer = {side: word * len(self.side[side]) + found[side][row], other: found[other][row] + smaller, "size": size,
                  "phrase": np.column_stack([phrase, word] if side == "right" else [word, phrase])}
        return _only(longer, word > 0) | {"last": side}


def _only(found: dict, keep: np.ndarray) -> dict:
    return {name: values if name == "last" else values[keep] for name, values in found.items()}


def _word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    """A hash for each word by id, and 0 for the id 0."""
    seed = xxhash.xxh64_intdigest(lang)
    return np.array([0, *(xxhash.xxh64_intdigest(w, seed) for w in words.to_numpy(zero_copy_only=False).tolist())], np.uint64)


def _hashes(phrases: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """32 bits for each phrase: short to shuffle, and phrases that share them can only pass together."""
    out = np.zeros(len(phrases), np.uint64)
    for column in phrases.T:
        out = (out ^ word_hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out >> np.uint64(32)


def _opened(bitmap: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(bitmap), np.uint64)


def _may_be_frequent(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    place = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array, np.ndarray]]:
    """Each language, its texts as word ids, the words and their hashes, for about as much text as one index takes."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def shards() -> Iterator[tuple[str, np.ndarray, pa.Array, np.ndarray]]:
        for lang, some in held.items():
            ids, words = word_ids(b"\n".join(some))
            if len(words):
                yield lang, ids, words, _word_hashes(lang, words)
        held.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            value = text.as_py() or b""
            held.setdefault(lang, []).append(value)
            size += len(value)
            if size >= SHARD_BYTES:
                yield from shards()
                size = 0
    yield from shards()


def write_indexes(docs: DataFrame, folder: str, frequent: bytes) -> DataFrame:
    """Write the indexes of ``docs(lang, text)`` to files, one for each task; returns ``file, lang, n_words`` of each.

    Words that are not ``frequent`` end a piece of text, as no phrase to find
    holds them; ``n_words`` counts them too. An index is read back as a whole
    and by one task, so it needs no place in a table's rows.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        name, out, bitmap = f"{uuid.uuid4().hex}.arrow", None, _opened(frequent)
        for lang, ids, words, hashes in _shards(batches):
            keep = _may_be_frequent(_hashes(np.arange(len(hashes))[:, None], hashes), bitmap)
            keep[0] = False
            n_words, ids = np.count_nonzero(ids), (np.cumsum(keep, dtype=np.int32) * keep)[ids]
            ids = np.append(ids[(ids > 0) | (np.roll(ids, 1) > 0)], np.int32(0))
            words = words.filter(pa.array(keep[1:]))
            if out is None:
                stream = store.open_output_stream(f"{base}/{name}", compression=None)
                out = pa.ipc.new_file(stream, INDEX, options=pa.ipc.IpcWriteOptions(compression="zstd"))
            sides = [pa.array([_bytes_by_place(_neighbours(ids, step))], pa.binary()) for step in (1, -1)]
            out.write_batch(pa.RecordBatch.from_arrays([pa.array([lang]), pa.ListArray.from_arrays([0, len(words)], words), *sides], schema=INDEX))
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([lang]), pa.array([n_words])], ["file", "lang", "n_words"])
        if out:
            out.close()
            stream.close()

    return stored(docs.mapInArrow(write, "file string, lang string, n_words long"), "phrase-indexes")


def read_indexes(files: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple[str, pa.Array, PhraseIndex]]:
    """The languages, words and indexes in the listed files, one at a time."""
    store, base = open_folder(folder)
    for batch in files:
        for name in batch["file"].to_pylist():
            with store.open_input_file(f"{base}/{name}") as stream:
                found = pa.ipc.open_file(stream)
                for i in range(found.num_record_batches):
                    index = found.get_batch(i)
                    sides = (_numbers(index[side][0].as_buffer()).view(np.int32) for side in ("before", "after"))
                    yield index["lang"][0].as_py(), index["words"][0].values, PhraseIndex(*sides)


def _phrases(order: PhraseIndex, word_hashes: np.ndarray, bitmaps: list[np.ndarray], most_words: int) -> Iterator[tuple[dict, np.ndarray]]:
    """The phrases of an index by length, and their hashes; bitmap i tells which of i + 1 words may be frequent."""
    found = order.single()
    yield found, _hashes(found["phrase"], word_hashes)
    for length in range(2, most_words + 1):
        side = "right" if length % 2 == 0 else "left"
        found = order.extended(found, side)
        new_part = found["phrase"][:, 1:] if side == "right" else found["phrase"][:, :-1]
        found = _only(found, _may_be_frequent(_hashes(new_part, word_hashes), bitmaps[length - 2]))
        hashes = _hashes(found["phrase"], word_hashes)
        if length <= len(bitmaps):
            keep = _may_be_frequent(hashes, bitmaps[length - 1])
            found, hashes = _only(found, keep), hashes[keep]
        yield found, hashes


def _bytes_by_place(values: np.ndarray) -> bytes:
    """32-bit numbers as all their first bytes, then all second ones and so on: the zeros of small numbers lie together and compress away."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def packed_counts(hashes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """``range, hashes, counts``: 32-bit hashes with their counts, sorted and stored by their gaps, a row for each range of hashes."""
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]
    ranges, first = np.unique(hashes >> np.uint64(32 - RANGE_BITS), return_index=True)
    ends = [*first[1:].tolist(), len(hashes)]
    rows = [(_bytes_by_place(np.diff(hashes[i:j], prepend=np.uint64(0))), _bytes_by_place(n[i:j])) for i, j in zip(first.tolist(), ends)]
    return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), *(pa.array([r[k] for r in rows], pa.binary()) for k in (0, 1))],
                                      ["range", "hashes", "counts"])


def summed_counts(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Each hash in rows of ``packed_counts`` once, with the sum of its counts."""
    hashes = np.concatenate([np.cumsum(_numbers(x), dtype=np.int64) for x in packed["hashes"].to_pylist()])
    found, place = np.unique(hashes, return_inverse=True)
    return found, np.bincount(place, np.concatenate([_numbers(x) for x in packed["counts"].to_pylist()])).astype(np.int64)


def packed_phrases(lang: str, parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """``range, lang, size, phrases``: the phrases of some indexes with their counts, a row for each range of phrases that begin alike.

    ``parts`` has the words of each index, its phrases as ids of these, with 0
    after the last word, and their counts. The beginnings of a phrase are
    phrases of its index too. Sorted, they come right before it, so of more than
    two words only the last one is stored.
    """
    words = pa.concat_arrays([words for words, _, _ in parts]).dictionary_encode()
    ids = np.split(words.indices.to_numpy() + 1, np.cumsum([len(words) for words, _, _ in parts])[:-1])
    phrases = np.concatenate([np.append(0, new)[old] for new, (_, old, _) in zip(ids, parts)])
    ranges = _hashes(phrases[:, :2], _word_hashes(lang, words.dictionary)) >> np.uint64(32 - TEXT_RANGE_BITS)
    halves = phrases[:, ::2] << 32 | phrases[:, 1::2]
    order = np.lexsort((halves[:, 1], halves[:, 0], ranges))
    phrases, ranges = phrases[order], ranges[order]
    first = np.flatnonzero(np.diff(halves[order], axis=0, prepend=-1).any(axis=1))
    phrases, ranges, n = phrases[first], ranges[first], np.add.reduceat(np.concatenate([n for _, _, n in parts])[order], first)
    length = np.count_nonzero(phrases, axis=1)
    new = words.dictionary.take(pa.array(phrases[np.arange(len(phrases)), length - 1] - 1))
    pairs = pc.binary_join_element_wise(words.dictionary.take(pa.array(phrases[:, 0] - 1)), new, b" ")
    new = pc.if_else(pa.array(length == 2), pairs, new)
    found, starts = np.unique(ranges, return_index=True)
    ends = np.append(starts[1:], len(ranges))
    texts = pc.binary_join(pa.ListArray.from_arrays(np.append(starts, len(ranges)).astype(np.int32), new), b"\n")
    rows = [zlib.compress(length[i:j].astype(np.uint8).tobytes() + _bytes_by_place(n[i:j]) + text.as_py(), 4) for i, j, text in zip(starts, ends, texts)]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.repeat(lang, len(rows)), pa.array((ends - starts).astype(np.int32)), pa.array(rows, pa.binary())],
                                      ["range", "lang", "size", "phrases"])


def summed_phrases(packed: pa.Table) -> pa.Table:
    """``lang, phrase, a``: each phrase in rows of ``packed_phrases`` once, with the sum of its counts."""
    sizes = packed["size"].to_pylist()
    rows = [zlib.decompress(row) for row in packed["phrases"].to_pylist()]
    length = np.concatenate([np.frombuffer(row, np.uint8, size) for row, size in zip(rows, sizes)])
    n = np.concatenate([_numbers(row[size : 5 * size]) for row, size in zip(rows, sizes)]).astype(np.int64)
    phrase = pa.array(b"\n".join(row[5 * size :] for row, size in zip(rows, sizes)).split(b"\n"), pa.binary())
    for words in range(3, MOST_WORDS + 1):
        longer = np.flatnonzero(length == words)
        beginning = np.maximum.accumulate(np.where(length == words - 1, np.arange(len(length)), 0))[longer]
        whole = pc.binary_join_element_wise(phrase.take(pa.array(beginning)), phrase.take(pa.array(longer)), b" ")
        phrase = pc.replace_with_mask(phrase, pa.array(length == words), whole)
    lang = packed["lang"].take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
    found = pa.table({"lang": lang, "phrase": phrase.cast(pa.string()), "n": n}).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
    return found.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "a"])


def _bitmap(rows: DataFrame, counts: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]], min_count: int, map_bits: int) -> bytes:
    """A bitmap of the hashes that ``counts`` finds at least ``min_count`` times in all of ``rows``, compressed, as every executor gets it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for found in counts(batches):
            held.append(found)
            size += len(found[0])
            if size >= PACKED_TOGETHER:
                yield packed_counts(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if size:
            yield packed_counts(*map(np.concatenate, zip(*held)))

    def often(packed: pa.Table) -> pa.Table:
        hashes, n = summed_counts(packed)
        return pa.table({"hash": hashes[n >= min_count]})

    frequent = rows.mapInArrow(counted, "range int, hashes binary, counts binary").groupBy("range").applyInArrow(often, "hash long")
    bits = frequent.select(F.col("hash").bitwiseAND((1 << map_bits) - 1).alias("bit"))
    groups = (bits.groupBy(F.shiftright("bit", 6).alias("place"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow())
    bitmap = np.zeros(1 << (map_bits - 6), np.uint64)
    bitmap[groups["place"].to_numpy()] = groups["bits"].to_numpy().view(np.uint64)
    return zlib.compress(bitmap, 1)


def frequent_phrases(docs: DataFrame, most_words: int = MOST_WORDS, min_count: int = MIN_COUNT, map_bits: int = MAP_BITS) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, a`` of all phrases of up to ``most_words`` (4 at most) words that occur ``min_count`` times, and ``lang, n`` of all words."""
    folder = new_folder(docs.sparkSession, "phrase-index-files")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, ids, _, hashes in _shards(batches):
            yield _hashes(np.arange(1, len(hashes))[:, None], hashes), np.bincount(ids, minlength=len(hashes))[1:]

    bitmaps = [_bitmap(texts, words, min_count, map_bits)]
    indexes = write_indexes(texts, folder, bitmaps[0])
    names = indexes.select("file").distinct()
    files = names.repartition(max(1, names.count()))

    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        opened = [*map(_opened, bitmaps)]
        for lang, words, index in read_indexes(batches, folder):
            *_, (found, hashes) = _phrases(index, _word_hashes(lang, words), opened, len(opened) + 1)
            yield hashes, found["size"]

    while len(bitmaps) < most_words:
        bitmaps.append(_bitmap(files, longest, min_count, map_bits))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = [*map(_opened, bitmaps)]
        held: dict[str, list[tuple[pa.Array, np.ndarray, np.ndarray]]] = {}
        size = 0
        for lang, words, index in read_indexes(batches, folder):
            found = [some for some, _ in _phrases(index, _word_hashes(lang, words), opened, most_words)]
            phrases = np.concatenate([np.pad(some["phrase"].astype(np.int32), ((0, 0), (0, MOST_WORDS - some["phrase"].shape[1]))) for some in found])
            held.setdefault(lang, []).append((words, phrases, np.concatenate([some["size"] for some in found])))
            size += len(phrases)
            if size >= PACKED_TOGETHER:
                yield from (packed_phrases(*some) for some in held.items())
                held, size = {}, 0
        yield from (packed_phrases(*some) for some in held.items())

    def often(packed: pa.Table) -> pa.Table:
        found = summed_phrases(packed)
        return found.filter(pc.greater_equal(found["a"], min_count))

    phrases = (files.mapInArrow(named, "range int, lang string, size int, phrases binary")
               .groupBy("range").applyInArrow(often, "lang string, phrase string, a long"))
    return stored(phrases, "phrases"), indexes.groupBy("lang").agg(F.sum("n_words").alias("n"))


def _part(words: str, first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def collocations(docs: DataFrame, most_words: int = MOST_WORDS, min_count: int = MIN_COUNT, absorbed_percent: int = ABSORBED_PERCENT,
                 best: int = BEST, map_bits: int = MAP_BITS) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of every language in ``docs(text, lang)``.

    Words are split at white space and phrases end at punctuation and line
    breaks; A-Z count as lower case. ``a`` is how often the phrase occurs, ``l``
    and ``r`` how often its parts do, for the cut that gives the lowest
    ``score``: two million times ``a / (l + r)``, rounded down. ``n`` counts the
    language's words. A phrase that occurs mostly within one longer phrase is
    left out. Null texts count as empty and null languages as 'und'; texts
    without words add nothing, an empty table gives no rows, repeated rows
    count each time, and further columns are ignored.
    """
    phrases, totals = frequent_phrases(docs, most_words, min_count, map_bits)
    candidates = phrases.withColumn("words", F.split("phrase", " ")).withColumn("length", F.size("words")).where("length > 1")
    # The longest run inside a longer phrase is one word shorter, and no less frequent than any longer phrase around it.
    within = (candidates.where("length > 2")
              .select("lang", F.col("a").alias("longer"), F.explode(F.array(_part("words", 1, F.col("length") - 1), _part("words", 2, F.col("length") - 1))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    wide = "decimal(20,0)"
    absorbed = F.col("longer").cast(wide) * 100 >= F.col("a").cast(wide) * absorbed_percent
    left = candidates.join(within, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
    cuts = left.select("lang", "phrase", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part("words", 1, F.col("k")).alias("head"), _part("words", F.col("k") + 1, F.col("length") - F.col("k")).alias("tail"))
    scored = (cuts.join(phrases.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
              .join(phrases.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"])
              .withColumn("score", F.expr(f"2000000 * cast(a as {wide}) div (cast(l as {wide}) + r)")))
    lowest = (scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
