"""SentencePiece encoding and decoding with vectorised merge rounds.

The vocabulary comes from a SentencePiece BPE model file; the merging is done
here. Words are looked up in a cache, and those not in it are merged together
in flat numpy arrays: each round finds the best-ranked pair of every word,
merges all its occurrences from the left, and closes the gaps, until no pair
of the vocabulary remains.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.sources import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
MARKS = SPACE + "\n"
#: In front of a word that follows no space; a noncharacter, which few texts hold.
NO_SPACE = "\uffff"
NO_PAIR = np.iinfo(np.int32).max
#: Words kept by a worker before its cache starts anew (a bound on memory, not on input).
CACHED_WORDS = 200_000
#: Text encoded at a time, at about: enough for long arrays, and little memory beside a batch of rows.
BLOCK_BYTES = 500_000
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Changed by every normaliser but the one that only marks spaces.
_PROBE = "a  ﬁ Ａ\t é "


def default_model_path() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceEncoder:
    """Encodes texts exactly as the SentencePiece library does for a BPE model.

    ``model`` holds the bytes of the model file.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        pieces = {lib.id_to_piece(i): i for i in range(size)
                  if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        self.size, self.begin, self.end = size, lib.bos_id(), lib.eos_id()
        self.only_spaces_change = lib.normalize(_PROBE) == SPACE + _PROBE.replace(" ", SPACE)
        self.byte_ids = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.byte_fallback = not lib.is_unknown(int(self.byte_ids[0]))
        self.unknown = lib.unk_id()
        scores = np.array([lib.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.symbol = np.full(0x110000, -1, np.int32)  # of each character
        splits, joints = [], set()
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
            joints.update(zip(piece, piece[1:]))
        # Characters that no piece of their own holds still take part in merges.
        self.extra = {c: size + k for k, c in enumerate(sorted({c for p in pieces for c in p} - pieces.keys()))}
        for c, i in self.extra.items():
            self.symbol[ord(c)] = i
        known = pieces | self.extra
        self.width = size + len(self.extra)
        for piece, i in pieces.items():
            for k in range(1, len(piece)):
                left, right = known.get(piece[:k]), known.get(piece[k:])
                if left is not None and right is not None:
                    splits.append((left * self.width + right, i))
        splits.sort()
        self.pair_keys = np.array([k for k, _ in splits] or [-1], np.int64)
        self.pair_piece = np.array([i for _, i in splits] or [0], np.int32)
        self.joints = np.array(sorted(ord(a) << 21 | ord(b) for a, b in joints) or [-1], np.int64)
        self.words: dict[str, bytes] = {}

    def _pairs(self, left: np.ndarray, right: np.ndarray, together: np.ndarray) -> np.ndarray:
        """The piece that each two symbols make, or -1."""
        keys = np.where(together & (left >= 0) & (right >= 0), left.astype(np.int64) * self.width + right, -2)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_piece[at], -1)

    def encode_units(self, units: list[str]) -> list[bytes]:
        """The ids of each unit, as little-endian unsigned 32-bit integers.

        A unit is a stretch of normalised text that merges do not leave.
        """
        points = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        unit = np.repeat(np.arange(len(units)), lengths)
        symbols = self.symbol[points]
        symbols = np.where(symbols < 0, -1 - points, symbols)  # unknown: minus the code point
        # No merge crosses two characters that no piece has side by side.
        keys = points[:-1] << 21 | points[1:]
        at = np.minimum(np.searchsorted(self.joints, keys), len(self.joints) - 1)
        cut = np.concatenate([[True], (self.joints[at] != keys) | (unit[1:] != unit[:-1])]) if len(points) else np.zeros(0, bool)
        part = np.cumsum(cut) - 1
        part_unit, original = unit[cut], symbols
        part_start = np.flatnonzero(cut)
        last = np.full(len(part_start), -1, np.int64)  # rank of each part's last merge
        done, odd = [], []
        made = np.append(self._pairs(symbols[:-1], symbols[1:], part[1:] == part[:-1]), -1)[:len(symbols)]
        while len(symbols):
            ranks = np.where(made >= 0, self.rank[made], NO_PAIR)
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            best = np.minimum.reduceat(ranks, starts)
            ids = part[starts]
            # A merge must not open a pair as good as itself: then order matters beyond the best pair.
            off = (best <= last[ids]) & (best < NO_PAIR)
            odd += ids[off].tolist()
            going = (best < NO_PAIR) & ~off
            last[ids] = best
            sizes = np.diff(np.append(starts, len(symbols)))
            finished = np.repeat(best == NO_PAIR, sizes)
            done.append((part[finished], symbols[finished]))
            keep = np.repeat(going, sizes)
            hit = (ranks == np.repeat(best, sizes)) & keep
            # Of overlapping occurrences, the first, third, ... merge.
            place = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            hit &= (place - run) % 2 == 0
            symbols = np.where(hit, made, symbols)
            keep &= ~np.append(False, hit[:-1])
            hit, symbols, part, made = hit[keep], symbols[keep], part[keep], made[keep]
            # Only pairs that hold a merged symbol are new.
            new = np.flatnonzero(hit | np.append(hit[1:], False))
            right = np.minimum(new + 1, len(symbols) - 1)
            made[new] = self._pairs(symbols[new], symbols[right], (part[right] == part[new]) & (right > new))
        for p in odd:
            start = part_start[p]
            end = part_start[p + 1] if p + 1 < len(part_start) else len(original)
            ids = self._merge_in_order(original[start:end].tolist())
            done.append((np.full(len(ids), p), np.array(ids, np.int64)))
        part = np.concatenate([p for p, _ in done]) if done else np.zeros(0, np.int64)
        order = np.argsort(part, kind="stable")
        part, symbols = part[order], np.concatenate([s for _, s in done])[order] if done else part
        return self._packed(symbols, part_unit[part], len(units))

    def _packed(self, symbols: np.ndarray, unit: np.ndarray, n: int) -> list[bytes]:
        """Ids in bytes for each of n units; unknown characters become their UTF-8 bytes' ids."""
        for c, i in self.extra.items():
            symbols = np.where(symbols == i, -1 - ord(c), symbols)
        unknown = symbols < 0
        if unknown.any():
            points = -1 - symbols[unknown]
            if self.byte_fallback:
                sizes = np.ones(len(symbols), np.int64)
                sizes[unknown] = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
                raw = np.frombuffer(points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
                symbols, unit, unknown = (np.repeat(x, sizes) for x in (symbols, unit, unknown))
                symbols[unknown] = self.byte_ids[raw]
            else:  # neighbouring unknown characters are one unknown piece
                symbols = np.where(unknown, self.unknown, symbols)
                keep = ~(unknown & np.append(False, unknown[:-1] & (unit[1:] == unit[:-1])))
                symbols, unit = symbols[keep], unit[keep]
        packed = symbols.astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(unit, minlength=n))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_in_order(self, symbols: list[int]) -> list[int]:
        """One merge at a time, the best pair first and the leftmost of equals."""
        def piece(a: int, b: int) -> int:
            key = a * self.width + b
            at = int(np.searchsorted(self.pair_keys, key)) if a >= 0 and b >= 0 else len(self.pair_keys)
            return int(self.pair_piece[at]) if at < len(self.pair_keys) and self.pair_keys[at] == key else -1

        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (made := piece(symbols[i], symbols[j])) >= 0:
                heapq.heappush(heap, (int(self.rank[made]), i, made, symbols[i], symbols[j]))

        for i in range(n - 1):
            offer(i, i + 1)
        gone = -1 << 40
        while heap:
            _, i, made, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = made, gone, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [s for s in symbols if s != gone]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text without begin and end, packed as by ``encode_units``.

        The new words of all texts merge together, so that rounds run on long arrays.
        """
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        split = [self._split(text) for text in texts]
        new = [w for w in set().union(*split) if w not in self.words]
        self.words.update(zip(new, self.encode_units([self._unit(w) for w in new])))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def _split(self, text: str) -> list[str]:
        """A text's words. Those that start with neither a space mark nor a line
        break have lost a single space in front."""
        if not text:
            return []
        if self.only_spaces_change:
            words = text.replace("\n", " \n").split(" ")
            if "" not in words and SPACE not in text and NO_SPACE not in text:
                return words
            text = SPACE + text.replace(" ", SPACE)
        else:
            text = self.library.normalize(text)
        return [w if w[0] in MARKS else NO_SPACE + w for w in _UNIT.findall(text)]

    @staticmethod
    def _unit(word: str) -> str:
        return word if word[0] in MARKS else word[1:] if word[0] == NO_SPACE else SPACE + word

@functools.lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each model in a worker, with its cache of words."""
    return PieceEncoder(model)


def blocks(texts: list, chars: int = 2_000_000) -> Iterator[list]:
    """Consecutive texts of about so many characters together; null texts are empty."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def small_batches(batch: pa.RecordBatch, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch(doc_id, text)`` with at least ``size`` bytes of text together, but for the last ones."""
    block = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
    for first, end in zip(cuts, cuts[1:]):
        yield batch.slice(first, end - first)


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every document's whole text, rows and order of ``docs``.

    ``ids`` holds little-endian unsigned 32-bit integers, begin and end
    included, and ``decoded`` the text they decode to. A null text is an empty
    one: its ids are begin and end, its decoded text is empty. Repeated rows are
    encoded each; other columns are left out; no rows, no rows.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(model)
        begin, end = (np.array([i], "<u4").tobytes() for i in (enc.begin, enc.end))
        for batch in batches:
            for rows in small_batches(batch):  # each goes on its way before the next one is encoded
                ids = [begin + p + end for p in enc.encode([t or "" for t in rows["text"].to_pylist()])]
                decoded = [enc.library.decode(np.frombuffer(p, "<u4").tolist()) for p in ids]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(coded, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Length and digests of every document's ids and of the text they decode to."""
    return encoded(docs, model_path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encoding_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents with the public 32k vocabulary."""
    return encoding_digests(read_table(spark, sf_dir, "documents"), default_model_path())
