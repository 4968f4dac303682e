"""Documents as token ids in training order, in binary shards.

A keyed Feistel permutation gives every document's token sequence its slot in
the training order, without sorting or storing the order. Ranges of slots go to
shards. A shard holds its sequences end to end, as rows of a fixed number of
ids, so a reader goes through it in order and can start at any row.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.fertility import SPLIT
from sparkwright.llm.storage import new_folder, open_folder, stored
from sparkwright.operators.ordinal import with_source_position
from sparkwright.sources import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
ROW_TOKENS = 2048
SHARD_SEQUENCES = 4096
KEY = 8
ROUNDS = 4
_LONG_SPACE = re.compile(r"\s{4096}")
INDEX = "doc_id long, slot long, shard long, first_token long, n_tokens long"


def feistel(index: np.ndarray, size: int, key: int = KEY) -> np.ndarray:
    """Move each index below ``size`` to another place below it, one to one.

    The network permutes the next power of four; places outside the range walk
    on along their cycle until they fall inside.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(index).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for i in range(ROUNDS):
            mixed = (right + np.uint64(key * ROUNDS + i + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def id_bytes(n_ids: int) -> int:
    """Bytes for each of ``n_ids`` different ids."""
    return 2 if n_ids <= 1 << 16 else 4


@functools.lru_cache(maxsize=1)
def _coder(ranks: bytes):
    """The encoder of a rank file, and its free id, which ends every sequence."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), len(table)


def token_ids(coder, text: str) -> np.ndarray:
    """The ids of ``text``. A longer run of white space is cut, as the pattern can't match it at once."""
    ends = [m.end() for m in _LONG_SPACE.finditer(text)]
    parts = [coder.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip([0, *ends], [*ends, len(text)])]
    return np.concatenate(parts)


def write_shards(docs: DataFrame, folder: str, ranks_path: str, key: int = KEY, row_tokens: int = ROW_TOKENS,
                 shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write the token ids of ``docs``, a Parquet scan, to shards under ``folder``.

    Returns the index: each document's slot, its shard, where it starts there
    and its tokens with the end mark. Null texts are empty sequences of the end
    mark alone; repeated rows are sequences each. The last row of a shard is
    filled up with end marks.
    """
    with open(ranks_path, "rb") as f:
        ranks = f.read()
    size = docs.count()
    # The end mark is the first free id.
    width = id_bytes(ranks.count(b"\n") + 1)

    @F.arrow_udf("long")
    def slot(index: pa.Array) -> pa.Array:
        return pa.array(feistel(index.to_numpy(zero_copy_only=False), size, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = _coder(ranks)
        store, base = open_folder(folder)
        shard, out, name, written = None, None, "", 0

        def close() -> None:
            if out:
                out.write(np.full(-written % row_tokens, end, f"<u{width}").tobytes())
                out.close()
                # A task that runs again replaces the shard by the same bytes.
                store.move(f"{base}/{name}", f"{base}/{shard:08d}.bin")

        for batch in batches:
            rows = []
            for doc_id, text, place, s in zip(*(c.to_pylist() for c in batch.columns)):
                if s != shard:
                    close()
                    shard, name, written = s, f"{uuid.uuid4().hex}.part", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                ids = np.append(token_ids(coder, text or ""), end).astype(f"<u{width}")
                out.write(ids.tobytes())
                rows.append((doc_id, place, s, written, len(ids)))
                written += len(ids)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "slot", "shard", "first_token", "n_tokens"])
        close()

    placed = (with_source_position(docs.select("doc_id", "text"), "position").withColumn("slot", slot("position"))
              .withColumn("shard", F.floor(F.col("slot") / shard_sequences)).select("doc_id", "text", "slot", "shard"))
    shards = max(1, -(-size // shard_sequences))
    return stored(placed.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "slot").mapInArrow(write, INDEX), "sequence-index")


def read_rows(folder: str, shard: int, first_row: int = 0, row_tokens: int = ROW_TOKENS,
              width: int = 2) -> Iterator[np.ndarray]:
    """The rows of a shard in training order, from any row on. Ids have the ``width`` that ``id_bytes`` gives."""
    store, base = open_folder(folder)
    with store.open_input_file(f"{base}/{shard:08d}.bin") as f:
        f.seek(width * row_tokens * first_row)
        while row := f.read(width * row_tokens):
            yield np.frombuffer(row, f"<u{width}")


def training_order_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token ids in training order; returns their index."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return write_shards(read_table(spark, sf_dir, "documents"), new_folder(spark, "training-order"), ranks)
