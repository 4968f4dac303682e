"""Near-duplicate documents by SimHash fingerprints in BK-trees.

A fingerprint takes the majority of each bit over the hashes of a text's word
shingles. Two fingerprints that differ in at most ``radius`` bits agree in one
of ``radius + 1`` blocks of bits, so each block's value names a bucket, and
each bucket gets BK-trees: a node's children are keyed by their Hamming
distance to it, and a search follows only the edges within the radius. Buckets
over the tree size are split into several trees, each searched by the
fingerprints of the others, so that no task holds a whole large bucket.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.components import components, local_roots
from sparkwright.llm.storage import stored
from sparkwright.operators.ordinal import with_source_position
from sparkwright.sources import read_table

SHINGLE_WORDS = 3
RADIUS = 2
#: Fingerprints in one tree, at most about; also the rows of a usual task group.
TREE_SIZE = 4096
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer; zero without words."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    size = min(shingle_words, len(words))
    starts = (ends - lengths + 1)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1:].tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        octets = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(shingle_words: int = SHINGLE_WORDS):
    """A column function from a binary UTF-8 text to its fingerprint; null counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64())

    return fingerprints


class BKForest:
    """One BK-tree for each group of ``values``; equal values of a group are one node's."""

    def __init__(self, values: np.ndarray, group: np.ndarray):
        self.values = values
        self.groups, first, self.place = np.unique(group, return_index=True, return_inverse=True)
        self.root = first
        self.child = np.full(len(values) * 65, -1, np.int64)
        node = first[self.place]  # where each value stands on its way down
        going = np.flatnonzero(np.arange(len(values)) != node)
        while len(going):
            edge = node[going] * 65 + np.bitwise_count(values[going] ^ values[node[going]])
            edges, new = np.unique(edge, return_index=True)
            self.child[edges] = going[new]
            node[going] = self.child[edge]
            going = going[node[going] != going]

    def within(self, values: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``values`` and of tree nodes of the same group, at most ``radius`` bits apart."""
        at = np.minimum(np.searchsorted(self.groups, group), len(self.groups) - 1)
        asked = np.flatnonzero(self.groups[at] == group)
        found = []
        for some in np.array_split(asked, len(asked) // 1024 + 1):
            query, node = some, self.root[at[some]]
            while len(query):
                bits = np.bitwise_count(values[query] ^ self.values[node]).astype(np.int64)
                near = bits <= radius
                found.append((query[near], node[near]))
                edges = bits[:, None] + np.arange(-radius, radius + 1)
                nodes = np.where((edges >= 0) & (edges <= 64), self.child[node[:, None] * 65 + np.clip(edges, 0, 64)], -1)
                row, column = np.nonzero(nodes >= 0)
                query, node = query[row], nodes[row, column]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (asked, asked)


def _links(radius: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Links among one task group's fingerprints, as (fingerprint, smallest reachable one)."""
        values, place = np.unique(rows["fp"].to_numpy().view(np.uint64), return_inverse=True)
        group = np.unique(rows[["bucket", "tree", "asking"]].to_numpy(), axis=0, return_inverse=True)[1]
        member = rows["member"].to_numpy()
        asks = ~member | (rows["tree"] == rows["asking"]).to_numpy()
        forest = BKForest(values[place[member]], group[member])
        query, node = forest.within(values[place[asks]], group[asks], radius)
        root = local_roots(place[asks][query], place[member][node], len(values))
        moved = np.flatnonzero(root != np.arange(len(values)))
        return pd.DataFrame({"a": values[moved].view(np.int64), "b": values[root[moved]].view(np.int64)})

    return links


def linked_fingerprints(fingerprints: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Edges ``a, b`` that connect all distinct ``fp`` at most ``radius`` bits apart."""
    bounds = [64 * i // (radius + 1) for i in range(radius + 2)]
    buckets = F.array(*[F.struct(F.lit(i).alias("block"),
                                 F.shiftrightunsigned(F.shiftleft("fp", 64 - high), 64 - high + low).alias("bits"))
                        for i, (low, high) in enumerate(zip(bounds, bounds[1:]))])
    keyed = (fingerprints.select("fp", F.inline(buckets))
             .select("fp", (F.col("bits") * (radius + 1) + F.col("block")).alias("bucket")))
    large = keyed.groupBy("bucket").count().where(F.col("count") > tree_size)
    trees = F.coalesce(F.ceil(F.col("count") / tree_size), F.lit(1))
    own = F.pmod(F.xxhash64("fp"), F.col("trees")).cast("long")
    # A fingerprint is a member of its own tree's groups and asks the trees before it.
    pairs = (keyed.join(stored(large, "large-buckets"), "bucket", "left").withColumn("trees", trees.cast("long"))
             .withColumn("own", own)
             .select("fp", "bucket", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)).alias("other"))
             .select("fp", "bucket", F.least("own", "other").alias("tree"), F.greatest("own", "other").alias("asking"),
                     (F.col("own") <= F.col("other")).alias("member")))
    groups = max(1, fingerprints.count() * (radius + 1) // tree_size)
    shard = F.pmod(F.xxhash64("bucket", "tree", "asking"), F.lit(groups)).alias("shard")
    return pairs.groupBy(shard).applyInPandas(_links(radius), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, also: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, fp, component_id, root`` and the columns ``also`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at
    most ``radius`` bits apart, itself included. Null and empty texts have
    fingerprint zero and are linked like any other; rows that repeat a
    ``doc_id`` count each; null ids are never a component's smallest unless it
    has no other. Further columns are left out.
    """
    marked = stored(docs.select("doc_id", *also, fingerprint_column(shingle_words)(F.col("text").cast("binary")).alias("fp")),
                    "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = components(linked_fingerprints(distinct, radius)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = stored(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "smallest-ids")
    return marked.join(stored(rooted.join(smallest, "root").select("fp", "root", "component_id"), "groups"), "fp")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with its columns.

    ``docs`` is a Parquet scan. Null ids come last; of equal ids the first row stays.
    """
    placed = with_source_position(docs, "__position")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "__position")
    kept = (near_duplicate_groups(placed, also=("__position",)).groupBy("root").agg(F.min(rank).alias("first"))
            .select("first.__position"))
    # Hashing the positions lets the texts stream by unsorted.
    return placed.join(stored(kept, "kept").hint("shuffle_hash"), "__position", "left_semi").select(*docs.columns)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint in hexadecimal and its component."""
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
