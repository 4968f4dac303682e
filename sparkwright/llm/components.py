"""Connected components of a distributed graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``; equal roots, one component.

    Each round maps every node to the first node next to it (or itself) and
    keeps the edges between different images, so the graph shrinks until no
    edge is left. First is the smallest hash: in that order even the nodes of a
    long chain lie at random, and a round about halves them, whatever their ids.
    The maps, chained, lead to the roots. Nodes with many edges
    are aggregated before the shuffle, and joins meet stored tables, whose
    large partitions Spark can split.
    """
    maps = []
    edges = stored(edges.where("a <> b"), "edges")
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        nearest = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(F.xxhash64("b").alias("place"), F.col("b").alias("node"))).alias("first"))
                         .select("node", F.least("first", F.struct(F.xxhash64("node").alias("place"), "node")).getField("node").alias("root")), "nearest")
        maps.append(nearest)
        left = nearest.select(F.col("node").alias("a"), F.col("root").alias("new_a"))
        right = nearest.select(F.col("node").alias("b"), F.col("root").alias("new_b"))
        edges = stored(edges.join(left, "a").join(right, "b").where("new_a <> new_b")
                       .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "edges")
    if not maps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = maps.pop()
    while maps:
        later = found.select(F.col("node").alias("image"), F.col("root").alias("last"))
        first = maps.pop().select("node", F.col("root").alias("image"))
        found = first.join(later, "image", "left").select("node", F.coalesce("last", "image").alias("root"))
    return stored(found, "components")


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node reachable from each of nodes 0 to n-1 over edges (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new
