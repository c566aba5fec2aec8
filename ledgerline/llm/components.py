"""Connected components of a graph that is never held in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.store import stored


def local_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of one batch as (node, smallest node of its component), one per node that is not the smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            break
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while (root[root] != root).any():
            root = root[root]
    other = root != np.arange(len(nodes))
    return nodes[other], nodes[root[other]]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands the smallest
    neighbour it sees to its larger neighbours, then to its smaller ones.  The
    number of edges never grows, and the smallest neighbour is an aggregate
    that is combined before the shuffle, so a hub costs no more than its edges.
    """
    def linked(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.select("a", "b")
        if larger:
            both = both.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Stored, the join starts from plain rows on both sides and Spark can split a hub.
        joined = both.join(stored(least, "least"), "a")
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Here b < a for every pair: the smaller neighbours and the node itself join the least.
        out = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        return out.where("a > b").distinct()

    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pairs = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = state(pairs)
    while True:
        pairs = stored(linked(linked(pairs, True), False), "edges")
        after = state(pairs)
        if after == before:
            break
        before = after
    nodes = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
