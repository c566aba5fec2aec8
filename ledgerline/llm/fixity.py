"""Fixity audit of archive replicas with Merkle trees over record offsets.

A leaf is the hash of one record, placed at the record's offset.  Leaves are
joined in offset order into nodes that cover fixed ranges of the archive
file, those into nodes over ranges ``fanout`` times as wide, and so on up to a
root per file.  Ranges depend on offsets alone, so the trees of two replicas
line up even where one has lost records.  The audit compares the roots and then
looks only below nodes that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.store import stored


def leaves(records: DataFrame) -> DataFrame:
    """(archive, start, hash) for every distinct record (archive, start, payload), the number of its copies in the hash.

    A null payload hashes as an absent one, unlike an empty one.  Records
    without an offset are placed below zero by their payload, so that any
    number of them spreads over the tree.
    """
    payload = F.coalesce(F.sha2("payload", 256), F.lit("absent"))
    lost = -1 - F.pmod(F.xxhash64("payload"), F.lit(1 << 40))
    placed = records.select(
        F.coalesce("archive", F.lit("")).alias("archive"), F.coalesce("start", lost).alias("start"), payload.alias("payload"))
    return placed.groupBy("archive", "start", "payload").agg(F.count("*").alias("copies")).select(
        "archive", "start", F.concat_ws("x", "payload", "copies").alias("hash"))


def parents(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes over ranges of ``width`` bytes: the hash of the hashes below them, in offset order."""
    below = F.array_sort(F.collect_list(F.struct("start", "hash")))
    text = F.array_join(F.transform(below, lambda n: F.concat_ws(":", n["start"], n["hash"])), "\n")
    return (
        nodes.groupBy("archive", (F.floor(F.col("start") / width) * width).alias("start"))
        .agg(F.sha2(text, 256).alias("hash"))
    )


def differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """(archive, start, in_left, in_right) of nodes that are not alike on both sides."""
    def side(nodes: DataFrame, name: str) -> DataFrame:
        return nodes.groupBy("archive", "start").agg(F.sort_array(F.collect_list("hash")).alias(name))

    both = side(left, "l").join(side(right, "r"), ["archive", "start"], "full")
    return both.where(~F.col("l").eqNullSafe(F.col("r"))).select(
        "archive", "start", F.col("l").isNotNull().alias("in_left"), F.col("r").isNotNull().alias("in_right")
    )


def audit(left: DataFrame, right: DataFrame, width: int = 1 << 16, fanout: int = 64, levels: int = 4) -> DataFrame:
    """Damaged records (archive, start, fault) between two replicas (archive, start, payload).

    ``fault`` is ``differs``, ``missing_left`` or ``missing_right``.  Equal
    replicas, empty ones included, give no row.  A null archive name reads as
    an empty one; damaged records without an offset come back without one.
    """
    trees = []
    for replica in (left, right):
        level = stored(leaves(replica), "leaves")
        tree = [level]
        for height in range(levels):
            level = stored(parents(level, width * fanout**height), "nodes")
            tree.append(level)
        trees.append(tree)
    bad = differing(trees[0][-1], trees[1][-1])
    for height in range(levels - 1, -1, -1):
        span = width * fanout**height
        marked = bad.select(F.col("archive").alias("a"), F.col("start").alias("s"))
        left_nodes, right_nodes = (
            tree[height].join(
                marked, (F.col("archive") == F.col("a")) & (F.floor(F.col("start") / span) * span == F.col("s")), "left_semi"
            )
            for tree in trees
        )
        bad = differing(left_nodes, right_nodes)
    fault = F.when(~F.col("in_left"), "missing_left").when(~F.col("in_right"), "missing_right").otherwise("differs")
    return bad.select("archive", F.when(F.col("start") >= 0, F.col("start")).alias("start"), fault.alias("fault"))
