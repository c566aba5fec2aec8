"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint bit is the majority vote of the XXH64 hashes of all word
shingles.  To find fingerprints at most ``distance`` bits apart, they are cut
into ``distance // 2 + 1`` segments: of two such fingerprints, at least one
segment differs by one bit at most.  Each segment is indexed once per bit with
that bit left out, so the two meet under an equal key and are then verified
over all 64 bits.

Equal fingerprints are collapsed first.  A key shared by many fingerprints is
cut into blocks, each pair of blocks being compared in a group of its own, and
a group returns a forest of links instead of every pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, local_forest
from ledgerline.llm.store import stored

WHITE = re.compile(rb"[\x20\x09-\x0d]")
BLOCK = 1000
KEY = ["slot", "key", "low", "high"]


def _words(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text, in lists that stay small however long the text is."""
    start = 0
    while start < len(data):
        cut = WHITE.search(data, start + size)
        end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint as a signed integer; zero when there is no word."""
    votes, total, kept = np.zeros(64, np.int64), 0, []
    for words in _words((text or "").encode().lower()):
        kept += words
        if len(kept) >= shingle:
            votes_here, count = _votes(b" ".join(kept[i : i + shingle]) for i in range(len(kept) - shingle + 1))
            votes, total, kept = votes + votes_here, total + count, kept[len(kept) - shingle + 1 :]
    if not total and kept:
        votes, total = _votes([b" ".join(kept)])
    return int(np.packbits(2 * votes > total).view(">i8")[0])


def _votes(shingles) -> tuple[np.ndarray, int]:
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return votes, len(hashes)


def simhash(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of a text column as a long; null and wordless texts give zero."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _run_of(rows: pd.DataFrame) -> np.ndarray:
    """The number of the run of equal keys that each row belongs to."""
    new = np.zeros(len(rows), bool)
    for name in KEY:
        values = rows[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def _close(distance: int):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame()
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True) if len(rest) else batch
            run = _run_of(rows)
            last = np.searchsorted(run, run[-1]) if len(run) else 0
            yield from _links(rows.iloc[:last], distance)
            rest = rows.iloc[last:]
        yield from _links(rest, distance)

    return scan


def _links(rows: pd.DataFrame, distance: int) -> Iterator[pd.DataFrame]:
    """Links within runs of equal keys, compared at growing offsets and returned as a forest."""
    if len(rows) < 2:
        return
    run, bits, a, b = _run_of(rows), rows["fp"].to_numpy(), np.empty(0, np.int64), np.empty(0, np.int64)
    at, offset = np.arange(len(rows)), 0
    while True:
        offset += 1
        at = at[at + offset < len(rows)]
        at = at[run[at] == run[at + offset]]
        if not len(at):
            break
        near = at[np.bitwise_count(bits[at].view(np.uint64) ^ bits[at + offset].view(np.uint64)) <= distance]
        a, b = np.concatenate([a, bits[near]]), np.concatenate([b, bits[near + offset]])
        if len(a) > 1 << 20:
            a, b = local_forest(a, b)
    if len(a):
        a, b = local_forest(a, b)
        yield pd.DataFrame({"a": a, "b": b})


def fingerprint_links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that join all fingerprints (column ``fp``, distinct) at most ``distance`` bits apart.

    Two fingerprints are connected through the links exactly when a chain of
    such neighbours connects them.
    """
    segments = distance // 2 + 1
    edges = [64 * s // segments for s in range(segments + 1)]
    masks = [
        (((1 << high) - (1 << low)) ^ (1 << bit)) for low, high in zip(edges, edges[1:]) for bit in range(low, high)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    # Each row becomes 64: without a fixed number of partitions the few bytes before would all go to one or two tasks.
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = fingerprints.repartition(parts).select(
        "fp", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("slot", "mask")
    ).select("slot", F.col("mask").bitwiseAND(F.col("fp")).alias("key"), "fp")
    shared = variants.groupBy("slot", "key").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    # Spark takes the variants to be as small as the fingerprints they come from and would broadcast them.
    met = (
        variants.join(shared.hint("merge"), ["slot", "key"])
        .select("slot", "key", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("slot", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp")
    )
    return met.repartition(*KEY).sortWithinPartitions(*KEY).mapInPandas(_close(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fp, component_id, component) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached through
    fingerprints at most ``distance`` bits apart.  Null and empty texts share
    fingerprint zero and are linked like any others; repeated rows come back
    as often as they came.  A null doc_id never names a component unless all
    its members lack one; ``component`` (a fingerprint) tells such groups apart.
    """
    prints = stored(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fp")), "fingerprints")
    smallest = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(smallest.select("fp"), distance))
    members = smallest.join(groups, smallest["fp"] == groups["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    named = members.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = members.join(named, "component").select("fp", "component_id", "component")
    return prints.join(labels, "fp").select("doc_id", "fp", "component_id", "component")


def one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with a single document of each near-duplicate group: the one with the smallest doc_id.

    Documents without an id come after all others; where several rows carry
    the chosen id and fingerprint, one of them stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fp")).alias("first")
    kept = near_duplicates(docs, shingle, distance).groupBy("component").agg(first).select("first.doc_id", "first.fp")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), simhash(F.col("text"), shingle).alias("fp"))
    same = rows["id"].eqNullSafe(kept["doc_id"]) & (rows["fp"] == kept["fp"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "fp"]).select("row.*")
