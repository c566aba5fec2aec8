"""Document fingerprints made of spot signatures.

Very common words mark spots in running text.  A signature is such an anchor
with the content words that follow it, so menus, tables and other text without
running sentences hardly counts.  A fingerprint is the set of a text's
signatures, and two texts are as alike as the Jaccard coefficient of their sets.

To find alike documents, fingerprints are grouped by the number of their
signatures: sets of sizes m < n reach at most m / n, so only neighbouring
groups can meet.  Within them, two sets that are alike enough share one of
their rarest signatures, which makes the candidates.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.store import pieces

#: Common words of English, German, French and Spanish.
ANCHORS = frozenset(
    """a an and are as at be by for from in is it of on or that the this to was were with
    am auf das dem den der des die ein eine für im ist mit nicht sich und von war zu
    au aux ce dans du elle est et il la le les ou par pas pour que qui sur un une
    al como con de del el en es esta las lo los no para por se su una y""".split()
)
WORD = re.compile(r"\w+")
DIGITS = 8


def fingerprint(text: str | None, chain: int = 2) -> str:
    """Sorted signature hashes, eight hex digits each.

    A text in which no anchor has a full chain uses each of its words as an
    anchor; one of fewer words, or of none, gets a single hash of itself.
    """
    content, spots = [], []
    for piece in pieces(text or ""):
        for word in WORD.findall(piece.lower()):
            if word in ANCHORS:
                spots.append((word, len(content)))
            else:
                content.append(word)
    signatures = {" ".join((anchor, *content[at : at + chain])) for anchor, at in spots if at + chain <= len(content)}
    if not signatures:
        words = WORD.findall((text or "").lower())
        signatures = {" ".join(words[i : i + chain + 1]) for i in range(len(words) - chain)} or {text or ""}
    return "".join(sorted({f"{xxhash.xxh32_intdigest(s):08x}" for s in signatures}))


def signatures_of(print_: str) -> np.ndarray:
    """The distinct signatures of a fingerprint as sorted numbers."""
    return np.frombuffer(bytes.fromhex(print_), ">u4")


def likeness(one: str, other: str, least: float = 0.0) -> float:
    """Jaccard coefficient of two fingerprints; zero, without comparing, where their sizes rule out ``least``."""
    if one == other:
        return 1.0
    small, large = sorted((len(one), len(other)))
    if small < least * large:
        return 0.0
    common = len(np.intersect1d(signatures_of(one), signatures_of(other), assume_unique=True))
    return common * DIGITS / (small + large - common * DIGITS)


def spot_fingerprint(text: Column, chain: int = 2) -> Column:
    """Fingerprint of a text column; null counts as empty."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, chain) for t in texts], dtype=object)

    return of(text)


def alike_fingerprints(fingerprints: DataFrame, least: float = 0.8) -> DataFrame:
    """(a, b, likeness) for all pairs a < b of distinct fingerprints (column ``fingerprint``) that reach ``least``.

    Equal fingerprints are one: join the result back to get documents.
    """
    step = -math.log(least)

    @F.pandas_udf("array<long>")
    def parsed(prints: pd.Series) -> pd.Series:
        return pd.Series([signatures_of(p).astype(np.int64) for p in prints], dtype=object)

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y, least) for x, y in zip(a, b)], dtype="float64")

    sets = fingerprints.where("fingerprint is not null").select("fingerprint").distinct().withColumn("signatures", parsed("fingerprint"))
    held = sets.select("fingerprint", F.size("signatures").alias("size"), F.explode("signatures").alias("signature"))
    common = held.groupBy("signature").agg(F.count("*").alias("holders"))
    ranked = held.join(common, "signature").groupBy("fingerprint", "size").agg(
        F.array_sort(F.collect_list(F.struct("holders", "signature"))).alias("by_rarity")
    )
    rare = F.slice("by_rarity", 1, F.col("size") - F.ceil(F.col("size") * least - 1e-9).cast("int") + 1)
    index = ranked.select(
        "fingerprint", F.floor(F.log("size") / step).alias("length_group"), F.explode(rare["signature"]).alias("signature")
    )
    left = index.select(F.col("fingerprint").alias("a"), F.explode(F.array(*[F.col("length_group") + d for d in (-1, 0, 1)])).alias("length_group"), "signature")
    right = index.withColumnRenamed("fingerprint", "b")
    pairs = left.join(right, ["length_group", "signature"]).where("a < b").select("a", "b").distinct()
    return pairs.withColumn("likeness", compared("a", "b")).where(F.col("likeness") >= least)
