"""Exact trigram-Jaccard similarity joins without forming all pairs.

Two names are compared by the Jaccard index of their trigram sets.  A
naive join compares every pair in a block, which is quadratic in the
block's size.  Here candidates come from *prefix filtering*: with all
trigrams ordered globally (rarest first), two sets with Jaccard >= t must
share at least one trigram among the first |A| - ceil(t*|A|) + 1 of each.
Only records sharing such a rare prefix trigram (and their block key) are
paired, and every candidate is then verified exactly, so the result equals
the brute-force join while common trigrams never meet.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.names import trigrams


def _prefix(records: DataFrame, freq: DataFrame, floor: Decimal) -> DataFrame:
    """(id, block..., gram) for the prefix trigrams of every record."""
    ex = records.select("_id", "_block", F.col("_grams"), F.explode("_grams").alias("gram"))
    ranked = ex.join(freq, "gram")
    n = F.size("_grams")
    keep = n - F.ceil(F.lit(floor) * n) + 1
    w = Window.partitionBy("_id").orderBy("_freq", "gram")
    return ranked.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= keep).select("_id", "_block", "gram")


def similar_pairs(left: DataFrame, right: DataFrame | None, floor: float | Decimal,
                  block: list[str] | None = None) -> DataFrame:
    """Pairs (left_id, right_id, similarity) with trigram Jaccard >= floor.

    Inputs have columns ``_id`` and ``_key`` (the padded text whose
    trigrams are compared) and, when ``block`` is given, those columns,
    which must be equal (and non-null) for a pair.  With ``right`` None the
    join is a self-join returning each pair once with left_id < right_id.
    """
    t = Decimal(str(floor))
    block = block or []

    def prep(df: DataFrame) -> DataFrame:
        b = F.struct(*[F.col(c) for c in block]) if block else F.lit(0)
        out = df.select(F.col("_id"), b.alias("_block"), trigrams(F.col("_key")).alias("_grams"))
        if block:
            out = out.where(F.col("_block").isNotNull())
            for c in block:
                out = out.where(F.col(f"_block.{c}").isNotNull())
        return out.where(F.size("_grams") > 0)

    lft = prep(left)
    rgt = lft if right is None else prep(right)
    grams = lft.select(F.explode("_grams").alias("gram"))
    if right is not None:
        grams = grams.unionAll(rgt.select(F.explode("_grams").alias("gram")))
    freq = grams.groupBy("gram").agg(F.count("*").alias("_freq"))
    lp = _prefix(lft, freq, t)
    rp = lp if right is None else _prefix(rgt, freq, t)
    cand = lp.alias("a").join(rp.alias("b"), (F.col("a._block") == F.col("b._block")) & (F.col("a.gram") == F.col("b.gram")))
    if right is None:
        cand = cand.where(F.col("a._id") < F.col("b._id"))
    cand = cand.select(F.col("a._id").alias("left_id"), F.col("b._id").alias("right_id")).distinct()
    la = lft.select(F.col("_id").alias("left_id"), F.col("_grams").alias("_ga"))
    ra = rgt.select(F.col("_id").alias("right_id"), F.col("_grams").alias("_gb"))
    v = cand.join(la, "left_id").join(ra, "right_id")
    inter = F.size(F.array_intersect("_ga", "_gb"))
    union = F.size("_ga") + F.size("_gb") - inter
    return v.where(inter >= F.lit(t) * union).select(
        "left_id", "right_id", (inter / union).alias("similarity")
    )


def padded_key(text: Column) -> Column:
    """Two spaces, the text, one space."""
    return F.concat(F.lit("  "), text, F.lit(" "))
