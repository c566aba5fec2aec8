"""A training mix that takes an exact number of words from every source.

Each document gets a hash-random key.  The keys of a source are cut into
ranges; summing sizes per range and running a prefix sum over the ranges finds
the one range in which the budget ends, so only that range is sorted document
by document.  Sources whose target exceeds their size are repeated whole as
often as it takes before the last, partial pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.store import stored

RANGE_BITS = 14


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most_repeats: float) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: shares by weight, held to ``most_repeats`` passes.

    Sources take ``weights`` in turn, ordered by name with null last.  What a
    source cannot take is shared out again by weight among the others.  With
    sources ranked by how little size they have per unit of weight, those
    that hit the limit come first, so one pass over running sums settles it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    ranked = sizes.select("source", "source_size", turn.alias("weight"), (F.col("source_size") * most_repeats).alias("room"))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return ranked.withColumn("level", level).select(
        "source",
        "source_size",
        # The first source whose share fits its room sets the level; later ones would only give lower levels.
        F.least(
            "room",
            F.col("weight") * F.max(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level"))).over(everything),
        ).alias("target"),
    ).withColumn("target", F.coalesce("target", F.lit(0.0)))


def mix(docs: DataFrame, weights: list[float] = (1, 2, 3), most_repeats: float = 3, seed: int = 42) -> DataFrame:
    """(doc_id, size, source_size, target, taken, text_hash) for every row of ``docs`` (doc_id, text, source).

    ``taken`` counts the words taken from a document over all passes; the
    document in which a source's budget ends gives only the words still
    missing, so a source's sum is its target rounded to a whole word.  Null
    and wordless texts have size zero and give nothing.  Null is a source of
    its own.  The order depends on doc_id, text and ``seed`` alone, so reruns
    agree; rows equal in both are interchangeable.
    """
    key = F.xxhash64("doc_id", F.lit(seed))
    sized = stored(
        docs.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"), F.xxhash64("text").alias("text_hash")
        ),
        "sizes",
    ).withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), list(weights), most_repeats)
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        ranges.withColumn("before", F.coalesce(F.sum("range_size").over(running), F.lit(0)))
        .join(targets.select(F.col("source").alias("of"), "source_size", "target"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0))
        .withColumn("part", (F.round("target") - F.col("passes") * F.col("source_size")).cast("long"))
        .select(F.col("of"), F.col("range").alias("in_range"), "range_size", "before", "source_size", "target", "passes", "part")
    )
    placed = sized.join(cuts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in_range")))
    left = F.col("part") - F.col("before")
    whole = placed.where((left <= 0) | (left >= F.col("range_size"))).withColumn(
        "last", F.when(left <= 0, F.lit(0)).otherwise(F.col("size"))
    )
    in_order = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    split = placed.where((left > 0) & (left < F.col("range_size"))).withColumn(
        "last", F.greatest(F.lit(0), F.least("size", left - F.coalesce(F.sum("size").over(in_order), F.lit(0))))
    )
    taken = (F.col("passes") * F.col("size") + F.col("last")).cast("long").alias("taken")
    return whole.unionByName(split).select("doc_id", "size", "source_size", "target", taken, "text_hash")


def mixed_documents(docs: DataFrame, weights: list[float] = (1, 2, 3), most_repeats: float = 3) -> DataFrame:
    """``docs`` from which the mix takes words, with ``taken``; an input column of that name is replaced.

    Rows that repeat both doc_id and text become one row with their words summed.
    """
    taken = mix(docs, weights, most_repeats).groupBy("doc_id", "text_hash").agg(F.sum("taken").alias("words")).where("words > 0")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = rows["id"].eqNullSafe(taken["doc_id"]) & (rows["hash"] == taken["text_hash"])
    found = rows.join(taken, same).select("row", "id", "hash", "words").dropDuplicates(["id", "hash"])
    return found.select(F.col("row").withField("taken", F.col("words")).alias("row")).select("row.*")
