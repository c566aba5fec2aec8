"""From raw documents to a training mix, one stage after another.

Every stage takes (spark, docs, root) and returns the documents it keeps, with
their columns; ``run`` writes each result to the shared folder before the next
stage reads it.  The last stage adds ``taken``, the words that the mix takes
from a document over all its passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, mixing, passages, quality, simhash
from ledgerline.llm.store import stored
from ledgerline.session import configure


def keep_well_written(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely than not of the top grade."""
    ratings = configure(spark).read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("grade"))
    return quality.well_written(docs, ratings)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose fingerprints are at most three bits apart."""
    configure(spark)
    return simhash.one_per_group(docs, shingle=3, distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those of which nothing is left go."""
    configure(spark)
    cleaned = passages.remove_repeats(docs)
    kept = cleaned.where((F.size("removed") == 0) | (F.length("row.text") > 0)).select("row.*")
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold less than half of every benchmark item."""
    return decontamination.without_benchmark(docs, configure(spark).read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the mix takes words from, and how many."""
    configure(spark)
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_well_written),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
