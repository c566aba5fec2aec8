"""The text operators applied to whole stored tables, with production settings.

Every job takes (spark, root) like the jobs of the library's other tables;
``root`` holds ``documents``, ``pages``, ``benchmark``, ``labels`` and
``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontamination, forest, language, mixing, pages, passages, phrases, quality, simhash, toxicity,
)
from ledgerline.session import configure


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{root}/{name}.parquet")


def held_out(fold: int, folds: int) -> Column:
    """Documents kept away from training: those whose id falls into ``fold`` of ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled four fifths."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", held_out(0, 5).alias("held_out"))
    samples = language.sample_text(docs.where("not held_out"))
    found = language.identify_language(F.col("text"), samples, spark)
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, the probability of the top grade, and whether it is selected."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    ratings = _table(spark, root, "labels").select("doc_id", F.col("quality").alias("grade"))
    found = quality.grade(F.col("text"), quality.fit(docs, ratings), spark)
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", "found.*", (F.col("found.top_probability") >= 0.5).alias("selected")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    found = pages.main_text(_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def training_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix weighted by source takes from every document."""
    return mixing.mix(_table(spark, root, "documents")).drop("text_hash")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"), shingle=3, distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the matching passages."""
    found = decontamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.drop("doc_hash")


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document holds, and where they stood."""
    found = passages.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "row.text", "removed")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents that are not held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text", held_out(1, 3).alias("held_out"))
    model = toxicity.fit(docs.where("not held_out"), _table(spark, root, "labels"))
    scored = docs.select("doc_id", "held_out", toxicity.toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of every language whose words belong together most exclusively."""
    return phrases.collocations(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by id."""
    return forest.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
