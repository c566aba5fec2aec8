"""The landed lake: bronze partitions, quarantine, token vault and batch ledger.

Layout under a lake folder::

    bronze/<entity>/ingest_date=<d>/batch_id=<b>/part-*.parquet
    quarantine/entity=<e>/batch_id=<b>/part-*.parquet
    vault/<build>/part-*.parquet
    <rebuilt table>/<build>/part-*.parquet
    builds/part-*.parquet
    ledger/part-*.parquet

A batch is committed when its ledger row exists.  Data, quarantine and vault
are written first and the ledger row last, so a job stopped in between leaves
only uncommitted partitions, which the rerun overwrites (dynamic partition
overwrite replaces exactly the partitions it writes).  Readers see
committed batches only: the path's batch id must be registered, whatever
the rows themselves claim.

Tables that are rebuilt in full get a new folder per build, and ``builds``
names the one that readers see.  Earlier builds are never touched here; the
storage's retention removes them.  The vault holds raw personal data, so its
folders, old ones included, need storage permissions that let only their owner
read them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, LongType, StringType, StructField, StructType, TimestampType,
)

from ledgerline.functions.tokens import token
from ledgerline.operators.gate import quarantine_records, tokenise, validate
from ledgerline.sources.extracts import AUDIT_COLUMNS, EXTRACTS, Extract, batch_date, declared_type

LEDGER_SCHEMA = StructType([
    StructField("batch_id", StringType()),
    StructField("entity", StringType()),
    StructField("ingest_date", DateType()),
    StructField("rows_read", LongType()),
    StructField("rows_landed", LongType()),
    StructField("rows_quarantined", LongType()),
    StructField("watermark_from", TimestampType()),
    StructField("watermark_to", TimestampType()),
    StructField("status", StringType()),
    StructField("registered_at", TimestampType()),
    StructField("failure_reason", StringType()),
])

VAULT_SCHEMA = StructType([
    StructField("token", StringType()),
    StructField("raw_value", StringType()),
    StructField("first_seen_entity", StringType()),
    StructField("first_seen_column", StringType()),
    StructField("first_seen_batch_id", StringType()),
    StructField("created_at", TimestampType()),
])

ERASURE_SCHEMA = StructType([StructField("token", StringType()), StructField("erased_at", TimestampType())])

QUARANTINE_SCHEMA = StructType([
    StructField("batch_id", StringType()),
    StructField("entity", StringType()),
    StructField("record_key", StringType()),
    StructField("column_name", StringType()),
    StructField("reason", StringType()),
    StructField("offending_value", StringType()),
    StructField("value_is_tokenised", BooleanType()),
])


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_attempts(spark: SparkSession, lake: str) -> DataFrame:
    """Every ledger row ever written: a batch that failed before it landed has several."""
    return read_or_empty(spark, f"{lake}/ledger", LEDGER_SCHEMA)


def read_ledger(spark: SparkSession, lake: str) -> DataFrame:
    """One row per batch: its commit, or its last failure while it has none."""
    standing = F.struct(F.col("status") == "registered", "registered_at")
    current = read_attempts(spark, lake).groupBy("batch_id").agg(
        F.max_by(F.struct(*LEDGER_SCHEMA.names), standing).alias("current"))
    return current.select("current.*")


BUILD_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("build", StringType()), StructField("built_at", TimestampType()),
])


def current_folder(spark: SparkSession, lake: str, name: str) -> str:
    """Folder of the build of a table that readers see."""
    builds = read_or_empty(spark, f"{lake}/builds", BUILD_SCHEMA).where(F.col("table_name") == name)
    return f"{lake}/{name}/{builds.agg(F.max_by('build', 'built_at')).first()[0] or 'first'}"


def publish(df: DataFrame, lake: str, name: str) -> DataFrame:
    """Rebuild a table in full: write a new build, then point readers to it.  Returns the rows as stored."""
    spark, build = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{lake}/{name}/{build}")
    spark.range(1).select(
        F.lit(name).alias("table_name"), F.lit(build).alias("build"), F.current_timestamp().alias("built_at")
    ).write.mode("append").parquet(f"{lake}/builds")
    return spark.read.schema(df.schema).parquet(f"{lake}/{name}/{build}")


def read_vault(spark: SparkSession, lake: str) -> DataFrame:
    return read_or_empty(spark, current_folder(spark, lake, "vault"), VAULT_SCHEMA)


def grow_vault(spark: SparkSession, lake: str, sightings: DataFrame) -> None:
    """Insert tokens the vault has never held; erased tokens stay out when their values are read again."""
    erased = read_or_empty(spark, f"{lake}/vault_erasures", ERASURE_SCHEMA).select("token")
    known = read_vault(spark, lake).select("token").union(erased)
    merge_vault(known, sightings).write.mode("append").parquet(current_folder(spark, lake, "vault"))


def read_quarantine(spark: SparkSession, lake: str) -> DataFrame:
    return read_or_empty(spark, f"{lake}/quarantine", QUARANTINE_SCHEMA)


def landed_and_refused(df: DataFrame, extract: Extract, token_key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate an extract: (validated rows, landed tokenised rows, quarantine rows)."""
    validated = validate(df, extract.key, extract.filled)
    landed = tokenise(
        validated.where(F.col("_reason").isNull()).drop("_reason", "_column"),
        extract.identifiers,
        token_key,
    )
    refused = quarantine_records(validated, extract.entity, extract.key, extract.identifiers, token_key)
    return validated, landed, refused


def vault_sightings(df: DataFrame, extract: Extract, token_key: str) -> DataFrame:
    """(token, raw_value, entity, column, batch) for every non-null identifier value."""
    if not extract.identifiers:
        return None
    stacked = df.select(
        "_batch_id",
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("raw_value"))
                for c in extract.identifiers
            ])
        ).alias("s"),
    ).where(F.col("s.raw_value").isNotNull())
    return stacked.select(
        token(F.col("s.raw_value"), token_key).alias("token"),
        F.col("s.raw_value").alias("raw_value"),
        F.substring_index(F.col("_batch_id"), "-", 1).alias("first_seen_entity"),
        F.col("s.column").alias("first_seen_column"),
        F.col("_batch_id").alias("first_seen_batch_id"),
    )


def first_sightings(sightings: DataFrame) -> DataFrame:
    """One row per token: the sighting with the smallest batch, entity, column.

    ``min`` over a struct orders by its fields in turn, so the choice is a
    plain aggregation with map-side partial aggregation, not a sort per token.
    """
    best = sightings.groupBy("token").agg(
        F.min(F.struct("first_seen_batch_id", "first_seen_entity", "first_seen_column", "raw_value")).alias("m")
    )
    return best.select(
        "token",
        F.col("m.raw_value").alias("raw_value"),
        F.col("m.first_seen_entity").alias("first_seen_entity"),
        F.col("m.first_seen_column").alias("first_seen_column"),
        F.col("m.first_seen_batch_id").alias("first_seen_batch_id"),
    )


def merge_vault(existing: DataFrame, new_sightings: DataFrame) -> DataFrame:
    """Insert-only merge: rows for tokens the vault does not hold yet."""
    fresh = first_sightings(new_sightings).join(existing.select("token"), "token", "left_anti")
    return fresh.withColumn("created_at", F.current_timestamp())


def batch_counts(validated: DataFrame, entity: str) -> DataFrame:
    return validated.groupBy(F.col("_batch_id").alias("batch_id")).agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col("_reason").isNull()).alias("rows_landed"),
        F.count_if(F.col("_reason").isNotNull()).alias("rows_quarantined"),
        F.max("updated_at").alias("_max_updated"),
    ).withColumn("entity", F.coalesce(F.substring_index(F.col("batch_id"), "-", 1), F.lit(entity))).withColumn(
        "ingest_date", batch_date("batch_id"))


def ingest_extracts(spark: SparkSession, root_tables: dict[str, DataFrame], lake: str,
                    token_key: str) -> DataFrame:
    """Land every uncommitted batch of the given extracts into ``lake``.

    Batches already in the ledger are skipped, so a rerun lands no
    committed batch twice; partitions of uncommitted batches are replaced.
    Returns the ledger rows written by this run.
    """
    committed = read_ledger(spark, lake).where(F.col("status") == "registered").select("batch_id")
    ledger_rows, failed = [], []
    for table, df in root_tables.items():
        ex = EXTRACTS[table]
        breaking = breaking_drift(df, ex)
        if breaking:
            # Breaking drift fails this entity's batches and no other; nothing lands.
            failed.append(df.join(committed, df["_batch_id"] == committed["batch_id"], "left_anti")
                          .select(F.col("_batch_id").alias("batch_id")).distinct()
                          .withColumn("failure_reason", F.lit("; ".join(breaking))))
            continue
        df = df.select(*[c for c in df.columns if c in set(ex.columns) | set(AUDIT_COLUMNS)])
        todo = df.join(committed, df["_batch_id"] == committed["batch_id"], "left_anti")
        validated, landed, refused = landed_and_refused(todo, ex, token_key)
        validated = validated.persist()
        # Rebalance by the output partition so each batch directory gets few,
        # reasonably sized files; adaptive execution splits an oversized batch.
        (landed.withColumn("ingest_date", batch_date("_batch_id"))
         .withColumn("batch_id", F.col("_batch_id"))
         .hint("rebalance", "ingest_date", "batch_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ingest_date", "batch_id")
         .parquet(f"{lake}/bronze/{ex.entity}"))
        (refused.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("entity", "batch_id")
         .parquet(f"{lake}/quarantine"))
        sightings = vault_sightings(
            validated.where(F.col("_reason").isNull()), ex, token_key
        )
        if sightings is not None:
            grow_vault(spark, lake, sightings)
        ledger_rows.append(batch_counts(validated, ex.entity).persist())
        ledger_rows[-1].count()
        validated.unpersist()
    if failed:
        reduce(DataFrame.unionByName, failed).select(
            "batch_id", F.substring_index("batch_id", "-", 1).alias("entity"), batch_date("batch_id").alias("ingest_date"),
            *[F.lit(None).cast("bigint").alias(c) for c in ("rows_read", "rows_landed", "rows_quarantined")],
            F.lit(None).cast("timestamp").alias("watermark_from"), F.lit(None).cast("timestamp").alias("watermark_to"),
            F.lit("failed").alias("status"), F.current_timestamp().alias("registered_at"), "failure_reason",
        ).write.mode("append").parquet(f"{lake}/ledger")
    if not ledger_rows:
        return read_ledger(spark, lake).limit(0)
    new = reduce(DataFrame.unionByName, ledger_rows)
    new = with_watermarks(new, read_ledger(spark, lake).where(F.col("status") == "registered"))
    new = new.select(
        "batch_id", "entity", "ingest_date", "rows_read", "rows_landed", "rows_quarantined",
        "watermark_from", "watermark_to", F.lit("registered").alias("status"),
        F.current_timestamp().alias("registered_at"), F.lit(None).cast("string").alias("failure_reason"),
    )
    new.write.mode("append").parquet(f"{lake}/ledger")
    return new


def breaking_drift(df: DataFrame, extract: Extract) -> list[str]:
    """Breaking differences between a delivered extract and its contract.

    A declared column that is missing, or present with another type, is
    breaking; an added column is not (it is dropped before landing).
    """
    observed = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for column in list(extract.columns) + list(AUDIT_COLUMNS):
        if column not in observed:
            problems.append(f"{column} removed")
        elif observed[column] != declared_type(column) and column not in TYPE_EXCEPTIONS:
            problems.append(f"{column} is {observed[column]}, declared {declared_type(column)}")
    return problems


# Columns whose stored type the naming rule does not describe.
TYPE_EXCEPTIONS = ("date_of_birth",)


def with_watermarks(new_batches: DataFrame, ledger: DataFrame) -> DataFrame:
    """watermark_from/to per batch, carried on from the committed ledger.

    Batches of an entity are ordered by batch id; watermark_to is the greater
    of the previous watermark and the batch's greatest updated_at (refused
    rows count), so an empty or failed batch leaves it unmoved.
    """
    from pyspark.sql import Window
    prior = ledger.groupBy("entity").agg(F.max("watermark_to").alias("_prior"))
    w = Window.partitionBy("entity").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_prev = Window.partitionBy("entity").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    j = new_batches.join(prior, "entity", "left")
    return j.withColumn(
        "watermark_to", F.greatest(F.max("_max_updated").over(w), F.col("_prior"))
    ).withColumn(
        "watermark_from", F.greatest(F.max("_max_updated").over(w_prev), F.col("_prior"))
    ).drop("_prior", "_max_updated")


def read_committed(spark: SparkSession, lake: str, entity: str, schema: StructType) -> DataFrame:
    """Bronze rows of committed batches only: the path's batch id must be registered."""
    full = StructType(list(schema.fields) + [
        StructField("ingest_date", DateType()), StructField("batch_id", StringType())
    ])
    rows = read_or_empty(spark, f"{lake}/bronze/{entity}", full)
    # The ledger holds one row per batch (bounded by entities x days), so it is broadcast.
    ledger = read_ledger(spark, lake).where((F.col("entity") == entity) & (F.col("status") == "registered")).select(
        "batch_id")
    return rows.join(ledger, "batch_id", "left_semi").select(*[f.name for f in full.fields])


def register_feed_batches(spark: SparkSession, lake: str, entity: str, batches: DataFrame) -> None:
    """Commit landed deliveries (batch_id, ingest_date, rows_landed, rows_quarantined) that the ledger lacks.

    Call it after their data is written.
    """
    known = read_ledger(spark, lake).where(F.col("status") == "registered").select("batch_id")
    rows = batches.join(known, "batch_id", "left_anti").select(
        "batch_id",
        F.lit(entity).alias("entity"),
        "ingest_date",
        (F.col("rows_landed") + F.col("rows_quarantined")).cast("bigint").alias("rows_read"),
        F.col("rows_landed").cast("bigint"),
        F.col("rows_quarantined").cast("bigint"),
        F.lit(None).cast("timestamp").alias("watermark_from"),
        F.lit(None).cast("timestamp").alias("watermark_to"),
        F.lit("registered").alias("status"),
        F.current_timestamp().alias("registered_at"),
        F.lit(None).cast("string").alias("failure_reason"),
    )
    rows.write.mode("append").parquet(f"{lake}/ledger")


def erase_tokens(spark: SparkSession, lake: str, tokens: DataFrame) -> None:
    """Log the given tokens that the vault holds, with the time, and rebuild the vault without them.

    Landed, tokenised data is left untouched: its tokens no longer resolve.
    The log comes first, so a run stopped in between is completed by the next;
    erasing a token twice logs it once.
    """
    held = read_vault(spark, lake)
    asked = held.join(tokens.select("token").distinct(), "token", "left_semi").select("token")
    if asked.isEmpty():
        return
    logged = read_or_empty(spark, f"{lake}/vault_erasures", ERASURE_SCHEMA).select("token")
    asked.join(logged, "token", "left_anti").withColumn("erased_at", F.current_timestamp()).write.mode("append").parquet(
        f"{lake}/vault_erasures")
    publish(held.join(asked, "token", "left_anti").select(*VAULT_SCHEMA.names), lake, "vault")
