"""Ingestion and operations jobs: landing, watermarks, control totals, lake health."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.text import NULL_MARK, canonical_text
from ledgerline.functions.tokens import token_key
from ledgerline.operators.gate import schema_drift, validate
from ledgerline.operators.fx import scalar
from ledgerline.plans import sqltext as _sql
from ledgerline.plans.schema import declared
from ledgerline.plans.silver import latest
from ledgerline.session import shared_dir
from ledgerline.sources.extracts import (
    AUDIT_COLUMNS, DECLARED_COLUMNS, EXTRACT_TABLES, EXTRACTS, batch_date, batch_entity, declared_type, read_table,
    read_table_or_none,
)
from ledgerline.sources.feeds import CLEARING_PREFIX, feed_files
from ledgerline.sources.lake import (
    ingest_extracts, read_committed, read_ledger, read_quarantine,
)
from ledgerline.streaming.clearing import committed, land_clearing


def fresh_lake(spark: SparkSession) -> str:
    """A new lake folder under the session's shared folder."""
    return f"{shared_dir(spark)}/lake-{uuid.uuid4().hex}"


def ingest_core(spark: SparkSession, root: str, lake: str, tables=EXTRACT_TABLES,
                key: str | None = None) -> DataFrame:
    """Land the extracts' uncommitted batches into ``lake``; returns the full ledger."""
    ingest_extracts(spark, {t: read_table(spark, root, t) for t in tables}, lake, token_key(spark, key))
    return read_ledger(spark, lake)


def ingest_core_extracts(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Land every batch of the eleven extracts and return one ledger row per batch."""
    ledger = ingest_core(spark, root, lake or fresh_lake(spark))
    return declared(
        ledger,
        "entity string, batch_id string, ingest_date date, rows_read bigint, rows_landed bigint, "
        "rows_quarantined bigint",
    )


def next_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's watermark after every batch (quarantined rows count)."""
    parts = [
        read_table(spark, root, t).select("_batch_id", "updated_at") for t in EXTRACT_TABLES
    ]
    per_batch = reduce(DataFrame.unionByName, parts).groupBy(
        batch_entity().alias("entity"), F.col("_batch_id").alias("batch_id")
    ).agg(F.count("*").alias("rows"), F.max("updated_at").alias("_max"))
    upto = Window.partitionBy("entity").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("entity").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    out = per_batch.select(
        "entity", "batch_id", "rows",
        F.max("_max").over(before).alias("watermark_from"),
        F.max("_max").over(upto).alias("watermark_to"),
    )
    return declared(
        out, "entity string, batch_id string, rows bigint, watermark_from timestamp, watermark_to timestamp"
    )


def incremental_scan(df: DataFrame, key: str, columns: list[str], read_at=None, watermark=None,
                     lag_minutes: int = 15) -> DataFrame:
    """Rows the source holds at ``read_at`` whose audit time is at or after watermark - lag.

    The source holds, per key, the row with the greatest ``updated_at`` at or
    before ``read_at`` (ties to the lowest batch); soft-deleted rows stay.
    With no watermark every held row is returned.
    """
    src = df if read_at is None else df.where(F.col("updated_at") <= F.lit(read_at).cast("timestamp"))
    w = Window.partitionBy(key).orderBy(F.col("updated_at").desc(), F.col("_batch_id").asc())
    held = src.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    if watermark is not None:
        lower = F.lit(watermark).cast("timestamp") - F.expr(f"INTERVAL {int(lag_minutes)} MINUTES")
        held = held.where(F.col("updated_at") >= lower)
    return held.select(*columns)


def incremental_extract(spark: SparkSession, root: str, read_at=None, watermark=None,
                        lag_minutes: int = 15) -> DataFrame:
    cols = ["transaction_id", "transaction_status_code", "transaction_amount", "booked_at",
            "created_at", "updated_at", "is_deleted"]
    out = incremental_scan(read_table(spark, root, "txn_log"), "transaction_id", cols, read_at,
                           watermark, lag_minutes)
    return declared(
        out,
        "transaction_id bigint, transaction_status_code string, transaction_amount decimal(18,4), "
        "booked_at timestamp, created_at timestamp, updated_at timestamp, is_deleted boolean",
    )


def read_committed_bronze(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Transactions landed in bronze, as visible through the batch ledger."""
    lake = lake or fresh_lake(spark)
    ingest_core(spark, root, lake, ("txn_log",))
    schema = StructType([f for f in read_table(spark, root, "txn_log").schema.fields])
    return read_committed(spark, lake, EXTRACTS["txn_log"].entity, schema)


def landing_matches_ledger(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Landed partitions whose row count, batch or date disagree with the ledger."""
    lake = lake or fresh_lake(spark)
    ingest_core(spark, root, lake, ("txn_log",))
    return partition_agreement(spark, lake, EXTRACTS["txn_log"].entity)


def partition_agreement(spark: SparkSession, lake: str, entity: str) -> DataFrame:
    """Compare bronze partitions of one entity with its ledger rows.

    Problems: count_mismatch (rows held differ from rows_landed), unregistered
    (a partition with no ledger row), missing_partition (a ledger row with
    landed rows but no partition), batch_mismatch (a row's own batch id
    differs from its path), date_mismatch (the path date differs from the
    ledger's ingest date).
    """
    bronze = spark.read.parquet(f"{lake}/bronze/{entity}")
    held = bronze.groupBy(F.col("batch_id").alias("path_batch"), F.col("ingest_date").alias("path_date")).agg(
        F.count("*").alias("held"),
        F.count_if(F.col("_batch_id") != F.col("batch_id")).alias("foreign_rows"),
    )
    ledger = read_ledger(spark, lake).where((F.col("entity") == entity) & (F.col("status") == "registered")).select(
        F.col("batch_id").alias("path_batch"), F.col("ingest_date").alias("ledger_date"), "rows_landed"
    )
    j = held.join(ledger, "path_batch", "full")
    problems = F.array_compact(F.array(
        F.when(F.col("rows_landed").isNull(), F.lit("unregistered")),
        F.when(F.col("held").isNull() & (F.col("rows_landed") > 0), F.lit("missing_partition")),
        F.when(F.col("held") != F.col("rows_landed"), F.lit("count_mismatch")),
        F.when(F.col("foreign_rows") > 0, F.lit("batch_mismatch")),
        F.when(F.col("path_date") != F.col("ledger_date"), F.lit("date_mismatch")),
    ))
    return j.select(
        F.lit(entity).alias("entity"), F.col("path_batch").alias("batch_id"),
        F.explode(problems).alias("problem"),
        F.coalesce("held", F.lit(0)).cast("bigint").alias("rows_held"), "rows_landed",
    )


def daily_control_totals(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for table in EXTRACT_TABLES:
        df = read_table(spark, root, table)
        key = df.columns[0]
        rows = df.groupBy(F.to_date("updated_at").alias("day")).agg(F.count("*").alias("rows_read"))
        changes = df.where(F.col(key).isNotNull()).select(key, "updated_at").distinct()
        first = Window.partitionBy(key)
        changes = changes.withColumn("_is_insert", F.col("updated_at") == F.min("updated_at").over(first))
        ch = changes.groupBy(F.to_date("updated_at").alias("day")).agg(
            F.count_if("_is_insert").alias("inserts"),
            F.count_if(~F.col("_is_insert")).alias("updates"),
        )
        parts.append(
            rows.join(ch, "day", "left").select(
                F.lit(table).alias("table_name"), "day", "rows_read",
                F.coalesce("inserts", F.lit(0)).cast("bigint").alias("inserts"),
                F.coalesce("updates", F.lit(0)).cast("bigint").alias("updates"),
            )
        )
    return declared(
        reduce(DataFrame.unionByName, parts),
        "table_name string, day date, rows_read bigint, inserts bigint, updates bigint",
    )


def reconcile_source_days(df: DataFrame, key: str, entity: str) -> DataFrame:
    """What was read of each source day against what the source says changed on it.

    The claim for a day is its distinct keys and audit times.  A batch covers
    the day when its window, which starts at the greatest audit time that
    earlier batches read, opened by the start of the day; the first batch covers
    all days.  ``landed`` is the most rows, landed or quarantined, that a covering
    batch read of the day, for each of them read all of it.  Rows that other
    batches read again are ``reread_rows``.  difference = landed - claimed, null
    when nothing was claimed.
    """
    earlier = Window.partitionBy("entity").orderBy("_batch_id").rowsBetween(Window.unboundedPreceding, -1)
    windows = df.groupBy("_batch_id").agg(F.max("updated_at").alias("_max")).withColumn("entity", F.lit(entity)).select(
        "_batch_id", F.max("_max").over(earlier).alias("_opened"))
    read = df.groupBy(F.to_date("updated_at").alias("source_day"), "_batch_id").agg(F.count("*").alias("_rows")).join(
        windows, "_batch_id")
    covers = F.coalesce(F.col("_opened") <= F.col("source_day").cast("timestamp"), F.lit(True))
    zero = F.lit(0).cast("bigint")
    landing = read.groupBy("source_day").agg(
        F.coalesce(F.max(F.when(covers, F.col("_rows"))), zero).alias("landed"),
        F.coalesce(F.sum(F.when(~covers, F.col("_rows"))), zero).alias("reread_rows"),
    )
    claims = df.where(F.col(key).isNotNull()).select(key, "updated_at").distinct().groupBy(
        F.to_date("updated_at").alias("source_day")).agg(F.count("*").alias("claimed"))
    return landing.join(claims, "source_day", "left").select(
        F.lit(entity).alias("entity"), "source_day", "claimed", "landed", "reread_rows",
        (F.col("landed") - F.col("claimed")).alias("difference"),
    )


def source_day_reconciliation(spark: SparkSession, root: str,
                              tables=("customer_log", "txn_log", "payment_log")) -> DataFrame:
    """Days of the source against what was read of them, for the given extracts."""
    return reduce(DataFrame.unionByName, [
        reconcile_source_days(read_table(spark, root, t), EXTRACTS[t].key, EXTRACTS[t].entity) for t in tables
    ])


def table_digest(df: DataFrame, name: str) -> DataFrame:
    """Order-independent fingerprint: row count and sums of two 32-bit MD5 slices."""
    text = F.concat_ws(
        "|", *[F.coalesce(canonical_text(F.col(f.name), f.dataType), F.lit(NULL_MARK)) for f in df.schema.fields]
    )
    h = F.md5(F.encode(text, "UTF-8"))
    return df.select(
        F.conv(F.substring(h, 1, 8), 16, 10).cast("decimal(38,0)").alias("_hi"),
        F.conv(F.substring(h, 9, 8), 16, 10).cast("decimal(38,0)").alias("_lo"),
    ).agg(
        F.count("*").alias("row_count"),
        F.coalesce(F.sum("_hi"), F.lit(0)).cast("decimal(38,0)").alias("digest_hi"),
        F.coalesce(F.sum("_lo"), F.lit(0)).cast("decimal(38,0)").alias("digest_lo"),
    ).select(F.lit(name).alias("table_name"), "row_count", "digest_hi", "digest_lo")


def table_digests(spark: SparkSession, root: str) -> DataFrame:
    parts = [table_digest(read_table(spark, root, t), t) for t in EXTRACT_TABLES + ("feed_files",)]
    return declared(
        reduce(DataFrame.unionByName, parts),
        "table_name string, row_count bigint, digest_hi decimal(38,0), digest_lo decimal(38,0)",
    )


def _reread_flags(df: DataFrame) -> DataFrame:
    """Rows flagged when their (key, updated_at) occurs in an earlier batch."""
    key = df.columns[0]
    w = Window.partitionBy(key, "updated_at")
    return df.withColumn("_reread", F.col("_batch_id") > F.min("_batch_id").over(w))


def ingest_statistics(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for table in EXTRACT_TABLES:
        df = _reread_flags(read_table(spark, root, table))
        key = df.columns[0]
        parts.append(
            df.groupBy(batch_entity().alias("entity"), batch_date().alias("ingest_date")).agg(
                F.count_distinct("_batch_id").alias("batches"),
                F.count("*").alias("rows"),
                F.count_if("_reread").alias("reread_rows"),
                F.count_distinct(key).alias("distinct_keys"),
            )
        )
    return declared(
        reduce(DataFrame.unionByName, parts),
        "entity string, ingest_date date, batches bigint, rows bigint, reread_rows bigint, distinct_keys bigint",
    )


def core_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Refusals of the gate over every extract: (source, batch, reason, column)."""
    parts = []
    for table in EXTRACT_TABLES:
        ex = EXTRACTS[table]
        v = validate(read_table(spark, root, table), ex.key, ex.filled).where(F.col("_reason").isNotNull())
        parts.append(v.select(
            F.coalesce(batch_entity(), F.lit(ex.entity)).alias("source"), F.col("_batch_id").alias("batch"),
            F.col("_reason").alias("reason"), F.col("_column").alias("column_name"),
        ))
    return reduce(DataFrame.unionByName, parts)


def summarise_quarantine(refusals: DataFrame) -> DataFrame:
    """Refused rows and distinct batches (or files) per source, reason and column."""
    return refusals.select(
        "source", "reason",
        F.when(F.col("reason") == "null_value", F.col("column_name")).alias("column_name"), "batch",
    ).groupBy("source", "reason", "column_name").agg(
        F.count("*").alias("rows"), F.count_distinct("batch").alias("batches")
    )


def reread_streaks(runs: DataFrame, longer_than: int) -> DataFrame:
    """Streaks of more than ``longer_than`` consecutive runs (entity, batch_id, all_reread) that only re-read."""
    w = Window.partitionBy("entity").orderBy("batch_id")
    w2 = Window.partitionBy("entity", "all_reread").orderBy("batch_id")
    islands = runs.withColumn("_grp", F.row_number().over(w) - F.row_number().over(w2)).where("all_reread")
    return islands.groupBy("entity", "_grp").agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.count("*").alias("runs"),
    ).where(F.col("runs") > longer_than).drop("_grp")


def reread_streak_alerts(spark: SparkSession, root: str, longer_than: int = 7) -> DataFrame:
    """Streaks of extraction runs that read nothing new."""
    parts = []
    for table in EXTRACT_TABLES:
        df = _reread_flags(read_table(spark, root, table))
        parts.append(df.groupBy(batch_entity().alias("entity"), F.col("_batch_id").alias("batch_id")).agg(
            F.bool_and("_reread").alias("all_reread")
        ))
    out = reread_streaks(reduce(DataFrame.unionByName, parts), longer_than)
    return declared(out, "entity string, first_batch_id string, last_batch_id string, runs bigint")


def arrival_lateness(spark: SparkSession, root: str, initial_load: str = "2025-01-01") -> DataFrame:
    """Transaction rows as on_time, late or update by first appearance; lateness histogram."""
    df = read_table(spark, root, "txn_log")
    initial = df.where(batch_date() == F.lit(initial_load).cast("date")).select("transaction_id").distinct()
    rest = df.join(initial, "transaction_id", "left_anti")
    w = Window.partitionBy("transaction_id").orderBy("_batch_id", "updated_at")
    ranked = rest.withColumn("_rn", F.row_number().over(w))
    lag = F.datediff(F.date_sub(batch_date(), 1), F.to_date("booked_at"))
    classified = ranked.select(
        F.when(F.col("_rn") > 1, F.lit("update")).when(lag <= 0, F.lit("on_time")).otherwise(F.lit("late")).alias("class"),
        F.when(F.col("_rn") == 1, lag).cast("int").alias("lag_days"),
    )
    out = classified.groupBy("class", "lag_days").agg(F.count("*").alias("rows"))
    return declared(out, "class string, lag_days int, rows bigint")


def booking_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    t = latest(spark, root, "txn_log").select(
        F.datediff(F.to_date("created_at"), F.to_date("booked_at")).alias("lag_days")
    ).where("lag_days != 0")
    hist = t.groupBy("lag_days").agg(F.count("*").alias("transactions"))
    everything = Window.partitionBy()
    total = F.sum("transactions").over(everything)
    out = hist.select(
        F.col("lag_days").cast("int").alias("lag_days"), "transactions",
        (F.col("transactions") / total).alias("share"),
        (F.sum(F.col("lag_days") * F.col("transactions")).over(everything) / total).alias("mean_lag_days"),
    )
    return declared(out, "lag_days int, transactions bigint, share double, mean_lag_days double")


def decision_lag_profile(spark: SparkSession, root: str, horizon_days: int = 14) -> DataFrame:
    apps = latest(spark, root, "application_log")
    newest = scalar(apps, F.max(F.to_date("applied_at")))
    decided = apps.where(F.col("decided_at").isNotNull()).select(
        F.to_date("applied_at").alias("_applied"),
        F.datediff(F.to_date("decided_at"), F.to_date("applied_at")).alias("lag"),
    )
    uncensored = F.col("_applied") <= F.date_sub(F.lit(newest).cast("date"), horizon_days)
    scopes = decided.select(
        F.explode(F.array(
            F.struct(F.lit("all").alias("scope"), F.col("lag").alias("lag")),
            F.when(uncensored, F.struct(F.lit("uncensored").alias("scope"), F.col("lag").alias("lag"))),
        )).alias("s")
    ).where(F.col("s").isNotNull()).select("s.*")
    names = decided.sparkSession.createDataFrame([("all",), ("uncensored",)], "scope string")
    stats = scopes.groupBy("scope").agg(
        F.min("lag").alias("min_lag"), F.avg("lag").alias("mean_lag"), F.max("lag").alias("max_lag"),
        F.count("*").alias("applications"),
    )
    out = names.join(stats, "scope", "left").select(
        "scope", F.col("min_lag").cast("int"), "mean_lag", F.col("max_lag").cast("int"),
        F.coalesce("applications", F.lit(0)).cast("bigint").alias("applications"),
    )
    return declared(out, "scope string, min_lag int, mean_lag double, max_lag int, applications bigint")


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored schemas against the declared contracts: additive or breaking differences."""
    declared_rows, observed_rows = [], []
    for table in EXTRACT_TABLES + ("feed_files",):
        cols = (DECLARED_COLUMNS[table] + ("created_at", "updated_at", "is_deleted", "_batch_id", "_ingested_at")
                if table in DECLARED_COLUMNS else ("path", "modified_at", "length", "content"))
        declared_rows += [(table, c, declared_type(c)) for c in cols]
        df = read_table_or_none(spark, root, table)
        if df is not None:
            observed_rows += [(table, f.name, f.dataType.simpleString()) for f in df.schema.fields]
    schema = "table_name string, column_name string, type string"
    d = spark.createDataFrame(declared_rows, schema)
    o = spark.createDataFrame(observed_rows, schema)
    out = schema_drift(o, d)
    return declared(
        out,
        "table_name string, column_name string, change string, breaking boolean, declared_type string, observed_type string",
    )


def _rule_failures(df: DataFrame, table: str, rules: list[tuple[str, F.Column]]) -> DataFrame:
    failed = F.array_sort(F.array_compact(F.array(*[F.when(~cond, F.lit(name)) for name, cond in rules])))
    return df.select(
        F.lit(table).alias("table_name"), F.col(df.columns[0]).alias("record_key"), "updated_at",
        F.col("_batch_id").alias("batch_id"), failed.alias("failed_rules"),
    ).where(F.size("failed_rules") > 0).dropDuplicates(["table_name", "record_key", "updated_at", "batch_id"])


AUTHORISATION_OUTCOMES = ("approved", "declined_funds", "declined_fraud", "referred", "timeout")
CARD_STATUSES = ("issued", "active", "blocked", "expired", "cancelled", "replaced")
KYC_STATUSES = ("pending", "verified", "review", "rejected", "expired")


def source_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the core system's declared row rules; a null operand passes."""
    c = F.col
    t = read_table(spark, root, "txn_log")
    cards = read_table(spark, root, "card_log")
    acc = read_table(spark, root, "account_log")
    hold = read_table(spark, root, "holder_log")
    cust = read_table(spark, root, "customer_log")
    parts = [
        _rule_failures(t, "txn_log", [
            ("amount_nonzero", c("transaction_amount") != 0),
            ("reversal_not_self", c("reversal_of_transaction_id") != c("transaction_id")),
            ("single_counterparty", ~(c("card_id").isNotNull() & c("agent_location_id").isNotNull())),
            ("presentment_with_card", c("card_id").isNull() == c("is_card_present").isNull()),
            ("outcome_domain", c("authorisation_outcome_code").isin(*AUTHORISATION_OUTCOMES)),
        ]),
        _rule_failures(cards, "card_log", [
            ("bin_format", c("card_bin").rlike(r"\A[0-9]{6}\z")),
            ("last_four_format", c("card_last_four").rlike(r"\A[0-9]{4}\z")),
            ("reference_format", c("card_reference").rlike(r"\A[A-Z]{2}[0-9]{10}\z")),
            ("status_domain", c("card_status_code").isin(*CARD_STATUSES)),
            ("expiry_after_issue", c("expiry_date") > c("issued_date")),
        ]),
        _rule_failures(acc, "account_log", [
            ("closed_after_opened", c("closed_date") >= c("opened_date")),
            ("overdraft_non_negative", c("overdraft_limit_amount") >= 0),
            ("iban_format", c("iban").rlike(r"\A[A-Z]{2}[0-9A-Z]{13,32}\z")),
        ]),
        _rule_failures(hold, "holder_log", [
            ("weight_range", (c("ownership_weight") > 0) & (c("ownership_weight") <= 1)),
        ]),
        _rule_failures(cust, "customer_log", [
            ("kyc_domain", c("kyc_status_code").isin(*KYC_STATUSES)),
        ]),
    ]
    return declared(
        reduce(DataFrame.unionByName, parts),
        "table_name string, record_key bigint, updated_at timestamp, batch_id string, failed_rules array<string>",
    )


def lake_integrity(spark: SparkSession, lake: str, entities: list[str]) -> DataFrame:
    """Problems of a landed lake: one row per (check, entity, batch) found.

    open_batch: a ledger row neither registered nor failed.  registered_without_files: a
    registered batch with landed rows but no bronze partition.  orphan_files:
    a bronze partition with no ledger row (informational).  watermark_ahead:
    a ledger watermark later than the greatest landed audit time so far.
    quarantine_mismatch: quarantine rows differ from rows_quarantined.
    stray_schema: files of the batch hold a column that the contract lacks.
    """
    ledger = read_ledger(spark, lake)
    quarantine = read_quarantine(spark, lake).groupBy("entity", "batch_id").agg(F.count("*").alias("_q"))
    parts = [ledger.where(~F.col("status").isin("registered", "failed")).select(
        F.lit("open_batch").alias("check"), "entity", "batch_id")]
    ledger = ledger.where(F.col("status") == "registered")
    for entity in entities:
        bronze = spark.read.option("mergeSchema", "true").parquet(f"{lake}/bronze/{entity}")
        declared_here = {c for ex in EXTRACTS.values() if ex.entity == entity for c in ex.columns}
        stray = [c for c in bronze.columns if c not in declared_here | {*AUDIT_COLUMNS, "ingest_date", "batch_id"}]
        if stray:
            parts.append(bronze.where(F.coalesce(*[F.col(c).cast("string") for c in stray]).isNotNull()).select(
                F.lit("stray_schema").alias("check"), F.lit(entity).alias("entity"), "batch_id").distinct())
        held = bronze.groupBy("batch_id").agg(F.count("*").alias("_held"), F.max("updated_at").alias("_max"))
        led = ledger.where(F.col("entity") == entity)
        j = led.join(held, "batch_id", "full").withColumn("entity", F.lit(entity))
        running = Window.partitionBy("entity").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
        j = j.withColumn("_seen_max", F.max("_max").over(running))
        parts.append(j.where(F.col("_held").isNull() & (F.col("rows_landed") > 0)).select(
            F.lit("registered_without_files").alias("check"), "entity", "batch_id"))
        parts.append(j.where(F.col("status").isNull()).select(
            F.lit("orphan_files").alias("check"), "entity", "batch_id"))
        parts.append(j.where(F.col("watermark_to") > F.col("_seen_max")).select(
            F.lit("watermark_ahead").alias("check"), "entity", "batch_id"))
    q = ledger.where(F.col("entity").isin(entities)).join(quarantine, ["entity", "batch_id"], "left")
    parts.append(q.where(F.coalesce(F.col("_q"), F.lit(0)) != F.col("rows_quarantined")).select(
        F.lit("quarantine_mismatch").alias("check"), "entity", "batch_id"))
    return reduce(DataFrame.unionByName, parts)


def clearing_integrity(spark: SparkSession, lake: str) -> DataFrame:
    """Clearing files whose landed or refused records differ in number from their ledger row."""
    ledger = committed(spark, lake, "clearing_ledger").select("path", "rows_landed", "rows_quarantined")
    problems = []
    for name, column, check in (("clearing_records", "rows_landed", "landed_mismatch"),
                                ("clearing_quarantine", "rows_quarantined", "quarantine_mismatch")):
        held = committed(spark, lake, name).groupBy("path").agg(F.count("*").alias("_held"))
        both = ledger.join(held, "path", "full").where(
            F.coalesce(column, F.lit(0)) != F.coalesce("_held", F.lit(0)))
        problems.append(both.select(
            F.lit(check).alias("check"), F.lit("clearing").alias("entity"), F.col("path").alias("batch_id")))
    return reduce(DataFrame.unionByName, problems)


def lake_integrity_report(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Problems of a lake after landing what it lacks of customers, transactions and clearing files."""
    lake = lake or fresh_lake(spark)
    ingest_core(spark, root, lake, ("customer_log", "txn_log"))
    land_clearing(spark, feed_files(spark, root, CLEARING_PREFIX), lake, token_key(spark), f"batch-{uuid.uuid4().hex}")
    entities = [EXTRACTS["customer_log"].entity, EXTRACTS["txn_log"].entity]
    return lake_integrity(spark, lake, entities).unionByName(clearing_integrity(spark, lake))


def run_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Summary figures of one delivery as text: (table_name, metric, value)."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in df.columns])
        aggs = [
            F.count("*").cast("string").alias("row_count"),
            F.count_distinct(key).cast("string").alias("distinct_keys"),
            F.coalesce(F.sum(nulls), F.lit(0)).cast("string").alias("null_cells"),
        ]
        if "updated_at" in df.columns:
            fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS"
            aggs += [
                F.date_format(F.min("updated_at"), fmt).alias("min_updated_at"),
                F.date_format(F.max("updated_at"), fmt).alias("max_updated_at"),
            ]
        row = df.agg(*aggs)
        metrics = [a for a in row.columns]
        parts.append(row.select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("s"),
        ).select("table_name", "s.metric", "s.value"))
    return reduce(DataFrame.unionByName, parts)


def compare_runs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two summaries side by side; differs unless both values are equal (null equals null)."""
    j = left.withColumnRenamed("value", "left_value").join(
        right.withColumnRenamed("value", "right_value"), ["table_name", "metric"], "full"
    )
    return j.withColumn("differs", ~F.col("left_value").eqNullSafe(F.col("right_value")))


SUMMARY_TABLES = EXTRACT_TABLES + ("feed_files",)


def compare_run_summaries(spark: SparkSession, root: str, other_root: str | None = None) -> DataFrame:
    """Compare two deliveries of the tables.

    With no second delivery the comparison is between the tables as
    delivered and the rows the gate lands from them (identifiers tokenised,
    refusals removed), which shows what landing changed.
    """
    left = {t: read_table(spark, root, t) for t in SUMMARY_TABLES}
    if other_root is not None:
        right = {t: df for t in SUMMARY_TABLES if (df := read_table_or_none(spark, other_root, t)) is not None}
    else:
        from ledgerline.plans.quality import landed_rows
        right = {t: landed_rows(spark, root, t) for t in EXTRACT_TABLES}
    out = compare_runs(run_summary(left), run_summary(right))
    return declared(
        out, "table_name string, metric string, left_value string, right_value string, differs boolean"
    )


def pass_rates(results: DataFrame) -> DataFrame:
    """Pass rate of check results (day, layer, severity, passed) by day, layer and severity.

    A check that crashed has no outcome (null) and counts as failed.  A failed
    error check blocks the day's promotion.
    """
    return results.groupBy("day", "layer", "severity").agg(
        F.count("*").alias("checks"), F.count_if(F.coalesce("passed", F.lit(False))).alias("passed"),
    ).withColumn("pass_rate", F.col("passed") / F.col("checks")).withColumn(
        "blocks_promotion", (F.col("severity") == "error") & (F.col("passed") < F.col("checks"))
    )


def quality_trend(spark: SparkSession, root: str, results: DataFrame | None = None) -> DataFrame:
    """Pass rates of stored check results, by default of the customer checks run now.

    Those are evaluated per ingest day of the customer extract: bronze
    not-null and duplicate-grain (error), bronze audit-time order (warn),
    silver re-read agreement (warn).
    """
    return pass_rates(customer_check_results(spark, root) if results is None else results)


def customer_check_results(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "customer_log").withColumn("day", batch_date())
    filled = EXTRACTS["customer_log"].filled
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in filled])
    grain = df.groupBy("day", "customer_id", "_batch_id").agg(F.count("*").alias("_n")).groupBy("day").agg(
        F.count_if(F.col("_n") > 1).alias("dup")
    )
    state_cols = [c for c in df.columns if c not in ("_batch_id", "_ingested_at", "day")]
    conflicts = df.select("day", *state_cols).distinct().groupBy("day", "customer_id", "updated_at").agg(
        F.count("*").alias("_states")
    ).groupBy("day").agg(F.count_if(F.col("_states") > 1).alias("conflicts"))
    per_day = df.groupBy("day").agg(
        F.count_if(any_null).alias("nulls"),
        F.count_if(F.col("updated_at") < F.col("created_at")).alias("order_breaks"),
    ).join(grain, "day", "left").join(conflicts, "day", "left")
    return per_day.select("day", F.explode(F.array(
        F.struct(F.lit("bronze").alias("layer"), F.lit("error").alias("severity"), (F.col("nulls") == 0).alias("passed")),
        F.struct(F.lit("bronze").alias("layer"), F.lit("error").alias("severity"), (F.col("dup") == 0).alias("passed")),
        F.struct(F.lit("bronze").alias("layer"), F.lit("warn").alias("severity"), (F.col("order_breaks") == 0).alias("passed")),
        F.struct(F.lit("silver").alias("layer"), F.lit("warn").alias("severity"), (F.col("conflicts") == 0).alias("passed")),
    )).alias("r")).select("day", "r.layer", "r.severity", "r.passed")


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Refused records by source and reason: the core gate and the clearing records."""
    from ledgerline.plans.clearing import landed_clearing
    core = core_quarantine(spark, root)
    _, details, _, _ = landed_clearing(spark, root)
    clearing = details.where(F.col("reason").isNotNull()).select(
        F.lit("clearing").alias("source"), F.col("path").alias("batch"), "reason",
        F.lit(None).cast("string").alias("column_name"))
    out = summarise_quarantine(core.unionByName(clearing))
    return declared(out, "source string, reason string, column_name string, rows bigint, batches bigint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the operations reports return.


_ALL_BATCH_ROWS = "\nUNION ALL\n".join(f"SELECT _batch_id, updated_at FROM {t}" for t in EXTRACT_TABLES)

WATERMARKS_SQL = f"""
WITH b AS (
  SELECT split_part(_batch_id, '-', 1) AS entity, _batch_id AS batch_id, count(*) AS rows, max(updated_at) AS mx
  FROM ({_ALL_BATCH_ROWS}) GROUP BY ALL
)
SELECT entity, batch_id, rows,
  max(mx) OVER (PARTITION BY entity ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  max(mx) OVER (PARTITION BY entity ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
FROM b
"""

HELD_TRANSACTIONS_SQL = f"""
SELECT transaction_id, transaction_status_code, transaction_amount, booked_at, created_at, updated_at, is_deleted
FROM {_sql.latest('txn_log', 'transaction_id', live=False)}
"""


def _control_totals_sql(t: str) -> str:
    k = EXTRACTS[t].key
    return f"""SELECT '{t}', r.day, r.rows_read, coalesce(c.inserts, 0), coalesce(c.updates, 0) FROM
  (SELECT {_sql.utc_date('updated_at')} AS day, count(*) AS rows_read FROM {t} GROUP BY ALL) r
  LEFT JOIN (
    SELECT {_sql.utc_date('ch.updated_at')} AS day,
           count(*) FILTER (WHERE ch.updated_at = f.first) AS inserts,
           count(*) FILTER (WHERE ch.updated_at <> f.first) AS updates
    FROM (SELECT DISTINCT {k}, updated_at FROM {t} WHERE {k} IS NOT NULL) ch
    JOIN (SELECT {k}, min(updated_at) AS first FROM {t} WHERE {k} IS NOT NULL GROUP BY ALL) f ON ch.{k} = f.{k}
    GROUP BY ALL
  ) c ON r.day = c.day"""


CONTROL_TOTALS_SQL = "\nUNION ALL\n".join(_control_totals_sql(t) for t in EXTRACT_TABLES)


def _ingest_stats_sql(t: str) -> str:
    k = EXTRACTS[t].key
    return f"""SELECT split_part(_batch_id, '-', 1), {_sql.batch_date()}, count(DISTINCT _batch_id), count(*),
  count(*) FILTER (WHERE reread), count(DISTINCT {k})
FROM (SELECT *, _batch_id > min(_batch_id) OVER (PARTITION BY {k}, updated_at) AS reread FROM {t}) GROUP BY ALL"""


INGEST_STATISTICS_SQL = "\nUNION ALL\n".join(_ingest_stats_sql(t) for t in EXTRACT_TABLES)

ARRIVAL_LATENESS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _batch_id, updated_at) AS rn,
         date_diff('day', {_sql.utc_date('booked_at')}, CAST({_sql.batch_date()} - INTERVAL 1 DAY AS DATE)) AS lag
  FROM txn_log t
  WHERE NOT EXISTS (SELECT 1 FROM txn_log i WHERE i.transaction_id = t.transaction_id
                    AND {_sql.batch_date('i._batch_id')} = DATE '2025-01-01')
)
SELECT CASE WHEN rn > 1 THEN 'update' WHEN lag <= 0 THEN 'on_time' ELSE 'late' END,
       CASE WHEN rn = 1 THEN lag END, count(*)
FROM r GROUP BY ALL
"""

BOOKING_LAG_SQL = f"""
WITH l AS (SELECT date_diff('day', {_sql.utc_date('booked_at')}, {_sql.utc_date('created_at')}) AS lag_days
           FROM {_sql.latest('txn_log', 'transaction_id')}),
c AS (SELECT lag_days, count(*) AS n FROM l WHERE lag_days <> 0 GROUP BY ALL)
SELECT lag_days, n, n / sum(n) OVER (), sum(lag_days * n) OVER () / sum(n) OVER () FROM c
"""

DECISION_LAG_SQL = f"""
WITH a AS {_sql.latest('application_log', 'loan_application_id')},
d AS (SELECT {_sql.utc_date('applied_at')} AS ad,
             date_diff('day', {_sql.utc_date('applied_at')}, {_sql.utc_date('decided_at')}) AS lag
      FROM a WHERE decided_at IS NOT NULL),
m AS (SELECT max({_sql.utc_date('applied_at')}) AS newest FROM a)
SELECT 'all', min(lag), avg(lag), max(lag), count(*) FROM d
UNION ALL
SELECT 'uncensored', min(lag), avg(lag), max(lag), count(*) FROM d, m WHERE ad <= newest - 14
"""


def _streak_runs_sql(t: str) -> str:
    k = EXTRACTS[t].key
    return f"""SELECT split_part(_batch_id, '-', 1) AS entity, _batch_id AS batch_id, bool_and(reread) AS all_reread
FROM (SELECT *, _batch_id > min(_batch_id) OVER (PARTITION BY {k}, updated_at) AS reread FROM {t}) GROUP BY ALL"""


REREAD_STREAKS_SQL = f"""
WITH runs AS ({" UNION ALL ".join(_streak_runs_sql(t) for t in EXTRACT_TABLES)}),
g AS (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY batch_id)
               - row_number() OVER (PARTITION BY entity, all_reread ORDER BY batch_id) AS grp FROM runs)
SELECT entity, min(batch_id), max(batch_id), count(*) FROM g WHERE all_reread
GROUP BY entity, grp HAVING count(*) > 7
"""


def _rules_sql(table: str, rules: list[tuple[str, str]]) -> str:
    k = EXTRACTS[table].key
    failed = ", ".join(f"CASE WHEN NOT ({cond}) THEN '{name}' END" for name, cond in rules)
    return (f"SELECT DISTINCT '{table}', {k}, updated_at, _batch_id, list_sort(list_filter([{failed}], lambda x: x IS NOT NULL)) AS f "
            f"FROM {table} WHERE len(list_filter([{failed}], lambda x: x IS NOT NULL)) > 0")


SOURCE_CONSTRAINTS_SQL = "\nUNION ALL\n".join([
    _rules_sql("txn_log", [
        ("amount_nonzero", "transaction_amount <> 0"),
        ("reversal_not_self", "reversal_of_transaction_id <> transaction_id"),
        ("single_counterparty", "NOT (card_id IS NOT NULL AND agent_location_id IS NOT NULL)"),
        ("presentment_with_card", "(card_id IS NULL) = (is_card_present IS NULL)"),
        ("outcome_domain", f"authorisation_outcome_code IN ({_sql.sql_list(AUTHORISATION_OUTCOMES)})"),
    ]),
    _rules_sql("card_log", [
        ("bin_format", "regexp_full_match(card_bin, '[0-9]{6}')"),
        ("last_four_format", "regexp_full_match(card_last_four, '[0-9]{4}')"),
        ("reference_format", "regexp_full_match(card_reference, '[A-Z]{2}[0-9]{10}')"),
        ("status_domain", f"card_status_code IN ({_sql.sql_list(CARD_STATUSES)})"),
        ("expiry_after_issue", "expiry_date > issued_date"),
    ]),
    _rules_sql("account_log", [
        ("closed_after_opened", "closed_date >= opened_date"),
        ("overdraft_non_negative", "overdraft_limit_amount >= 0"),
        ("iban_format", "regexp_full_match(iban, '[A-Z]{2}[0-9A-Z]{13,32}')"),
    ]),
    _rules_sql("holder_log", [("weight_range", "ownership_weight > 0 AND ownership_weight <= 1")]),
    _rules_sql("customer_log", [("kyc_domain", f"kyc_status_code IN ({_sql.sql_list(KYC_STATUSES)})")]),
])


def _text_sql(column: str, dtype: str) -> str:
    if dtype.startswith("decimal") or dtype in ("bigint", "int", "smallint", "boolean", "string"):
        return f"CAST({column} AS VARCHAR)"
    if dtype == "timestamp":
        return f"strftime(timezone('UTC', {column}), '%Y-%m-%d %H:%M:%S.%f')"
    if dtype == "date":
        return f"strftime({column}, '%Y-%m-%d')"
    if dtype == "binary":
        return f"lower(hex({column}))"
    raise ValueError(dtype)


def _digest_sql(table: str, columns) -> str:
    text = " || '|' || ".join(f"coalesce({_text_sql(c, declared_type(c))}, '\\N')" for c in columns)
    return (f"SELECT '{table}', count(*), coalesce(sum(('0x' || substr(h, 1, 8))::UBIGINT), 0)::DECIMAL(38,0), "
            f"coalesce(sum(('0x' || substr(h, 9, 8))::UBIGINT), 0)::DECIMAL(38,0) FROM (SELECT md5({text}) AS h FROM {table})")


TABLE_DIGESTS_SQL = "\nUNION ALL\n".join(
    [_digest_sql(t, list(DECLARED_COLUMNS[t]) + ["created_at", "updated_at", "is_deleted", "_batch_id", "_ingested_at"])
     for t in EXTRACT_TABLES]
    + [_digest_sql("feed_files", ["path", "modified_at", "length", "content"])]
)


def _ledger_sql(t: str) -> str:
    ex = EXTRACTS[t]
    return f"""SELECT * FROM (WITH {_sql.gate_cte('g', t, ex.key, ex.filled)}
  SELECT split_part(_batch_id, '-', 1), _batch_id, {_sql.batch_date()}, count(*),
         count(*) FILTER (WHERE lands), count(*) FILTER (WHERE NOT lands) FROM g GROUP BY ALL)"""


BATCH_LEDGER_SQL = "\nUNION ALL\n".join(_ledger_sql(t) for t in EXTRACT_TABLES)


def _refusals_sql(t: str) -> str:
    ex = EXTRACTS[t]
    order = list(DECLARED_COLUMNS[t]) + ["created_at", "updated_at", "is_deleted", "_batch_id", "_ingested_at"]
    return f"""SELECT * FROM (WITH {_sql.gate_reasons_cte('g', t, ex.key, ex.filled, order)}
  SELECT split_part(_batch_id, '-', 1) AS source, _batch_id AS batch, reason, column_name FROM g WHERE reason IS NOT NULL)"""


QUARANTINE_SUMMARY_SQL = f"""
WITH {_sql.DAILY_RATES_CTE},
{_sql.CLEARING_CTE},
refusals AS (
  {" UNION ALL ".join(_refusals_sql(t) for t in EXTRACT_TABLES)}
  UNION ALL SELECT 'clearing', path, reason, NULL FROM clearing_records WHERE reason IS NOT NULL
)
SELECT source, reason, CASE WHEN reason = 'null_value' THEN column_name END AS col, count(*), count(DISTINCT batch)
FROM refusals GROUP BY source, reason, col
"""


def _committed_txn_sql() -> str:
    ex = EXTRACTS["txn_log"]
    cols = []
    for c in list(DECLARED_COLUMNS["txn_log"]) + ["created_at", "updated_at", "is_deleted", "_batch_id", "_ingested_at"]:
        cols.append(f"{_sql.token(c)} AS {c}" if c in ex.identifiers else c)
    return f"""WITH {_sql.gate_cte('g', 'txn_log', ex.key, ex.filled)}
SELECT {", ".join(cols)}, {_sql.batch_date()} AS ingest_date, _batch_id AS batch_id FROM g WHERE lands"""


COMMITTED_TRANSACTIONS_SQL = _committed_txn_sql()
