"""Landing into a lake built in the test: commits, reruns, visibility and erasure.

The customer rows are made up for the test.
"""

from datetime import datetime

from pyspark.sql import functions as F

from ledgerline.sources.extracts import EXTRACTS, FILLED_COLUMNS, DECLARED_COLUMNS
from ledgerline.sources.lake import (
    current_folder, erase_tokens, ingest_extracts, publish, read_attempts, read_committed, read_ledger, read_quarantine,
    read_vault, register_feed_batches,
)

COLS = list(DECLARED_COLUMNS["customer_log"]) + ["created_at", "updated_at", "is_deleted", "_batch_id", "_ingested_at"]


def _row(cid, name, day, batch, seq="01", deleted=False):
    t = datetime(2025, 1, day, 10)
    return (cid, f"REF{cid}", name, f"{name.lower()}@example.org", None, None, datetime(1990, 1, 1).date(), "verified",
            "A", datetime(2024, 1, 1).date(), "DE", t, t, deleted, f"customers-202501{batch:02d}T020000-{seq}",
            datetime(2025, 1, batch, 2))


def _df(spark, rows):
    schema = ", ".join(
        f"{c} " + ("bigint" if c == "customer_id" else "date" if c in ("date_of_birth", "signup_date")
                   else "timestamp" if c in ("created_at", "updated_at", "_ingested_at")
                   else "boolean" if c == "is_deleted" else "string") for c in COLS)
    return spark.createDataFrame(rows, schema)


def test_rerun_lands_nothing_twice_and_reads_only_committed(spark, scratch):
    lake = f"{scratch}/lake"
    rows = [
        _row(1, "Anna", 1, 2), _row(2, "Ben", 1, 2), _row(2, "Ben", 1, 2),      # a duplicate key in one batch
        _row(None, "Nobody", 1, 2),                                             # a null key
        _row(3, "Cleo", 2, 3), _row(1, "Anna B", 2, 3),
    ]
    df = _df(spark, rows)
    first = ingest_extracts(spark, {"customer_log": df}, lake, "k").collect()
    assert {(r.batch_id, r.rows_read, r.rows_landed, r.rows_quarantined) for r in first} == {
        ("customers-20250102T020000-01", 4, 2, 2), ("customers-20250103T020000-01", 2, 2, 0)}
    again = ingest_extracts(spark, {"customer_log": df}, lake, "k").collect()
    assert again == []
    assert read_ledger(spark, lake).count() == 2
    reasons = sorted(r.reason for r in read_quarantine(spark, lake).collect())
    assert reasons == ["duplicate_key", "null_key"]
    # A partition written without a ledger row stays invisible.
    stray = _df(spark, [_row(9, "Stray", 5, 6)]).withColumn("ingest_date", F.lit("2025-01-06").cast("date")) \
        .withColumn("batch_id", F.col("_batch_id"))
    stray.write.mode("append").partitionBy("ingest_date", "batch_id").parquet(f"{lake}/bronze/customers")
    schema = df.schema
    visible = read_committed(spark, lake, EXTRACTS["customer_log"].entity, schema)
    assert sorted(r.customer_id for r in visible.collect()) == [1, 1, 2, 3]
    assert all(len(r.full_name) == 32 for r in visible.collect())
    # The vault holds one row per token, first sighting kept, and grows insert-only.
    vault = {r.raw_value: r for r in read_vault(spark, lake).collect()}
    assert vault["Anna"].first_seen_batch_id == "customers-20250102T020000-01"
    assert "Anna B" in vault and vault["Anna B"].first_seen_column == "full_name"
    later = _df(spark, [_row(4, "Anna", 4, 5)])
    ingest_extracts(spark, {"customer_log": later}, lake, "k")
    again_vault = read_vault(spark, lake)
    assert again_vault.where(F.col("raw_value") == "Anna").count() == 1
    assert again_vault.where(F.col("raw_value") == "Anna").first().first_seen_batch_id == "customers-20250102T020000-01"
    # Watermarks carry on across runs.
    marks = {r.batch_id: r for r in read_ledger(spark, lake).collect()}
    assert marks["customers-20250105T020000-01"].watermark_from == datetime(2025, 1, 2, 10)


def test_erasure_is_logged_and_idempotent(spark, scratch):
    lake = f"{scratch}/lake"
    ingest_extracts(spark, {"customer_log": _df(spark, [_row(1, "Anna", 1, 2), _row(2, "Ben", 1, 2)])}, lake, "k")
    anna = read_vault(spark, lake).where(F.col("raw_value") == "Anna").select("token")
    erase_tokens(spark, lake, anna)
    erase_tokens(spark, lake, anna)
    after = read_vault(spark, lake)
    assert after.where(F.col("raw_value") == "Anna").count() == 0
    assert after.where(F.col("raw_value") == "Ben").count() == 1
    assert spark.read.parquet(f"{lake}/vault_erasures").count() == 1
    # The folder that readers use no longer holds the raw value, and reading it again does not bring it back.
    assert spark.read.parquet(current_folder(spark, lake, "vault")).where(F.col("raw_value") == "Anna").count() == 0
    ingest_extracts(spark, {"customer_log": _df(spark, [_row(1, "Anna", 3, 4), _row(3, "Cleo", 3, 4)])}, lake, "k")
    assert {"Ben", "Cleo"} <= {r.raw_value for r in read_vault(spark, lake).collect()}
    assert read_vault(spark, lake).where(F.col("raw_value") == "Anna").count() == 0
    assert FILLED_COLUMNS["customer_log"]


def test_breaking_drift_fails_only_that_entity(spark, scratch):
    lake = f"{scratch}/lake"
    good = _df(spark, [_row(1, "Anna", 1, 2)])
    dropped = good.drop("email")
    added = good.withColumn("nickname", F.lit("x"))
    from ledgerline.sources.lake import ingest_extracts as land
    land(spark, {"customer_log": dropped}, lake, "k")
    ledger = read_ledger(spark, lake).collect()
    assert [(r.status, "email removed" in r.failure_reason) for r in ledger] == [("failed", True)]
    land(spark, {"customer_log": dropped}, lake, "k")
    land(spark, {"customer_log": added}, lake, "k")
    # Every attempt stays on record; the ledger shows one row per batch.
    assert sorted(r.status for r in read_attempts(spark, lake).collect()) == ["failed", "failed", "registered"]
    assert [(r.status, r.rows_landed) for r in read_ledger(spark, lake).collect()] == [("registered", 1)]
    landed = spark.read.parquet(f"{lake}/bronze/customers")
    assert "nickname" not in landed.columns and landed.count() == 1


def test_lake_integrity_finds_planted_defects(spark, scratch):
    from ledgerline.plans.operations import lake_integrity

    lake = f"{scratch}/lake"
    ingest_extracts(spark, {"customer_log": _df(spark, [_row(1, "Anna", 1, 2), _row(2, "Ben", 1, 3)])}, lake, "k")
    assert lake_integrity(spark, lake, ["customers"]).count() == 0
    stray = _df(spark, [_row(9, "Stray", 5, 6)]).withColumn("ingest_date", F.lit("2025-01-06").cast("date")) \
        .withColumn("batch_id", F.col("_batch_id"))
    stray.write.mode("append").partitionBy("ingest_date", "batch_id").parquet(f"{lake}/bronze/customers")
    found = {(r.check, r.batch_id) for r in lake_integrity(spark, lake, ["customers"]).collect()}
    assert found == {("orphan_files", "customers-20250106T020000-01")}
    odd = _df(spark, [_row(1, "Anna", 1, 2)]).withColumn("nickname", F.lit("x")).withColumn(
        "ingest_date", F.lit("2025-01-02").cast("date")).withColumn("batch_id", F.lit("customers-20250102T020000-01"))
    odd.write.mode("append").partitionBy("ingest_date", "batch_id").parquet(f"{lake}/bronze/customers")
    found = {(r.check, r.batch_id) for r in lake_integrity(spark, lake, ["customers"]).collect()}
    assert ("stray_schema", "customers-20250102T020000-01") in found


def test_landed_partitions_are_compared_with_the_ledger(spark, scratch):
    from ledgerline.plans.operations import partition_agreement

    lake = f"{scratch}/lake"
    ingest_extracts(spark, {"customer_log": _df(spark, [_row(1, "Anna", 1, 2), _row(2, "Ben", 1, 3)])}, lake, "k")
    assert partition_agreement(spark, lake, "customers").count() == 0
    # One more row in a committed partition, which says it belongs to another batch.
    extra = _df(spark, [_row(9, "Stray", 5, 6)]).withColumn("ingest_date", F.lit("2025-01-02").cast("date")).withColumn(
        "batch_id", F.lit("customers-20250102T020000-01"))
    extra.write.mode("append").partitionBy("ingest_date", "batch_id").parquet(f"{lake}/bronze/customers")
    found = {(r.batch_id, r.problem) for r in partition_agreement(spark, lake, "customers").collect()}
    assert found == {("customers-20250102T020000-01", "count_mismatch"), ("customers-20250102T020000-01", "batch_mismatch")}


def test_deliveries_register_once_and_rebuilds_replace_what_readers_see(spark, scratch):
    lake = f"{scratch}/lake"
    delivery = spark.sql("SELECT 'rates-1' AS batch_id, DATE'2025-01-02' AS ingest_date, 5 AS rows_landed, 0 AS rows_quarantined")
    register_feed_batches(spark, lake, "rates", delivery)
    register_feed_batches(spark, lake, "rates", delivery)
    assert read_attempts(spark, lake).count() == 1
    assert publish(spark.range(3), lake, "numbers").count() == 3
    assert publish(spark.range(0), lake, "numbers").count() == 0
    assert spark.read.parquet(current_folder(spark, lake, "numbers")).count() == 0
