"""Every check reports a defect planted into an otherwise clean copy of the smallest tables.

The planted rows are made up for the test.
"""

import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import coherence, quality
from ledgerline.sources.extracts import EXTRACT_TABLES

PLANTED_ID = 987654321


@pytest.fixture(scope="module")
def planted(spark, data_dir, tmp_path_factory):
    src = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path_factory.mktemp("planted"))
    tables = {t: spark.read.parquet(f"{src}/{t}.parquet") for t in EXTRACT_TABLES + ("feed_files",)}
    t = datetime(2026, 6, 29, 12)
    ledger = tables["ledger_log"]
    one = ledger.limit(1).withColumn("gl_entry_id", F.lit(PLANTED_ID).cast("bigint")).withColumn(
        "gl_transaction_id", F.lit(PLANTED_ID).cast("bigint")).withColumn(
        "amount", F.lit(Decimal("1.0000")).cast("decimal(18,4)")).withColumn(
        "source_entity_id", F.lit(None).cast("bigint")).withColumn("updated_at", F.lit(t)).withColumn("is_deleted", F.lit(False))
    tables["ledger_log"] = ledger.unionByName(one)
    txn = tables["txn_log"]
    posted = txn.limit(1).withColumn("transaction_id", F.lit(PLANTED_ID).cast("bigint")).withColumn(
        "transaction_status_code", F.lit("posted")).withColumn("is_deleted", F.lit(False)).withColumn(
        "updated_at", F.lit(t)).withColumn("reversal_of_transaction_id", F.lit(None).cast("bigint"))
    tables["txn_log"] = txn.unionByName(posted)
    cust = tables["customer_log"]
    copy = cust.limit(1).withColumn("updated_at", F.lit(t))
    nulled = cust.limit(1).withColumn("customer_id", F.lit(PLANTED_ID).cast("bigint")).withColumn(
        "customer_reference", F.lit(None).cast("string"))
    tables["customer_log"] = cust.unionByName(copy).unionByName(copy).unionByName(nulled)
    holder = tables["holder_log"]
    orphan = holder.limit(1).withColumn("account_holder_id", F.lit(PLANTED_ID).cast("bigint")).withColumn(
        "account_id", F.lit(PLANTED_ID).cast("bigint"))
    tables["holder_log"] = holder.unionByName(orphan)
    loan = tables["loan_log"]
    unbacked = loan.where("NOT is_deleted").limit(1).withColumn("loan_id", F.lit(PLANTED_ID).cast("bigint")).withColumn(
        "loan_application_id", F.lit(PLANTED_ID).cast("bigint"))
    tables["loan_log"] = loan.unionByName(unbacked)
    card = tables["card_log"]
    backwards = card.limit(1).withColumn("card_id", F.lit(PLANTED_ID).cast("bigint")).withColumn(
        "created_at", F.lit(t)).withColumn("updated_at", F.lit(datetime(2026, 6, 29, 11)))
    tables["card_log"] = card.unionByName(backwards)
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def test_unbalanced_ledger_reports_the_planted_journal(spark, planted):
    rows = coherence.unbalanced_ledger(spark, planted).where(F.col("grain") == "gl_transaction").collect()
    assert str(PLANTED_ID) in {r.grain_key for r in rows}


def test_unposted_movement_is_reported(spark, planted):
    rows = coherence.unposted_movements(spark, planted).collect()
    assert ("transaction", PLANTED_ID) in {(r.source, r.id) for r in rows}


def test_duplicate_grain_and_nulls_are_reported(spark, planted):
    dups = quality.duplicate_grain_check(spark, planted).where(F.col("table_name") == "customer_log").collect()
    assert any(r.occurrences >= 2 for r in dups)
    nulls = quality.not_null_check(spark, planted).where(F.col("table_name") == "customer_log").collect()
    assert (str(PLANTED_ID), ("customer_reference",)) in {(r.record_key, tuple(r.null_columns)) for r in nulls}


def test_orphan_reference_is_reported(spark, planted):
    rows = coherence.orphan_references(spark, planted).collect()
    assert ("holder_log.account_id", PLANTED_ID, PLANTED_ID) in {(r.reference, r.child_key, r.missing_value) for r in rows}


def test_loan_without_application_or_schedule_is_reported(spark, planted):
    rows = coherence.unapproved_loans(spark, planted).collect()
    assert (PLANTED_ID, "not_approved") in {(r.loan_id, r.problem) for r in rows}
    rows = coherence.schedule_violations(spark, planted).collect()
    assert {"count", "total"} <= {r.problem for r in rows if r.loan_id == PLANTED_ID}


def test_impossible_audit_times_are_reported(spark, planted):
    rows = coherence.audit_time_violations(spark, planted).where(F.col("record_key") == PLANTED_ID).collect()
    assert ("card_log", "updated_before_created") in {(r.table_name, r.problem) for r in rows}


def test_short_table_is_reported(spark, planted):
    rows = quality.min_rows_check(spark, planted, {"loan_log": 10**9}).collect()
    assert [(r.table_name, r.minimum) for r in rows] == [("loan_log", 10**9)]


def test_cleartext_in_a_landed_identifier_is_reported(spark, planted):
    landed = quality.landed_rows(spark, planted, "card_log")
    leaked = landed.limit(1).withColumn("card_id", F.lit(5).cast("bigint")).withColumn("card_reference", F.lit("4000-1234"))
    rows = quality.token_format_check(spark, planted, {"card_log": landed.unionByName(leaked)}).collect()
    assert [(r.table_name, r.record_key, r.column_name) for r in rows] == [("card_log", 5, "card_reference")]


def test_balance_only_version_and_uncovered_observation_are_reported(spark, planted):
    columns = [c for c in tables_of_accounts(spark, planted).columns]
    one = tables_of_accounts(spark, planted).limit(1).withColumn("is_deleted", F.lit(False))
    times = [datetime(2025, 3, d) for d in (1, 2, 3)]
    states = [one.withColumn("updated_at", F.lit(t)).withColumn("current_balance_amount", F.lit(i).cast("decimal(18,4)"))
              for i, t in enumerate(times)]
    observed = states[0].unionByName(states[1]).unionByName(states[2]).select(*columns)
    account = one.first()["account_id"]
    # The balance alone moved on 2 March, yet a version starts there; nothing covers 3 March.
    history = spark.createDataFrame(
        [(account, datetime(1900, 1, 1), times[1]), (account, times[1], times[2])],
        "account_id bigint, valid_from timestamp, valid_to timestamp")
    found = {(r.updated_at, r.problem) for r in quality.versioning_problems(observed, history).collect()}
    assert found == {(times[1], "measure_only"), (times[2], "unversioned")}


def tables_of_accounts(spark, root):
    return spark.read.parquet(f"{root}/account_log.parquet")


def test_contradicting_conversion_is_reported(spark):
    rows = spark.sql("""
        SELECT id, TIMESTAMP'2025-03-03 10:00:00' AS at, 'USD' AS currency, 10.0000BD AS amount, CAST(eur AS DECIMAL(28,4)) AS amount_eur,
          CAST(1.25 AS DECIMAL(18,8)) AS fx_rate, DATE'2025-03-03' AS fx_rate_date, carried AS is_fx_carried,
          false AS is_fx_missing, false AS is_fx_provisional
        FROM VALUES (1, 8, false), (2, 9, false), (3, 8, true) AS t(id, eur, carried)""")
    found = {(r.id, r.problem) for r in quality.provenance_problems(rows, "s", "id", "amount", "currency", "at").collect()}
    assert found == {(2, "amount_rule"), (3, "carried_rule")}


def test_streaks_crashed_checks_and_differing_runs_are_reported(spark):
    from ledgerline.plans.operations import compare_runs, pass_rates, reread_streaks, run_summary
    runs = spark.createDataFrame([("e", f"e-{i}", i != 2) for i in range(7)], "entity string, batch_id string, all_reread boolean")
    assert [(r.first_batch_id, r.last_batch_id, r.runs) for r in reread_streaks(runs, 3).collect()] == [("e-3", "e-6", 4)]
    results = spark.createDataFrame(
        [("d", "bronze", "error", True), ("d", "bronze", "error", None)], "day string, layer string, severity string, passed boolean")
    assert [(r.checks, r.passed, r.blocks_promotion) for r in pass_rates(results).collect()] == [(2, 1, True)]
    summaries = [run_summary({"t": spark.range(n)}) for n in (3, 4)]
    assert {r.metric for r in compare_runs(*summaries).where("differs").collect()} == {"row_count", "distinct_keys"}
