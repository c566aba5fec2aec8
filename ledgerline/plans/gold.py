"""The tables that reports read, published as one snapshot."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import alerts, clearing, history, marts, revenue
from ledgerline.plans.schema import declared
from ledgerline.plans.silver import latest
from ledgerline.session import configure, shared_dir
from ledgerline.sources.extracts import table_path
from ledgerline.sources.snapshot import publish_snapshot

#: Extracts of which every gold table needs the latest states only.
LATEST_ONLY = (
    "txn_log", "payment_log", "ledger_log", "application_log", "loan_log", "installment_log", "alert_log",
)
#: Small tables, and extracts whose earlier states count too.
AS_STORED = ("customer_log", "account_log", "holder_log", "card_log", "merchant_log", "interchange_rates", "feed_files")

#: Gold table -> (job, key of its rows).
GOLD_TABLES = {
    "customer_dimension": (history.customer_dimension, ["customer_sk"]),
    "transaction_fact": (history.transaction_fact, ["transaction_id"]),
    "account_balance_daily": (marts.account_balance_daily, ["account_id", "balance_date"]),
    "loan_balance_daily": (marts.loan_balance_daily, ["loan_id", "balance_date"]),
    "account_activity_growth": (marts.account_activity_growth, ["month", "country_code", "account_type_code"]),
    "cohort_retention": (marts.cohort_retention, ["cohort_month", "month_number"]),
    "deposit_balances_month_end": (marts.deposit_balances_month_end, ["month_end", "currency_code", "account_type_code"]),
    "interchange_revenue": (alerts.interchange_revenue, ["month"]),
    "interest_income": (marts.interest_income, ["month", "loan_product_code", "vintage_month"]),
    "customer_revenue": (revenue.customer_revenue, ["month", "customer_id"]),
    "loan_delinquency": (marts.loan_delinquency, ["reporting_date", "vintage_month"]),
    "loan_lifecycle": (marts.loan_lifecycle, ["loan_application_id"]),
    "alert_performance": (alerts.alert_performance, ["fraud_rule_code", "disposition_month"]),
    "cross_border_payments": (marts.cross_border_payments, ["month", "corridor_from", "corridor_to", "is_sepa"]),
    "fx_exposure_daily": (marts.fx_exposure_daily, ["balance_date", "currency_code"]),
    "settlement_reconciliation": (clearing.settlement_reconciliation, ["settlement_date", "network", "settlement_currency"]),
}


def latest_states_once(spark: SparkSession, root: str, folder: str) -> dict[str, str]:
    """Where to read each table: the large extracts reduced to their latest states and stored once, others as they are."""
    tables = {name: table_path(root, name) for name in AS_STORED}
    for name in LATEST_ONLY:
        tables[name] = f"{folder}/{name}.parquet"
        latest(spark, root, name).write.parquet(tables[name])
    return tables


def publish_gold_snapshot(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Build all gold tables, check that no key repeats, and publish them together or not at all.

    Read them with ``ledgerline.sources.snapshot.Snapshot(spark, lake)``.
    """
    configure(spark)
    lake = lake or f"{shared_dir(spark)}/lake-{uuid.uuid4().hex}"
    states = latest_states_once(spark, root, f"{lake}/latest/{uuid.uuid4().hex}")
    builds = {name: (partial(job, spark, states), key) for name, (job, key) in GOLD_TABLES.items()}
    # The calendar spans every movement ever read, also those deleted since.
    builds["date_dimension"] = (partial(alerts.date_dimension, spark, root), ["date_key"])
    return declared(
        publish_snapshot(spark, lake, builds),
        "table_name string, row_count bigint, grain_violations bigint, published boolean, exported_at timestamp")
