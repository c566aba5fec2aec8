"""Conformed (silver) tables built from the change extracts and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.tokens import token, token_key
from ledgerline.operators.fx import convert, publication_schedule
from ledgerline.operators.history import latest_state
from ledgerline.plans import sqltext as _sql
from ledgerline.plans.schema import declared
from ledgerline.sources.extracts import read_table
from ledgerline.sources.feeds import feed_files
from ledgerline.sources.fx import ingest_daily_rates

# Transaction types a customer initiates.
CUSTOMER_INITIATED_TRANSACTION_TYPES = (
    "card_purchase", "card_refund", "atm_withdrawal", "agent_withdrawal", "agent_deposit",
    "transfer_out", "transfer_in", "standing_order", "direct_debit",
)
# Payment types that credit the account; every other type debits it.
CREDIT_PAYMENT_TYPES = ("sepa_transfer_in", "sepa_instant_in", "swift_transfer_in", "scheme_return")
# Payment types the scheme, not the customer, initiates.
SCHEME_PAYMENT_TYPES = ("scheme_return", "scheme_recall")
POSTED_TRANSACTION_STATUSES = ("posted", "settled")
POSTED_PAYMENT_STATUSES = ("booked", "settled", "returned")


def latest(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Latest live state of an extract's keys."""
    df = read_table(spark, root, table)
    return latest_state(df, df.columns[0])


def fx_rates(spark: SparkSession, root: str) -> DataFrame:
    return ingest_daily_rates(feed_files(spark, root))


def fx_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Publication schedule of the landed daily rates.

    The rate table is bounded by currencies x calendar days, not by the
    facts, and a conversion reads it several times (the latest date, the
    size check before broadcasting, the join), so it is kept in memory
    instead of parsing the responses again each time.
    """
    return publication_schedule(fx_rates(spark, root).persist())


def silver_loans(spark: SparkSession, root: str) -> DataFrame:
    return declared(
        latest(spark, root, "loan_log"),
        "loan_id bigint, loan_reference string, loan_application_id bigint, customer_id bigint, "
        "loan_product_code string, loan_status_code string, disbursed_date date, maturity_date date, "
        "written_off_date date, principal_amount decimal(18,4), loan_currency_code string, "
        "nominal_annual_rate decimal(18,8), term_months smallint, updated_at timestamp",
    )


def silver_installments(spark: SparkSession, root: str) -> DataFrame:
    return declared(
        latest(spark, root, "installment_log"),
        "loan_installment_id bigint, loan_id bigint, installment_number smallint, due_date date, "
        "due_amount decimal(18,4), paid_amount decimal(18,4), paid_at timestamp, "
        "installment_currency_code string, updated_at timestamp",
    )


def silver_applications(spark: SparkSession, root: str) -> DataFrame:
    return declared(
        latest(spark, root, "application_log"),
        "loan_application_id bigint, application_reference string, customer_id bigint, "
        "loan_product_code string, loan_application_status_code string, risk_band_code string, "
        "decision_reason_code string, applied_at timestamp, decided_at timestamp, "
        "requested_amount decimal(18,4), approved_amount decimal(18,4), "
        "application_currency_code string, updated_at timestamp",
    )


def silver_login_sessions(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    k = token_key(spark, key)
    df = latest(spark, root, "session_log").withColumn(
        "device_token", token("device_fingerprint", k)
    ).withColumn("ip_token", token("ip_address", k))
    return declared(
        df,
        "login_session_id bigint, customer_id bigint, channel_code string, login_outcome_code string, "
        "started_at timestamp, ended_at timestamp, device_token string, ip_token string, "
        "ip_country_code string, updated_at timestamp",
    )


SILVER_TRANSACTIONS_SCHEMA = (
    "transaction_id bigint, account_id bigint, card_id bigint, merchant_id bigint, "
    "agent_location_id bigint, transaction_type_code string, channel_code string, "
    "transaction_status_code string, booked_at timestamp, value_date date, "
    "transaction_amount decimal(18,4), transaction_currency_code string, "
    "reversal_of_transaction_id bigint, is_customer_initiated boolean, amount_eur decimal(18,4), "
    "fx_rate decimal(18,8), fx_rate_date date, is_fx_carried boolean, is_fx_missing boolean, "
    "is_fx_provisional boolean"
)


def conform_transactions(transactions: DataFrame, schedule: DataFrame) -> DataFrame:
    """Latest live transactions with the customer-initiated flag and exact EUR amounts."""
    cur = latest_state(transactions, "transaction_id").withColumn(
        "is_customer_initiated",
        F.col("transaction_type_code").isin(*CUSTOMER_INITIATED_TRANSACTION_TYPES),
    )
    conv = convert(cur, schedule, "transaction_amount", "transaction_currency_code", "booked_at")
    return declared(conv, SILVER_TRANSACTIONS_SCHEMA)


def silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    return conform_transactions(read_table(spark, root, "txn_log"), fx_schedule(spark, root))


SILVER_PAYMENTS_SCHEMA = (
    "payment_id bigint, account_id bigint, payment_type_code string, payment_scheme_code string, "
    "payment_status_code string, initiated_at timestamp, booked_at timestamp, settled_at timestamp, "
    "payment_amount decimal(18,4), payment_currency_code string, counterparty_country_code string, "
    "direction string, is_customer_initiated boolean, amount_eur decimal(18,4), "
    "fx_rate decimal(18,8), fx_rate_date date, is_fx_carried boolean, is_fx_missing boolean, "
    "is_fx_provisional boolean"
)


def conform_payments(payments: DataFrame, schedule: DataFrame) -> DataFrame:
    """Latest live payments with direction, initiator flag and exact EUR amounts."""
    cur = (
        latest_state(payments, "payment_id")
        .withColumn(
            "direction",
            F.when(F.col("payment_type_code").isin(*CREDIT_PAYMENT_TYPES), "credit").otherwise("debit"),
        )
        .withColumn("is_customer_initiated", ~F.col("payment_type_code").isin(*SCHEME_PAYMENT_TYPES))
    )
    conv = convert(cur, schedule, "payment_amount", "payment_currency_code", "initiated_at")
    return declared(conv, SILVER_PAYMENTS_SCHEMA)


def silver_payments(spark: SparkSession, root: str) -> DataFrame:
    return conform_payments(read_table(spark, root, "payment_log"), fx_schedule(spark, root))


def signed_payment_amount(amount: str = "payment_amount", type_col: str = "payment_type_code"):
    """Payment amount signed by direction: credits positive, debits negative."""
    return F.when(F.col(type_col).isin(*CREDIT_PAYMENT_TYPES), F.col(amount)).otherwise(-F.col(amount))


# Reference SQL (DuckDB) for the latest-state tables.

LATEST_LOANS_SQL = f"""
SELECT loan_id, loan_reference, loan_application_id, customer_id, loan_product_code, loan_status_code,
       disbursed_date, maturity_date, written_off_date, principal_amount, loan_currency_code,
       nominal_annual_rate, term_months, updated_at
FROM {_sql.latest('loan_log', 'loan_id')}
"""

LATEST_INSTALLMENTS_SQL = f"""
SELECT loan_installment_id, loan_id, installment_number, due_date, due_amount, paid_amount, paid_at,
       installment_currency_code, updated_at
FROM {_sql.latest('installment_log', 'loan_installment_id')}
"""

LATEST_APPLICATIONS_SQL = f"""
SELECT loan_application_id, application_reference, customer_id, loan_product_code, loan_application_status_code,
       risk_band_code, decision_reason_code, applied_at, decided_at, requested_amount, approved_amount,
       application_currency_code, updated_at
FROM {_sql.latest('application_log', 'loan_application_id')}
"""

LATEST_SESSIONS_TOKENISED_SQL = f"""
SELECT login_session_id, customer_id, channel_code, login_outcome_code, started_at, ended_at,
       {_sql.token('device_fingerprint')} AS device_token, {_sql.token('ip_address')} AS ip_token,
       ip_country_code, updated_at
FROM {_sql.latest('session_log', 'login_session_id')}
"""


