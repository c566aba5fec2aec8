"""The eleven core-banking change extracts and the feed file listing.

Each ``*_log`` table is a change extract: one row per read of a source row by
a daily extraction batch.  The first column is the key, and every extract ends
with the audit columns ``created_at``, ``updated_at``, ``is_deleted``,
``_batch_id`` and ``_ingested_at``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ledgerline.session import configure

AUDIT_COLUMNS = ("created_at", "updated_at", "is_deleted", "_batch_id", "_ingested_at")
LINEAGE_COLUMNS = ("_batch_id", "_ingested_at")

# Identifier columns: personal data that is tokenised on landing.
IDENTIFIER_COLUMNS = (
    "customer_reference", "full_name", "email", "phone", "national_identifier",
    "account_number", "iban", "card_reference", "counterparty_reference",
    "counterparty_iban", "counterparty_name", "device_fingerprint", "ip_address",
)


@dataclass(frozen=True)
class Extract:
    """Declared contract of one change extract."""

    table: str
    entity: str
    key: str
    filled: tuple[str, ...]

    @property
    def identifiers(self) -> tuple[str, ...]:
        return tuple(c for c in IDENTIFIER_COLUMNS if c in self.columns)

    @property
    def columns(self) -> tuple[str, ...]:
        return DECLARED_COLUMNS[self.table]


# Declared source columns per extract, in table order (audit columns follow).
DECLARED_COLUMNS: dict[str, tuple[str, ...]] = {
    "customer_log": ("customer_id", "customer_reference", "full_name", "email", "phone",
                     "national_identifier", "date_of_birth", "kyc_status_code", "risk_band_code",
                     "signup_date", "residence_country_code"),
    "account_log": ("account_id", "account_number", "iban", "account_type_code", "currency_code",
                    "country_code", "account_status_code", "opened_date", "closed_date",
                    "overdraft_limit_amount", "current_balance_amount"),
    "holder_log": ("account_holder_id", "account_id", "customer_id", "holder_role_code",
                   "ownership_weight"),
    "card_log": ("card_id", "card_reference", "account_id", "card_product_code", "card_bin",
                 "card_last_four", "card_status_code", "issued_date", "expiry_date"),
    "txn_log": ("transaction_id", "transaction_reference", "account_id", "card_id", "merchant_id",
                "agent_location_id", "transaction_type_code", "channel_code",
                "transaction_status_code", "authorisation_outcome_code", "booked_at", "value_date",
                "transaction_amount", "transaction_currency_code", "is_card_present",
                "reversal_of_transaction_id", "counterparty_reference"),
    "payment_log": ("payment_id", "payment_reference", "account_id", "payment_type_code",
                    "payment_scheme_code", "payment_status_code", "initiated_at", "booked_at",
                    "settled_at", "payment_amount", "payment_currency_code", "counterparty_iban",
                    "counterparty_name", "counterparty_country_code", "remittance_reference"),
    "ledger_log": ("gl_entry_id", "gl_transaction_id", "gl_transaction_reference", "posting_date",
                   "gl_account_code", "entry_side_code", "amount", "entry_currency_code",
                   "account_id", "source_entity_code", "source_entity_id", "description"),
    "application_log": ("loan_application_id", "application_reference", "customer_id",
                        "loan_product_code", "loan_application_status_code", "risk_band_code",
                        "decision_reason_code", "applied_at", "decided_at", "requested_amount",
                        "approved_amount", "application_currency_code"),
    "loan_log": ("loan_id", "loan_reference", "loan_application_id", "customer_id",
                 "loan_product_code", "loan_status_code", "disbursed_date", "maturity_date",
                 "written_off_date", "principal_amount", "loan_currency_code",
                 "nominal_annual_rate", "term_months"),
    "installment_log": ("loan_installment_id", "loan_id", "installment_number", "due_date",
                        "due_amount", "paid_amount", "paid_at", "installment_currency_code"),
    "session_log": ("login_session_id", "session_reference", "customer_id", "channel_code",
                    "login_outcome_code", "started_at", "ended_at", "device_fingerprint",
                    "ip_address", "ip_country_code"),
}

# Columns each extract promises are never null.
FILLED_COLUMNS: dict[str, tuple[str, ...]] = {
    "customer_log": ("_batch_id", "_ingested_at", "created_at", "customer_id", "customer_reference",
                     "date_of_birth", "full_name", "is_deleted", "kyc_status_code",
                     "residence_country_code", "signup_date", "updated_at"),
    "account_log": ("_batch_id", "_ingested_at", "account_id", "account_number",
                    "account_status_code", "account_type_code", "country_code", "created_at",
                    "currency_code", "current_balance_amount", "is_deleted", "opened_date",
                    "overdraft_limit_amount", "updated_at"),
    "holder_log": ("_batch_id", "_ingested_at", "account_holder_id", "account_id", "created_at",
                   "customer_id", "holder_role_code", "is_deleted", "updated_at"),
    "card_log": ("_batch_id", "_ingested_at", "account_id", "card_bin", "card_id",
                 "card_last_four", "card_product_code", "card_reference", "card_status_code",
                 "created_at", "expiry_date", "is_deleted", "issued_date", "updated_at"),
    "txn_log": ("_batch_id", "_ingested_at", "account_id", "booked_at", "channel_code",
                "created_at", "is_deleted", "transaction_amount", "transaction_currency_code",
                "transaction_id", "transaction_reference", "transaction_status_code",
                "transaction_type_code", "updated_at", "value_date"),
    "payment_log": ("_batch_id", "_ingested_at", "account_id", "created_at", "initiated_at",
                    "is_deleted", "payment_amount", "payment_currency_code", "payment_id",
                    "payment_reference", "payment_scheme_code", "payment_status_code",
                    "payment_type_code", "updated_at"),
    "ledger_log": ("_batch_id", "_ingested_at", "amount", "created_at", "entry_currency_code",
                   "entry_side_code", "gl_account_code", "gl_entry_id", "gl_transaction_id",
                   "gl_transaction_reference", "is_deleted", "posting_date", "updated_at"),
    "application_log": ("_batch_id", "_ingested_at", "application_currency_code",
                        "application_reference", "applied_at", "created_at", "customer_id",
                        "is_deleted", "loan_application_id", "loan_application_status_code",
                        "loan_product_code", "requested_amount", "updated_at"),
    "loan_log": ("_batch_id", "_ingested_at", "created_at", "customer_id", "disbursed_date",
                 "is_deleted", "loan_application_id", "loan_currency_code", "loan_id",
                 "loan_product_code", "loan_reference", "loan_status_code", "maturity_date",
                 "nominal_annual_rate", "principal_amount", "term_months", "updated_at"),
    "installment_log": ("_batch_id", "_ingested_at", "created_at", "due_amount", "due_date",
                        "installment_currency_code", "installment_number", "is_deleted",
                        "loan_id", "loan_installment_id", "paid_amount", "updated_at"),
    "session_log": ("_batch_id", "_ingested_at", "channel_code", "created_at", "customer_id",
                    "device_fingerprint", "ip_address", "is_deleted", "login_outcome_code",
                    "login_session_id", "session_reference", "started_at", "updated_at"),
}

FEED_FILES_COLUMNS = ("path", "modified_at", "length", "content")
FEED_FILES_FILLED = ("content", "length", "modified_at", "path")

# Entity of each extract as written in its batch ids ({entity}-{yyyyMMdd}T020000-{seq}).
ENTITY_OF_TABLE = {
    "customer_log": "customers",
    "account_log": "accounts",
    "holder_log": "account_holders",
    "card_log": "cards",
    "txn_log": "transactions",
    "payment_log": "payments",
    "ledger_log": "gl_entries",
    "application_log": "loan_applications",
    "loan_log": "loans",
    "installment_log": "loan_installments",
    "session_log": "login_sessions",
}

EXTRACTS: dict[str, Extract] = {
    table: Extract(table, ENTITY_OF_TABLE[table], cols[0], FILLED_COLUMNS[table])
    for table, cols in DECLARED_COLUMNS.items()
}
EXTRACT_TABLES = tuple(EXTRACTS)


def table_path(root: str | Mapping[str, str], name: str) -> str:
    """Where a table is stored: in a folder of tables, or where a mapping from table names says."""
    return root[name] if isinstance(root, Mapping) else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str | Mapping[str, str], name: str) -> DataFrame:
    """Read one stored table."""
    configure(spark)
    return spark.read.parquet(table_path(root, name))


def read_table_or_none(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Read a table, or return None when it is not stored."""
    try:
        df = read_table(spark, root, name)
        df.schema
        return df
    except AnalysisException:
        return None


def batch_entity(col="_batch_id"):
    """Entity of a batch id: its text before the first hyphen."""
    return F.substring_index(F.col(col), "-", 1)


def batch_date(col="_batch_id"):
    """Logical ingest date written in a batch id ({entity}-{yyyyMMdd}T...)."""
    return F.to_date(F.regexp_extract(F.col(col), r"-(\d{8})T", 1), "yyyyMMdd")


MONEY_COLUMNS = {"amount"}


def declared_type(column: str) -> str:
    """Declared type of a column by the naming rules of the extracts."""
    if column.endswith("_amount") or column in MONEY_COLUMNS:
        return "decimal(18,4)"
    if column in ("ownership_weight", "nominal_annual_rate"):
        return "decimal(18,8)"
    if column in ("term_months", "installment_number"):
        return "smallint"
    if column.startswith("is_"):
        return "boolean"
    if column == "content":
        return "binary"
    if column.endswith("_at"):
        return "timestamp"
    if column.endswith("_date") or column == "date_of_birth":
        return "date"
    if column == "length" or (column.endswith("_id") and not column.startswith("_")):
        return "bigint"
    return "string"
