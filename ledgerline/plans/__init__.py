"""Jobs: each takes (spark, root) where root is a folder of Parquet tables.

The functions here compose the operators into the published tables, checks
and reports.  They return lazy DataFrames; nothing is collected.
"""

from ledgerline.plans import clearing as _clearing
from ledgerline.plans import coherence as _coherence
from ledgerline.plans import history as _history
from ledgerline.plans import marts as _marts
from ledgerline.plans import operations as _ops
from ledgerline.plans import quality as _quality
from ledgerline.plans import silver as _silver
from ledgerline.plans import streams as _streams

# Job name -> (job, reference SQL stating what it returns).
REFERENCE_SQL = {
    "silver_loans": (_silver.silver_loans, _silver.LATEST_LOANS_SQL),
    "silver_installments": (_silver.silver_installments, _silver.LATEST_INSTALLMENTS_SQL),
    "silver_applications": (_silver.silver_applications, _silver.LATEST_APPLICATIONS_SQL),
    "silver_login_sessions": (_silver.silver_login_sessions, _silver.LATEST_SESSIONS_TOKENISED_SQL),
    "activity_outside_account_life": (_coherence.activity_outside_account_life,
                                      _coherence.ACTIVITY_OUTSIDE_ACCOUNT_LIFE_SQL),
    "card_use_outside_validity": (_coherence.card_use_outside_validity, _coherence.CARD_USE_OUTSIDE_VALIDITY_SQL),
    "ownership_violations": (_coherence.ownership_violations, _coherence.OWNERSHIP_VIOLATIONS_SQL),
    "balance_mismatches": (_coherence.balance_mismatches, _coherence.BALANCE_MISMATCHES_SQL),
    "unbalanced_ledger": (_coherence.unbalanced_ledger, _coherence.UNBALANCED_LEDGER_SQL),
    "unposted_movements": (_coherence.unposted_movements, _coherence.UNPOSTED_MOVEMENTS_SQL),
    "schedule_violations": (_coherence.schedule_violations, _coherence.SCHEDULE_VIOLATIONS_SQL),
    "unapproved_loans": (_coherence.unapproved_loans, _coherence.UNAPPROVED_LOANS_SQL),
    "underage_holders": (_coherence.underage_holders, _coherence.UNDERAGE_HOLDERS_SQL),
    "audit_time_violations": (_coherence.audit_time_violations, _coherence.AUDIT_TIME_VIOLATIONS_SQL),
    "orphan_references": (_coherence.orphan_references, _coherence.ORPHAN_REFERENCES_SQL),
    "duplicate_grain_check": (_quality.duplicate_grain_check, _quality.DUPLICATE_GRAINS_SQL),
    "not_null_check": (_quality.not_null_check, _quality.NULL_FILLED_COLUMNS_SQL),
    "reread_conflicts": (_quality.reread_conflicts, _quality.REREAD_CONFLICTS_SQL),
    "min_rows_check": (_quality.min_rows_check, _quality.MIN_ROWS_SQL),
    "account_balance_observations": (_history.account_balance_observations, _history.BALANCE_OBSERVATIONS_SQL),
    "next_watermarks": (_ops.next_watermarks, _ops.WATERMARKS_SQL),
    "incremental_extract": (_ops.incremental_extract, _ops.HELD_TRANSACTIONS_SQL),
    "daily_control_totals": (_ops.daily_control_totals, _ops.CONTROL_TOTALS_SQL),
    "ingest_statistics": (_ops.ingest_statistics, _ops.INGEST_STATISTICS_SQL),
    "arrival_lateness": (_ops.arrival_lateness, _ops.ARRIVAL_LATENESS_SQL),
    "booking_lag_profile": (_ops.booking_lag_profile, _ops.BOOKING_LAG_SQL),
    "decision_lag_profile": (_ops.decision_lag_profile, _ops.DECISION_LAG_SQL),
    "reread_streak_alerts": (_ops.reread_streak_alerts, _ops.REREAD_STREAKS_SQL),
    "source_constraint_report": (_ops.source_constraint_report, _ops.SOURCE_CONSTRAINTS_SQL),
    "table_digests": (_ops.table_digests, _ops.TABLE_DIGESTS_SQL),
    "ingest_core_extracts": (_ops.ingest_core_extracts, _ops.BATCH_LEDGER_SQL),
    "upsert_latest_transactions": (_streams.upsert_latest_transactions, _streams.LATEST_TRANSACTIONS_SQL),
    "stream_clearing_files": (_streams.stream_clearing_files, _streams.STREAMED_RECORDS_SQL),
    "token_format_check": (_quality.token_format_check, _quality.TOKEN_FORMAT_SQL),
    "soft_quality_expectations": (_quality.soft_quality_expectations, _quality.SOFT_EXPECTATIONS_SQL),
    "daily_rates_check": (_quality.daily_rates_check, _quality.DAILY_RATES_PROBLEMS_SQL),
    "balance_allocation_by_owner": (_marts.balance_allocation_by_owner, _marts.ALLOCATION_SQL),
    "loan_delinquency": (_marts.loan_delinquency, _marts.DELINQUENCY_SQL),
    "tokenised_clearing_payloads": (_clearing.tokenised_clearing_payloads, _clearing.PAYLOADS_SQL),
    "settlement_revision_check": (_clearing.settlement_revision_check, _clearing.REVISION_CHECK_SQL),
    "quarantine_summary": (_ops.quarantine_summary, _ops.QUARANTINE_SUMMARY_SQL),
    "read_committed_bronze": (_ops.read_committed_bronze, _ops.COMMITTED_TRANSACTIONS_SQL),
    "ingest_clearing_files": (_clearing.ingest_clearing_files, _clearing.CLEARING_OUTCOMES_SQL),
    "clearing_control_totals": (_clearing.clearing_control_totals, _clearing.CONTROL_TOTALS_SQL),
    "missing_clearing_days": (_clearing.missing_clearing_days, _clearing.DELIVERY_DAYS_SQL),
    "late_clearing_files": (_clearing.late_clearing_files, _clearing.LATE_FILES_SQL),
    "parked_deliveries": (_clearing.parked_deliveries, _clearing.PARKED_SQL),
    "clearing_header_drift": (_clearing.clearing_header_drift, _clearing.HEADER_DRIFT_SQL),
    "silver_card_settlements": (_clearing.silver_card_settlements, _clearing.SILVER_SETTLEMENTS_SQL),
    "settlement_reconciliation": (_clearing.settlement_reconciliation, _clearing.RECONCILIATION_SQL),
    "normalised_merchant_names": (_clearing.normalised_merchant_names, _clearing.MERCHANT_NAMES_SQL),
    "gl_integrity_daily": (_marts.gl_integrity_daily, _marts.GL_INTEGRITY_SQL),
    "underwriting_approvals": (_marts.underwriting_approvals, _marts.UNDERWRITING_SQL),
    "loan_lifecycle": (_marts.loan_lifecycle, _marts.LOAN_LIFECYCLE_SQL),
    "vintage_default_rates": (_marts.vintage_default_rates, _marts.VINTAGE_DEFAULTS_SQL),
    "account_balance_daily": (_marts.account_balance_daily, _marts.ACCOUNT_BALANCES_SQL),
    "deposit_balances_month_end": (_marts.deposit_balances_month_end, _marts.DEPOSIT_MONTH_END_SQL),
    "loan_balance_daily": (_marts.loan_balance_daily, _marts.LOAN_BALANCES_SQL),
    "interest_income": (_marts.interest_income, _marts.INTEREST_INCOME_SQL),
    "journal_postings": (_marts.journal_postings, _marts.JOURNAL_POSTINGS_SQL),
    "benford_first_digits": (_marts.benford_first_digits, _marts.BENFORD_SQL),
    "account_activity_growth": (_marts.account_activity_growth, _marts.ACTIVITY_GROWTH_SQL),
    "cohort_retention": (_marts.cohort_retention, _marts.COHORT_RETENTION_SQL),
    "login_before_digital_transactions": (_marts.login_before_digital_transactions, _marts.LOGIN_BEFORE_DIGITAL_SQL),
    "device_risk": (_marts.device_risk, _marts.DEVICE_RISK_SQL),
}
