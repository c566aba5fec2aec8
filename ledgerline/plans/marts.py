"""Business marts: volumes, balances, revenue, credit and fraud questions."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import divide_round4, integral_divide
from ledgerline.functions.text import plain_decimal
from ledgerline.operators.balances import daily_balances, month_end_spine, running_total
from ledgerline.operators.joins import join_spread, latest_within
from ledgerline.plans.coherence import holdings
from ledgerline.plans.rates import daily_fx_rates
from ledgerline.plans import sqltext as _sql
from ledgerline.plans.schema import declared
from ledgerline.plans.silver import (
    CREDIT_PAYMENT_TYPES, CUSTOMER_INITIATED_TRANSACTION_TYPES,
    POSTED_PAYMENT_STATUSES, POSTED_TRANSACTION_STATUSES,
    SCHEME_PAYMENT_TYPES, latest,
    signed_payment_amount, silver_payments, silver_transactions,
)


def monthly_eur_volume(spark: SparkSession, root: str) -> DataFrame:
    """Monthly posted volume by currency with carried, missing and provisional counts."""
    t = silver_transactions(spark, root).where(
        F.col("transaction_status_code").isin(*POSTED_TRANSACTION_STATUSES)
    )
    out = t.groupBy(
        F.trunc("booked_at", "month").cast("date").alias("month"),
        F.col("transaction_currency_code").alias("currency"),
    ).agg(
        F.count("*").alias("transactions"),
        F.sum("transaction_amount").alias("amount"),
        F.sum("amount_eur").alias("amount_eur"),
        F.count_if("is_fx_carried").alias("carried"),
        F.count_if("is_fx_missing").alias("missing"),
        F.count_if("is_fx_provisional").alias("provisional"),
    )
    return declared(
        out,
        "month date, currency string, transactions bigint, amount decimal(28,4), "
        "amount_eur decimal(28,4), carried bigint, missing bigint, provisional bigint",
    )


# ---------------------------------------------------------------------------
# Balances

#: Days that balances and growth cover unless a caller names others.
SPAN_START = "2025-01-01"
SPAN_END = "2026-06-30"
# Account types that take deposits.
DEPOSIT_ACCOUNT_TYPES = ("current_personal", "current_business", "savings_instant", "savings_notice")


def account_movements(spark: SparkSession, root: str) -> DataFrame:
    """Posted movements per account: (account_id, day, amount), unconverted."""
    t = latest(spark, root, "txn_log").where(F.col("transaction_status_code").isin(*POSTED_TRANSACTION_STATUSES)).select(
        "account_id", F.to_date("booked_at").alias("day"), F.col("transaction_amount").alias("amount"))
    p = latest(spark, root, "payment_log").where(F.col("payment_status_code").isin(*POSTED_PAYMENT_STATUSES)).select(
        "account_id", F.to_date("booked_at").alias("day"), signed_payment_amount().alias("amount"))
    return t.unionByName(p)


def _account_span(first: str, last: str):
    start = F.greatest(F.col("opened_date"), F.lit(first).cast("date"))
    end = F.least(F.coalesce(F.col("closed_date"), F.lit(last).cast("date")), F.lit(last).cast("date"))
    return start, end


def account_balances(spark: SparkSession, root: str, month_ends_only: bool = False, first: str = SPAN_START,
                     last: str = SPAN_END, chosen: Column | None = None) -> DataFrame:
    """End-of-day balance per account on every day of its life from ``first`` to ``last`` (or only month ends).

    ``chosen`` is a condition on accounts; others and their movements are left out from the start.
    """
    acc, movements = latest(spark, root, "account_log"), account_movements(spark, root)
    if chosen is not None:
        acc = acc.where(chosen)
        movements = movements.join(acc.select("account_id"), "account_id", "left_semi")
    start, end = _account_span(first, last)
    if month_ends_only:
        bal = running_total(month_end_spine(acc, "account_id", start, end), movements, "account_id", "day", "amount")
    else:
        bal = daily_balances(acc, "account_id", start, end, movements, "day", "amount")
    return bal.withColumnRenamed("day", "balance_date")


def account_balance_daily(spark: SparkSession, root: str, first: str = SPAN_START, last: str = SPAN_END) -> DataFrame:
    return declared(account_balances(spark, root, first=first, last=last), "account_id bigint, balance_date date, balance decimal(28,4)")


def deposit_balances_month_end(spark: SparkSession, root: str, first: str = SPAN_START, last: str = SPAN_END) -> DataFrame:
    acc = latest(spark, root, "account_log").where(F.col("account_type_code").isin(*DEPOSIT_ACCOUNT_TYPES)).select(
        F.col("account_id").alias("_acc"), "currency_code", "account_type_code")
    bal = account_balances(spark, root, month_ends_only=True, first=first, last=last)
    j = bal.join(acc, F.col("account_id") == F.col("_acc"))
    out = j.groupBy(F.col("balance_date").alias("month_end"), "currency_code", "account_type_code").agg(
        F.sum("balance").cast("decimal(28,4)").alias("balance_total"), F.count("*").alias("accounts"))
    return declared(
        out, "month_end date, currency_code string, account_type_code string, balance_total decimal(28,4), accounts bigint"
    )


def balance_allocation_by_owner(spark: SparkSession, root: str, first: str = SPAN_START, last: str = SPAN_END) -> DataFrame:
    acc = latest(spark, root, "account_log").where(F.col("account_type_code").isin(*DEPOSIT_ACCOUNT_TYPES)).select(
        F.col("account_id").alias("_acc"))
    bal = account_balances(spark, root, month_ends_only=True, first=first, last=last).join(acc, F.col("account_id") == F.col("_acc"), "left_semi")
    h = holdings(spark, root).where(F.col("ownership_weight").isNotNull()).select(
        F.col("account_id").alias("_hacc"), "customer_id", "ownership_weight")
    j = bal.join(h, F.col("account_id") == F.col("_hacc"))
    share = F.round(F.col("balance") * F.col("ownership_weight"), 4)
    out = j.groupBy(F.col("balance_date").alias("month_end"), "customer_id").agg(
        F.sum(share).cast("decimal(28,4)").alias("allocated"), F.count_distinct("account_id").alias("accounts"))
    return declared(out, "month_end date, customer_id bigint, allocated decimal(28,4), accounts bigint")


def loan_balances(spark: SparkSession, root: str, month_ends_only: bool = False, last: str = SPAN_END,
                  first: str | None = None) -> DataFrame:
    """Outstanding principal per loan and day since disbursement or ``first``: principal less payments, floored at 0."""
    loans = latest(spark, root, "loan_log")
    start = F.greatest(F.col("disbursed_date"), F.lit(first).cast("date"))
    end = F.least(F.col("maturity_date"), F.lit(last).cast("date"))
    paid = latest(spark, root, "installment_log").where(F.col("paid_at").isNotNull()).select(
        "loan_id", F.to_date("paid_at").alias("day"), F.col("paid_amount").alias("amount"))
    if month_ends_only:
        run = running_total(month_end_spine(loans, "loan_id", start, end), paid, "loan_id", "day", "amount", "paid")
    else:
        run = daily_balances(loans, "loan_id", start, end, paid, "day", "amount", "paid")
    principal = loans.select(F.col("loan_id").alias("_l"), "principal_amount")
    j = run.join(principal, F.col("loan_id") == F.col("_l"))
    out = F.greatest(F.col("principal_amount") - F.col("paid"), F.lit(0)).cast("decimal(28,4)")
    return j.select("loan_id", F.col("day").alias("balance_date"), out.alias("outstanding"))


def loan_balance_daily(spark: SparkSession, root: str, last: str = SPAN_END) -> DataFrame:
    return declared(loan_balances(spark, root, last=last), "loan_id bigint, balance_date date, outstanding decimal(28,4)")


def interest_income(spark: SparkSession, root: str) -> DataFrame:
    """Gross monthly interest (Actual/365 Fixed) by product and origination vintage."""
    bal = loan_balances(spark, root, month_ends_only=True, first=SPAN_START)
    loans = latest(spark, root, "loan_log").select(
        F.col("loan_id").alias("_l"), "loan_product_code", "nominal_annual_rate", "disbursed_date")
    j = bal.join(loans, F.col("loan_id") == F.col("_l"))
    # outstanding * rate * days exactly (scale 12), then / 365 rounded half away from zero.
    numerator = (F.col("outstanding").cast("decimal(22,4)") * F.col("nominal_annual_rate").cast("decimal(12,8)")
                 * F.dayofmonth("balance_date").cast("decimal(2,0)"))
    units = (F.abs(numerator) * F.lit(10 ** 12)).cast("decimal(38,0)")
    d = F.lit(365 * 10 ** 8).cast("decimal(38,0)")
    q = integral_divide((units * 2 + d).cast("decimal(38,0)"), (d * 2).cast("decimal(38,0)"))
    accrued = (F.when(numerator < 0, -q).otherwise(q).cast("decimal(38,0)") * F.lit(Decimal("0.0001"))).cast("decimal(28,4)")
    out = j.groupBy(
        F.trunc("balance_date", "month").alias("month"), "loan_product_code",
        F.trunc("disbursed_date", "month").alias("vintage_month"),
    ).agg(
        F.count("*").alias("loans"),
        F.sum("outstanding").cast("decimal(28,4)").alias("outstanding_total"),
        F.sum(accrued).cast("decimal(28,4)").alias("interest_accrued"),
    )
    return declared(
        out,
        "month date, loan_product_code string, vintage_month date, loans bigint, outstanding_total decimal(28,4), "
        "interest_accrued decimal(28,4)",
    )


# ---------------------------------------------------------------------------
# Activity and customers

def month_spine(spark: SparkSession, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def active_accounts(spark: SparkSession, root: str, as_of: str = SPAN_END) -> DataFrame:
    """(month, account_id, country_code, account_type_code) of accounts active in the month.

    Active: open on some day of the month, with a posted customer-initiated
    transaction or a booked, settled or returned customer payment booked in it.
    """
    t = latest(spark, root, "txn_log").where(
        F.col("transaction_status_code").isin(*POSTED_TRANSACTION_STATUSES)
        & F.col("transaction_type_code").isin(*CUSTOMER_INITIATED_TRANSACTION_TYPES)
    ).select("account_id", F.trunc("booked_at", "month").alias("month"))
    p = latest(spark, root, "payment_log").where(
        F.col("payment_status_code").isin(*POSTED_PAYMENT_STATUSES)
        & ~F.col("payment_type_code").isin(*SCHEME_PAYMENT_TYPES)
        & F.col("booked_at").isNotNull()
    ).select("account_id", F.trunc("booked_at", "month").alias("month"))
    moved = t.unionByName(p).distinct()
    acc = latest(spark, root, "account_log").select(
        F.col("account_id").alias("_acc"), "opened_date", "closed_date", "country_code", "account_type_code")
    j = moved.join(acc, F.col("account_id") == F.col("_acc"))
    open_in_month = (F.col("opened_date") <= F.last_day("month")) & (
        F.col("closed_date").isNull() | (F.col("closed_date") >= F.col("month")))
    in_span = (F.col("month") >= F.lit(SPAN_START).cast("date")) & (F.last_day("month") <= F.lit(as_of).cast("date"))
    return j.where(open_in_month & in_span).select("month", "account_id", "country_code", "account_type_code")


def account_activity_growth(spark: SparkSession, root: str) -> DataFrame:
    counts = active_accounts(spark, root).groupBy("month", "country_code", "account_type_code").agg(
        F.count_distinct("account_id").alias("active_accounts"))
    prev = counts.select(
        F.add_months("month", 1).alias("month"), "country_code", "account_type_code",
        F.col("active_accounts").alias("_prev"))
    j = counts.join(prev, ["month", "country_code", "account_type_code"], "left")
    growth = F.when(F.coalesce(F.col("_prev"), F.lit(0)) == 0, F.lit(None).cast("double")).otherwise(
        (F.col("active_accounts") - F.col("_prev")) / F.col("_prev"))
    out = j.select("month", "country_code", "account_type_code", "active_accounts", growth.alias("growth"))
    return declared(
        out, "month date, country_code string, account_type_code string, active_accounts bigint, growth double"
    )


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """(month, customer_id) of customers holding, as primary or joint, an active account."""
    acts = active_accounts(spark, root).select("month", F.col("account_id").alias("_acc"))
    h = holdings(spark, root, ("primary", "joint")).select("account_id", "customer_id")
    return acts.join(h, F.col("_acc") == F.col("account_id")).select("month", "customer_id").distinct()


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    cust = latest(spark, root, "customer_log").select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month")
    ).where((F.col("cohort_month") >= F.lit(SPAN_START).cast("date")) & (F.col("cohort_month") <= F.lit(SPAN_END).cast("date")))
    sizes = cust.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    grid = sizes.select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(12))).alias("month_number")
    ).where(F.add_months("cohort_month", F.col("month_number")) <= F.lit(SPAN_END).cast("date"))
    act = active_customers(spark, root)
    hits = cust.join(act, "customer_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_number"), "customer_id"
    ).where((F.col("month_number") >= 0) & (F.col("month_number") <= 12)).groupBy("cohort_month", "month_number").agg(
        F.count_distinct("customer_id").alias("active_customers"))
    out = grid.join(hits, ["cohort_month", "month_number"], "left").select(
        "cohort_month", F.col("month_number").cast("int"), "cohort_size",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
    ).withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    return declared(
        out, "cohort_month date, month_number int, cohort_size bigint, active_customers bigint, retention double"
    )


def approx_monthly_active_customers(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Distinct active customers per month by HyperLogLog++ sketches, nearly always within 2 percent.

    The sketch is a partial aggregate merged across tasks, so the distinct
    set of customers is never shuffled or held in one place.
    """
    acts = active_accounts(spark, root).select("month", F.col("account_id").alias("_acc"))
    h = holdings(spark, root, ("primary", "joint")).select("account_id", "customer_id")
    j = acts.join(h, F.col("_acc") == F.col("account_id"))
    out = j.groupBy("month").agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("estimate"))
    return declared(out, "month date, estimate double")


def charged_fees(spark: SparkSession, root: str) -> DataFrame:
    """Posted fees that customers pay, with their EUR amount."""
    return silver_transactions(spark, root).where(
        F.col("transaction_type_code").isin("account_fee", "maintenance_fee", "card_issue_fee")
        & F.col("transaction_status_code").isin(*POSTED_TRANSACTION_STATUSES)
    )


def fee_revenue_per_customer(spark: SparkSession, root: str) -> DataFrame:
    fees = charged_fees(spark, root).groupBy(F.trunc("booked_at", "month").alias("month")).agg(
        F.sum(-F.col("amount_eur")).alias("_fee"), F.count_if(F.col("amount_eur").isNull()).alias("_unconverted"))
    act = active_customers(spark, root).groupBy("month").agg(F.count("*").alias("_active"))
    j = month_spine(spark).join(fees, "month", "left").join(act, "month", "left")
    fee = F.coalesce("_fee", F.lit(0)).cast("decimal(28,4)")
    active = F.coalesce("_active", F.lit(0)).cast("bigint")
    out = j.select(
        "month", fee.alias("fee_revenue_eur"), active.alias("active_customers"),
        F.when(active > 0, fee.cast("double") / active).alias("revenue_per_active_customer"),
        F.coalesce("_unconverted", F.lit(0)).cast("bigint").alias("unconverted_fees"),
    )
    return declared(
        out,
        "month date, fee_revenue_eur decimal(28,4), active_customers bigint, revenue_per_active_customer double, "
        "unconverted_fees bigint",
    )


# ---------------------------------------------------------------------------
# Credit

def loan_delinquency(spark: SparkSession, root: str) -> DataFrame:
    bal = loan_balances(spark, root, month_ends_only=True, first=SPAN_START).withColumnRenamed("balance_date", "reporting_date")
    inst = latest(spark, root, "installment_log").select(
        F.col("loan_id").alias("_l"), "due_date", "due_amount", "paid_amount", "paid_at")
    unpaid = (F.col("due_date") <= F.col("reporting_date")) & (
        F.col("paid_at").isNull() | (F.to_date("paid_at") > F.col("reporting_date"))
        | (F.col("paid_amount") < F.col("due_amount")))
    oldest = bal.join(inst, (F.col("loan_id") == F.col("_l")) & unpaid).groupBy("loan_id", "reporting_date").agg(
        F.min("due_date").alias("_oldest"))
    loans = latest(spark, root, "loan_log").select(F.col("loan_id").alias("_ll"), "disbursed_date")
    j = bal.join(oldest, ["loan_id", "reporting_date"], "left").join(loans, F.col("loan_id") == F.col("_ll"))
    dpd = F.coalesce(F.datediff("reporting_date", "_oldest"), F.lit(0))
    j = j.withColumn("_dpd", dpd)
    def bucket(days):
        return F.col("_dpd") >= days
    out = j.groupBy("reporting_date", F.trunc("disbursed_date", "month").alias("vintage_month")).agg(
        F.count("*").alias("loans"),
        F.sum("outstanding").cast("decimal(28,4)").alias("outstanding_total"),
        F.count_if(bucket(30)).alias("dpd30_loans"),
        F.count_if(bucket(60)).alias("dpd60_loans"),
        F.count_if(bucket(90)).alias("dpd90_loans"),
        F.coalesce(F.sum(F.when(bucket(30), F.col("outstanding"))), F.lit(0)).cast("decimal(28,4)").alias("dpd30_value"),
        F.coalesce(F.sum(F.when(bucket(60), F.col("outstanding"))), F.lit(0)).cast("decimal(28,4)").alias("dpd60_value"),
        F.coalesce(F.sum(F.when(bucket(90), F.col("outstanding"))), F.lit(0)).cast("decimal(28,4)").alias("dpd90_value"),
    )
    return declared(
        out,
        "reporting_date date, vintage_month date, loans bigint, outstanding_total decimal(28,4), dpd30_loans bigint, "
        "dpd60_loans bigint, dpd90_loans bigint, dpd30_value decimal(28,4), dpd60_value decimal(28,4), "
        "dpd90_value decimal(28,4)",
    )


def underwriting_approvals(spark: SparkSession, root: str) -> DataFrame:
    apps = latest(spark, root, "application_log")
    status = F.col("loan_application_status_code")
    month = F.when(status.isin("approved", "rejected"), F.trunc("decided_at", "month")).when(
        status.isin("withdrawn", "expired"), F.trunc("updated_at", "month"))
    out = apps.where(month.isNotNull()).groupBy(month.alias("month"), "risk_band_code").agg(
        F.count_if(status == "approved").alias("approved"),
        F.count_if(status == "rejected").alias("rejected"),
        F.count_if(status.isin("withdrawn", "expired")).alias("withdrawn_or_expired"),
    ).withColumn(
        "approval_rate",
        F.when(F.col("approved") + F.col("rejected") > 0, F.col("approved") / (F.col("approved") + F.col("rejected"))),
    )
    return declared(
        out,
        "month date, risk_band_code string, approved bigint, rejected bigint, withdrawn_or_expired bigint, approval_rate double",
    )


def vintage_default_rates(spark: SparkSession, root: str, as_of: str = SPAN_END) -> DataFrame:
    asof = F.lit(as_of).cast("date")
    loans = latest(spark, root, "loan_log").where(F.col("disbursed_date") <= F.add_months(asof, -12))
    inst = latest(spark, root, "installment_log")
    trigger = F.date_add("due_date", 90)
    missed = inst.where(
        (trigger <= asof)
        & (F.col("paid_at").isNull() | (F.to_date("paid_at") > trigger) | (F.col("paid_amount") < F.col("due_amount")))
    ).groupBy(F.col("loan_id").alias("_l")).agg(F.min(trigger).alias("_dpd90"))
    apps = latest(spark, root, "application_log").select(F.col("loan_application_id").alias("_a"), "risk_band_code")
    j = loans.join(missed, F.col("loan_id") == F.col("_l"), "left").join(
        apps, F.col("loan_application_id") == F.col("_a"), "left")
    default_date = F.least(F.col("written_off_date"), F.col("_dpd90"))
    defaulted = F.coalesce(default_date <= F.add_months("disbursed_date", 12), F.lit(False))
    out = j.groupBy(F.trunc("disbursed_date", "month").alias("vintage_month"), "risk_band_code").agg(
        F.count("*").alias("loans"), F.count_if(defaulted).alias("defaulted"),
    ).withColumn("default_rate", F.col("defaulted") / F.col("loans"))
    return declared(
        out, "vintage_month date, risk_band_code string, loans bigint, defaulted bigint, default_rate double"
    )


def loan_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    apps = latest(spark, root, "application_log")
    loans = latest(spark, root, "loan_log").groupBy(F.col("loan_application_id").alias("_a")).agg(
        F.min(F.struct("loan_id", "disbursed_date")).alias("_loan"))
    paid = latest(spark, root, "installment_log").where(F.col("paid_amount") > 0).groupBy(
        F.col("loan_id").alias("_pl")).agg(F.min("paid_at").alias("_first_paid"))
    j = apps.join(loans, F.col("loan_application_id") == F.col("_a"), "left").join(
        paid, F.col("_loan.loan_id") == F.col("_pl"), "left")
    out = j.select(
        "loan_application_id",
        F.col("_loan.loan_id").alias("loan_id"),
        F.datediff(F.to_date("decided_at"), F.to_date("applied_at")).alias("days_to_decision"),
        F.datediff(F.col("_loan.disbursed_date"), F.to_date("applied_at")).alias("days_to_disbursement"),
        F.datediff(F.to_date("_first_paid"), F.col("_loan.disbursed_date")).alias("days_to_first_payment"),
    )
    return declared(
        out,
        "loan_application_id bigint, loan_id bigint, days_to_decision int, days_to_disbursement int, days_to_first_payment int",
    )


# ---------------------------------------------------------------------------
# Payments, fraud and ledger

def structuring_candidates(spark: SparkSession, root: str, threshold: int = 10000, window_days: int = 7,
                           min_deposits: int = 3) -> DataFrame:
    """Customers with 3+ sub-threshold cash deposits totalling the threshold within 7 days.

    Deposits are first totalled per customer and day; each daily total is
    then copied to the 7 window ends it belongs to and summed there, so the
    work is linear in deposit days and no pairs of deposits are formed.
    """
    dep = silver_transactions(spark, root).where(
        (F.col("transaction_type_code") == "agent_deposit")
        & F.col("transaction_status_code").isin(*POSTED_TRANSACTION_STATUSES)
        & F.col("amount_eur").isNotNull() & (F.col("amount_eur") < threshold)
    ).select(F.col("account_id").alias("_acc"), F.to_date("booked_at").alias("day"), "amount_eur")
    h = holdings(spark, root, ("primary",)).select("account_id", "customer_id")
    per_day = dep.join(h, F.col("_acc") == F.col("account_id")).groupBy("customer_id", "day").agg(
        F.count("*").alias("_n"), F.sum("amount_eur").alias("_sum"))
    ends = per_day.select(
        "customer_id", "_n", "_sum",
        F.explode(F.sequence(F.col("day"), F.date_add("day", window_days - 1))).alias("window_end"))
    out = ends.groupBy("customer_id", "window_end").agg(
        F.sum("_n").alias("deposits"), F.sum("_sum").cast("decimal(28,4)").alias("total_eur")
    ).where((F.col("deposits") >= min_deposits) & (F.col("total_eur") >= threshold))
    return declared(out, "customer_id bigint, window_end date, deposits bigint, total_eur decimal(28,4)")


SEPA_SCHEMES = ("sepa_ct", "sepa_inst", "sepa_dd")


def cross_border_payments(spark: SparkSession, root: str) -> DataFrame:
    pay = silver_payments(spark, root)
    acc = latest(spark, root, "account_log").select(F.col("account_id").alias("_acc"), F.col("country_code").alias("corridor_from"))
    j = join_spread(pay, acc, F.col("account_id") == F.col("_acc"), "payment_id").where(
        F.col("counterparty_country_code").isNotNull() & (F.col("counterparty_country_code") != F.col("corridor_from")))
    out = j.groupBy(
        F.trunc("initiated_at", "month").alias("month"), "corridor_from",
        F.col("counterparty_country_code").alias("corridor_to"),
        F.col("payment_scheme_code").isin(*SEPA_SCHEMES).alias("is_sepa"),
    ).agg(
        F.count("*").alias("payments"),
        F.count_if(F.col("payment_status_code").isin("rejected", "returned")).alias("declined"),
        F.sum("amount_eur").cast("decimal(28,4)").alias("amount_eur"),
    ).withColumn("decline_rate", F.col("declined") / F.col("payments"))
    return declared(
        out,
        "month date, corridor_from string, corridor_to string, is_sepa boolean, payments bigint, declined bigint, "
        "decline_rate double, amount_eur decimal(28,4)",
    )


def fx_exposure_daily(spark: SparkSession, root: str) -> DataFrame:
    acc = latest(spark, root, "account_log").where(F.col("currency_code") != "EUR").select(
        F.col("account_id").alias("_acc"), "currency_code")
    bal = account_balances(spark, root, chosen=F.col("currency_code") != "EUR").join(acc, F.col("account_id") == F.col("_acc"))
    pos = bal.groupBy("balance_date", "currency_code").agg(F.sum("balance").cast("decimal(28,4)").alias("position"))
    rates = daily_fx_rates(spark, root).select(F.col("quote_currency").alias("_ccy"), F.col("rate_day").alias("_day"), "rate")
    j = pos.join(rates, (F.col("currency_code") == F.col("_ccy")) & (F.col("balance_date") == F.col("_day")), "left")
    out = j.select("balance_date", "currency_code", "position", "rate",
                   divide_round4(F.col("position"), F.col("rate"), "decimal(28,4)").alias("position_eur"))
    return declared(
        out, "balance_date date, currency_code string, position decimal(28,4), rate decimal(18,8), position_eur decimal(28,4)"
    )


def gl_integrity_daily(spark: SparkSession, root: str) -> DataFrame:
    e = latest(spark, root, "ledger_log")
    out = e.groupBy("posting_date", F.col("entry_currency_code").alias("currency")).agg(
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast("decimal(28,4)").alias("debits"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))), F.lit(0)).cast("decimal(28,4)").alias("credits"),
        F.count("*").alias("entries"),
    ).withColumn("balanced", F.col("debits") == F.col("credits"))
    return declared(
        out, "posting_date date, currency string, debits decimal(28,4), credits decimal(28,4), entries bigint, balanced boolean"
    )


# Expected first-digit shares follow Benford's law: log10(1 + 1/d).
BENFORD_MAD_LIMIT = 0.006


def benford_first_digits(spark: SparkSession, root: str, exclude: tuple[str, ...] = ("atm_withdrawal",)) -> DataFrame:
    t = latest(spark, root, "txn_log").where(
        F.col("transaction_status_code").isin(*POSTED_TRANSACTION_STATUSES)
        & F.col("transaction_type_code").isin(*CUSTOMER_INITIATED_TRANSACTION_TYPES)
        & ~F.col("transaction_type_code").isin(*exclude)
        & (F.col("transaction_amount") != 0)
    )
    digit = F.regexp_extract(plain_decimal(F.abs("transaction_amount"), 4), "([1-9])", 1).cast("int")
    counts = t.groupBy(digit.alias("digit")).agg(F.count("*").alias("observed"))
    digits = spark.range(1, 10).select(F.col("id").cast("int").alias("digit"))
    everything = Window.partitionBy()
    j = digits.join(counts, "digit", "left").withColumn("observed", F.coalesce("observed", F.lit(0)).cast("bigint"))
    n = F.sum("observed").over(everything)
    expected = F.log10(1 + 1 / F.col("digit"))
    j = j.withColumn("_n", n).withColumn("expected_share", expected).withColumn(
        "observed_share", F.when(F.col("_n") > 0, F.col("observed") / F.col("_n")))
    j = j.withColumn("mad", F.avg(F.abs(F.col("observed_share") - F.col("expected_share"))).over(everything)).withColumn(
        "chi_square",
        F.sum((F.col("observed") - F.col("_n") * F.col("expected_share")) ** 2 / (F.col("_n") * F.col("expected_share"))).over(everything),
    ).withColumn("conforms", F.col("mad") <= BENFORD_MAD_LIMIT)
    return declared(
        j,
        "digit int, observed bigint, observed_share double, expected_share double, mad double, chi_square double, conforms boolean",
    )


# Counter ledger account per transaction type; every other type books against cash (1000).
COUNTER_ACCOUNTS = {
    "interest_accrual": "5000", "interest_posting": "5000",
    "account_fee": "4100", "maintenance_fee": "4100", "card_issue_fee": "4100",
    "fx_markup": "4300", "chargeback_adjustment": "1200", "write_off": "5200", "internal_reclass": "9000",
}
DEPOSITS_ACCOUNT = "2000"
CASH_ACCOUNT = "1000"


def post_journal(movements: DataFrame) -> DataFrame:
    """Balanced two-leg postings of (source, id, type, amount, currency, day, account_id)."""
    mapping = F.create_map(*[x for k, v in COUNTER_ACCOUNTS.items() for x in (F.lit(k), F.lit(v))])
    counter = F.coalesce(mapping[F.col("type")], F.lit(CASH_ACCOUNT))
    legs = movements.select(
        "source", "id", "currency", "posting_date",
        F.inline(F.array(
            F.struct(F.lit(DEPOSITS_ACCOUNT).alias("gl_account_code"), (-F.col("amount")).alias("amount"),
                     F.col("account_id").alias("account_id")),
            F.struct(counter.alias("gl_account_code"), F.col("amount").alias("amount"),
                     F.lit(None).cast("bigint").alias("account_id")),
        )),
    ).where(F.col("amount") != 0)
    return legs.select(
        "source", "id", "gl_account_code",
        F.when(F.col("amount") > 0, "D").otherwise("C").alias("entry_side_code"),
        F.col("amount").cast("decimal(18,4)").alias("amount"), "currency", "posting_date", "account_id",
    )


def journal_postings(spark: SparkSession, root: str) -> DataFrame:
    t = latest(spark, root, "txn_log").where(F.col("transaction_status_code").isin(*POSTED_TRANSACTION_STATUSES)).select(
        F.lit("transaction").alias("source"), F.col("transaction_id").alias("id"),
        F.col("transaction_type_code").alias("type"), F.col("transaction_amount").alias("amount"),
        F.col("transaction_currency_code").alias("currency"), F.to_date("booked_at").alias("posting_date"), "account_id")
    p = latest(spark, root, "payment_log").where(F.col("payment_status_code").isin(*POSTED_PAYMENT_STATUSES)).select(
        F.lit("payment").alias("source"), F.col("payment_id").alias("id"),
        F.col("payment_type_code").alias("type"), signed_payment_amount().alias("amount"),
        F.col("payment_currency_code").alias("currency"), F.to_date("booked_at").alias("posting_date"), "account_id")
    out = post_journal(t.unionByName(p))
    return declared(
        out,
        "source string, id bigint, gl_account_code string, entry_side_code string, amount decimal(18,4), "
        "currency string, posting_date date, account_id bigint",
    )


# ---------------------------------------------------------------------------
# Logins before transactions

DIGITAL_CHANNELS = ("mobile_app", "web", "api")
LOGIN_WINDOW_HOURS = 24
DEVICE_MEMORY_DAYS = 90


def successful_sessions(spark: SparkSession, root: str) -> DataFrame:
    return latest(spark, root, "session_log").where(F.col("login_outcome_code") == "success")


def _primary_holder_facts(spark: SparkSession, root: str, txns: DataFrame) -> DataFrame:
    h = holdings(spark, root, ("primary",)).select(F.col("account_id").alias("_acc"), "customer_id")
    return txns.join(h, F.col("account_id") == F.col("_acc")).drop("_acc")


def login_before_digital_transactions(spark: SparkSession, root: str) -> DataFrame:
    t = latest(spark, root, "txn_log").where(
        F.col("channel_code").isin(*DIGITAL_CHANNELS)
        & F.col("transaction_type_code").isin(*CUSTOMER_INITIATED_TRANSACTION_TYPES)
    ).select("transaction_id", "account_id", "booked_at")
    facts = _primary_holder_facts(spark, root, t)
    s = successful_sessions(spark, root).select("customer_id", "started_at", "login_session_id")
    found = latest_within(facts, s, "customer_id", "booked_at", "started_at", "login_session_id", LOGIN_WINDOW_HOURS)
    per_txn = found.groupBy("transaction_id").agg(F.bool_or(F.col("_event").isNotNull()).alias("_login"))
    counted = t.select("transaction_id").join(per_txn, "transaction_id", "left")
    out = counted.agg(
        F.count("*").alias("transactions"), F.count_if(F.coalesce("_login", F.lit(False))).alias("with_login")
    ).withColumn("share", F.when(F.col("transactions") > 0, F.col("with_login") / F.col("transactions")))
    return declared(out, "transactions bigint, with_login bigint, share double")


def device_risk(spark: SparkSession, root: str) -> DataFrame:
    """Share of transactions whose holder's latest login came from an unrecognised device."""
    s = successful_sessions(spark, root)
    memory = DEVICE_MEMORY_DAYS * 86_400_000_000
    w = Window.partitionBy("customer_id", "device_fingerprint").orderBy(F.unix_micros("started_at")).rangeBetween(-memory, -1)
    s = s.withColumn("_unrecognised", F.count("*").over(w) == 0).select(
        "customer_id", "started_at", "login_session_id", "channel_code", "_unrecognised")
    t = latest(spark, root, "txn_log").select("transaction_id", "account_id", "booked_at")
    found = latest_within(_primary_holder_facts(spark, root, t), s, "customer_id", "booked_at", "started_at",
                          "login_session_id", LOGIN_WINDOW_HOURS, ["channel_code", "_unrecognised"])
    best = found.where(F.col("_event").isNotNull()).groupBy("transaction_id", "booked_at").agg(
        F.max(F.struct(F.col("_event.at").alias("at"), (-F.col("_event.id")).alias("neg_id"),
                       F.col("_event.channel_code").alias("channel_code"),
                       F.col("_event._unrecognised").alias("unrecognised"))).alias("s"))
    out = best.groupBy(F.trunc("booked_at", "month").alias("month"), F.col("s.channel_code").alias("channel_code")).agg(
        F.count("*").alias("transactions"), F.count_if("s.unrecognised").alias("unrecognised"),
    ).withColumn("share", F.col("unrecognised") / F.col("transactions"))
    return declared(out, "month date, channel_code string, transactions bigint, unrecognised bigint, share double")


# ---------------------------------------------------------------------------
# Amortisation

def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def amortise(loans: DataFrame) -> DataFrame:
    """Level-payment instalment plans, exact to the cent; the last absorbs rounding.

    m = annual rate / 12 and f = (1 + m)^n are built by decimal
    multiplication (26 decimal places), never ``pow``; payment =
    cents(P*m*f/(f-1)), or cents(P/n) at a zero rate.  Spark gives such a
    quotient nine decimals only, so its remainder is divided once more for
    the next nine.  Each month's interest
    is cents(balance * m) on the opening balance.  Cents round half up.
    """
    m = (F.col("nominal_annual_rate").cast("decimal(38,30)") / F.lit(12)).cast("decimal(27,26)")
    one_plus = (F.lit(1) + m).cast("decimal(28,26)")
    growth = F.aggregate(
        F.sequence(F.lit(1), F.col("term_months").cast("int")),
        F.lit(1).cast("decimal(32,26)"),
        lambda acc, _: (acc * one_plus).cast("decimal(32,26)"),
    )
    p = F.col("principal_amount")

    def level(f):
        above = (f - 1).cast("decimal(32,26)")
        first = (f / above).cast("decimal(15,9)")
        rest = ((f - (first * above).cast("decimal(32,26)")).cast("decimal(27,26)") * F.lit(10**9)).cast("decimal(28,17)")
        quotient = first.cast("decimal(24,18)") + ((rest / above).cast("decimal(20,9)") * F.lit("0.000000001").cast("decimal(9,9)")).cast("decimal(24,18)")
        return F.round((p.cast("decimal(14,4)") * m).cast("decimal(34,24)") * quotient.cast("decimal(24,18)"), 2)

    payment = F.when(F.col("nominal_annual_rate") == 0, F.round(p / F.col("term_months"), 2)).otherwise(
        _bound(growth, level)).cast("decimal(18,4)")
    n = F.col("term_months").cast("int")
    empty = F.array().cast("array<struct<k:int,interest:decimal(18,4),principal:decimal(18,4),balance:decimal(18,4)>>")
    start = F.struct(p.cast("decimal(18,4)").alias("balance"), empty.alias("rows"))

    def schedule(terms):
        def step(acc, k):
            bal = acc["balance"]

            def parts(interest):
                part = F.when(k == n, bal).otherwise(
                    F.least(F.round(terms["payment"] - interest, 2), bal)).cast("decimal(18,4)")
                return _bound(part, lambda part: F.struct(
                    k.alias("k"), interest.alias("interest"), part.alias("principal"),
                    (bal - part).cast("decimal(18,4)").alias("balance")))

            return _bound(_bound(F.round(bal * terms["m"], 2).cast("decimal(18,4)"), parts), lambda row: F.struct(
                row["balance"].alias("balance"), F.concat(acc["rows"], F.array(row)).alias("rows")))

        return F.aggregate(F.sequence(F.lit(1), n), start, step)["rows"]

    # Loans are few bytes but long plans: dealt to a fixed number of tasks, they are not all worked out in one.
    parts = int(loans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plan = loans.repartition(parts).select(
        "loan_id", "disbursed_date", _bound(F.struct(m.alias("m"), payment.alias("payment")), schedule).alias("rows"))
    rows = plan.select("loan_id", "disbursed_date", F.inline("rows"))
    return rows.select(
        "loan_id", F.col("k").alias("installment_number"),
        F.add_months("disbursed_date", F.col("k")).alias("due_date"),
        (F.col("principal") + F.col("interest")).cast("decimal(18,4)").alias("due_amount"),
        F.col("interest").alias("interest_amount"), F.col("principal").alias("principal_amount"),
        F.col("balance").alias("balance_after"),
    )


def loan_amortisation_schedule(spark: SparkSession, root: str) -> DataFrame:
    out = amortise(latest(spark, root, "loan_log").where(F.col("term_months") > 0))
    return declared(
        out,
        "loan_id bigint, installment_number int, due_date date, due_amount decimal(18,4), interest_amount decimal(18,4), "
        "principal_amount decimal(18,4), balance_after decimal(18,4)",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the marts return.


_POSTED_T = _sql.sql_list(POSTED_TRANSACTION_STATUSES)


GL_INTEGRITY_SQL = f"""
SELECT posting_date, entry_currency_code,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0), coalesce(sum(-amount) FILTER (WHERE amount < 0), 0), count(*),
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0) = coalesce(sum(-amount) FILTER (WHERE amount < 0), 0)
FROM {_sql.latest('ledger_log', 'gl_entry_id')} GROUP BY ALL
"""

UNDERWRITING_SQL = f"""
WITH a AS {_sql.latest('application_log', 'loan_application_id')},
m AS (SELECT *, CASE WHEN loan_application_status_code IN ('approved', 'rejected') THEN {_sql.utc_month('decided_at')}
                     WHEN loan_application_status_code IN ('withdrawn', 'expired') THEN {_sql.utc_month('updated_at')} END AS month
      FROM a)
SELECT month, risk_band_code,
       count(*) FILTER (WHERE loan_application_status_code = 'approved') AS ap,
       count(*) FILTER (WHERE loan_application_status_code = 'rejected') AS rj,
       count(*) FILTER (WHERE loan_application_status_code IN ('withdrawn', 'expired')),
       CASE WHEN ap + rj > 0 THEN ap / (ap + rj) END
FROM m WHERE month IS NOT NULL GROUP BY ALL
"""

LOAN_LIFECYCLE_SQL = f"""
WITH a AS {_sql.latest('application_log', 'loan_application_id')},
l AS (SELECT loan_application_id, arg_min(loan_id, loan_id) AS loan_id FROM {_sql.latest('loan_log', 'loan_id')} GROUP BY 1),
ld AS {_sql.latest('loan_log', 'loan_id')},
p AS (SELECT loan_id, min(paid_at) AS first_paid FROM {_sql.latest('installment_log', 'loan_installment_id')}
      WHERE paid_amount > 0 GROUP BY 1)
SELECT a.loan_application_id, l.loan_id,
       date_diff('day', {_sql.utc_date('a.applied_at')}, {_sql.utc_date('a.decided_at')}),
       date_diff('day', {_sql.utc_date('a.applied_at')}, ld.disbursed_date),
       date_diff('day', ld.disbursed_date, {_sql.utc_date('p.first_paid')})
FROM a LEFT JOIN l ON a.loan_application_id = l.loan_application_id
LEFT JOIN ld ON l.loan_id = ld.loan_id LEFT JOIN p ON l.loan_id = p.loan_id
"""

VINTAGE_DEFAULTS_SQL = f"""
WITH l AS (SELECT * FROM {_sql.latest('loan_log', 'loan_id')} WHERE disbursed_date <= DATE '2025-06-30'),
miss AS (SELECT loan_id, min(CAST(due_date + INTERVAL 90 DAY AS DATE)) AS d90
         FROM {_sql.latest('installment_log', 'loan_installment_id')}
         WHERE CAST(due_date + INTERVAL 90 DAY AS DATE) <= DATE '2026-06-30'
           AND (paid_at IS NULL OR {_sql.utc_date('paid_at')} > CAST(due_date + INTERVAL 90 DAY AS DATE)
                OR paid_amount < due_amount)
         GROUP BY 1),
a AS {_sql.latest('application_log', 'loan_application_id')}
SELECT CAST(date_trunc('month', l.disbursed_date) AS DATE), a.risk_band_code, count(*) AS n,
       count(*) FILTER (WHERE least(l.written_off_date, miss.d90) <= CAST(l.disbursed_date + INTERVAL 12 MONTH AS DATE)) AS d,
       d / n
FROM l LEFT JOIN miss ON l.loan_id = miss.loan_id LEFT JOIN a ON l.loan_application_id = a.loan_application_id
GROUP BY ALL
"""

_ACCOUNT_MOVEMENTS_CTE = f"""
mv AS (
  SELECT account_id, {_sql.utc_date('booked_at')} AS day, transaction_amount AS amount
  FROM {_sql.latest('txn_log', 'transaction_id')} WHERE transaction_status_code IN ({_POSTED_T})
  UNION ALL
  SELECT account_id, {_sql.utc_date('booked_at')},
         CASE WHEN payment_type_code IN ({_sql.sql_list(CREDIT_PAYMENT_TYPES)}) THEN payment_amount ELSE -payment_amount END
  FROM {_sql.latest('payment_log', 'payment_id')} WHERE payment_status_code IN ({_sql.sql_list(POSTED_PAYMENT_STATUSES)})
),
acc AS {_sql.latest('account_log', 'account_id')},
days AS (
  SELECT account_id, CAST(unnest(generate_series(greatest(opened_date, DATE '2025-01-01'),
         least(coalesce(closed_date, DATE '2026-06-30'), DATE '2026-06-30'), INTERVAL 1 DAY)) AS DATE) AS balance_date
  FROM acc
),
daily AS (SELECT account_id, day, sum(amount) AS amt FROM mv GROUP BY ALL),
balances AS (
  SELECT d.account_id, d.balance_date,
         (SELECT coalesce(sum(amt), 0) FROM daily WHERE daily.account_id = d.account_id AND daily.day <= d.balance_date)
           AS balance
  FROM days d
)"""

ACCOUNT_BALANCES_SQL = f"WITH {_ACCOUNT_MOVEMENTS_CTE}\nSELECT * FROM balances"

DEPOSIT_MONTH_END_SQL = f"""
WITH {_ACCOUNT_MOVEMENTS_CTE}
SELECT b.balance_date, a.currency_code, a.account_type_code, sum(b.balance), count(*)
FROM balances b JOIN acc a ON a.account_id = b.account_id
WHERE b.balance_date = last_day(b.balance_date)
  AND a.account_type_code IN ({_sql.sql_list(DEPOSIT_ACCOUNT_TYPES)})
GROUP BY ALL
"""

_LOAN_BALANCES_CTE = f"""
l AS {_sql.latest('loan_log', 'loan_id')},
paid AS (SELECT loan_id, {_sql.utc_date('paid_at')} AS day, sum(paid_amount) AS amt
         FROM {_sql.latest('installment_log', 'loan_installment_id')} WHERE paid_at IS NOT NULL GROUP BY ALL),
ldays AS (SELECT loan_id, principal_amount, CAST(unnest(generate_series(disbursed_date,
            least(maturity_date, DATE '2026-06-30'), INTERVAL 1 DAY)) AS DATE) AS balance_date FROM l),
loan_balances AS (
  SELECT d.loan_id, d.balance_date,
         greatest(d.principal_amount - (SELECT coalesce(sum(amt), 0) FROM paid p
                                        WHERE p.loan_id = d.loan_id AND p.day <= d.balance_date), 0) AS outstanding
  FROM ldays d
)"""

LOAN_BALANCES_SQL = f"WITH {_LOAN_BALANCES_CTE}\nSELECT * FROM loan_balances"

INTEREST_INCOME_SQL = f"""
WITH {_LOAN_BALANCES_CTE},
acc AS (
  SELECT b.balance_date, l.loan_product_code, CAST(date_trunc('month', l.disbursed_date) AS DATE) AS vintage,
         b.outstanding, CAST(b.outstanding * l.nominal_annual_rate * day(b.balance_date) AS DECIMAL(38,12)) AS x
  FROM loan_balances b JOIN l ON l.loan_id = b.loan_id
  WHERE b.balance_date = last_day(b.balance_date)
)
SELECT CAST(date_trunc('month', balance_date) AS DATE), loan_product_code, vintage, count(*), sum(outstanding),
       sum(CAST(CAST(CASE WHEN x < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST(x * 1000000000000 AS HUGEINT)) + 36500000000)
                 // (2 * 36500000000)) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(28,4)))
FROM acc GROUP BY ALL
"""

JOURNAL_POSTINGS_SQL = f"""
WITH mv AS (
  SELECT 'transaction' AS source, transaction_id AS id, transaction_type_code AS type, transaction_amount AS amount,
         transaction_currency_code AS currency, {_sql.utc_date('booked_at')} AS posting_date, account_id
  FROM {_sql.latest('txn_log', 'transaction_id')} WHERE transaction_status_code IN ({_POSTED_T})
  UNION ALL
  SELECT 'payment', payment_id, payment_type_code,
         CASE WHEN payment_type_code IN ({_sql.sql_list(CREDIT_PAYMENT_TYPES)}) THEN payment_amount ELSE -payment_amount END,
         payment_currency_code, {_sql.utc_date('booked_at')}, account_id
  FROM {_sql.latest('payment_log', 'payment_id')} WHERE payment_status_code IN ({_sql.sql_list(POSTED_PAYMENT_STATUSES)})
),
legs AS (
  SELECT source, id, '2000' AS gl, -amount AS amount, currency, posting_date, account_id FROM mv
  UNION ALL
  SELECT source, id, CASE
      WHEN type IN ('interest_accrual', 'interest_posting') THEN '5000'
      WHEN type IN ('account_fee', 'maintenance_fee', 'card_issue_fee') THEN '4100'
      WHEN type = 'fx_markup' THEN '4300' WHEN type = 'chargeback_adjustment' THEN '1200'
      WHEN type = 'write_off' THEN '5200' WHEN type = 'internal_reclass' THEN '9000' ELSE '1000' END,
    amount, currency, posting_date, NULL FROM mv
)
SELECT source, id, gl, CASE WHEN amount > 0 THEN 'D' ELSE 'C' END, amount, currency, posting_date, account_id
FROM legs WHERE amount <> 0
"""

_BENFORD_TYPES = _sql.sql_list(t for t in CUSTOMER_INITIATED_TRANSACTION_TYPES if t != "atm_withdrawal")

BENFORD_SQL = f"""
WITH t AS (SELECT CAST(regexp_extract(CAST(abs(transaction_amount) AS VARCHAR), '[1-9]') AS INTEGER) AS digit
           FROM {_sql.latest('txn_log', 'transaction_id')}
           WHERE transaction_status_code IN ({_POSTED_T}) AND transaction_type_code IN ({_BENFORD_TYPES})
             AND transaction_amount <> 0),
c AS (SELECT d.digit, coalesce(count(t.digit), 0) AS observed
      FROM (SELECT unnest(range(1, 10)) AS digit) d LEFT JOIN t ON t.digit = d.digit GROUP BY d.digit),
s AS (SELECT digit, observed, sum(observed) OVER () AS n, log10(1 + 1 / digit) AS expected FROM c)
SELECT digit, observed, observed / n, expected,
       avg(abs(observed / n - expected)) OVER (), sum((observed - n * expected) ^ 2 / (n * expected)) OVER (),
       avg(abs(observed / n - expected)) OVER () <= 0.006
FROM s
"""

_ACTIVE_ACCOUNTS_CTE = f"""
moved AS (
  SELECT DISTINCT account_id, {_sql.utc_month('booked_at')} AS month FROM {_sql.latest('txn_log', 'transaction_id')}
  WHERE transaction_status_code IN ({_POSTED_T}) AND transaction_type_code IN ({_sql.sql_list(CUSTOMER_INITIATED_TRANSACTION_TYPES)})
  UNION
  SELECT DISTINCT account_id, {_sql.utc_month('booked_at')} FROM {_sql.latest('payment_log', 'payment_id')}
  WHERE payment_status_code IN ({_sql.sql_list(POSTED_PAYMENT_STATUSES)})
    AND payment_type_code NOT IN ({_sql.sql_list(SCHEME_PAYMENT_TYPES)}) AND booked_at IS NOT NULL
),
active AS (
  SELECT m.month, a.account_id, a.country_code, a.account_type_code
  FROM moved m JOIN {_sql.latest('account_log', 'account_id')} a ON a.account_id = m.account_id
  WHERE a.opened_date <= last_day(m.month) AND (a.closed_date IS NULL OR a.closed_date >= m.month)
    AND m.month >= DATE '2025-01-01' AND last_day(m.month) <= DATE '2026-06-30'
),
holders AS (SELECT * FROM {_sql.latest('holder_log', 'account_holder_id')}),
active_customers AS (
  SELECT DISTINCT a.month, h.customer_id FROM active a JOIN holders h ON h.account_id = a.account_id
  WHERE h.holder_role_code IN ('primary', 'joint')
)"""

ACTIVITY_GROWTH_SQL = f"""
WITH {_ACTIVE_ACCOUNTS_CTE},
c AS (SELECT month, country_code, account_type_code, count(DISTINCT account_id) AS n FROM active GROUP BY ALL)
SELECT c.month, c.country_code, c.account_type_code, c.n,
       CASE WHEN coalesce(p.n, 0) = 0 THEN NULL ELSE (c.n - p.n) / p.n END
FROM c LEFT JOIN c p ON p.country_code = c.country_code AND p.account_type_code = c.account_type_code
  AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
"""

COHORT_RETENTION_SQL = f"""
WITH {_ACTIVE_ACCOUNTS_CTE},
cust AS (SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort
         FROM {_sql.latest('customer_log', 'customer_id')}
         WHERE signup_date >= DATE '2025-01-01' AND signup_date <= DATE '2026-06-30'),
sizes AS (SELECT cohort, count(*) AS size FROM cust GROUP BY ALL),
grid AS (SELECT cohort, size, unnest(range(0, 13)) AS k FROM sizes),
hits AS (SELECT c.cohort, date_diff('month', c.cohort, a.month) AS k, count(DISTINCT c.customer_id) AS n
         FROM cust c JOIN active_customers a ON a.customer_id = c.customer_id GROUP BY ALL)
SELECT g.cohort, g.k, g.size, coalesce(h.n, 0), coalesce(h.n, 0) / g.size
FROM grid g LEFT JOIN hits h ON h.cohort = g.cohort AND h.k = g.k
WHERE CAST(g.cohort + to_months(CAST(g.k AS INTEGER)) AS DATE) <= DATE '2026-06-30'
"""


LOGIN_BEFORE_DIGITAL_SQL = f"""
WITH t AS (SELECT transaction_id, account_id, booked_at FROM {_sql.latest('txn_log', 'transaction_id')}
           WHERE channel_code IN ({_sql.sql_list(DIGITAL_CHANNELS)})
             AND transaction_type_code IN ({_sql.sql_list(CUSTOMER_INITIATED_TRANSACTION_TYPES)})),
prim AS (SELECT account_id, customer_id FROM {_sql.latest('holder_log', 'account_holder_id')} WHERE holder_role_code = 'primary'),
s AS (SELECT customer_id, started_at FROM {_sql.latest('session_log', 'login_session_id')} WHERE login_outcome_code = 'success'),
flag AS (SELECT t.transaction_id, EXISTS (
           SELECT 1 FROM prim p JOIN s ON s.customer_id = p.customer_id
           WHERE p.account_id = t.account_id AND s.started_at > t.booked_at - INTERVAL 24 HOUR
             AND s.started_at <= t.booked_at) AS hit FROM t)
SELECT count(*), count(*) FILTER (WHERE hit), CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE hit) / count(*) END
FROM flag
"""

DEVICE_RISK_SQL = f"""
WITH s AS (SELECT * FROM {_sql.latest('session_log', 'login_session_id')} WHERE login_outcome_code = 'success'),
su AS (SELECT s.*, NOT EXISTS (SELECT 1 FROM s o WHERE o.customer_id = s.customer_id
         AND o.device_fingerprint = s.device_fingerprint AND o.login_session_id <> s.login_session_id
         AND o.started_at >= s.started_at - INTERVAL 90 DAY AND o.started_at < s.started_at) AS unrecognised FROM s),
t AS (SELECT transaction_id, account_id, booked_at FROM {_sql.latest('txn_log', 'transaction_id')}),
prim AS (SELECT account_id, customer_id FROM {_sql.latest('holder_log', 'account_holder_id')} WHERE holder_role_code = 'primary'),
cand AS (SELECT t.transaction_id, t.booked_at, su.channel_code, su.unrecognised, su.started_at, su.login_session_id
         FROM t JOIN prim p ON p.account_id = t.account_id JOIN su ON su.customer_id = p.customer_id
         WHERE su.started_at > t.booked_at - INTERVAL 24 HOUR AND su.started_at <= t.booked_at
         QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY su.started_at DESC, su.login_session_id) = 1)
SELECT {_sql.utc_month('booked_at')}, channel_code, count(*) AS n, count(*) FILTER (WHERE unrecognised) AS u, u / n
FROM cand GROUP BY ALL
"""

ALLOCATION_SQL = f"""
WITH {_ACCOUNT_MOVEMENTS_CTE},
h AS (SELECT * FROM {_sql.latest('holder_log', 'account_holder_id')} WHERE ownership_weight IS NOT NULL)
SELECT b.balance_date, h.customer_id, sum(round(b.balance * h.ownership_weight, 4)), count(DISTINCT b.account_id)
FROM balances b JOIN acc a ON a.account_id = b.account_id JOIN h ON h.account_id = b.account_id
WHERE b.balance_date = last_day(b.balance_date) AND a.account_type_code IN ({_sql.sql_list(DEPOSIT_ACCOUNT_TYPES)})
GROUP BY ALL
"""

DELINQUENCY_SQL = f"""
WITH {_LOAN_BALANCES_CTE},
m AS (SELECT * FROM loan_balances WHERE balance_date = last_day(balance_date)),
i AS {_sql.latest('installment_log', 'loan_installment_id')},
o AS (SELECT m.loan_id, m.balance_date, m.outstanding,
             (SELECT min(i.due_date) FROM i WHERE i.loan_id = m.loan_id AND i.due_date <= m.balance_date
                AND (i.paid_at IS NULL OR {_sql.utc_date('i.paid_at')} > m.balance_date OR i.paid_amount < i.due_amount)) AS oldest
      FROM m),
d AS (SELECT o.*, coalesce(date_diff('day', oldest, balance_date), 0) AS dpd,
             CAST(date_trunc('month', l.disbursed_date) AS DATE) AS vintage FROM o JOIN l ON l.loan_id = o.loan_id)
SELECT balance_date, vintage, count(*), sum(outstanding),
       count(*) FILTER (WHERE dpd >= 30), count(*) FILTER (WHERE dpd >= 60), count(*) FILTER (WHERE dpd >= 90),
       coalesce(sum(outstanding) FILTER (WHERE dpd >= 30), 0), coalesce(sum(outstanding) FILTER (WHERE dpd >= 60), 0),
       coalesce(sum(outstanding) FILTER (WHERE dpd >= 90), 0)
FROM d GROUP BY ALL
"""

