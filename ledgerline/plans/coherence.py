"""Banking coherence checks: set-based rules any bank's tables must satisfy.

Each returns its violating rows and passes when empty.  Inputs are taken at
their latest live state.  Aggregations are pre-computed per key before any
join, so a hot account (one business account holds a large share of all
movements) is reduced to one row by map-side partial aggregation before it
meets the account table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_spread
from ledgerline.plans import sqltext as _sql
from ledgerline.plans.schema import declared
from ledgerline.plans.silver import (
    CREDIT_PAYMENT_TYPES,
    POSTED_PAYMENT_STATUSES,
    POSTED_TRANSACTION_STATUSES,
    latest,
    signed_payment_amount,
)
from ledgerline.sources.extracts import EXTRACT_TABLES, EXTRACTS, read_table


def _problems(*pairs: tuple[str, F.Column]) -> F.Column:
    """Array of the names whose condition holds (null conditions pass)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def activity_outside_account_life(spark: SparkSession, root: str) -> DataFrame:
    acc = latest(spark, root, "account_log").select(
        F.col("account_id").alias("_acc"), "opened_date", "closed_date"
    )
    events = (
        latest(spark, root, "txn_log").select(
            F.lit("transaction").alias("source"), F.col("transaction_id").alias("id"),
            "account_id", F.to_date("booked_at").alias("event_date"))
        .unionByName(latest(spark, root, "payment_log").select(
            F.lit("payment").alias("source"), F.col("payment_id").alias("id"),
            "account_id", F.to_date("initiated_at").alias("event_date")))
        .unionByName(latest(spark, root, "card_log").select(
            F.lit("card").alias("source"), F.col("card_id").alias("id"),
            "account_id", F.col("issued_date").alias("event_date")))
    )
    j = join_spread(events, acc, F.col("account_id") == F.col("_acc"), "id")
    bad = j.where(
        (F.col("event_date") < F.col("opened_date"))
        | (F.col("closed_date").isNotNull() & (F.col("event_date") > F.col("closed_date")))
    )
    return declared(
        bad,
        "source string, id bigint, account_id bigint, event_date date, opened_date date, closed_date date",
    )


def card_use_outside_validity(spark: SparkSession, root: str) -> DataFrame:
    t = latest(spark, root, "txn_log").where(F.col("card_id").isNotNull()).select(
        "transaction_id", "card_id", F.to_date("booked_at").alias("booking_date")
    )
    c = latest(spark, root, "card_log").select(
        F.col("card_id").alias("_card"), "issued_date", "expiry_date", "card_status_code"
    )
    j = t.join(c, F.col("card_id") == F.col("_card"), "left")
    problems = F.when(F.col("_card").isNull(), F.array(F.lit("unknown_card"))).otherwise(
        _problems(
            ("before_issue", F.col("booking_date") < F.col("issued_date")),
            ("after_expiry", F.col("booking_date") >= F.col("expiry_date")),
            ("never_activated", F.col("card_status_code") == "issued"),
        )
    )
    out = j.select("transaction_id", "card_id", "booking_date", F.explode(problems).alias("problem"))
    return declared(out, "transaction_id bigint, card_id bigint, booking_date date, problem string")


def ownership_violations(spark: SparkSession, root: str) -> DataFrame:
    acc = latest(spark, root, "account_log").select("account_id")
    h = latest(spark, root, "holder_log").groupBy(F.col("account_id").alias("_acc")).agg(
        F.sum("ownership_weight").alias("weight_sum"),
        F.bool_or(F.col("holder_role_code") == "primary").alias("_primary"),
    )
    j = acc.join(h, F.col("account_id") == F.col("_acc"), "left").withColumn(
        "has_primary", F.coalesce("_primary", F.lit(False))
    )
    problems = _problems(
        ("weights", F.coalesce(F.col("weight_sum") != 1, F.lit(True))),
        ("no_primary", ~F.col("has_primary")),
    )
    out = j.select("account_id", F.explode(problems).alias("problem"), "weight_sum", "has_primary")
    return declared(
        out, "account_id bigint, problem string, weight_sum decimal(28,8), has_primary boolean"
    )


def posted_movement_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per account: exact sum of posted transactions and direction-signed payments."""
    t = latest(spark, root, "txn_log").where(
        F.col("transaction_status_code").isin(*POSTED_TRANSACTION_STATUSES)
    ).groupBy("account_id").agg(F.sum("transaction_amount").alias("_amt"))
    p = latest(spark, root, "payment_log").where(
        F.col("payment_status_code").isin(*POSTED_PAYMENT_STATUSES)
    ).groupBy("account_id").agg(F.sum(signed_payment_amount()).alias("_amt"))
    return t.unionByName(p).groupBy("account_id").agg(
        F.sum("_amt").cast("decimal(28,4)").alias("computed_balance")
    )


def balance_mismatches(spark: SparkSession, root: str) -> DataFrame:
    acc = latest(spark, root, "account_log").select(
        "account_id", F.col("current_balance_amount").alias("stored_balance")
    )
    totals = posted_movement_totals(spark, root).withColumnRenamed("account_id", "_acc")
    j = acc.join(totals, F.col("account_id") == F.col("_acc"), "left").withColumn(
        "computed_balance", F.coalesce("computed_balance", F.lit(0).cast("decimal(28,4)"))
    )
    out = j.where(F.col("stored_balance") != F.col("computed_balance")).withColumn(
        "difference", (F.col("stored_balance") - F.col("computed_balance")).cast("decimal(28,4)")
    )
    return declared(
        out,
        "account_id bigint, stored_balance decimal(18,4), computed_balance decimal(28,4), "
        "difference decimal(28,4)",
    )


def unbalanced_ledger(spark: SparkSession, root: str) -> DataFrame:
    e = latest(spark, root, "ledger_log")
    by_day = e.groupBy(
        F.lit("posting_date").alias("grain"),
        F.date_format("posting_date", "yyyy-MM-dd").alias("grain_key"),
        F.col("entry_currency_code").alias("currency"),
    ).agg(F.sum("amount").alias("total"))
    by_journal = e.groupBy(
        F.lit("gl_transaction").alias("grain"),
        F.col("gl_transaction_id").cast("string").alias("grain_key"),
        F.col("entry_currency_code").alias("currency"),
    ).agg(F.sum("amount").alias("total"))
    out = by_day.unionByName(by_journal).where(F.col("total") != 0)
    return declared(out, "grain string, grain_key string, currency string, total decimal(28,4)")


def unposted_movements(spark: SparkSession, root: str) -> DataFrame:
    t = latest(spark, root, "txn_log").where(
        F.col("transaction_status_code").isin(*POSTED_TRANSACTION_STATUSES)
    ).select(F.lit("transaction").alias("source"), F.col("transaction_id").alias("id"),
             "account_id", F.col("transaction_amount").alias("amount"))
    p = latest(spark, root, "payment_log").where(
        F.col("payment_status_code").isin(*POSTED_PAYMENT_STATUSES)
    ).select(F.lit("payment").alias("source"), F.col("payment_id").alias("id"),
             "account_id", F.col("payment_amount").alias("amount"))
    posted = latest(spark, root, "ledger_log").where(F.col("source_entity_id").isNotNull()).select(
        F.col("source_entity_code").alias("source"), F.col("source_entity_id").alias("id")
    ).distinct()
    out = t.unionByName(p).join(posted, ["source", "id"], "left_anti")
    return declared(out, "source string, id bigint, account_id bigint, amount decimal(18,4)")


def schedule_violations(spark: SparkSession, root: str) -> DataFrame:
    loans = latest(spark, root, "loan_log")
    inst = latest(spark, root, "installment_log").groupBy(F.col("loan_id").alias("_loan")).agg(
        F.bool_or(F.col("paid_amount") > F.col("due_amount")).alias("_overpaid"),
        F.min("due_date").alias("_first_due"),
        F.count("*").alias("_n"),
        F.sum("due_amount").alias("_total"),
    )
    j = loans.join(inst, F.col("loan_id") == F.col("_loan"), "left")
    total = F.coalesce(F.col("_total"), F.lit(0))
    # principal * (1 + rate * term / 12) + 1, compared after multiplying by 12.
    ceiling12 = F.col("principal_amount") * (F.lit(12) + F.col("nominal_annual_rate") * F.col("term_months")) + F.lit(12)
    problems = _problems(
        ("overpaid", F.coalesce(F.col("_overpaid"), F.lit(False))),
        ("early_due", F.col("_first_due") < F.col("disbursed_date")),
        ("count", F.coalesce(F.col("_n"), F.lit(0)) != F.col("term_months")),
        ("total", (total < F.col("principal_amount")) | (total * 12 > ceiling12)),
    )
    out = j.select("loan_id", F.explode(problems).alias("problem"))
    return declared(out, "loan_id bigint, problem string")


def unapproved_loans(spark: SparkSession, root: str) -> DataFrame:
    loans = latest(spark, root, "loan_log")
    apps = latest(spark, root, "application_log").select(
        F.col("loan_application_id").alias("_app"),
        F.col("loan_application_status_code").alias("application_status"),
        "approved_amount",
    )
    j = loans.join(apps, F.col("loan_application_id") == F.col("_app"), "left")
    problems = _problems(
        ("not_approved", F.coalesce(F.col("application_status") != "approved", F.lit(True))),
        ("above_approved", F.col("principal_amount") > F.col("approved_amount")),
    )
    out = j.select("loan_id", "loan_application_id", F.explode(problems).alias("problem"), "application_status")
    return declared(out, "loan_id bigint, loan_application_id bigint, problem string, application_status string")


def holdings(spark: SparkSession, root: str, roles: tuple[str, ...] | None = None) -> DataFrame:
    """Latest live holder rows (account_id, customer_id), optionally by role."""
    h = latest(spark, root, "holder_log")
    if roles:
        h = h.where(F.col("holder_role_code").isin(*roles))
    return h.select("account_id", "customer_id", "holder_role_code", "ownership_weight")


def underage_holders(spark: SparkSession, root: str) -> DataFrame:
    cust = latest(spark, root, "customer_log").select("customer_id", "date_of_birth")
    acc = latest(spark, root, "account_log").select(F.col("account_id").alias("_acc"), "opened_date")
    first = holdings(spark, root).join(acc, F.col("account_id") == F.col("_acc")).groupBy(
        F.col("customer_id").alias("_cust")
    ).agg(F.min("opened_date").alias("first_opened_date"))
    j = cust.join(first, F.col("customer_id") == F.col("_cust"))
    out = j.where(F.col("first_opened_date") < F.add_months("date_of_birth", 18 * 12))
    return declared(out, "customer_id bigint, date_of_birth date, first_opened_date date")


def audit_time_violations(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for table in EXTRACT_TABLES:
        df = read_table(spark, root, table)
        key = df.columns[0]
        problems = _problems(
            ("updated_before_created", F.col("updated_at") < F.col("created_at")),
            ("future", (F.col("created_at") > F.col("_ingested_at")) | (F.col("updated_at") > F.col("_ingested_at"))),
        )
        parts.append(
            df.select(
                F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("record_key"),
                "updated_at", F.col("_batch_id").alias("batch_id"), F.explode(problems).alias("problem"),
            )
        )
    out = reduce(DataFrame.unionByName, parts).distinct()
    return declared(
        out, "table_name string, record_key bigint, updated_at timestamp, batch_id string, problem string"
    )


# Foreign keys: (child table, column, parent table).
REFERENCES = (
    ("holder_log", "account_id", "account_log"),
    ("card_log", "account_id", "account_log"),
    ("txn_log", "account_id", "account_log"),
    ("payment_log", "account_id", "account_log"),
    ("ledger_log", "account_id", "account_log"),
    ("holder_log", "customer_id", "customer_log"),
    ("application_log", "customer_id", "customer_log"),
    ("loan_log", "customer_id", "customer_log"),
    ("session_log", "customer_id", "customer_log"),
    ("txn_log", "card_id", "card_log"),
    ("txn_log", "reversal_of_transaction_id", "txn_log"),
    ("loan_log", "loan_application_id", "application_log"),
    ("installment_log", "loan_id", "loan_log"),
)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Non-null foreign keys whose parent appears in no row of its extract."""
    parts = []
    for child, col, parent in REFERENCES:
        c = read_table(spark, root, child)
        p = read_table(spark, root, parent)
        refs = c.where(F.col(col).isNotNull()).select(
            F.lit(f"{child}.{col}").alias("reference"),
            F.col(c.columns[0]).alias("child_key"),
            F.col(col).alias("missing_value"),
        )
        # Missing parents are found among distinct values, so a parent with very many children costs one row.
        keys = p.select(F.col(p.columns[0]).alias("missing_value"))
        missing = refs.select("missing_value").distinct().join(keys, "missing_value", "left_anti")
        parts.append(refs.join(missing, "missing_value").select("reference", "child_key", "missing_value"))
    out = reduce(DataFrame.unionByName, parts).distinct()
    return declared(out, "reference string, child_key bigint, missing_value bigint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the checks return.

_POSTED_T = _sql.sql_list(POSTED_TRANSACTION_STATUSES)
_POSTED_P = _sql.sql_list(POSTED_PAYMENT_STATUSES)
_CREDIT_P = _sql.sql_list(CREDIT_PAYMENT_TYPES)

ACTIVITY_OUTSIDE_ACCOUNT_LIFE_SQL = f"""
WITH acc AS {_sql.latest('account_log', 'account_id')},
ev AS (
  SELECT 'transaction' AS source, transaction_id AS id, account_id, {_sql.utc_date('booked_at')} AS event_date
  FROM {_sql.latest('txn_log', 'transaction_id')}
  UNION ALL
  SELECT 'payment', payment_id, account_id, {_sql.utc_date('initiated_at')} FROM {_sql.latest('payment_log', 'payment_id')}
  UNION ALL
  SELECT 'card', card_id, account_id, issued_date FROM {_sql.latest('card_log', 'card_id')}
)
SELECT ev.source, ev.id, ev.account_id, ev.event_date, acc.opened_date, acc.closed_date
FROM ev JOIN acc ON ev.account_id = acc.account_id
WHERE ev.event_date < acc.opened_date OR (acc.closed_date IS NOT NULL AND ev.event_date > acc.closed_date)
"""

CARD_USE_OUTSIDE_VALIDITY_SQL = f"""
WITH t AS (SELECT transaction_id, card_id, {_sql.utc_date('booked_at')} AS booking_date
           FROM {_sql.latest('txn_log', 'transaction_id')} WHERE card_id IS NOT NULL),
c AS {_sql.latest('card_log', 'card_id')},
j AS (SELECT t.*, c.card_id AS known, c.issued_date, c.expiry_date, c.card_status_code
      FROM t LEFT JOIN c ON t.card_id = c.card_id)
SELECT transaction_id, card_id, booking_date, 'unknown_card' FROM j WHERE known IS NULL
UNION ALL SELECT transaction_id, card_id, booking_date, 'before_issue' FROM j WHERE known IS NOT NULL AND booking_date < issued_date
UNION ALL SELECT transaction_id, card_id, booking_date, 'after_expiry' FROM j WHERE known IS NOT NULL AND booking_date >= expiry_date
UNION ALL SELECT transaction_id, card_id, booking_date, 'never_activated' FROM j WHERE known IS NOT NULL AND card_status_code = 'issued'
"""

OWNERSHIP_VIOLATIONS_SQL = f"""
WITH acc AS {_sql.latest('account_log', 'account_id')},
h AS {_sql.latest('holder_log', 'account_holder_id')},
agg AS (
  SELECT a.account_id, sum(h.ownership_weight) AS weight_sum,
         coalesce(bool_or(h.holder_role_code = 'primary'), false) AS has_primary
  FROM acc a LEFT JOIN h ON a.account_id = h.account_id GROUP BY a.account_id
)
SELECT account_id, 'weights', weight_sum, has_primary FROM agg WHERE weight_sum IS NULL OR weight_sum <> 1
UNION ALL SELECT account_id, 'no_primary', weight_sum, has_primary FROM agg WHERE NOT has_primary
"""

BALANCE_MISMATCHES_SQL = f"""
WITH acc AS {_sql.latest('account_log', 'account_id')},
mv AS (
  SELECT account_id, transaction_amount AS amt FROM {_sql.latest('txn_log', 'transaction_id')}
  WHERE transaction_status_code IN ({_POSTED_T})
  UNION ALL
  SELECT account_id, CASE WHEN payment_type_code IN ({_CREDIT_P}) THEN payment_amount ELSE -payment_amount END
  FROM {_sql.latest('payment_log', 'payment_id')} WHERE payment_status_code IN ({_POSTED_P})
),
tot AS (SELECT account_id, sum(amt) AS s FROM mv GROUP BY account_id)
SELECT a.account_id, a.current_balance_amount, coalesce(tot.s, 0), a.current_balance_amount - coalesce(tot.s, 0)
FROM acc a LEFT JOIN tot ON a.account_id = tot.account_id
WHERE a.current_balance_amount <> coalesce(tot.s, 0)
"""

UNBALANCED_LEDGER_SQL = f"""
WITH e AS {_sql.latest('ledger_log', 'gl_entry_id')}
SELECT 'posting_date', strftime(posting_date, '%Y-%m-%d'), entry_currency_code, sum(amount)
FROM e GROUP BY ALL HAVING sum(amount) <> 0
UNION ALL
SELECT 'gl_transaction', CAST(gl_transaction_id AS VARCHAR), entry_currency_code, sum(amount)
FROM e GROUP BY ALL HAVING sum(amount) <> 0
"""

UNPOSTED_MOVEMENTS_SQL = f"""
WITH e AS {_sql.latest('ledger_log', 'gl_entry_id')},
mv AS (
  SELECT 'transaction' AS source, transaction_id AS id, account_id, transaction_amount AS amount
  FROM {_sql.latest('txn_log', 'transaction_id')} WHERE transaction_status_code IN ({_POSTED_T})
  UNION ALL
  SELECT 'payment', payment_id, account_id, payment_amount
  FROM {_sql.latest('payment_log', 'payment_id')} WHERE payment_status_code IN ({_POSTED_P})
)
SELECT * FROM mv
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.source_entity_code = mv.source AND e.source_entity_id = mv.id)
"""

SCHEDULE_VIOLATIONS_SQL = f"""
WITH l AS {_sql.latest('loan_log', 'loan_id')},
i AS {_sql.latest('installment_log', 'loan_installment_id')},
agg AS (SELECT loan_id, bool_or(paid_amount > due_amount) AS overpaid, min(due_date) AS first_due,
               count(*) AS n, sum(due_amount) AS total FROM i GROUP BY loan_id),
j AS (SELECT l.loan_id, l.disbursed_date, l.term_months, l.principal_amount, l.nominal_annual_rate,
             coalesce(agg.overpaid, false) AS overpaid, agg.first_due, coalesce(agg.n, 0) AS n,
             coalesce(agg.total, 0) AS total
      FROM l LEFT JOIN agg ON l.loan_id = agg.loan_id)
SELECT loan_id, 'overpaid' FROM j WHERE overpaid
UNION ALL SELECT loan_id, 'early_due' FROM j WHERE first_due < disbursed_date
UNION ALL SELECT loan_id, 'count' FROM j WHERE n <> term_months
UNION ALL SELECT loan_id, 'total' FROM j
  WHERE total < principal_amount
     OR total * 12 > principal_amount * (12 + nominal_annual_rate * term_months) + 12
"""

UNAPPROVED_LOANS_SQL = f"""
WITH l AS {_sql.latest('loan_log', 'loan_id')},
a AS {_sql.latest('application_log', 'loan_application_id')}
SELECT l.loan_id, l.loan_application_id, 'not_approved', a.loan_application_status_code
FROM l LEFT JOIN a ON l.loan_application_id = a.loan_application_id
WHERE a.loan_application_status_code IS DISTINCT FROM 'approved'
UNION ALL
SELECT l.loan_id, l.loan_application_id, 'above_approved', a.loan_application_status_code
FROM l JOIN a ON l.loan_application_id = a.loan_application_id
WHERE l.principal_amount > a.approved_amount
"""

UNDERAGE_HOLDERS_SQL = f"""
WITH c AS {_sql.latest('customer_log', 'customer_id')},
f AS (SELECT h.customer_id, min(a.opened_date) AS first_opened_date
      FROM {_sql.latest('holder_log', 'account_holder_id')} h
      JOIN {_sql.latest('account_log', 'account_id')} a ON h.account_id = a.account_id
      GROUP BY h.customer_id)
SELECT c.customer_id, c.date_of_birth, f.first_opened_date
FROM c JOIN f ON c.customer_id = f.customer_id
WHERE f.first_opened_date < CAST(c.date_of_birth + INTERVAL 18 YEAR AS DATE)
"""

AUDIT_TIME_VIOLATIONS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}', {EXTRACTS[t].key}, updated_at, _batch_id, 'updated_before_created' FROM {t} "
    f"WHERE updated_at < created_at\n"
    f"UNION ALL\n"
    f"SELECT '{t}', {EXTRACTS[t].key}, updated_at, _batch_id, 'future' FROM {t} "
    f"WHERE created_at > _ingested_at OR updated_at > _ingested_at"
    for t in EXTRACT_TABLES
) + "\n)"

ORPHAN_REFERENCES_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}', c.{EXTRACTS[child].key}, c.{col} FROM {child} c "
    f"WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{EXTRACTS[parent].key} = c.{col})"
    for child, col, parent in REFERENCES
) + "\n)"
