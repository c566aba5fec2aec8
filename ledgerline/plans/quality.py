"""Data-quality checks over the extracts and the published tables.

A check returns its violating rows, by key only, and passes when empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import divide_round4
from ledgerline.functions.tokens import is_token, token_key
from ledgerline.operators.history import dedup_rereads, end_of_time, scd2, start_of_time
from ledgerline.plans.history import ACCOUNT_MEASURES, _tracked, account_versions, customer_versions, card_versions
from ledgerline.plans import sqltext as _sql
from ledgerline.plans.schema import declared
from ledgerline.plans.silver import (
    silver_payments, silver_transactions,
)
from ledgerline.sources.extracts import (
    AUDIT_COLUMNS, DECLARED_COLUMNS, EXTRACT_TABLES, EXTRACTS, FEED_FILES_FILLED, read_table, read_table_or_none,
)
from ledgerline.sources.lake import landed_and_refused


def duplicate_grain_check(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for table in EXTRACT_TABLES:
        df = read_table(spark, root, table)
        parts.append(
            df.groupBy(F.col(df.columns[0]).alias("record_key"), F.col("_batch_id").alias("batch_id"))
            .agg(F.count("*").alias("occurrences"))
            .where("occurrences > 1")
            .select(F.lit(table).alias("table_name"), "record_key", "batch_id", "occurrences")
        )
    return declared(
        reduce(DataFrame.unionByName, parts),
        "table_name string, record_key bigint, batch_id string, occurrences bigint",
    )


def not_null_check(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for table in EXTRACT_TABLES + ("feed_files",):
        df = read_table(spark, root, table)
        filled = set(EXTRACTS[table].filled) if table in EXTRACTS else set(FEED_FILES_FILLED)
        checked = [c for c in df.columns if c in filled]
        nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checked]))
        is_log = table in EXTRACTS
        parts.append(
            df.select(
                F.lit(table).alias("table_name"),
                F.col(df.columns[0]).cast("string").alias("record_key"),
                (F.col("updated_at") if is_log else F.lit(None).cast("timestamp")).alias("updated_at"),
                (F.col("_batch_id") if is_log else F.lit(None).cast("string")).alias("batch_id"),
                nulls.alias("null_columns"),
            ).where(F.size("null_columns") > 0)
        )
    out = reduce(DataFrame.unionByName, parts).dropDuplicates(
        ["table_name", "record_key", "updated_at", "batch_id"]
    )
    return declared(
        out,
        "table_name string, record_key string, updated_at timestamp, batch_id string, null_columns array<string>",
    )


def min_rows_check(spark: SparkSession, root: str, minimums: dict[str, int] | None = None) -> DataFrame:
    tables = EXTRACT_TABLES + ("feed_files",)
    mins = {t: 1 for t in tables}
    mins.update(minimums or {})
    parts = []
    for table, minimum in mins.items():
        df = read_table_or_none(spark, root, table)
        if df is None:
            counted = spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
        else:
            counted = df.agg(F.count("*").alias("row_count"))
        parts.append(counted.select(
            F.lit(table).alias("table_name"), "row_count", F.lit(minimum).cast("bigint").alias("minimum")
        ))
    out = reduce(DataFrame.unionByName, parts).where(F.col("row_count") < F.col("minimum"))
    return declared(out, "table_name string, row_count bigint, minimum bigint")


def landed_rows(spark: SparkSession, root: str, table: str, key: str | None = None) -> DataFrame:
    """Rows of an extract that pass the gate, with identifiers tokenised."""
    _, landed, _ = landed_and_refused(read_table(spark, root, table), EXTRACTS[table], token_key(spark, key))
    return landed


IDENTIFIER_TABLES = ("customer_log", "account_log", "card_log", "txn_log", "payment_log", "session_log")


def malformed_tokens(landed: DataFrame, table: str) -> DataFrame:
    """Identifier values of landed rows that are not well-formed tokens, by key and column."""
    ex = EXTRACTS[table]
    stacked = landed.select(
        F.col(ex.key).alias("record_key"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in ex.identifiers])).alias("s"),
    )
    return stacked.where(F.col("s.v").isNotNull() & ~is_token(F.col("s.v"))).select(
        F.lit(table).alias("table_name"), "record_key", "s.column_name")


def token_format_check(spark: SparkSession, root: str, landed: dict[str, DataFrame] | None = None) -> DataFrame:
    """Malformed tokens in the stored rows ``landed`` (by extract), by default in what the gate lands now."""
    landed = landed or {t: landed_rows(spark, root, t) for t in IDENTIFIER_TABLES}
    return declared(
        reduce(DataFrame.unionByName, [malformed_tokens(df, t) for t, df in landed.items()]).distinct(),
        "table_name string, record_key bigint, column_name string",
    )


def reread_conflicts(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for table in EXTRACT_TABLES:
        df = read_table(spark, root, table)
        key = df.columns[0]
        state_cols = [c for c in df.columns if c not in ("_batch_id", "_ingested_at")]
        states = df.select(*state_cols).dropDuplicates(state_cols).groupBy(key, "updated_at").agg(
            F.count("*").alias("states")
        )
        batches = df.groupBy(key, "updated_at").agg(F.count_distinct("_batch_id").alias("batches"))
        parts.append(
            states.where("states >= 2").join(batches, [key, "updated_at"]).select(
                F.lit(table).alias("table_name"), F.col(key).alias("record_key"), "updated_at", "states", "batches"
            )
        )
    return declared(
        reduce(DataFrame.unionByName, parts),
        "table_name string, record_key bigint, updated_at timestamp, states bigint, batches bigint",
    )


def _deleted_stamps(spark: SparkSession, root: str, table: str, key: str) -> DataFrame:
    log = read_table(spark, root, table)
    return dedup_rereads(log, key).where("is_deleted").select(
        F.col(key).alias("_k"), F.col("updated_at").alias("_del_at")
    ).distinct()


def interval_problems(versions: DataFrame, deletes: DataFrame, history: str, key: str) -> DataFrame:
    """Problems of one versioned history (see history_interval_check)."""
    w = Window.partitionBy(key).orderBy("valid_from")
    v = versions.select(
        key, "valid_from", "valid_to", "is_current",
        F.lead("valid_from").over(w).alias("_next"),
        (F.row_number().over(w) == 1).alias("_first"),
    )
    d1 = deletes.withColumnRenamed("_del_at", "_gap_del")
    v = v.join(d1, (F.col(key) == F.col("_k")) & (F.col("_gap_del") == F.col("valid_to")), "left").drop("_k")
    end = end_of_time()
    problems = F.array_compact(F.array(
        F.when(F.col("valid_from") >= F.col("valid_to"), F.lit("empty")),
        F.when(F.col("_first") & (F.col("valid_from") != start_of_time()), F.lit("late_start")),
        F.when(F.col("_next") < F.col("valid_to"), F.lit("overlap")),
        F.when((F.col("_next") > F.col("valid_to")) & F.col("_gap_del").isNull(), F.lit("gap")),
        F.when(F.col("is_current") != (F.col("valid_to") == end), F.lit("wrong_current")),
        F.when(F.col("_next").isNull() & (F.col("valid_to") != end) & F.col("_gap_del").isNull(), F.lit("open_tail")),
    ))
    return v.select(
        F.lit(history).alias("history"), F.col(key).alias("record_key"), "valid_from",
        F.explode(problems).alias("problem"),
    ).distinct()


def history_interval_check(spark: SparkSession, root: str) -> DataFrame:
    specs = (
        ("customer_history", customer_versions(spark, root), "customer_log", "customer_id"),
        ("account_history", account_versions(spark, root), "account_log", "account_id"),
        ("holder_history", scd2(read_table(spark, root, "holder_log"), "account_holder_id",
                                _tracked("holder_log")), "holder_log", "account_holder_id"),
        ("card_history", card_versions(spark, root), "card_log", "card_id"),
    )
    parts = [
        interval_problems(v, _deleted_stamps(spark, root, table, key), name, key)
        for name, v, table, key in specs
    ]
    return declared(
        reduce(DataFrame.unionByName, parts),
        "history string, record_key bigint, valid_from timestamp, problem string",
    )


def measure_only_versions_check(spark: SparkSession, root: str, history: DataFrame | None = None) -> DataFrame:
    """Problems of a stored account history, by default of the one built now."""
    obs = dedup_rereads(read_table(spark, root, "account_log"), "account_id")
    return declared(
        versioning_problems(obs, account_versions(spark, root) if history is None else history),
        "account_id bigint, updated_at timestamp, problem string",
    )


def versioning_problems(obs: DataFrame, history: DataFrame) -> DataFrame:
    """Live observations outside every version, and versions opened by a balance-only change."""
    versions = history.select(
        F.col("account_id").alias("_acc"), F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt")
    )
    live = obs.where(~F.col("is_deleted"))
    unversioned = live.join(
        versions,
        (F.col("account_id") == F.col("_acc")) & (F.col("_vf") <= F.col("updated_at")) & (F.col("updated_at") < F.col("_vt")),
        "left_anti",
    ).select("account_id", "updated_at", F.lit("unversioned").alias("problem"))
    tracked = _tracked("account_log", ACCOUNT_MEASURES)
    w = Window.partitionBy("account_id").orderBy("updated_at")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in tracked])
    flagged = obs.select(
        "account_id", "updated_at",
        (same & F.col("is_deleted").eqNullSafe(F.lag("is_deleted").over(w))
         & ~F.col("current_balance_amount").eqNullSafe(F.lag("current_balance_amount").over(w))
         & (F.row_number().over(w) > 1)).alias("_measure_only"),
    ).where("_measure_only")
    opened = versions.where(F.col("_vf") != start_of_time())
    measure_only = flagged.join(
        opened, (F.col("account_id") == F.col("_acc")) & (F.col("updated_at") == F.col("_vf")), "left_semi"
    ).select("account_id", "updated_at", F.lit("measure_only").alias("problem"))
    return unversioned.unionByName(measure_only).distinct()


def version_resolution_check(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose account has no version, or several, at booking time.

    Versions are copied to the months they cover, so the movements of one
    account spread over as many join keys as there are months.
    """
    t = silver_transactions(spark, root).select(
        "transaction_id", "account_id", "booked_at", F.trunc("booked_at", "month").alias("_month"))
    months = t.agg(F.min("_month").alias("first"), F.max("_month").alias("last")).first()
    first, last = (F.lit(m).cast("date") for m in months)
    start, end = F.greatest(F.trunc("valid_from", "month"), first), F.least(F.trunc("valid_to", "month"), last)
    v = account_versions(spark, root).where(start <= end).select(
        F.col("account_id").alias("_acc"), F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"),
        F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("_covers"),
    )
    j = t.join(
        v,
        (F.col("account_id") == F.col("_acc")) & (F.col("_month") == F.col("_covers")) & (F.col("_vf") <= F.col("booked_at")) & (F.col("booked_at") < F.col("_vt")),
        "left",
    )
    out = j.groupBy("transaction_id", "account_id", "booked_at").agg(F.count("_acc").alias("matched")).where(
        "matched != 1"
    )
    return declared(out, "transaction_id bigint, account_id bigint, booked_at timestamp, matched bigint")


def provenance_problems(df: DataFrame, source: str, id_col: str, amount: str, currency: str, at: str) -> DataFrame:
    """Converted movements whose EUR amount, rate and flags contradict each other."""
    is_eur = F.col(currency) == "EUR"
    flags_any = F.col("is_fx_carried") | F.col("is_fx_missing") | F.col("is_fx_provisional")
    expected = divide_round4(F.col(amount), F.col("fx_rate"))
    problems = F.array_compact(F.array(
        F.when(is_eur & ((F.col("fx_rate") != 1) | F.col("fx_rate_date").isNotNull() | flags_any), F.lit("eur_rule")),
        F.when((F.col("is_fx_missing") != F.col("amount_eur").isNull())
               | (F.col("is_fx_missing") & F.col("fx_rate").isNotNull()), F.lit("missing_rule")),
        F.when(~is_eur & ~F.col("is_fx_missing")
               & (F.col("is_fx_carried") != ~F.coalesce(F.col("fx_rate_date") == F.to_date(at), F.lit(False))),
               F.lit("carried_rule")),
        F.when(F.col("is_fx_provisional") & F.col("is_fx_missing"), F.lit("provisional_missing")),
        F.when(F.col("amount_eur").isNotNull() & ~F.col("amount_eur").eqNullSafe(expected), F.lit("amount_rule")),
    ))
    return df.select(F.lit(source).alias("source"), F.col(id_col).alias("id"), F.explode(problems).alias("problem"))


def fx_provenance_check(spark: SparkSession, root: str) -> DataFrame:
    t = provenance_problems(silver_transactions(spark, root), "transaction", "transaction_id",
                             "transaction_amount", "transaction_currency_code", "booked_at")
    p = provenance_problems(silver_payments(spark, root), "payment", "payment_id",
                             "payment_amount", "payment_currency_code", "initiated_at")
    return declared(t.unionByName(p), "source string, id bigint, problem string")


def flag_split(df: DataFrame, source: str, column: str, min_true: int = 1, min_false: int = 1) -> DataFrame:
    """Nulls, trues and falses of a flag, and whether each side meets its floor."""
    return df.agg(
        F.count_if(F.col(column).isNull()).alias("nulls"),
        F.count_if(F.col(column)).alias("trues"),
        F.count_if(~F.col(column)).alias("falses"),
    ).select(
        F.lit(source).alias("source"), F.lit(column).alias("column_name"), "nulls", "trues", "falses",
        ((F.col("nulls") == 0) & (F.col("trues") >= min_true) & (F.col("falses") >= min_false)).alias("passed"),
    )


def flag_split_check(spark: SparkSession, root: str, floors: dict | None = None) -> DataFrame:
    floors = floors or {}
    t = silver_transactions(spark, root).select("is_customer_initiated", "is_fx_carried")
    p = silver_payments(spark, root).select("is_customer_initiated")
    specs = (
        (t, "silver_transactions", "is_customer_initiated"),
        (t, "silver_transactions", "is_fx_carried"),
        (p, "silver_payments", "is_customer_initiated"),
    )
    parts = [flag_split(df, s, c, *floors.get((s, c), (1, 1))) for df, s, c in specs]
    return declared(
        reduce(DataFrame.unionByName, parts),
        "source string, column_name string, nulls bigint, trues bigint, falses bigint, passed boolean",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the checks return.

DUPLICATE_GRAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}', {EXTRACTS[t].key}, _batch_id, count(*) FROM {t} GROUP BY ALL HAVING count(*) > 1"
    for t in EXTRACT_TABLES
)


def _null_columns_sql(table: str, key: str, columns: list[str], filled: set[str], log: bool) -> str:
    names = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in columns if c in filled)
    stamp = "updated_at, _batch_id" if log else "CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS VARCHAR)"
    return (
        f"SELECT DISTINCT '{table}', CAST({key} AS VARCHAR), {stamp}, "
        f"list_filter([{names}], lambda x: x IS NOT NULL) AS nulls FROM {table} "
        f"WHERE len(list_filter([{names}], lambda x: x IS NOT NULL)) > 0"
    )


NULL_FILLED_COLUMNS_SQL = "\nUNION ALL\n".join(
    [_null_columns_sql(t, EXTRACTS[t].key, list(DECLARED_COLUMNS[t]) + list(AUDIT_COLUMNS), set(EXTRACTS[t].filled), True)
     for t in EXTRACT_TABLES]
    + [_null_columns_sql("feed_files", "path", ["path", "modified_at", "length", "content"], set(FEED_FILES_FILLED), False)]
)

REREAD_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}', s.{EXTRACTS[t].key}, s.updated_at, s.states, b.batches FROM
  (SELECT {EXTRACTS[t].key}, updated_at, count(*) AS states FROM
     (SELECT DISTINCT * EXCLUDE (_batch_id, _ingested_at) FROM {t}) GROUP BY ALL HAVING count(*) >= 2) s
  JOIN (SELECT {EXTRACTS[t].key}, updated_at, count(DISTINCT _batch_id) AS batches FROM {t} GROUP BY ALL) b
  ON s.{EXTRACTS[t].key} = b.{EXTRACTS[t].key} AND s.updated_at = b.updated_at"""
    for t in EXTRACT_TABLES
)

MIN_ROWS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, 1 AS minimum FROM {t}"
    for t in EXTRACT_TABLES + ("feed_files",)
) + "\n) WHERE row_count < minimum"


def _token_format_sql(t: str) -> str:
    ex = EXTRACTS[t]
    cols = ", ".join(f"{{'c': '{c}', 'v': {_sql.token(c)}}}" for c in ex.identifiers)
    return f"""SELECT * FROM (WITH {_sql.gate_cte('g', t, ex.key, ex.filled)}
  SELECT DISTINCT '{t}', {ex.key}, s.c FROM (SELECT {ex.key}, unnest([{cols}]) AS s FROM g WHERE lands)
  WHERE s.v IS NOT NULL AND NOT regexp_full_match(s.v, '[0-9a-f]{{32}}'))"""


TOKEN_FORMAT_SQL = "\nUNION ALL\n".join(_token_format_sql(t) for t in IDENTIFIER_TABLES)


def soft_quality_expectations(spark: SparkSession, root: str) -> DataFrame:
    """Soft expectations on current data: invalid IBANs, missing emails, lapsed KYC of active holders."""
    from ledgerline.functions.checks import iban_mod97_valid
    from ledgerline.plans.coherence import holdings
    from ledgerline.plans.silver import latest

    def expectation(name: str, df: DataFrame, failing: F.Column) -> DataFrame:
        return df.agg(F.count_if(failing).alias("failing"), F.count("*").alias("total")).select(
            F.lit(name).alias("expectation"), "failing", "total",
            F.when(F.col("total") > 0, F.col("failing") / F.col("total")).alias("share"))

    acc = latest(spark, root, "account_log")
    pay = latest(spark, root, "payment_log")
    cust = latest(spark, root, "customer_log")
    active = acc.where(F.col("account_status_code") == "active").select("account_id")
    holders = holdings(spark, root).join(active, "account_id", "left_semi").select("customer_id").distinct()
    parts = [
        expectation("iban_invalid", acc.where(F.col("iban").isNotNull()), ~iban_mod97_valid(F.col("iban"))),
        expectation("counterparty_iban_invalid", pay.where(F.col("counterparty_iban").isNotNull()),
                    ~iban_mod97_valid(F.col("counterparty_iban"))),
        expectation("email_missing", cust, F.col("email").isNull()),
        expectation("kyc_lapsed", cust.join(holders, "customer_id", "left_semi"), F.col("kyc_status_code") == "expired"),
    ]
    return declared(reduce(DataFrame.unionByName, parts), "expectation string, failing bigint, total bigint, share double")


def daily_rates_check(spark: SparkSession, root: str, daily: DataFrame | None = None) -> DataFrame:
    """Problems of a stored daily rate table, by default of the one built now."""
    from ledgerline.plans.rates import daily_fx_rates
    from ledgerline.plans.silver import fx_rates

    daily = daily_fx_rates(spark, root) if daily is None else daily
    return declared(
        daily_rate_problems(daily, fx_rates(spark, root)), "quote_currency string, rate_day date, problem string")


def daily_rate_problems(daily: DataFrame, landed: DataFrame) -> DataFrame:
    """Days missing from the daily rate table, non-euro quotes, and rows disagreeing with the rule.

    The rule is derived again from the landed rates alone: per currency, the
    latest landed rate whose 16:00 Berlin publication is at or before the
    day's 23:59:59 UTC.  Landed rates and daily rows are unioned per currency
    and a running ``last`` carries the rate in force; the table is bounded
    by currencies x calendar days.
    """
    from ledgerline.operators.fx import berlin_16h

    w = Window.partitionBy("quote_currency").orderBy("rate_day")
    gaps = daily.select("quote_currency", "rate_day", F.lead("rate_day").over(w).alias("_next")).where(
        F.datediff("_next", "rate_day") > 1).select(
        "quote_currency", F.explode(F.sequence(F.date_add("rate_day", 1), F.date_sub("_next", 1))).alias("rate_day"),
        F.lit("missing_day").alias("problem"))
    base = landed.where(F.col("base_currency") != "EUR").select("quote_currency", F.col("rate_date").alias("rate_day"))
    bad_base = daily.where(F.col("quote_currency") == "EUR").select("quote_currency", "rate_day").unionByName(base).select(
        "quote_currency", "rate_day", F.lit("bad_base").alias("problem"))
    end_of_day = F.col("rate_day").cast("timestamp") + F.expr("INTERVAL 86399 SECONDS")
    events = landed.select(
        "quote_currency", berlin_16h(F.col("rate_date")).alias("_t"), F.lit(0).alias("_kind"),
        F.struct("rate", "rate_date").alias("_pub"), F.lit(None).cast("date").alias("rate_day"),
        F.lit(None).cast("decimal(18,8)").alias("_rate"), F.lit(None).cast("date").alias("_rate_date"),
    ).unionByName(daily.select(
        "quote_currency", end_of_day.alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<rate:decimal(18,8),rate_date:date>").alias("_pub"), "rate_day",
        F.col("rate").alias("_rate"), F.col("rate_date").alias("_rate_date"),
    ))
    wt = Window.partitionBy("quote_currency").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    ruled = events.withColumn("_in_force", F.last("_pub", ignorenulls=True).over(wt)).where("_kind = 1")
    disagrees = ruled.where(
        ~F.col("_rate").eqNullSafe(F.col("_in_force.rate")) | ~F.col("_rate_date").eqNullSafe(F.col("_in_force.rate_date"))
    ).select("quote_currency", "rate_day", F.lit("disagrees").alias("problem"))
    return gaps.unionByName(bad_base).unionByName(disagrees).distinct()


def _mod97_ok_sql(col: str) -> str:
    moved = f"(substr({col}, 5) || substr({col}, 1, 4))"
    digits = (f"array_to_string(list_transform(string_split({moved}, ''), lambda c: CASE WHEN c BETWEEN '0' AND '9' "
              f"THEN c ELSE CAST(ascii(c) - 55 AS VARCHAR) END), '')")
    rem = f"list_reduce(list_transform(string_split({digits}, ''), lambda d: CAST(d AS INTEGER)), lambda acc, d: (acc * 10 + d) % 97, 0)"
    return f"(regexp_full_match({moved}, '[0-9A-Z]+') AND {rem} = 1)"


SOFT_EXPECTATIONS_SQL = f"""
WITH acc AS {_sql.latest('account_log', 'account_id')},
pay AS {_sql.latest('payment_log', 'payment_id')},
cust AS {_sql.latest('customer_log', 'customer_id')},
holders AS (SELECT DISTINCT h.customer_id FROM {_sql.latest('holder_log', 'account_holder_id')} h
            JOIN acc ON acc.account_id = h.account_id WHERE acc.account_status_code = 'active'),
e AS (
  SELECT 'iban_invalid' AS x, count(*) FILTER (WHERE NOT {_mod97_ok_sql('iban')}) AS f, count(*) AS t FROM acc WHERE iban IS NOT NULL
  UNION ALL
  SELECT 'counterparty_iban_invalid', count(*) FILTER (WHERE NOT {_mod97_ok_sql('counterparty_iban')}), count(*)
  FROM pay WHERE counterparty_iban IS NOT NULL
  UNION ALL SELECT 'email_missing', count(*) FILTER (WHERE email IS NULL), count(*) FROM cust
  UNION ALL SELECT 'kyc_lapsed', count(*) FILTER (WHERE kyc_status_code = 'expired'), count(*)
  FROM cust WHERE customer_id IN (SELECT customer_id FROM holders)
)
SELECT x, f, t, CASE WHEN t > 0 THEN f / t END FROM e
"""

DAILY_RATES_PROBLEMS_SQL = f"""
WITH {_sql.DAILY_RATES_CTE},
last_fact AS (SELECT max({_sql.utc_date('booked_at')}) AS d FROM txn_log),
spans AS (SELECT quote_currency, min(rate_date) AS first_day, greatest(max(rate_date), (SELECT d FROM last_fact)) AS last_day
          FROM schedule GROUP BY quote_currency),
rdays AS (SELECT quote_currency, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS rate_day FROM spans),
daily AS (SELECT d.quote_currency, d.rate_day, s.rate, s.rate_date FROM rdays d ASOF JOIN schedule s
            ON d.quote_currency = s.quote_currency AND timezone('UTC', d.rate_day + INTERVAL '23:59:59') >= s.published_at),
ruled AS (SELECT d.*, l.rate AS r2, l.rate_date AS d2 FROM daily d ASOF LEFT JOIN
            (SELECT *, timezone('Europe/Berlin', rate_date + INTERVAL 16 HOUR) AS pub FROM landed_rates) l
            ON d.quote_currency = l.quote_currency AND timezone('UTC', d.rate_day + INTERVAL '23:59:59') >= l.pub)
SELECT quote_currency, rate_day, 'disagrees' FROM ruled WHERE rate IS DISTINCT FROM r2 OR rate_date IS DISTINCT FROM d2
UNION ALL SELECT quote_currency, rate_day, 'bad_base' FROM daily WHERE quote_currency = 'EUR'
"""
