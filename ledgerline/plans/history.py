"""Versioned histories (SCD type 2) and the dimension and fact built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.checks import add_years_clamped, band_label, whole_years_between
from ledgerline.functions.tokens import token, token_key
from ledgerline.operators.history import dedup_rereads, end_of_time, scd2, start_of_time
from ledgerline.operators.joins import join_spread
from ledgerline.plans.schema import declared
from ledgerline.plans.silver import silver_transactions
from ledgerline.sources.extracts import DECLARED_COLUMNS, read_table


def _tracked(table: str, excluded: tuple[str, ...] = ()) -> list[str]:
    cols = DECLARED_COLUMNS[table]
    return [c for c in cols[1:] if c not in excluded]


def customer_versions(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    k = token_key(spark, key)
    hist = scd2(read_table(spark, root, "customer_log"), "customer_id", _tracked("customer_log"))
    for c in ("customer_reference", "full_name", "email", "phone", "national_identifier"):
        hist = hist.withColumn(f"{c}_token", token(c, k))
    return hist


CUSTOMER_HISTORY_SCHEMA = (
    "customer_id bigint, valid_from timestamp, valid_to timestamp, is_current boolean, "
    "customer_reference_token string, full_name_token string, email_token string, phone_token string, "
    "national_identifier_token string, date_of_birth date, kyc_status_code string, "
    "risk_band_code string, signup_date date, residence_country_code string"
)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer versions: kept observations, half-open validity, identifiers tokenised."""
    return declared(customer_versions(spark, root), CUSTOMER_HISTORY_SCHEMA)


ACCOUNT_MEASURES = ("current_balance_amount",)


def account_versions(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    k = token_key(spark, key)
    hist = scd2(
        read_table(spark, root, "account_log"),
        "account_id",
        _tracked("account_log", ACCOUNT_MEASURES),
        excluded=ACCOUNT_MEASURES,
    )
    return hist.withColumn("account_number_token", token("account_number", k)).withColumn(
        "iban_token", token("iban", k)
    )


ACCOUNT_HISTORY_SCHEMA = (
    "account_id bigint, valid_from timestamp, valid_to timestamp, is_current boolean, "
    "account_number_token string, iban_token string, account_type_code string, currency_code string, "
    "country_code string, account_status_code string, opened_date date, closed_date date, "
    "overdraft_limit_amount decimal(18,4)"
)


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Account versions where a balance-only update opens no version."""
    return declared(account_versions(spark, root), ACCOUNT_HISTORY_SCHEMA)


def holder_history(spark: SparkSession, root: str) -> DataFrame:
    hist = scd2(read_table(spark, root, "holder_log"), "account_holder_id", _tracked("holder_log"))
    return declared(
        hist,
        "account_holder_id bigint, valid_from timestamp, valid_to timestamp, is_current boolean, "
        "account_id bigint, customer_id bigint, holder_role_code string, ownership_weight decimal(18,8)",
    )


def card_versions(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    k = token_key(spark, key)
    hist = scd2(read_table(spark, root, "card_log"), "card_id", _tracked("card_log"))
    return hist.withColumn("card_reference_token", token("card_reference", k))


def card_history(spark: SparkSession, root: str) -> DataFrame:
    return declared(
        card_versions(spark, root),
        "card_id bigint, valid_from timestamp, valid_to timestamp, is_current boolean, "
        "card_reference_token string, account_id bigint, card_product_code string, card_bin string, "
        "card_last_four string, card_status_code string, issued_date date, expiry_date date",
    )


def account_balance_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every observed balance as a fact, since the account history leaves balances out."""
    obs = dedup_rereads(read_table(spark, root, "account_log"), "account_id").where(
        ~F.coalesce(F.col("is_deleted"), F.lit(False))
    )
    return declared(
        obs.select(
            "account_id",
            F.col("updated_at").alias("observed_at"),
            F.col("current_balance_amount").alias("balance"),
            "currency_code",
            F.col("_batch_id").alias("batch_id"),
        ),
        "account_id bigint, observed_at timestamp, balance decimal(18,4), currency_code string, batch_id string",
    )


def surrogate_key(id_col: str, valid_from: str = "valid_from") -> F.Column:
    """MD5 of 'id|YYYY-MM-DD HH:MM:SS' (UTC); first 16 hex digits, top bit cleared."""
    text = F.concat_ws(
        "|", F.col(id_col).cast("string"), F.date_format(F.col(valid_from), "yyyy-MM-dd HH:mm:ss")
    )
    first15 = F.substring(F.md5(text), 2, 15)
    top = F.conv(F.substring(F.md5(text), 1, 1), 16, 10).cast("int")
    # Clearing the top bit of the first hex digit keeps the value non-negative.
    top_cleared = F.lower(F.conv((top % 8).cast("string"), 10, 16))
    return F.conv(F.concat(top_cleared, first15), 16, 10).cast("decimal(20,0)").cast("bigint")


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One member per customer version plus reserved unknown (-1) and not-applicable (-2)."""
    hist = customer_history(spark, root)
    members = hist.select(
        surrogate_key("customer_id").alias("customer_sk"),
        "customer_id", "valid_from", "valid_to", "is_current",
        "kyc_status_code", "risk_band_code", "residence_country_code",
    )
    reserved = spark.range(1, 3).select(
        (-F.col("id")).alias("customer_sk"),
        F.lit(None).cast("bigint").alias("customer_id"),
        start_of_time().alias("valid_from"),
        end_of_time().alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.lit(None).cast("string").alias("kyc_status_code"),
        F.lit(None).cast("string").alias("risk_band_code"),
        F.lit(None).cast("string").alias("residence_country_code"),
    )
    return declared(
        members.unionByName(reserved),
        "customer_sk bigint, customer_id bigint, valid_from timestamp, valid_to timestamp, "
        "is_current boolean, kyc_status_code string, risk_band_code string, residence_country_code string",
    )


def join_version(facts: DataFrame, versions: DataFrame, key: str, at: str,
                 prefix: str = "v_") -> DataFrame:
    """Left interval join to the version in force: valid_from <= at < valid_to."""
    v = versions.select(*[F.col(c).alias(prefix + c) for c in versions.columns])
    in_force = (F.col(prefix + "valid_from") <= F.col(at)) & (F.col(at) < F.col(prefix + "valid_to"))
    return join_spread(facts, v, (F.col(key) == F.col(prefix + key)) & in_force, at, "left")


def transaction_fact(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with account and card keys resolved at booking time; none dropped."""
    t = silver_transactions(spark, root)
    acc = account_versions(spark, root).select("account_id", "valid_from", "valid_to")
    acc = acc.withColumn("sk", surrogate_key("account_id"))
    card = card_versions(spark, root).select("card_id", "valid_from", "valid_to")
    card = card.withColumn("sk", surrogate_key("card_id"))
    j = join_version(t, acc, "account_id", "booked_at", "a_")
    j = join_version(j, card, "card_id", "booked_at", "c_")
    out = j.select(
        "transaction_id",
        F.coalesce(F.col("a_sk"), F.lit(-1).cast("bigint")).alias("account_sk"),
        F.when(F.col("card_id").isNull(), F.lit(-2).cast("bigint"))
        .otherwise(F.coalesce(F.col("c_sk"), F.lit(-1).cast("bigint")))
        .alias("card_sk"),
        F.date_format("booked_at", "yyyyMMdd").cast("int").alias("date_key"),
        "transaction_type_code", "is_customer_initiated", "transaction_amount",
        "transaction_currency_code", "amount_eur",
    )
    return declared(
        out,
        "transaction_id bigint, account_sk bigint, card_sk bigint, date_key int, "
        "transaction_type_code string, is_customer_initiated boolean, transaction_amount decimal(18,4), "
        "transaction_currency_code string, amount_eur decimal(18,4)",
    )


def transaction_account_business_join(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction against the current account version's business validity."""
    t = silver_transactions(spark, root).select(
        "transaction_id", "account_id", F.to_date("booked_at").alias("booking_date")
    )
    cur = account_versions(spark, root).where("is_current").select(
        F.col("account_id").alias("_acc"),
        F.col("opened_date").alias("business_valid_from"),
        F.coalesce(F.date_add("closed_date", 1), F.lit("9999-12-31").cast("date")).alias("business_valid_to"),
        F.col("account_type_code").alias("_type"),
        F.col("country_code").alias("_country"),
    )
    j = join_spread(t, cur, F.col("account_id") == F.col("_acc"), "transaction_id", "left")
    matched = F.coalesce(
        (F.col("business_valid_from") <= F.col("booking_date"))
        & (F.col("booking_date") < F.col("business_valid_to")),
        F.lit(False),
    )
    out = j.select(
        "transaction_id", "account_id", "booking_date", "business_valid_from", "business_valid_to",
        matched.alias("matched"),
        F.when(matched, F.col("_type")).alias("account_type_code"),
        F.when(matched, F.col("_country")).alias("country_code"),
    )
    return declared(
        out,
        "transaction_id bigint, account_id bigint, booking_date date, business_valid_from date, "
        "business_valid_to date, matched boolean, account_type_code string, country_code string",
    )


AGE_EDGES = (0, 18, 25, 35, 45, 55, 65)  # age band edges in years
TENURE_EDGES = (0, 1, 2, 5)  # tenure band edges in years


def _edges(edges: tuple[int, ...]) -> F.Column:
    pairs = [
        F.struct(F.lit(lo).alias("lo"), F.lit(hi).cast("int").alias("hi"))
        for lo, hi in zip(edges, list(edges[1:]) + [None])
    ]
    return F.array(*pairs)


def customer_age_tenure_bands(spark: SparkSession, root: str) -> DataFrame:
    """Age and tenure bands of current customers as contiguous date intervals."""
    cur = customer_history(spark, root).where("is_current")
    def bands(kind: str, anchor: str, edges):
        e = cur.select("customer_id", F.col(anchor).alias("anchor"), F.explode(_edges(edges)).alias("b"))
        return e.select(
            "customer_id",
            F.lit(kind).alias("band_kind"),
            band_label(F.col("b.lo"), F.col("b.hi")).alias("band"),
            add_years_clamped(F.col("anchor"), F.col("b.lo")).alias("valid_from"),
            F.when(F.col("b.hi").isNull(), F.lit("9999-12-31").cast("date"))
            .otherwise(add_years_clamped(F.col("anchor"), F.col("b.hi")))
            .alias("valid_to"),
        )
    out = bands("age", "date_of_birth", AGE_EDGES).unionByName(bands("tenure", "signup_date", TENURE_EDGES))
    return declared(
        out, "customer_id bigint, band_kind string, band string, valid_from date, valid_to date"
    )


# Privacy class of every column a published customer table may carry.
PUBLISHED_CUSTOMER_CLASSES = {
    "customer_id": "pseudonymous_key",
    "age_band": "quasi-identifier",
    "tenure_band": "quasi-identifier",
    "residence_country_code": "quasi-identifier",
}
DECLARED_QUASI_IDENTIFIERS = ("age_band", "tenure_band", "residence_country_code")


class PrivacyRefusal(ValueError):
    """A publishing projection carries an unclassified or undeclared column."""


def generalise(df: DataFrame, classes: dict[str, str], declared_qi: tuple[str, ...]) -> DataFrame:
    """Refuse any output column without a privacy class or an undeclared quasi-identifier."""
    for c in df.columns:
        cls = classes.get(c)
        if cls is None:
            raise PrivacyRefusal(f"column {c} has no privacy class")
        if cls == "identifier":
            raise PrivacyRefusal(f"column {c} is an identifier")
        if cls == "quasi-identifier" and c not in declared_qi:
            raise PrivacyRefusal(f"quasi-identifier {c} is not declared")
    return df


def _band_of(years: F.Column, edges: tuple[int, ...]) -> F.Column:
    """Label of the band holding a whole number of years: '[lo,hi)' or '[lo,)'."""
    expr = None
    for lo, hi in zip(edges, list(edges[1:]) + [None]):
        label = f"[{lo},)" if hi is None else f"[{lo},{hi})"
        cond = years >= lo if hi is None else (years >= lo) & (years < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def publishable_customers(spark: SparkSession, root: str, as_of: str = "2026-06-30") -> DataFrame:
    """Current customers with birth and signup dates generalised to bands."""
    cur = customer_history(spark, root).where("is_current")
    a = F.lit(as_of).cast("date")
    out = cur.select(
        "customer_id",
        _band_of(whole_years_between(F.col("date_of_birth"), a), AGE_EDGES).alias("age_band"),
        _band_of(whole_years_between(F.col("signup_date"), a), TENURE_EDGES).alias("tenure_band"),
        "residence_country_code",
    )
    out = generalise(out, PUBLISHED_CUSTOMER_CLASSES, DECLARED_QUASI_IDENTIFIERS)
    return declared(
        out, "customer_id bigint, age_band string, tenure_band string, residence_country_code string"
    )


# Reference SQL (DuckDB) for the observation facts and the holder history.

BALANCE_OBSERVATIONS_SQL = """
SELECT account_id, updated_at, current_balance_amount, currency_code, _batch_id FROM account_log
QUALIFY row_number() OVER (PARTITION BY account_id, updated_at ORDER BY _batch_id) = 1 AND NOT is_deleted
"""


