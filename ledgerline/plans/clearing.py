"""Card clearing jobs: ingest, delivery reports, settlement silver and reconciliation."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import divide_round4
from ledgerline.functions.names import normalise_name
from ledgerline.functions.tokens import token_key
from ledgerline.operators.history import latest_state, winning_revision
from ledgerline.plans.rates import daily_fx_rates
from ledgerline.plans import sqltext as _sql
from ledgerline.plans.schema import declared
from ledgerline.plans.silver import latest
from ledgerline.session import shared_dir
from ledgerline.sources import clearing as clr
from ledgerline.sources.extracts import read_table
from ledgerline.sources.feeds import CLEARING_PREFIX, feed_files, text_of
from ledgerline.sources.sanctions import entity_lines
from ledgerline.streaming.clearing import FREE_ORDER, committed, land_clearing, parked, retry_parked


def verdicts(spark: SparkSession, root: str) -> DataFrame:
    return clr.file_verdicts(clr.clearing_files(feed_files(spark, root, CLEARING_PREFIX)))


def file_outcomes(v: DataFrame, details: DataFrame) -> DataFrame:
    """Per file: content hash, outcome, reason and record counts (0 unless new)."""
    counts = details.groupBy("path").agg(
        F.count("*").alias("records_read"),
        F.count_if(F.col("reason").isNull()).alias("records_landed"),
        F.count_if(F.col("reason").isNotNull()).alias("records_quarantined"),
    )
    zero = F.lit(0).cast("bigint")
    return v.select("path", "modified_at", "content_sha256", "outcome", "reason").join(counts, "path", "left").select(
        "path", "modified_at", "content_sha256", "outcome", "reason",
        F.coalesce("records_read", zero).alias("records_read"),
        F.coalesce("records_landed", zero).alias("records_landed"),
        F.coalesce("records_quarantined", zero).alias("records_quarantined"),
    )


OUTCOME_SCHEMA = (
    "path string, content_sha256 string, outcome string, reason string, records_read bigint, "
    "records_landed bigint, records_quarantined bigint"
)


def ingest_clearing_files(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Ingest the clearing files of the feed listing into a lake; one row per path."""
    lake = lake or f"{shared_dir(spark)}/lake-{uuid.uuid4().hex}"
    run = f"batch-{uuid.uuid4().hex}"
    out = land_clearing(spark, feed_files(spark, root, CLEARING_PREFIX), lake, token_key(spark), run)
    return declared(out, OUTCOME_SCHEMA)


def clearing_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The ingest verdicts computed without writing anything."""
    v = verdicts(spark, root)
    return file_outcomes(v, clr.detail_lines(v))


def clearing_header_drift(spark: SparkSession, root: str) -> DataFrame:
    files = clr.clearing_files(feed_files(spark, root, CLEARING_PREFIX))
    d = clr.header_drift(files).where(F.col("columns") != F.col("expected"))
    return declared(
        d, "path string, layout int, added array<string>, missing array<string>, reordered boolean, breaking boolean"
    )


def landed_clearing(spark: SparkSession, root: str, key: str | None = None):
    """(verdicts, detail lines, landed records, trailers) of the clearing feed."""
    v = verdicts(spark, root)
    details = clr.detail_lines(v)
    return v, details, clr.landed_records(details, token_key(spark, key)), clr.trailers(v)


def clearing_control_totals(spark: SparkSession, root: str) -> DataFrame:
    _, _, records, trailers = landed_clearing(spark, root)
    rec = records.groupBy("path", "network", "settlement_currency").agg(
        F.count("*").alias("record_count"), F.sum("settlement_amount").alias("amount_total")
    )
    w = Window.partitionBy("path", "network", "settlement_currency").orderBy("line_number")
    tr = trailers.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        "path", "network", "settlement_currency",
        F.col("record_count").alias("trailer_count"), F.col("amount_total").alias("trailer_amount"),
    )
    j = rec.join(tr, ["path", "network", "settlement_currency"], "full").select(
        "path", "network", "settlement_currency",
        F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce("amount_total", F.lit(0)).cast("decimal(18,4)").alias("amount_total"),
        "trailer_count", "trailer_amount",
    )
    return declared(
        j,
        "path string, network string, settlement_currency string, record_count bigint, "
        "amount_total decimal(18,4), trailer_count bigint, trailer_amount decimal(18,4)",
    )


def missing_clearing_days(spark: SparkSession, root: str, start: str = "2025-01-02",
                          end: str = "2026-06-30", window_hours: int = 28) -> DataFrame:
    """Each settlement date: delivered, empty or no_arrival_within_window.

    A file counts when it is valid UTF-8 with a readable header, is not a
    copy of earlier bytes, and arrived before its date plus 28 hours; any D
    line it holds after the column line (even in a truncated file) makes
    the date delivered.
    """
    v = verdicts(spark, root)
    counting = v.where(
        F.col("utf8") & F.col("header_ok") & F.col("settlement_date").isNotNull()
        & (F.col("outcome") != "duplicate_content")
        & (F.col("modified_at") < F.col("settlement_date").cast("timestamp") + F.expr(f"INTERVAL {window_hours} HOURS"))
    ).select(
        "settlement_date",
        F.size(F.filter("lines", lambda l: clr.first_field(l) == "D")).alias("_d"),
    )
    per_day = counting.groupBy("settlement_date").agg(
        F.count("*").alias("files"), F.max("_d").alias("_max_d")
    )
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("settlement_date")
    )
    out = days.join(per_day, "settlement_date", "left").select(
        "settlement_date",
        F.when(F.col("_max_d") > 0, "delivered").when(F.col("files") > 0, "empty")
        .otherwise("no_arrival_within_window").alias("status"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
    )
    return declared(out, "settlement_date date, status string, files bigint")


def late_clearing_files(spark: SparkSession, root: str) -> DataFrame:
    files = clr.clearing_files(feed_files(spark, root, CLEARING_PREFIX)).where(
        F.col("utf8") & F.col("header_ok") & F.col("settlement_date").isNotNull()
    )
    w_copy = Window.partitionBy("content_sha256").orderBy("modified_at", "path")
    files = files.withColumn("_resend", F.row_number().over(w_copy) > 1)
    w_orig = Window.partitionBy("settlement_date", "file_sequence").orderBy("modified_at", "path")
    first_rev1 = F.first(F.when(F.col("revision") == 1, F.col("path")), ignorenulls=True).over(
        w_orig.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    files = files.withColumn("_orig", first_rev1)
    late = files.where(F.to_date("modified_at") > F.col("settlement_date"))
    kind = F.when(F.col("revision") > 1, "correction").when(F.col("_resend"), "resend").otherwise("late")
    out = late.select(
        "path", "settlement_date", "file_sequence", "revision", kind.alias("kind"),
        F.datediff(F.to_date("modified_at"), F.col("settlement_date")).alias("days_late"),
        F.when(F.col("revision") > 1, F.col("_orig")).alias("original_path"),
    )
    return declared(
        out,
        "path string, settlement_date date, file_sequence int, revision int, kind string, days_late int, original_path string",
    )


def parked_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Contents whose first sighting was refused; copies stay parked with them."""
    v = verdicts(spark, root)
    w = Window.partitionBy("content_sha256").orderBy("modified_at", "path")
    firsts = v.withColumn("_rn", F.row_number().over(w))
    out = firsts.groupBy("content_sha256").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("reason"))).alias("reason"),
        F.max(F.when(F.col("_rn") == 1, F.col("path"))).alias("first_path"),
        F.max(F.when(F.col("_rn") == 1, F.col("outcome"))).alias("_first_outcome"),
        F.count("*").alias("sightings"),
    ).where((F.col("_first_outcome") == "refused") & F.col("reason").isin(*clr.REFUSAL_REASONS))
    return declared(out, "content_sha256 string, reason string, first_path string, sightings bigint")


def retry_parked_clearing(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Ingest the clearing files, then try the parked ones once more under the contract that leaves column order free.

    Accepted records land beside the earlier ones; the rest stays parked until
    the contract changes again.
    """
    lake = lake or f"{shared_dir(spark)}/lake-{uuid.uuid4().hex}"
    feed, key = feed_files(spark, root, CLEARING_PREFIX), token_key(spark)
    first = parked(land_clearing(spark, feed, lake, key, f"batch-{uuid.uuid4().hex}"))
    second = retry_parked(spark, feed, lake, key, f"retry-{uuid.uuid4().hex}", FREE_ORDER)
    schema = ("content_sha256 string, first_path string, first_reason string, retry_outcome string, retry_reason string, "
              "records_landed bigint")
    if second is None:
        return spark.createDataFrame([], schema)
    tried = second.select(
        "content_sha256", F.when(F.col("outcome") == "new", "landed").otherwise("parked").alias("retry_outcome"),
        F.col("reason").alias("retry_reason"), "records_landed")
    return declared(first.join(tried, "content_sha256"), schema)


def tokenised_clearing_payloads(spark: SparkSession, root: str) -> DataFrame:
    _, details, _, _ = landed_clearing(spark, root)
    out = clr.tokenised_payloads(details, token_key(spark))
    return declared(out, "path string, line_number int, payload string")


RECORD_SCHEMA = (
    "path string, line_number int, settlement_date date, file_sequence int, revision int, "
    "transaction_reference string, transaction_date date, clearing_date date, network string, "
    "card_token string, merchant_category_code string, presentment string, settlement_currency string, "
    "settlement_amount decimal(18,4)"
)


def winning(records: DataFrame, trailers: DataFrame):
    """Records and trailers of the winning revision of each (settlement_date, file_sequence)."""
    keys = ["settlement_date", "file_sequence"]
    win = winning_revision(records, trailers, keys)
    return records.join(win, keys + ["revision"], "left_semi"), trailers.join(win, keys + ["revision"], "left_semi")


def resolve_settlements(records: DataFrame, transactions: DataFrame) -> DataFrame:
    """Attach transaction, account, card and merchant ids by reference, without fan-out.

    The latest transaction states are reduced to one row per reference
    (the smallest transaction id) before the left join, so no record
    multiplies; unresolved records stay with nulls.
    """
    by_ref = transactions.groupBy(F.col("transaction_reference").alias("_ref")).agg(
        F.min(F.struct("transaction_id", "account_id", "card_id", "merchant_id")).alias("_t")
    )
    j = records.join(by_ref, F.col("transaction_reference") == F.col("_ref"), "left")
    return j.select(
        *records.columns,
        F.col("_t.transaction_id").alias("transaction_id"),
        F.col("_t.account_id").alias("account_id"),
        F.col("_t.card_id").alias("card_id"),
        F.col("_t.merchant_id").alias("merchant_id"),
    )


def silver_settlements(spark: SparkSession, root: str):
    """(silver records, winning trailers) of the clearing feed."""
    _, _, records, trailers = landed_clearing(spark, root)
    rec, tr = winning(records.drop("line", "merchant_name"), trailers)
    txn = latest_state(read_table(spark, root, "txn_log"), "transaction_id")
    return resolve_settlements(rec, txn), tr


def silver_card_settlements(spark: SparkSession, root: str) -> DataFrame:
    rec, _ = silver_settlements(spark, root)
    return declared(
        rec,
        RECORD_SCHEMA + ", transaction_id bigint, account_id bigint, card_id bigint, merchant_id bigint",
    )


def silver_card_settlement_totals(spark: SparkSession, root: str) -> DataFrame:
    """The sender's trailer totals of the winning revision of every file sequence, as sent.

    They count damaged records too, so they may differ from the landed records.
    """
    _, _, records, trailers = landed_clearing(spark, root)
    _, totals = winning(records.drop("line", "merchant_name"), trailers)
    return declared(
        totals,
        "path string, line_number int, settlement_date date, file_sequence int, revision int, network string, "
        "settlement_currency string, record_count bigint, amount_total decimal(18,4)",
    )


def revision_problems(records: DataFrame, trailers: DataFrame, silver: DataFrame, totals: DataFrame) -> DataFrame:
    """Departures of stored settlements and totals from the landed records and trailers.

    A landed row is expected in silver when no file of its settlement date and
    sequence carries a higher revision.  missing and extra compare all record
    fields as multisets; split is a winning revision drawn from several files;
    lost_sequence is one that silver and totals both lack; wrong_lag is a record
    that does not settle one day after clearing.
    """
    keys = ["settlement_date", "file_sequence"]
    landed = records.select(*keys, "revision", "path").unionByName(trailers.select(*keys, "revision", "path")).distinct()
    later = landed.select(F.col("settlement_date").alias("_date"), F.col("file_sequence").alias("_seq"),
                          F.col("revision").alias("_later")).distinct()

    def current(rows: DataFrame) -> DataFrame:
        beaten = (rows["settlement_date"] == later["_date"]) & (rows["file_sequence"] == later["_seq"]) & (
            rows["revision"] < later["_later"])
        return rows.join(later, beaten, "left_anti")

    def found(rows: DataFrame, problem: str, line: bool = True) -> DataFrame:
        place = [F.col("path"), F.col("line_number")] if line else [
            F.lit(None).cast("string").alias("path"), F.lit(None).cast("int").alias("line_number")]
        return rows.select(F.lit(problem).alias("problem"), *keys, *place)

    expected, stored = current(records), silver.select(*records.columns)
    kept = silver.select(*keys).unionByName(totals.select(*keys)).distinct()
    split = current(landed).groupBy(*keys).agg(F.count_distinct("path").alias("_files")).where("_files > 1")
    return reduce(DataFrame.unionByName, [
        found(expected.exceptAll(stored), "missing"),
        found(stored.exceptAll(expected), "extra"),
        found(split, "split", line=False),
        found(landed.select(*keys).distinct().join(kept, keys, "left_anti"), "lost_sequence", line=False),
        found(silver.where(F.col("settlement_date") != F.date_add("clearing_date", 1)), "wrong_lag"),
    ])


def settlement_revision_check(spark: SparkSession, root: str, silver: DataFrame | None = None,
                              totals: DataFrame | None = None) -> DataFrame:
    """Problems of the settlement tables, by default of those built from the feed now."""
    _, _, records, trailers = landed_clearing(spark, root)
    if silver is None or totals is None:
        silver, totals = silver_settlements(spark, root)
    return declared(
        revision_problems(records.drop("line", "merchant_name"), trailers, silver, totals),
        "problem string, settlement_date date, file_sequence int, path string, line_number int",
    )


def normalised_merchant_names(spark: SparkSession, root: str) -> DataFrame:
    _, _, records, _ = landed_clearing(spark, root)
    names = records.where(F.col("merchant_name").isNotNull() & (F.col("merchant_name") != ""))
    out = names.groupBy(F.col("merchant_name").alias("raw_name")).agg(F.count("*").alias("records")).select(
        "raw_name", normalise_name("raw_name").alias("normalised_name"), "records"
    )
    return declared(out, "raw_name string, normalised_name string, records bigint")


# Card products settled over the visa network; every other product is mastercard.
VISA_PRODUCTS = ("dbt_cons_cl", "crd_cons_cl", "dbt_comm")


def reconcile(file_side: DataFrame, ledger_side: DataFrame) -> DataFrame:
    """Full outer match of file and ledger totals with materiality grading."""
    keys = ["settlement_date", "network", "settlement_currency"]
    zero = F.lit(0).cast("decimal(18,4)")
    j = file_side.join(ledger_side, keys, "full").select(
        *keys,
        F.coalesce("file_total", zero).cast("decimal(18,4)").alias("file_total"),
        F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count"),
        F.coalesce("ledger_total", zero).cast("decimal(18,4)").alias("ledger_total"),
        F.coalesce("ledger_count", F.lit(0)).cast("bigint").alias("ledger_count"),
    )
    diff = (F.col("file_total") - F.col("ledger_total")).cast("decimal(18,4)")
    j = j.withColumn("difference", diff)
    small = (F.abs("difference") < F.abs("file_total") * F.lit(0.001).cast("decimal(4,3)")) & (F.abs("difference") < 100)
    return j.withColumn(
        "severity",
        F.when(F.col("difference") == 0, F.lit(None).cast("string")).when(small, "warn").otherwise("error"),
    )


def settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    _, tr = silver_settlements(spark, root)
    file_side = tr.groupBy("settlement_date", "network", "settlement_currency").agg(
        F.sum("amount_total").alias("file_total"), F.sum("record_count").alias("file_count")
    )
    entries = latest(spark, root, "ledger_log").where(
        (F.col("gl_account_code") == "1000") & (F.col("source_entity_code") == "transaction")
    )
    txn = latest(spark, root, "txn_log").where(F.col("card_id").isNotNull()).select(
        F.col("transaction_id").alias("_tid"), "card_id"
    )
    cards = latest(spark, root, "card_log").select(F.col("card_id").alias("_cid"), "card_product_code")
    led = entries.join(txn, F.col("source_entity_id") == F.col("_tid")).join(
        cards, F.col("card_id") == F.col("_cid"), "left"
    )
    ledger_side = led.groupBy(
        F.date_add("posting_date", 1).alias("settlement_date"),
        F.when(F.col("card_product_code").isin(*VISA_PRODUCTS), "visa").otherwise("mastercard").alias("network"),
        F.col("entry_currency_code").alias("settlement_currency"),
    ).agg(F.sum(-F.col("amount")).alias("ledger_total"), F.count("*").alias("ledger_count"))
    out = reconcile(file_side, ledger_side)
    return declared(
        out,
        "settlement_date date, network string, settlement_currency string, file_total decimal(18,4), "
        "file_count bigint, ledger_total decimal(18,4), ledger_count bigint, difference decimal(18,4), severity string",
    )


def settlement_breaks_eur(spark: SparkSession, root: str) -> DataFrame:
    breaks = settlement_reconciliation(spark, root).where(F.col("severity").isNotNull())
    rates = daily_fx_rates(spark, root).select(
        F.col("quote_currency").alias("_ccy"), F.col("rate_day").alias("_day"), "rate"
    )
    j = breaks.join(
        rates,
        (F.col("settlement_currency") == F.col("_ccy")) & (F.col("settlement_date") == F.col("_day")),
        "left",
    )
    eur = F.when(F.col("settlement_currency") == "EUR", F.col("difference").cast("decimal(28,4)")).otherwise(
        divide_round4(F.col("difference"), F.col("rate"), "decimal(28,4)")
    )
    out = j.select("settlement_date", "network", "settlement_currency", "severity", "difference", eur.alias("difference_eur"))
    return declared(
        out,
        "settlement_date date, network string, settlement_currency string, severity string, "
        "difference decimal(18,4), difference_eur decimal(28,4)",
    )


def clearing_fidelity(records: DataFrame, payloads: DataFrame) -> DataFrame:
    """Whether each landed clearing record says what its stored payload (columns, payload) says."""
    f = F.map_from_arrays(F.col("columns"), clr.csv_fields(F.col("payload")))
    sent = {
        "transaction_reference": f["transaction_reference"], "transaction_date": f["transaction_date"].try_cast("date"),
        "clearing_date": f["clearing_date"].try_cast("date"), "network": f["network"], "card_token": f["card_reference"],
        "merchant_category_code": F.nullif(f["merchant_category_code"], F.lit("")), "presentment": f["presentment"],
        "settlement_currency": f["settlement_currency"], "settlement_amount": f["settlement_amount"].try_cast("decimal(18,4)"),
    }
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(v) for c, v in sent.items()])
    return records.join(payloads.select("path", "line_number", "columns", "payload"), ["path", "line_number"], "left").select(
        F.lit("clearing").alias("feed"), (F.col("payload").isNotNull() & same).alias("agrees"))


def rate_fidelity(rates: DataFrame, feed: DataFrame) -> DataFrame:
    """Whether each landed rate is the number that its response gives for its date and currency."""
    sent = feed.select("path", F.from_json(text_of("content"), "base string, date string, rates map<string,string>").alias("doc"))
    same = (
        (F.col("doc.base") == F.col("base_currency")) & (F.col("doc.date") == F.col("rate_date").cast("string"))
        & (F.col("doc.rates")[F.col("quote_currency")].try_cast("decimal(38,18)") == F.col("rate"))
    )
    return rates.join(sent, "path", "left").select(
        F.lit("fx_rates").alias("feed"), F.coalesce(same, F.lit(False)).alias("agrees"))


def entity_fidelity(entities: DataFrame, lines: DataFrame) -> DataFrame:
    """Whether some line of its list version says what a landed sanctions entity says."""
    text = ["entity_id", "entity_schema", "caption"]
    lists = ["datasets", "names", "aliases", "birth_dates", "nationalities", "countries", "topics"]
    doc = F.from_json("raw_line", "id string, schema string, caption string, datasets array<string>, properties struct<"
                      "name array<string>, alias array<string>, birthDate array<string>, nationality array<string>, "
                      "country array<string>, topics array<string>>")
    sent = lines.select("publisher_version", doc.alias("d")).select(
        "publisher_version", F.sha2(F.to_json(F.struct(
            F.col("d.id").alias("entity_id"), F.col("d.schema").alias("entity_schema"), "d.caption", "d.datasets",
            F.col("d.properties.name").alias("names"), F.col("d.properties.alias").alias("aliases"),
            F.col("d.properties.birthDate").alias("birth_dates"), F.col("d.properties.nationality").alias("nationalities"),
            F.col("d.properties.country").alias("countries"), "d.properties.topics")), 256).alias("digest"),
    ).distinct().withColumn("agrees", F.lit(True))
    held = entities.select("publisher_version", F.sha2(F.to_json(F.struct(*text, *lists)), 256).alias("digest"))
    same = held["publisher_version"].eqNullSafe(sent["publisher_version"]) & (held["digest"] == sent["digest"])
    return held.join(sent, same, "left").select(F.lit("sanctions").alias("feed"), F.coalesce("agrees", F.lit(False)).alias("agrees"))


def payload_fidelity(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Landed feed records against the payloads they came from: records, agreeing and disagreeing per feed.

    The feeds are landed into ``lake`` (default: a new one) as far as it lacks
    them, and their stored tables are read back.  Payloads are parsed by other
    functions than those of the landing.
    """
    from ledgerline.plans.feeds import land_sanctions
    from ledgerline.plans.rates import land_fx_rates
    lake = lake or f"{shared_dir(spark)}/lake-{uuid.uuid4().hex}"
    feed = feed_files(spark, root)
    land_clearing(spark, feed, lake, token_key(spark), f"batch-{uuid.uuid4().hex}")
    checked = [
        clearing_fidelity(committed(spark, lake, "clearing_records"), committed(spark, lake, "clearing_payloads")),
        rate_fidelity(land_fx_rates(spark, root, lake), feed),
        entity_fidelity(land_sanctions(spark, root, lake), entity_lines(feed)),
    ]
    return reduce(DataFrame.unionByName, checked).groupBy("feed").agg(
        F.count("*").alias("records"), F.count_if("agrees").alias("agreeing"), F.count_if(~F.col("agrees")).alias("disagreeing"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the clearing jobs.

CLEARING_OUTCOMES_SQL = f"""
WITH {_sql.CLEARING_CTE},
counts AS (SELECT path, count(*) AS n, count(*) FILTER (WHERE reason IS NULL) AS landed,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS refused FROM clearing_records GROUP BY path)
SELECT v.path, v.content_sha256, v.outcome, v.reason,
       CASE WHEN v.outcome = 'new' THEN coalesce(c.n, 0) ELSE 0 END,
       CASE WHEN v.outcome = 'new' THEN coalesce(c.landed, 0) ELSE 0 END,
       CASE WHEN v.outcome = 'new' THEN coalesce(c.refused, 0) ELSE 0 END
FROM clearing_verdicts v LEFT JOIN counts c ON c.path = v.path
"""

CONTROL_TOTALS_SQL = f"""
WITH {_sql.CLEARING_CTE},
r AS (SELECT path, network, settlement_currency, count(*) AS n, sum(settlement_amount) AS amt FROM clearing_landed GROUP BY ALL),
t AS (SELECT * FROM clearing_trailers
      QUALIFY row_number() OVER (PARTITION BY path, network, settlement_currency ORDER BY line_number) = 1)
SELECT coalesce(r.path, t.path), coalesce(r.network, t.network), coalesce(r.settlement_currency, t.settlement_currency),
       coalesce(r.n, 0), coalesce(r.amt, 0), t.record_count, t.amount_total
FROM r FULL JOIN t ON r.path = t.path AND r.network = t.network AND r.settlement_currency = t.settlement_currency
"""

DELIVERY_DAYS_SQL = f"""
WITH {_sql.CLEARING_CTE},
counting AS (SELECT settlement_date, len(list_filter(lines[3:], lambda l: split_part(l, ',', 1) = 'D')) AS d
             FROM clearing_verdicts
             WHERE utf8 AND header_ok AND settlement_date IS NOT NULL AND outcome <> 'duplicate_content'
               AND modified_at < timezone('UTC', settlement_date + INTERVAL 28 HOUR)),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-02', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS settlement_date),
agg AS (SELECT settlement_date, count(*) AS files, max(d) AS max_d FROM counting GROUP BY ALL)
SELECT d.settlement_date,
       CASE WHEN a.max_d > 0 THEN 'delivered' WHEN a.files > 0 THEN 'empty' ELSE 'no_arrival_within_window' END,
       coalesce(a.files, 0)
FROM days d LEFT JOIN agg a ON a.settlement_date = d.settlement_date
"""

LATE_FILES_SQL = f"""
WITH {_sql.CLEARING_CTE},
readable AS (SELECT *, row_number() OVER (PARTITION BY content_sha256 ORDER BY modified_at, path) > 1 AS resend
             FROM clearing_head WHERE utf8 AND header_ok AND settlement_date IS NOT NULL),
originals AS (SELECT settlement_date, file_sequence, path AS original_path FROM readable WHERE revision = 1
              QUALIFY row_number() OVER (PARTITION BY settlement_date, file_sequence ORDER BY modified_at, path) = 1)
SELECT r.path, r.settlement_date, r.file_sequence, r.revision,
       CASE WHEN r.revision > 1 THEN 'correction' WHEN r.resend THEN 'resend' ELSE 'late' END,
       date_diff('day', r.settlement_date, CAST(timezone('UTC', r.modified_at) AS DATE)),
       CASE WHEN r.revision > 1 THEN o.original_path END
FROM readable r LEFT JOIN originals o ON o.settlement_date = r.settlement_date AND o.file_sequence = r.file_sequence
WHERE CAST(timezone('UTC', r.modified_at) AS DATE) > r.settlement_date
"""

PARKED_SQL = f"""
WITH {_sql.CLEARING_CTE},
firsts AS (SELECT content_sha256, reason, path, outcome FROM clearing_verdicts
           QUALIFY row_number() OVER (PARTITION BY content_sha256 ORDER BY modified_at, path) = 1),
counts AS (SELECT content_sha256, count(*) AS n FROM clearing_verdicts GROUP BY ALL)
SELECT f.content_sha256, f.reason, f.path, c.n FROM firsts f JOIN counts c ON c.content_sha256 = f.content_sha256
WHERE f.outcome = 'refused'
"""

HEADER_DRIFT_SQL = f"""
WITH {_sql.CLEARING_CTE}
SELECT path, layout,
       list_filter(cols, lambda c: NOT list_contains(expected, c)),
       list_filter(expected, lambda c: NOT list_contains(cols, c)),
       list_filter(cols, lambda c: list_contains(expected, c)) <> list_filter(expected, lambda c: list_contains(cols, c)) AS re,
       len(list_filter(expected, lambda c: NOT list_contains(cols, c))) > 0 OR re
FROM clearing_head WHERE utf8 AND len(lines) >= 2 AND cols <> expected
"""

_WINNING_CTE = f"""{_sql.DAILY_RATES_CTE},
{_sql.CLEARING_CTE},
winners AS (SELECT settlement_date, file_sequence, max(revision) AS revision FROM (
              SELECT settlement_date, file_sequence, revision FROM clearing_landed
              UNION ALL SELECT settlement_date, file_sequence, revision FROM clearing_trailers) GROUP BY ALL),
win_records AS (SELECT r.* FROM clearing_landed r JOIN winners w ON w.settlement_date = r.settlement_date
                AND w.file_sequence = r.file_sequence AND w.revision = r.revision),
win_trailers AS (SELECT t.* FROM clearing_trailers t JOIN winners w ON w.settlement_date = t.settlement_date
                 AND w.file_sequence = t.file_sequence AND w.revision = t.revision)"""

SILVER_SETTLEMENTS_SQL = f"""
WITH {_WINNING_CTE},
txn AS (SELECT transaction_reference, arg_min(transaction_id, transaction_id) AS transaction_id
        FROM {_sql.latest('txn_log', 'transaction_id')} GROUP BY ALL),
t AS {_sql.latest('txn_log', 'transaction_id')}
SELECT r.path, r.line_number, r.settlement_date, r.file_sequence, r.revision, r.transaction_reference, r.transaction_date,
       r.clearing_date, r.network, r.card_token, r.merchant_category_code, r.presentment, r.settlement_currency,
       r.settlement_amount, t.transaction_id, t.account_id, t.card_id, t.merchant_id
FROM win_records r LEFT JOIN txn x ON x.transaction_reference = r.transaction_reference
LEFT JOIN t ON t.transaction_id = x.transaction_id
"""

_RECONCILED_CTE = f"""{_WINNING_CTE},
file_side AS (SELECT settlement_date, network, settlement_currency, sum(amount_total) AS ft, sum(record_count) AS fc
              FROM win_trailers GROUP BY ALL),
t AS (SELECT * FROM {_sql.latest('txn_log', 'transaction_id')} WHERE card_id IS NOT NULL),
c AS {_sql.latest('card_log', 'card_id')},
ledger_side AS (
  SELECT CAST(e.posting_date + INTERVAL 1 DAY AS DATE) AS settlement_date,
         CASE WHEN c.card_product_code IN ({_sql.sql_list(VISA_PRODUCTS)}) THEN 'visa' ELSE 'mastercard' END AS network,
         e.entry_currency_code AS settlement_currency, sum(-e.amount) AS lt, count(*) AS lc
  FROM {_sql.latest('ledger_log', 'gl_entry_id')} e JOIN t ON t.transaction_id = e.source_entity_id
  LEFT JOIN c ON c.card_id = t.card_id
  WHERE e.gl_account_code = '1000' AND e.source_entity_code = 'transaction' GROUP BY ALL
),
j AS (SELECT coalesce(f.settlement_date, l.settlement_date) AS sd, coalesce(f.network, l.network) AS nw,
             coalesce(f.settlement_currency, l.settlement_currency) AS cc,
             coalesce(f.ft, 0) AS ft, coalesce(f.fc, 0) AS fc, coalesce(l.lt, 0) AS lt, coalesce(l.lc, 0) AS lc
      FROM file_side f FULL JOIN ledger_side l ON f.settlement_date = l.settlement_date AND f.network = l.network
        AND f.settlement_currency = l.settlement_currency),
rec AS (SELECT *, ft - lt AS diff,
               CASE WHEN ft - lt = 0 THEN NULL WHEN abs(ft - lt) < abs(ft) * 0.001 AND abs(ft - lt) < 100 THEN 'warn'
                    ELSE 'error' END AS severity FROM j)"""

RECONCILIATION_SQL = f"""
WITH {_RECONCILED_CTE}
SELECT sd, nw, cc, ft, fc, lt, lc, diff, severity FROM rec
"""

MERCHANT_NAMES_SQL = f"""
WITH {_sql.CLEARING_CTE}
SELECT merchant_name, {_sql.normalised_name('merchant_name')}, count(*) FROM clearing_landed
WHERE merchant_name IS NOT NULL AND merchant_name <> '' GROUP BY merchant_name
"""


PAYLOADS_SQL = f"""
WITH {_sql.CLEARING_CTE},
p AS (
  SELECT path, line_number, cols, fields, len(fields) = len(cols) AS fits,
         CASE WHEN len(fields) = len(cols) THEN fields[list_position(cols, 'card_reference')] END AS ref,
         CASE WHEN len(fields) = len(cols)
              THEN list_transform(fields, lambda f, i: CASE WHEN i = list_position(cols, 'card_reference') THEN {_sql.token('f')} ELSE f END)
              ELSE list_transform(fields, lambda f, i: CASE WHEN i > 1 AND f <> '' THEN {_sql.token('f')} ELSE f END) END AS t
  FROM clearing_records
),
q AS (SELECT path, line_number, ref,
             array_to_string(list_transform(t, lambda f: CASE WHEN regexp_matches(f, '[,"\\n\\r]')
                                                             THEN '"' || replace(f, '"', '""') || '"' ELSE f END), ',') AS payload
      FROM p),
leaks AS (SELECT DISTINCT a.path FROM q a JOIN q b ON a.path = b.path
          WHERE length(b.ref) >= 4 AND contains(a.payload, b.ref))
SELECT path, line_number, payload FROM q WHERE path NOT IN (SELECT path FROM leaks)
"""

REVISION_CHECK_SQL = f"""
WITH {_WINNING_CTE},
both_sides AS (SELECT settlement_date, file_sequence, revision, path FROM clearing_landed
               UNION ALL SELECT settlement_date, file_sequence, revision, path FROM clearing_trailers),
split AS (SELECT b.settlement_date, b.file_sequence FROM both_sides b JOIN winners w USING (settlement_date, file_sequence, revision)
          GROUP BY ALL HAVING count(DISTINCT b.path) > 1),
kept AS (SELECT DISTINCT settlement_date, file_sequence FROM win_records
         UNION SELECT DISTINCT settlement_date, file_sequence FROM win_trailers),
lost AS (SELECT DISTINCT settlement_date, file_sequence FROM both_sides
         EXCEPT SELECT settlement_date, file_sequence FROM kept)
SELECT 'split', settlement_date, file_sequence, NULL, NULL FROM split
UNION ALL SELECT 'lost_sequence', settlement_date, file_sequence, NULL, NULL FROM lost
UNION ALL SELECT 'wrong_lag', settlement_date, file_sequence, path, line_number FROM win_records
  WHERE settlement_date <> CAST(clearing_date + INTERVAL 1 DAY AS DATE)
"""
