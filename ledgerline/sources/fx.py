"""Euro reference rate feeds: daily responses and backfill histories.

Daily responses are ``{amount, base, date, rates: {currency: number}}`` under
``inbound/fx/daily/requested=<date>/response.json``.  A response lands only
when the served date equals the requested date and the base is EUR; weekend
and holiday answers carry an earlier date and land nothing.  Rates are read
through Spark's variant type so that their decimal digits stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.feeds import FX_DAILY_PREFIX, FX_HISTORY_PREFIX, json_number_text, text_of

RATE = "decimal(18,8)"


def daily_responses(feed: DataFrame) -> DataFrame:
    """One row per daily response file with its requested and served dates."""
    doc = F.try_parse_json(text_of("content"))
    return (
        feed.where(F.col("path").startswith(FX_DAILY_PREFIX))
        .select(
            "path",
            "modified_at",
            F.to_date(F.regexp_extract("path", r"requested=(\d{4}-\d{2}-\d{2})/", 1)).alias(
                "requested_date"
            ),
            doc.alias("doc"),
        )
        .select(
            "path",
            "modified_at",
            "requested_date",
            "doc",
            F.try_variant_get("doc", "$.date", "string").alias("served"),
            F.try_variant_get("doc", "$.base", "string").alias("base"),
        )
        .withColumn("served_date", F.try_to_date("served", "yyyy-MM-dd"))
        .withColumn(
            "lands",
            F.coalesce(
                (F.col("served_date") == F.col("requested_date")) & (F.col("base") == "EUR"),
                F.lit(False),
            ),
        )
    )


def rate_rows(responses: DataFrame) -> DataFrame:
    """All (response, currency) rows with the exact rate or null when refused."""
    pairs = responses.select(
        "path",
        "modified_at",
        "served_date",
        "base",
        "lands",
        F.explode_outer(F.try_variant_get("doc", "$.rates", "map<string,variant>")).alias(
            "quote_currency", "value"
        ),
    )
    text = json_number_text(F.col("value"), 8)
    return pairs.withColumn("rate", text.try_cast(RATE))


def ingest_daily_rates(feed: DataFrame) -> DataFrame:
    """Landed daily rates: one row per (rate_date, quote_currency).

    When two responses land the same date and currency, the earlier
    ``modified_at`` (then path) wins.
    """
    rows = (
        rate_rows(daily_responses(feed))
        .where(F.col("lands") & F.col("quote_currency").isNotNull() & F.col("rate").isNotNull())
        .select(
            F.col("served_date").alias("rate_date"),
            F.col("base").alias("base_currency"),
            "quote_currency",
            "rate",
            "path",
            "modified_at",
        )
    )
    w = Window.partitionBy("rate_date", "quote_currency").orderBy("modified_at", "path")
    return (
        rows.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("rate_date", "base_currency", "quote_currency", "rate", "path")
    )


def request_coverage(feed: DataFrame, start, end) -> DataFrame:
    """Each requested date from ``start`` to ``end``: landed, discarded or absent."""
    days = (
        feed.sparkSession.range(1)
        .select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("requested_date"))
    )
    resp = daily_responses(feed).groupBy("requested_date").agg(F.max(F.col("lands").cast("int")).alias("landed"))
    return days.join(resp, "requested_date", "left").select(
        "requested_date",
        F.when(F.col("landed") == 1, "landed")
        .when(F.col("landed") == 0, "discarded")
        .otherwise("absent")
        .alias("status"),
    )


def json_shape_drift(documents: DataFrame, expected: dict[str, str], doc: str = "doc",
                     group: str = "path") -> DataFrame:
    """Top-level keys added, missing or retyped per document.

    ``expected`` maps key to its variant type family (OBJECT, STRING, ...).
    """
    exp = F.create_map(*[x for k, v in expected.items() for x in (F.lit(k), F.lit(v))])
    keys = documents.select(
        group,
        F.explode_outer(F.try_variant_get(doc, "$", "map<string,variant>")).alias("key", "value"),
    ).select(group, "key", F.regexp_extract(F.schema_of_variant("value"), r"^([A-Z]+)", 1).alias("kind"))
    found = keys.withColumn("expected_kind", exp[F.col("key")])
    added = found.where(F.col("expected_kind").isNull() & F.col("key").isNotNull()).select(
        group, "key", F.lit("added").alias("change")
    )
    retyped = found.where(
        F.col("expected_kind").isNotNull()
        & (F.col("kind") != F.col("expected_kind"))
        & ~((F.col("expected_kind") == "DECIMAL") & F.col("kind").isin("BIGINT", "INT", "DOUBLE", "SMALLINT", "TINYINT"))
    ).select(group, "key", F.lit("retyped").alias("change"))
    present = found.groupBy(group).agg(F.collect_set("key").alias("_keys"))
    missing = present.select(
        group,
        F.explode(F.array_except(F.array(*[F.lit(k) for k in expected]), F.col("_keys"))).alias("key"),
    ).withColumn("change", F.lit("missing"))
    return added.unionByName(retyped).unionByName(missing)


def ingest_rate_history(feed: DataFrame, daily_rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Backfill histories, judged per file and landed all or nothing.

    A file is refused when a date key lies outside start_date..end_date (one
    date before the start is allowed when the start itself is absent), when
    a value is not an exact number of at most 8 decimals, or when any
    (date, currency) rate disagrees with the landed daily rate.
    Returns (accepted rows, per-file verdicts).
    """
    doc = F.try_parse_json(text_of("content"))
    files = feed.where(F.col("path").startswith(FX_HISTORY_PREFIX)).select(
        "path",
        doc.alias("doc"),
    ).select(
        "path",
        F.try_to_date(F.try_variant_get("doc", "$.start_date", "string"), "yyyy-MM-dd").alias("start_date"),
        F.try_to_date(F.try_variant_get("doc", "$.end_date", "string"), "yyyy-MM-dd").alias("end_date"),
        F.try_variant_get("doc", "$.rates", "map<string,variant>").alias("by_date"),
    )
    dated = files.select(
        "path", "start_date", "end_date",
        F.explode_outer("by_date").alias("date_key", "per_currency"),
    ).withColumn("rate_date", F.try_to_date("date_key", "yyyy-MM-dd"))
    rows = dated.select(
        "path", "start_date", "end_date", "date_key", "rate_date",
        F.explode_outer(F.try_variant_get("per_currency", "$", "map<string,variant>")).alias("quote_currency", "value"),
    ).withColumn("rate", json_number_text(F.col("value"), 8).try_cast(RATE))
    compared = rows.join(
        daily_rates.select("rate_date", "quote_currency", F.col("rate").alias("daily_rate")),
        ["rate_date", "quote_currency"],
        "left",
    )
    outside = (F.col("rate_date") < F.col("start_date")) | (F.col("rate_date") > F.col("end_date"))
    per_date = dated.groupBy("path").agg(
        F.count_if(outside | F.col("rate_date").isNull()).alias("outside_dates"),
        F.count_if(F.col("rate_date") < F.col("start_date")).alias("early_dates"),
        F.count_if(F.col("rate_date") == F.col("start_date")).alias("start_present"),
    )
    per_value = compared.groupBy("path").agg(
        F.count_if(F.col("quote_currency").isNotNull() & F.col("rate").isNull()).alias("bad_values"),
        F.count_if(F.col("daily_rate").isNotNull() & (F.col("rate") != F.col("daily_rate"))).alias("disagreements"),
        F.count_if(F.col("rate").isNotNull()).alias("values"),
    )
    verdicts = per_date.join(per_value, "path", "full").select(
        "path",
        F.when(
            (F.col("outside_dates") > 0)
            & ~((F.col("outside_dates") == 1) & (F.col("early_dates") == 1) & (F.col("start_present") == 0)),
            "stray_date",
        )
        .when(F.col("bad_values") > 0, "bad_value")
        .when(F.col("disagreements") > 0, "disagrees_with_daily")
        .alias("refusal_reason"),
    )
    accepted = (
        compared.join(verdicts.where(F.col("refusal_reason").isNull()).select("path"), "path", "left_semi")
        .where(F.col("rate").isNotNull())
        .select("path", "rate_date", "quote_currency", "rate")
    )
    return accepted, verdicts
