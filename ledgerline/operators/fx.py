"""Currency conversion at the rate in force when each fact happened.

Rates are units per euro.  A rate dated D is published at 16:00
Europe/Berlin on D (15:00 UTC in summer, 14:00 UTC in winter).  A fact at
instant t converts at the currency's latest publication at or before t.

The as-of join is planned so that facts never shuffle: publications become
intervals ``[published_at, next published_at)``, each interval is exploded
over the UTC days it touches, and facts join that small calendar-bounded
table on (currency, UTC day) with the interval test as a residual.  Its size
is bounded by currencies x days in the rate history, not by the facts, so
Spark can broadcast it wherever its measured size allows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import divide_round4

FAR_FUTURE = "9999-12-31 00:00:00"


def berlin_16h(day: Column) -> Column:
    """16:00 Europe/Berlin on a date, as a UTC instant."""
    return F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(16), F.lit(0), F.lit(0), F.lit("Europe/Berlin")
    )


def next_weekday(day: Column) -> Column:
    """The first Monday-to-Friday date after ``day`` (no holiday calendar)."""
    wd = F.weekday(day)  # Monday 0 .. Sunday 6
    return F.date_add(day, F.when(wd == 4, 3).when(wd == 5, 2).otherwise(1))


def scalar(df: DataFrame, expr: Column):
    """One aggregate value computed on the cluster and returned to the driver."""
    return df.agg(expr.alias("v")).first()["v"]


def publication_schedule(rates: DataFrame) -> DataFrame:
    """Publications: (quote_currency, rate_date, rate, published_at, next_published_at, is_latest_date)."""
    latest = scalar(rates, F.max("rate_date"))
    return rates.select(
        "quote_currency",
        "rate_date",
        "rate",
        berlin_16h(F.col("rate_date")).alias("published_at"),
        berlin_16h(next_weekday(F.col("rate_date"))).alias("next_published_at"),
        F.coalesce(F.col("rate_date") == F.lit(latest), F.lit(False)).alias("is_latest_date"),
    )


def daily_rates(schedule: DataFrame, last_fact_date) -> DataFrame:
    """Every calendar day per currency with the rate known at 23:59:59 UTC.

    Days run from the currency's first rate date to the later of its last
    rate date and ``last_fact_date``; weekends carry the previous rate.
    """
    w = Window.partitionBy("quote_currency").orderBy("rate_date")
    end = F.lit(last_fact_date).cast("date") if last_fact_date is not None else F.col("rate_date")
    spans = schedule.select(
        "quote_currency",
        "rate_date",
        "rate",
        F.coalesce(
            F.date_sub(F.lead("rate_date").over(w), 1),
            F.greatest(F.col("rate_date"), end),
        ).alias("_last_day"),
    )
    return spans.select(
        "quote_currency",
        F.explode(F.sequence("rate_date", "_last_day")).alias("rate_day"),
        F.col("rate").cast("decimal(18,8)").alias("rate"),
        "rate_date",
    )


def _publication_intervals(schedule: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Day-bucketed publication intervals and the last publication per currency."""
    w = Window.partitionBy("quote_currency").orderBy("published_at")
    iv = schedule.select(
        "quote_currency",
        "rate_date",
        "rate",
        "published_at",
        "next_published_at",
        "is_latest_date",
        F.lead("published_at").over(w).alias("_valid_to"),
    )
    by_day = iv.select(
        F.col("quote_currency").alias("_ccy"),
        F.explode(
            F.sequence(
                F.to_date("published_at"),
                F.to_date(F.coalesce("_valid_to", "published_at")),
            )
        ).alias("_day"),
        F.col("published_at").alias("_valid_from"),
        F.coalesce("_valid_to", F.lit(FAR_FUTURE).cast("timestamp")).alias("_valid_to"),
        F.col("rate").alias("_rate"),
        F.col("rate_date").alias("_rate_date"),
        F.col("next_published_at").alias("_next_pub"),
        F.col("is_latest_date").alias("_is_latest"),
    )
    w_last = Window.partitionBy("quote_currency").orderBy(F.col("published_at").desc())
    last = (
        iv.withColumn("_rn", F.row_number().over(w_last))
        .where("_rn = 1")
        .select(
            F.col("quote_currency").alias("_lccy"),
            F.col("published_at").alias("_lpub"),
            F.col("rate").alias("_lrate"),
            F.col("rate_date").alias("_lrate_date"),
            F.col("next_published_at").alias("_lnext_pub"),
            F.col("is_latest_date").alias("_lis_latest"),
        )
    )
    return by_day, last


def convert(facts: DataFrame, schedule: DataFrame, amount: str, currency: str, at: str,
            out: str = "amount_eur") -> DataFrame:
    """Add ``out``, fx_rate, fx_rate_date and the carried, missing and provisional flags.

    EUR converts at 1 with a null rate date and all flags false.  With no
    publication at or before ``at`` the amount is null and missing is true.
    Carried: the rate date differs from the fact's UTC date.  Provisional:
    the rate is the feed's latest publication and ``at`` is after the next
    weekday's 16:00 Berlin.  Conversion is exact (see ``divide_round4``).
    """
    by_day, last = _publication_intervals(schedule)
    f = facts.withColumn("_fact_day", F.to_date(F.col(at)))
    joined = f.join(
        by_day,
        (F.col(currency) == F.col("_ccy"))
        & (F.col("_fact_day") == F.col("_day"))
        & (F.col("_valid_from") <= F.col(at))
        & (F.col(at) < F.col("_valid_to")),
        "left",
    ).join(
        last,
        (F.col(currency) == F.col("_lccy")) & (F.col(at) >= F.col("_lpub")) & F.col("_ccy").isNull(),
        "left",
    )
    rate = F.coalesce("_rate", "_lrate")
    rate_date = F.coalesce("_rate_date", "_lrate_date")
    next_pub = F.coalesce("_next_pub", "_lnext_pub")
    is_latest = F.coalesce("_is_latest", "_lis_latest")
    is_eur = F.col(currency) == "EUR"
    found = rate.isNotNull()
    one = F.lit(Decimal("1.00000000")).cast("decimal(18,8)")
    res = joined.select(
        *[F.col(c) for c in f.columns if c != "_fact_day"],
        F.when(is_eur, divide_round4(F.col(amount), one))
        .otherwise(divide_round4(F.col(amount), rate))
        .alias(out),
        F.when(is_eur, one).otherwise(rate.cast("decimal(18,8)")).alias("fx_rate"),
        F.when(is_eur, F.lit(None).cast("date")).otherwise(rate_date).alias("fx_rate_date"),
        F.when(is_eur | ~found, F.lit(False))
        .otherwise(rate_date != F.col("_fact_day"))
        .alias("is_fx_carried"),
        (~is_eur & ~found).alias("is_fx_missing"),
        F.when(is_eur | ~found, F.lit(False))
        .otherwise(is_latest & (F.col(at) > next_pub))
        .alias("is_fx_provisional"),
    )
    return res
