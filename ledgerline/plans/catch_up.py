"""Exchange rates requested since the last good run, landed as whole intervals.

Layout under a lake folder::

    fx_requests/                    one row per run and requested date
    fx_caught_up/landing=<id>/      rates of one call's good runs

Rates are written first and count only once the log names their landing, so a
call that stops halfway leaves nothing that readers see.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.operations import fresh_lake
from ledgerline.sources.feeds import FX_DAILY_PREFIX, feed_files
from ledgerline.sources.fx import daily_responses, ingest_daily_rates
from ledgerline.sources.lake import read_or_empty

REQUESTS = "run_date date, requested_date date, outcome string, rates_landed bigint, landing string"
RATES = "rate_date date, base_currency string, quote_currency string, rate decimal(18,8), path string, landing string"
DAY = timedelta(days=1)


def read_requests(spark: SparkSession, lake: str) -> DataFrame:
    return read_or_empty(spark, f"{lake}/fx_requests", spark.createDataFrame([], REQUESTS).schema)


def read_caught_up_rates(spark: SparkSession, lake: str) -> DataFrame:
    """Rates of all runs that succeeded."""
    stored = read_or_empty(spark, f"{lake}/fx_caught_up", spark.createDataFrame([], RATES).schema)
    return stored.join(read_requests(spark, lake).select("landing").distinct(), "landing", "left_semi").drop("landing")


def catch_up(feed: DataFrame, lake: str, run_dates: Sequence[date]) -> None:
    """Carry out the runs of ``run_dates`` that are later than the last one logged.

    A run requests every date after the watermark up to its own.  A date without
    a response fails the first run that asks for it and counts as unpublished
    afterwards.  A run with a failed date lands nothing and leaves the
    watermark, so that the next one asks for its dates again.
    """
    spark = feed.sparkSession
    runs = read_requests(spark, lake).groupBy("run_date").agg(F.bool_or(F.col("outcome") == "failed").alias("failed"))
    past = runs.agg(
        F.min("run_date").alias("first"), F.max("run_date").alias("last"),
        F.max(F.when(~F.col("failed"), F.col("run_date"))).alias("good"),
    ).first()
    due = sorted(d for d in set(run_dates) if past["last"] is None or d > past["last"])
    if not due:
        return
    asked_until = [past["last"] or due[0] - DAY, *due[:-1]]
    answers = daily_responses(feed).select("requested_date").distinct().withColumn("answered", F.lit(True))
    unasked = spark.createDataFrame(list(zip(due, asked_until)), "run_date date, asked_until date").select(
        "run_date", F.explode(F.sequence(F.date_add("asked_until", 1), "run_date")).alias("requested_date"))
    failed = {r["run_date"] for r in unasked.join(answers, "requested_date", "left_anti").select("run_date").distinct().collect()}

    watermark, spans = past["good"] or (past["first"] or due[0]) - DAY, []
    for run, until in zip(due, asked_until):
        spans.append((run, until, watermark, run in failed))
        if run not in failed:
            watermark = run
    rates, landing = ingest_daily_rates(feed), uuid.uuid4().hex
    counts = rates.groupBy(F.col("rate_date").alias("requested_date")).agg(F.count("*").alias("rates"))
    outcome = (
        F.when(F.col("answered").isNull() & (F.col("requested_date") > F.col("asked_until")), "failed")
        .when(F.col("rates").isNull(), "absent").when(F.col("run_failed"), "discarded").otherwise("landed")
    )
    requests = (
        spark.createDataFrame(spans, "run_date date, asked_until date, watermark date, run_failed boolean")
        .withColumn("requested_date", F.explode(F.sequence(F.date_add("watermark", 1), "run_date")))
        .join(answers, "requested_date", "left").join(counts, "requested_date", "left")
        .withColumn("outcome", outcome)
        .select("run_date", "requested_date", "outcome",
                F.when(F.col("outcome") == "landed", F.col("rates")).otherwise(0).alias("rates_landed"),
                F.lit(landing).alias("landing"))
    )
    landed = requests.where("outcome = 'landed'").select(F.col("requested_date").alias("rate_date"))
    rates.join(landed, "rate_date", "left_semi").write.parquet(f"{lake}/fx_caught_up/landing={landing}")
    # One file, so that the log of a call appears as a whole; it has a row per run and date.
    requests.coalesce(1).write.mode("append").parquet(f"{lake}/fx_requests")


def catch_up_fx_rates(spark: SparkSession, root: str, lake: str | None = None,
                      first: date = date(2025, 1, 6), last: date = date(2026, 6, 29)) -> DataFrame:
    """Every date that weekly runs from ``first`` to ``last`` requested, and what became of it."""
    lake = lake or fresh_lake(spark)
    weeks = (last - first).days // 7 + 1
    catch_up(feed_files(spark, root, FX_DAILY_PREFIX), lake, [first + 7 * i * DAY for i in range(weeks)])
    return read_requests(spark, lake).drop("landing")
