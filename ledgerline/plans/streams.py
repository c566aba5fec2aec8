"""Streaming jobs run to completion over the stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.tokens import token_key
from ledgerline.plans import sqltext as _sql
from ledgerline.plans.schema import declared
from ledgerline.session import shared_dir
from ledgerline.sources.extracts import read_table, table_path
from ledgerline.sources.feeds import CLEARING_PREFIX, feed_files
from ledgerline.streaming.clearing import (
    LANDED_RECORD_COLUMNS, committed, land_clearing, landed_records_table, run_clearing_stream, stream_in_parts,
)
from ledgerline.streaming.upsert import latest_table, run_upsert_stream


def _work(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def upsert_latest_transactions(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Keyed latest-state transactions maintained by streaming the extract."""
    work = work or _work(spark, "upsert")
    schema = read_table(spark, root, "txn_log").schema
    run_upsert_stream(spark, table_path(root, "txn_log") + "*", schema, f"{work}/table", f"{work}/checkpoint",
                      "transaction_id")
    out = latest_table(spark, f"{work}/table").select(
        "transaction_id", "account_id", "transaction_status_code", "transaction_amount",
        "transaction_currency_code", "booked_at", "updated_at", F.col("_batch_id").alias("batch_id"),
    )
    return declared(
        out,
        "transaction_id bigint, account_id bigint, transaction_status_code string, transaction_amount decimal(18,4), "
        "transaction_currency_code string, booked_at timestamp, updated_at timestamp, batch_id string",
    )


def stream_clearing_files(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Clearing detail records landed by the file stream, each once."""
    work = work or _work(spark, "clearing-stream")
    schema = read_table(spark, root, "feed_files").schema
    run_clearing_stream(spark, table_path(root, "feed_files") + "*", schema, f"{work}/lake", f"{work}/checkpoint")
    out = landed_records_table(spark, f"{work}/lake").select(*LANDED_RECORD_COLUMNS)
    return declared(
        out,
        "path string, line_number int, settlement_date date, file_sequence int, revision int, "
        "transaction_reference string, transaction_date date, clearing_date date, network string, "
        "card_token string, merchant_category_code string, presentment string, settlement_currency string, "
        "settlement_amount decimal(18,4)",
    )


def file_records(spark: SparkSession, lake: str, side: str) -> DataFrame:
    """Outcome, reason and stored detail records of every clearing path that a lake has sighted, named after ``side``."""
    stored = committed(spark, lake, "clearing_records").groupBy("path").agg(F.count("*").alias("_records"))
    return committed(spark, lake, "clearing_sightings").join(stored, "path", "left").select(
        "path", F.col("outcome").alias(f"{side}_outcome"), F.col("reason").alias(f"{side}_reason"),
        F.coalesce("_records", F.lit(0)).cast("bigint").alias(f"{side}_records_landed"))


def ingest_clearing_files_stream_equivalence(spark: SparkSession, root: str, parts: int = 4, work: str | None = None) -> DataFrame:
    """Land the clearing files once as a batch and once as a stream that is stopped and restarted; compare them per path."""
    work, key = work or _work(spark, "clearing-equivalence"), token_key(spark)
    feed = feed_files(spark, root, CLEARING_PREFIX)
    land_clearing(spark, feed, f"{work}/batch", key, "batch")
    stream_in_parts(spark, feed, work, f"{work}/stream", parts, key)
    both = file_records(spark, f"{work}/batch", "batch").join(file_records(spark, f"{work}/stream", "stream"), "path", "full")
    count = [F.coalesce(f"{side}_records_landed", F.lit(0)).cast("bigint") for side in ("batch", "stream")]
    same = F.col("batch_outcome").eqNullSafe(F.col("stream_outcome")) & F.col("batch_reason").eqNullSafe(F.col("stream_reason"))
    return declared(
        both.select("path", "batch_outcome", "stream_outcome", "batch_reason", "stream_reason", count[0].alias("batch_records_landed"),
                    count[1].alias("stream_records_landed"), (same & (count[0] == count[1])).alias("agrees")),
        "path string, batch_outcome string, stream_outcome string, batch_reason string, stream_reason string, "
        "batch_records_landed bigint, stream_records_landed bigint, agrees boolean")


# Reference SQL (DuckDB): what the streams converge to.

LATEST_TRANSACTIONS_SQL = f"""
SELECT transaction_id, account_id, transaction_status_code, transaction_amount, transaction_currency_code, booked_at,
       updated_at, _batch_id
FROM {_sql.latest('txn_log', 'transaction_id')}
"""

STREAMED_RECORDS_SQL = f"""
WITH {_sql.CLEARING_CTE}
SELECT path, line_number, settlement_date, file_sequence, revision, transaction_reference, transaction_date, clearing_date,
       network, card_token, merchant_category_code, presentment, settlement_currency, settlement_amount
FROM clearing_landed
"""
