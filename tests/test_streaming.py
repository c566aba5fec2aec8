"""Streams over inputs built in the test, stopped and restarted from their checkpoints."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from ledgerline.operators.history import latest_state
from ledgerline.streaming.clearing import landed_records_table, run_clearing_stream
from ledgerline.streaming.upsert import latest_table, run_upsert_stream

SCHEMA = "transaction_id long, transaction_status_code string, updated_at timestamp, is_deleted boolean, _batch_id string"


def _t(d, h=0):
    return datetime(2026, 7, d, h)


CHUNKS = [
    [(1, "pending", _t(1), False, "txn-20260702T020000-01"), (2, "pending", _t(1), False, "txn-20260702T020000-01")],
    [(1, "posted", _t(2), False, "txn-20260703T020000-01"), (3, "pending", _t(2), False, "txn-20260703T020000-01")],
    # a late re-read of key 1's older state, and a re-read of the same stamp from a later batch
    [(1, "pending", _t(1), False, "txn-20260704T020000-01"), (1, "settled", _t(2), False, "txn-20260704T020000-02")],
    [(2, "pending", _t(3), True, "txn-20260705T020000-01")],
    # an older row of a deleted key must not bring it back
    [(2, "posted", _t(2), False, "txn-20260706T020000-01"), (3, "posted", _t(4), False, "txn-20260706T020000-01")],
]


def _write_chunks(spark, folder, chunks):
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def test_upsert_survives_restarts(spark, scratch):
    src = f"{scratch}/source"
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    schema = spark.createDataFrame([], SCHEMA).schema
    # First run sees the first two chunks, one file per micro-batch.
    _write_chunks(spark, src, CHUNKS[:2])
    run_upsert_stream(spark, f"{src}/*/*.parquet", schema, table, ck, "transaction_id", max_files_per_trigger=1, buckets=4)
    # The rest arrives; the restart continues from the checkpoint.
    for i, rows in enumerate(CHUNKS[2:], start=2):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{src}/part{i:02d}")
    run_upsert_stream(spark, f"{src}/*/*.parquet", schema, table, ck, "transaction_id", max_files_per_trigger=2, buckets=4)
    got = {(r.transaction_id, r.transaction_status_code, r._batch_id) for r in latest_table(spark, table).collect()}
    everything = spark.createDataFrame([r for c in CHUNKS for r in c], SCHEMA)
    want = {(r.transaction_id, r.transaction_status_code, r._batch_id)
            for r in latest_state(everything, "transaction_id").collect()}
    assert got == want == {(1, "posted", "txn-20260703T020000-01"), (3, "posted", "txn-20260706T020000-01")}
    # A rerun with nothing new changes nothing.
    run_upsert_stream(spark, f"{src}/*/*.parquet", schema, table, ck, "transaction_id", buckets=4)
    assert {(r.transaction_id, r.transaction_status_code) for r in latest_table(spark, table).collect()} == {
        (1, "posted"), (3, "posted")}


def test_clearing_stream_lands_each_file_once(spark, scratch):
    from tests.test_clearing import _feed, _files

    feed = _feed(spark, _files()).orderBy("modified_at")
    rows = feed.collect()
    src = f"{scratch}/feed"
    for i, r in enumerate(rows):
        spark.createDataFrame([r], feed.schema).coalesce(1).write.parquet(f"{src}/f{i:02d}")
    lake, ck = f"{scratch}/lake", f"{scratch}/ck"
    glob = f"{src}/*/*.parquet"
    run_clearing_stream(spark, glob, feed.schema, lake, ck, key="k", max_files_per_trigger=2)
    # Restart with a copy of an already landed file under a new name.
    first = rows[0]
    copy = (first.path.replace(".csv", "_RETRY.csv"), datetime(2025, 12, 1), first.length, first.content)
    spark.createDataFrame([copy], feed.schema).coalesce(1).write.parquet(f"{src}/f99")
    run_clearing_stream(spark, glob, feed.schema, lake, ck, key="k", max_files_per_trigger=3)
    streamed = landed_records_table(spark, lake)
    assert streamed.count() == 4
    assert streamed.groupBy("path", "line_number").count().where("count > 1").count() == 0
    sightings = spark.read.parquet(f"{lake}/clearing_sightings")
    retry = sightings.where(F.col("path").endswith("_RETRY.csv")).first()
    assert retry.outcome == "duplicate_content"
    decl = sightings.where(F.col("path").endswith("_B.csv")).first()
    assert (decl.outcome, decl.reason) == ("refused", "declaration")
    assert os.path.isdir(ck)
