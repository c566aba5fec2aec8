"""Clearing files tried again under a newer contract, and landed in parts.  All files are made up for the test."""

from datetime import datetime

import pytest

from ledgerline.plans.streams import file_records
from ledgerline.streaming.clearing import FREE_ORDER, committed, land_clearing, parked, retry_parked, stream_in_parts
from tests.test_clearing import COLS_1, D1, D2, _feed, _file, _files

REORDERED = COLS_1.replace("network,card_reference", "card_reference,network")


def outcomes(rows):
    return {(r["path"].rsplit("/", 1)[1], r["outcome"], r["reason"], r["records_landed"]) for r in rows}


def test_parked_files_are_tried_once_per_contract(spark, scratch):
    # Two files of one declaration, both with their columns in another order: the earlier one lands on the retry.
    rival = _file("H,PROC1,2025-03-07,01,1,2025-03-07T05:00:00Z,1", REORDERED, [D1, D2], "Z,2")
    # One whose declaration landed at the first attempt.
    taken = _file("H,PROC1,2025-03-02,01,1,2025-03-02T05:00:00Z,1", REORDERED, [D1], "Z,1")
    files = [*_files(), ("inbound/clearing/x/RIVAL.csv", datetime(2025, 3, 8), rival), ("inbound/clearing/x/RIVAL_COPY.csv", datetime(2025, 3, 9), rival),
             ("inbound/clearing/x/TAKEN.csv", datetime(2025, 3, 1), taken)]
    feed = _feed(spark, files)
    first = land_clearing(spark, feed, scratch, "k", "first")
    assert parked(first).count() == 7
    before = committed(spark, scratch, "clearing_records").count()

    second = retry_parked(spark, feed, scratch, "k", "second", FREE_ORDER)
    assert outcomes(second.collect()) == {
        ("CLR_20250302_01_P000_B.csv", "refused", "declaration", 0), ("CLR_20250304_01_P000.csv", "refused", "encoding", 0),
        ("CLR_20250305_01_P000.csv", "refused", "count", 0), ("CLR_20250306_01_P000.csv", "refused", "end", 0),
        ("CLR_20250307_01_P000.csv", "new", None, 1), ("RIVAL.csv", "refused", "declaration", 0), ("TAKEN.csv", "refused", "declaration", 0),
    }
    landed = committed(spark, scratch, "clearing_records")
    assert landed.count() == before + 1
    # Fields follow the layout, whatever the column line says.
    assert [r["network"] for r in landed.where("run = 'second'").collect()] == ["visa"]
    assert committed(spark, scratch, "clearing_ledger").where("run = 'second'").count() == 1

    assert retry_parked(spark, feed, scratch, "k", "third", FREE_ORDER) is None
    assert retry_parked(spark, feed, scratch, "k", "fourth", FREE_ORDER + 1).count() == 6
    assert land_clearing(spark, feed, scratch, "k", "fifth").count() == 0


def test_new_bytes_under_a_known_path_are_judged(spark, scratch):
    path, header = "inbound/clearing/x/A.csv", "H,PROC1,2025-03-0{},01,1,2025-03-02T05:00:00Z,1"
    land_clearing(spark, _feed(spark, [(path, datetime(2025, 3, 2), _file(header.format(2), COLS_1, [D1], "Z,1"))]), scratch, "k", "one")
    again = [(path, datetime(2025, 3, 3), _file(header.format(3), COLS_1, [D2], "Z,1"))]
    assert outcomes(land_clearing(spark, _feed(spark, again), scratch, "k", "two").collect()) == {("A.csv", "new", None, 1)}
    assert land_clearing(spark, _feed(spark, again), scratch, "k", "three").count() == 0


@pytest.mark.parametrize("parts", [1, 3, 9])
def test_stream_agrees_wherever_it_is_cut(spark, scratch, parts):
    feed = _feed(spark, _files())
    land_clearing(spark, feed, f"{scratch}/batch", "k", "batch")
    stream_in_parts(spark, feed, scratch, f"{scratch}/stream", parts, "k")
    batch, stream = (sorted(map(tuple, file_records(spark, f"{scratch}/{side}", side).collect())) for side in ("batch", "stream"))
    assert len(batch) == 9 and batch == stream
    assert committed(spark, f"{scratch}/stream", "clearing_sightings").select("run").distinct().count() == parts
