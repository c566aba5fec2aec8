"""Rows read per source day against what the source says changed on it.  The rows are made up for the test."""

from datetime import date, datetime

from ledgerline.plans.operations import reconcile_source_days


def test_only_batches_that_read_the_whole_day_count(spark):
    rows = [
        (1, datetime(2025, 1, 1, 9), "t-1"), (2, datetime(2025, 1, 1, 10), "t-1"),
        # The window of t-2 opened on 1 January at 10:00: its row of that day is read again, not landed twice.
        (2, datetime(2025, 1, 1, 10), "t-2"), (3, datetime(2025, 1, 2, 8), "t-2"), (4, datetime(2025, 1, 2, 9), "t-2"),
        # A change of 2 January that arrives a day late is missing from the batch that covered the day.
        (5, datetime(2025, 1, 2, 7), "t-3"), (6, datetime(2025, 1, 3, 7), "t-3"),
        (None, datetime(2025, 1, 3, 8), "t-3"),
    ]
    df = spark.createDataFrame(rows, "id bigint, updated_at timestamp, _batch_id string")
    found = {r.source_day: (r.claimed, r.landed, r.reread_rows, r.difference)
             for r in reconcile_source_days(df, "id", "things").collect()}
    assert found == {
        date(2025, 1, 1): (2, 2, 1, 0),
        date(2025, 1, 2): (3, 2, 1, -1),
        date(2025, 1, 3): (1, 2, 0, 1),
    }
