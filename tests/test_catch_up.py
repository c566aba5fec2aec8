"""Rates requested since the last good run.  The responses are made up for the test."""

import json
from datetime import date, datetime

from ledgerline.plans.catch_up import catch_up, read_caught_up_rates, read_requests

FEED = "path string, modified_at timestamp, length bigint, content binary"


def response(requested, served=None, rates=2):
    body = {"amount": 1.0, "base": "EUR", "date": str(served or requested), "rates": dict(list({"USD": 1.1, "CHF": 0.95}.items())[:rates])}
    return f"inbound/fx/daily/requested={requested}/response.json", datetime(2025, 1, 1), 1, json.dumps(body).encode()


def day(number):
    return date(2025, 1, number)


def outcomes(spark, lake, run):
    rows = read_requests(spark, lake).where(f"run_date = '{run}'").collect()
    return {r.requested_date.day: (r.outcome, r.rates_landed) for r in rows}


def test_one_failed_date_discards_the_interval_and_the_next_run_asks_again(spark, scratch):
    # No response for the 9th; that of the 8th serves an earlier date; one rate only on the 12th.
    files = [response(day(n)) for n in (6, 7, 10, 11, 13, 14, 15)] + [response(day(8), day(7)), response(day(12), rates=1)]
    feed = spark.createDataFrame(files + files[:2], FEED)
    catch_up(feed, scratch, [day(6), day(10), day(13)])
    assert outcomes(spark, scratch, day(6)) == {6: ("landed", 2)}
    assert outcomes(spark, scratch, day(10)) == {7: ("discarded", 0), 8: ("absent", 0), 9: ("failed", 0), 10: ("discarded", 0)}
    assert outcomes(spark, scratch, day(13)) == {
        7: ("landed", 2), 8: ("absent", 0), 9: ("absent", 0), 10: ("landed", 2), 11: ("landed", 2), 12: ("landed", 1), 13: ("landed", 2)}
    catch_up(feed, scratch, [day(13), day(15)])
    assert outcomes(spark, scratch, day(15)) == {14: ("landed", 2), 15: ("landed", 2)}
    landed = [(r.rate_date.day, r.quote_currency) for r in read_caught_up_rates(spark, scratch).collect()]
    assert len(landed) == len(set(landed)) == 15


def test_runs_one_by_one_equal_runs_together(spark, tmp_path):
    feed = spark.createDataFrame([response(day(n)) for n in (7, 8, 10, 11, 14, 15, 16)], FEED)
    runs = [day(n) for n in (6, 8, 10, 11, 16)]
    catch_up(feed, f"{tmp_path}/together", runs)
    for run in runs:
        catch_up(feed, f"{tmp_path}/single", [run])
    together, single = (sorted(tuple(r) for r in read_requests(spark, f"{tmp_path}/{name}").drop("landing").collect()) for name in ("together", "single"))
    assert together == single and len(together) > 11
    # The first run failed, so the second asks for its date again.
    assert outcomes(spark, f"{tmp_path}/single", day(8)) == {6: ("absent", 0), 7: ("landed", 2), 8: ("landed", 2)}


def test_nothing_due_changes_nothing(spark, scratch):
    feed = spark.createDataFrame([], FEED)
    catch_up(feed, scratch, [])
    assert read_requests(spark, scratch).count() == read_caught_up_rates(spark, scratch).count() == 0
