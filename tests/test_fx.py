from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.fx import berlin_16h, convert, daily_rates, publication_schedule


def test_publication_instants(spark):
    df = spark.createDataFrame([(date(2026, 3, 27),), (date(2026, 10, 25),), (date(2026, 3, 29),), (date(2026, 10, 23),)],
                               "d date")
    got = [r.p for r in df.select(berlin_16h(F.col("d")).alias("p")).collect()]
    assert got == [datetime(2026, 3, 27, 15), datetime(2026, 10, 25, 15), datetime(2026, 3, 29, 14), datetime(2026, 10, 23, 14)]


def _rates(spark):
    rows = [
        (date(2026, 7, 23), "USD", Decimal("1.10000000")),  # Thursday
        (date(2026, 7, 24), "USD", Decimal("1.20000000")),  # Friday
        (date(2026, 7, 27), "USD", Decimal("1.25000000")),  # Monday
        (date(2026, 7, 27), "GBP", Decimal("0.80000000")),
    ]
    return spark.createDataFrame(rows, "rate_date date, quote_currency string, rate decimal(18,8)")


def test_conversion_flags(spark):
    sched = publication_schedule(_rates(spark))
    facts = spark.createDataFrame(
        [
            (1, Decimal("110.0000"), "USD", datetime(2026, 7, 23, 13, 0)),   # before first publication: missing
            (2, Decimal("110.0000"), "USD", datetime(2026, 7, 23, 16, 0)),   # same-day rate
            (3, Decimal("120.0000"), "USD", datetime(2026, 7, 25, 10, 0)),   # Saturday: carried Friday's
            (4, Decimal("125.0000"), "USD", datetime(2026, 7, 27, 13, 59)),  # Monday before 14:00 UTC publication: carried
            (5, Decimal("125.0000"), "USD", datetime(2026, 7, 29, 9, 0)),    # after next publication: provisional
            (6, Decimal("10.0000"), "EUR", datetime(2026, 7, 25, 10, 0)),
            (7, Decimal("10.0000"), "CHF", datetime(2026, 7, 25, 10, 0)),    # no rates at all
            (8, Decimal("-8.0000"), "GBP", datetime(2026, 7, 27, 14, 0)),    # exactly at publication
        ],
        "id int, amount decimal(18,4), ccy string, at timestamp",
    )
    out = {r.id: r for r in convert(facts, sched, "amount", "ccy", "at").collect()}
    assert out[1].is_fx_missing and out[1].amount_eur is None and out[1].fx_rate is None
    assert out[2].amount_eur == Decimal("100.0000") and not out[2].is_fx_carried
    assert out[3].amount_eur == Decimal("100.0000") and out[3].is_fx_carried and out[3].fx_rate_date == date(2026, 7, 24)
    assert out[4].fx_rate == Decimal("1.20000000") and out[4].is_fx_carried
    assert out[5].fx_rate == Decimal("1.25000000") and out[5].is_fx_provisional
    assert out[6].fx_rate == Decimal("1") and out[6].fx_rate_date is None and not out[6].is_fx_carried
    assert out[6].amount_eur == Decimal("10.0000")
    assert out[7].is_fx_missing and not out[7].is_fx_provisional
    assert out[8].amount_eur == Decimal("-10.0000") and not out[8].is_fx_carried
    assert len(out) == 8


def test_daily_rates_fill_every_day(spark):
    sched = publication_schedule(_rates(spark))
    days = daily_rates(sched, date(2026, 7, 30)).where("quote_currency = 'USD'").orderBy("rate_day").collect()
    assert [r.rate_day.day for r in days] == list(range(23, 31))
    assert [r.rate_date.day for r in days] == [23, 24, 24, 24, 27, 27, 27, 27]
