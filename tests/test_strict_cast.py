from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.checks import strict_cast, strict_cast_refused


def _cast(spark, values, target):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [(r.c, r.bad) for r in df.select(strict_cast(F.col("v"), target).alias("c"),
                                            strict_cast_refused(F.col("v"), target).alias("bad")).collect()]


def test_accepted_values(spark):
    assert _cast(spark, ["12.3400", "-4.5000", ""], "decimal(18,4)") == [
        (Decimal("12.3400"), False), (Decimal("-4.5000"), False), (None, False)]
    assert _cast(spark, ["07"], "int") == [(7, False)]
    from datetime import date
    assert _cast(spark, ["2026-08-03"], "date") == [(date(2026, 8, 3), False)]


def test_refused_values(spark):
    refused = _cast(spark, ["12.3400EUR", "12,34", "1e3", " 12 ", "1.23456"], "decimal(18,4)")
    assert all(bad and c is None for c, bad in refused)
    assert all(bad for _, bad in _cast(spark, ["2026-13-05", "2026-02-30", "05/08/2026", "2026-7-1"], "date"))
    assert all(bad for _, bad in _cast(spark, ["7.0", "yes"], "int"))
    assert all(bad for _, bad in _cast(spark, ["yes", "TRUE"], "boolean"))
    assert all(bad for _, bad in _cast(spark, ["2026-08-03T10:00:00"], "timestamp"))
    assert not any(bad for _, bad in _cast(spark, ["2026-08-03T10:00:00Z", "2026-08-03T10:00:00+02:00"], "timestamp"))
