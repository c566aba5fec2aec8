"""Exact decimal money arithmetic.

Money is decimal(18,4) and rates decimal(18,8).  ``amount / rate`` rounded
half away from zero to 4 places is computed on integers: the amount in units
of 1e-12 is divided by the rate in units of 1e-8, and a remainder of half the
rate or more adds one.  That never passes through binary floating point and
avoids the intermediate rounding of Spark's decimal division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
RATE = "decimal(18,8)"
TOTAL = "decimal(28,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integral_divide(numerator: Column, denominator: Column) -> Column:
    """Exact truncating integer division (SQL ``div``)."""
    return F.call_function("div", numerator, denominator)


def divide_round4(amount: Column | str, rate: Column | str, result_type: str = MONEY) -> Column:
    """amount / rate, exactly, rounded half away from zero to 4 places.

    ``amount`` may carry up to 4 decimals and ``rate`` up to 8; null in, null out.
    """
    a = (_col(amount).cast("decimal(28,4)") * F.lit(10000)).cast("decimal(38,0)")
    r = (_col(rate).cast("decimal(28,8)") * F.lit(100000000)).cast("decimal(38,0)")
    shifted = (F.abs(a) * F.lit(100000000)).cast("decimal(38,0)")
    whole = integral_divide(shifted, r)
    remainder = shifted - whole * r
    units = whole + F.when(remainder * 2 >= r, 1).otherwise(0)
    signed = F.when(a < 0, -units).otherwise(units)
    return (signed.cast("decimal(38,0)") * F.lit(Decimal("0.0001"))).cast(result_type)


def multiply_round4(x: Column | str, y: Column | str, result_type: str = TOTAL) -> Column:
    """x * y exactly, rounded half away from zero to 4 places.

    Decimal multiplication is exact in Spark while the product fits in 38
    digits; ``round`` on decimals rounds half up, i.e. away from zero.
    """
    return F.round(_col(x) * _col(y), 4).cast(result_type)
