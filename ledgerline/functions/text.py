"""Canonical text forms of typed values (for digests and comparisons)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, BooleanType, DataType, DateType, DecimalType, StringType, TimestampNTZType,
    TimestampType,
)

NULL_MARK = "\\N"


def plain_decimal(col: Column, scale: int) -> Column:
    """Decimal text with exactly ``scale`` places and no exponent (12.3400)."""
    unscaled = F.abs(col * F.lit(10 ** scale)).cast("decimal(38,0)").cast("string")
    if scale == 0:
        digits = unscaled
    else:
        padded = F.when(F.length(unscaled) <= scale, F.lpad(unscaled, scale + 1, "0")).otherwise(unscaled)
        n = F.length(padded)
        digits = F.concat(
            padded.substr(F.lit(1), n - scale),
            F.lit("."),
            padded.substr(n - scale + 1, F.lit(scale)),
        )
    return F.when(col < 0, F.concat(F.lit("-"), digits)).otherwise(digits)


def canonical_text(col: Column, dtype: DataType) -> Column:
    """Text of a value: integers plain, decimals at their scale, UTC timestamps
    as YYYY-MM-DD HH:MM:SS.ffffff, dates YYYY-MM-DD, booleans true/false,
    binary as lower-case hex, strings as stored."""
    if isinstance(dtype, DecimalType):
        return plain_decimal(col, dtype.scale)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    if isinstance(dtype, BinaryType):
        return F.lower(F.hex(col))
    if isinstance(dtype, StringType):
        return col
    return col.cast("string")
