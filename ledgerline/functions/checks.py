"""Small scalar rules: strict casts, IBAN mod-97, dates and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_INTEGER = r"\A-?[0-9]+\z"
PLAIN_DECIMAL4 = r"\A-?[0-9]+(\.[0-9]{1,4})?\z"
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(col: Column) -> Column:
    """A real YYYY-MM-DD date, else null (no trimming, no guessing)."""
    return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def strict_decimal(col: Column, pattern: str, target: str) -> Column:
    """A plain decimal matching ``pattern`` cast to ``target``, else null."""
    return F.when(col.rlike(pattern), col.try_cast(target))


def iban_mod97_valid(col: Column) -> Column:
    """True when the IBAN passes the ISO 7064 mod-97 check.

    The first four characters move to the end, letters A-Z become 10-35, and
    the remainder of the resulting number mod 97 must be 1.  The remainder is
    folded digit by digit, so numbers of any length stay exact.
    """
    moved = F.concat(F.substring(col, 5, 2**31 - 1), F.substring(col, 1, 4))
    chars = F.split(moved, "")
    digits = F.array_join(
        F.transform(
            chars,
            lambda c: F.when(c.rlike("^[0-9]$"), c).otherwise(
                (F.ascii(c) - F.lit(55)).cast("string")
            ),
        ),
        "",
    )
    remainder = F.aggregate(
        F.split(digits, ""),
        F.lit(0),
        lambda acc, d: (acc * 10 + d.cast("int")) % 97,
    )
    well_formed = moved.rlike(r"\A[0-9A-Z]+\z")
    return F.when(col.isNull(), None).otherwise(well_formed & (remainder == 1))


def add_years_clamped(anchor: Column, years: Column | int) -> Column:
    """anchor plus whole years; 29 February falls to 28 February."""
    n = F.lit(years) if isinstance(years, int) else years
    return F.add_months(anchor, n * 12)


def whole_years_between(start: Column, end: Column) -> Column:
    """Completed years from start to end, anniversaries of 29 Feb on 28 Feb."""
    years = F.year(end) - F.year(start)
    anniversary = F.add_months(start, years * 12)
    return F.when(anniversary > end, years - 1).otherwise(years)


def band_label(lo: Column, hi: Column) -> Column:
    return F.when(hi.isNull(), F.format_string("[%d,)", lo)).otherwise(
        F.format_string("[%d,%d)", lo, hi)
    )


def month_start(ts: Column) -> Column:
    return F.trunc(ts, "month")


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


STRICT_PATTERNS = {
    "int": PLAIN_INTEGER, "bigint": PLAIN_INTEGER, "smallint": PLAIN_INTEGER,
    "date": ISO_DATE,
    "boolean": r"\A(true|false)\z",
    "timestamp": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z",
}


def strict_cast(col: Column, target: str, null_markers: tuple[str, ...] = ("",)) -> Column:
    """A string cast to ``target`` with no trimming or guessing; null when it does not fit.

    Plain integers and decimals (at most the target's scale), real
    YYYY-MM-DD dates, timestamps with an offset and true/false are
    accepted; empty text and the given markers are null.  ``try_cast``
    alone accepts padding, exponents and offset-less times, so an anchored
    pattern guards it.
    """
    t = target.replace(" ", "").lower()
    if t.startswith("decimal"):
        scale = int(t.split(",")[1].rstrip(")"))
        pattern = r"\A-?[0-9]+(\.[0-9]{1,%d})?\z" % scale if scale else PLAIN_INTEGER
    else:
        pattern = STRICT_PATTERNS.get(t)
    cast = F.when(col.rlike(pattern), col.try_cast(target)) if pattern else col.try_cast(target)
    return F.when(col.isin(*null_markers), F.lit(None).cast(target)).otherwise(cast)


def strict_cast_refused(col: Column, target: str, null_markers: tuple[str, ...] = ("",)) -> Column:
    """True when a non-null, non-marker value does not cast strictly."""
    return col.isNotNull() & ~col.isin(*null_markers) & strict_cast(col, target, null_markers).isNull()
