"""The inbound feed file listing and helpers shared by the feed readers.

``feed_files`` holds one row per delivered object (path, modified_at, length,
content).  Four feeds are recognised by their path prefix: card clearing
CSV files, daily and historical euro reference rates, sanctions list
versions as JSON lines, and macroeconomic series vintages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.extracts import read_table

CLEARING_PREFIX = "inbound/clearing/"
FX_DAILY_PREFIX = "inbound/fx/daily/"
FX_HISTORY_PREFIX = "inbound/fx/history/"
SANCTIONS_PREFIX = "inbound/sanctions/"
MACRO_PREFIX = "inbound/macro/"


def feed_files(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """The feed listing, optionally only the paths under ``prefix``.

    The prefix filter is a ``startswith`` on the path, which Parquet receives
    as a pushed-down string filter.
    """
    df = read_table(spark, root, "feed_files")
    if prefix:
        df = df.where(F.col("path").startswith(prefix))
    return df


def text_of(content: Column | str = "content") -> Column:
    """Content bytes as text; invalid UTF-8 sequences become replacement characters."""
    col = F.col(content) if isinstance(content, str) else content
    return F.make_valid_utf8(col.cast("string"))


def is_utf8(content: Column | str = "content") -> Column:
    col = F.col(content) if isinstance(content, str) else content
    return F.is_valid_utf8(col.cast("string"))


def json_number_text(value: Column, max_scale: int) -> Column:
    """Exact decimal text of a JSON number held in a variant, else null.

    Spark's variant keeps a JSON number's digits as a decimal, so its text
    is the number as written, never passed through binary floating point.
    Strings, scientific notation and numbers with more than ``max_scale``
    decimals give null.
    """
    kind = F.schema_of_variant(value)
    text = value.cast("string")
    numeric = kind.rlike(r"^(DECIMAL\(\d+,\d+\)|BIGINT|INT|SMALLINT|TINYINT)$")
    plain = text.rlike(r"\A-?[0-9]+(\.[0-9]{1,%d})?\z" % max_scale)
    return F.when(numeric & plain, text)
