"""Deterministic tokens for personal identifiers.

token(v) is the first 32 lower-case hex characters of HMAC-SHA256 of v's
UTF-8 bytes under a secret key.  It depends on the value alone, so tokens of
the same value join across tables.  HMAC is composed from Spark's built-in
``sha2`` over the inner and outer padded keys, so it runs inside whole-stage
code generation instead of a Python UDF.
"""

from __future__ import annotations

import hashlib
import secrets
import threading

from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import shared_dir

TOKEN_KEY_SETTING = "ledgerline.token.key"
# Key used when a session names none: for development and tests only.
DEVELOPMENT_KEY = "ledgerline-development-key"
TOKEN_PATTERN = r"\A[0-9a-f]{32}\z"

_BLOCK = 64


_KEY_LOCK = threading.Lock()


def token_key(spark: SparkSession | None = None, key: str | None = None) -> str:
    """The tokenisation key: an explicit one, the session's, or on a single machine the development key.

    A cluster session without one uses the key of its shared folder, so that
    real data is never tokenised with a key that anybody can read here.
    """
    if key is None and spark is not None:
        key = spark.conf.get(TOKEN_KEY_SETTING, None)
        if key is None and not spark.sparkContext.master.startswith("local"):
            key = _key_of_folder(spark)
            spark.conf.set(TOKEN_KEY_SETTING, key)
    if key is None:
        key = DEVELOPMENT_KEY
    if not key.strip():
        raise ValueError("the tokenisation key must not be blank")
    return key


def _key_of_folder(spark: SparkSession) -> str:
    """The random key kept in the shared folder, made when first needed.

    Tokens join across all sessions that share the folder.  Should two sessions
    make a key at the same time, the one written first counts.
    """
    folder = f"{shared_dir(spark)}/token-key"

    def kept() -> str | None:
        try:
            rows = spark.read.schema("key string").parquet(folder)
        except AnalysisException:
            return None
        first = rows.orderBy("_metadata.file_modification_time", "key").first()
        return first and first["key"]

    with _KEY_LOCK:
        if not kept():
            made = spark.createDataFrame([(secrets.token_hex(32),)], "key string")
            made.coalesce(1).write.mode("append").parquet(folder)
        return kept()


def _pads(key: str) -> tuple[bytes, bytes]:
    raw = key.encode("utf-8")
    if len(raw) > _BLOCK:
        raw = hashlib.sha256(raw).digest()
    raw = raw.ljust(_BLOCK, b"\0")
    inner = bytes(b ^ 0x36 for b in raw)
    outer = bytes(b ^ 0x5C for b in raw)
    return inner, outer


def token(col: Column | str, key: str) -> Column:
    """HMAC-SHA256 token of a string column; null stays null."""
    value = F.col(col) if isinstance(col, str) else col
    inner, outer = _pads(key)
    inner_hash = F.unhex(F.sha2(F.concat(F.lit(inner), F.encode(value, "UTF-8")), 256))
    return F.substring(F.sha2(F.concat(F.lit(outer), inner_hash), 256), 1, 32)


def is_token(col: Column | str) -> Column:
    """True when a value is exactly 32 characters of 0-9 and a-f."""
    value = F.col(col) if isinstance(col, str) else col
    return value.rlike(TOKEN_PATTERN)
