import hashlib
import hmac
import random
import unicodedata
from types import SimpleNamespace

import pytest
from ledgerline.functions.tokens import DEVELOPMENT_KEY, is_token, token, token_key
from ledgerline.session import shared_dir


def _python_norm(s):
    d = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    return " ".join(d.upper().replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\f", " ").split(" ")).strip()


def test_tokens_equal_python_hmac(spark):
    # Made-up values and key, for the test only.
    key = "a-test-key-not-a-real-secret"
    values = ["alice@example.org", "DE89370400440532013000", "Łódź", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(token("v", key).alias("t")).collect()]
    want = [hmac.new(key.encode(), v.encode("utf-8"), hashlib.sha256).hexdigest()[:32] if v is not None else None
            for v in values]
    assert got == want
    assert all(r.ok for r in df.select(is_token(token("v", key)).alias("ok")).where("v is not null").collect())


def test_long_key_is_hashed_first(spark):
    key = "k" * 100
    df = spark.createDataFrame([("x",)], "v string")
    got = df.select(token("v", key).alias("t")).first().t
    assert got == hmac.new(key.encode(), b"x", hashlib.sha256).hexdigest()[:32]


def test_blank_key_is_refused():
    import pytest

    from ledgerline.functions.tokens import token_key

    with pytest.raises(ValueError):
        token_key(None, "   ")


def test_cluster_needs_a_key_of_its_own(spark, monkeypatch):
    class Session:
        """Stands for a session on a cluster."""

        sparkContext = SimpleNamespace(master="yarn")

        def __init__(self, settings):
            self.conf = settings

    assert token_key(Session({"ledgerline.token.key": "own"})) == "own"

    shared_dir(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    first, second = spark.newSession(), spark.newSession()
    made = token_key(first)
    assert len(made) == 64 and made != DEVELOPMENT_KEY
    assert token_key(first) == token_key(second) == made
