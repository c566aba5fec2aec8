"""Each job with reference SQL is compared with that SQL run by DuckDB over the same tables."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from ledgerline.plans import REFERENCE_SQL

# The odd copy of the tables carries nulls, repeated rows and repeated keys; more scales can be named.
SCALES = os.environ.get("REFERENCE_SQL_SCALES", "odd").split(",")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v).normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    job, sql = REFERENCE_SQL[name]
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, folder).collect())
    want = _duck(folder, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
