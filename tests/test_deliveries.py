"""Batches with schemas of their own, on rows made up for the test."""

from datetime import datetime

from ledgerline.sources.deliveries import batch_outcomes, ingest_deliveries
from ledgerline.sources.extracts import AUDIT_COLUMNS, EXTRACTS, declared_type


def delivered(spark, scratch, batch, keys, **types):
    """One batch of card holders, its columns typed as declared or as ``types`` says (None: left out)."""
    seen, extract = datetime(2025, 3, 1), EXTRACTS["holder_log"]
    columns = {name: declared_type(name) for name in (*extract.columns, *AUDIT_COLUMNS)} | types
    values = {"updated_at": seen, "created_at": seen, "_ingested_at": seen, "is_deleted": False, "_batch_id": batch, "holder_role_code": "primary"}
    rows = [
        tuple((str if kind == "string" else int)(k) if name.endswith("_id") and name != "_batch_id" else values.get(name)
              for name, kind in columns.items() if kind)
        for k in keys
    ]
    folder = f"{scratch}/{batch}-{len(types)}"
    spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in columns.items() if k)).write.parquet(folder)
    return folder


def test_only_the_drifting_batch_fails(spark, scratch):
    name = "account_holders-202503{}T020000-01".format
    batches = {
        name("01"): delivered(spark, scratch, name("01"), [1, 2, 2]),
        name("02"): delivered(spark, scratch, name("02"), [3], note="string"),
        name("03"): delivered(spark, scratch, name("03"), [4], account_holder_id="string", created_at=None),
    }
    ingest_deliveries(spark, {"holder_log": batches}, f"{scratch}/lake", "k")
    found = {r["batch_id"]: tuple(r)[2:] for r in batch_outcomes(spark, f"{scratch}/lake").collect()}
    assert found == {
        name("01"): ([], "landed", 2, 1), name("02"): (["additive:note"], "landed", 1, 0),
        name("03"): (["removed:created_at", "type_changed:account_holder_id"], "failed", 0, 0),
    }
    assert "note" not in spark.read.parquet(f"{scratch}/lake/bronze/account_holders").columns

    # The failed batch comes again as declared; the others are not read again.
    again = {**batches, name("01"): f"{scratch}/gone", name("03"): delivered(spark, scratch, name("03"), [4])}
    ingest_deliveries(spark, {"holder_log": again}, f"{scratch}/lake", "k")
    outcomes = {r["batch_id"]: r["outcome"] for r in batch_outcomes(spark, f"{scratch}/lake").collect()}
    assert outcomes == dict.fromkeys(batches, "landed")
