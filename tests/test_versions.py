"""A table read across contract versions, on rows made up for the test."""

from datetime import date

import pytest

from ledgerline.sources.lake import register_feed_batches
from ledgerline.sources.versions import ContractBroken, ContractVersion, land_version, read_evolved

VERSIONS = [
    ContractVersion(3, {"id": "bigint", "_batch_id": "string", "note": "string"}),
    ContractVersion(1, {"id": "string", "_batch_id": "string", "gone": "int"}),
]


def test_versions_are_read_as_one_table(spark, scratch):
    typed = "id bigint, _batch_id string, gone int, note string, contract_version int"
    empty = read_evolved(spark, scratch, "things", VERSIONS)
    assert empty.count() == 0 and dict(empty.dtypes) == dict(spark.createDataFrame([], typed).dtypes)

    old = spark.createDataFrame([("7", "a", 1), ("7", "a", 1), (None, "a", None), ("9", "b", 2)], "id string, _batch_id string, gone int")
    new = spark.createDataFrame([(7, "c", "x"), (8, "d", "y")], "id bigint, _batch_id string, note string")
    land_version(old, scratch, "things", VERSIONS[1])
    land_version(new, scratch, "things", VERSIONS[0])
    assert read_evolved(spark, scratch, "things", VERSIONS).count() == 0

    batches = spark.createDataFrame([("a", date(2025, 1, 1), 3, 0), ("c", date(2025, 1, 2), 1, 0)],
                                    "batch_id string, ingest_date date, rows_landed long, rows_quarantined long")
    register_feed_batches(spark, scratch, "things", batches)
    land_version(new.limit(1), scratch, "things", VERSIONS[0])  # the same batch again
    found = read_evolved(spark, scratch, "things", VERSIONS).select("id", "_batch_id", "gone", "note", "contract_version")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(7, "a", 1, None, 1), (7, "a", 1, None, 1), (None, "a", None, None, 1), (7, "c", None, "x", 3)], key=str)


def test_rows_of_another_version_are_refused(spark, scratch):
    with pytest.raises(ContractBroken, match="id is string, declared bigint; _batch_id is absent"):
        land_version(spark.createDataFrame([("1", "x")], "id string, note string"), scratch, "things", VERSIONS[0])
