"""Stored settlements and payloads against what was landed.  All records are made up for the test."""

import pytest

from ledgerline.plans.clearing import clearing_fidelity, revision_problems


def _records(spark, rows):
    schema = ("path string, line_number int, settlement_date date, file_sequence int, revision int, clearing_date date, "
              "settlement_amount decimal(18,4)")
    values = ", ".join(
        f"('{p}', {n}, DATE'2025-03-02', {seq}, {rev}, DATE'{cleared}', {amount})" for p, n, seq, rev, cleared, amount in rows)
    names = ", ".join(c.split()[0] for c in schema.split(", "))
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({names})").to(spark.createDataFrame([], schema).schema)


@pytest.fixture(scope="module")
def landed(spark):
    return _records(spark, [
        ("a", 4, 1, 1, "2025-03-01", 5), ("b", 4, 1, 2, "2025-03-01", 6), ("b", 5, 1, 2, "2025-03-01", 7),
        ("c", 4, 2, 1, "2025-03-01", 8),
    ])


def test_settlements_of_the_winning_revision_pass(spark, landed):
    silver = landed.where("path <> 'a'")
    assert revision_problems(landed, landed.limit(0), silver, landed.limit(0)).count() == 0


def test_every_departure_of_stored_settlements_is_reported(spark, landed):
    # Silver kept the beaten file, lost a record of the winner and all of sequence 2.
    silver = landed.where("path = 'a' OR line_number = 5")
    found = {(r.problem, r.file_sequence, r.path, r.line_number)
             for r in revision_problems(landed, landed.limit(0), silver, landed.limit(0)).collect()}
    assert found == {("missing", 1, "b", 4), ("missing", 2, "c", 4), ("extra", 1, "a", 4), ("lost_sequence", 2, None, None)}
    # Two files claim one revision, and one of their records settles late.
    twice = landed.union(_records(spark, [("d", 4, 2, 1, "2025-02-27", 9)]))
    found = {(r.problem, r.file_sequence, r.path) for r in revision_problems(
        twice, twice.limit(0), twice.where("path <> 'a'"), twice.limit(0)).collect()}
    assert found == {("split", 2, None), ("wrong_lag", 2, "d")}


def test_a_landed_record_that_left_its_payload_is_counted(spark):
    payloads = spark.sql("""
        SELECT 'a' AS path, n AS line_number, array('record_type', 'transaction_reference', 'transaction_date', 'clearing_date',
          'network', 'card_reference', 'merchant_category_code', 'presentment', 'settlement_currency', 'settlement_amount') AS columns,
          'D,R1,2025-03-01,2025-03-01,visa,tok,,first,EUR,12.50' AS payload FROM VALUES (1), (2), (3) AS t(n)""")
    records = spark.sql("""
        SELECT 'a' AS path, n AS line_number, 'R1' AS transaction_reference, DATE'2025-03-01' AS transaction_date,
          DATE'2025-03-01' AS clearing_date, 'visa' AS network, 'tok' AS card_token, CAST(NULL AS STRING) AS merchant_category_code,
          'first' AS presentment, 'EUR' AS settlement_currency, CAST(amount AS DECIMAL(18,4)) AS settlement_amount
        FROM VALUES (1, 12.5), (2, 12.6), (4, 12.5) AS t(n, amount)""")
    assert sorted(r.agrees for r in clearing_fidelity(records, payloads).collect()) == [False, False, True]
