import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ledgerline.operators.history import (
    END_OF_TIME,
    START_OF_TIME,
    latest_state,
    observed_intervals,
    scd2,
    winning_revision,
)


START = datetime(2024, 3, 1)


def jul(day):
    return datetime(2026, 7, day)


def _random_observations(seed, keys=40):
    """Made-up reads of accounts: labels and balances that change or not, deletes, returns and repeated reads."""
    rng, rows = random.Random(seed), []
    for key in range(keys):
        for hour in sorted(rng.sample(range(200), rng.randint(1, 8))):
            state = (rng.choice(["north", "south", None]), rng.randint(1, 2), rng.random() < 0.25)
            for read in range(rng.choice([1, 1, 2])):
                label, balance, deleted = state
                rows.append((key, label, balance, START, START + timedelta(hours=hour), deleted, f"batch-{hour:03}-{read}"))
    rng.shuffle(rows)
    return rows


def _histories(rows):
    """First read of each state per key, oldest first."""
    seen = {}
    for row in sorted(rows, key=lambda r: r[6]):
        seen.setdefault((row[0], row[4]), row)
    by_key = {}
    for row in sorted(seen.values(), key=lambda r: r[4]):
        by_key.setdefault(row[0], []).append(row)
    return by_key


def _obs(spark, rows):
    schema = "account_id long, label string, balance int, created_at timestamp, updated_at timestamp, is_deleted boolean, _batch_id string"
    return spark.createDataFrame(rows, schema)


def test_versions_follow_the_states_a_key_went_through(spark):
    rows, want = _random_observations(11), set()
    for key, states in _histories(rows).items():
        opened, before = [], None
        for state in states:
            only_balance = before and state[1] == before[1] and state[2] != before[2]
            if before is None or state[5] != before[5] or not state[5] and not only_balance:
                opened.append(state)
            before = state
        ends = [s[4] for s in opened[1:]] + [END_OF_TIME]
        live = [(s, end) for s, end in zip(opened, ends) if not s[5]]
        for i, (s, end) in enumerate(live):
            want.add((key, s[1], s[4] if i else START_OF_TIME, end, end == END_OF_TIME))
    found = scd2(_obs(spark, rows), "account_id", ["label"], excluded=["balance"]).collect()
    assert {(r.account_id, r.label, r.valid_from, r.valid_to, r.is_current) for r in found} == want
    assert len(found) == len(want)


def test_latest_state_is_the_newest_read_unless_deleted(spark):
    rows = _random_observations(12)
    want = {(k, states[-1][4], states[-1][1]) for k, states in _histories(rows).items() if not states[-1][5]}
    found = latest_state(_obs(spark, rows), "account_id").collect()
    assert {(r.account_id, r.updated_at, r.label) for r in found} == want and len(found) == len(want)


def test_observed_intervals(spark):
    from datetime import date
    from decimal import Decimal

    def d(i):
        return date(2025, 1, i)

    rows = [
        ("s1", 1, d(1), Decimal("1.0")), ("s1", 1, d(2), Decimal("1.00")),
        ("s1", 1, d(3), Decimal("1.2")), ("s1", 1, d(4), Decimal("1.2")),
        ("s2", 1, d(1), None), ("s2", 1, d(2), None), ("s2", 1, d(3), Decimal("2.0")),
        ("s3", 1, d(1), Decimal("3.0")), ("s3", 1, d(2), Decimal("3.1")), ("s3", 1, d(3), Decimal("3.0")),
    ]
    df = spark.createDataFrame(rows, "s string, k int, seen date, value decimal(18,8)")
    out = observed_intervals(df, ["s", "k"], "seen", "value")
    counts = {r.s: r.n for r in out.groupBy("s").agg(F.count("*").alias("n")).collect()}
    assert counts == {"s1": 2, "s2": 2, "s3": 3}
    latest = out.where("is_latest").select("s", "valid_from").collect()
    assert {(r.s, r.valid_from) for r in latest} == {("s1", d(3)), ("s2", d(3)), ("s3", d(3))}


def test_winning_revision(spark):
    from datetime import date

    rec = spark.createDataFrame(
        [(date(2026, 8, 3), 1, 2), (date(2026, 8, 3), 1, 1), (date(2026, 8, 4), 1, 1),
         (date(2026, 8, 4), 2, 1), (date(2026, 8, 5), 1, 1), (date(2026, 8, 5), 1, 3)],
        "settlement_date date, file_sequence int, revision int",
    )
    tr = spark.createDataFrame(
        [(date(2026, 8, 6), 1, 1), (date(2026, 8, 6), 1, 2)],
        "settlement_date date, file_sequence int, revision int",
    )
    got = {tuple(r) for r in winning_revision(rec, tr, ["settlement_date", "file_sequence"]).collect()}
    assert got == {
        (date(2026, 8, 3), 1, 2), (date(2026, 8, 4), 1, 1), (date(2026, 8, 4), 2, 1),
        (date(2026, 8, 5), 1, 3), (date(2026, 8, 6), 1, 2),
    }


def test_interval_problems_find_planted_defects(spark):
    from ledgerline.plans.quality import interval_problems

    end = END_OF_TIME
    versions = spark.createDataFrame(
        [
            (1, START_OF_TIME, jul(5), False), (1, jul(5), end, True),            # clean
            (2, jul(1), jul(5), False), (2, jul(4), end, True),                   # late start and overlap
            (3, START_OF_TIME, jul(5), False), (3, jul(7), end, False),           # gap and wrong current
            (4, START_OF_TIME, jul(9), True),                                     # open tail, wrong current
            (5, START_OF_TIME, jul(5), False), (5, jul(8), end, True),            # gap explained by a delete
        ],
        "k long, valid_from timestamp, valid_to timestamp, is_current boolean",
    )
    deletes = spark.createDataFrame([(5, jul(5))], "_k long, _del_at timestamp")
    got = {(r.record_key, r.problem) for r in interval_problems(versions, deletes, "h", "k").collect()}
    assert got == {(2, "late_start"), (2, "overlap"), (3, "gap"), (3, "wrong_current"),
                   (4, "open_tail"), (4, "wrong_current")}
