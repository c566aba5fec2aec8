import calendar
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, getcontext

from ledgerline.plans.marts import amortise


def _cents(x):
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _add_months(d, k):
    m = d.month - 1 + k
    y, m = d.year + m // 12, m % 12 + 1
    return date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def _plan(principal, rate, n, start):
    getcontext().prec = 28
    p, m = Decimal(principal), Decimal(rate) / 12
    if m == 0:
        payment = _cents(p / n)
    else:
        f = (1 + m) ** n
        payment = _cents(p * m * f / (f - 1))
    bal, rows = p, []
    for k in range(1, n + 1):
        interest = _cents(bal * m)
        part = bal if k == n else min(_cents(payment - interest), bal)
        bal = bal - part
        rows.append((k, _add_months(start, k), part + interest, interest, part, bal))
    return rows


def test_schedules_match_python_decimal(spark):
    loans = [
        (1, "10000.0000", "0.05000000", 12, date(2025, 1, 31)),
        (2, "250000.0000", "0.03750000", 360, date(2024, 2, 29)),
        (3, "999.9900", "0.00000000", 7, date(2025, 3, 15)),
        (4, "15000.5000", "0.12990000", 48, date(2025, 8, 31)),
        (5, "1.0000", "0.19990000", 3, date(2025, 12, 31)),
    ]
    df = spark.createDataFrame(
        [(i, Decimal(p), Decimal(r), t, d) for i, p, r, t, d in loans],
        "loan_id long, principal_amount decimal(18,4), nominal_annual_rate decimal(18,8), term_months smallint, "
        "disbursed_date date",
    )
    got = {}
    for r in amortise(df).collect():
        got.setdefault(r.loan_id, []).append(
            (r.installment_number, r.due_date, r.due_amount, r.interest_amount, r.principal_amount, r.balance_after))
    for i, p, rate, n, d in loans:
        want = _plan(p, rate, n, d)
        assert sorted(got[i]) == [(k, dd, Decimal(a).quantize(Decimal("0.0001")), Decimal(b).quantize(Decimal("0.0001")),
                                   Decimal(c).quantize(Decimal("0.0001")), Decimal(e).quantize(Decimal("0.0001")))
                                  for k, dd, a, b, c, e in want]
        assert got[i][-1][5] == 0


def test_loans_of_one_partition_are_dealt_to_several_tasks(spark):
    loans = spark.range(20).coalesce(1).selectExpr(
        "id AS loan_id", "10000.0000BD AS principal_amount", "CAST(0.05 AS decimal(18,8)) AS nominal_annual_rate",
        "12S AS term_months", "DATE '2025-01-31' AS disbursed_date")
    assert amortise(loans).rdd.getNumPartitions() > 1
