from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.functions.money import divide_round4


def _convert(spark, rows):
    df = spark.createDataFrame(rows, "a string, r string").selectExpr(
        "cast(a as decimal(18,4)) a", "cast(r as decimal(18,8)) r"
    )
    return [row.e for row in df.select(divide_round4("a", "r").alias("e")).collect()]


def test_nulls_stay_null(spark):
    assert _convert(spark, [(None, "1.5"), ("2", None)]) == [None, None]


def _expected(a: Decimal, r: Decimal) -> Decimal:
    q = (abs(a) / r).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return -q if a < 0 else q


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        # (amount in 1e-4 units, rate in 1e-8 units) with a result that fits decimal(18,4)
        st.integers(min_value=1, max_value=10**12).flatmap(
            lambda r: st.tuples(
                st.integers(min_value=-min(10**17, r * 10**10 - 1), max_value=min(10**17, r * 10**10 - 1)),
                st.just(r),
            )
        ),
        min_size=1,
        max_size=40,
    )
)
def test_matches_integer_arithmetic(spark, pairs):
    from decimal import localcontext

    rows = [(str(Decimal(a) / 10000), str(Decimal(r) / 10**8)) for a, r in pairs]
    got = _convert(spark, rows)
    with localcontext() as ctx:
        ctx.prec = 60
        want = [_expected(Decimal(a) / 10000, Decimal(r) / 10**8) for a, r in pairs]
    assert got == want
