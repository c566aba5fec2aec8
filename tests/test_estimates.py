import os

from pyspark.sql import functions as F

from ledgerline.plans.marts import active_customers, approx_monthly_active_customers


def test_active_customer_estimate_within_two_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {r.month: r.n for r in active_customers(spark, root).groupBy("month").agg(F.count("*").alias("n")).collect()}
    est = {r.month: r.estimate for r in approx_monthly_active_customers(spark, root).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.02 * n
