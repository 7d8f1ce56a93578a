"""Stored daily sketches against exact distinct counts."""

from datetime import datetime

from pyspark.sql import functions as F

from starwright.plans import customer_days, jobs
from starwright.plans.reference_sql import DISTINCT_CUSTOMERS_ANY_PERIOD_SQL
from tests.test_oracles import _duck


def test_estimates_are_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {(p, d): n for p, d, n in _duck(folder).execute(DISTINCT_CUSTOMERS_ANY_PERIOD_SQL).fetchall()}
    found = {(r.period, r.first_day): r.customers for r in jobs.distinct_customers_any_period(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_late_and_repeated_payments(spark):
    wh = jobs.new_warehouse(spark)
    assert customer_days.distinct_customers(wh).collect() == []
    # payments made up for the test: 60,000 customers, a third of them on both days
    pay = spark.range(80_000).select(
        (F.col("id") % 60_000).alias("customer_id"),
        F.when(F.col("id") < 40_000, F.lit(datetime(2024, 12, 30))).otherwise(F.lit(datetime(2025, 1, 1))).alias("payment_date"),
    )
    customer_days.add_payments(wh, pay.where("customer_id % 2 = 0"))
    customer_days.add_payments(wh, pay)  # the other half comes late, the first half again
    found = {(r.period, str(r.first_day)): r.customers for r in customer_days.distinct_customers(wh).collect()}
    exact = {
        ("week", "2024-12-30"): 60_000, ("month", "2024-12-01"): 40_000, ("month", "2025-01-01"): 40_000,
        ("year", "2024-01-01"): 40_000, ("year", "2025-01-01"): 40_000,
    }
    assert found.keys() == exact.keys()
    assert all(abs(found[k] / n - 1) < 0.05 for k, n in exact.items())
