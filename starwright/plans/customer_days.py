"""Distinct paying customers of any period, from one stored summary per day.

Distinct counts don't add up: a customer who pays on two days is one customer
of the week.  So each day keeps a HyperLogLog sketch of its customers, a few
kilobytes whatever their number.  The sketches of a period's days merge into
the sketch of the period, and no payment is read again.

``add_payments`` writes sketches of new payments only and leaves stored ones
alone.  Late payments of a stored day simply add a second sketch for it, and
payments that are given twice change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.plans.warehouse import Run, Warehouse

TABLE = "customer_days"
PRECISION = 14  # 16,384 registers, for a standard error of about 0.8 %
PERIODS = ("week", "month", "year")


def add_payments(wh: Warehouse, payment: DataFrame) -> Run:
    """One committed run that stores a sketch for each day of ``payment``."""
    run = wh.begin("add_customer_days")
    sketches = payment.groupBy(F.to_date("payment_date").alias("day")).agg(
        F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("customers")
    )
    run.write(TABLE, sketches)
    run.commit()
    return run


def distinct_customers(wh: Warehouse) -> DataFrame:
    """``period, first_day, customers``: the estimate for every week (from Monday), month and year with payments."""
    stored = [days for _, days in wh.versions(TABLE)]
    if not stored:
        return wh.spark.createDataFrame([], "period string, first_day date, customers double")
    starts = F.array(
        *[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("first_day")) for p in PERIODS]
    )
    days = reduce(DataFrame.unionByName, stored).select("customers", F.explode(starts).alias("of"))
    merged = days.groupBy("of.period", "of.first_day").agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select("period", "first_day", F.hll_sketch_estimate("customers").cast("double").alias("customers"))
