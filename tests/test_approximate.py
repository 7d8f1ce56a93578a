"""Approximate reports against exact counts and rank bounds."""

import duckdb
import pytest

from starwright.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, data_dir, folder):
    src = f"{data_dir}/{folder}/src_payment.parquet"
    exact = dict(
        duckdb.sql(
            f"SELECT CAST(year(payment_date) * 100 + month(payment_date) AS INTEGER), count(DISTINCT customer_id) "
            f"FROM read_parquet('{src}') WHERE payment_id IS NOT NULL AND customer_id IS NOT NULL "
            f"AND staff_id IS NOT NULL AND rental_id IS NOT NULL AND amount IS NOT NULL "
            f"AND payment_date IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.month: r.customers for r in jobs.approx_distinct_customers_monthly(spark, f"{data_dir}/{folder}").collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_rank(spark, data_dir, folder):
    src = f"{data_dir}/{folder}/src_payment.parquet"
    amounts = {}
    for month, amount in duckdb.sql(
        f"SELECT CAST(year(payment_date) * 100 + month(payment_date) AS INTEGER), CAST(amount AS DOUBLE) "
        f"FROM read_parquet('{src}') WHERE payment_id IS NOT NULL AND customer_id IS NOT NULL "
        f"AND staff_id IS NOT NULL AND rental_id IS NOT NULL AND amount IS NOT NULL AND payment_date IS NOT NULL"
    ).fetchall():
        amounts.setdefault(month, []).append(amount)
    rows = jobs.payment_amount_quantiles(spark, f"{data_dir}/{folder}").collect()
    assert {r.month for r in rows} == set(amounts)
    for r in rows:
        values = amounts[r.month]
        n = len(values)
        for p, v in ((0.5, r.median_amount), (0.9, r.p90_amount)):
            assert sum(x <= v for x in values) >= (p - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - p - 0.01) * n
