"""Physical plans: no Python UDFs, no Cartesian products, filters pushed to Parquet."""

import pytest

from starwright.operators.extract import changed_since, valid_rows
from starwright.plans import jobs
from starwright.sources.raw import read_source
from starwright.sources.rules import STAGING

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.revenue_by_month_rating,
        jobs.top_films_by_revenue,
        jobs.staff_revenue_rank,
        jobs.fact_payment_point_in_time,
        jobs.dim_inventory_backfill,
        jobs.check_foreign_keys,
        jobs.check_unique,
        jobs.watermark_anomalies,
        jobs.open_rentals_month_end,
        jobs.unmatched_fact_rows,
        jobs.inventory_utilization_by_month,
        jobs.customer_monthly_revenue,
    ],
)
def test_no_python_or_cartesian_operators(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    for op in BANNED:
        assert op not in plan


def test_change_filter_reaches_the_scan(spark, data_dir):
    src = read_source(spark, f"{data_dir}/sf0.01", "src_inventory")
    delta = changed_since(valid_rows(src, STAGING["inventory"]), "2024-01-01 00:00:00")
    plan = _plan(delta)
    assert "PushedFilters" in plan
    assert "IsNotNull(inventory_id)" in plan
    assert "GreaterThan(last_update" in plan or "Or(" in plan


def test_staged_projection_prunes_the_scan(spark, data_dir):
    src = read_source(spark, f"{data_dir}/sf0.01", "src_address")
    plan = _plan(valid_rows(src, STAGING["address"]))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0].split(",")[0:8]
    assert "postal_code" not in ",".join(read_schema)
