"""Jobs against independently written DuckDB SQL on the sample tables."""

import decimal
import datetime
import glob
import os
from collections import Counter

import duckdb
import pytest

from starwright.plans import jobs
from starwright.plans import reference_sql as sql

CASES = {
    "stage_film": (jobs.stage_film, sql.STAGED_FILM_SQL),
    "stage_city": (jobs.stage_city, sql.STAGED_CITY_SQL),
    "stage_address": (jobs.stage_address, sql.STAGED_ADDRESS_SQL),
    "stage_store": (jobs.stage_store, sql.STAGED_STORE_SQL),
    "stage_rental": (jobs.stage_rental, sql.STAGED_RENTAL_SQL),
    "stage_payment": (jobs.stage_payment, sql.STAGED_PAYMENT_SQL),
    "stage_inventory_delta": (jobs.stage_inventory_delta, sql.INVENTORY_DELTAS_SQL),
    "stage_staff_delta": (jobs.stage_staff_delta, sql.STAFF_DELTAS_SQL),
    "watermark_advance": (jobs.watermark_advance, sql.WATERMARK_LOG_SQL),
    "watermark_read": (jobs.watermark_read, sql.WATERMARKS_AFTER_TWO_LOADS_SQL),
    "check_not_null": (jobs.check_not_null, sql.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, sql.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, sql.CHECK_FOREIGN_KEYS_SQL),
    "check_widths": (jobs.check_widths, sql.CHECK_WIDTHS_SQL),
    "surrogate_keys": (jobs.surrogate_keys, sql.SURROGATE_KEYS_SQL),
    "dim_inventory_initial": (jobs.dim_inventory_initial, sql.DIM_INVENTORY_INITIAL_SQL),
    "dim_staff_initial": (jobs.dim_staff_initial, sql.DIM_STAFF_INITIAL_SQL),
    "dim_inventory_scd2": (jobs.dim_inventory_scd2, sql.DIM_INVENTORY_SCD2_SQL),
    "dim_staff_scd2": (jobs.dim_staff_scd2, sql.DIM_STAFF_SCD2_SQL),
    "dim_inventory_history": (jobs.dim_inventory_history, sql.DIM_INVENTORY_HISTORY_SQL),
    "dim_staff_history": (jobs.dim_staff_history, sql.DIM_STAFF_HISTORY_SQL),
    "dim_inventory_backfill": (jobs.dim_inventory_backfill, sql.DIM_INVENTORY_HISTORY_SQL),
    "dim_staff_backfill": (jobs.dim_staff_backfill, sql.DIM_STAFF_HISTORY_SQL),
    "dim_inventory_as_of": (jobs.dim_inventory_as_of, sql.DIM_INVENTORY_AS_OF_SQL),
    "dim_staff_as_of": (jobs.dim_staff_as_of, sql.DIM_STAFF_AS_OF_SQL),
    "inventory_new_keys": (jobs.inventory_new_keys, sql.INVENTORY_NEW_KEYS_SQL),
    "inventory_change_classes": (jobs.inventory_change_classes, sql.INVENTORY_CHANGE_CLASSES_SQL),
    "staff_change_classes": (jobs.staff_change_classes, sql.STAFF_CHANGE_CLASSES_SQL),
    "fact_payment": (jobs.fact_payment, sql.FACT_PAYMENT_SQL),
    "fact_rental": (jobs.fact_rental, sql.FACT_RENTAL_SQL),
    "fact_payment_four_runs": (jobs.fact_payment_four_runs, sql.FACT_PAYMENT_FOUR_RUNS_SQL),
    "full_load_four_runs": (jobs.full_load_four_runs, sql.FACT_RENTAL_FOUR_RUNS_SQL),
    "revenue_by_month_rating": (jobs.revenue_by_month_rating, sql.REVENUE_BY_MONTH_RATING_SQL),
    "unpaid_rentals_by_month": (jobs.unpaid_rentals_by_month, sql.UNPAID_RENTALS_BY_MONTH_SQL),
    "customer_monthly_revenue": (jobs.customer_monthly_revenue, sql.CUSTOMER_MONTHLY_REVENUE_SQL),
    "late_returns_by_month": (jobs.late_returns_by_month, sql.LATE_RETURNS_BY_MONTH_SQL),
    "open_rentals_month_end": (jobs.open_rentals_month_end, sql.OPEN_RENTALS_MONTH_END_SQL),
    "date_key_lookup": (jobs.date_key_lookup, sql.DATE_KEY_LOOKUP_SQL),
    "payment_fact_reconciliation": (jobs.payment_fact_reconciliation, sql.PAYMENT_FACT_RECONCILIATION_SQL),
    "quarantine_source_rows": (jobs.quarantine_source_rows, sql.QUARANTINE_AT_LAST_LOAD_SQL),
    "delta_key_conflicts": (jobs.delta_key_conflicts, sql.DELTA_KEY_CONFLICTS_SQL),
    "vanished_source_rows": (jobs.vanished_source_rows, sql.VANISHED_SOURCE_ROWS_SQL),
    "watermark_anomalies": (jobs.watermark_anomalies, sql.WATERMARK_ANOMALIES_SQL),
    "scd2_invariants": (jobs.scd2_invariants, sql.SCD2_INVARIANTS_SQL),
    "unmatched_fact_rows": (jobs.unmatched_fact_rows, sql.UNMATCHED_FACT_ROWS_SQL),
    "fact_payment_point_in_time": (jobs.fact_payment_point_in_time, sql.FACT_PAYMENT_POINT_IN_TIME_SQL),
    "fact_rental_point_in_time": (jobs.fact_rental_point_in_time, sql.FACT_RENTAL_POINT_IN_TIME_SQL),
    "fact_payment_dropped": (jobs.fact_payment_dropped, sql.FACT_PAYMENT_DROPPED_SQL),
    "fact_rental_dropped": (jobs.fact_rental_dropped, sql.FACT_RENTAL_DROPPED_SQL),
    "update_staging": (jobs.update_staging, sql.UPDATE_STAGING_COUNTS_SQL),
    "update_core": (jobs.update_core, sql.UPDATE_CORE_COUNTS_SQL),
    "fact_delete": (jobs.fact_delete, sql.FACT_DELETE_COUNTS_SQL),
    "apply_defaults": (jobs.apply_defaults_job, sql.APPLY_DEFAULTS_SQL),
    "reset_warehouse": (jobs.reset_warehouse, sql.RESET_WAREHOUSE_SQL),
    "full_load_restart": (jobs.full_load_restart, sql.DIM_INVENTORY_HISTORY_SQL),
    "full_load_first_run": (jobs.full_load_first_run, sql.FULL_LOAD_FIRST_RUN_SQL),
    "revenue_by_city_month": (jobs.revenue_by_city_month, sql.REVENUE_BY_CITY_MONTH_SQL),
    "rentals_by_weekday": (jobs.rentals_by_weekday, sql.RENTALS_BY_WEEKDAY_SQL),
    "staff_revenue_rank": (jobs.staff_revenue_rank, sql.STAFF_REVENUE_RANK_SQL),
    "top_films_by_revenue": (jobs.top_films_by_revenue, sql.TOP_FILMS_BY_REVENUE_SQL),
    "core_single_table_loads": (jobs.core_single_table_loads, sql.CORE_SINGLE_TABLE_LOADS_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention, sql.CUSTOMER_COHORT_RETENTION_SQL),
    "rentals_while_disc_out": (jobs.rentals_while_disc_out, sql.RENTALS_WHILE_DISC_OUT_SQL),
    "dim_date_for_source": (jobs.dim_date_for_source, sql.DIM_DATE_FOR_SOURCE_SQL),
    "dim_inventory_resync": (jobs.dim_inventory_resync, sql.DIM_INVENTORY_RESYNC_SQL),
    "dimension_change_feed": (jobs.dimension_change_feed, sql.DIMENSION_CHANGE_FEED_SQL),
    "facts_refresh_after_changes": (jobs.facts_refresh_after_changes, sql.FACTS_REFRESH_AFTER_CHANGES_SQL),
    "peak_discs_out": (jobs.peak_discs_out, sql.PEAK_DISCS_OUT_SQL),
    "load_run_summary": (jobs.load_run_summary, sql.LOAD_RUN_SUMMARY_SQL),
    "revenue_at_every_level": (jobs.revenue_at_every_level, sql.REVENUE_AT_EVERY_LEVEL_SQL),
    "addresses_written_two_ways": (jobs.addresses_written_two_ways, sql.ADDRESSES_WRITTEN_TWO_WAYS_SQL),
    "films_rented_together": (jobs.films_rented_together, sql.FILMS_RENTED_TOGETHER_SQL),
    "inventory_utilization_by_month": (jobs.inventory_utilization_by_month, sql.INVENTORY_UTILIZATION_BY_MONTH_SQL),
}

# Jobs that reload a whole warehouse of their own; compared once, on the sample tables.
SLOW = {"reset_warehouse", "full_load_restart", "full_load_first_run", "update_core", "fact_delete", "core_single_table_loads"}


def _norm(v):
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return v


def _duck(folder):
    con = duckdb.connect()
    for f in glob.glob(f"{folder}/src_*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    if folder == "odd" and name in SLOW:
        pytest.skip("covered on the sample tables")
    source_dir = f"{data_dir}/{folder}"
    job, statement = CASES[name]
    cur = _duck(source_dir).execute(statement)
    cols = [c[0] for c in cur.description]
    expected = Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, source_dir).select(*cols).collect())
    assert got == expected
