"""The summary that full loads write, on small rows made up for the tests."""

from starwright.plans import loads
from starwright.plans.jobs import new_warehouse
from tests import rental_rows as rows


def test_dimension_rows_add_up(spark):
    wh = new_warehouse(spark)
    loads.load_date(wh, "2007-01-01", 364)
    assert loads.load_report(wh).collect() == []
    loads.full_load(wh, rows.sources(spark, 1), rows.RUN1)
    loads.full_load(wh, rows.sources(spark, 2), rows.RUN2)
    report = {(r.load_ts, r.table_name): r for r in loads.load_report(wh).collect()}
    assert len(report) == 8
    for name in ("dim_inventory", "dim_staff"):
        first, second = report[rows.RUN1, name], report[rows.RUN2, name]
        assert first.rows_after == first.rows_added and first.rows_closed == 0
        assert second.rows_after == first.rows_after + second.rows_added == wh.table(name).count()
    # disc 10 names a film that doesn't exist
    assert report[rows.RUN1, "dim_inventory"].unresolved == 1
    assert report[rows.RUN2, "fact_rental"].rows_after == wh.table("fact_rental").count()
