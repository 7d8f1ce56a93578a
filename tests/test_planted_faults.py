"""Audits find faults that the tests plant; every row here is made up."""

from datetime import datetime

from starwright.operators.scd2 import delta_conflicts
from starwright.plans.jobs import new_warehouse

OPEN_END = datetime(9999, 1, 1)


def test_conflicting_delta_rows_are_found_per_load(spark):
    delta = spark.createDataFrame(
        [(1, 10, "a"), (1, 10, "a"), (1, 11, "a"), (1, 11, "b"), (2, 10, "a"), (2, 11, "c")],
        "load int, id int, value string",
    )
    assert [tuple(r) for r in delta_conflicts(delta, "id", by=["load"]).collect()] == [(1, 11, 2)]
