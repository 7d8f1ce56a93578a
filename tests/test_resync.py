"""Repair of a dimension from a full snapshot. All rows are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starwright.operators.scd2 import DeltaConflictError, Scd2Spec, scd2_resync

SPEC = Scd2Spec(key="id", pk="pk", attributes=("name", "size"))
DIM = "pk bigint, id bigint, name string, size int, effective_date_from timestamp_ntz, effective_date_to timestamp_ntz, is_active boolean"
SNAPSHOT = "id bigint, name string, size int, deleted timestamp_ntz, last_update timestamp_ntz"
OPEN_END, START, MAY, JUNE = datetime(9999, 1, 1), datetime(1900, 1, 1), datetime(2007, 5, 1), datetime(2007, 6, 1)


def _enrich(rows, how):
    """Things without a name can't be looked up."""
    found = rows.withColumn("_found", F.col("name").isNotNull())
    return found if how == "left" else found.where("_found")


def _resync(spark, versions, snapshot):
    dim = versions if not isinstance(versions, list) else spark.createDataFrame(versions, DIM)
    return scd2_resync(dim, spark.createDataFrame(snapshot, SNAPSHOT), _enrich, SPEC, JUNE)


def test_missed_changes_are_repaired_once(spark):
    versions = [
        (1, 1, "as it was", None, START, OPEN_END, True),
        (2, 2, "old name", 5, START, OPEN_END, True),
        (3, 3, "vanished", 5, START, OPEN_END, True),
        (4, 4, "deleted", 5, START, OPEN_END, True),
        (5, 5, "lookup lost", 5, START, OPEN_END, True),
        (6, 6, "revived", 5, START, MAY, False),
        (7, 8, "stays closed", 5, START, MAY, False),
    ]
    snapshot = [
        (1, "as it was", None, None, JUNE), (2, "new name", 5, None, START), (2, "new name", 5, None, START),
        (4, "deleted", 5, MAY, MAY), (5, None, 5, None, START), (6, "revived", 5, None, START), (7, "never seen", 1, None, START),
        (8, "stays closed", 5, MAY, MAY),
    ]
    repaired = _resync(spark, versions, snapshot).checkpoint()
    want = {
        versions[0], versions[5], versions[6],
        (2, 2, "old name", 5, START, JUNE, False),
        (3, 3, "vanished", 5, START, JUNE, False),
        (4, 4, "deleted", 5, START, MAY, False),
        (5, 5, "lookup lost", 5, START, JUNE, False),
        (8, 2, "new name", 5, JUNE, OPEN_END, True),
        (9, 6, "revived", 5, JUNE, OPEN_END, True),
        (10, 7, "never seen", 1, JUNE, OPEN_END, True),
    }
    assert {tuple(r) for r in repaired.collect()} == want
    assert sorted(tuple(r) for r in _resync(spark, repaired, snapshot).collect()) == sorted(want)


def test_nothing_to_repair(spark):
    assert _resync(spark, [], []).collect() == []


def test_a_contradictory_snapshot_is_rejected(spark):
    with pytest.raises(DeltaConflictError):
        _resync(spark, [], [(1, "a", 1, None, START), (1, "b", 1, None, START)])
