"""The run-directory store: only committed runs are visible, newest first, never overwritten."""

import uuid

import pytest

from starwright.plans import jobs
from starwright.plans.warehouse import Warehouse


def _wh(spark):
    return Warehouse(spark, f"{jobs.checkpoint_root(spark)}/store-{uuid.uuid4().hex}")


def test_uncommitted_runs_are_invisible_and_newest_commit_wins(spark):
    wh = _wh(spark)
    assert wh.table("t") is None
    first = wh.begin("one", "2024-01-01 00:00:00")
    first.write("t", spark.range(3))
    assert wh.table("t") is None
    first.commit()
    assert wh.table("t").count() == 3
    stopped = wh.begin("two")
    stopped.write("t", spark.range(10))
    assert stopped.read("t").count() == 10
    assert wh.table("t").count() == 3
    third = wh.begin("three", "2024-07-01 00:00:00")
    third.write("t", spark.range(5))
    third.commit()
    assert wh.table("t").count() == 5
    assert [(ts, df.count()) for ts, df in wh.history("t")] == [
        ("2024-01-01 00:00:00", 3),
        ("2024-07-01 00:00:00", 5),
    ]


def test_a_run_never_overwrites_a_table(spark):
    wh = _wh(spark)
    run = wh.begin("one")
    run.write("t", spark.range(2))
    with pytest.raises(Exception):
        run.write("t", spark.range(4))


def test_a_fresh_handle_sees_the_committed_state(spark):
    wh = _wh(spark)
    run = wh.begin("one")
    run.write_all({"a": spark.range(2), "b": lambda: spark.range(7)})
    run.commit()
    again = Warehouse(spark, wh.root)
    assert (again.table("a").count(), again.table("b").count()) == (2, 7)


def test_runs_of_another_warehouse_are_followed_without_copies(spark):
    source, wh = _wh(spark), _wh(spark)
    for ts, rows in (("2024-01-01 00:00:00", 3), ("2024-07-01 00:00:00", 5)):
        run = source.begin("load", ts)
        run.write("t", spark.range(rows))
        run.commit()
    wh.follow(source, until="2024-01-01 00:00:00")
    assert wh.table("t").count() == 3
    own = wh.begin("own")
    own.write("u", own.read("t").limit(1))
    own.commit()
    wh.follow(source)
    assert (wh.table("t").count(), wh.table("u").count()) == (5, 1)
    assert wh.table("t").inputFiles() == source.table("t").inputFiles()
    assert [df.count() for _, df in wh.versions("t")] == [3, 5]
