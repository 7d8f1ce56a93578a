"""A snapshot that arrives in parts gives the same dimension as one that arrives whole."""

import pytest
from pyspark.sql import functions as F

from starwright.plans import jobs
from starwright.streaming.dimension_feed import inventory_feed, merge_snapshot_batch
from tests import rental_rows as rows


def _discs(spark, run):
    return rows.sources(spark, run)["src_inventory"]


def _feed(spark):
    return inventory_feed(rows.sources(spark, 1)["src_film"])


def test_parts_merge_like_whole_snapshots(spark):
    feed = _feed(spark)
    whole, parts = jobs.new_warehouse(spark), jobs.new_warehouse(spark)
    for run in (1, 2):
        merge_snapshot_batch(whole, feed, _discs(spark, run), run)
        odd = F.col("inventory_id") % 2 == 1
        merge_snapshot_batch(parts, feed, _discs(spark, run).where(odd), 2 * run)
        merge_snapshot_batch(parts, feed, _discs(spark, run).where(~odd), 2 * run + 1)
    # the last batch again, as after a restart
    merge_snapshot_batch(parts, feed, _discs(spark, 2).where("inventory_id % 2 = 0"), 5)
    expected = sorted(whole.table("dim_inventory").collect(), key=lambda r: r.inventory_pk)
    assert len(expected) > len(rows.INVENTORY_RUN1)
    assert sorted(parts.table("dim_inventory").collect(), key=lambda r: r.inventory_pk) == expected
    assert parts.table("last_update").count() == 2


def test_invalid_rows_are_set_aside_and_old_snapshots_refused(spark):
    feed, wh = _feed(spark), jobs.new_warehouse(spark)
    # made-up fault: one disc without a store
    faulty = _discs(spark, 2).withColumn("store_id", F.when(F.col("inventory_id") != 5, F.col("store_id")))
    merge_snapshot_batch(wh, feed, faulty, 0)
    assert [tuple(r) for r in wh.table("quarantine").collect()] == [("src_inventory", 5, "null:store_id")]
    with pytest.raises(ValueError, match="arrived after"):
        merge_snapshot_batch(wh, feed, _discs(spark, 1), 1)
