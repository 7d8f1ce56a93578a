"""The published changes of a dimension, applied in order, give the dimension; nothing is published twice."""

from starwright.plans import change_feed, jobs, loads
from tests import rental_rows as rows


def _followed(changes):
    """A copy that follows the feed: the newest row of each version."""
    copy = {}
    for r in sorted(changes.collect(), key=lambda r: r.load_ts):
        assert (r.change == "insert") == (r.inventory_pk not in copy)
        copy[r.inventory_pk] = tuple(r)[2:]
    return copy


def test_followers_end_with_the_same_dimension(spark):
    wh = jobs.new_warehouse(spark)
    loads.load_dimensions(wh, rows.sources(spark, 1), rows.RUN1)
    first = change_feed.publish_changes(wh, "dim_inventory").count()
    assert first == wh.table("dim_inventory").count()
    # a load that stops before its commit publishes nothing
    loads.merge_dimensions(wh.begin("load_dimensions", rows.RUN2))
    assert change_feed.publish_changes(wh, "dim_inventory").count() == first

    loads.load_dimensions(wh, rows.sources(spark, 2), rows.RUN2)
    feed = change_feed.publish_changes(wh, "dim_inventory")
    dimension = {r.inventory_pk: tuple(r) for r in wh.table("dim_inventory").collect()}
    assert _followed(feed) == dimension
    assert {r.change for r in feed.where("load_ts > '2007-03-01'").collect()} == {"insert", "close"}
    assert change_feed.publish_changes(wh, "dim_inventory").count() == feed.count()

    loads.reset(wh)
    assert change_feed.publish_changes(wh, "dim_inventory").isEmpty()
