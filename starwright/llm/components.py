"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges`` (columns ``a`` and ``b``).

    The component is its smallest node.  Each step links a node and all its
    neighbours to the smallest of them, until every component is a star.  That
    about halves the longest way to the smallest node, and no step gathers a
    node's neighbours in one place.
    """
    checkpoint_root(edges.sparkSession)
    now = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    while True:
        both = now.union(now.select("b", "a"))
        nodes = both.groupBy("a").agg(F.min("b").alias("m"), F.max("b").alias("x")).checkpoint()
        # in a star, a node has only larger neighbours, or a single smaller one that has only larger ones
        if nodes.where("m < a and x <> m").isEmpty():
            return nodes.select(F.col("a").alias("node"), F.least("a", "m").alias("component"))
        centre = nodes.select("a", F.least("a", "m").alias("m"))
        linked = both.join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(centre)
        now = linked.where("a <> b").distinct().checkpoint()
