"""A Merkle manifest: a digest of every row, a root over all of them, and a proof for each row.

Rows are leaves.  Within a group (a language, say) every eight consecutive
leaves hash to a node, eight nodes to the next, until one is left; the groups'
last nodes form a tree of the same kind, whose last node is the root.  A row's
proof lists the siblings on its way to the root, so anyone who holds the row
and its proof can recompute the root without the other rows.

Proofs come from pointer jumping.  Each node above the leaves starts with the
siblings next to it and a pointer to its parent.  A join of the nodes with
themselves replaces every pointer by the pointer of the node it leads to and
appends that node's siblings, which doubles the distance: a tree of height h
takes log2(h) joins.  Leaves, of which there are far more, join last, in runs
of eight that share one way up.

Texts are read once, for their digests; only digests and ids are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.keys import assign_keys
from starwright.session import checkpoint_root

WIDTH_BITS = 3  # eight children a node
_SIBLINGS = "array<struct<left: string, right: string>>"
# groups may be as many as the rows, so their table is broadcast only up to this size
MOST_BROADCAST_ROWS = 100_000


def row_digest(*columns: Column) -> Column:
    """SHA-256 of some values in hex; each is ``-`` if null, else its UTF-8 length, a colon and the value."""
    fields = []
    for column in columns:
        value = column.cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all digests of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _small(table: DataFrame) -> DataFrame:
    """``table``, to be broadcast if it has few rows; if not, Spark chooses the join."""
    return F.broadcast(table) if table.limit(MOST_BROADCAST_ROWS + 1).count() <= MOST_BROADCAST_ROWS else table


def _parents(nodes: DataFrame, child: Column) -> DataFrame:
    """Nodes over each run of ``nodes`` (tree, place, size, digest); ``size`` is that of the whole level.

    ``children`` holds the structs ``child``, which begin with the place and
    the digest.  The only node of its tree is passed on as it is.
    """
    runs = nodes.groupBy("tree", F.shiftright("place", WIDTH_BITS).alias("place"), "size").agg(
        F.sort_array(F.collect_list(child)).alias("children")
    )
    digest = F.when(F.col("size") == 1, F.get("children.digest", F.lit(0))).otherwise(
        F.sha2(F.array_join("children.digest", ""), 256)
    )
    size = F.shiftright(F.col("size") + (1 << WIDTH_BITS) - 1, WIDTH_BITS)
    return runs.select("tree", "place", size.alias("size"), "children", digest.alias("digest"), (F.col("size") == 1).alias("alone"))


def _siblings(k: Column) -> Column:
    """What stands left and right of child ``k`` (from 0)."""
    digests = F.col("children.digest")
    return F.struct(
        F.array_join(F.slice(digests, F.lit(1), k), "").alias("left"),
        F.array_join(F.slice(digests, k + 2, F.size(digests)), "").alias("right"),
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels above ``leaves``; the first one's children carry the leaves' ``row``."""
    levels = [_parents(leaves, F.struct("place", "digest", "row")).checkpoint()]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while largest > 1:
        levels.append(_parents(levels[-1].where("size > 1"), F.struct("place", "digest")).checkpoint())
        largest = levels[-1].agg(F.max("size")).first()[0]
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree: tree, digest."""
    return reduce(DataFrame.unionByName, [level.where("size = 1").select("tree", "digest") for level in levels])


def _ways_up(levels: list[DataFrame]) -> DataFrame:
    """The siblings from each node of the first level or above to the top of its tree: tree, level, place, way."""
    steps = []
    for level, parents in enumerate(levels[1:], 1):
        children = parents.select("tree", "children", F.posexplode("children.place").alias("k", "place"))
        steps.append(
            children.select(
                "tree",
                F.lit(level).alias("level"),
                "place",
                F.lit(level + 1).alias("ancestor"),
                F.array(_siblings(F.col("k"))).alias("way"),
            )
        )
    jumps = reduce(DataFrame.unionByName, steps)
    distance = 1
    while distance < len(levels) - 1:
        jumps = jumps.checkpoint()
        here, there = jumps.alias("here"), jumps.alias("there")
        met = (
            "here.tree = there.tree and here.ancestor = there.level "
            f"and shiftright(here.place, (here.ancestor - here.level) * {WIDTH_BITS}) = there.place"
        )
        # at the top of its tree, a node has nowhere to jump and keeps its way
        jumps = here.join(there, F.expr(met), "left").select(
            "here.tree",
            "here.level",
            "here.place",
            F.coalesce("there.ancestor", "here.ancestor").alias("ancestor"),
            F.concat("here.way", F.coalesce("there.way", F.array().cast(_SIBLINGS))).alias("way"),
        )
        distance *= 2
    return jumps.select("tree", "level", "place", "way")


def _rows(levels: list[DataFrame]) -> DataFrame:
    """Each leaf's ``row`` with its tree and its way to the top."""
    runs = levels[0]
    nowhere = F.array().cast(_SIBLINGS)
    if len(levels) > 1:
        ways = _ways_up(levels).where("level = 1").select("tree", "place", "way")
        runs = runs.join(ways, ["tree", "place"], "left")
    else:
        runs = runs.withColumn("way", nowhere)
    leaves = runs.select("*", F.posexplode("children.row").alias("k", "row"))
    own = F.when(F.col("alone"), nowhere).otherwise(F.array(_siblings(F.col("k"))))
    return leaves.select("tree", "row", F.concat(own, F.coalesce("way", nowhere)).alias("way"))


def manifest(rows: DataFrame, key: str = "doc_id", group: str = "lang", leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` and ``proof`` (siblings from the leaf to the root).

    ``leaf`` holds each row's digest (see ``row_digest``).  Leaves stand in
    order of ``key`` within ``group`` and the groups in order of their value,
    null first.  Keys should be unique; rows that repeat a key stand next to
    each other in order of their digest, and each has its own proof.  All
    other columns are passed on, so ``rows`` should hold small columns only;
    columns named like the new ones are replaced.  An empty table gives none.
    """
    checkpoint_root(rows.sparkSession)
    leaves = rows.select(
        F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
    ).checkpoint()  # digests are made once, though the numbering reads the rows twice
    numbered = assign_keys(leaves, "number", ["group", "key", "digest"])
    groups = numbered.groupBy("group").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("size"))
    groups = _small(groups.withColumnRenamed("group", "of").checkpoint())
    nodes = numbered.join(groups, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "size", "digest", "row"
    )
    trees = _levels(nodes)
    tops = assign_keys(_tops(trees), "number", ["tree"]).checkpoint()
    top_levels = _levels(
        tops.select(
            F.lit(0).cast("long").alias("tree"),
            (F.col("number") - 1).alias("place"),
            F.lit(tops.count()).cast("long").alias("size"),
            "digest",
            F.struct("tree", F.col("digest").alias("subroot")).alias("row"),
        )
    )
    root = _tops(top_levels).first()
    above = _rows(top_levels).select("row.tree", "row.subroot", F.col("way").alias("way_above"))
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    return _rows(trees).join(_small(above), "tree").select(
        *[F.col(f"row.`{c}`") for c in kept],
        "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"),
        F.concat("way", "way_above").alias("proof"),
    )
