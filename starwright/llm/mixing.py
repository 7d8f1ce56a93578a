"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words.  All its documents expect
``target / source words`` copies.  The expected copies are summed in a fixed
order within the source, one offset is added, and a document is taken once for
each whole number that the running sum crosses at it.  Any offset serves a
large source.  In a small one, a single long document can decide the total, so
each source tries some offsets, each with some orders, and uses what comes
nearest to its target.

The running sum needs each document's rank in its source.  A source can hold
a third of all documents, so no task sorts a whole source: documents fall into
strata by size class and a hash of the id, are ranked within the stratum, and
the counts of the strata before it are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
OFFSETS = 8
STEPS = (1, 3, 7, 11, 13, 17, 19, 23)  # an order takes every first, third, ... document in turn, around the source


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, share: float = 1.0
) -> DataFrame:
    """Targets for ``_source, source_size``: ``_target`` and ``_copies`` (target per word of the source).

    Sources by code point, null last, take the weights in turn.  Together they
    get ``share`` of all words; no target exceeds ``most`` times its source, and
    what is over goes to the others by weight.  That gives each source the
    lower of its limit and ``level * weight`` for one common level: the highest
    among those that follow from capping the first k sources, ordered by limit
    per weight.
    """
    order = Window.orderBy(F.col("_source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.select(
        "*",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("_weight"),
        (F.lit(float(most)) * F.col("source_size")).alias("_limit"),
    )
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("_source").asc_nulls_last())
    everything = Window.partitionBy()
    levels = weighed.select(
        "*",
        (
            F.lit(float(share)) * F.sum("source_size").over(everything)
            - F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, 0))
            + F.col("_limit")
        ).alias("_left"),
        F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)).alias("_weights_left"),
    )
    level = F.max(F.col("_left") / F.col("_weights_left")).over(everything)
    target = F.least(F.col("_limit"), F.col("_weight") * level)
    return levels.select("_source", "source_size", target.alias("_target")).withColumn(
        "_copies",
        F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("_target") / F.col("source_size"))).otherwise(
            F.lit(0.0)
        ),
    )


def mixed_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most: int = 3,
    share: float = 1.0,
    offset: float = 0.37,
    spread: int = 32,
) -> DataFrame:
    """How often each document is taken: id, ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is the number of words, 0 for a null text.  ``offset`` (0 to 1) is
    the random start of the sample; the same offset gives the same mix.
    ``spread`` strata share each size class of a source.  A document without
    words may be taken like any other and adds nothing.  Rows that repeat an id
    are sampled one by one, each in its own place.  Other columns are ignored.
    """
    return _sampled(_sizes(docs, id_col, text_col, source_col), weights, most, share, offset, spread).select(
        F.col("_id").alias(id_col), "size", "source_size", "target", "copies"
    )


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), size.alias("_size"))


def _sampled(
    rows: DataFrame, weights: Sequence[float], most: int, share: float, offset: float, spread: int
) -> DataFrame:
    """``_id, _source, size, source_size, target, copies`` for rows of ``_id, _source, _size``."""
    checkpoint_root(rows.sparkSession)
    rows = rows.select(
        "*",
        F.floor(F.log2(F.col("_size") + 1)).cast("int").alias("_class"),
        F.pmod(F.xxhash64("_id"), F.lit(spread)).cast("int").alias("_part"),
    ).checkpoint()  # the texts are read once; what is left is small

    stratum = ["_source", "_class", "_part"]
    counts = rows.groupBy(*stratum).agg(F.count(F.lit(1)).alias("_n"), F.sum("_size").alias("_words"))
    earlier = Window.partitionBy("_source").orderBy("_class", "_part")
    before = counts.select(
        *stratum,
        (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy("_source")).alias("_docs"),
    )
    targets = source_targets(counts.groupBy("_source").agg(F.sum("_words").alias("source_size")), weights, most, share)
    plan = before.alias("b").join(targets.alias("t"), F.col("b._source").eqNullSafe(F.col("t._source"))).select(
        *[F.col(f"b.{c}").alias(f"_s{c}") for c in stratum], "_before", "_docs", "source_size", "_target", "_copies"
    )
    # sizes rise in one stratum and fall in the next, so neighbours in the running sum are alike
    upward = F.when(F.col("_part") % 2 == 0, F.col("_size")).otherwise(-F.col("_size"))
    place = F.row_number().over(Window.partitionBy(*stratum).orderBy(upward, "_id"))
    ranked = rows.select("*", place.alias("_place"))
    same = F.col("_source").eqNullSafe(F.col("_s_source"))
    for c in ("_class", "_part"):
        same = same & (F.col(c) == F.col(f"_s{c}"))
    placed = ranked.join(plan, same).select(
        "_id", "_source", "_size", "_docs", "source_size", "_target", "_copies", (F.col("_before") + F.col("_place") - 1).alias("_rank")
    ).checkpoint()

    def crossed(step: Column, start: Column) -> Column:
        """Whole numbers that the running sum crosses at a document."""
        # steps are prime, so they visit each document once unless they divide the number of documents
        rank = F.when(F.col("_docs") % step == 0, F.col("_rank")).otherwise(F.col("_rank") * step % F.col("_docs"))
        return F.least(F.floor(start + (rank + 1) * F.col("_copies")) - F.floor(start + rank * F.col("_copies")), F.lit(most)).cast("long")

    # few binary digits: the sums stay exact for whole copies
    starts = [round((offset + k / OFFSETS) * 65536) % 65536 / 65536 for k in range(OFFSETS)]
    tries = [(F.lit(step), F.lit(start)) for step in STEPS for start in starts]
    totals = placed.groupBy("_source").agg(
        F.first("_target").alias("_target"), *[F.sum(F.col("_size") * crossed(*t)).alias(f"_{k}") for k, t in enumerate(tries)]
    )
    # of equally good tries, the first
    results = [
        F.struct(F.abs(F.col(f"_{k}") - F.col("_target")), F.lit(k), step.alias("step"), start.alias("start"))
        for k, (step, start) in enumerate(tries)
    ]
    chosen = totals.select(F.col("_source").alias("_of"), F.least(*results).alias("_best"))
    return placed.join(chosen, F.col("_source").eqNullSafe(F.col("_of"))).select(
        "_id",
        "_source",
        F.col("_size").alias("size"),
        "source_size",
        F.col("_target").alias("target"),
        crossed(F.col("_best.step"), F.col("_best.start")).alias("copies"),
    )


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most: int = 3,
    share: float = 1.0,
    offset: float = 0.37,
    spread: int = 32,
) -> DataFrame:
    """``docs`` with each row as often as the mix takes it (see ``mixed_copies``); all columns stay.

    Rows of a source that repeat an id are taken or left together.
    """
    sizes = _sizes(docs, id_col, text_col, source_col).groupBy("_id", "_source").agg(F.sum("_size").alias("_size"))
    taken = _sampled(sizes, weights, most, share, offset, spread).where("copies > 0").select(
        F.col("_id").alias("id"), F.col("_source").alias("source"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    )
    same = F.col(f"doc.`{id_col}`").eqNullSafe(F.col("taken.id")) & F.col(f"doc.`{source_col}`").eqNullSafe(F.col("taken.source"))
    return docs.alias("doc").join(taken.alias("taken"), same).select("doc.*")
