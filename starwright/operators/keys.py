"""Dense, deterministic surrogate keys without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the ordering columns and sorted
within each range, so a row's key is the number of rows in earlier ranges
plus its position in its own range.  Range sizes come from one aggregation
with one row per range, which is broadcast; positions come from
``monotonically_increasing_id``, whose low bits count rows in partition
order.  No window and no second shuffle is needed.

Both the sizes and the positions must come from the same ranges in the same
order, but a range exchange samples its bounds each time it runs.  So the
ranged, sorted rows are checkpointed once to the session's reliable
checkpoint folder: every branch reads the same files, and a lost executor
recomputes nothing that could move a row.  The numbering then depends only
on the ordering columns (which must be unique), never on partitioning, file
order or the number of workers.

``assign_keys`` numbers the rows of a table.  Rows that are to be summed per group
first can be dealt into ranges with ``in_ranges``, summed there with
``sum_groups`` and numbered with ``number_ranges``: that shuffles and sorts them
once for all three.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import checkpoint_root

# monotonically_increasing_id puts the partition index above bit 33
_PARTITION_SHIFT = 33


def _order_col(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def in_ranges(
    df: DataFrame, order_by: Sequence[str | Column], ranges: int | None = None, together: Sequence[str | Column] | None = None
) -> DataFrame:
    """``df`` in ranges that follow one another in ``order_by`` order (NULLs first), each sorted.

    Rows that are equal in ``together``, the first columns of the order (by default
    all), share a range.
    """
    order = [_order_col(c) for c in order_by]
    bounds = order if together is None else [_order_col(c) for c in together]
    # without an explicit count, adaptive execution may merge adjacent small
    # ranges, which keeps them contiguous and in order
    by_range = df.repartitionByRange(ranges, *bounds) if ranges else df.repartitionByRange(*bounds)
    return by_range.sortWithinPartitions(*order)


def sum_groups(ranged: DataFrame, groups: Sequence[str], **sums: Column) -> DataFrame:
    """One row per distinct ``groups`` of ``in_ranges`` rows, with aggregates; rows stay where they are.

    The rows are sorted already, so sums over windows need no memory for all
    groups of a range, as a hash table of them would.
    """
    group = Window.partitionBy(*groups)
    so_far = F.count(F.lit(1)).over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = ranged.select(*groups, *[total.over(group).alias(name) for name, total in sums.items()], so_far.alias("_so_far"))
    return summed.where("_so_far = 1").drop("_so_far")


def assign_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str | Column],
    start_after: int = 0,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = start_after + 1, 2, ... in ``order_by`` order (NULLs first)."""
    return number_ranges(in_ranges(df, order_by, ranges), key_col, start_after)


def number_ranges(rows: DataFrame, key_col: str, start_after: int = 0) -> DataFrame:
    """Add ``key_col`` = start_after + 1, 2, ... to the rows of ``in_ranges``, in their order."""
    checkpoint_root(rows.sparkSession)
    return number_checkpointed(rows.checkpoint(eager=True), key_col, start_after)


def number_checkpointed(ranged: DataFrame, key_col: str, start_after: int = 0) -> DataFrame:
    """``number_ranges`` of rows, or a selection of rows, that were checkpointed in their ranges."""
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().alias("_id"),
    )
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    position = F.col("_id") - F.shiftleft(F.col("_range").cast("bigint"), _PARTITION_SHIFT)
    return tagged.join(F.broadcast(offsets), "_range").select(
        (F.lit(int(start_after)).cast("bigint") + F.col("_offset") + position + 1).alias(key_col),
        *[F.col(c) for c in ranged.columns],
    )
