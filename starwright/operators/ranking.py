"""Rank within groups that may be too large for one task.

``rank() over (partition by g order by v desc)`` sorts each group in one
task, so a group that grows with the data (a month's customers, say) or
holds a third of all rows becomes the bottleneck.  Here rows are first counted
per ``(g, v)``, map-side, so that a value shared by very many rows becomes one
row.  These counts are range-partitioned on ``(g, v desc)``, which spreads a
large group over many ranges, and a value's rank is

    1 + rows of its group in earlier ranges + rows of greater values in its range

where the first sum comes from a table with one row per range and group (at
most ranges + groups rows).  The ranks then join back to the rows; adaptive
execution splits a shared value there.  The ranged counts are checkpointed
once so every branch sees the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import checkpoint_root


def rank_desc_within(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = rank by ``value_col`` descending within ``group_cols`` (1, 1, 3)."""
    checkpoint_root(df.sparkSession)
    groups = [f"_group_{g}" for g in group_cols]
    counts = df.groupBy(
        *[F.col(g).alias(name) for g, name in zip(group_cols, groups)], F.col(value_col).alias("_value")
    ).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col("_value").desc_nulls_last()]
    by_range = counts.repartitionByRange(ranges, *order) if ranges else counts.repartitionByRange(*order)
    ranged = by_range.checkpoint(eager=True).withColumn("_range", F.spark_partition_id())

    def rows_before(window: Window) -> Column:
        return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    earlier_ranges = (
        ranged.groupBy("_range", *groups)
        .agg(F.sum("_n").alias("_n"))
        .select(
            F.col("_range").alias("_of_range"),
            *[F.col(g).alias(f"{g}_of_range") for g in groups],
            rows_before(Window.partitionBy(*groups).orderBy("_range")).alias("_before"),
        )
    )
    same_range = F.col("_range") == F.col("_of_range")
    same_value = F.col(value_col).eqNullSafe(F.col("_value"))
    for column, name in zip(group_cols, groups):
        same_range = same_range & F.col(name).eqNullSafe(F.col(f"{name}_of_range"))
        same_value = same_value & F.col(column).eqNullSafe(F.col(name))
    in_range = Window.partitionBy("_range", *groups).orderBy(F.col("_value").desc_nulls_last())
    ranks = (
        ranged.withColumn("_greater", rows_before(in_range))
        .join(earlier_ranges, same_range)
        .select(*groups, "_value", (F.col("_before") + F.col("_greater") + 1).cast("int").alias("_rank"))
    )
    return df.join(ranks, same_value).select(*df.columns, F.col("_rank").alias(rank_col))
