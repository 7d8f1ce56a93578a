"""Integrity checks that return their violations as DataFrames.

Each check is one distributed job over whole tables; a load fails when a check
it depends on finds anything.  NULL counts and widths are
single aggregations.  Duplicate keys are counted on the key columns alone, and
only rows of repeated keys are compared in full.  Orphan references are counted
per value first, so that the anti join sees each value once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """``table_name, column_name, null_count`` for each listed column, zeros included."""
    agg = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count")) for c in columns]
    )
    return agg.select(F.lit(table_name).alias("table_name"), F.explode(entries).alias("e")).select(
        "table_name", "e.column_name", "e.null_count"
    )


def width_violations(df: DataFrame, table_name: str, widths: Mapping[str, int]) -> DataFrame:
    """``table_name, column_name, over_long, max_length`` per bounded text column."""
    aggs = []
    for c, w in widths.items():
        aggs.append(F.count_if(F.length(F.col(c)) > w).cast("bigint").alias(f"{c}__over"))
        aggs.append(F.max(F.length(F.col(c))).cast("int").alias(f"{c}__max"))
    agg = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__over").alias("over_long"),
                F.col(f"{c}__max").alias("max_length"),
            )
            for c in widths
        ]
    )
    return agg.select(F.lit(table_name).alias("table_name"), F.explode(entries).alias("e")).select(
        "table_name", "e.column_name", "e.over_long", "e.max_length"
    )


def duplicate_keys(
    df: DataFrame, table_name: str, key: str, within: str | None = None
) -> DataFrame:
    """Key values held by more than one row (per ``within`` value, if given).

    ``table_name, key_value, snapshot_ts, copies, identical``: ``copies`` is
    the number of rows holding the key and ``identical`` whether they are
    all equal in every column.
    """
    scope = [key] + ([within] if within else [])
    repeated = (
        df.groupBy(*[F.col(c).alias(f"_repeated_{c}") for c in scope])
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
    )
    same_key = F.lit(True)
    for c in scope:
        same_key = same_key & F.col(c).eqNullSafe(F.col(f"_repeated_{c}"))
    suspects = df.join(repeated, same_key, "left_semi")
    exact = suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = (
        exact.groupBy(*scope)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants"))
    )
    snapshot = F.col(within) if within else F.lit(None).cast("timestamp_ntz")
    return per_key.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("bigint").alias("key_value"),
        snapshot.alias("snapshot_ts"),
        F.col("copies").cast("bigint").alias("copies"),
        (F.col("_variants") == 1).alias("identical"),
    )


def orphan_references(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, child_name: str, parent_name: str
) -> DataFrame:
    """``child, parent, orphan_rows, orphan_values`` for one reference; NULLs are not orphans."""
    keys = parent.select(F.col(parent_col).alias(child_col)).distinct()
    per_value = child.where(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.join(keys, child_col, "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_values"),
    ).select(
        F.lit(child_name).alias("child"),
        F.lit(parent_name).alias("parent"),
        "orphan_rows",
        "orphan_values",
    )


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column], columns: Sequence[str]) -> DataFrame:
    """Add each defaulted column the input lacks; supplied columns keep their values."""
    present = set(df.columns)
    return df.select(
        *[F.col(c) if c in present else defaults[c].alias(c) for c in columns]
    )
