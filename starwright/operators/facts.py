"""Surrogate-key lookups that turn natural keys and timestamps into fact keys.

``attach_date_key`` finds the calendar key of the day a timestamp falls on.
The calendar has one row per loaded day, a size fixed by the caller's
``load_date`` calls rather than by the facts, so it is broadcast.

``attach_versions`` finds dimension versions by natural key.  By default
every version matches, active or not, so a key with n versions yields n
rows.  ``version_lists`` and ``versions_at`` look up only the versions whose
half-open validity range holds a timestamp, as a list on each row, so that a
row without one is still there to be reported.  Dimensions can be as large as the facts, so the join
strategy is left to the planner and adaptive execution (which also splits
skewed keys such as a popular disc).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_date_key(
    df: DataFrame,
    calendar: DataFrame,
    ts_col: str,
    out_col: str,
    how: str = "inner",
) -> DataFrame:
    """Add ``out_col`` = date_dim_pk of ``to_date(ts_col)``; NULL or dropped when absent."""
    days = F.broadcast(
        calendar.select(
            F.col("date_actual").alias(f"_{out_col}_day"),
            F.col("date_dim_pk").alias(out_col),
        )
    )
    joined = df.join(days, F.to_date(F.col(ts_col)) == F.col(f"_{out_col}_day"), how)
    return joined.drop(f"_{out_col}_day")


def attach_versions(
    df: DataFrame, dim: DataFrame, natural_key: str, pk: str, out_col: str
) -> DataFrame:
    """Add ``out_col`` = the ``pk`` of each version of ``natural_key``; rows without any drop."""
    versions = dim.select(F.col(natural_key).alias("_version_of"), F.col(pk).alias(out_col))
    return df.join(versions, F.col(natural_key) == F.col("_version_of")).drop("_version_of")


def version_lists(
    dim: DataFrame,
    natural_key: str,
    pk: str,
    out_col: str,
    valid_from: str = "effective_date_from",
    valid_to: str = "effective_date_to",
) -> DataFrame:
    """One row per natural key with all its versions (at most one per load) in ``out_col``."""
    version = F.struct(F.col(pk).alias("pk"), F.col(valid_from).alias("start"), F.col(valid_to).alias("end"))
    return dim.groupBy(natural_key).agg(F.collect_list(version).alias(out_col))


def versions_at(versions: str, at: str) -> Column:
    """The keys of the listed versions that are valid at ``at``; an empty array if none is."""
    valid = F.filter(versions, lambda v: (v["start"] <= F.col(at)) & (F.col(at) < v["end"]))
    return F.coalesce(F.transform(valid, lambda v: v["pk"]), F.array().cast("array<bigint>"))
