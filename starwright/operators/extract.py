"""Snapshot and watermark-based incremental extraction.

A snapshot load copies a fixed column list of every valid source row.  An
incremental load keeps only rows changed since the table's high-water mark:
the latest load time recorded for it in an append-only log of
``(table_name, update_dt)`` rows.  The mark is the *load* time, not the data's
latest stamp, so a row stamped at or before an earlier load is never picked
up again and a row stamped in the future is picked up by every later load.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.common import LOW, ntz, parse_ntz
from starwright.sources.rules import WATERMARK_LOG_SCHEMA, StagingTable


def passes(table: StagingTable, source_columns: list[str]) -> Column:
    """A row passes every rule: a conjunction the Parquet reader can push down."""
    cond = F.lit(True)
    for kind, c in table.rule_order(source_columns):
        if kind == "null":
            cond = cond & F.col(c).isNotNull()
        else:
            cond = cond & (F.col(c).isNull() | (F.length(F.col(c)) <= table.widths[c]))
    return cond


def valid_rows(src: DataFrame, table: StagingTable, keep: Sequence[str] = ()) -> DataFrame:
    """The staged projection (plus ``keep``) of the rows of ``src`` that break no rule."""
    return src.where(passes(table, src.columns)).select(*table.columns, *keep)


def quarantined_rows(src: DataFrame, table: StagingTable, table_name: str) -> DataFrame:
    """One row per rejected source row: table, the row's id and its first broken rule."""
    return src.where(~passes(table, src.columns)).select(
        F.lit(table_name).alias("table_name"),
        F.col(table.key).cast("bigint").alias("row_id"),
        table.reason(src.columns).alias("reason"),
    )


def empty_log(spark: SparkSession) -> DataFrame:
    """An empty watermark log."""
    return spark.createDataFrame([], WATERMARK_LOG_SCHEMA)


def watermarks(log: DataFrame, names: Sequence[str]) -> DataFrame:
    """Latest ``update_dt`` per asked name (exact match), or the low sentinel.

    One row per name: ``table_name``, ``watermark``.
    """
    spark = log.sparkSession
    asked = spark.createDataFrame([(n,) for n in names], "table_name string")
    latest = (
        log.join(asked, "table_name", "left_semi")
        .groupBy("table_name")
        .agg(F.max("update_dt").alias("update_dt"))
    )
    return asked.join(latest, "table_name", "left").select(
        "table_name", F.coalesce("update_dt", ntz(LOW)).alias("watermark")
    )


def watermark_value(log: DataFrame, table_name: str) -> _dt.datetime:
    """The high-water mark of one table as a value, to filter its next load.

    A single aggregated value reaches the driver; the change filter then
    carries it as a literal that the Parquet scan can push down.
    """
    row = log.where(F.col("table_name") == table_name).agg(F.max("update_dt")).first()
    return row[0] if row is not None and row[0] is not None else parse_ntz(LOW)


def watermark_values(log: DataFrame, table_names: Sequence[str]) -> dict[str, _dt.datetime]:
    """High-water marks of several tables from one aggregation of the log."""
    rows = (
        log.where(F.col("table_name").isin(list(table_names)))
        .groupBy("table_name")
        .agg(F.max("update_dt").alias("wm"))
        .collect()
    )
    found = {r["table_name"]: r["wm"] for r in rows if r["wm"] is not None}
    return {n: found.get(n, parse_ntz(LOW)) for n in table_names}


def changed_since(
    df: DataFrame,
    wm: str | _dt.datetime,
    updated_col: str = "last_update",
    deleted_col: str = "deleted",
) -> DataFrame:
    """Rows deleted or updated strictly after ``wm``; a NULL deletion defers to the update."""
    mark = ntz(wm)
    return df.where((F.col(deleted_col) > mark) | (F.col(updated_col) > mark))


def advance_watermark(log: DataFrame, table_name: str, run_ts: str | _dt.datetime) -> DataFrame:
    """The log with one more row for ``table_name`` at the load time ``run_ts``."""
    spark = log.sparkSession
    row = spark.range(1).select(
        F.lit(table_name).cast("string").alias("table_name"), ntz(run_ts).alias("update_dt")
    )
    return log.unionByName(row)
