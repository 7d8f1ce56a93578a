"""Exact deduplication by content.

Rows are grouped by a 128-bit hash of their text together with the text
itself, so the hash spreads the groups and the bytes decide: texts with equal
hashes that differ stay apart.  Copies are combined within each task before
the shuffle, so a text that a third of all rows share moves once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("_id"), text.alias("_text"), F.unhex(F.md5(text)).alias("_hash"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of the documents with equal texts, the one with the ``keep`` ("smallest" or
    "largest") id stays.  A null text equals an empty one.  A null id stays only
    if its group has no other.  Rows that repeat an id and its text are listed
    and marked as often as they occur.  Other columns are ignored.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    rows = _keyed(docs, id_col, text_col)
    groups = rows.groupBy("_hash", "_text").agg(chosen("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    members = rows.select("_id", "_hash", F.sha2("_text", 256).alias("text_sha256"))
    return members.join(groups, ["_hash", "text_sha256"]).select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def without_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """``docs`` with one row for each text: the one ``exact_copies`` keeps, all columns unchanged.

    Exactly one row stays of rows that repeat an id and its text.
    """
    chosen = {"smallest": F.min_by, "largest": F.max_by}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(
        F.unhex(F.md5(text)).alias("_hash"),
        text.alias("_text"),
        F.struct(F.struct(*[F.col(f"`{c}`") for c in others]).alias("of"), F.col(text_col).isNull().alias("no_text")).alias("_row"),
    )
    # ids that are null come last, whichever end is kept
    rank = F.struct(F.col(f"_row.of.`{id_col}`").isNull() if keep == "smallest" else F.col(f"_row.of.`{id_col}`").isNotNull(),
                    F.col(f"_row.of.`{id_col}`"))
    kept = rows.groupBy("_hash", "_text").agg(chosen("_row", rank).alias("_row"))
    back = {text_col: F.when(~F.col("_row.no_text"), F.col("_text"))}
    return kept.select(*[back.get(c, F.col(f"_row.of.`{c}`")).alias(c) for c in docs.columns])
