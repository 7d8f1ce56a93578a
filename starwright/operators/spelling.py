"""Pairs of texts that few edits turn into one another, without comparing all texts.

If at most ``edits`` characters are inserted, deleted or replaced between two
texts, deleting at most ``edits`` characters from each can make them equal.  So
each text is listed under all texts that such deletions leave, and only texts
listed under the same one are compared.  A text of n characters has about
n * n / 2 such entries for two edits; unlike shared words or letter groups,
they don't bring together texts that merely hold a common word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_text(text: Column) -> Column:
    """``text`` in lower case, with single spaces and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), " +", " "))


def _shortened(entries: Column) -> Column:
    """Each ``(text, from)`` with one character deleted at or after ``from``, so that no two deletions come twice."""

    def each(entry: Column) -> Column:
        places = F.when(F.length(entry["text"]) >= entry["from"], F.sequence(entry["from"], F.length(entry["text"])))
        return F.transform(
            F.coalesce(places, F.array().cast("array<int>")),
            lambda at: F.struct(
                F.concat(F.substring(entry["text"], F.lit(1), at - 1), F.substring(entry["text"], at + 1, F.length(entry["text"]))).alias("text"),
                at.alias("from"),
            ),
        )

    return F.flatten(F.transform(entries, each))


def near_texts(texts: DataFrame, text_col: str, edits: int = 2) -> DataFrame:
    """``first, second, edits`` for each two different texts at most ``edits`` edits apart, with ``first < second``.

    An edit inserts, deletes or replaces one character.  Repeated texts count
    once and null ones are left out.

    The entries are sorted and merged: there are hundreds for each text, which
    the size estimate of the table doesn't show, so without the hint they could
    all be sent to every worker.
    """
    distinct = texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull()).distinct()
    levels = [F.array(F.struct(F.col("text").alias("text"), F.lit(1).alias("from")))]
    for _ in range(edits):
        levels.append(_shortened(levels[-1]))
    left = F.array_distinct(F.transform(F.concat(*levels), lambda e: F.xxhash64(e["text"])))
    entries = distinct.select("text", F.explode(left).alias("entry"))
    first, second = entries.withColumnRenamed("text", "first"), entries.withColumnRenamed("text", "second")
    close = F.abs(F.length("first") - F.length("second")) <= edits
    found = first.join(second.hint("merge"), "entry").where((F.col("first") < F.col("second")) & close).select("first", "second").distinct()
    return found.withColumn("edits", F.levenshtein("first", "second")).where(F.col("edits") <= edits)
