"""How many members sets have in common, for all pairs of sets that share any.

Sets are given as rows ``(set, member)``: films and the customers who rented
them, say.  Each member's sets are gathered in an array, whose pairs are then
counted; the counts are combined within each task before they are shuffled.
A member of d sets makes about d*d/2 pairs, so one busy member could fill a
task.  Its array is therefore cut into pieces of ``piece`` sets, each paired
with itself and with everything after it, and the pieces are dealt out evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairing_work(rows: DataFrame, set_col: str, member_col: str, piece: int = 64) -> DataFrame:
    """Units of work ``(firsts, seconds)``: pair each set in ``firsts`` with those in ``seconds`` that sort after it.

    ``seconds`` starts with ``firsts``.  Members of one set only make no work.
    """
    sets = F.sort_array(F.collect_set(set_col))
    gathered = rows.where(F.col(member_col).isNotNull()).groupBy(member_col).agg(sets.alias("sets"))
    starts = F.sequence(F.lit(1), F.size("sets") - 1, F.lit(piece))
    units = gathered.where(F.size("sets") > 1).select(member_col, "sets", F.explode(starts).alias("start"))
    # small rows make many pairs, so the number of tasks must not be left to their size in bytes
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return units.repartition(tasks, F.col(member_col), F.col("start")).select(
        F.expr(f"slice(sets, start, {int(piece)})").alias("firsts"),
        F.expr("slice(sets, start, size(sets))").alias("seconds"),
    )


def shared_members(rows: DataFrame, set_col: str, member_col: str, piece: int = 64) -> DataFrame:
    """``first, second, shared``: members in both of two different sets, each pair once with ``first < second``.

    Repeated rows count once; rows with a null set or member are left out, as
    are pairs that share nothing.
    """
    work = pairing_work(rows, set_col, member_col, piece)
    firsts = work.select(F.explode("firsts").alias("first"), "seconds")
    pairs = firsts.select("first", F.explode("seconds").alias("second")).where(F.col("first") < F.col("second"))
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("shared"))
