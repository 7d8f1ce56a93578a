"""Repair of damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Turns may be missing, blank, repeated, cut off
or given to the wrong speaker.  ``repaired`` finds the cheapest edits that
make a conversation sound:

=======  ====  =====================================================
edit     cost  effect
=======  ====  =====================================================
Keep     0     the turn stays
Rerole   2     the turn stays and becomes the user's or assistant's
Delete   3     the turn goes (blank and repeated turns always do)
Insert   2     an empty user or assistant turn is put in
=======  ====  =====================================================

A cut-off turn that isn't deleted costs 1 more.

The edits form a lattice: a node is the number of turns read so far and the
last speaker written.  Two Dijkstra searches run towards each other, one from
the start and one from the sound ends.  They stop once every cheapest way
crosses between them, and the audit (initials of the edits) that sorts first
is read off those ways.

Spark groups the turns and keeps all texts; the search sees two characters a
turn.  A conversation is one row of the result, so it must fit in a row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
# who spoke last in the repaired conversation
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
SPEAKERS = ("", "system", "user", "assistant")
ENDS = (NOBODY, ASSISTANT)
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1  # costs
SOUND_PAIRS = ("su", "ua", "au")


class Edit(NamedTuple):
    before: int  # last speaker before and after the edit
    after: int
    name: str
    cost: int


def _next(speaker: int) -> int:
    """Who must speak after ``speaker``, apart from a system turn at the start."""
    return ASSISTANT if speaker == USER else USER


INSERTS = tuple(Edit(s, _next(s), "I", INSERT) for s in range(4))


@lru_cache(maxsize=1024)
def _edits(initial: str, fault: str) -> tuple[Edit, ...]:
    """All edits that use up a turn with this role initial and fault (b, d, t or -)."""
    found = [Edit(s, s, "D", DELETE) for s in range(4)]
    if fault in "bd":
        return tuple(found)
    extra = CUT_OFF if fault == "t" else 0
    for s in range(4):
        if initial == SPEAKERS[_next(s)][0]:
            found.append(Edit(s, _next(s), "K", KEEP + extra))
        elif initial == "s" and s == NOBODY:
            found.append(Edit(s, SYSTEM, "K", KEEP + extra))
        found.append(Edit(s, _next(s), "R", REROLE + extra))
    return tuple(found)


def _onward(turns: list[tuple[Edit, ...]], node: tuple[int, int]) -> Iterator[tuple[tuple[int, int], str, int]]:
    """Nodes one edit after ``node``, with the edit's name and cost."""
    at, speaker = node
    for edit in turns[at] if at < len(turns) else ():
        if edit.before == speaker:
            yield (at + 1, edit.after), edit.name, edit.cost
    yield (at, INSERTS[speaker].after), "I", INSERT


def _back(turns: list[tuple[Edit, ...]], node: tuple[int, int]) -> Iterator[tuple[tuple[int, int], str, int]]:
    """Nodes one edit before ``node``, with the edit's name and cost."""
    at, speaker = node
    for edit in turns[at - 1] if at else ():
        if edit.after == speaker:
            yield (at - 1, edit.before), edit.name, edit.cost
    for edit in INSERTS:
        if edit.after == speaker:
            yield (at, edit.before), "I", INSERT


class _Search:
    """Dijkstra's search from some nodes; ``settled`` maps nodes to costs in the order they were reached."""

    def __init__(self, turns, sources, edges, direction: int):
        self.turns, self.edges, self.direction = turns, edges, direction
        self.settled: dict[tuple[int, int], int] = {}
        # of equal costs, the node nearest to the sources comes first, so that free edits lead to later nodes
        self.heap = [(0, direction * at, speaker) for at, speaker in sources]
        heapq.heapify(self.heap)

    @property
    def least(self) -> float:
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self, other: _Search) -> float:
        """Settle the next node; return the least cost of a way through it that ``other`` completes."""
        cost, place, speaker = heapq.heappop(self.heap)
        node = (self.direction * place, speaker)
        if node in self.settled:
            return float("inf")
        self.settled[node] = cost
        best = cost + other.settled.get(node, float("inf"))
        for nearby, _, more in self.edges(self.turns, node):
            if nearby not in self.settled:
                heapq.heappush(self.heap, (cost + more, self.direction * nearby[0], nearby[1]))
            best = min(best, cost + more + other.settled.get(nearby, float("inf")))
        return best


@lru_cache(maxsize=4096)
def cheapest_edits(codes: str) -> tuple[int, str, tuple[tuple[int | None, str | None], ...]]:
    """Cost, audit and repaired turns for ``codes``: the role's initial and the fault of each turn.

    A repaired turn is the place of the turn it comes from (None if inserted)
    and its new role (None if it keeps its own).
    """
    turns = [_edits(codes[k], codes[k + 1]) for k in range(0, len(codes), 2)]
    start = (0, NOBODY)
    ahead = _Search(turns, [start], _onward, 1)
    behind = _Search(turns, [(len(turns), s) for s in ENDS], _back, -1)
    best = float("inf")
    # beyond this sum, each cheapest way has an edit from a node settled ahead to one settled behind
    while ahead.least + behind.least <= best:
        if behind.least <= ahead.least:
            best = min(best, behind.settle(ahead))
        else:
            best = min(best, ahead.settle(behind))
    # what remains to be paid from each node of a cheapest way
    rest = dict(behind.settled)
    for node, cost in reversed(ahead.settled.items()):
        if node not in rest and any(cost + c + rest.get(n, best + 1) == best for n, _, c in _onward(turns, node)):
            rest[node] = best - cost
    audit, repaired, node = [], [], start
    while rest[node] or node[0] < len(turns):
        ways = [(name, n) for n, name, c in _onward(turns, node) if c + rest.get(n, best + 1) == rest[node]]
        source = node[0]
        name, node = min(ways)
        audit.append(name)
        if name != "D":
            repaired.append((None if name == "I" else source, None if name == "K" else SPEAKERS[node[1]]))
    return best, "".join(audit), tuple(repaired)


_REPAIR = (
    T.StructType()
    .add("cost", T.LongType())
    .add("audit", T.StringType())
    .add("sources", T.ArrayType(T.IntegerType()))
    .add("roles", T.ArrayType(T.StringType()))
)


@F.pandas_udf(_REPAIR)
def _repair(codes: pd.Series) -> pd.DataFrame:
    found = [cheapest_edits(c) for c in codes]
    return pd.DataFrame(
        {
            "cost": [cost for cost, _, _ in found],
            "audit": [audit for _, audit, _ in found],
            "sources": [[source for source, _ in turns] for _, _, turns in found],
            "roles": [[role for _, role in turns] for _, _, turns in found],
        }
    )


def _fault(text: Column, seen_before: Column) -> Column:
    """b for a blank text, d for a repeated turn, t for a cut-off text, - for none."""
    return (
        F.when(~text.rlike(WORD_CHARACTER), "b")
        .when(seen_before, "d")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t")
        .otherwise("-")
    )


def _number_of(codes: Column, fault: str) -> Column:
    return F.length(codes) - F.length(F.translate(codes, fault, ""))


def repaired(
    turns: DataFrame,
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of the repair, and the repaired turns.

    Columns: ``conversation``; ``gaps`` (places missing in ``order``);
    ``blank``, ``duplicate`` and ``truncated`` (turns whose first fault this
    is); ``illegal`` (adjacent turns whose speakers can't follow each other);
    ``cost``; ``audit``; ``turns`` (array of structs ``role, text``).

    Turns are taken by ``order`` (null first), then by role and text, so ties
    and repeated rows have a fixed place; a repeated row is a fault to repair.
    A null role or text reads as one space.  Turns without a conversation id
    form one conversation.  An empty table gives no rows.  Other columns are
    ignored.
    """
    rows = turns.select(
        F.col(conversation).alias("conv"),
        F.col(order).cast("long").alias("at"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    # one exchange by conversation serves the search for repeated turns and the grouping
    rows = rows.repartition("conv")
    rows = rows.withColumn("nth", F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("at")))
    turn = F.struct("at", "role", "text", "nth", _fault(F.col("text"), F.col("nth") > 1).alias("fault"))
    told = rows.groupBy("conv").agg(F.sort_array(F.collect_list(turn)).alias("told"))
    initial = lambda t: F.rpad(F.substring(t["role"], 1, 1), 1, " ")
    told = told.select(
        "conv",
        "told",
        F.array_join(F.transform("told", lambda t: t["fault"]), "").alias("faults"),
        F.array_join(F.transform("told", initial), "").alias("speakers"),
        F.array_join(F.transform("told", lambda t: F.concat(initial(t), t["fault"])), "").alias("codes"),
        F.filter("told.at", lambda at: at.isNotNull()).alias("places"),
    )
    pair = lambda k: F.substring(F.col("speakers"), k, F.lit(2))
    pairs = F.when(F.size("told") > 1, F.sequence(F.lit(1), F.size("told") - 1))
    found = told.withColumn("repair", _repair("codes"))
    repaired_turns = F.zip_with(
        "repair.sources",
        "repair.roles",
        lambda source, new_role: F.struct(
            F.coalesce(new_role, F.get("told", source)["role"]).alias("role"),
            F.coalesce(F.get("told", source)["text"], F.lit("")).alias("text"),
        ),
    )
    return found.select(
        F.col("conv").alias(conversation),
        F.coalesce(
            F.array_max("places") - F.array_min("places") + 1 - F.size(F.array_distinct("places")), F.lit(0)
        ).cast("long").alias("gaps"),
        *[
            _number_of(F.col("faults"), fault).cast("long").alias(name)
            for fault, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))
        ],
        F.coalesce(F.size(F.filter(pairs, lambda k: ~pair(k).isin(*SOUND_PAIRS))), F.lit(0)).cast("long").alias("illegal"),
        "repair.cost",
        "repair.audit",
        repaired_turns.alias("turns"),
    )
