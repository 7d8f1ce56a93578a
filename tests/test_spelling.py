"""Near texts against the distances of all pairs, on texts made up for the tests."""

import random
from itertools import combinations

from starwright.operators.spelling import near_texts


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_texts(spark):
    rng = random.Random(8)
    texts = ["", "a", "é", "ab", "9 höhe str", "9 hohe str", "12 main street", "21 main street", "12 maine streets"]
    texts += ["".join(rng.choice("abß ") for _ in range(rng.randrange(2, 9))) for _ in range(150)]
    rows = [(t,) for t in [*texts, None, texts[5]]]
    for most in (1, 2):
        want = {(a, b): _edits(a, b) for a, b in combinations(sorted(set(texts)), 2) if _edits(a, b) <= most}
        found = near_texts(spark.createDataFrame(rows, "t string"), "t", most).collect()
        assert {(r["first"], r.second): r.edits for r in found} == want
        assert len(found) == len(want)


def test_entries_are_not_broadcast(spark, capsys):
    texts = spark.createDataFrame([("12 main street",), ("21 main street",)], "t string")
    near_texts(texts, "t").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [entry" in plan and "Broadcast" not in plan
