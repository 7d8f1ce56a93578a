"""Conversation repair against dynamic programming, and on odd rows. All turns are made up for the tests."""

import random

from starwright.llm.conversations import cheapest_edits, repaired

LAYOUT = "conv_id long, turn long, role string, text string, told string, codes int, conv string"


def _by_dynamic_programming(codes):
    """Cost and least audit, from the best (cost, audit) of each last speaker after each turn."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def offer(table, speaker, value):
        table[speaker] = min(value, table.get(speaker, value))

    def insert():
        for _ in range(3):
            for speaker, (cost, audit) in list(best.items()):
                offer(best, after[speaker], (cost + 2, audit + "I"))

    insert()
    for initial, fault in zip(codes[::2], codes[1::2], strict=True):
        found = {}
        for speaker, (cost, audit) in best.items():
            offer(found, speaker, (cost + 3, audit + "D"))
            if fault not in "bd":
                cut = fault == "t"
                offer(found, after[speaker], (cost + 2 + cut, audit + "R"))
                if initial == after[speaker] or (initial == "s" and speaker == ""):
                    offer(found, initial, (cost + cut, audit + "K"))
        best = found
        insert()
    return min(best[s] for s in ("", "a") if s in best)


def test_cheapest_edits():
    rng = random.Random(7)
    cases = ["", "a-" * 300, "u-" * 301]
    cases += ["".join(rng.choice("suuaax ") + rng.choice("----tbd") for _ in range(rng.randrange(9))) for _ in range(3000)]
    for codes in cases:
        assert cheapest_edits(codes)[:2] == _by_dynamic_programming(codes)


def test_very_long_conversation():
    cost, audit, turns = cheapest_edits("u-" * 20_000)
    assert (cost, len(audit), len(turns)) == (20_000, 20_000, 20_000)


def _repairs(spark, rows):
    given = spark.createDataFrame([(*r, "clash", 1, "clash") for r in rows], LAYOUT)
    return {r.conv_id: r for r in repaired(given).collect()}


def test_faults_and_repaired_turns(spark):
    found = _repairs(
        spark,
        [
            (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "I am"),
            (2, 0, "assistant", "Welcome."), (2, 1, "user", " \n"),
            (3, None, None, None), (3, 5, "user", "x" * 300_000 + "!"),
            (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
        ],
    )
    assert len(found) == 4
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 4, "KKDK")
    assert [tuple(t) for t in one.turns] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "I am")]
    assert (found[2].blank, found[2].cost, found[2].audit) == (1, 5, "IKD")
    assert [tuple(t) for t in found[2].turns] == [("user", ""), ("assistant", "Welcome.")]
    assert (found[3].gaps, found[3].blank, found[3].cost, found[3].audit) == (0, 1, 5, "DKI")
    assert (found[None].cost, found[None].audit) == (0, "KK")


def test_no_conversations(spark):
    assert _repairs(spark, []) == {}
