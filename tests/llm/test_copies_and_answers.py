"""Exact copies by plain grouping, and benchmark items that count only with their answer; all rows are made up."""

import hashlib
import random

import pytest

from starwright.llm import decontamination, exact


@pytest.mark.parametrize("keep, chosen", [("smallest", min), ("largest", max)])
def test_exact_copies_by_grouping(spark, keep, chosen):
    rng = random.Random(4)
    texts = [None, "", "a", "A", "a ", "é", "é", "x" * 200_000, "x" * 199_999 + "y"]
    rows = [(i, rng.choice(texts)) for i in range(300)]
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    want = {
        (i, chosen(ids), len(ids), i == chosen(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = exact.exact_copies(docs, keep=keep).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want
    assert {r.doc_id for r in exact.without_copies(docs, keep=keep).collect()} == {chosen(ids) for ids in groups.values()}


def test_items_count_only_with_their_answer(spark):
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(9000)}"
    question, answer = " ".join(word() for _ in range(30)), " ".join(word() for _ in range(8))
    filler = lambda n: " ".join(word() for _ in range(n))
    docs = spark.createDataFrame(
        [
            (1, f"{filler(50)} {question} {answer} {filler(50)}"),
            (2, f"{filler(50)} {question} {filler(50)}"),
            (3, f"{filler(50)} {answer} {filler(50)}"),
            (4, f"{question} {filler(3000)} {answer}"),  # too far apart to belong together
            (5, f"{filler(20)} {question.upper()}\n{answer}"),
        ],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(7, question, answer), (8, "nowhere to be found at all", None)], "item_id int, text string, answer string")
    found = lambda **options: {r.doc_id for r in decontamination.find_items(docs, items, **options).collect()}
    assert found() == {1, 2, 4, 5}
    assert found(answer_col="answer") == {1, 5}
