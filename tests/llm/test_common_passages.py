"""Passages that most documents share, against plain Python on words made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import repeated_bytes, repeated_words, repeats


def _texts(n):
    rng = random.Random(8)
    words = lambda k: [f"w{rng.randrange(9000)}" for _ in range(k)]
    passage = words(150)
    return [" ".join(words(30) + passage * (i % 4 > 0) + words(rng.randrange(40))) for i in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t) for i, t in enumerate(_texts(240))]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


@pytest.fixture
def short_batches(spark):
    """Several slices in each task."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "25")
    yield
    spark.conf.set(name, before)


def test_words_after_the_first_occurrence_go(docs, short_batches):
    seen, want = set(), {}
    for i, text in enumerate(_texts(240)):
        words, gone = text.split(), set()
        for k in range(len(words) - 19):
            run = tuple(words[k : k + 20])
            if run in seen:
                gone.update(range(k, k + 20))
            seen.add(run)
        want[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    assert {r.doc_id: r.kept for r in repeated_words.remove_repeated_words(docs).collect()} == want


def test_bytes_of_all_occurrences_go(docs, short_batches):
    texts, times = _texts(240), {}
    for t in texts:
        for k in range(len(t) - 399):
            times[t[k : k + 400]] = times.get(t[k : k + 400], 0) + 1
    want = {}
    for i, t in enumerate(texts):
        gone = set()
        for k in range(len(t) - 399):
            if times[t[k : k + 400]] > 1:
                gone.update(range(k, k + 400))
        want[i] = "".join(c for k, c in enumerate(t) if k not in gone)
    assert {r.doc_id: bytes(r.kept).decode() for r in repeated_bytes.remove_repeated_bytes(docs).collect()} == want


def test_anchors_of_common_passages_see_equal_stretches(spark, docs):
    rows = docs.selectExpr("doc_id AS _id", "text AS _text")
    frequent = repeats.frequent_grams(rows, repeated_words._units, 1 << 20)
    assert len(frequent) == 150 - repeated_words.GRAM + 1
    s = repeated_words._units(pa.array(_texts(240)))

    def most_contents(frequent):
        found = {}
        for start, stop, anchor, *_ in zip(*repeats.stretches(s, 20, repeated_words.GRAM, frequent), strict=True):
            found.setdefault(anchor, set()).add(s.data[start : stop + 19].tobytes())
        return max(map(len, found.values()))

    assert most_contents(np.empty(0, np.uint64)) > 50
    assert most_contents(frequent) == 1
