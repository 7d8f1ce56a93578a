"""The word model against plain counting, on texts made up for the test."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from starwright.llm import language_model


def _runs(text, order):
    tokens = ["<s>"] * (order - 1) + [*(text or "").lower().split(), "</s>"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def _discounts(counts):
    n = [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
    if 0 in n:
        return 0, 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    return 0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k) for k in (1, 2, 3))


def _model(texts, order):
    """Probability of a run's last word: modified Kneser-Ney by its definition."""
    counts = {order: Counter(run for t in texts for run in _runs(t, order))}
    for n in range(order - 1, 0, -1):  # different words before each shorter run
        counts[n] = Counter(run[1:] for run in counts[n + 1])
    followers = {n: defaultdict(dict) for n in counts}
    for n, found in counts.items():
        for run, c in found.items():
            followers[n][run[:-1]][run[-1]] = c
    less = {n: _discounts(found) for n, found in counts.items()}

    def probability(run):
        n, after = len(run), followers[len(run)].get(run[:-1], {})
        lower = probability(run[1:]) if n > 1 else 1 / (len(after) + 1)
        if not after:
            return lower
        taken = sum(less[n][min(c, 3)] for c in after.values())
        c = after.get(run[-1], 0)
        return (c - less[n][min(c, 3)] + taken * lower) / sum(after.values())

    return probability


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_the_definition(spark, order):
    rng = random.Random(order)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(40))) for _ in range(150)]
    texts += [None, "", texts[0].upper(), texts[0], "w1 " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = language_model.fit(docs.where("doc_id % 3 > 0"), order=order)
    want = _model([t for i, t in enumerate(texts) if i % 3], order)
    for r in language_model.score(docs, model).collect():
        score = sum(math.log10(want(run)) for run in _runs(texts[r.doc_id], order))
        assert r.score == pytest.approx(score, rel=1e-9), r


def test_large_counts_keep_their_size():
    counts = np.array([0, 1, 32_767, 32_768, 40_000, 10**9, 2**62])
    kept = language_model._count(language_model._code(counts))
    assert (kept[:4] == counts[:4]).all() and np.allclose(kept, counts, rtol=6e-4)


def test_files_are_mapped_once_in_a_worker(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c a b")], "doc_id long, text string")
    model, opened = language_model.fit(docs), []
    mapped = language_model._mapped
    monkeypatch.setattr(language_model, "_mapped", lambda path: opened.append(path) or mapped(path))
    grams = np.array([[1 << 40, 2 << 40], [1 << 40, 2 << 60]], np.uint64)
    for _ in range(3):
        language_model._Reader(model).log_probabilities(grams)
    assert len(opened) == len(set(opened))


def test_hadoop_names_of_s3(monkeypatch):
    asked = []

    class Systems:
        @staticmethod
        def from_uri(uri):
            asked.append(uri)

    monkeypatch.setattr(language_model.fs, "FileSystem", Systems)
    for uri in ("s3a://bucket/model", "s3n://bucket/model", "hdfs://host/s3a:/x"):
        language_model._store(uri)
    assert asked == ["s3://bucket/model", "s3://bucket/model", "hdfs://host/s3a:/x"]
