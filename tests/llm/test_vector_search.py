"""The inverted multi-index against a comparison of all vectors, on vectors made up for the tests."""

import math
import random

import numpy as np

from starwright.llm.vector_search import cells_by_distance, nearest

LAYOUT = "vec_id long, embedding array<float>, id string, cell int, query_id string"


def _frame(spark, rows):
    return spark.createDataFrame([(i, v, "clash", 1, "clash") for i, v in rows], LAYOUT).repartition(3)


def _found(spark, rows, **options):
    vectors = _frame(spark, rows)
    got = {}
    for r in nearest(vectors, vectors.where("vec_id % 10 = 0"), **options).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.score, r.vec_id))
    return got


def _by_comparison(rows, k):
    exact = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    return {
        q: [(n, *x) for n, x in enumerate(sorted((math.dist(exact[q], exact[i]), i) for i in exact if i != q)[:k], 1)]
        for q in exact
        if q % 10 == 0
    }


def _close(got, want):
    assert got.keys() == want.keys()
    for q in want:
        assert [(n, i) for n, _, i in got[q]] == [(n, i) for n, _, i in want[q]]
        assert np.allclose([s for _, s, _ in got[q]], [s for _, s, _ in want[q]], rtol=1e-12)


def test_cells_come_by_distance():
    first, second = np.array([3.0, 1.0, 1.0]), np.array([0.5, 9.0])
    pairs = list(cells_by_distance(first, second))
    assert sorted(pairs) == [(i, j) for i in range(3) for j in range(2)]
    sums = [first[i] + second[j] for i, j in pairs]
    assert sums == sorted(sums)


def test_few_vectors_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0 + i % 3, float(i // 4), 2.0]) for i in range(9)]
    odd = [(10, None), (11, []), (12, [0.0, 0.0, 0.0]), (13, [1.0, None, 1.0]), (14, [nan, 1.0, 1.0]), (20, [inf, 1.0, 1.0]), (15, [1.0])]
    _close(_found(spark, [*rows, *odd]), _by_comparison(rows, 10))
    assert _found(spark, odd[:6]) == {}
    assert _found(spark, []) == {}


def test_a_third_of_all_vectors_are_equal(spark):
    rng = random.Random(5)
    rows = [(i, [0.5, 0.25, 1.0, -1.0] if i % 3 == 0 else [rng.gauss(0, 1) for _ in range(4)]) for i in range(600)]
    got, want = _found(spark, rows, k=5, recall=1.0), _by_comparison(rows, 5)
    _close({q: v for q, v in got.items() if q % 3 == 0}, {q: v for q, v in want.items() if q % 3 == 0})


def test_recall_in_clusters(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 5, (40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(0, 0.4, 16)).tolist()) for i in range(5000)]
    got, want = _found(spark, rows), _by_comparison(rows, 10)
    assert all(len(got[q]) == 10 for q in want)
    hits = sum(len({i for *_, i in got[q]} & {i for *_, i in want[q]}) for q in want)
    assert hits >= 0.95 * 10 * len(want)
