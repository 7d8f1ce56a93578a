"""Suffix order and shared lengths equal brute force, also for texts far longer than one run of comparisons."""

import numpy as np
import pytest

from starwright.llm.repeated_bytes import RUN, shared_with_previous, suffix_array


@pytest.mark.parametrize("letters", [1, 2, 26])
def test_suffixes_and_shared_lengths(letters):
    rng = np.random.default_rng(letters)
    passage = rng.integers(0, letters, 60)
    texts = [np.concatenate([rng.integers(0, letters, k), passage, rng.integers(0, letters, k // 3)]) for k in (3 * RUN, 5, 90)]
    data = np.concatenate(texts).astype(np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    end_of = np.repeat(ends, sizes)
    suffixes = [data[i:e].tobytes() for i, e in enumerate(end_of)]
    order = suffix_array(data, end_of)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: (suffixes[i], i))

    def common(a: bytes, b: bytes) -> int:
        return next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))

    shared = shared_with_previous(data, order, ends - sizes, ends, 50)
    expected = [0] + [min(50, common(suffixes[a], suffixes[b])) for a, b in zip(order[:-1], order[1:], strict=True)]
    assert shared[order].tolist() == expected


def test_one_long_text_takes_few_steps(monkeypatch):
    data = np.random.default_rng(0).integers(0, 256, 40 * RUN).astype(np.uint8)
    size = np.array([len(data)])
    order = suffix_array(data, np.repeat(size, size))
    steps = []
    search = np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda *a, **k: steps.append(1) or search(*a, **k))
    shared_with_previous(data, order, size - size, size, 400)
    assert len(steps) < len(data) / 4
