"""Sets of word shingles as sorted hashes, for similarity joins."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starwright.llm.words import U64, mixed, runs_hashed, words_of


class Sets(NamedTuple):
    """The sets of some texts one after the other: text i has ``hashes[first[i]:first[i + 1]]``, sorted."""

    hashes: np.ndarray
    first: np.ndarray
    keys: np.ndarray  # one number for each set, equal for equal sets; 0 for an empty set

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)


def shingle_sets(texts: pa.Array, size: int) -> Sets:
    """Distinct ``size``-word shingles of each text, A-Z in lower case; a shorter text is one shingle."""
    w = words_of(texts, lower=True)
    counts = np.diff(w.first)
    text = w.text_of_word
    full = runs_hashed(w.hashes, size)
    inside = np.arange(len(full)) + size <= w.first[text[: len(full)] + 1]
    hashes, owner = [full[inside]], [text[: len(full)][inside]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        hashes.append(runs_hashed(w.hashes, n)[w.first[short]] if len(short) else np.empty(0, U64))
        owner.append(short)
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.argsort(hashes)
    kind = np.uint16 if len(texts) < 1 << 16 else np.int64
    order = order[np.argsort(owner[order].astype(kind), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    hashes, owner = hashes[new], owner[new]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    sums = np.append(U64(0), np.cumsum(mixed(hashes + U64(0x5851F42D4C957F2D)), dtype=U64))
    keys = mixed(sums[first[1:]] - sums[first[:-1]])
    keys[first[1:] == first[:-1]] = 0
    return Sets(hashes, first, keys)
