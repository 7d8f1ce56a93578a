"""Words, word hashes and blocks of numbers in numpy, for functions that run on Arrow batches.

A word is a run of bytes other than space and the control characters 9 to 13.
Texts are processed in slices of a megabyte (or one text, if it is
longer), so memory does not follow the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=U64)  # one random number for each byte
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of some texts: byte ranges in ``data``, hashes, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # words of text i are first[i] to first[i + 1]
    offsets: np.ndarray  # bytes of text i are offsets[i] to offsets[i + 1]

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, U64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def prefix_hashes(data: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Running sums from which ``range_hashes`` takes the hash of any byte range."""
    sums = np.empty(len(data) + 1, U64)
    sums[0] = 0
    np.cumsum(codes[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array and the offset of each text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes of text each, or of one row."""
    offsets = text_bytes(texts)[1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, min(end, len(texts))
        row = end


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text; ``lower`` hashes A-Z like a-z."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # a word ends with its text
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    hashes = range_hashes(prefix_hashes(data, _LOWER_CODES if lower else _CODES), starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets), offsets)


def runs_hashed(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive entries (the last n - 1 entries begin none)."""
    if len(hashes) < n:
        return np.empty(0, U64)
    total = np.zeros(len(hashes) - n + 1, U64)
    for k in range(n):
        total = total * U64(_BASE) + hashes[k : len(hashes) - n + 1 + k]
    return mixed(total)


def bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` equal ranges of 64-bit keys begins in sorted ``keys``, and the end."""
    return np.append(np.searchsorted(keys, _lows(buckets)), len(keys))


@lru_cache(8)
def _lows(buckets: int) -> np.ndarray:
    """The first key of each range, computed once in a worker."""
    return np.array([(b << 64) // buckets for b in range(buckets)], U64)


def bucket_count(spark) -> int:
    """Hash ranges for a shuffle of blocks: several per shuffle partition, so that they even out."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed(keys: np.ndarray) -> bytes:
    """The upper 48 bits of each 64-bit number."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()


def unpacked(blobs: list[bytes]) -> np.ndarray:
    """What ``packed`` was given, with the lower 16 bits 0."""
    body = np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, 6)
    keys = np.zeros((len(body), 8), np.uint8)
    keys[:, 2:] = body
    return keys.view("<u8").ravel()
