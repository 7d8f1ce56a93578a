"""Removing byte strings that occur more than once in a corpus.

Stretches that may hold a repeated string are dealt out to shards.  Each shard
sorts all suffixes of its stretches.  A string of the given length occurs
twice if its suffix shares that many bytes with a neighbour in the order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.repeats import Sequence, covered, repeated_ranges
from starwright.llm.words import U64, powers, prefix_hashes, slices, text_bytes

GRAM = 32
_BASE = 0x9E3779B97F4A7C15 | 1
SLICE = 2 << 20
RUN = 512
_BYTES = U64(1) << (U64(8) * np.arange(8, dtype=U64))  # the least numbers of 1 to 8 bytes


def suffix_array(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of ``data`` in the order of their suffixes, each up to its text's end; equal ones by position.

    ``ends`` has the end of the text for each position.  Suffixes are first
    sorted by 7 bytes.  As Larsson and Sadakane do, only groups that are still
    tied are then sorted again, by the rank of what follows, which doubles the
    compared length each time.
    """
    n = len(data)
    left = ends - np.arange(n)
    key = (_eights(data) & ~U64(255)) | np.minimum(left, 7).astype(U64)  # a suffix that ends comes before its extensions
    short = np.flatnonzero(left < 7)
    key[short] &= (~U64(0) << (U64(64) - U64(8) * left[short].astype(U64))) | U64(7)
    order = np.argsort(key)
    key = key[order]
    rank = np.empty(n + 1, np.int64)
    rank[n] = 0

    def ranked(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Give tied suffixes the place of their group's first one; return which places are tied."""
        new = np.append(True, keys[1:] != keys[:-1])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(keys)))
        rank[order[places]] = np.repeat(places[first], sizes) + 1
        return places[np.repeat(sizes > 1, sizes)]

    tied, reach = ranked(np.arange(n), key), 7
    while len(tied) and reach < left.max():
        suffix = order[tied]
        follows = np.where(left[suffix] > reach, rank[np.minimum(suffix + reach, n)], 0)
        key = rank[suffix] * (n + 1) + follows
        by_key = np.argsort(key)
        order[tied] = suffix[by_key]
        tied = ranked(tied, key[by_key])
        reach *= 2
    suffix = order[tied]
    order[tied] = suffix[np.lexsort([suffix, rank[suffix]])]
    return order


def _eights(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number, with zeros after the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    found = np.empty(len(data), U64)
    for k in range(8):
        part = padded[k : k + (len(data) - k + 7) // 8 * 8]
        found[k::8] = part.view(">u8")
    return found


def shared_with_previous(data: np.ndarray, order: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
    """For each position, how many bytes (``most`` at most) its suffix shares with the one before it in ``order``.

    Kasai's rule: a suffix shares at most one byte less than the suffix one
    byte earlier.  The texts (``starts`` to ``ends``) are cut into runs, which take
    each step together; only the first suffix of a run is compared from its start.
    Eight bytes are compared at once.
    """
    n = len(data)
    eights = _eights(data)
    before = np.zeros(n, np.int64)
    before[order[1:]] = order[:-1]
    left = np.repeat(ends, ends - starts) - np.arange(n)
    limits = np.minimum(np.minimum(left, left[before]), most)
    limits[order[:1]] = 0
    runs = -(-(ends - starts) // RUN)
    begin = np.repeat(starts, runs) + RUN * (np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs))
    size = np.minimum(np.repeat(ends, runs) - begin, RUN)
    by_size = np.argsort(-size)
    begin, size = begin[by_size], size[by_size]
    shared = np.zeros(n, np.int32)
    have = np.zeros(len(begin), np.int64)
    for step in range(int(size.max(initial=0))):
        live = np.searchsorted(-size, -step)  # longer runs come first
        here = begin[:live] + step
        other, limit = before[here], limits[here]
        h = np.minimum(np.maximum(have[:live] - 1, 0), limit)
        more = np.flatnonzero(h < limit)
        while len(more):
            at = h[more]
            differ = eights[here[more] + at] ^ eights[other[more] + at]
            h[more] = at = np.minimum(at + 8 - np.searchsorted(_BYTES, differ, side="right"), limit[more])
            more = more[(differ == 0) & (at < limit[more])]
        shared[here] = h
        have[:live] = h
    return shared


def _units(texts: pa.Array) -> Sequence:
    data, offsets = text_bytes(texts)
    sums = prefix_hashes(data)
    n = max(0, len(data) - GRAM + 1)
    grams = (sums[GRAM : GRAM + n] - sums[:n]) * powers(pow(_BASE, -1, 2**64), len(sums))[:n]
    grams ^= grams >> U64(32)
    return Sequence(data, grams * U64(0xBF58476D1CE4E5B9), offsets)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Id, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document.

    A byte of the UTF-8 text is removed if it lies in a string of ``length``
    bytes that also begins anywhere else, in any document; all occurrences go.
    ``n_spans`` counts the removed runs.  Repeats are judged on the texts as
    they are, and never cross documents.  ``length`` must be over 32.

    A null text counts as empty.  Ids are whole numbers and should be unique:
    rows that share one lose each other's repeats too.  Rows without an id are
    returned whole and compared with nothing.  Other columns are ignored.
    """

    def compare(ids: np.ndarray, starts: np.ndarray, copied: np.ndarray, pieces: list[np.ndarray]) -> list[np.ndarray]:
        number: dict[bytes, int] = {}
        which = np.array([number.setdefault(p.tobytes(), len(number)) for p in pieces])
        often = np.bincount(which, weights=1 + copied) > 1
        texts = [np.frombuffer(t, np.uint8) for t in number]
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        data = np.concatenate(texts)
        order = suffix_array(data, np.repeat(ends, sizes))
        shared = shared_with_previous(data, order, ends - sizes, ends, length) >= length
        again = shared.copy()
        again[order[:-1]] |= shared[order[1:]]
        windows = [again[e - s : e - length + 1] | o for e, s, o in zip(ends, sizes, often, strict=True)]
        return [windows[w] for w in which]

    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    found = repeated_ranges(rows.where("_id is not null"), _units, compare, length, GRAM, first_stays=False, most=SLICE)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["_text"]):
                part = batch.slice(lo, hi - lo)
                data, first = text_bytes(part["_text"])
                gone = np.append(covered(part["_ranges"], first), False)
                begins = gone & ~np.append(False, gone[:-1])
                begins[first[:-1]] = gone[first[:-1]]  # a run ends with its text
                some = np.diff(first) > 0
                total = lambda flags: pa.array(np.add.reduceat(flags, first[:-1], dtype=np.int64) * some)
                keep = ~gone[:-1]
                cuts = np.append(0, np.cumsum(keep))[first]
                kept = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data[keep].tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [part["_id"], pa.array(np.diff(first)), total(gone), total(begins), kept.cast(pa.binary())],
                    [id_col, "n_bytes", "n_removed", "n_spans", "kept"],
                )

    layout = f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary"
    return rows.join(found, "_id", "left").mapInArrow(cleaned, layout)
