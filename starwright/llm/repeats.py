"""Finding long passages that occur more than once in a corpus.

A window of fixed length is repeated if the same units (words or bytes) occur
elsewhere.  Comparing all windows with all others would move the corpus many
times over, so windows are first led together by *anchors*: of the short runs
of units in a window, the one with the smallest hash.  Equal windows have equal
anchors, and neighbouring windows mostly share one.

A passage that very many documents share would lead all of them to the owners
of its anchors, each with other text around it.  So runs that are frequent in
the whole corpus are anchors only of windows that hold nothing else.  Windows
that reach beyond such a passage are led by the text around it, and those
within it are the same in all documents, so that each task sends them once.

1. Tasks that own a range of hashes tell which anchors occur more than once.
2. Documents send the stretches around those anchors to the anchors' owners.
   Stretches that one task sees several times are sent once.
3. Each owner compares the stretches it got, by a function that it is given.
4. The repeated ranges go back to the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.words import U64, bucket_count, bucket_edges, mixed, powers, slices
from starwright.session import checkpoint_root

_STEP = 0xD1342543DE82EF95
_LONGS = pa.list_(pa.int64())
REPORTED = 8  # a slice of text reports runs that it holds so often
FREQUENT = 4  # runs reported so often a slice, on average, are frequent


class Sequence(NamedTuple):
    """Texts as units: ``grams[i]`` is the hash of the short run that begins at unit i, ``data`` what is compared."""

    data: np.ndarray
    grams: np.ndarray
    first: np.ndarray  # units of text i are first[i] to first[i + 1]


class Stretches(NamedTuple):
    """Runs of windows with one anchor: windows begin at ``start`` to ``stop`` - 1."""

    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    text: np.ndarray
    frequent: np.ndarray  # whether the anchor is a frequent run


def frequent_grams(rows: DataFrame, units: Callable[[pa.Array], Sequence], most: int) -> np.ndarray:
    """Sorted hashes of the short runs that are frequent in all of ``rows``.

    A run with ``REPORTED + FREQUENT`` occurrences a slice, on average, is always
    among them.  ``most`` bytes hold no more runs than bytes, so there are at most
    ``most / FREQUENT`` of them, however large the corpus.
    """

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["_text"], most):
                grams = np.sort(units(batch["_text"].slice(lo, hi - lo)).grams)
                again = grams[REPORTED - 1 :][grams[REPORTED - 1 :] == grams[: max(0, len(grams) - REPORTED + 1)]]
                often, times = np.unique(again, return_counts=True)
                parts = 1 + len(grams) // most  # a text may be longer than a slice
                yield pa.RecordBatch.from_arrays(
                    _longs(np.append(often.view(np.int64), 0), np.append(times + REPORTED - 1, parts)), ["grams", "times"]
                )

    each = rows.mapInArrow(reported, "grams array<long>, times array<long>").select(F.explode(F.arrays_zip("grams", "times")).alias("x"))
    totals = each.groupBy(F.col("x.grams").alias("gram")).agg(F.sum("x.times").alias("times")).checkpoint()
    parts = totals.where("gram = 0").first()
    if parts is None:
        return np.empty(0, U64)
    found = totals.where((F.col("times") >= FREQUENT * parts["times"]) & (F.col("gram") != 0)).select("gram").toArrow()
    return np.sort(found["gram"].to_numpy().view(U64))


def _among(grams: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted array ``frequent``; most are ruled out by their upper 20 bits."""
    found = np.zeros(len(grams), bool)
    if len(frequent):
        possible = np.zeros(1 << 20, bool)
        possible[frequent >> U64(44)] = True
        at = np.flatnonzero(possible[grams >> U64(44)])
        near = np.minimum(np.searchsorted(frequent, grams[at]), len(frequent) - 1)
        found[at] = frequent[near] == grams[at]
    return found


def stretches(s: Sequence, window: int, gram: int, frequent: np.ndarray) -> Stretches:
    """All windows of all texts, grouped by the place of their anchor: the smallest run, ``frequent`` ones last."""
    width, n = window - gram + 1, len(s.grams)
    if n < width:
        return Stretches(*[np.empty(0, t) for t in (np.int64, np.int64, U64, np.int64, bool)])
    # smallest of each `width` neighbours: the lower of a running minimum from the left and one from the right
    keyed = np.full(-(-n // width) * width, 2**64 - 1, U64)
    common = _among(s.grams, frequent)
    rank = (s.grams >> U64(1)) | (common.astype(U64) << U64(63))
    keyed[:n] = (rank & U64(0xFFFFFFFF00000000)) | np.arange(n, dtype=U64)
    blocks = keyed.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(right[: n - width + 1], left[width - 1 : n]) & U64(0xFFFFFFFF)).astype(np.int64)
    lengths = np.diff(s.first)
    text = np.repeat(np.arange(len(lengths)), lengths)[: len(place)]
    valid = np.flatnonzero(np.arange(len(place)) + window <= s.first[text + 1])
    place, text = place[valid], text[valid]
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]))[: len(place)])
    last = np.append(new[1:], len(place))[: len(new)] - 1
    return Stretches(valid[new], valid[last] + 1, mixed(s.grams[place[new]]), text[new], common[place[new]])


def _longs(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array([np.asarray(c).astype(np.int64, copy=False)], _LONGS) for c in columns]


def _anchors_by_document(
    rows: DataFrame, units: Callable, window: int, gram: int, frequent: np.ndarray, most: int, ranges: int
) -> DataFrame:
    """``_id`` and the anchors in it that occur more than once anywhere."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["range", "ids", "anchors", "often"]
        for batch in batches:
            for lo, hi in slices(batch["_text"], most):
                ids = batch["_id"].slice(lo, hi - lo).to_numpy()
                s = stretches(units(batch["_text"].slice(lo, hi - lo)), window, gram, frequent)
                order = np.argsort(s.anchor)
                anchor, owner = s.anchor[order], ids[s.text[order]]
                first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)])
                times = np.diff(np.append(first, len(anchor)))
                known = np.repeat(times > 1, times)
                if known.any():  # no need to ask; this row only passes
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([-1 - int(anchor[0] % U64(ranges))], pa.int32()),
                         *_longs(owner[known], anchor[known].view(np.int64), [])], names
                    )
                edges = bucket_edges(anchor[first], ranges)
                full = np.flatnonzero(np.diff(edges))
                cut = lambda x: pa.array([x[edges[b] : edges[b + 1]].astype(np.int64) for b in full], _LONGS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int32()), cut(owner[first]), cut(anchor[first].view(np.int64)), cut(times > 1)], names
                )

    def repeated(key: tuple[pa.Scalar], part: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return part.select(["ids", "anchors"])
        flat = lambda c: part[c].combine_chunks().flatten().to_numpy()
        ids, anchors, often = flat("ids"), flat("anchors"), flat("often")
        _, back, times = np.unique(anchors, return_inverse=True, return_counts=True)
        again = (times + np.bincount(back, weights=often))[back] > 1
        return pa.table(_longs(ids[again], anchors[again]), names=["ids", "anchors"])

    found = (
        rows.mapInArrow(sent, "range int, ids array<long>, anchors array<long>, often array<long>")
        .groupBy("range")
        .applyInArrow(repeated, "ids array<long>, anchors array<long>")
    )
    pairs = found.select(F.explode(F.arrays_zip("ids", "anchors")).alias("x"))
    return pairs.groupBy(F.col("x.ids").alias("_id")).agg(F.collect_set("x.anchors").alias("_anchors"))


def repeated_ranges(
    rows: DataFrame,
    units: Callable[[pa.Array], Sequence],
    compare: Callable[[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]], list[np.ndarray]],
    window: int,
    gram: int,
    first_stays: bool,
    most: int = 4 << 20,
) -> DataFrame:
    """``_id`` and ``_ranges`` (start, end) of units in repeated windows, for ``rows`` of ``_id`` and ``_text``.

    ``compare`` gets stretches in the order of their documents and places (id,
    start, whether copies are known, units) and says for each which of its
    windows are repeated.  With ``first_stays``, the first occurrence of a
    window does not count as repeated.
    """
    checkpoint_root(rows.sparkSession)
    ranges = bucket_count(rows.sparkSession)
    frequent = frequent_grams(rows, units, most)
    anchors = _anchors_by_document(rows, units, window, gram, frequent, most, ranges)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["range", "ids", "starts", "ends", "copied", "data"]
        sent_before: dict[int, tuple[int, int]] = {}  # content and place of stretches with frequent anchors
        for batch in batches:
            for lo, hi in slices(batch["_text"], most):
                part = batch.slice(lo, hi - lo)
                s = units(part["_text"])
                x = stretches(s, window, gram, frequent)
                wanted = part["_anchors"]
                per_text = np.diff(wanted.offsets.to_numpy())
                key = lambda anchor, text: mixed(anchor + text.astype(U64) * U64(_STEP))
                asked = key(wanted.flatten().to_numpy().view(U64), np.repeat(np.arange(len(part)), per_text))
                keep = np.isin(key(x.anchor, x.text), asked)
                start, stop, anchor, text, common = (c[keep] for c in x)
                if not len(start):
                    continue
                ids, offset = part["_id"].to_numpy()[text], s.first[text]
                end = stop - 1 + window
                sums = np.append(U64(0), np.cumsum((s.data.astype(U64) + U64(1)) * powers(_STEP, len(s.data)), dtype=U64))
                content = mixed((sums[end] - sums[start]) * powers(pow(_STEP, -1, 2**64), len(sums))[start] + (end - start).astype(U64))
                order = np.lexsort([start - offset, ids, content])
                new = np.append(True, content[order][1:] != content[order][:-1])
                times = np.diff(np.append(np.flatnonzero(new), len(order)))
                copied = np.repeat(times > 1, times)
                told = order[copied & ~new] if first_stays else order[copied]
                one, again = order[new], times > 1
                known, earlier = np.zeros(len(one), bool), []
                for i in np.flatnonzero(common[one]):
                    k = one[i]
                    here, which = (int(ids[k]), int(start[k] - offset[k])), int(content[k])
                    there = sent_before.setdefault(which, here)
                    if there is here:
                        continue
                    if first_stays and here < there:  # the owner must know of the first one
                        sent_before[which] = here
                        continue
                    known[i] = True
                    if not first_stays:
                        earlier.append((*there, there[1] + int(end[k] - start[k])))
                told = np.append(told, one[known])
                if len(told):
                    also = np.array(earlier, np.int64).reshape(-1, 3).T
                    places = (ids[told], (start - offset)[told], (end - offset)[told])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([-1 - int(content[0] % U64(ranges))], pa.int32()),
                         *_longs(*map(np.append, places, also), []), pa.nulls(1, pa.binary())], names
                    )
                one, again = one[~known], again[~known]
                by_anchor = np.argsort(anchor[one], kind="stable")
                one, again = one[by_anchor], again[by_anchor]
                edges = bucket_edges(anchor[one], ranges)
                for b in np.flatnonzero(np.diff(edges)):
                    k = one[edges[b] : edges[b + 1]]
                    blob = b"".join(s.data[p:q].tobytes() for p, q in zip(start[k], end[k], strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([b], pa.int32()),
                         *_longs(ids[k], (start - offset)[k], (end - offset)[k], again[edges[b] : edges[b + 1]]),
                         pa.array([blob], pa.binary())], names
                    )

    kind = units(pa.array(["a"])).data.dtype

    def compared(key: tuple[pa.Scalar], part: pa.Table) -> pa.Table:
        names = ["ids", "starts", "ends"]
        if key[0].as_py() < 0:
            return part.select(names)
        ids, starts, ends, copied = (part[c].combine_chunks().flatten().to_numpy() for c in [*names, "copied"])
        data = np.frombuffer(b"".join(part["data"].to_pylist()), kind)
        cuts = np.append(0, np.cumsum(ends - starts))
        order = np.lexsort([starts, ids])
        pieces = [data[cuts[i] : cuts[i + 1]] for i in order]
        repeated = compare(ids[order], starts[order], copied[order] > 0, pieces)
        found: list[tuple[np.ndarray, ...]] = []
        for i, windows in zip(order, repeated, strict=True):
            at = np.flatnonzero(windows)
            if len(at):
                begin = at[np.append(True, np.diff(at) > 1)]
                end = at[np.append(np.diff(at) > 1, True)] + window
                found.append((np.full(len(begin), ids[i]), begin + starts[i], end + starts[i]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(_longs(*columns), names=names)

    found = (
        rows.join(anchors, "_id")
        .mapInArrow(sent, "range int, ids array<long>, starts array<long>, ends array<long>, copied array<long>, data binary")
        .groupBy("range")
        .applyInArrow(compared, "ids array<long>, starts array<long>, ends array<long>")
    )
    each = found.select(F.explode(F.arrays_zip("ids", "starts", "ends")).alias("x"))
    return each.groupBy(F.col("x.ids").alias("_id")).agg(
        F.collect_set(F.struct(F.col("x.starts").alias("start"), F.col("x.ends").alias("end"))).alias("_ranges")
    )


def covered(ranges: pa.Array, first: np.ndarray) -> np.ndarray:
    """Which units lie in the ranges of their text; ``ranges`` has a list of (start, end), or null, for each text."""
    counts = np.diff(ranges.offsets.to_numpy()) if len(ranges) else np.empty(0, np.int64)
    flat = ranges.flatten()
    base = np.repeat(first[:-1], counts)
    steps = np.zeros(int(first[-1]) + 1, np.int64)
    np.add.at(steps, flat.field("start").to_numpy() + base, 1)
    np.add.at(steps, flat.field("end").to_numpy() + base, -1)
    return np.cumsum(steps)[:-1] > 0
