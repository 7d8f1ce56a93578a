"""Word n-gram model with interpolated modified Kneser-Ney smoothing.

Counting is one Spark job.  Tasks count the runs of ``order`` neighbouring
words of their texts and send them, in blocks, to the hash range that owns each
run.  There the sums are final: the range writes its runs as one sorted array
of hashes and passes on what smoothing needs to know about the runs that are one
word shorter.  One exchange for each length, down to single words, adds that up
and writes sorted arrays in the same way.

The arrays lie in the shared checkpoint folder.  Scoring tasks map them into
memory, so the operating system loads only what lookups touch and shares it
between the workers of a machine.  A worker keeps its maps for its later tasks.
Nothing of the model but its file names and a few totals passes through the
driver.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.words import U64, bucket_count, bucket_edges, mixed, packed, slices, unpacked, words_of
from starwright.session import checkpoint_root

# Words and runs of words are known by the upper 48 bits of a hash; the rest of an entry is free for a count.
LOW = U64(0xFFFF)
END, BEGIN = U64(1 << 16), U64(2 << 16)
EXACT = 1 << 15
PENDING = 4_000_000  # tokens that a task counts before it sends a block

_maps: dict[str, np.ndarray] = {}  # files that this worker has mapped


class Model(NamedTuple):
    """Where the arrays are, and the totals that smoothing needs."""

    files: list[list[tuple[str, int]]]  # for runs of 1, 2, ... words: file and number of entries of each hash range
    discounts: list[tuple[float, ...]]  # for runs of 1, 2, ... words: what runs counted once, twice, more often give up
    tokens: int
    vocabulary: int
    preceded: int  # sum over all words of their different predecessors
    unseen: float  # probability mass left for any word


def _code(counts: np.ndarray) -> np.ndarray:
    """Counts from 0 on in 16 bits: exact below 32,768, then within 0.06 %."""
    large = EXACT + np.rint(680 * (np.log2(np.maximum(counts, EXACT)) - 15))
    return np.where(counts < EXACT, counts, large).astype(np.uint16)


def _count(codes: np.ndarray) -> np.ndarray:
    codes = codes.astype(float)
    return np.where(codes < EXACT, codes, np.rint(np.exp2((codes - EXACT) / 680 + 15)))


def _keys(grams: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    keys = grams[:, 0]
    for k in range(1, grams.shape[1]):
        keys = mixed(keys * U64(0x9E3779B97F4A7C15) + grams[:, k])
    return keys


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the keys, and where each distinct key begins in it."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token (words, then one end per text) behind the ``order`` - 1 before it, and where each text begins."""
    w = words_of(texts, lower=True)
    tokens = np.full(len(w.hashes) + len(texts), END)
    tokens[np.arange(len(w.hashes)) + w.text_of_word] = w.hashes & ~LOW
    first = w.first[:-1] + np.arange(len(texts))
    place = np.arange(len(tokens)) - np.repeat(first, np.diff(np.append(first, len(tokens))))
    grams = np.full((len(tokens), order), BEGIN)
    for k in range(order):
        inside = place >= k
        grams[inside, order - 1 - k] = np.roll(tokens, k)[inside]
    return grams, first


def _fields(length: int, order: int) -> list[type]:
    """What a file holds of each run: its hash and count; as a context, its total and how many words follow once,
    twice, more often; of single words first how often they were seen."""
    return [U64, *[np.int64] * (length == 1), *[np.int64, *[np.uint16] * 3] * (length < order)]


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address; Hadoop's names for S3 are understood."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _save(folder: str, arrays: list[np.ndarray]) -> str:
    """Write arrays one after the other to a new file; a repeated task writes another one."""
    store, path = _store(f"{folder}/{uuid.uuid4().hex}")
    store.create_dir(os.path.dirname(path))
    with store.open_output_stream(path) as out:
        for a in arrays:
            out.write(memoryview(np.ascontiguousarray(a)).cast("B") if len(a) else b"")
    return f"{folder}/{os.path.basename(path)}"


def _mapped(uri: str) -> np.ndarray:
    """The bytes of a file, mapped into memory; a file of a remote store is first copied to this machine."""
    store, path = _store(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r") if os.path.getsize(path) else np.empty(0, np.uint8)
    with tempfile.TemporaryFile() as copy:  # its space is freed when the worker lets go of the map
        with store.open_input_stream(path) as source:
            shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy, np.uint8, "r") if copy.tell() else np.empty(0, np.uint8)


def _keep_only(paths: set[str]) -> None:
    """Let go of other files.  (A function of the module, as Spark sends inner functions a copy of ``_maps``.)"""
    for path in _maps.keys() - paths:
        del _maps[path]


def _discounts(n: np.ndarray) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts from the number of entries counted 1, 2, 3 and 4 times."""
    if (n[:4] <= 0).any():
        return 0.5, 1.0, 1.5  # too little text to estimate them
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(float(min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.05), k + 1)) for k in range(3))


def fit(docs: DataFrame, text_col: str = "text", order: int = 2) -> Model:
    """Count all texts of ``docs`` and write the model's arrays to the checkpoint folder.

    A word is predicted from the ``order`` - 1 (at least one) before it.  A null
    text counts as empty: it has an end and nothing else.  Repeated rows count
    each time.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/ngrams-{uuid.uuid4().hex}"
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    folder = folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and "://" not in folder else folder
    ranges = bucket_count(spark)
    ranges_of = lambda length: ranges if length > 1 else max(1, ranges // 8)  # there are far fewer single words

    def cut(grams: np.ndarray, stats: np.ndarray, keys: np.ndarray) -> pa.Table:
        """Rows in the order of their keys as one block for each hash range."""
        edges = bucket_edges(keys, ranges_of(grams.shape[1]))
        full = np.flatnonzero(np.diff(edges))
        blobs = lambda f, a: pa.array([f(a[edges[b] : edges[b + 1]]) for b in full], pa.binary())
        return pa.table({"range": pa.array(full, pa.int32()), "grams": blobs(packed, grams), "stats": blobs(lambda a: a.T.tobytes(), stats)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _keep_only(set())  # an earlier model would take memory from this one
        pending: list[np.ndarray] = []

        def block() -> list[pa.RecordBatch]:
            grams = np.concatenate(pending)
            pending.clear()
            keys = _keys(grams)
            by_key, first = _distinct(keys)
            times = np.diff(np.append(first, len(keys))).astype(np.uint32)
            one = by_key[first]
            return cut(grams[one], times, keys[one]).to_batches()

        for batch in batches:
            for lo, hi in slices(batch[0]):
                pending.append(_grams(batch[0].slice(lo, hi - lo), order)[0])
                if sum(map(len, pending)) >= PENDING:
                    yield from block()
        if pending:
            yield from block()

    passed = pa.schema(
        [("range", pa.int32()), ("grams", pa.binary()), ("stats", pa.binary()),
         ("path", pa.string()), ("size", pa.int64()), ("totals", pa.binary())]
    )

    def joined(length: int) -> Callable[[tuple[pa.Scalar], pa.Table], pa.Table]:
        def join(key: tuple[pa.Scalar], blocks: pa.Table) -> pa.Table:
            owned = key[0].as_py()
            if owned < 0:  # notes about files of longer runs
                return blocks
            grams = unpacked(blocks["grams"].to_pylist()).reshape(-1, length)
            # seen, different predecessors; as a context: total, followed by words counted once, twice, more often
            kind, width = (np.uint32, 1) if length == order else (np.int64, 6)
            stats = [np.frombuffer(b, kind).reshape(width, -1) for b in blocks["stats"].to_pylist()]
            stats = np.concatenate(stats, axis=1).astype(np.int64, copy=False)
            keys = _keys(grams)
            by_key, first = _distinct(keys)
            stats = [np.add.reduceat(s[by_key], first) for s in stats]
            grams, keys = grams[by_key[first]], keys[by_key[first]]
            seen, counts = stats[0], stats[0 if length == order else 1]
            columns = [(keys & ~LOW) | _code(counts).astype(U64), *[seen] * (length == 1)]
            if length < order:
                columns += [stats[2], *map(_code, stats[3:])]
            totals = [*np.bincount(np.minimum(counts, 5), minlength=6)[1:], counts.sum(), seen.sum(), (seen > 0).sum()]
            note = {"range": -1 - (length - 1) * ranges - owned, "path": _save(folder, columns), "size": len(keys)}
            notes = pa.Table.from_pylist([note | {"totals": np.array(totals, np.int64).tobytes()}], passed)
            if length == 1:
                return notes
            known = counts > 0  # others only begin texts
            grams, seen, counts = grams[known], seen[known], counts[known]
            shorter = np.concatenate([grams[:, 1:], grams[:, :-1]])
            keys = _keys(shorter)
            by_key, first = _distinct(keys)
            one, none = by_key[first], np.zeros(len(grams), np.int64)
            facts = [(seen, none), (none + 1, none), (none, counts), *((none, np.minimum(counts, 3) == k) for k in (1, 2, 3))]
            summed = lambda pair: np.add.reduceat(np.concatenate(pair)[by_key], first) if len(first) else none
            sums = np.stack([summed(pair) for pair in facts], 1)
            return pa.concat_tables([notes, cut(shorter[one], sums, keys[one])], promote_options="default")

        return join

    layout = "range int, grams binary, stats binary, path string, size long, totals binary"
    found = docs.select(F.col(text_col)).mapInArrow(count, "range int, grams binary, stats binary")
    for length in range(order, 0, -1):
        found = found.groupBy("range").applyInArrow(joined(length), layout)
    files = [[("", 0)] * ranges_of(length) for length in range(1, order + 1)]
    totals = np.zeros((order, 8), np.int64)
    for r in found.select("range", "path", "size", "totals").collect():  # one short row for each file
        level, owned = divmod(-1 - r["range"], ranges)
        files[level][owned] = (r["path"], r["size"])
        totals[level] += np.frombuffer(r["totals"], np.int64)
    discounts = [_discounts(t) for t in totals]
    once, twice, *more = totals[0, :5]
    spread = float(np.dot(discounts[0], [once, twice, sum(more)]))
    preceded, tokens, vocabulary = map(int, totals[0, 5:])
    return Model(files, discounts, tokens, vocabulary, preceded, spread / preceded if preceded else 1.0)


class _Reader:
    """Looks runs of words up in the mapped arrays."""

    def __init__(self, model: Model):
        self.model = model
        _keep_only({path for files in model.files for path, _ in files})

    def _found(self, grams: np.ndarray) -> list[np.ndarray]:
        """For each run: the count and the other fields stored with it, 0 where it is missing."""
        length, order = grams.shape[1], len(self.model.files)
        keys, back = np.unique(_keys(grams) & ~LOW, return_inverse=True)
        fields = _fields(length, order)
        out = [np.zeros(len(keys), f) for f in fields]
        files = self.model.files[length - 1]
        edges = bucket_edges(keys, len(files))
        for b in np.flatnonzero(np.diff(edges)):
            path, size = files[b]
            if not size:
                continue
            if path not in _maps:
                _maps[path] = _mapped(path)
            raw, wanted = _maps[path], keys[edges[b] : edges[b + 1]]
            stored = raw[: 8 * size].view(U64)
            at = np.minimum(np.searchsorted(stored, wanted), size - 1)
            hit = (stored[at] & ~LOW) == wanted
            start = 0
            for o, f in zip(out, fields, strict=True):
                width = np.dtype(f).itemsize * size
                o[edges[b] : edges[b + 1]] = np.where(hit, raw[start : start + width].view(f)[at], 0)
                start += width
        return [x[back] for x in (_count(out[0] & LOW), *(_count(o) if o.dtype == np.uint16 else o for o in out[1:]))]

    def log_probabilities(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each last word's probability after the others, and how often that word was seen."""
        m = self.model
        order = len(m.files)
        less = lambda counts, length: np.array([0.0, *m.discounts[length - 1]])[np.minimum(counts, 3).astype(int)]
        counts, seen, *_ = self._found(grams[:, -1:])
        p = (counts - less(counts, 1)) / max(m.preceded, 1) + m.unseen / (m.vocabulary + 1)
        for length in range(2, order + 1):
            total, *followed = self._found(grams[:, order - length : -1])[-4:]
            left = sum(d * f for d, f in zip(m.discounts[length - 1], followed, strict=True)) / np.maximum(total, 1)
            counts = self._found(grams[:, order - length :])[0]
            p = (counts - less(counts, length)) / np.maximum(total, 1) + np.where(total > 0, left, 1.0) * p
        return np.log10(p), seen


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text.

    Columns: the id, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    the model has seen), ``score``, and ``base_score``, the same under single
    words with 0.1 added to each count.  Perplexity is
    ``10 ** (-score / n_tokens)``.  An empty or null text has only its end.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        for batch in batches:
            for lo, hi in slices(batch[1]):
                grams, first = _grams(batch[1].slice(lo, hi - lo), len(model.files))
                logs, seen = reader.log_probabilities(grams)
                base = np.log10((seen + 0.1) / (model.tokens + 0.1 * (model.vocabulary + 1)))
                lengths = np.diff(np.append(first, len(grams)))
                known = np.add.reduceat((seen > 0).astype(np.int64), first)
                yield pa.RecordBatch.from_arrays(
                    [batch[0].slice(lo, hi - lo), pa.array(lengths), pa.array(known),
                     pa.array(np.add.reduceat(logs, first)), pa.array(np.add.reduceat(base, first))],
                    [id_col, "n_tokens", "n_known", "score", "base_score"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).alias("_text")).mapInArrow(
        scored, f"`{id_col}` {kind}, n_tokens long, n_known long, score double, base_score double"
    )
