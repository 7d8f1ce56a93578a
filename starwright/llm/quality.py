"""Quality scores by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE`` words.  Every passage is encoded
by what its characters and words look like.  Only documents have labels, so the
model learns from them how much attention each passage deserves (gated
attention) and scores the weighted sum of the passages' encodings.

Training takes a bounded sample of labelled documents to the driver; scoring
runs over Arrow batches of all documents with the small fitted model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.words import slices, words_of

PASSAGE = 100
#: Kinds of bytes that are counted: A-Z, a-z, digits, white space, bytes over 127, and some signs each by itself.
SIGNS = b".,;:!?'\"()|-_*#%&$@/<>=+{}[]\\"
_KIND = np.full(256, 5, np.int64)
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = 0, 1, 2, 4
_KIND[[9, 10, 11, 12, 13, 32]] = 3
_KIND[list(SIGNS)] = 6 + np.arange(len(SIGNS))
KINDS = 6 + len(SIGNS)
FEATURES = KINDS + 6


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the number of passages of each text (one at least)."""
    w = words_of(texts, lower=True)
    n_words = np.diff(w.first)
    counts = np.maximum(1, -(-n_words // PASSAGE))
    before = np.cumsum(counts) - counts
    text = w.text_of_word
    passage = before[text] + (np.arange(len(text)) - w.first[text]) // PASSAGE
    total = int(counts.sum())
    out = np.zeros((total, FEATURES))
    # bytes go with the passage of the word that begins last before them, or the text's first passage
    cuts = np.concatenate([w.offsets[:-1], w.starts])
    owner = np.concatenate([before, passage])
    order = np.argsort(cuts, kind="stable")
    lengths = np.diff(np.append(cuts[order], len(w.data)))
    of_byte = np.repeat(owner[order], lengths)
    kinds = np.bincount(of_byte * KINDS + _KIND[w.data], minlength=total * KINDS).reshape(total, KINDS)
    n_bytes = np.maximum(1, kinds.sum(1))
    out[:, :KINDS] = np.sqrt(kinds / n_bytes[:, None])
    words = np.maximum(1, np.bincount(passage, minlength=total))
    for k, lag in enumerate((1, 2, 3)):
        same = np.zeros(len(text), bool)
        same[lag:] = (w.hashes[lag:] == w.hashes[:-lag]) & (text[lag:] == text[:-lag])
        out[:, KINDS + k] = np.bincount(passage, weights=same, minlength=total) / words
    out[:, KINDS + 3] = np.log1p(n_bytes / words)
    out[:, KINDS + 4] = np.log1p(np.bincount(passage, minlength=total)) / 5
    length = w.ends - w.starts
    out[:, KINDS + 5] = np.bincount(passage, weights=length == 1, minlength=total) / words
    return out, counts


class AttentionModel:
    """Passage encoder, gated attention and a logistic score of the attended encoding."""

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 1):
        draw = np.random.default_rng(seed)
        shape = {"enc": (FEATURES, hidden), "enc0": (hidden,), "tan": (hidden, gate), "sig": (hidden, gate),
                 "att": (gate,), "out": (hidden,), "out0": (1,)}
        self.p = {k: draw.normal(0, 1 / np.sqrt(s[0]), s) if k[-1] != "0" else np.zeros(s) for k, s in shape.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p, first = self.p, np.cumsum(counts) - counts
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["enc"] + p["enc0"])
        a, b = np.tanh(h @ p["tan"]), 1 / (1 + np.exp(-(h @ p["sig"])))
        e = (a * b) @ p["att"]
        w = np.exp(e - np.repeat(np.maximum.reduceat(e, first), counts))
        w /= np.repeat(np.add.reduceat(w, first), counts)
        z = np.add.reduceat(w[:, None] * h, first)
        return {"x": x, "h": h, "a": a, "b": b, "w": w, "z": z, "y": 1 / (1 + np.exp(-(z @ p["out"] + p["out0"])))}

    def scores(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._forward(x, counts)["y"] if len(counts) else np.empty(0)

    def fit(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.02) -> None:
        """Adam on the mean log loss of all bags, with a small weight penalty."""
        self.mean, self.scale = x.mean(0), x.std(0) + 0.02
        first = np.cumsum(counts) - counts
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            f, p = self._forward(x, counts), self.p
            dy = (f["y"] - labels) / len(labels)
            dz = np.repeat(dy[:, None] * p["out"], counts, axis=0)
            dw = (dz * f["h"]).sum(1)
            de = f["w"] * (dw - np.repeat(np.add.reduceat(f["w"] * dw, first), counts))
            dg = de[:, None] * p["att"]
            da, db = dg * f["b"] * (1 - f["a"] ** 2), dg * f["a"] * f["b"] * (1 - f["b"])
            dh = (f["w"][:, None] * dz + da @ p["tan"].T + db @ p["sig"].T) * (1 - f["h"] ** 2)
            grads = {"enc": f["x"].T @ dh, "enc0": dh.sum(0), "tan": f["h"].T @ da, "sig": f["h"].T @ db,
                     "att": de @ (f["a"] * f["b"]), "out": dy @ f["z"], "out0": dy.sum(keepdims=True)}
            for k, g in grads.items():
                g = g + 1e-4 * p[k]
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", sample: int = 4000,
) -> AttentionModel:
    """Fit on at most ``sample`` labelled documents, those with the smallest hashes of their ids.

    Rows without an id or a label teach nothing.  A null text counts as empty.
    Without any labelled document, the model scores everything 0.5.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = known.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_label").limit(sample)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    # the sample is bounded, so it can be sent everywhere; only features come back, not texts
    bags = rows.join(F.broadcast(chosen), "_id").mapInArrow(_bags, "label double, counts int, features binary").toArrow()
    model = AttentionModel()
    if bags.num_rows:
        x = np.concatenate([np.frombuffer(b, np.float32) for b in bags["features"].to_pylist()]).reshape(-1, FEATURES)
        order = np.lexsort([bags["counts"].to_numpy(), bags["label"].to_numpy()])  # same order whatever task came first
        counts, ends = bags["counts"].to_numpy(), np.cumsum(bags["counts"].to_numpy())
        pick = np.concatenate([np.arange(ends[i] - counts[i], ends[i]) for i in order])
        model.fit(x[pick].astype(float), counts[order], bags["label"].to_numpy()[order])
    else:
        model.p["out"][:] = 0
    return model


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in slices(batch["_text"]):
            part = batch.slice(lo, hi - lo)
            x, counts = passages(part["_text"])
            ends = np.cumsum(counts)
            blobs = [x[e - c : e].astype(np.float32).tobytes() for e, c in zip(ends, counts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part["_label"], pa.array(counts, pa.int32()), pa.array(blobs, pa.binary())],
                ["label", "counts", "features"],
            )


def quality_scores(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1, higher is better) of every row; empty and null texts are scored too."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["_text"]):
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays(
                    [part[id_col], pa.array(model.scores(*passages(part["_text"])))], [id_col, "score"]
                )

    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    return rows.mapInArrow(score, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")


def good_documents(docs: DataFrame, model: AttentionModel, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, unchanged; rows that repeat are judged alike."""
    place = docs.columns.index(text_col)
    numbered = docs.toDF(*[f"c{k}" for k in range(len(docs.columns))])  # any name may stand in ``docs``

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch[place]):
                part = batch.slice(lo, hi - lo)
                yield part.filter(pa.array(model.scores(*passages(part[place])) >= least))

    return numbered.mapInArrow(chosen, numbered.schema).toDF(*docs.columns)
