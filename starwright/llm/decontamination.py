"""Finding benchmark items in training texts.

The items form an inverted index with BM25 weights, and every passage of every
document is a query.  An item is only of interest if nearly all of it stands in
the passage, which gives each item a score that it must reach.  As in
block-max WAND, most items are ruled out before they are scored:

* An item's common words cannot reach its threshold by themselves, so only
  passages with one of its other, *essential* words lead to it.
* Items are stored in blocks with the highest weight of each word in the
  block.  A block whose sum of highest weights is too low is skipped.

Items above their threshold are then compared word by word in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.words import runs_hashed, slices, words_of

BLOCK = 64
K1, B = 1.2, 0.75


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of some ranges, and for each the number of its range."""
    n = np.maximum(ends - starts, 0)
    owner = np.repeat(np.arange(len(n)), n)
    return np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + starts[owner], owner


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of ``n`` words in a row; a shorter text is one shingle."""
    return np.unique(runs_hashed(words, min(n, len(words)))) if len(words) else words


class ItemIndex:
    """Inverted index of benchmark items with BM25 weights, thresholds and block maxima."""

    def __init__(self, texts: pa.Array, size: int, similarity: float):
        w = words_of(texts, lower=True)
        self.size, self.similarity = size, similarity
        self.shingles = [shingles(w.hashes[a:b], size) for a, b in zip(w.first, w.first[1:])]
        n_items = len(texts)
        lengths = np.diff(w.first)
        self.longest = int(lengths.max(initial=1))
        self.vocabulary, term = np.unique(w.hashes, return_inverse=True)
        keys, counts = np.unique(term * n_items + w.text_of_word, return_counts=True)
        self.term, self.item = keys // max(n_items, 1), keys % max(n_items, 1)  # postings by term, then item
        held = np.bincount(self.term, minlength=len(self.vocabulary))
        rarity = np.log1p((n_items - held + 0.5) / (held + 0.5))
        norm = K1 * (1 - B + B * lengths / max(lengths.mean(), 1)) if n_items else lengths
        # a word counts once however often the passage repeats it
        self.weight = rarity[self.term] * counts * (K1 + 1) / (counts + norm[self.item])

        # a passage with enough of an item's shingles lacks at most as many of its words as shingles
        self.least = np.zeros(n_items)
        self.essential = np.zeros(len(keys), bool)
        by_item = np.lexsort([-self.weight, self.item])
        first = np.searchsorted(self.item[by_item], np.arange(n_items + 1))
        for i, (a, b) in enumerate(zip(first, first[1:])):
            own = self.weight[by_item[a:b]]
            missing = int((1 - similarity) * len(self.shingles[i]) + 1e-9)
            self.least[i] = own[missing:].sum() * (1 - 1e-9)
            rest = own[::-1].cumsum()[::-1]  # what is left without the words before
            self.essential[by_item[a:b][rest >= self.least[i]]] = True

        self.blocks = max(1, -(-n_items // BLOCK))
        in_block = self.term * self.blocks + self.item // BLOCK
        self.block_key, self.block_start = np.unique(in_block, return_index=True)
        self.block_end = np.append(self.block_start[1:], len(keys))
        self.block_most = np.maximum.reduceat(self.weight, self.block_start) if len(keys) else self.weight
        self.block_least = np.minimum.reduceat(self.least, np.arange(0, n_items, BLOCK)) if n_items else self.least

        self.lead_term, self.lead_block = np.unique(
            np.stack([self.term[self.essential], self.item[self.essential] // BLOCK]), axis=1
        )

    def search(self, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, item and score of all items that reach their threshold.

        ``passage`` and ``term`` are the distinct indexed words of each passage, in order.
        """
        at, owner = _spread(np.searchsorted(self.lead_term, term), np.searchsorted(self.lead_term, term, "right"))
        led = np.unique(passage[owner] * self.blocks + self.lead_block[at])
        led_passage, block = led // self.blocks, led % self.blocks
        word, pair = _spread(np.searchsorted(passage, led_passage), np.searchsorted(passage, led_passage, "right"))
        key = term[word] * self.blocks + block[pair]
        found = np.minimum(np.searchsorted(self.block_key, key), len(self.block_key) - 1)
        hit = self.block_key[found] == key
        found, pair = found[hit], pair[hit]
        bound = np.bincount(pair, weights=self.block_most[found], minlength=len(led))
        open_ = (bound >= self.block_least[block])[pair]
        posting, owner = _spread(self.block_start[found[open_]], self.block_end[found[open_]])
        target = led_passage[pair[open_][owner]] * len(self.least) + self.item[posting]
        targets, back = np.unique(target, return_inverse=True)
        score = np.bincount(back, weights=self.weight[posting], minlength=len(targets))
        item = targets % len(self.least)
        enough = score >= self.least[item]
        return (targets // len(self.least))[enough], item[enough], score[enough]


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
    size: int = 5,
    similarity: float = 0.8,
    items_at_once: int = 50_000,
) -> DataFrame:
    """One row for each document and benchmark item in it: ids, BM25 ``score`` and ``overlap``.

    An item is in a document if one passage holds ``similarity`` of the item's
    distinct ``size``-word shingles (A-Z in lower case; a shorter item is one
    shingle).  With ``answer_col``, the same must hold for the answer alone, in
    the same passage.  Passages are overlapping windows, twice as long as the
    longest item, so that every item falls into one as a whole.

    The index of ``items_at_once`` items is sent to all tasks; more items take
    more passes over the documents.  Items without words, and documents with
    null or empty texts, match nothing.  Repeated items and rows are compared
    once each.  Other columns are ignored.
    """
    wanted = items.select(
        F.col(item_col).alias("_item"),
        F.coalesce(F.col(item_text_col), F.lit("")).alias("_text"),
        (F.coalesce(F.col(answer_col), F.lit("")) if answer_col else F.lit("")).alias("_answer"),
    ).where(F.col("_text").rlike(r"[^\x20\x09-\x0D]")).distinct()
    passes = max(1, -(-wanted.count() // items_at_once))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kinds = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    result = None
    for part in range(passes):
        some = wanted.where(F.pmod(F.xxhash64("_text"), F.lit(passes)) == part).orderBy("_text", "_item").toArrow()
        found = _matches(rows, some, kinds, id_col, item_col, size, similarity)
        result = found if result is None else result.unionByName(found)
    return result


def _matches(
    rows: DataFrame, items: pa.Table, kinds: tuple[str, str], id_col: str, item_col: str, size: int, similarity: float
) -> DataFrame:
    index = ItemIndex(items["_text"].combine_chunks(), size, similarity)
    a = words_of(items["_answer"], lower=True)
    answers = [shingles(a.hashes[x:y], size) for x, y in zip(a.first, a.first[1:])]
    item_ids = items["_item"].combine_chunks()
    sent = rows.sparkSession.sparkContext.broadcast((index, answers, item_ids))
    layout = f"`{id_col}` {kinds[0]}, `{item_col}` {kinds[1]}, score double, overlap double"

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, answers, item_ids = sent.value
        for batch in batches:
            for lo, hi in slices(batch["_text"]):
                best = _in_slice(index, answers, batch["_text"].slice(lo, hi - lo))
                if best:
                    texts, which = zip(*best, strict=True)
                    scores, overlaps = zip(*best.values(), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch["_id"].take(pa.array([lo + t for t in texts])), item_ids.take(pa.array(which)),
                         pa.array(scores, pa.float64()), pa.array(overlaps, pa.float64())],
                        [id_col, item_col, "score", "overlap"],
                    )

    return rows.mapInArrow(found, layout)


def _in_slice(
    index: ItemIndex, answers: list[np.ndarray], texts: pa.Array
) -> dict[tuple[int, int], tuple[float, float]]:
    """Best score and overlap for each text and item in it."""
    best: dict[tuple[int, int], tuple[float, float]] = {}
    w = words_of(texts, lower=True)
    if not len(w.hashes) or not len(index.vocabulary):
        return best
    at = np.minimum(np.searchsorted(index.vocabulary, w.hashes), len(index.vocabulary) - 1)
    known = np.flatnonzero(index.vocabulary[at] == w.hashes)
    # the words of text i go to steps of `longest` words; a passage is two steps in a row
    steps = -(-np.diff(w.first) // index.longest)
    first_step = np.cumsum(steps + 1) - steps  # a number is left free between texts
    text = w.text_of_word
    step = first_step[text[known]] + (known - w.first[text[known]]) // index.longest
    n_terms = len(index.vocabulary)
    pairs = np.unique(np.concatenate([(step - 1) * n_terms + at[known], step * n_terms + at[known]]))
    for p, item, score in zip(*index.search(pairs // n_terms, pairs % n_terms), strict=True):
        t = int(np.searchsorted(first_step - 1, p, "right")) - 1
        start = w.first[t] + max(0, (p - first_step[t])) * index.longest
        end = min(w.first[t] + (p - first_step[t] + 2) * index.longest, w.first[t + 1])
        passage, own = w.hashes[start:end], index.shingles[item]
        n = min(index.size, len(passage))
        there = runs_hashed(passage, n)
        if len(own) == 1:  # an item may be shorter than a shingle
            there = np.concatenate([runs_hashed(passage, k) for k in range(1, n + 1)])
        overlap = np.isin(own, there).mean()
        answer = answers[item]
        if overlap < index.similarity or (
            len(answer) and np.isin(answer, np.concatenate([runs_hashed(passage, k) for k in range(1, n + 1)])).mean()
            < index.similarity
        ):
            continue
        if (score, overlap) > best.get((t, int(item)), (0, 0)):
            best[t, int(item)] = float(score), float(overlap)
    return best


def without_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns and other rows stay."""
    leaked = find_items(docs, items, id_col=id_col, **options).select(F.col(id_col).alias("id")).distinct()
    return docs.alias("doc").join(leaked.alias("leaked"), F.col(f"doc.`{id_col}`").eqNullSafe(F.col("leaked.id")), "left_anti")
