"""Removing passages of words that stood in the corpus before.

Stretches that may hold a repeated passage are dealt out to shards.  Each shard
streams its stretches, in the order of the corpus, through a suffix automaton
of all that came before: at every word, the automaton knows the longest run of
words ending there that has occurred already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.repeats import Sequence, covered, repeated_ranges
from starwright.llm.words import runs_hashed, slices, words_of

GRAM = 8


class SuffixAutomaton:
    """Smallest automaton of all runs of words in the texts read so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def read(self, words: list[int]) -> list[int]:
        """Add a text; for each word, the length of the longest run ending there that began earlier."""
        nxt, link, length = self.next, self.link, self.length
        state, matches = 0, []
        for count, word in enumerate(words, 1):
            target = nxt[state].get(word)
            if target is not None:  # the whole text up to here has occurred
                if length[target] != length[state] + 1:
                    target = self._split(state, word, target)
                state = target
                matches.append(count)
                continue
            new = len(nxt)
            nxt.append({})
            length.append(length[state] + 1)
            link.append(0)
            while state >= 0 and word not in nxt[state]:
                nxt[state][word] = new
                state = link[state]
            if state >= 0:
                target = nxt[state][word]
                if length[target] != length[state] + 1:
                    target = self._split(state, word, target)
                link[new] = target
            matches.append(length[link[new]])
            state = new
        return matches

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the shorter runs of ``target`` that end ``state`` plus ``word`` a state of their own."""
        copy = len(self.next)
        self.next.append(dict(self.next[target]))
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy


def _units(texts: pa.Array) -> Sequence:
    w = words_of(texts)
    return Sequence((w.hashes >> np.uint64(16)).astype(np.uint32), runs_hashed(w.hashes, GRAM), w.first)


def remove_repeated_words(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20
) -> DataFrame:
    """Id, ``n_words``, ``n_removed`` and the ``kept`` words, joined by one space, of every document.

    A word is removed if it lies in ``window`` consecutive words that also
    begin earlier: in a document with a smaller id, or further up in the same
    one.  Repeats are judged on the texts as they are, not on what is left of
    them.  ``window`` must be over 8.

    Words are separated by white space and compared as they are.  A null text
    has no words.  Ids are whole numbers and should be unique: rows that share
    one lose each other's repeats too.  Rows without an id are returned whole
    and compared with nothing.  Other columns are ignored.
    """

    def compare(ids: np.ndarray, starts: np.ndarray, copied: np.ndarray, pieces: list[np.ndarray]) -> list[np.ndarray]:
        automaton, seen, out = SuffixAutomaton(), set(), []
        for piece in pieces:
            content = piece.tobytes()
            if content in seen:
                out.append(np.ones(len(piece) - window + 1, bool))
            else:
                seen.add(content)
                out.append(np.array(automaton.read(piece.tolist())[window - 1 :]) >= window)
        return out

    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    found = repeated_ranges(rows.where("_id is not null"), _units, compare, window, GRAM, first_stays=True)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["_text"]):
                part = batch.slice(lo, hi - lo)
                w = words_of(part["_text"])
                gone = covered(part["_ranges"], w.first)
                removed = np.add.reduceat(np.append(gone, False), w.first[:-1]) * (np.diff(w.first) > 0)
                kept = []
                for i, text in enumerate(part["_text"].cast(pa.binary()).to_pylist()):
                    words = (text or b"").split()
                    if removed[i]:
                        words = [x for x, g in zip(words, gone[w.first[i] : w.first[i + 1]].tolist(), strict=True) if not g]
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part["_id"], pa.array(np.diff(w.first)), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    [id_col, "n_words", "n_removed", "kept"],
                )

    return rows.join(found, "_id", "left").mapInArrow(cleaned, f"`{id_col}` long, n_words long, n_removed long, kept string")
