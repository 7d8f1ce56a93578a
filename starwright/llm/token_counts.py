"""Token counts of documents that are edited.

A tokenizer cuts a text into pre-tokens and encodes each by itself.  A segment
tree over a document's pre-tokens holds the characters and tokens below each
node.  An edit finds its place by the character sums, cuts and encodes only
what it touches plus the pre-tokens beside it that may change, and updates the
sums above.

``count_after_edits`` does this in one pass over all texts.  For texts that are
edited again and again, ``keep_trees`` stores the trees once; each later call of
``edit_trees`` reads the parts that hold edited documents, encodes what changed
and stores the new trees of these documents alone.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.llm.words import slices

#: How the vocabulary's tokenizer cuts texts into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Whether a pre-token ends somewhere can depend on so many characters after its end.
AHEAD = 2


class PieceCounts(dict):
    """Number of tokens of each pre-token, encoded when first asked for."""

    def __init__(self, path: str, most: int = 500_000):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.most = most

    def __missing__(self, piece: str) -> int:
        n = len(self.encode(piece))
        if len(self) < self.most:
            self[piece] = n
        return n


class TokenTree:
    """Segment tree over the pre-tokens of one text."""

    def __init__(self, text: str, lengths: list[int], counts: list[int]):
        self.text = text
        self.leaves = 1 << max(0, len(lengths) - 1).bit_length()
        # an edited leaf may hold several pre-tokens, or none
        self.held: list[list[tuple[int, int]]] = [[pair] for pair in zip(lengths, counts, strict=True)]
        self.held += [[] for _ in range(self.leaves - len(lengths))]
        rest = [0] * (self.leaves - len(lengths))
        self.chars = self._summed(lengths + rest)
        self.tokens = self._summed(counts + rest)

    def _summed(self, level: list[int]) -> list[int]:
        levels = [level]
        while len(level) > 1:
            level = [a + b for a, b in zip(level[::2], level[1::2], strict=True)]
            levels.append(level)
        return [0, *(x for level in reversed(levels) for x in level)]

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def pieces(self) -> tuple[list[int], list[int]]:
        """Characters and tokens of each pre-token, from which the tree can be built again."""
        flat = [pair for leaf in self.held for pair in leaf]
        return [n for n, _ in flat], [n for _, n in flat]

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, or the last one, and where the leaf begins."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.leaves, start

    def replace(self, start: int, length: int, new: str, cut: Callable, counts: PieceCounts) -> int:
        """Put ``new`` in place of ``length`` characters; return how many characters were encoded again."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        self.text = self.text[:start] + new + self.text[end:]
        shift = len(new) - (end - start)
        leaf, begin = self._leaf_at(max(0, start - AHEAD))
        if begin and begin > start - AHEAD - 1:  # the pre-token before ends too close to the edit
            leaf, begin = self._leaf_at(begin - 1)
        # go on until a new pre-token ends where an old one did, beyond the edit
        last, old_end, pieces = leaf, begin + self.chars[self.leaves + leaf], []
        for match in cut(self.text, begin):
            pieces.append((match.end() - match.start(), counts[match.group()]))
            while last + 1 < self.leaves and old_end < max(match.end() - shift, end):
                last += 1
                old_end += self.chars[self.leaves + last]
            if match.end() - shift == old_end and old_end >= end:
                break
        else:
            last = self.leaves - 1
        self.held[leaf : last + 1] = [pieces, *([] for _ in range(last - leaf))]
        self._update(leaf, last)
        return sum(n for n, _ in pieces)

    def _update(self, first: int, last: int) -> None:
        for leaf in range(first, last + 1):
            node = self.leaves + leaf
            self.chars[node] = sum(n for n, _ in self.held[leaf])
            self.tokens[node] = sum(n for _, n in self.held[leaf])
        low, high = (self.leaves + first) // 2, (self.leaves + last) // 2
        while low:
            for node in range(low, high + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
            low, high = low // 2, high // 2


def _by_document(edits: DataFrame, id_col: str) -> DataFrame:
    """``_id`` and ``_edits``, in order, of each edited document."""
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    edit = F.struct(
        F.col("seq"), zero("start"), zero("length"), F.coalesce("replacement", F.lit("")).alias("replacement")
    )
    return edits.groupBy(F.col(id_col).alias("_id")).agg(F.sort_array(F.collect_list(edit)).alias("_edits"))


def _piece_counts(vocabulary: str | None) -> PieceCounts:
    return PieceCounts(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def count_after_edits(
    docs: DataFrame,
    edits: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary: str | None = None,
) -> DataFrame:
    """Id, ``n_tokens`` before and ``n_tokens_edited`` after its edits, and ``n_encoded`` characters, of each document.

    ``edits`` has the id, ``seq``, ``start``, ``length`` and ``replacement``.
    A document's edits apply in the order of ``seq``, each to the text that the
    one before left; ties are ordered by the other columns.  Places beyond the
    text mean its end, and a null replacement, length or start means nothing or
    0.  Documents without edits are counted; edits without a document are
    ignored.  A null text counts as empty.  Rows that share an id all get its
    edits.  ``vocabulary`` is a file of token ranks, by default
    ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR of each worker.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _piece_counts(vocabulary)
        pattern = regex.compile(PATTERN)
        cut = lambda text, start: pattern.finditer(text, start)
        for batch in batches:
            out = []
            for text, changes in zip(batch["_text"], batch["_edits"], strict=True):
                text = text.as_py()
                pieces = pattern.findall(text)
                numbers = [counts[p] for p in pieces]
                before = after = sum(numbers)
                encoded = 0
                if changes.is_valid:
                    tree = TokenTree(text, [len(p) for p in pieces], numbers)
                    for c in changes.as_py():
                        encoded += tree.replace(c["start"], c["length"], c["replacement"], cut, counts)
                    after = tree.total
                out.append((before, after, encoded))
            columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)] if out else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], *columns], [id_col, "n_tokens", "n_tokens_edited", "n_encoded"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.join(_by_document(edits, id_col), "_id", "left").mapInArrow(
        counted, f"`{id_col}` {kind}, n_tokens long, n_tokens_edited long, n_encoded long"
    )


class KeptTrees(NamedTuple):
    """Where the trees of a corpus are stored; plain values, so it can be kept anywhere."""

    folders: tuple[str, ...]  # all trees, then those changed by each call of edit_trees
    parts: int
    id_type: str

    def part(self) -> Column:
        return F.pmod(F.xxhash64("_id"), F.lit(self.parts)).cast("int").alias("_part")

    def columns(self) -> str:
        return f"_id {self.id_type}, _text string, _chars array<int>, _tokens array<int>, _before long, _after long, _encoded long"

    def read(self, spark: SparkSession) -> list[DataFrame]:
        return [spark.read.schema(f"{self.columns()}, _part int").parquet(f) for f in self.folders]

    def write(self, trees: DataFrame) -> None:
        trees.select("*", self.part()).repartition("_part").write.partitionBy("_part").parquet(self.folders[-1])


def _tree_rows(ids: pa.Array, trees: list[tuple[TokenTree, int, int]]) -> pa.RecordBatch:
    """Trees as their leaves: the sums above are added up again when they are read."""
    chars, tokens = zip(*(tree.pieces for tree, _, _ in trees), strict=True)
    small, long = pa.list_(pa.int32()), pa.int64()
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([t.text for t, _, _ in trees], pa.string()), pa.array(chars, small), pa.array(tokens, small),
         pa.array([n for _, n, _ in trees], long), pa.array([t.total for t, _, _ in trees], long),
         pa.array([n for _, _, n in trees], long)],
        ["_id", "_text", "_chars", "_tokens", "_before", "_after", "_encoded"],
    )


def keep_trees(
    docs: DataFrame,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary: str | None = None,
    parts: int = 256,
) -> KeptTrees:
    """Store the tree of every document in the new ``folder``, divided into ``parts`` by a hash of the id.

    A null text counts as empty.  Rows that share an id each have a tree.  More
    parts let later edits read less; a part should still hold some megabytes.
    """

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, pattern = _piece_counts(vocabulary), regex.compile(PATTERN)
        for batch in batches:
            for lo, hi in slices(batch["_text"]):
                trees = []
                for text in batch["_text"].slice(lo, hi - lo).to_pylist():
                    pieces = pattern.findall(text)
                    tree = TokenTree(text, [len(p) for p in pieces], [counts[p] for p in pieces])
                    trees.append((tree, tree.total, len(text)))
                yield _tree_rows(batch["_id"].slice(lo, hi - lo), trees)

    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    kept = KeptTrees((folder,), parts, rows.schema["_id"].dataType.simpleString())
    kept.write(rows.mapInArrow(grown, kept.columns()))
    return kept


def edit_trees(
    kept: KeptTrees, edits: DataFrame, folder: str, id_col: str = "doc_id", vocabulary: str | None = None
) -> KeptTrees:
    """Apply ``edits`` to kept trees and store the trees that changed in the new ``folder``.

    Only parts with edited documents are read.  Earlier folders stay as they
    are, so a run that failed is repeated with another folder.  Edits have the
    columns and rules of ``count_after_edits``.
    """
    changes = _by_document(edits.withColumn(id_col, F.col(id_col).cast(kept.id_type)), id_col).select("*", kept.part())
    touched = [r[0] for r in changes.select("_part").distinct().collect()]  # at most ``parts`` numbers
    stored = reduce(
        DataFrame.unionByName,
        [t.where(F.col("_part").isin(touched)).withColumn("_age", F.lit(-i)) for i, t in enumerate(kept.read(edits.sparkSession))],
    )
    newest = F.min("_age").over(Window.partitionBy("_id"))
    current = stored.join(changes, ["_part", "_id"]).withColumn("_newest", newest).where("_age = _newest")

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, pattern = _piece_counts(vocabulary), regex.compile(PATTERN)
        cut = lambda text, start: pattern.finditer(text, start)
        for batch in batches:
            for lo, hi in slices(batch["_text"]):
                trees = []
                for text, chars, tokens, edits_of_text in zip(*(c.slice(lo, hi - lo).to_pylist() for c in batch.columns[1:]), strict=True):
                    tree = TokenTree(text, chars, tokens)
                    before = tree.total
                    encoded = sum(tree.replace(e["start"], e["length"], e["replacement"], cut, counts) for e in edits_of_text)
                    trees.append((tree, before, encoded))
                yield _tree_rows(batch["_id"].slice(lo, hi - lo), trees)

    after = kept._replace(folders=(*kept.folders, folder))
    after.write(current.select("_id", "_text", "_chars", "_tokens", "_edits").mapInArrow(changed, kept.columns()))
    return after


def last_counts(spark: SparkSession, kept: KeptTrees, id_col: str = "doc_id") -> DataFrame:
    """The columns of ``count_after_edits`` for the documents of the last call: all, or those just edited."""
    return kept.read(spark)[-1].select(
        F.col("_id").alias(id_col), F.col("_before").alias("n_tokens"), F.col("_after").alias("n_tokens_edited"),
        F.col("_encoded").alias("n_encoded"),
    )
