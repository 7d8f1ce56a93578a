"""Nearest neighbours by an inverted multi-index.

Vectors are cut in two halves, each with its own codebook.  A pair of
codewords is a cell, so a few hundred codewords make tens of thousands of
cells.  A query visits cells in order of its distance to their codewords (the
sum over both halves), which a heap yields without sorting all pairs, until it
has seen a given share of all vectors; those are compared with it exactly.

The share is measured, not guessed: on a bounded sample, for which all
distances are known, the index must find ``recall`` of the neighbours.  In the
whole table neighbours lie nearer than in the sample, so the share is on the
safe side.  It is small where vectors form clusters and large where they are
spread evenly, as no index helps there.

Only codebooks and the sizes of cells reach the driver, and their number is
fixed.  Every usable vector is indexed.  Of many equal vectors only the ids
that can be among the nearest are kept.  All vectors, laid in a line by cell,
are cut into blocks of even size; a block that many queries visit is copied
to several tasks, each with a part of them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import checkpoint_root

SAMPLE_ROWS = 20_000  # about as many vectors fit the codebooks and the share
BLOCK_NUMBERS = 1 << 20  # vector components that a task compares at a time
QUERY_NUMBERS = 1 << 18
_ROUNDS = 12


class Index(NamedTuple):
    """Codebooks of both halves and the share of all vectors that a query must see."""

    books: tuple[np.ndarray, np.ndarray]
    share: float

    @property
    def width(self) -> int:
        return sum(book.shape[1] for book in self.books)

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distance of each vector's halves to all codewords of that half."""
        cut = self.books[0].shape[1]
        return [_squared(half, book) for half, book in zip((vectors[:, :cut], vectors[:, cut:]), self.books, strict=True)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (d.argmin(1) for d in self.distances(vectors))
        return first * len(self.books[1]) + second


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``, up to rounding."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)[None], 0)


def _codebook(points: np.ndarray, codewords: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of ``points`` by Lloyd's rounds from random points."""
    centres = points[rng.choice(len(points), codewords, replace=False)]
    for _ in range(_ROUNDS):
        nearest = _squared(points, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=codewords)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def fit(sample: np.ndarray, codewords: int = 128, k: int = 10, recall: float = 0.97) -> Index:
    """An index from sample vectors, of which at least one is needed."""
    rng = np.random.default_rng(11)
    codewords = max(1, min(codewords, len(sample) // 40))
    cut = sample.shape[1] // 2
    index = Index(tuple(_codebook(half, codewords, rng) for half in (sample[:, :cut], sample[:, cut:])), 1.0)
    if len(sample) <= k + 1:
        return index
    asked = rng.choice(len(sample), min(len(sample), 400), replace=False)
    apart = _squared(sample[asked], sample)
    apart[np.arange(len(asked)), asked] = np.inf
    nearest = np.argpartition(apart, k - 1, axis=1)[:, :k]
    first, second = index.distances(sample[asked])
    cells = index.cells(sample)
    order = first[:, cells // codewords] + second[:, cells % codewords]
    # vectors seen before and with the cell of each true neighbour
    seen = [np.searchsorted(np.sort(row), row[near], "right") for row, near in zip(order, nearest, strict=True)]
    return index._replace(share=float(np.quantile(np.concatenate(seen), recall)) / len(sample))


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of places in ``first`` and ``second`` by the sum of their values, least first."""
    rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    a, b = np.sort(first).tolist(), np.sort(second).tolist()
    heap = [(a[0] + b[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i], columns[j]
        # each pair is pushed once: along its row, and down from the first column
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the rows that take part."""
    vector = F.col(vector_col)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0)
    )


def _rows_of(numbers: int, width: int) -> int:
    return max(256, numbers // width)


def _slices(batches, rows: int):
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _with_cells(rows: DataFrame, index: Index) -> DataFrame:
    def add(batches):
        for batch in _slices(batches, _rows_of(QUERY_NUMBERS, index.width)):
            cells = index.cells(_matrix(batch["vector"], index.width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], [*batch.schema.names, "cell"])

    return rows.mapInArrow(add, rows.withColumn("cell", F.lit(0)).schema)


def _visits(queries: DataFrame, index: Index, sizes: np.ndarray, wanted: int) -> DataFrame:
    """A row for each query and block it visits until it has seen ``wanted`` vectors, with the cells it visits there."""
    ends, block_rows = np.cumsum(sizes), _rows_of(BLOCK_NUMBERS, index.width)
    first_block = ((ends - sizes) // block_rows).tolist()
    last_block = (np.maximum(ends - 1, 0) // block_rows).tolist()
    counts, width = sizes.tolist(), len(index.books[1])

    def visit(batches):
        for batch in _slices(batches, _rows_of(QUERY_NUMBERS, index.width)):
            source, blocks, cells = [], [], []
            for row, (first, second) in enumerate(zip(*index.distances(_matrix(batch["vector"], index.width)), strict=True)):
                seen, visited = 0, {}
                for i, j in cells_by_distance(first, second):
                    cell = i * width + j
                    if counts[cell]:
                        seen += counts[cell]
                        for block in range(first_block[cell], last_block[cell] + 1):
                            visited.setdefault(block, []).append(cell)
                    if seen >= wanted:
                        break
                source += [row] * len(visited)
                blocks += visited.keys()
                cells += visited.values()
            asked = batch.take(pa.array(source, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*asked.columns, pa.array(blocks, pa.int64()), pa.array(cells, pa.list_(pa.int32()))],
                [*asked.schema.names, "block", "cells"],
            )

    schema = queries.withColumns({"block": F.lit(0).cast("long"), "cells": F.array().cast("array<int>")}).schema
    return queries.mapInArrow(visit, schema)


def _compare(width: int, k: int):
    """For the vectors of a block and queries that visit it: each query's ``k`` nearest in the cells it visits."""

    def nearest(entries: pa.Table, queries: pa.Table) -> pa.Table:
        ids, cells = entries["id"].to_numpy(), entries["cell"].to_numpy()
        found_query, found_id, found_score = [], [], []
        if len(entries) and len(queries):
            vectors, asked = _matrix(entries["vector"], width), _matrix(queries["vector"], width)
            norms = np.sqrt((vectors * vectors).sum(1).max())
            places = np.unique(cells, return_inverse=True)
            for at in range(0, len(queries), 128):
                part = asked[at : at + 128]
                apart = _squared(part, vectors)
                for row, (query, visited) in enumerate(
                    zip(queries["id"][at : at + 128].to_pylist(), queries["cells"][at : at + 128], strict=True)
                ):
                    open_cells = np.isin(places[0], visited.values.to_numpy())
                    near = np.flatnonzero(open_cells[places[1]] & (ids != query))
                    if len(near) > k:
                        # rounding must not decide, so whatever may still belong is compared exactly
                        slack = 1e-12 * width * (norms + np.sqrt(part[row] @ part[row])) ** 2
                        distances = apart[row, near]
                        near = near[distances <= np.partition(distances, k - 1)[k - 1] + slack]
                    scores = np.sqrt(((vectors[near] - part[row]) ** 2).sum(1))
                    best = np.lexsort((ids[near], scores))[:k]
                    found_query += [query] * len(best)
                    found_id += ids[near[best]].tolist()
                    found_score += scores[best].tolist()
        return pa.table(
            {
                "query_id": pa.array(found_query, pa.int64()),
                "id": pa.array(found_id, pa.int64()),
                "score": pa.array(found_score, pa.float64()),
            }
        )

    return nearest


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    codewords: int = 128,
    recall: float = 0.97,
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``: ``query_id, rank, <id_col>, score``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id.  Ids are whole numbers.  A query is never its own neighbour:
    vectors with its id are left out.  If there are fewer than ``k`` others,
    all of them are listed.

    Rows take no part if their id or vector is null, if the vector is zero or
    holds null, NaN or infinity, or if its length is not the most common one.
    A query id that repeats is asked once, with the vector that sorts first;
    other rows that repeat an id are candidates each.  Other columns are
    ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    entries = _usable(vectors, id_col, vector_col)
    lengths = entries.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    id_type = vectors.schema[id_col].dataType.simpleString()
    if lengths is None:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, `{id_col}` {id_type}, score double")
    width, total = lengths["width"], lengths["count"]
    entries = entries.where(F.size("vector") == width)
    chance = F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1 << 30)) / float(1 << 30)
    sample = entries.where(chance <= min(1.0, SAMPLE_ROWS / total)).limit(2 * SAMPLE_ROWS)
    sample = np.unique(_matrix(sample.select("vector").toArrow()["vector"], width), axis=0)
    index = fit(sample, codewords, k, recall)

    # k + 1 equal vectors fill any result, also that of one of them
    equal = Window.partitionBy("vector").orderBy("id")
    entries = entries.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1).drop("nth")
    entries = _with_cells(entries, index).checkpoint()
    sizes = np.zeros(len(index.books[0]) * len(index.books[1]), np.int64)
    for row in entries.groupBy("cell").count().collect():  # as many rows as cells at most
        sizes[row["cell"]] = row["count"]

    asked = _usable(queries, id_col, vector_col).where(F.size("vector") == width).groupBy("id").agg(F.min("vector").alias("vector"))
    wanted = max(k + 1, math.ceil(index.share * int(sizes.sum())))
    visits = _visits(asked, index, sizes, wanted).checkpoint()
    parts = visits.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / _rows_of(QUERY_NUMBERS, width)).alias("parts"))
    before = F.broadcast(
        spark.createDataFrame(
            [(c, int(end - size), int(size)) for c, (end, size) in enumerate(zip(np.cumsum(sizes), sizes, strict=True)) if size],
            "cell int, before long, size long",
        )
    )
    place = F.col("before") + F.pmod(F.xxhash64("id"), F.col("size"))
    entries = entries.join(before, "cell").select("id", "vector", "cell", F.floor(place / _rows_of(BLOCK_NUMBERS, width)).alias("block"))
    entries = entries.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    visits = visits.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    in_blocks = (
        entries.select("block", "part", "id", "vector", "cell")
        .groupBy("block", "part")
        .cogroup(visits.select("block", "part", "id", "vector", "cells").groupBy("block", "part"))
        .applyInArrow(_compare(width, k), "query_id long, id long, score double")
    )
    ranked = in_blocks.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id")))
    return ranked.where(F.col("rank") <= k).select(
        F.col("query_id").cast(id_type).alias("query_id"), "rank", F.col("id").cast(id_type).alias(id_col), "score"
    )
