"""Exact Jaccard join of documents on their sets of word shingles.

Two sets that are similar enough agree in most of their elements, whatever the
order they are looked at in.  So if a *prefix* holds as many elements as two
similar sets may differ in, plus m more, similar sets share m elements of
their prefixes.  Longer prefixes cost more to exchange but ask for more
matches, and so leave fewer candidates.  The prefix of a document grows with
the candidates it still has:

1. All documents compare a short prefix in hash order.  Tasks that each own a
   range of hashes say which elements occur in several sets.  Most documents
   have too few such elements, and are done.
2. The others compare their whole sets in the same way.  This gives the number
   of sets that hold each element, and ends the search for documents with too
   many elements of their own.
3. What is left is joined on prefixes of its shared elements, rarest first.
   Each set picks the length that promises the least work, as the numbers of
   sets behind its elements tell: reading more of them, or comparing more
   candidates.  A pair is compared if it has as many matches as the shorter
   of its prefixes asks for.  Groups of near copies are not expanded into
   pairs: each member is compared with the most typical one first, and only
   members that are not yet linked to each other are compared directly.

Documents with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.components import components
from starwright.llm.shingle_sets import shingle_sets
from starwright.llm.words import U64, bucket_count, bucket_edges, packed, slices, unpacked
from starwright.session import checkpoint_root

LOW = U64(0xFFFF)  # elements are known by the upper 48 bits of their hashes
PENDING = 2_000_000  # elements that a task gathers before it sends a block
PARITY = ("p0", "p1", "p2", "p3")
SHARE = 10  # the first prefix asks for matches in one of so many elements
MATCHES = 8  # the last prefix asks for so many matches at most
COMPARISON = 16  # comparing two sets costs as much as reading so many set keys


def _least(sizes, percent: int):
    """Elements that a set must share with any set similar to it."""
    return (sizes * percent + 99) // 100


def _blocks(elements: np.ndarray, sets: np.ndarray, ranges: int) -> pa.RecordBatch:
    order = np.argsort(elements)
    elements, sets = elements[order], sets[order]
    edges = bucket_edges(elements, ranges)
    full = np.flatnonzero(np.diff(edges))
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()),
         pa.array([packed(elements[edges[b] : edges[b + 1]]) for b in full], pa.binary()),
         pa.array([sets[edges[b] : edges[b + 1]].tobytes() for b in full], pa.binary())],
        ["range", "elements", "sets"],
    )


def _shared(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Element, set and number of sets with the element, for elements in more than one set."""
    elements = unpacked(blocks["elements"].to_pylist())
    sets = np.frombuffer(b"".join(blocks["sets"].to_pylist()), U64)
    order = np.lexsort([sets, elements])
    elements, sets = elements[order], sets[order]
    new = np.append(True, (elements[1:] != elements[:-1]) | (sets[1:] != sets[:-1]))
    elements, sets = elements[new], sets[new]
    first = np.flatnonzero(np.append(True, elements[1:] != elements[:-1]))
    holders = np.diff(np.append(first, len(elements)))
    holders = np.repeat(holders, holders)
    several = holders > 1
    return elements[several], sets[several], holders[several]


def _prefixes(rows: DataFrame, size: int, percent: int, ranges: int) -> DataFrame:
    """Blocks of prefix elements, and rows with the id, set key and set size of each document."""
    kind = pa.int64()

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple[np.ndarray, np.ndarray]] = []
        names = ["range", "elements", "sets", "ids", "keys", "sizes"]

        def block() -> pa.RecordBatch:
            part = _blocks(*(np.concatenate(x) for x in zip(*pending, strict=True)), ranges)
            pending.clear()
            empty = [pa.nulls(len(part), t) for t in (pa.list_(kind), pa.list_(kind), pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays([*part.columns, *empty], names)

        for batch in batches:
            for lo, hi in slices(batch["_text"]):
                s = shingle_sets(batch["_text"].slice(lo, hi - lo), size)
                ids = batch["_id"].slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([-1 - int(s.keys[0] % U64(ranges))], pa.int32()), pa.nulls(1, pa.binary()),
                     pa.nulls(1, pa.binary()),
                     *[pa.array([x], pa.list_(kind)) for x in (ids.to_pylist(), s.keys.view(np.int64), s.sizes)]],
                    names,
                )
                may_differ = s.sizes - _least(s.sizes, percent)
                length = np.minimum(s.sizes, may_differ + -(-s.sizes // SHARE))
                owner = np.repeat(np.arange(len(length)), length)
                at = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length) + s.first[owner]
                if len(at):
                    pending.append((s.hashes[at] & ~LOW, s.keys[owner]))
                if sum(len(x) for x, _ in pending) >= PENDING:
                    yield block()
        if pending:
            yield block()

    return rows.mapInArrow(
        sent, "range int, elements binary, sets binary, ids array<long>, keys array<long>, sizes array<long>"
    )


def _count_shared(key: tuple[pa.Scalar], blocks: pa.Table) -> pa.Table:
    """How many elements of each set occur in other sets too; notes about documents pass."""
    out = pa.schema([("ids", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))])
    if key[0].as_py() < 0:
        return blocks.select(out.names).cast(out)
    keys, counts = np.unique(_shared(blocks)[1], return_counts=True)
    return pa.table([pa.array([x], pa.list_(pa.int64())) for x in (None, keys.view(np.int64), counts)], schema=out)


def _whole_sets(rows: DataFrame, size: int, ranges: int) -> DataFrame:
    """Blocks of all elements of each document's set."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for lo, hi in slices(batch["_text"]):
                s = shingle_sets(batch["_text"].slice(lo, hi - lo), size)
                pending.append((s.hashes & ~LOW, np.repeat(s.keys, s.sizes)))
                if sum(len(x) for x, _ in pending) >= PENDING:
                    yield _blocks(*(np.concatenate(x) for x in zip(*pending, strict=True)), ranges)
                    pending.clear()
        if pending:
            yield _blocks(*(np.concatenate(x) for x in zip(*pending, strict=True)), ranges)

    return rows.mapInArrow(sent, "range int, elements binary, sets binary")


def _shared_elements(blocks: DataFrame, ranges: int) -> DataFrame:
    """``key``, ``elements``, ``reach`` and ``parity`` of each set.

    The elements are those that occur in other sets, rarest first.  The reach
    is the number of sets behind the elements up to each.  The parity
    is 256 bits, each flipped by the elements that fall on it: two sets differ
    in at least as many elements as their parities do in bits.
    """
    set_ranges = max(1, ranges // 8)

    def by_set(_: tuple[pa.Scalar], part: pa.Table) -> pa.Table:
        elements, sets, holders = _shared(part)
        order = np.argsort(sets)
        elements, sets, holders = elements[order], sets[order], holders[order].astype(np.uint32)
        edges = bucket_edges(sets, set_ranges)
        full = np.flatnonzero(np.diff(edges))
        cut = lambda f, x: pa.array([f(x[edges[b] : edges[b + 1]]) for b in full], pa.binary())
        return pa.table(
            [pa.array(full, pa.int32()), cut(packed, elements), cut(np.ndarray.tobytes, sets),
             cut(np.ndarray.tobytes, holders)],
            names=["range", "elements", "sets", "holders"],
        )

    def gathered(_: tuple[pa.Scalar], part: pa.Table) -> pa.Table:
        elements = unpacked(part["elements"].to_pylist())
        sets = np.frombuffer(b"".join(part["sets"].to_pylist()), U64)
        holders = np.frombuffer(b"".join(part["holders"].to_pylist()), np.uint32)
        order = np.lexsort([elements, holders, sets])
        elements, sets = elements[order], sets[order]
        first = np.flatnonzero(np.append(True, sets[1:] != sets[:-1]))
        reach = np.cumsum(holders, dtype=np.int64)
        reach -= np.repeat(reach[first] - holders[first], np.diff(np.append(first, len(sets))))
        lists = [
            pa.LargeListArray.from_arrays(np.append(first, len(sets)), x).cast(pa.list_(pa.int64()))
            for x in (elements.view(np.int64), reach)
        ]
        bit, word = U64(1) << ((elements >> U64(16)) & U64(63)), (elements >> U64(22)) & U64(3)
        parity = [np.bitwise_xor.reduceat(np.where(word == U64(k), bit, U64(0)), first).view(np.int64) for k in range(4)]
        return pa.table(
            [pa.array(sets[first].view(np.int64)), *lists, *map(pa.array, parity)],
            names=["key", "elements", "reach", *PARITY],
        )

    return (
        blocks.groupBy("range")
        .applyInArrow(by_set, "range int, elements binary, sets binary, holders binary")
        .groupBy("range")
        .applyInArrow(gathered, "key long, elements array<long>, reach array<long>, p0 long, p1 long, p2 long, p3 long")
    )


def _matches(percent: int) -> Column:
    """Matches that a set's prefix asks for, so that reading and comparing cost least.

    A prefix that asks for m matches is m - 1 elements longer than the shortest
    one.  It meets each candidate m times or more, which bounds their number.
    """
    least = _ceil_share("n", percent)
    costs = F.transform(
        F.sequence(F.lit(1), F.least(F.lit(MATCHES), least)),
        lambda m: F.struct(
            (F.element_at("reach", F.size("elements") - least + m) * (1 + COMPARISON / m)).alias("cost"), m.alias("m")
        ),
    )
    return F.array_min(costs)["m"]


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets are similar, with the number of elements no other set has."""
    own = F.col("n") - F.size("elements")
    side = lambda s: sets.select(
        F.col("key").alias(s), F.col("n").alias(f"n_{s}"), own.alias(f"own_{s}"), F.col("elements").alias(f"e_{s}")
    )
    common = F.size(F.array_intersect("e_a", "e_b"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", common)
        .where(F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * percent)
        .select("a", "own_a", "b", "own_b")
    )


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Edges ``a, b`` between set keys that connect exactly the sets linked by similarity."""
    spare = F.size("elements") - _ceil_share("n", percent)
    facts = F.struct((F.col("n") - F.size("elements")).alias("own"), "key", "n", "matches", *PARITY)
    prefix = F.slice("elements", 1, spare + F.col("matches"))
    postings = sets.select(facts.alias("set"), F.explode(prefix).alias("e")).checkpoint()
    typical = postings.groupBy("e").agg(F.min("set").alias("hub"), F.count(F.lit(1)).alias("sets"))

    def near(x: str, y: str) -> Column:
        """False for sets that differ too much, as far as sizes, own elements and parities tell."""
        flipped = sum(F.bit_count(F.col(f"{x}.{p}").bitwiseXOR(F.col(f"{y}.{p}"))) for p in PARITY)
        differ = F.col(f"{x}.own") + F.col(f"{y}.own") + flipped
        n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
        return (differ * (100 + percent) <= (n + m) * (100 - percent)) & (n * 100 >= m * percent) & (m * 100 >= n * percent)

    pair = lambda x, y: (F.greatest(f"{x}.key", f"{y}.key").alias("a"), F.least(f"{x}.key", f"{y}.key").alias("b"))
    with_hub = (
        postings.join(typical.where("sets > 1"), "e")
        .where((F.col("set.key") != F.col("hub.key")) & near("set", "hub"))
        .select(*pair("set", "hub")).distinct()
    )
    links = _similar(with_hub, sets, percent).checkpoint()

    # sets that are linked to the same typical one need no further comparison
    either = links.union(links.select("b", "own_b", "a", "own_a")).toDF("key", "_", "other", "own")
    groups = either.groupBy("key").agg(F.min(F.struct("own", F.col("other").alias("key"))).alias("centre"))
    group = F.least(F.struct("set.own", "set.key"), "centre")
    placed = postings.join(groups, F.col("set.key") == F.col("key"), "left").select("e", "set", group.alias("group"))
    apart = placed.groupBy("e").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y").select("e")
    open_ = placed.join(apart, "e")
    other = open_.select("e", F.col("set").alias("set2"), F.col("group").alias("group2"))
    rest = (
        open_.join(other, "e")
        .where((F.col("group") > F.col("group2")) & near("set", "set2"))
        .groupBy(*pair("set", "set2"))
        .agg(F.count(F.lit(1)).alias("met"), F.first(F.least("set.matches", "set2.matches")).alias("asked"))
        .where("met >= asked")
        .join(with_hub, ["a", "b"], "left_anti")
    )
    return links.union(_similar(rest, sets, percent))


def _ceil_share(size: str, percent: int) -> Column:
    return F.floor((F.col(size) * percent + 99) / 100).cast("int")


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Id, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``percent`` / 100.  Words are separated
    by white space, A-Z counts as a-z, and a shorter text is one shingle.  The
    component is the smallest id that links lead to.  Documents without words
    are linked with nothing.  Rows without an id are listed without a
    component.  Ids are whole numbers; other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ranges = bucket_count(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    first = (
        _prefixes(rows, size, percent, ranges)
        .groupBy("range")
        .applyInArrow(_count_shared, "ids array<long>, keys array<long>, sizes array<long>")
        .checkpoint()
    )
    each = lambda df, *cols: df.select(F.explode(F.arrays_zip(*cols)).alias("x")).select("x.*")
    members = each(first.where("ids is not null"), "ids", "keys", "sizes").toDF("id", "key", "n")
    matches = each(first.where("ids is null"), "keys", "sizes").toDF("key", "shared").groupBy("key").agg(F.sum("shared").alias("shared"))
    sets = members.where("n > 0 and id is not null").groupBy("key").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    sets = sets.checkpoint()
    # a similar set may be smaller, and then asks for fewer matches
    fewest = F.ceil(_ceil_share("n", percent) / SHARE)
    going_on = sets.join(matches, "key").where(F.col("shared") >= fewest).select("key", "id", "n").checkpoint()
    texts = rows.join(going_on.select(F.col("id").alias("_id")), "_id", "left_semi")
    shared = _shared_elements(_whole_sets(texts, size, ranges), ranges)
    candidates = (
        shared.join(going_on.select("key", "n"), "key")
        .where(F.size("elements") >= _ceil_share("n", percent))
        .withColumn("matches", _matches(percent))
        .drop("reach")
        .checkpoint()
    )
    groups = components(_links(candidates, percent))
    named = groups.join(sets.select(F.col("key").alias("node"), "id"), "node")
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = named.join(smallest, "component").select(F.col("node").alias("key"), "component_id")
    alone = sets.join(linked, "key", "left").select("key", F.coalesce("component_id", "id").alias("component_id"))
    return members.join(alone, "key", "left").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).cast(docs.schema[id_col].dataType).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document, that of the smallest id, for each group of similar ones; all columns stay."""
    groups = similar_groups(docs, id_col=id_col, **options)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("id")).distinct()
    return docs.alias("doc").join(dropped.alias("dropped"), F.col(f"doc.`{id_col}`") == F.col("dropped.id"), "left_anti")
