"""The Merkle manifest against trees built with hashlib, on small rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starwright.llm.merkle import folded_root, manifest, row_digest


def _digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_digest(nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0]


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


LAYOUT = "doc_id long, lang string, text string, tree int, `_range` string, root string"


def _rows(sizes):
    """Groups of the given sizes with null, empty and long texts, and one repeated row."""
    texts = [None, "", "größer", "y" * 200_000]
    rows = []
    for lang, size in sizes.items():
        rows += [(len(rows) + k, lang, texts[k % 4], 1, "clash", "clash") for k in range(size)]
    return [*rows, rows[-1]]


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "de": 8, "en": 70, "é": 2}, {f"l{k:02}": 1 for k in range(20)}, {"en": 600}])
def test_every_proof_leads_to_the_root(spark, sizes):
    rows = _rows(sizes)
    leaves = {}
    for doc_id, lang, text, *_ in rows:
        leaves.setdefault(lang, []).append(_digest([_field(doc_id), _field(text)]))
    order = sorted(leaves, key=lambda lang: (lang is not None, (lang or "").encode()))
    root = _root([_root(leaves[lang]) for lang in order])

    given = spark.createDataFrame(rows, LAYOUT).repartition(3)
    found = manifest(given.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text"))))
    assert found.columns == ["doc_id", "lang", "text", "tree", "_range", "leaf", "subroot", "root", "proof"]
    got = found.select("*", folded_root("leaf", "proof").alias("folded"), folded_root(F.lit("0"), "proof").alias("wrong")).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    for r in got:
        assert (r.root, r.folded, r.subroot) == (root, root, _root(leaves[r.lang]))
        assert r.wrong != root


def test_no_rows(spark):
    assert manifest(spark.createDataFrame([], LAYOUT).withColumn("leaf", F.lit("a"))).collect() == []
