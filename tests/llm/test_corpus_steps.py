"""Steps that keep or repeat whole documents, and the pipeline of them, on rows made up for the tests."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starwright.llm import decontamination, exact, language_model, mixing, quality, similarity

# extra columns with names that steps might use themselves
CLASHES = ("id", "taken", "dropped", "leaked", "key", "copies", "_dropped", "_leaked", "_taken", "_no_text", "_row", "_text", "_id", "a.b")


def _text(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder with documents 0-59, labels and one benchmark item; odd documents are noisy."""
    rng = random.Random(5)
    texts = [_text(rng, 60 + i) + " ###" * (200 * (i % 2)) for i in range(54)]
    texts += [texts[0], texts[0] + " more", texts[2] + " " + _text(rng, 1), None, "", _text(rng, 30_000)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "ab"[i % 3 == 0]) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.where("doc_id < 50").select("doc_id", (1 - F.col("doc_id") % 2).alias("quality")).write.parquet(f"{folder}/labels.parquet")
    item = " ".join(texts[4].split()[10:40])
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _read(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_any_extra_column_passes(spark, corpus):
    docs = _read(spark, corpus, "documents").where("doc_id < 8 or doc_id > 53").withColumns({c: F.lit(c) for c in CLASHES})
    labels = _read(spark, corpus, "labels")
    steps = {
        "copies": exact.without_copies(docs),
        "near": similarity.one_of_each_group(docs),
        "items": decontamination.without_items(docs, _read(spark, corpus, "benchmark")),
        "quality": quality.good_documents(docs, quality.fit_quality(_read(spark, corpus, "documents"), labels)),
        "mix": mixing.mix(docs),
    }
    for name, kept in steps.items():
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and all(r[c] == c for r in rows for c in CLASHES), name


def test_repeated_ids_are_taken_together(spark):
    rows = [(i // 2, "w " * (1 + i % 7), "ab"[i % 4 < 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter((r.doc_id, r.text) for r in mixing.mix(docs).collect())
    given = Counter((i, t) for i, t, _ in rows)
    times = {}
    for (i, text), n in given.items():
        times.setdefault(i, set()).add(taken[i, text] / n)
    assert all(len(t) == 1 and t <= {0, 1, 2, 3} for t in times.values())
    words = sum(len(t.split()) * n for (_, t), n in taken.items())
    assert abs(words - sum(len(t.split()) for _, t, _ in rows)) < 20


def test_targets_by_repeated_sharing(spark):
    """Targets equal those of sharing the excess again and again until no source is over its limit."""
    rng = random.Random(8)
    sources = [None, "a", "b", "c", "é", "z"]
    rows = [(i, "w " * rng.randrange(1, 40), sources[min(5, int(rng.expovariate(0.7)))]) for i in range(700)]
    got = mixing.mixed_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    size = Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    order = sorted((s for s in size if s is not None), key=lambda s: s.encode()) + [None] * (None in size)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, open_sources, left = {}, set(order), sum(size.values())
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if level * weight[s] > 3 * size[s]}
        for s in over or open_sources:
            target[s] = 3 * size[s] if over else level * weight[s]
        left -= sum(target[s] for s in over)
        open_sources = open_sources - over if over else set()
    taken, source_of = Counter(), {i: s for i, _, s in rows}
    for r in got:
        assert r.source_size == size[source_of[r.doc_id]] and r.target == pytest.approx(target[source_of[r.doc_id]])
        taken[source_of[r.doc_id]] += r.size * r.copies
    for s in order:
        assert abs(taken[s] - target[s]) <= max(0.03 * target[s], 20), s


def test_small_sources_come_near_their_targets(spark):
    rng = random.Random(2)
    rows = [(10 * s + i, "w " * int(rng.paretovariate(0.8) * 9), f"s{s:02}") for s in range(20) for i in range(10)]
    got = mixing.mixed_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sums = got.withColumn("of", F.floor(F.col("doc_id") / 10)).groupBy("of", "target")
    for r in sums.agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("size").alias("longest")).collect():
        assert abs(r.taken - r.target) <= 0.5 * r.longest, r


def test_base_score_by_counting(spark, corpus):
    docs = _read(spark, corpus, "documents")
    scores = {r.doc_id: r for r in language_model.score(docs, language_model.fit(docs.where("doc_id % 4 > 0"))).collect()}
    tokens = {r.doc_id: [*(r.text or "").lower().split(), "</s>"] for r in docs.collect()}
    counts = Counter(t for i, found in tokens.items() if i % 4 for t in found)
    total = sum(counts.values())
    for i, found in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in found)
        assert (scores[i].n_tokens, scores[i].n_known) == (len(found), sum(t in counts for t in found))
        assert scores[i].base_score == pytest.approx(base, rel=1e-9)


def test_pipeline_keeps_clean_documents(spark, corpus):
    seen = {}
    docs = _read(spark, corpus, "documents")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus)
        seen[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = {i for i in range(0, 54, 2)}
    assert clean <= seen["quality"] and not {i for i in range(1, 54, 2)} & seen["quality"]
    assert 0 in seen["exact copies"] and 54 not in seen["exact copies"]
    assert clean <= seen["near copies"] and not {55, 56} & seen["near copies"]
    assert clean - seen["benchmark leaks"] == {4}
    mixed = corpus_pipeline.run(spark, corpus)
    assert mixed.columns == ["doc_id", "text", "source"]
    assert {r.doc_id for r in mixed.collect()} == seen["source mix"] <= seen["benchmark leaks"]


def test_pipeline_on_no_documents(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        rows = _read(spark, corpus, name)
        (rows if name != "documents" else rows.where("false")).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
