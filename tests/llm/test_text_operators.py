"""Text operators against plain Python on small rows made up for the tests."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from starwright.llm import (
    chat, decontamination, exact, language_model, mixing, quality, repeated_bytes, repeated_words, similarity, token_counts,
)

LAYOUT = "doc_id long, text string, source string, size int, `_text` string"


def _words(rng, n):
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base, passage = _words(rng, 120), _words(rng, 90)
    texts = [None, "", " \n ", "one", "one", "two words", " ".join(base), " ".join(base), " ".join([*base[:-1], "other"])]
    texts += [" ".join(_words(rng, 40) + passage + _words(rng, rng.randrange(30))) for _ in range(6)]
    texts += ["ha " * 300, " ".join(_words(rng, 3000)), "Ünï " + "ç" * 500 + " " + "ç" * 450]
    return [(i, t, "ab"[i % 2] if i % 5 else None, 7, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, LAYOUT).repartition(3)


def test_repeated_words(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            run = tuple(words[k : k + 20])
            if run in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(run)
        want[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode())
    got = repeated_words.remove_repeated_words(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want


def test_repeated_bytes(docs, rows):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    count = {}
    for t in texts.values():
        for k in range(len(t) - 399):
            count[t[k : k + 400]] = count.get(t[k : k + 400], 0) + 1
    want = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 399):
            if count[t[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        want[i] = (len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone, strict=True) if not g))
    got = repeated_bytes.remove_repeated_bytes(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_similar_groups(docs, rows):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()

    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for _ in sets:  # repeat until labels settle
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 90 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = similarity.similar_groups(docs, size=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert similarity.one_of_each_group(docs, size=3, percent=90).count() == len(set(group.values()))


def test_exact_copies(docs, rows):
    got = {r.doc_id: r for r in exact.exact_copies(docs, keep="largest").collect()}
    assert (got[0].keep_id, got[0].group_size, got[0].kept) == (1, 2, False)  # null equals empty
    assert (got[6].keep_id, got[7].kept, got[8].group_size) == (7, True, 1)
    assert got[5].text_sha256 == hashlib.sha256(b"two words").hexdigest()
    one = exact.without_copies(docs.union(docs))
    assert one.columns == docs.columns and one.count() == len({t or "" for _, t, *_ in rows})


def test_benchmark_items(spark, docs, rows):
    inside = " ".join(rows[10][1].split()[20:45]).upper()
    items = spark.createDataFrame([(1, inside), (2, "never seen at all in here"), (3, None), (4, "two words")], "item_id int, text string")
    found = decontamination.find_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10, 1), (5, 4)}
    assert decontamination.without_items(docs, items).count() == len(rows) - 2


def test_mix_meets_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"),
        F.when(F.col("id") % 3 > 0, "a").when(F.col("id") % 2 == 0, "b").alias("source"),
    )
    taken = mixing.mixed_copies(docs).groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("t"))
    for r in taken.collect():
        assert r.target <= 3 * r.source_size and abs(r.t - r.target) < 0.05 * r.target


def test_language_model_prefers_what_it_read(docs):
    scores = {r.doc_id: r for r in language_model.score(docs, language_model.fit(docs)).collect()}
    assert scores[0].n_tokens == 1 and scores[5].n_tokens == scores[5].n_known == 3
    assert sum(r.score for r in scores.values()) > sum(r.base_score for r in scores.values())


def test_quality_learns_from_labels(spark):
    rng = random.Random(1)
    text = lambda i: " ".join(w + "###" * (i % 2) for w in _words(rng, 150))
    docs = spark.createDataFrame([(i, text(i)) for i in range(200)] + [(200, None), (201, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 100").select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(scores) == 202
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(100, 200))


def test_chats_read_back(spark):
    # made-up turns, some with strings that look like marks
    turns = [(1, 0, "user", "a<|next|>b"), (1, 1, "user", None), (1, 2, "assistant", "<\\|end|>\n<"), (1, 3, "assistant", "|x"),
             (2, 0, None, ""), (None, 5, "user", "hi")]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    got = chat.format_chats(df).select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), "segments").collect()
    read = {r.conv_id: [(t.role, t.text) for t in r.t] for r in got}
    assert read[1] == [(r, t or "") for _, _, r, t in turns[:4]] and read[2] == [("", "")] and read[None] == [("user", "hi")]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_token_counts_under_edits(spark, docs, rows):
    rng = random.Random(9)
    edits = [(i, k, rng.randrange(900), rng.randrange(30), rng.choice(["", " ", "'re", "\n\n", "new text", None]))
             for i, *_ in rows for k in range(12)]
    table = spark.createDataFrame(edits, "doc_id long, seq int, start int, length int, replacement string")
    encode = token_counts.PieceCounts(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode
    want = {}
    for i, text, *_ in rows:
        new = text or ""
        for _, _, start, length, put in (e for e in edits if e[0] == i):
            new = new[:start] + (put or "") + new[start + length :]
        want[i] = (len(encode(text or "")), len(encode(new)))
    got = token_counts.count_after_edits(docs, table).collect()
    assert {r.doc_id: (r.n_tokens, r.n_tokens_edited) for r in got} == want


def test_empty_table(docs):
    none = docs.where("false")
    for result in (
        repeated_words.remove_repeated_words(none), repeated_bytes.remove_repeated_bytes(none), similarity.similar_groups(none),
        exact.exact_copies(none), mixing.mixed_copies(none), language_model.score(none, language_model.fit(none)),
    ):
        assert result.count() == 0
