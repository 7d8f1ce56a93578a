"""Token trees that are kept between edits, on texts and edits made up for the test."""

import os
import random

import pytest

from starwright.llm import token_counts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
EDITS = "doc_id int, seq int, start int, length int, replacement string"


def test_later_edits_touch_only_their_documents(spark, tmp_path):
    rng = random.Random(4)
    texts = {i: " ".join(f"w{rng.randrange(300)}'s" for _ in range(rng.randrange(400))) for i in range(40)} | {40: None, 41: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    encode = token_counts.PieceCounts(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode
    kept = token_counts.keep_trees(docs, f"{tmp_path}/0", parts=8)
    counts = token_counts.last_counts(spark, kept).collect()
    assert {r.doc_id: r.n_tokens for r in counts} == {i: len(encode(t or "")) for i, t in texts.items()}
    for call in range(1, 4):
        chosen = rng.sample(sorted(texts), 5) + [40, 999]  # the last one has no document
        edits = [(i, k, rng.randrange(1500), rng.randrange(30), rng.choice(["", " ", "'re", "\n\n", "new text", None]))
                 for i in set(chosen) for k in range(6)]
        before = {i: len(encode(texts[i] or "")) for i in set(chosen) - {999}}
        for i, _, start, length, put in edits:
            if i in texts:
                old = texts[i] or ""
                texts[i] = old[:start] + (put or "") + old[start + length :]
        kept = token_counts.edit_trees(kept, spark.createDataFrame(edits, EDITS), f"{tmp_path}/{call}")
        got = {r.doc_id: r for r in token_counts.last_counts(spark, kept).collect()}
        assert {i: (r.n_tokens, r.n_tokens_edited) for i, r in got.items()} == {
            i: (n, len(encode(texts[i] or ""))) for i, n in before.items()
        }
        assert all(r.n_encoded < 6 * 60 for r in got.values())


def test_no_documents_or_edits(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two"), (1, "three")], "doc_id long, text string")
    edits = spark.createDataFrame([(1, 0, 0, 1, "x y")], EDITS)
    none = token_counts.keep_trees(docs.where("false"), f"{tmp_path}/none")
    assert token_counts.last_counts(spark, token_counts.edit_trees(none, edits, f"{tmp_path}/none1")).isEmpty()
    kept = token_counts.keep_trees(docs, f"{tmp_path}/two")
    kept = token_counts.edit_trees(kept, edits.where("false"), f"{tmp_path}/unchanged")
    assert token_counts.last_counts(spark, kept).isEmpty()
    kept = token_counts.edit_trees(kept, edits, f"{tmp_path}/both")  # rows that share an id all get its edits
    assert token_counts.last_counts(spark, kept).count() == 2
