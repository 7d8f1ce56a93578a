"""Ready-to-run jobs, each ``job(spark, source_dir) -> DataFrame``, over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import decontamination, exact, language_model, mixing, quality, repeated_bytes, repeated_words, similarity, vector_search


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the largest id stays."""
    return exact.exact_copies(_documents(spark, source_dir), keep="largest")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken of each document when sources are mixed with weights 5, 2, 1 in turn."""
    mixed = mixing.mixed_copies(_documents(spark, source_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def held_out(parts: int) -> Column:
    """True for the documents that models must not learn from: one in ``parts``, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document by a model that learns from labels outside the held-out fifth."""
    docs = _documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out(5))
    scores = quality.quality_scores(docs, quality.fit_quality(docs, labels))
    return scores.select(
        "doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents outside the held-out tenth."""
    docs = _documents(spark, source_dir)
    model = language_model.fit(docs.where(~held_out(10)))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.find_items(
        _documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet")
    )


def similar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by a similarity of 0.9 or more between their sets of three-word shingles."""
    return similarity.similar_groups(_documents(spark, source_dir), size=3, percent=90)


def without_repeated_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of each document without runs of 20 words that stood in the corpus before."""
    cleaned = repeated_words.remove_repeated_words(_documents(spark, source_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of each document without 400-byte strings that occur more than once."""
    cleaned = repeated_bytes.remove_repeated_bytes(_documents(spark, source_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one, among all others."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
