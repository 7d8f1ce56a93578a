"""From raw documents to a training mix.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before kept; ``run`` writes what a step returns as Parquet and reads it again,
so a later failure never repeats an earlier step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starwright.llm.decontamination import without_items
from starwright.llm.exact import without_copies
from starwright.llm.mixing import mix
from starwright.llm.quality import fit_quality, good_documents
from starwright.llm.similarity import one_of_each_group
from starwright.session import checkpoint_root


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that a classifier, fitted on the labelled ones, rejects."""
    return good_documents(docs, fit_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return one_of_each_group(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or skip documents so that the sources reach their target shares."""
    return mix(docs)


STAGES = [
    ("quality", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``source_dir``."""
    folder = f"{checkpoint_root(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
