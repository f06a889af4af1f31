"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps;
its result is written to the shared work folder and read back by the next one.
The last stage adds the token ids (``ids``, ``n_ids``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carevault.llm import decontamination, exact_dedup, language_id, near_dedup, pieces
from carevault.plans.workspace import stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a main language."""
    return language_id.keep_identified(docs)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out; drop documents that consist of them."""
    return decontamination.remove_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids; the text becomes what they decode to."""
    return pieces.tokenized_corpus(docs, pieces.model_path())


STAGES = [
    ("language", identify_language),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_text", remove_benchmark_text),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
