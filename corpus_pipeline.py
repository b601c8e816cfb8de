"""Cleans and packs a document corpus: each stage works on what the one before kept.

``STAGES`` lists (name, function); a function takes the session, the documents and the
folder with the other tables. All stages but the last return documents with all their
columns; the last one returns every document's place in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingkit.llm import contamination, language, packing, secret_scan, similarity, tokens
from listingkit.llm.common import read_corpus, stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is near no known language."""
    return language.drop_unidentified(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word runs."""
    return similarity.drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.drop_leaks(docs, read_corpus(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and other secrets inside texts."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokenized documents into sequences of 4096 tokens."""
    return packing.pack(docs, tokens.default_tokenizer())


STAGES = [
    ("language identification", identify_language),
    ("near-copy removal", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored as Parquet."""
    docs = read_corpus(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '_')}")
    return docs
