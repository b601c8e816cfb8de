"""The corpus operators applied to the tables of a folder.

Each job takes the session and the folder with ``documents.parquet`` and the other
corpus tables, works on every row and whole texts, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit import workspace
from listingkit.llm import chat, contamination, language, neighbours, packing, repeats, secret_scan, sharding, similarity, tokens, toxicity
from listingkit.llm.common import read_corpus


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of them."""
    leaks = contamination.find_leaks(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "n_item", "containment").distinct()


def document_shards(spark: SparkSession, folder: str, shards: int = 24, map_root: str | None = None) -> DataFrame:
    """A shard and a place in it for every document, shards being of near-equal bytes. The
    slot map is stored at ``map_root``, in a new folder by default."""
    placed = sharding.shard(read_corpus(spark, folder), shards, map_root or workspace.job_dir(spark, "shard_map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged turn with its repaired role and its part of the training text."""
    return chat.format_chats(read_corpus(spark, folder, "conversations"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 2048."""
    return tokens.count_tokens(read_corpus(spark, folder), tokenizer or tokens.default_tokenizer())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    return secret_scan.find_secrets(read_corpus(spark, folder))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack(read_corpus(spark, folder), tokenizer or tokens.default_tokenizer())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.identify_languages(read_corpus(spark, folder))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by shared runs of words."""
    return similarity.jaccard_groups(read_corpus(spark, folder)).select("doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other vectors of every twentieth embedding."""
    return neighbours.search(read_corpus(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_corpus(spark, folder)
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read_corpus(spark, folder, "labels")))


def repeated_passages(spark: SparkSession, folder: str, length: int = 50) -> DataFrame:
    """Words that every document keeps once passages of earlier documents are removed."""
    cleaned = repeats.remove_repeats(read_corpus(spark, folder), length)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
