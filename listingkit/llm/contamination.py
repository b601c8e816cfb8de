"""Benchmark items that leaked into a corpus, found by containment.

Short items hide in long documents, so the share of an *item's* word shingles that
a document holds decides, not the similarity of the two. Items are partitioned by
size. Each item is represented by its smallest shingle hashes (its MinHash sketch),
as many as the items of its partition need so that no document holding the required
share can miss all of them. Documents that hold a sketch value of an item are
candidates; only their texts are read again and compared with all of its shingles.

Everything runs on DataFrame functions. Words are runs of letters and digits in
lower case. An item of fewer words than a shingle is one shingle of all its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingkit.llm.common import broadcast_if_small, stored

WORDS = 5
CONTAINMENT = 0.8


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles(word_list: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words, repeats included."""
    last = F.size(word_list) - n
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[word_list[i + k] for k in range(n)]))
    return F.when(last >= 0, hashes)


def item_shingles(items: DataFrame, containment: float = CONTAINMENT, size: int = WORDS) -> DataFrame:
    """(item_id, item_key, n_words, n_item, hash, sketch): an item's distinct shingles, those in
    its sketch marked. Items without words have none."""
    split = items.select("item_id", F.xxhash64("text").alias("item_key"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    by_size = F.when(F.size("w") >= size, shingles(F.col("w"), size))
    for n in range(1, size):
        by_size = by_size.when(F.size("w") == n, shingles(F.col("w"), n))
    sets = split.select("item_id", "item_key", F.least(F.size("w"), F.lit(size)).alias("n_words"), F.array_sort(F.array_distinct(by_size)).alias("h"))
    sets = sets.dropDuplicates(["item_id", "item_key"]).withColumn("n_item", F.size("h"))
    # The partition holds sizes up to the next power of two; its largest items fix how
    # many values a sketch needs: one more than an item may lack.
    largest = F.pow(F.lit(2), F.ceil(F.log2("n_item")))
    needed = (F.floor(largest * (1 - containment) + 1e-9) + 1).cast("int")
    item = ["item_id", "item_key", "n_words", "n_item"]
    parts = sets.select(*item, F.posexplode("h").alias("at", "hash"), needed.alias("needed"))
    return parts.select(*item, "hash", (F.col("at") < F.col("needed")).alias("sketch"))


def _document_shingles(docs: DataFrame, lengths: list[int], key: Column, *keep: str) -> DataFrame:
    """(keep, text_key, n_words, hash) of all shingles of the lengths that items have."""
    split = docs.where(F.col("text").isNotNull()).select(*keep, key.alias("text_key"), words(F.col("text")).alias("w"))
    parts = [
        split.select(*keep, "text_key", F.lit(n).alias("n_words"), F.explode(shingles(F.col("w"), n)).alias("hash")) for n in lengths
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, text_key, item_id, n_item, containment) of every leaked item.

    A pair appears once, however often its rows repeat. Null texts, texts without
    words and null or empty items never match; null ids are kept as they are; other
    columns are ignored; without items the result is empty.
    """
    parts = stored(item_shingles(items, containment), "benchmark_shingles")
    lengths = sorted(r["n_words"] for r in parts.select("n_words").distinct().collect()) or [WORDS]
    sketches = broadcast_if_small(parts.where("sketch").select("item_id", "item_key", "n_words", "hash"))
    key = F.xxhash64("text")
    hits = _document_shingles(docs, lengths, key, "doc_id").join(sketches, ["n_words", "hash"])
    candidates = stored(hits.select("doc_id", "text_key", "item_id", "item_key").distinct(), "leak_candidates")

    texts = broadcast_if_small(candidates.select(F.col("text_key").alias("wanted")).distinct())
    again = docs.select("text").join(texts, key == F.col("wanted"), "left_semi")
    shared = (
        _document_shingles(again, lengths, key)
        .join(broadcast_if_small(parts.select("item_key", "n_words", "n_item", "hash").distinct()), ["n_words", "hash"])
        .groupBy("text_key", "item_key", "n_item")
        .agg(F.countDistinct("hash").alias("shared"))
        .withColumn("containment", F.col("shared") / F.col("n_item"))
        .where(F.col("containment") >= containment)
    )
    return candidates.join(shared, ["text_key", "item_key"]).select("doc_id", "text_key", "item_id", "n_item", "containment")


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    keys = stored(find_leaks(docs, items).select(F.col("text_key").alias("leaked")).distinct(), "leaked_texts")
    return docs.join(broadcast_if_small(keys), F.xxhash64(docs["text"]) == F.col("leaked"), "left_anti")
