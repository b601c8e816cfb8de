"""Finding misspelt names and words without comparing all with all.

An edit inserts, deletes or replaces one character (a code point). Candidates meet through
keys that words this close must share; the comparison itself is Spark's ``levenshtein``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingkit import workspace
from listingkit.operators.common import broadcast_if_small

SUGGESTION_EDITS = 2


def _without(text: Column, place: Column) -> Column:
    """``text`` without the character at ``place`` (from 1)."""
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))


def one_edit_pairs(names: DataFrame, group: str, name: str) -> DataFrame:
    """(group, name_a, name_b): every two names of a group that are one edit apart, once,
    ``name_a`` being first by code point. Other columns of ``names`` are given for both, with
    the same endings.

    ``names`` must hold each (group, name) once, without null or empty names. Every name is
    sent once as it is (place 0) and once without the character at each of its places. Names
    that leave the same text at the same place differ there by a replaced character; a name
    that leaves another one whole has one character more. What is sent are the hash of that
    text and the name's number, so a name itself moves only to be compared.
    """
    workspace.ensure_checkpoint_dir(names.sparkSession)
    numbered = names.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    text = F.col(name)
    keyed = lambda place, left: F.struct(F.xxhash64(group, left).alias("key"), place.cast("short").alias("place"))
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: keyed(i, _without(text, i)))
    sent = numbered.select("number", F.explode(F.concat(F.array(keyed(F.lit(0), text)), shorter)).alias("k"))
    # Dealt out first: gathering rows before the shuffle would not make them fewer.
    met = sent.select("k.key", "k.place", "number").repartition("key")
    met = met.groupBy("key").agg(F.collect_list(F.struct("place", "number")).alias("members")).where(F.size("members") > 1)

    def partners(a: Column) -> Column:
        meets = lambda b: F.when(a["place"] == 0, b["place"] > 0).otherwise((a["place"] == b["place"]) & (a["number"] < b["number"]))
        return F.transform(F.filter("members", meets), lambda b: F.struct(a["number"].alias("a"), b["number"].alias("b")))

    # A name with a doubled character leaves the same text at two places.
    pairs = met.select(F.explode(F.array_distinct(F.flatten(F.transform("members", partners)))).alias("p")).select("p.*")
    others = [c for c in names.columns if c not in (group, name)]
    known = broadcast_if_small(numbered)
    for side in ("a", "b"):
        row = F.struct(text.alias("name"), *others).alias(f"row_{side}")
        pairs = pairs.join(known.select(F.col("number").alias(side), F.col(group).alias(f"group_{side}"), row), side)
    pairs = pairs.where((F.col("group_a") == F.col("group_b")) & (F.levenshtein("row_a.name", "row_b.name", 1) == 1))
    ends = {"a": F.least("row_a", "row_b"), "b": F.greatest("row_a", "row_b")}
    return pairs.select(F.col("group_a").alias(group), *(row[c].alias(f"{c}_{side}") for c in ["name", *others] for side, row in ends.items()))


def name_typos(listings: DataFrame) -> DataFrame:
    """(city, name_a, name_b, listings_a, listings_b): names of a city that are one edit
    apart, each with its number of distinct listings. Null and empty names are left out."""
    named = listings.where((F.col("name") != "") & F.col("city").isNotNull())
    counts = named.groupBy("city", "name").agg(F.count_distinct("id_ta").alias("listings"))
    return one_edit_pairs(counts, "city", "name")


def _segment(text: Column, length: Column, number: int, shift: int | Column, edits: int) -> Column:
    """Key of segment ``number`` of a word of ``length`` characters cut into ``edits`` + 1
    parts, read from ``text`` with its start moved by ``shift``."""
    start = F.floor(length * number / (edits + 1)).cast("int")
    end = F.floor(length * (number + 1) / (edits + 1)).cast("int")
    return F.struct(length.alias("length"), F.lit(number).alias("number"), F.substring(text, start + shift + 1, end - start).alias("part"))


def nearest_words(asked: DataFrame, known: DataFrame, edits: int = SUGGESTION_EDITS) -> DataFrame:
    """(word, suggestion, edits): for each word of ``asked`` (word) the word of ``known``
    (word, docs) within the fewest edits, at most ``edits``; words with none are absent.

    Ties go to the word with more ``docs``, then to the first by code point. A known word is
    cut into ``edits`` + 1 segments. That many edits leave one segment whole, moved by at
    most ``edits`` places, so asked words look up their parts of that length and place.
    """
    word, size = F.col("word"), F.length("word")
    stored = F.array(*(_segment(word, size, i, 0, edits) for i in range(edits + 1)))
    index = known.select(F.col("word").alias("suggestion"), "docs", F.explode(stored).alias("key"))
    lengths = [F.greatest(size + d, F.lit(0)) for d in range(-edits, edits + 1)]
    probes = [
        F.when(F.floor(n * i / (edits + 1)) + s >= 0, _segment(word, n, i, s, edits))
        for n in lengths for i in range(edits + 1) for s in range(-edits, edits + 1)
    ]
    lookups = asked.select("word", F.explode(F.array_distinct(F.array_compact(F.array(*probes)))).alias("key"))
    near = lookups.join(index, "key").select("word", "suggestion", "docs", F.levenshtein("word", "suggestion", edits).alias("edits"))
    near = near.where("edits >= 0")
    best = near.groupBy("word").agg(F.min(F.struct("edits", (-F.col("docs")).alias("rank"), "suggestion")).alias("best"))
    return best.select("word", "best.suggestion", "best.edits")
