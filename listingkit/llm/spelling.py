"""Groups the spelling variants of a corpus's words around their most frequent form.

Two words are near when one edit (a character inserted, deleted or replaced) turns one
into the other. Letters are first reduced to a few symbols. A near word's reduced form
lies in the one-edit neighbourhood of the other's reduced form, and over a few symbols
that neighbourhood is small enough to generate in full. Joining it with the reduced
vocabulary gives candidates, which are then compared as they are written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.llm.common import stored

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# With more symbols a word has more neighbours, with fewer it has more candidates.
SYMBOLS = 5
# A reduced word's key is the sum of code(symbol) * BASE ** position modulo 2 ** 64.
# Two words with one key by chance are only one candidate more.
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)
_CODES = np.array([pow(0xD6E8FEB86659FD93, s + 2, 2**64) for s in range(SYMBOLS)], dtype=np.uint64)


def word_counts(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """(word, n): how often every word occurs in the texts of ``docs``, A-Z lower-cased.

    A word is a longest run of characters that fits ``pattern``. Null and empty texts
    have none. Texts are cut and counted where they are; only distinct words move.
    """
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("word"))
    cased = words.groupBy("word").agg(F.count("*").alias("n"))
    return cased.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _reduced(words: list[str], length: int) -> np.ndarray:
    """Symbol codes of words of one length, a row for each."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return _CODES[letters.reshape(len(words), length) % SYMBOLS]


def _neighbourhood(codes: np.ndarray) -> np.ndarray:
    """Keys of every reduced word and of all that one edit makes of it, a row for each word."""
    count, length = codes.shape
    power = _powers(length + 1)
    terms = codes * power[:length]
    before = np.concatenate([np.zeros((count, 1), np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)
    whole = before[:, -1:]
    deleted = before[:, :-1] + (whole - before[:, 1:]) * np.uint64(_INVERSE)
    parts = [whole, deleted]
    for code in _CODES:
        parts.append(whole - terms + code * power[:length])
        parts.append(before + code * power + (whole - before) * np.uint64(BASE))
    return np.concatenate(parts, axis=1)


def _by_length(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, int]]:
    for length, part in batch.groupby(batch["word"].str.len()):
        step = max(1, 200_000 // (int(length) + 1))  # bounds the arrays of one step
        for start in range(0, len(part), step):
            yield part.iloc[start : start + step], int(length)


def _own_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part, length in _by_length(batch):
            keys = (_reduced(part["word"].tolist(), length) * _powers(length)).sum(axis=1, dtype=np.uint64)
            yield part.assign(key=keys.view(np.int64))


def _near_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part, length in _by_length(batch):
            keys = np.sort(_neighbourhood(_reduced(part["word"].tolist(), length)), axis=1)
            first = np.ones(keys.shape, dtype=bool)
            first[:, 1:] = keys[:, 1:] != keys[:, :-1]
            ids = np.repeat(part["id"].to_numpy(), first.sum(axis=1))
            yield pd.DataFrame({"id": ids, "key": keys[first].view(np.int64)})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of near words of ``words`` (word, n), which
    must hold each word once."""
    known = stored(words.select("word", "n", F.monotonically_increasing_id().alias("id")), "spelling_words")
    around = known.select("id", "word").mapInPandas(_near_keys, "id long, key long")
    reduced = known.select("word", "n").mapInPandas(_own_keys, "word string, n long, key long")
    candidates = around.join(reduced.select("key", F.col("word").alias("near"), F.col("n").alias("near_n")), "key")
    pairs = candidates.join(known.select("id", "word"), "id")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame, ratio: float) -> DataFrame:
    """(word, root): the end of the chain of forms that starts at each word with a form.

    Every step multiplies the count by ``ratio`` at least, which bounds a chain's length;
    each round doubles the steps taken.
    """
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    longest = math.log(max(forms.agg(F.max("n")).first()[0] or 1, 2), ratio) + 1
    for _ in range(math.ceil(math.log2(longest))):
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")
    return links


def spelling_forms(counts: DataFrame, min_length: int = 6, min_count: int = 5, ratio: float = 5.0) -> DataFrame:
    """The usual spelling of every word that may be a variant.

    ``counts`` has (word, n); other columns are ignored, repeated words are added up, and
    null words are left out. Words of at least ``min_length`` characters that occur at
    least ``min_count`` times take part. Returns one row for each:

    - ``form``: its near word with the largest count (ties: the first by code point), if
      that occurs at least ``ratio`` (above 1) times as often as the word; else null
    - ``root``: the last form reached from the word, or the word itself
    - ``n``, ``n_near``, ``form_n``: its count, its near words, the count of its form
    """
    enough = counts.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    words = stored(enough, "spelling_counts")
    # Least of (-count, word) is the most frequent, then the first by code point.
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near"))).alias("best")
    )
    usual = -F.col("best.rank") >= F.col("n") * F.lit(float(ratio))
    forms = stored(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling_forms",
    )
    return forms.join(_roots(forms, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
