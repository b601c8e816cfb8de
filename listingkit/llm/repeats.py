"""Removes long passages that an earlier document already holds.

The passages that later documents repeat are kept once, as they stand in their first
document, and dealt to reference shards of bounded size. Each task that handles a shard
builds a suffix automaton over its passages and streams through it the texts that may hold
one of them. The automaton gives the longest match that ends at each word, and matches of
``length`` words or more are removed.

Hashes decide only which text meets which shard. A window is a run of ``length`` words:

1. Every window picks the smallest hash of the shorter runs inside it as its anchor, so
   equal windows have equal anchors. Neighbouring windows mostly share theirs.
2. Text around anchors that several documents have is set apart (``regions``).
3. Only there, every window is hashed. A window that several documents hold is a reference
   in the first of them; the others send theirs to the shard of that reference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit.llm.common import join_hot, stored

# Reference windows of a shard, and windows that one task streams through a shard. A shard
# that more text visits is copied to several tasks.
SHARD_WINDOWS = 20_000
TASK_WINDOWS = 2_000_000
# Windows of one document that go to the same shard.
BLOCK_WINDOWS = 5_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _run_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` codes."""
    count = len(codes) - n + 1
    out = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        out = out * _FACTOR + codes[i : i + count]
    out ^= out >> np.uint64(31)
    return out * _FACTOR


def _codes(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def _anchors(text: str | None, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text with the first and last window that picked each."""
    words = _words(text)
    if len(words) < length:
        return (np.zeros(0, np.int64),) * 3
    run = max(1, length // 4)
    hashes = _run_hashes(_codes(words), run)
    width = length - run + 1
    count = len(words) - length + 1
    picked = np.empty(count, dtype=np.int64)
    for a in range(0, count, 100_000):
        part = hashes[a : min(count, a + 100_000) + width - 1]
        picked[a : a + 100_000] = np.lib.stride_tricks.sliding_window_view(part, width).argmin(axis=1) + a
    picked += np.arange(count)
    # A window picks by place; an earlier one may have picked the same place.
    first = np.flatnonzero(np.concatenate([[True], picked[1:] != picked[:-1]]))
    return hashes[picked[first]].view(np.int64), first, np.append(first[1:], count) - 1


def _find_anchors(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_anchors(text, length) for text in batch["text"]]
            ids = batch[["doc_id", "text_key"]].loc[batch.index.repeat([len(f[0]) for f in found])].reset_index(drop=True)
            if len(ids):
                keys, first, last = (np.concatenate(part) for part in zip(*found))
                yield ids.assign(key=keys, first=first, last=last)

    return find


def _runs(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of every run of consecutive numbers."""
    starts = np.unique(starts)
    breaks = np.flatnonzero(np.diff(starts) != 1)
    return zip(starts[np.append(0, breaks + 1)].tolist(), starts[np.append(breaks, len(starts) - 1)].tolist())


def _cut_regions(length: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, key, text, ranges in zip(batch["doc_id"], batch["text_key"], batch["text"], batch["ranges"]):
                words = _words(text)
                starts = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in ranges])
                for a, b in _runs(starts):
                    rows.append((doc_id, key, a, b" ".join(words[a : b + length])))
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "start", "words"])

    return cut


def _repeated_regions(rows: DataFrame, length: int) -> DataFrame:
    """(region, doc_id, text_key, start, words): the text that may be in other documents."""
    fields = "doc_id long, text_key long"
    anchors = stored(rows.mapInPandas(_find_anchors(length), f"{fields}, key long, first long, last long"), "repeat_anchors")
    shared = anchors.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = stored(shared.where("low < high").select("key", "n"), "repeat_keys")
    ranges = join_hot(anchors, shared, ["key"], "n").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    found = rows.join(ranges, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "ranges")
    regions = found.mapInPandas(_cut_regions(length), f"{fields}, start long, words binary")
    return stored(regions.withColumn("region", F.monotonically_increasing_id()), "repeat_regions")


def _hash_windows(length: int):
    columns = ["region", "doc_id"]

    def hashed(ids: list[tuple], texts: list[list[bytes]]) -> pd.DataFrame:
        """Windows of several regions; those that reach into the next region are left out."""
        hashes = _run_hashes(_codes([w for words in texts for w in words]), length).view(np.int64)
        sizes = np.array([len(words) for words in texts])
        counts = sizes - length + 1
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        out = pd.DataFrame(np.repeat(np.array(ids, dtype=np.int64), counts, axis=0), columns=columns)
        return out.assign(window=hashes[np.repeat(np.cumsum(sizes) - sizes, counts) + place], place=place)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for *own, words in batch[[*columns, "words"]].itertuples(index=False):
                ids.append(own)
                texts.append(words.split())
                size += len(texts[-1])
                if size > 500_000:
                    yield hashed(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield hashed(ids, texts)

    return windows


class _Automaton:
    """Suffix automaton over several passages; a state knows the document of its first end."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size, self.doc = [-1], [0], [0]

    def _state(self, step: dict[bytes, int], link: int, size: int, doc: int) -> int:
        self.next.append(step)
        self.link.append(link)
        self.size.append(size)
        self.doc.append(doc)
        return len(self.size) - 1

    def _target(self, state: int, word: bytes) -> int:
        """The state reached by ``word``, split off if it also stands for longer matches."""
        found = self.next[state][word]
        if self.size[found] == self.size[state] + 1:
            return found
        own = self._state(dict(self.next[found]), self.link[found], self.size[state] + 1, self.doc[found])
        self.link[found] = own
        while state >= 0 and self.next[state].get(word) == found:
            self.next[state][word] = own
            state = self.link[state]
        return own

    def add(self, words: list[bytes], doc: int) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._target(last, word)
                continue
            new = self._state({}, 0, self.size[last] + 1, doc)
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = new
                last = self.link[last]
            if last >= 0:
                self.link[new] = self._target(last, word)
            last = new

    def spans(self, words: list[bytes], doc: int, length: int) -> list[list[int]]:
        """Maximal spans covered by matches of ``length`` words with an earlier document."""
        out: list[list[int]] = []
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.size[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            if matched >= length and self.doc[state] < doc:
                if out and out[-1][1] >= end - length:
                    out[-1][1] = end
                else:
                    out.append([end - length, end])
        return out


def _match_shards(length: int):
    """Rows come sorted: for every shard and part first the references, then the visitors."""

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, automaton = None, None
        for batch in batches:
            rows = []
            for shard, part, visitor, doc_id, key, start, words, places in batch.itertuples(index=False):
                if (shard, part) != current:
                    current, automaton = (shard, part), _Automaton()
                words = words.split()
                for a, b in _runs(places):
                    if not visitor:
                        automaton.add(words[a : b + length], doc_id)
                        continue
                    for low, high in automaton.spans(words[a : b + length], doc_id, length):
                        rows.append((doc_id, key, start + a + low, start + a + high))
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "first", "last"])

    return match


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, text_key, first, last): spans of words that documents with a smaller id hold.

    Spans of one text may overlap. ``text_key`` is the text's xxhash64.
    """
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    regions = _repeated_regions(rows, length)
    windows = regions.select("region", "doc_id", "words").mapInPandas(_hash_windows(length), "window long, doc_id long, region long, place long")
    first = F.min(F.struct("doc_id", "region", "place")).alias("first")
    known = windows.groupBy("window").agg(first, F.max("doc_id").alias("high")).where("first.doc_id < high")
    known = stored(known.select("window", "first.*"), "repeat_references")
    shards = max(1, known.count() // SHARD_WINDOWS)
    shard = F.pmod(F.xxhash64("region", F.floor(F.col("place") / BLOCK_WINDOWS)), F.lit(shards)).alias("shard")

    references = known.groupBy("region", shard).agg(F.collect_list("place").alias("places"))
    homes = known.select("window", F.col("doc_id").alias("home"), shard)
    visits = windows.join(homes, "window").where("home < doc_id").groupBy("region", "shard").agg(F.collect_list("place").alias("places"))
    visits = stored(visits, "repeat_visits")
    loads = visits.groupBy("shard").agg(F.ceil(F.sum(F.size("places")) / TASK_WINDOWS).alias("parts"))
    zero, one = F.lit(0), F.lit(1)
    references = references.join(loads, "shard").select("region", "shard", F.explode(F.sequence(one.cast("long"), "parts")).alias("part"), zero.alias("visitor"), "places")
    visits = visits.join(loads, "shard").select("region", "shard", (F.pmod(F.xxhash64("region"), "parts") + 1).alias("part"), one.alias("visitor"), "places")
    work = references.unionByName(visits).join(regions, "region").select("shard", "part", "visitor", "doc_id", "text_key", "start", "words", "places")
    dealt = work.repartition("shard", "part").sortWithinPartitions("shard", "part", "visitor")
    return dealt.mapInPandas(_match_shards(length), "doc_id long, text_key long, first long, last long")


_CLEANED = T.StructType().add("n_words", T.LongType()).add("n_removed", T.LongType()).add("text", T.StringType())


@F.pandas_udf(_CLEANED)
def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for text, own in zip(texts, spans):
        words = _words(text)
        gone = np.zeros(len(words) + 1, dtype=np.int64)
        for span in own if own is not None else ():
            gone[span["first"]] += 1
            gone[span["last"]] -= 1
        kept = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
        out.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
    return pd.DataFrame(out, columns=["n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` without the words that a window of ``length`` words covers which also starts
    in a document with a smaller ``doc_id``.

    Every row stays, with all its columns, the kept words one space apart in ``text``, and
    the new columns ``n_words`` (before) and ``n_removed``, which replace columns of these
    names. Windows are judged on the texts as given. Null and empty texts have no words. A
    document without an id is neither changed nor compared with others; rows that share an
    id do not remove each other's words.
    """
    spans = stored(repeated_spans(docs, length), "repeat_spans")
    spans = spans.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    new = _without(F.col("row")["text"], F.col("spans"))
    cleaned = rows.join(spans, ["doc_id", "text_key"], "left").select("row", new.alias("new"))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    return cleaned.select(*others, "new.*")
