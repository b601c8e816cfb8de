"""Groups of texts linked by the Jaccard similarity of their word shingles.

Shingles hash into groups. Two linked texts differ in few shingles, and each of
those touches one group, so with more groups than that some groups hold exactly the
same shingles in both texts. Texts with an equal group meet in a *block*; nothing
else has to be compared. Within a block the members' group counts are points of a
packed R-tree: the summed minima of two boxes' coordinates bound the overlap of all
texts in them, so pairs of boxes and of texts that cannot reach the similarity are
dropped, and exact set comparison decides on the rest.

Equal sets are merged before the search. Links inside a large group of near copies
are not listed, since one link joins two components: every member is first compared
with a common partner of its blocks. Components that are still apart are searched with
the tree, which proposes the most similar partners of each one. The first rounds search
one block of each member, which joins most components; then all blocks that still hold
several are searched, with more proposals each time, until all pairs have been tried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.llm.common import broadcast_if_small, stored
from listingkit.operators.groups import connected_groups

WORDS = 4
PERCENT = 85
# Coordinates of the count vectors, and texts in a leaf of the tree.
DIMENSIONS = 512
LEAF = 16
# Rounds that search one block of each member before all are searched.
SHORT_ROUNDS = 1
# Block members that one call of the search receives. Small enough to spread the search
# over all cores, large enough for few calls.
SEARCHED_TOGETHER = 2_000
# Members of one block that are searched together, each with a vector of 2 KB. A larger
# block is cut into parts of this size, and its parts meet in pairs.
PART = 4_000
_STEP = 1.25
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX2
    return (x ^ (x >> np.uint64(27))) * _MIX


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles.

    A-Z are lower-cased and words stand between ASCII white space. A text with fewer
    words is one shingle of all of them; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    n = min(words, len(codes))
    total = np.full(len(codes) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = total * _MIX + codes[i : len(codes) - n + 1 + i]
    return np.unique(_mixed(total))


class _Groups:
    """How many groups texts of each size class hash into.

    Classes grow by a constant factor; a text also enters the next class when a
    linked partner could lie there.
    """

    def __init__(self, percent: int):
        self.percent = percent

    def most_differences(self, size: int) -> int:
        """Most shingles that two linked texts of up to ``size`` shingles don't share."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    def of(self, n: int) -> list[tuple[int, int]]:
        """(groups, differences) for each class that a text of ``n`` shingles enters."""
        grow = lambda top: max(top + 1, int(top * max(_STEP, 100 / self.percent)))
        top = 1
        while top < n:
            top = grow(top)
        tops = [top, grow(top)] if n * 100 // self.percent > top else [top]
        # Spare groups make up for those with too few shingles to be keys; the lower the
        # similarity, the more groups are needed and the fewer shingles each one has.
        spare = 0.15 if self.percent >= 85 else 0.4
        return [(d + 1 + int(d * spare), d) for d in map(self.most_differences, tops)]


def block_keys(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of the blocks a text belongs to: one per class and group of its shingles.

    Groups of few shingles may be equal by chance and are left out, as long as more
    groups remain than linked texts can differ in: one of those is equal in both.

    A short text may have too few groups with any shingle. Empty groups say nothing, so
    such texts also meet under single shingles. Linked sets share so many that, both being
    sorted, the first few of each have one in common.
    """
    keys = []
    for groups, differences in _Groups(percent).of(len(shingles)):
        group = (shingles % np.uint64(groups)).astype(np.int64)
        counts = np.bincount(group, minlength=groups)
        order = np.argsort(group, kind="stable")
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(shingles[order] + _MIX), dtype=np.uint64)])
        ends = np.cumsum(counts)
        content = sums[ends] - sums[ends - counts]
        number = np.arange(groups, dtype=np.uint64)
        key = _mixed(content + _mixed(number + np.uint64(groups << 20) + _MIX))
        # The largest least count that leaves more groups than linked texts differ in.
        least = next((c for c in (3, 2, 1) if (counts >= c).sum() > differences), 0)
        keys.append(key[counts >= max(least, 1)])
        if not least:
            keys.append(_mixed(shingles[: len(shingles) * (100 - percent) // 100 + 1] + _MIX2))
    return np.unique(np.concatenate(keys)).view(np.int64)


def count_vectors(sets: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.bincount((s % np.uint64(DIMENSIONS)).astype(np.int64), minlength=DIMENSIONS) for s in sets]).astype(np.int32)


def tree_pairs(points: np.ndarray, labels: np.ndarray, percent: int = PERCENT) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Index pairs with different labels whose count vectors allow a link, and the
    similarity that the vectors allow, as arrays.

    A packed R-tree: points sorted by size fill the leaves, those of a common label
    together, and every two nodes share a parent. A node keeps its greatest coordinates,
    its least size and its range of labels. Two nodes are opened only if their summed
    minima reach the overlap that their sizes need and they hold different labels.
    """
    code, members = np.unique(labels, return_inverse=True, return_counts=True)[1:]
    size = points.sum(axis=1)
    order = np.lexsort((size, np.where(members[code] >= LEAF, code, -1)))
    starts = np.arange(0, len(order), LEAF)
    boxes, least = [np.maximum.reduceat(points[order], starts)], [np.minimum.reduceat(size[order], starts)]
    low, high = [np.minimum.reduceat(code[order], starts)], [np.maximum.reduceat(code[order], starts)]
    while len(boxes[-1]) > 1:
        twos = np.arange(0, len(boxes[-1]), 2)
        for levels, of in ((boxes, np.maximum), (least, np.minimum), (low, np.minimum), (high, np.maximum)):
            levels.append(of.reduceat(levels[-1], twos))
    # Overlap o of sizes a, b links when 100 * o >= percent * (a + b - o).
    possible = lambda overlap, sizes: (100 + percent) * overlap >= percent * sizes
    stack = [(len(boxes) - 1, 0, 0)]
    while stack:
        level, i, j = stack.pop()
        if min(low[level][i], low[level][j]) == max(high[level][i], high[level][j]):
            continue
        if not possible(np.minimum(boxes[level][i], boxes[level][j]).sum(), least[level][i] + least[level][j]):
            continue
        if level:
            width = len(boxes[level - 1])
            children = [(x, y) for x in (2 * i, 2 * i + 1) for y in (2 * j, 2 * j + 1) if x < width and y < width and x <= y]
            stack += [(level - 1, x, y) for x, y in children]
            continue
        left, right = order[i * LEAF : (i + 1) * LEAF], order[j * LEAF : (j + 1) * LEAF]
        apart = labels[left][:, None] != labels[right][None]
        if i == j:
            apart = np.triu(apart)
        if apart.any():
            overlap = np.minimum(points[left][:, None], points[right][None]).sum(axis=2)
            sizes = size[left][:, None] + size[right][None]
            a, b = np.nonzero(possible(overlap, sizes) & apart)
            if len(a):
                yield left[a], right[b], overlap[a, b] / (sizes[a, b] - overlap[a, b])


def likeliest_pairs(points: np.ndarray, labels: np.ndarray, percent: int, width: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """The pairs of :func:`tree_pairs` that are among the ``width`` most similar ones of
    either label, and whether there are others."""
    code = np.unique(labels, return_inverse=True)[1]
    kept, more = [np.zeros(0, dtype=np.int64)] * 3, False

    def shorten(parts: list) -> tuple[list, bool]:
        a, b, score = (np.concatenate(c) for c in zip(*parts))
        best = np.zeros(len(a), dtype=bool)
        for end in (code[a], code[b]) if len(a) else ():
            order = np.lexsort((b, a, -score, end))
            starts = np.flatnonzero(np.diff(end[order], prepend=-1))
            place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
            best[order[place < width]] = True
        return [a[best], b[best], score[best]], not best.all()

    waiting = 0
    parts = [kept]
    for found in tree_pairs(points, labels, percent):
        parts.append(found)
        waiting += len(found[0])
        if waiting > 1_000_000:
            kept, cut = shorten(parts)
            parts, waiting, more = [kept], 0, more or cut
    kept, cut = shorten(parts)
    return kept[0], kept[1], more or cut


def _summarise(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, node): equal sets share a node; empty sets have none."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(t, words) for t in batch["text"]]
            node = [int((_mixed(s + _MIX).sum(dtype=np.uint64) + np.uint64(len(s))).view(np.int64)) if len(s) else None for s in found]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_shingles": [len(s) for s in found], "node": pd.array(node, dtype="Int64")}
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    out = rows.mapInPandas(sets, "doc_id string, text_key long, n_shingles long, node long")
    return out.withColumn("doc_id", F.col("doc_id").cast(kind))


def _texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, text) of one document for each row (node, text_key, doc_id)."""
    wanted = broadcast_if_small(nodes.select("node", F.col("text_key").alias("k"), F.col("doc_id").alias("d")))
    same = (F.xxhash64(docs["text"]) == F.col("k")) & docs["doc_id"].eqNullSafe(F.col("d"))
    return docs.select("doc_id", "text").join(wanted, same).select("node", "text")


def _sets(docs: DataFrame, nodes: DataFrame, words: int, name: str) -> DataFrame:
    """(node, ``name``) with the shingle set of each row of ``nodes``, as bytes."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], name: [shingle_set(t, words).tobytes() for t in batch["text"]]})

    # A document whose row repeats would give its set again.
    return _texts_of(docs, nodes).mapInPandas(pack, f"node long, {name} binary").dropDuplicates(["node"])


def _linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            both = np.concatenate([np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pd.Series(out, dtype="bool")

    ends = lambda end: stored(nodes.join(pairs.select(F.col(end).alias("node")).distinct(), "node", "left_semi"), "shingle_ends")
    left, right = _sets(docs, ends("a"), words, "x"), _sets(docs, ends("b"), words, "y")
    size = F.octet_length
    near = (F.least(size("x"), size("y")) * 100) >= (F.greatest(size("x"), size("y")) * percent)
    both = pairs.join(left.withColumnRenamed("node", "a"), "a").join(right.withColumnRenamed("node", "b"), "b")
    return both.where(near).where(similar("x", "y")).select("a", "b")


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, group_id) of the graph; each link is a key that its two ends share."""
    ends = links.select(F.col("a").alias("node"), F.col("a").alias("key")).unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("key")))
    return connected_groups(nodes.select("node"), ends.distinct(), "node")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after new links: only the groups that these touch form the new graph."""
    of = lambda end: groups.select(F.col("node").alias(end), F.col("group_id").alias(f"{end}_group"))
    ends = links.join(of("a"), "a").join(of("b"), "b").select(F.col("a_group").alias("a"), F.col("b_group").alias("b"))
    ends = stored(ends.where("a <> b").distinct(), "shingle_group_links")
    touched = ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
    roots = _components(touched, ends).select(F.col("node").alias("group_id"), F.col("group_id").alias("root"))
    return groups.join(roots, "group_id", "left").select("node", F.coalesce("root", "group_id").alias("group_id"))


def jaccard_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, leads) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach, the row's own included.
    ``leads`` is true for one text of each component, which has that id: ids may be
    missing or shared by unlinked texts, so they can't tell components apart.
    Texts without words have no shingles and stand alone. Null ids are kept; a
    component of null ids only has a null id. Repeated rows are repeated in the
    result; other columns are ignored; an empty table gives an empty result.
    """
    rows = stored(_summarise(docs, words), "shingle_summaries")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("least")
    nodes = stored(rows.where("node is not null").groupBy("node").agg(least).select("node", "least.text_key", "least.doc_id"), "shingle_nodes")

    def blocks_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [block_keys(shingle_set(t, words), percent) for t in batch["text"]]
            sizes = [len(k) for k in keys]
            yield pd.DataFrame({"key": np.concatenate([np.zeros(0, np.int64), *keys]), "node": np.repeat(batch["node"].to_numpy(), sizes)})

    keyed = _texts_of(docs, nodes).mapInPandas(blocks_of, "key long, node long")
    ends = F.struct(F.min("node").over(_by_key()).alias("first"), F.max("node").over(_by_key()).alias("last"))
    shared = keyed.withColumn("ends", ends).where("ends.first < ends.last").select("key", "node", "ends.*")
    # A document whose row repeats gives its keys again.
    blocks = stored(shared.distinct(), "shingle_blocks")

    # Every node is compared with one partner that most members of its blocks share.
    pairs = blocks.groupBy("node").agg(F.min("first").alias("b")).where("node <> b")
    pairs = stored(pairs.select(F.col("node").alias("a"), "b"), "shingle_pairs")
    links = stored(_linked(pairs, docs, nodes, words, percent), "shingle_links")
    met = stored(blocks.select("node").distinct(), "shingle_met")
    groups = stored(_components(met, links), "shingle_groups")

    tested, width, rounds, more = pairs.select(F.col("b").alias("a"), F.col("a").alias("b")), 2, 0, True
    while more:
        short = rounds < SHORT_ROUNDS
        # Groups only grow, so a block left out now need not be looked at again.
        blocks = stored(_open_blocks(blocks, groups), "shingle_open_blocks")
        found = stored(_apart(blocks, docs, nodes, words, percent, width, short), "shingle_found")
        more = short or found.where("more").limit(1).count() > 0
        pairs = stored(found.select("a", "b").distinct().join(tested, ["a", "b"], "left_anti"), "shingle_pairs")
        if pairs.limit(1).count():
            links = stored(_linked(pairs, docs, nodes, words, percent), "shingle_links")
            groups = stored(_merged(groups, links), "shingle_groups")
            tested = tested.unionByName(pairs)
        rounds += 1
        width *= 64
    named = nodes.join(groups, "node", "left").withColumn("group_id", F.coalesce("group_id", "node"))
    ids = named.join(named.groupBy("group_id").agg(least), "group_id").select("node", "least")
    out = rows.join(ids, "node", "left")
    alone = F.col("node").isNull()
    leads = alone | (F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("text_key") == F.col("least.text_key")))
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id"))
    return out.select("doc_id", "text_key", "n_shingles", component.alias("component_id"), leads.alias("leads"))


def _by_key():
    from pyspark.sql import Window

    return Window.partitionBy("key")


def _in_parts(members: DataFrame, part: int = PART) -> DataFrame:
    """``members`` (key, node, group_id, n, lo) with large blocks as several: one for each
    pair of their parts that may hold different groups.

    Most members of a large block belong to its first group ``lo``. Its parts meet those
    of the others, but not each other.
    """
    first = F.col("group_id") == F.col("lo")
    large = members.where(F.col("n") > part).groupBy("key").agg(F.count_if(~first).alias("others"))
    parts = lambda rows: F.ceil(rows / part).cast("long")
    cut = members.where(F.col("n") > part).join(large, "key")
    cut = cut.withColumn("m", parts(F.col("n") - F.col("others"))).withColumn("o", parts(F.col("others")))
    # Parts 0 to m - 1 are of the first group, m to m + o - 1 of the others.
    own = F.when(first, F.pmod(F.xxhash64("node"), "m")).otherwise(F.col("m") + F.pmod(F.xxhash64("node"), "o"))
    met = F.when(first, F.sequence("m", F.col("m") + F.col("o") - 1)).otherwise(F.sequence(F.lit(0).cast("long"), F.col("m") + F.col("o") - 1))
    pair = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    cut = cut.withColumn("own", own).withColumn("other", F.explode(met)).withColumn("key", pair)
    return members.where(F.col("n") <= part).unionByName(cut.select(members.columns))


def _open_blocks(blocks: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, node, group_id, n, lo): the blocks that hold several groups, with their number of
    members and first group."""
    labelled = blocks.select("key", "node").join(groups, "node")
    members = [F.min("group_id").alias("lo"), F.max("group_id").alias("hi"), F.bit_xor("node").alias("x"), F.count("*").alias("n")]
    split = labelled.groupBy("key").agg(*members).where("lo < hi")
    # Blocks of equal members would be searched again and again; one of them stands for all.
    split = split.groupBy("lo", "hi", "x", "n").agg(F.min("key").alias("key")).select("key", "n", "lo")
    return labelled.join(split, "key")


def _apart(open_: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, percent: int, width: int, short: bool) -> DataFrame:
    """(a, b, more): pairs a < b of an open block, the likeliest of each component; ``more``
    where the block has others. ``short``: only the largest block of each member."""
    if short:
        largest = open_.groupBy("node").agg(F.max_by("key", F.struct("n", "key")).alias("key"))
        open_ = stored(open_.join(largest.select("key").distinct(), "key", "left_semi"), "shingle_largest_blocks")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = [count_vectors([shingle_set(t, words)]).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "point": points})

    wanted = stored(nodes.join(open_.select("node").distinct(), "node", "left_semi"), "shingle_open_nodes")
    points = _texts_of(docs, wanted).mapInPandas(count, "node long, point binary").dropDuplicates(["node"])

    def search(members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("key", kind="stable")
        node, label = members["node"].to_numpy(), members["group_id"].to_numpy()
        points = np.frombuffer(b"".join(members["point"]), dtype=np.int32).reshape(len(members), -1)
        starts = np.flatnonzero(np.diff(members["key"].to_numpy(), prepend=members["key"].iloc[0] - 1))
        sizes = np.diff(starts, append=len(members))
        # Most blocks are pairs: those are bounded all at once.
        x = starts[sizes == 2]
        x = x[label[x] != label[x + 1]]
        overlap, both = np.minimum(points[x], points[x + 1]).sum(axis=1), points[x].sum(axis=1) + points[x + 1].sum(axis=1)
        x = x[(100 + percent) * overlap >= percent * both]
        left, right, more = [x], [x + 1], [np.zeros(len(x), dtype=bool)]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            a, b, others = likeliest_pairs(points[start : start + size], label[start : start + size], percent, width)
            left.append(a + start)
            right.append(b + start)
            more.append(np.full(len(a), others))
        ends = np.sort(np.stack([node[np.concatenate(left)], node[np.concatenate(right)]], axis=1), axis=1)
        return pd.DataFrame({"a": ends[:, 0], "b": ends[:, 1], "more": np.concatenate(more)})

    calls = F.pmod(F.xxhash64("key"), F.lit(open_.count() // SEARCHED_TOGETHER + 1))
    # A large block, or a pair of its parts, is a call of its own.
    calls = F.when(F.col("n") > SEARCHED_TOGETHER, F.col("key")).otherwise(calls).alias("call")
    return _in_parts(open_).join(points, "node").groupBy(calls).applyInPandas(search, "a long, b long, more boolean").distinct()


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of linked texts, with all its columns.

    The one with the smallest doc_id stays, once if its row repeats. Texts without
    words are kept.
    """
    groups = stored(jaccard_groups(docs, words, percent), "near_copy_groups")
    texts = groups.select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"), "n_shingles", "leads")
    same = (F.xxhash64(docs["text"]) == F.col("k")) & docs["doc_id"].eqNullSafe(F.col("d"))
    extra = stored(texts.where(~F.col("leads")).select("d", "k").distinct(), "near_copies")
    kept = docs.join(broadcast_if_small(extra), same, "left_anti")
    repeated = texts.where("leads and n_shingles > 0").groupBy("d", "k").count().where("count > 1")
    repeated = stored(repeated.select("d", "k"), "repeated_texts")
    if not repeated.limit(1).count():
        return kept
    repeated = broadcast_if_small(repeated)
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(once)
