"""Approximate nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is put into one of its
leaves. A query descends best bin first: a priority queue holds the branches seen so
far, and the one whose centre has the largest inner product is opened next. How many
leaves a query visits is calibrated: for some queries the true neighbours are found
by comparing with all vectors, and the visits widen until enough of them are reached.
Neighbouring leaves are stored together in bins, and the executors score a visited leaf
with its whole bin. A bin returns only its best vectors, so a query that has to visit very
many leaves doesn't return a list for each of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from listingkit.llm.common import stored

# Vectors sampled to fit the tree, and children of a node.
SAMPLE = 20_000
BRANCHES = 8
LEAF_VECTORS = 256
LEAST_SAMPLED_PER_LEAF = 8
# Queries compared with all vectors to calibrate the visits, and the share of their
# neighbours that must be reached.
CALIBRATION_QUERIES = 100
RECALL = 0.96
# Vectors and queries scored together.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 16_384


@dataclass
class Tree:
    """Node ``i`` has the children ``first[i]`` to ``first[i] + counts[i] - 1``; a node
    without children is a leaf."""

    centres: np.ndarray
    first: np.ndarray
    counts: np.ndarray

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """Leaf of each vector: down the nearest centres."""
        at = np.zeros(len(rows), dtype=np.int64)
        while (open_ := np.flatnonzero(self.counts[at])).size:
            for node in np.unique(at[open_]):
                own = open_[at[open_] == node]
                centres = self.centres[self.first[node] : self.first[node] + self.counts[node]]
                at[own] = self.first[node] + (rows[own] @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        return at

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        scores = self.centres @ query
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.counts[node]:
                yield node
            for child in range(self.first[node], self.first[node] + self.counts[node]):
                heapq.heappush(queue, (-scores[child], child))


def grow_tree(sample: np.ndarray, leaf: int) -> Tree:
    """Split the sample by k-means until at most ``leaf`` of its vectors share a node."""
    rng = np.random.default_rng(5)
    centres, first, counts, members = [sample.mean(axis=0)], [0], [0], [np.arange(len(sample))]
    at = 0
    while at < len(centres):
        rows = sample[members[at]]
        if len(rows) > leaf:
            means = rows[rng.choice(len(rows), BRANCHES, replace=False)] if len(rows) >= BRANCHES else rows
            for _ in range(8):
                own = (rows @ means.T - (means**2).sum(axis=1) / 2).argmax(axis=1)
                means = np.stack([rows[own == k].mean(axis=0) for k in np.unique(own)])
            own = (rows @ means.T - (means**2).sum(axis=1) / 2).argmax(axis=1)
            kinds = np.unique(own)
            if len(kinds) > 1:  # equal vectors can't be split
                first[at], counts[at] = len(centres), len(kinds)
                for k in kinds:
                    centres.append(means[k])
                    first.append(0)
                    counts.append(0)
                    members.append(members[at][own == k])
        at += 1
    return Tree(np.stack(centres), np.array(first), np.array(counts))


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors that can take part: with an id, of the table's
    most common length, finite and not zero."""
    v = F.col("embedding")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select("vec_id", v.cast("array<double>").alias("embedding")).where("vec_id is not null and size(embedding) > 0")
    rows = rows.where(~F.exists(v, bad) & F.exists(v, lambda x: x != 0))
    length = rows.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(v) == (length["n"] if length else 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(list(column)).astype(np.float64)


def best_rows(rows: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int, rough: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows. ``rough`` are the scores up to rounding,
    which may differ for equal vectors; those near the k-th are computed again."""
    near = np.arange(len(ids))
    if len(ids) > k + 1:
        limit = np.partition(rough, len(ids) - k - 1)[len(ids) - k - 1]
        near = np.flatnonzero(rough >= limit - 1e-9 * max(1.0, abs(limit)))
    near = near[ids[near] != own]
    scores = (rows[near] * query).sum(axis=1)
    best = np.lexsort((ids[near], -scores))[:k]
    return ids[near][best], scores[best]


def _true_neighbours(rows: DataFrame, queries: list, k: int) -> DataFrame:
    """(query_id, leaf) of the k nearest of all rows for a few queries."""
    ids, points = np.array([q["vec_id"] for q in queries]), np.array([q["embedding"] for q in queries])

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, leaves, matrix = batch["vec_id"].to_numpy(), batch["leaf"].to_numpy(), _matrix(batch["embedding"])
            rough = points @ matrix.T
            for i, query in enumerate(ids):
                found, scores = best_rows(matrix, own, points[i], query, k, rough[i])
                at = pd.Series(leaves, index=own)[~pd.Index(own).duplicated()]
                yield pd.DataFrame({"query_id": query, "vec_id": found, "score": scores, "leaf": at[found].to_numpy()})

    found = rows.mapInPandas(nearest, "query_id long, vec_id long, score double, leaf long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "leaf")


def calibrate(tree: Tree, rows: DataFrame, k: int) -> int:
    """Leaf visits after which RECALL of the true neighbours are reached."""
    queries = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vec_id", "embedding").limit(CALIBRATION_QUERIES).collect()
    places = {q["vec_id"]: {leaf: i for i, leaf in enumerate(tree.visit(np.array(q["embedding"])))} for q in queries}
    reached = np.array([places[r["query_id"]][r["leaf"]] for r in _true_neighbours(rows, queries, k).collect()])
    visits = 1
    while len(reached) and (reached < visits).mean() < RECALL:
        visits += 1
    return visits


def search(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query.

    Queries are the vectors whose id ``every`` divides; a query's own id is no
    neighbour. Ties go to the smaller id. Null, zero and non-finite vectors and those
    without an id take no part; an id that repeats with an equal vector counts once.
    """
    spark = vectors.sparkSession
    good = usable(vectors)
    total = good.count()
    share = min(1.0, SAMPLE / max(total, 1))
    drawn = good.where(F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1_000_000)) < share * 1_000_000).select("embedding").toPandas()
    sample = _matrix(drawn["embedding"]) if len(drawn) else np.zeros((1, 1))
    tree = grow_tree(sample, max(LEAST_SAMPLED_PER_LEAF, int(LEAF_VECTORS * share)))
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("long")
    def leaf(points: pd.Series) -> pd.Series:
        return pd.Series(shared.value.leaf_of(_matrix(points)) if len(points) else [], dtype="int64")

    rows = stored(good.withColumn("leaf", leaf("embedding")), "vector_leaves")
    visits = calibrate(tree, rows, k)

    counts = sorted(rows.groupBy("leaf").agg(F.countDistinct("vec_id").alias("n")).collect())
    sizes = spark.sparkContext.broadcast({r["leaf"]: r["n"] for r in counts})
    # Siblings have neighbouring numbers. A leaf larger than a bin has its own.
    ends = np.cumsum([r["n"] for r in counts])
    homes = {r["leaf"]: int(end - 1) // BLOCK_VECTORS for r, end in zip(counts, ends)}
    bins = spark.sparkContext.broadcast(homes)

    def visited(point: np.ndarray) -> list[int]:
        """The calibrated number of leaves, and more until they hold k vectors and the query."""
        found, vectors = [], 0
        for node in shared.value.visit(point):
            if len(found) >= visits and vectors > k:
                break
            found.append(node)
            vectors += sizes.value.get(node, 0)
        return found

    @F.pandas_udf("array<long>")
    def visited_bins(points: pd.Series) -> pd.Series:
        return pd.Series([sorted({bins.value[leaf] for leaf in visited(np.asarray(p)) if leaf in bins.value}) for p in points])

    @F.pandas_udf("long")
    def bin_of(leaves: pd.Series) -> pd.Series:
        return leaves.map(bins.value).astype("int64")

    rows = rows.withColumn("bin", bin_of("leaf"))

    queries = rows.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    queries = stored(queries.withColumn("bin", F.explode(visited_bins("query"))), "vector_queries")
    parts = lambda n, most: F.ceil(n / F.lit(most)).cast("long")
    held = rows.groupBy("bin").agg(parts(F.count("*"), BLOCK_VECTORS).alias("row_parts"))
    asked = queries.groupBy("bin").agg(parts(F.count("*"), BLOCK_QUERIES).alias("query_parts"))
    # One row per bin, and there are no more bins than leaves, whose number the sample bounds.
    grid = F.broadcast(stored(held.join(asked, "bin"), "vector_blocks"))
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = queries.join(grid, "bin").withColumn("q", F.pmod(F.xxhash64("query_id"), F.col("query_parts"))).withColumn("v", upto("row_parts"))
    right = rows.join(grid, "bin").withColumn("v", F.pmod(F.xxhash64("vec_id"), F.col("row_parts"))).withColumn("q", upto("query_parts"))
    block = ["bin", "q", "v"]

    def score(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        held, asked = held.drop_duplicates("vec_id"), asked.drop_duplicates("query_id")
        out = []
        if len(held) and len(asked):
            ids, matrix = held["vec_id"].to_numpy(), _matrix(held["embedding"])
            for i in range(0, len(asked), 512):
                part = asked.iloc[i : i + 512]
                points = _matrix(part["query"])
                for query, point, rough in zip(part["query_id"], points, points @ matrix.T):
                    found, scores = best_rows(matrix, ids, point, query, k, rough)
                    out.append((np.full(len(found), query), found, scores))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns))).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = left.select(*block, "query_id", "query").groupBy(*block).cogroup(right.select(*block, "vec_id", "embedding").groupBy(*block))
    found = found.applyInPandas(score, "query_id long, vec_id long, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
