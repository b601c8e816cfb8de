"""The prefix trie of logged conversations: which openings many conversations share.

A node is a distinct sequence of first turns; its members are the conversations that
start with it. A node is named by its depth and its smallest member. Totals over subtrees
are rolled up in bands of depths: inside a band every node adds its values to its
ancestors there, so a node is copied at most ``BAND`` times. The nodes that begin a band
form a trie of their own, whose totals are found in the same way and then handed to the
nodes above. The number of rounds grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingkit.llm.common import join_hot, stored

BAND = 32
# Turns of one conversation that a task numbers or sums at once.
PART_TURNS = 100_000


class Trie(NamedTuple):
    """``nodes``: a row for each node; ``ends``: (conv_id, depth, node), the last node of
    every conversation."""

    nodes: DataFrame
    ends: DataFrame


def _running(rows: DataFrame, order: list[str], total: Callable, add: Callable, **values: Column) -> DataFrame:
    """``rows`` with, for each name in ``values``, the total of that column over the
    conversation up to each row.

    A conversation's rows lie in parts that follow each other (column ``part``). Parts are
    summed on their own, so that no conversation has to fit one task.
    """
    parts = rows.groupBy("conv_id", "part").agg(*(total(v).alias(f"_{k}") for k, v in values.items()))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("conv_id", "part", *(F.coalesce(total(f"_{k}").over(earlier), F.lit(0)).alias(f"_{k}") for k in values))
    inside = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.withColumns({k: total(v).over(inside) for k, v in values.items()}).join(offsets, ["conv_id", "part"])
    return sums.withColumns({k: add(F.col(k), F.col(f"_{k}")) for k in values})


def place_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, n_chars): the place of every turn in its conversation, from 1,
    with two fingerprints of its role and text and the length of its text.

    ``turns`` has (conv_id, turn, role, text). Turns are ordered by ``turn``, nulls first;
    equal ones by their fingerprints. Null roles and texts count as empty. Rows without a
    conv_id are left out. Texts are not moved.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), F.length(text).cast("long").alias("n_chars")
    )
    order = ["turn", "a", "b"]
    parts = stored(narrow.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), "trie_turns")
    placed = _running(parts, order, F.sum, lambda x, y: x + y, depth=F.lit(1))
    return placed.select("conv_id", "depth", "a", "b", "n_chars")


def _paths(placed: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, node, n_convs, n_chars): the nodes that every conversation passes."""
    salted = placed.select(
        "conv_id", "depth", "n_chars", F.floor(F.col("depth") / PART_TURNS).alias("part"),
        F.xxhash64("a", "depth").alias("a"), F.xxhash64("b", "depth").alias("b"),
    )
    # Each place's fingerprint depends on the place, so their exclusive or names the sequence.
    both = _running(salted, ["depth"], F.bit_xor, lambda x, y: x.bitwiseXOR(y), p=F.col("a"), q=F.col("b"))
    root = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
    zero = F.lit(0).cast("long")
    rows = both.select("conv_id", "depth", "p", "q", "n_chars").unionByName(
        root.select("conv_id", zero.alias("depth"), zero.alias("p"), zero.alias("q"), zero.alias("n_chars"))
    )
    rows = stored(rows, "trie_rows")
    nodes = rows.groupBy("depth", "p", "q").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("node"))
    paths = join_hot(rows, stored(nodes, "trie_nodes"), ["depth", "p", "q"], "n_convs")
    return stored(paths.select("conv_id", "depth", "node", "n_convs", "n_chars"), "trie_paths")


def _subtree_sums(paths: DataFrame, values: DataFrame) -> DataFrame:
    """``values`` (node, depth, leaves, saved) summed over the subtree of every node."""
    band = Window.partitionBy("conv_id", F.floor(F.col("depth") / BAND)).orderBy("depth")
    lines = paths.withColumn("line", F.collect_list("node").over(band)).where("conv_id = node").select("node", "depth", "line")
    lines = stored(lines, "trie_lines")

    def within_bands(own: DataFrame) -> DataFrame:
        above = own.join(lines, ["node", "depth"]).select(
            (F.col("depth") - F.size("line") + 1).alias("top"), "leaves", "saved", F.posexplode("line").alias("i", "node")
        )
        sums = above.groupBy("node", (F.col("top") + F.col("i")).alias("depth")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        return stored(sums, "trie_sums")

    sums = within_bands(values)
    begins = F.col("depth") % BAND == 0
    tops = sums.where(begins).withColumn("depth", F.expr(f"depth div {BAND}"))
    if tops.where("depth > 0").isEmpty():
        return sums
    upper = stored(paths.where(begins).select("conv_id", F.expr(f"depth div {BAND}").alias("depth"), "node"), "trie_paths")
    complete = _subtree_sums(upper, tops).where("depth > 0")
    complete = complete.select(F.col("node").alias("conv_id"), (F.col("depth") * BAND - 1).alias("depth"), "leaves", "saved")
    handed = complete.join(paths.select("conv_id", "depth", "node"), ["conv_id", "depth"])
    handed = handed.groupBy("node", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    return within_bands(values.unionByName(handed))


def build_trie(placed: DataFrame, conversations: DataFrame) -> Trie:
    """The prefix trie of conversations given as :func:`place_turns` returns them.

    ``conversations`` (conv_id) names all conversations; those without turns are members
    of the root alone. Without any conversation there is no node. Columns of ``nodes``:

    - ``conv_id``, ``depth``: the smallest member and the number of turns
    - ``parent_conv_id``: the smallest member of the parent; null for the root
    - ``n_convs``, ``n_children``: members and child nodes
    - ``n_leaves``: nodes without children in the subtree
    - ``saved_tokens``: characters that storing shared turns once saves in the subtree
    """
    paths = _paths(placed, conversations)
    nodes = paths.where("conv_id = node").drop("conv_id")
    parents = paths.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = stored(nodes.join(parents, ["node", "depth"], "left"), "trie_nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["node", "depth"], "left").fillna(0, ["n_children"]), "trie_nodes")
    values = nodes.select(
        "node", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved")
    )
    totals = nodes.join(_subtree_sums(paths, values), ["node", "depth"])
    ends = paths.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.max_by("node", "depth").alias("node"))
    return Trie(
        totals.select(
            F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
            F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        ),
        ends,
    )


def conversation_trie(turns: DataFrame) -> Trie:
    """The prefix trie of the conversations in ``turns`` (conv_id, turn, role, text)."""
    return build_trie(place_turns(turns), turns.select("conv_id"))


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, depth, sha256): a digest of the conversations that end at each node, their ids
    in ascending order and joined by commas.

    The ids stream through the digest in sorted batches, so a node at which very many
    conversations end needs no more memory than others.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            done = []
            for found, part in batch.groupby(["node", "depth"], sort=False):
                text = ",".join(map(str, part["conv_id"].tolist())).encode()
                if found == key:
                    state.update(b"," + text)
                    continue
                if state:
                    done.append((*key, state.hexdigest()))
                key, state = found, hashlib.sha256(text)
            yield pd.DataFrame(done, columns=["node", "depth", "sha256"])
        if state:
            yield pd.DataFrame([(*key, state.hexdigest())], columns=["node", "depth", "sha256"])

    rows = ends.select("node", "depth", "conv_id").repartition("node", "depth").sortWithinPartitions("node", "depth", "conv_id")
    return rows.mapInPandas(digest, "node long, depth long, sha256 string")
