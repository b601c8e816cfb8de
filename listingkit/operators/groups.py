"""Groups of documents that describe the same listing.

Two documents are linked when they share a url (other than the default ``/``)
or share name and city (name other than the default ``nil``). A group is a
connected component of these links, named by its smallest doc_id.

Links are never enumerated as pairs: each document belongs to at most two
*keys* (its url and its name-and-city), and labels flow document -> key -> document.
Each round sets a key's label to the smallest label among its documents and a
document's label to the smallest label among its keys, then lets every document
jump to the label of its label (pointer jumping), which roughly halves the
remaining distance. Labels only decrease, so the loop ends; each round is
checkpointed to the shared checkpoint folder, cutting the lineage so a lost
executor costs one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit import workspace


def _key(kind: str, *parts) -> F.Column:
    """Unambiguous text key: kind, then each part prefixed by its length."""
    pieces = [F.lit(kind)]
    for p in parts:
        pieces += [F.length(p).cast("string"), F.lit(":"), p]
    return F.concat(*pieces)


def memberships(docs: DataFrame, default_url: str = "/", default_name: str = "nil") -> DataFrame:
    """(doc_id, key) for the url key and the name-and-city key of each document."""
    by_url = docs.where(F.col("url") != F.lit(default_url)).select("doc_id", _key("u", F.col("url")).alias("key"))
    by_name = docs.where(F.col("name") != F.lit(default_name)).select(
        "doc_id", _key("n", F.col("name"), F.col("city")).alias("key")
    )
    return by_url.unionByName(by_name)


def connected_groups(nodes: DataFrame, edges_to_keys: DataFrame, node: str = "doc_id") -> DataFrame:
    """(node, group_id): smallest node id in each connected component of the
    bipartite graph node -- key. ``edges_to_keys`` has columns (node, key)."""
    workspace.ensure_checkpoint_dir(nodes.sparkSession)
    mem = edges_to_keys.select(F.col(node).alias("n"), "key").checkpoint()
    labels = nodes.select(F.col(node).alias("n"), F.col(node).alias("label")).checkpoint()
    while True:
        key_min = mem.join(labels, "n").groupBy("key").agg(F.min("label").alias("kl"))
        via_keys = mem.join(key_min, "key").groupBy("n").agg(F.min("kl").alias("nl"))
        stepped = labels.join(via_keys, "n", "left").select(
            "n", "label", F.least("label", F.coalesce("nl", "label")).alias("l1")
        )
        parent = stepped.select(F.col("n").alias("p"), F.col("l1").alias("pl"))
        jumped = stepped.join(parent, stepped["l1"] == parent["p"], "left").select(
            "n",
            F.least("l1", F.coalesce("pl", "l1")).alias("label"),
            (F.least("l1", F.coalesce("pl", "l1")) != F.col("label")).alias("changed"),
        ).checkpoint()
        changed = jumped.where("changed").limit(1).count()
        labels = jumped.select("n", "label")
        if changed == 0:
            return labels.select(F.col("n").alias(node), F.col("label").alias("group_id"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id) for every listing document."""
    return connected_groups(docs.select("doc_id"), memberships(docs))
