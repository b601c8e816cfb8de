"""Shards of near-equal size through a fixed set of virtual slots.

Texts hash into a few thousand slots, so equal texts share one. Only the bytes of
each slot are gathered, and a small versioned table maps slots to shards. Moving
to another number of shards edits that table: :func:`rebalance` moves as few slots
as it can. A slot too heavy for even shards is cut into parts that are mapped one by
one. Equal texts stay together there too, unless their copies outweigh a whole shard.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from listingkit import storage
from listingkit.llm.common import stored

SLOTS = 8192
ROW_OVERHEAD = 8
# A slot heavier than an eighth of a shard is cut into parts of a 64th.
HEAVY_PER_SHARD = 8
PARTS_PER_SHARD = 64

SLOT_MAP = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("v_slot", "v_parts", "v_part", "v_rows", "v_bytes", "v_shard", "v_base")]
)


def digests(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """One narrow row per document: id, size, checksum, slot and a row number."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(slots)).alias("v_slot"),
        F.xxhash64(text, F.lit("part")).alias("v_text"),
        F.monotonically_increasing_id().alias("v_row"),
    )


def keep_together(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with ``v_unit``, what stays together when a slot is cut: a text, or a row of
    a text whose copies outweigh a shard. There are fewer such texts than shards."""
    copies = rows.groupBy("v_slot", "v_text").agg(F.sum("size").alias("bytes"))
    even = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    heavy = F.broadcast(copies.where(F.col("bytes") > even).select("v_slot", "v_text", F.lit(True).alias("heavy")))
    return rows.join(heavy, ["v_slot", "v_text"], "left").withColumn("v_unit", F.when(F.col("heavy"), F.col("v_row")).otherwise(F.col("v_text")))


def _part(parts) -> F.Column:
    return F.pmod(F.xxhash64("v_unit"), parts)


def assign(units: list[dict], shards: int) -> list[dict]:
    """Give each unit (slot part) a shard: heaviest first, to the lightest shard."""
    loads = [(0, s) for s in range(shards)]
    for u in sorted(units, key=lambda u: (-u["v_bytes"], u["v_slot"], u["v_part"])):
        load, shard = heapq.heappop(loads)
        u["v_shard"] = shard
        heapq.heappush(loads, (load + u["v_bytes"], shard))
    return number(units)


def rebalance(units: list[dict], shards: int) -> list[dict]:
    """A new map for ``shards`` shards that moves units only where it must: off
    dropped shards and off those above the even share, to the lightest shard."""
    even = sum(u["v_bytes"] for u in units) / shards
    loads, moved = dict.fromkeys(range(shards), 0), []
    units = [dict(u) for u in units]
    for u in sorted(units, key=lambda u: (-u["v_bytes"], u["v_slot"], u["v_part"])):
        s = u["v_shard"]
        if s in loads and loads[s] + u["v_bytes"] <= max(even, u["v_bytes"]):
            loads[s] += u["v_bytes"]
        else:
            moved.append(u)
    heap = [(load, s) for s, load in loads.items()]
    heapq.heapify(heap)
    for u in moved:
        load, s = heapq.heappop(heap)
        u["v_shard"] = s
        heapq.heappush(heap, (load + u["v_bytes"], s))
    return number(units)


def number(units: list[dict]) -> list[dict]:
    """Where each unit's rows start inside its shard."""
    base: dict[int, int] = {}
    for u in sorted(units, key=lambda u: (u["v_slot"], u["v_part"])):
        u["v_base"] = base.get(u["v_shard"], 0)
        base[u["v_shard"]] = u["v_base"] + u["v_rows"]
    return units


def slot_units(rows: DataFrame, shards: int) -> list[dict]:
    """Rows and bytes of every slot part. At most SLOTS + shards * PARTS_PER_SHARD
    of them exist, whatever the number of rows, so they fit the driver."""
    sizes = {r["v_slot"]: r["b"] for r in rows.groupBy("v_slot").agg(F.sum("size").alias("b")).collect()}
    even = sum(sizes.values()) / shards
    heavy = {slot: math.ceil(b * PARTS_PER_SHARD / even) for slot, b in sizes.items() if b > even / HEAVY_PER_SHARD}
    table = rows.sparkSession.createDataFrame([(s, p) for s, p in heavy.items()] or [(-1, 1)], "v_slot long, v_parts long")
    parts = F.coalesce("v_parts", F.lit(1)).cast("long")
    units = (
        rows.join(F.broadcast(table), "v_slot", "left")
        .groupBy("v_slot", parts.alias("v_parts"), _part(parts).alias("v_part"))
        .agg(F.count("*").alias("v_rows"), F.sum("size").alias("v_bytes"))
    )
    return [r.asDict() for r in units.collect()]


def save_map(rows: DataFrame, units: list[dict], root: str) -> str:
    """Store the slot map as the next version of the table at ``root``."""
    table = rows.sparkSession.createDataFrame([tuple(u[f.name] for f in SLOT_MAP) for u in units], SLOT_MAP)
    return storage.write_version(table.coalesce(1), root)


def load_map(spark, root: str) -> list[dict]:
    return [r.asDict() for r in storage.read_version(spark, root, SLOT_MAP).collect()]


def place(rows: DataFrame, units: list[dict]) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): ``slot`` numbers a shard's rows from 0."""
    table = rows.sparkSession.createDataFrame([tuple(u[f.name] for f in SLOT_MAP) for u in units], SLOT_MAP)
    cuts = table.select("v_slot", "v_parts").distinct()
    rank = F.row_number().over(W.partitionBy("v_slot", "v_part").orderBy("text_crc32", "v_row"))
    return (
        rows.join(F.broadcast(cuts), "v_slot")
        .withColumn("v_part", _part(F.col("v_parts")))
        .withColumn("v_rank", rank)
        .join(F.broadcast(table.drop("v_parts")), ["v_slot", "v_part"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.col("v_shard").cast("int").alias("shard"),
            (F.col("v_base") + F.col("v_rank") - 1).alias("slot"),
        )
    )


def shard(docs: DataFrame, shards: int, map_root: str | None = None) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards of near-equal bytes.

    A null text counts as empty; repeated rows are placed one by one; other columns
    are ignored; an empty table gives an empty result. With ``map_root`` the slot
    map is stored there as a new version, from which the rows are placed.
    """
    rows = keep_together(stored(digests(docs), "shard_digests"), shards)
    units = assign(slot_units(rows, shards), shards)
    if map_root:
        save_map(rows, units, map_root)
        units = load_map(docs.sparkSession, map_root)
    return place(rows, units)
