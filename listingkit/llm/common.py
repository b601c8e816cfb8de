"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit import workspace

# A join side of at most this many narrow rows (a few numbers each) is sent to
# every executor: some tens of MB. Larger sides are shuffled instead.
BROADCAST_ROWS = 500_000


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The copy fixes values that a second computation could number differently, cuts
    the lineage, and outlives any executor.
    """
    path = workspace.job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when counting shows that it is small; otherwise
    unchanged, so that Spark shuffles both sides. ``df`` should be stored."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


# Keys that match more than this share of all rows are hot; there can be at most as
# many of them as the divisor says, so their table rows fit a broadcast.
HOT_KEYS = 10_000


def join_hot(rows: DataFrame, table: DataFrame, keys: list[str], weight: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which is unique in ``keys``, when a few keys
    may match a large share of the rows.

    ``weight`` is the column of ``table`` that counts the rows a key matches. Rows of hot
    keys stay where they are and get their few table rows by broadcast; the others are
    shuffled, none of their keys being large. Both inputs should be stored.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    hot = F.col(weight) > F.lit(max(1.0, total / HOT_KEYS))
    few = F.broadcast(table.where(hot))
    others = rows.join(F.broadcast(table.where(hot).select(*keys)), keys, "left_anti")
    return rows.join(few, keys).unionByName(others.join(table.where(~hot), keys))
