"""Per-micro-batch folders: the idempotent sink behind ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from listingkit import storage

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch-{batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier
    attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All micro-batch folders written so far, as one table."""
    if not storage.list_dirs(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)


def latest_batch(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest micro-batch folder (for snapshot-style outputs)."""
    names = sorted(n for n in storage.list_dirs(spark, root) if n.startswith("batch-"))
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{names[-1]}")


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk, checkpointed to the
    query's checkpoint folder, so state larger than memory does not fail."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


# Trigger that processes everything available now, then stops.
AVAILABLE_NOW = {"availableNow": True}


def finish(q: StreamingQuery) -> None:
    """Wait for a query to stop; raise if it failed."""
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None) -> Iterator[int]:
    """Start streaming queries with ``n`` state partitions (default: the
    cluster's cores). A query keeps the number it first started with in its
    checkpoint; the session's setting is restored on exit."""
    n = n or max(1, spark.sparkContext.defaultParallelism)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield n
    finally:
        spark.conf.set(key, before)
