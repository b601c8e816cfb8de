"""Streaming jobs over the arriving change log of the keyed collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from listingkit import workspace
from listingkit.operators import mutations
from listingkit.plans.collection_jobs import APPLY_CHANGE_LOG_SQL
from listingkit.sources.tables import DOC_CHANGES, read_table, stream_table
from listingkit.streaming import sinks

HOURLY = StructType([StructField("hour_start", TimestampType()), StructField("changes", LongType())])


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, fn=None, output_mode: str = "append"):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if fn is not None:
        w = w.foreachBatch(fn)
    return w.trigger(**trigger).start() if trigger else w.start()


def start_dedupe_changes(
    changes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Pass each sequence number once into a Parquet table at ``path``. The set
    of passed numbers is streaming state, kept across restarts in the
    checkpoint; since retries may come any time later, it is not expired."""
    deduped = changes.dropDuplicates(["seq"])
    w = deduped.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return w.trigger(**trigger).start() if trigger else w.start()


def start_quarantine(changes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Set changes with an invalid operation aside, once per sequence number."""
    bad = changes.where(~mutations.valid_op()).dropDuplicates(["seq"])
    w = bad.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return w.trigger(**trigger).start() if trigger else w.start()


def start_latest_changes(
    changes: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the valid change with the largest sequence number per id as
    streaming state; each batch writes the ids whose winner changed. A change
    that arrives after a larger sequence number of its id does not win."""
    latest = changes.where(mutations.valid_op()).groupBy("id").agg(
        F.max_by(F.struct(*DOC_CHANGES.fieldNames()), F.col("seq")).alias("_c")
    ).select("_c.*")

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, out_root, batch_id)

    return _start(latest, checkpoint, trigger, write, "update")


def collection_after(spark: SparkSession, docs: DataFrame, out_root: str) -> DataFrame:
    """The collection with every winner written so far applied."""
    winners = mutations.latest_change_per_key(sinks.read_batches(spark, out_root, DOC_CHANGES))
    return mutations.apply_latest(docs, winners)


def start_hourly_counts(
    changes: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Count distinct changes per UTC hour of their client time. Each
    sequence number counts once, however late it or its retry arrives, so the
    seen numbers are kept as state (see ``sinks.use_disk_state``); each batch
    writes its per-hour increments."""
    firsts = (
        changes.where(F.col("changed_at").isNotNull())
        .dropDuplicates(["seq"])
        .select(utc_hour_start(F.col("changed_at")).alias("hour_start"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.groupBy("hour_start").agg(F.count(F.lit(1)).alias("changes")), out_root, batch_id)

    return _start(firsts, checkpoint, trigger, write)


def hourly_counts_table(spark: SparkSession, out_root: str) -> DataFrame:
    return (
        sinks.read_batches(spark, out_root, HOURLY)
        .groupBy("hour_start")
        .agg(F.sum("changes").cast("long").alias("changes"))
    )


# Jobs over a folder of input tables ----------------------------------------------


def stream_dedupe_changes(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.job_dir(spark, "stream_dedupe_changes")
    sinks.use_disk_state(spark)
    changes = stream_table(spark, folder, "doc_changes")
    with sinks.state_partitions(spark):
        sinks.finish(start_dedupe_changes(changes, f"{run}/out", f"{run}/ck", sinks.AVAILABLE_NOW))
    return spark.read.schema(DOC_CHANGES).parquet(f"{run}/out")


def stream_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the streamed change log to core_docs; invalid changes are
    quarantined by a second query over the same stream."""
    run = workspace.job_dir(spark, "stream_apply_changes")
    sinks.use_disk_state(spark)
    with sinks.state_partitions(spark):
        changes = stream_table(spark, folder, "doc_changes")
        sinks.finish(start_quarantine(changes, f"{run}/quarantine", f"{run}/ck_q", sinks.AVAILABLE_NOW))
        changes = stream_table(spark, folder, "doc_changes")
        sinks.finish(start_latest_changes(changes, f"{run}/latest", f"{run}/ck", sinks.AVAILABLE_NOW))
    return collection_after(spark, read_table(spark, folder, "core_docs"), f"{run}/latest")


def hourly_change_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.job_dir(spark, "hourly_change_counts_stream")
    sinks.use_disk_state(spark)
    changes = stream_table(spark, folder, "doc_changes")
    with sinks.state_partitions(spark):
        sinks.finish(start_hourly_counts(changes, f"{run}/hourly", f"{run}/ck", sinks.AVAILABLE_NOW))
    return hourly_counts_table(spark, f"{run}/hourly")


HOURLY_CHANGE_COUNTS_STREAM_SQL = """
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, CAST(count(DISTINCT seq) AS BIGINT) AS changes
FROM doc_changes WHERE changed_at IS NOT NULL GROUP BY 1
"""

STREAM_DEDUPE_CHANGES_SQL = "SELECT DISTINCT * FROM doc_changes"

# Applying the streamed log ends equal to applying the whole log in batch.
STREAM_APPLY_CHANGES_SQL = APPLY_CHANGE_LOG_SQL
