"""Streaming jobs answering arriving search requests against static tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from listingkit import workspace
from listingkit.operators import lookup, ranking
from listingkit.sources.tables import read_table, stream_table
from listingkit.plans.lookup_jobs import NAME_LOOKUP_HIT_COUNTS_SQL, name_index
from listingkit.plans.search_jobs import BATCH_RANKED_SEARCH_SQL
from listingkit.streaming import sinks

HIT_COUNTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("customer", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("hits", T.LongType()),
    ]
)
RANKED = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("hit_rank", T.IntegerType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def start_name_lookup_counts(
    lookups: DataFrame, index: lookup.NameIndex, cities: DataFrame, out_root: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Answer each new request_id with its hit count against the static
    listings, through their stored name index. Seen request ids are streaming
    state, so a retry never adds a row."""
    firsts = lookups.dropDuplicates(["request_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(lookup.lookup_hit_counts(batch, None, cities, index=index), out_root, batch_id)

    w = firsts.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    return w.trigger(**trigger).start() if trigger else w.start()


def start_ranked_search(
    requests: DataFrame, index: DataFrame, stats: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Answer each new request_id with its first page of BM25 hits, using a
    stored term index and collection statistics built once before the stream."""
    firsts = requests.dropDuplicates(["request_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(ranking.ranked_hits(batch, None, index=index, stats=stats), out_root, batch_id)

    w = firsts.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    return w.trigger(**trigger).start() if trigger else w.start()


def build_search_index(spark: SparkSession, docs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the postings (doc_id, term, dl, tf) and the collection
    statistics once; return both as read back. Batches meet the postings by a
    join on term, so they are stored as computed, without a global sort."""
    ranking.postings(docs).write.mode("overwrite").parquet(f"{path}/postings")
    ranking.collection_stats(docs).write.mode("overwrite").parquet(f"{path}/stats")
    return spark.read.parquet(f"{path}/postings"), spark.read.parquet(f"{path}/stats")


# Jobs over a folder of input tables ----------------------------------------------


def stream_name_lookup_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.job_dir(spark, "stream_name_lookup_counts")
    sinks.use_disk_state(spark)
    cities, index = read_table(spark, folder, "split_cities"), name_index(spark, folder)
    with sinks.state_partitions(spark):
        source = stream_table(spark, folder, "name_lookups")
        sinks.finish(start_name_lookup_counts(source, index, cities, f"{run}/answers", f"{run}/ck", sinks.AVAILABLE_NOW))
    return sinks.read_batches(spark, f"{run}/answers", HIT_COUNTS)


def stream_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.job_dir(spark, "stream_ranked_search")
    sinks.use_disk_state(spark)
    index, stats = build_search_index(spark, read_table(spark, folder, "hotel_docs"), f"{run}/index")
    with sinks.state_partitions(spark):
        source = stream_table(spark, folder, "search_requests")
        sinks.finish(start_ranked_search(source, index, stats, f"{run}/answers", f"{run}/ck", sinks.AVAILABLE_NOW))
    return sinks.read_batches(spark, f"{run}/answers", RANKED)


# Streamed answers end equal to answering the whole log in batch.
STREAM_NAME_LOOKUP_COUNTS_SQL = NAME_LOOKUP_HIT_COUNTS_SQL
STREAM_RANKED_SEARCH_SQL = BATCH_RANKED_SEARCH_SQL
