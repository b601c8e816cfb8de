"""Streaming jobs over arriving listing files: split, loads and load counts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from listingkit import workspace
from listingkit.operators.documents import to_documents, with_load_identity
from listingkit.sources import collections
from listingkit.sources.city_split import PARTITION_COLUMN, keep_listed_cities, read_split
from listingkit.sources.tables import HOTEL_DOCS, read_table, stream_table
from listingkit.plans.listing_jobs import CITY_ROW_COUNTS_SQL
from listingkit.plans.sqltext import LISTED, RESTAURANT_COLUMNS
from listingkit.streaming import sinks

COUNTS = StructType([StructField("city", StringType()), StructField("row_count", LongType())])


def start_split_by_city(
    listings: DataFrame, cities: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each micro-batch's listed-city rows to the city-partitioned table
    at ``path``. The file sink's commit log makes each batch visible exactly
    once, so readers never see a partial or repeated batch."""
    kept = keep_listed_cities(listings, cities)
    w = (
        kept.writeStream.format("parquet")
        .partitionBy(PARTITION_COLUMN)
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .outputMode("append")
    )
    return w.trigger(**trigger).start() if trigger else w.start()


def start_bulk_load(
    listings: DataFrame, cities: DataFrame, collection_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Turn each micro-batch of listed-city rows into documents and append them
    to the collection, one load folder per stream and batch. The checkpoint
    names the stream, so a restarted one replaces its own batches only."""
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def load(batch: DataFrame, batch_id: int) -> None:
        collections.append(with_load_identity(to_documents(batch)), collection_root, f"stream-{stream}-{batch_id:012d}")

    w = keep_listed_cities(listings, cities).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return w.trigger(**trigger).start() if trigger else w.start()


def start_load_counts(
    listings: DataFrame, cities: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running row count per listed city. The state holds one count per city;
    after every batch the complete table of counts is written as a snapshot."""
    counts = keep_listed_cities(listings, cities).groupBy("city").agg(F.count(F.lit(1)).alias("row_count"))

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, out_root, batch_id)

    w = counts.writeStream.outputMode("complete").foreachBatch(snapshot).option("checkpointLocation", checkpoint)
    return w.trigger(**trigger).start() if trigger else w.start()


def load_counts_table(spark: SparkSession, out_root: str, cities: DataFrame) -> DataFrame:
    """The newest snapshot of counts, with 0 for cities not seen yet."""
    latest = sinks.latest_batch(spark, out_root, COUNTS)
    return cities.select("city").join(latest, "city", "left").select(
        "city", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


# Jobs over a folder of input tables ----------------------------------------------

def stream_split_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the listing files of ``folder`` into a city-partitioned table and
    read the table back."""
    run = workspace.job_dir(spark, "stream_split_by_city")
    cities = read_table(spark, folder, "split_cities")
    with sinks.state_partitions(spark):
        source = stream_table(spark, folder, "restaurants")
        sinks.finish(start_split_by_city(source, cities, f"{run}/by_city", f"{run}/checkpoint", sinks.AVAILABLE_NOW))
    return read_split(spark, f"{run}/by_city")


def stream_bulk_load(spark: SparkSession, folder: str, collection_root: str) -> DataFrame:
    """Stream the listing files of ``folder`` into the collection at
    ``collection_root`` and return the collection."""
    run = workspace.job_dir(spark, "stream_bulk_load")
    cities = read_table(spark, folder, "split_cities")
    with sinks.state_partitions(spark):
        source = stream_table(spark, folder, "restaurants")
        sinks.finish(start_bulk_load(source, cities, collection_root, f"{run}/checkpoint", sinks.AVAILABLE_NOW))
    return collections.read(spark, collection_root, HOTEL_DOCS)


def stream_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.job_dir(spark, "stream_load_counts")
    cities = read_table(spark, folder, "split_cities")
    with sinks.state_partitions(spark):
        source = stream_table(spark, folder, "restaurants")
        sinks.finish(start_load_counts(source, cities, f"{run}/counts", f"{run}/checkpoint", sinks.AVAILABLE_NOW))
    return load_counts_table(spark, f"{run}/counts", cities)


# The streamed split equals the batch split of the same rows, and the running
# counts end equal to the batch counts.
STREAM_SPLIT_BY_CITY_SQL = f"SELECT {RESTAURANT_COLUMNS} FROM {LISTED}"
STREAM_LOAD_COUNTS_SQL = CITY_ROW_COUNTS_SQL
