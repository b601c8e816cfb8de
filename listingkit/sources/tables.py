"""Schemas of the listing tables and their Parquet reads.

Input tables are single Parquet datasets named after the table inside one
folder (``<folder>/<table>.parquet``). Reads always pass the declared schema, so
no inference pass runs and Catalyst can prune columns and push filters into the
scan.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
TS = T.TimestampType()
L = T.LongType()

RESTAURANTS = T.StructType(
    [
        T.StructField("id_ta", S),
        T.StructField("name", S),
        T.StructField("city", S),
        T.StructField("cuisine_style", S),
        T.StructField("ranking", D),
        T.StructField("rating", D),
        T.StructField("price_range", S),
        T.StructField("number_of_reviews", D),
        T.StructField("reviews", S),
        T.StructField("url_ta", S),
    ]
)
SPLIT_CITIES = T.StructType([T.StructField("city", S), T.StructField("country_code", S)])
CORE_DOCS = T.StructType([T.StructField(c, S) for c in ("id", "name", "age", "addr")])
DOC_CHANGES = T.StructType(
    [
        T.StructField("seq", L),
        T.StructField("changed_at", TS),
        T.StructField("id", S),
        T.StructField("op", S),
        T.StructField("name", S),
        T.StructField("age", S),
        T.StructField("addr", S),
    ]
)
NAME_LOOKUPS = T.StructType(
    [
        T.StructField("request_id", L),
        T.StructField("customer", S),
        T.StructField("location", S),
        T.StructField("requested_at", TS),
    ]
)
SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", L),
        T.StructField("terms", T.ArrayType(S)),
        T.StructField("rows", T.IntegerType()),
        T.StructField("requested_at", TS),
    ]
)
LISTING_LOADS = T.StructType([T.StructField("line_no", L), T.StructField("seen_at", TS), *RESTAURANTS.fields])
QUERY_REQUESTS = T.StructType(
    [T.StructField("request_id", L), T.StructField("q", S), T.StructField("rows", T.IntegerType()), T.StructField("requested_at", TS)]
)
HOTEL_DOCS = T.StructType(
    [
        T.StructField("doc_id", S),
        T.StructField("name", S),
        T.StructField("city", S),
        T.StructField("rank", S),
        T.StructField("rating", S),
        T.StructField("reviewCount", S),
        T.StructField("url", S),
        T.StructField("loaded_at", TS),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "restaurants": RESTAURANTS,
    "listing_loads": LISTING_LOADS,
    "split_cities": SPLIT_CITIES,
    "core_docs": CORE_DOCS,
    "doc_changes": DOC_CHANGES,
    "name_lookups": NAME_LOOKUPS,
    "search_requests": SEARCH_REQUESTS,
    "query_requests": QUERY_REQUESTS,
    "hotel_docs": HOTEL_DOCS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


# Files per micro-batch of a file stream: a large backlog is processed in
# slices of this many files, also by a run that processes all available input.
FILES_PER_BATCH = 1000


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Read input table ``name`` as a stream of files arriving in ``folder``.

    The table may be files or folders of part files named like it; other tables
    in the same folder are ignored. Each new file is processed once.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as ``name``, replacing a view of that name."""
    df.createOrReplaceTempView(name)
    return df


def cached_scan(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep a table or shard for repeated queries; the caller unpersists it.
    Cached blocks that do not fit in memory spill to local disk, and a lost
    block is recomputed from the scan."""
    return df.persist(level)
