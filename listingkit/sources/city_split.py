"""The city split: listings stored as one table partitioned by city.

Each listed city gets its own folder ``city=<name>``. A read with a filter on
``city`` lists and scans only that folder (partition pruning), so a one-city
search reads one city's files instead of the whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit import storage, workspace
from listingkit.operators.common import allow_list
from listingkit.sources.tables import RESTAURANTS, read_table, table_path

PARTITION_COLUMN = "city"

# Layout version of the stored split; part of its identity, so a change of
# layout never reuses a split written in the old one.
SPLIT_LAYOUT = "parquet-by-city-v2"


def keep_listed_cities(df: DataFrame, cities: DataFrame, city_col: str = PARTITION_COLUMN) -> DataFrame:
    """Rows whose city equals a listed city exactly (case and spaces count).

    A left-semi join against the broadcast allow-list: the listings are
    neither shuffled nor duplicated.
    """
    return df.join(
        allow_list(cities, alias="_listed_city"),
        F.col(city_col) == F.col("_listed_city"),
        "left_semi",
    )


def split_by_city(
    df: DataFrame,
    cities: DataFrame | None,
    path: str,
    city_col: str = PARTITION_COLUMN,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` below ``path`` partitioned by city, one folder per listed city,
    and return the folder that holds this split.

    Rows with a null or unlisted city are dropped (``cities=None`` keeps every
    non-null city). One scan, one shuffle, one write: the ``rebalance`` hint lets
    adaptive execution split a city that holds a large share of the rows over
    several tasks and files instead of one.

    Every run writes a whole new version beside the earlier ones and moves it into
    place when it is complete: readers never see half a split, and cities that have
    no rows any more are gone.
    """
    staging = f"{path}/_staging-{uuid.uuid4().hex}"
    kept = df.where(F.col(city_col).isNotNull())
    if cities is not None:
        kept = keep_listed_cities(kept, cities, city_col)
    (
        kept.hint("rebalance", city_col)
        .write.partitionBy(city_col)
        .format(fmt)
        .options(**(options or {}))
        .save(staging)
    )
    return storage.publish_version(df.sparkSession, staging, path)


def read_split(spark: SparkSession, path: str, schema: T.StructType = RESTAURANTS) -> DataFrame:
    """All city partitions of the newest version as one table, columns in ``schema``
    order. A split that a stream appends to has no versions."""
    if storage.committed_versions(spark, path):
        path = storage.current_version_dir(spark, path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def scan_location(split: DataFrame, location: str, city_col: str = PARTITION_COLUMN) -> DataFrame:
    """Only one city's partition; an unknown city gives no rows."""
    return split.where(F.col(city_col) == F.lit(location))


def city_split_table(spark: SparkSession, folder: str) -> str:
    """Path of the city split of ``folder``'s listings, built on first use.

    The split is derived data: it is keyed by the identity (path, size, time) of
    the listings and city files, written once to a private folder, and moved into
    place with one rename. Later jobs over the same inputs reuse it.
    """
    listings_path = table_path(folder, "restaurants")
    cities_path = table_path(folder, "split_cities")
    fp = storage.fingerprint(spark, listings_path, cities_path, salt=SPLIT_LAYOUT)
    final = workspace.materialized_dir(spark, "city_split", fp)
    if storage.exists(spark, final):
        return final
    staging = f"{final}-staging-{uuid.uuid4().hex}"
    split_by_city(
        read_table(spark, folder, "restaurants"),
        read_table(spark, folder, "split_cities"),
        staging,
    )
    if not storage.rename(spark, staging, final):
        # Another run published the same split first; both are equal.
        storage.delete_own(spark, staging)
    return final
