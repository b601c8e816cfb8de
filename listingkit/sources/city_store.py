"""A city split that is kept up to date: single cities are replaced, the others stay.

Below the store's root, every write puts the cities it changes into a new folder::

    data/<write>/part_city=<city>/...   listings of one city, never changed again
    manifests/v000001/...               (city, folder): the current folder of every city

Readers take the newest manifest, which appears in one step by renaming a finished folder.
They see all of a refresh or nothing of it, and files that a reader has already found stay
in place. A manifest holds one row for each listed city, a few dozen.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit import storage
from listingkit.operators.versions import newest_versions
from listingkit.sources.city_split import keep_listed_cities
from listingkit.sources.tables import RESTAURANTS

_FOLDER = "part_city"
_MANIFEST = T.StructType().add("city", T.StringType()).add("folder", T.StringType())


def exists(spark: SparkSession, root: str) -> bool:
    return bool(storage.committed_versions(spark, f"{root}/manifests"))


def city_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of every city that has listings; empty for a store not yet begun."""
    if not exists(spark, root):
        return {}
    table = spark.read.schema(_MANIFEST).parquet(storage.current_version_dir(spark, f"{root}/manifests"))
    return {r["city"]: f"{root}/{r['folder']}" for r in table.collect()}


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(RESTAURANTS).parquet(*folders) if folders else spark.createDataFrame([], RESTAURANTS)


def read_cities(spark: SparkSession, root: str, *cities: str) -> DataFrame:
    """The listings of the given cities, or of all; only their folders are read."""
    folders = city_folders(spark, root)
    return _read(spark, [f for c, f in folders.items() if not cities or c in cities])


def _write_cities(listings: DataFrame, root: str) -> dict[str, str]:
    """Write listings into new folders, one per city, and return these."""
    spark, data = listings.sparkSession, f"data/{uuid.uuid4().hex}"
    # Adaptive execution cuts a city with many listings into several files.
    listings.withColumn(_FOLDER, F.col("city")).hint("rebalance", _FOLDER).write.partitionBy(_FOLDER).parquet(f"{root}/{data}")
    names = [n for n in storage.list_dirs(spark, f"{root}/{data}") if n.startswith(f"{_FOLDER}=")]
    return {unquote(n.partition("=")[2]): f"{data}/{n}" for n in names}


def _publish(spark: SparkSession, root: str, folders: dict[str, str], number: int) -> bool:
    """Make ``folders`` manifest ``number``; False when another writer was first."""
    staging = f"{root}/manifests/_staging-{uuid.uuid4().hex}"
    spark.createDataFrame(sorted(folders.items()), _MANIFEST).coalesce(1).write.parquet(staging)
    return storage.publish_as(spark, staging, f"{root}/manifests", number)


def create(listings: DataFrame, cities: DataFrame, root: str) -> None:
    """Begin a store with the listings whose city is listed exactly."""
    folders = _write_cities(keep_listed_cities(listings, cities), root)
    if not _publish(listings.sparkSession, root, folders, 1):
        raise FileExistsError(f"{root} already holds a city store")


def _marked(listings: DataFrame, *others: str) -> DataFrame:
    """Id, city and ``others`` of each row with 128 bits that stand for all of its listing
    columns, so that rows can be compared without moving their long texts."""
    fields = RESTAURANTS.fieldNames()
    missing = F.array(*(F.col(c).isNull() for c in fields))  # hashes pass over nulls
    marks = (F.xxhash64(F.lit(i), missing, *fields).alias(f"mark{i}") for i in range(2))
    return listings.select("id_ta", "city", *others, *marks)


def changed_rows(current: DataFrame, loads: DataFrame, cities: DataFrame) -> DataFrame:
    """The marks of all rows that come or go once the newest versions in ``loads`` replace
    the rows with their ids. Replaced and replacing rows cancel out where they are equal."""
    newest = keep_listed_cities(newest_versions(_marked(loads, "seen_at", "line_no")), cities).drop("seen_at", "line_no")
    replaced = _marked(current).join(loads.select("id_ta").distinct(), "id_ta", "left_semi")
    signed = replaced.withColumn("sign", F.lit(-1)).unionByName(newest.withColumn("sign", F.lit(1)))
    return signed.groupBy(*replaced.columns).agg(F.sum("sign").alias("sum")).where("sum <> 0")


def changed_cities(current: DataFrame, loads: DataFrame, cities: DataFrame) -> list[str]:
    """Cities that the newest versions in ``loads`` change, at most one for each listed city."""
    return sorted(r["city"] for r in changed_rows(current, loads, cities).select("city").distinct().collect())


def refresh(loads: DataFrame, cities: DataFrame, root: str) -> list[str]:
    """Bring the store up to date with all listing loads delivered so far.

    The newest version of a listing replaces every row with its id, in whatever city that
    was; a listing whose newest city is not listed leaves the store. Returns the cities that
    were written again. The others keep their files, and refreshing again with the same
    loads writes nothing. When two refreshes meet, the later one starts over on the result
    of the first.
    """
    spark = loads.sparkSession
    versions = newest_versions(loads).select(*RESTAURANTS.fieldNames())
    ids, newest = loads.select("id_ta").distinct(), keep_listed_cities(versions, cities)
    while True:
        number = storage.committed_versions(spark, f"{root}/manifests")[-1]
        folders = city_folders(spark, root)
        changed = changed_cities(_read(spark, list(folders.values())), loads, cities)
        if not changed:
            return []
        kept = _read(spark, [f for c, f in folders.items() if c in changed]).join(ids, "id_ta", "left_anti")
        written = _write_cities(kept.unionByName(newest.where(F.col("city").isin(changed))), root)
        unchanged = {c: f.removeprefix(f"{root}/") for c, f in folders.items() if c not in changed}
        if _publish(spark, root, unchanged | written, number + 1):
            return changed
