"""Name-search jobs: one request, or every request of a log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit import storage, workspace
from listingkit.operators import lookup
from listingkit.plans.sqltext import LISTED
from listingkit.sources.city_split import city_split_table, keep_listed_cities, read_split
from listingkit.sources.tables import read_table, table_path


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return read_split(spark, city_split_table(spark, folder))


def name_index(spark: SparkSession, folder: str) -> lookup.NameIndex:
    """The name index of ``folder``'s listings, written on first use and shared by all jobs
    that search names in batches. It needs two columns of the split cities' listings, so they are
    read where they are, without writing the split."""
    inputs = [table_path(folder, t) for t in ("restaurants", "split_cities")]
    final = workspace.materialized_dir(spark, "name_index", storage.fingerprint(spark, *inputs, salt="names-stats-v2"))
    if not storage.exists(spark, final):
        staging = f"{final}-staging-{uuid.uuid4().hex}"
        listings, cities = (read_table(spark, folder, t) for t in ("restaurants", "split_cities"))
        lookup.NameIndex.of(keep_listed_cities(listings, cities)).stored(staging)
        if not storage.rename(spark, staging, final):
            storage.delete_own(spark, staging)  # another run wrote an equal index first
    return lookup.NameIndex.read(spark, final)


def find_in_location(spark: SparkSession, folder: str, text: str = "Cafe", location: str = "Berlin") -> DataFrame:
    """Labels of listings in ``location`` whose name contains ``text``; reads
    only that city's partition of the split."""
    return lookup.find_in_location(_split(spark, folder), text, location)


FIND_IN_LOCATION_SQL = "SELECT name || '--> ' || city AS label FROM restaurants WHERE city = 'Berlin' AND contains(name, 'Cafe')"


def find_everywhere(spark: SparkSession, folder: str, text: str = "Cafe") -> DataFrame:
    """The same search with location ``all``: every partition of the split."""
    return lookup.find_in_location(_split(spark, folder), text, lookup.ALL_LOCATIONS)


FIND_EVERYWHERE_SQL = f"SELECT name || '--> ' || city AS label FROM {LISTED} WHERE contains(name, 'Cafe')"


def batch_name_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct (customer, location) request of the log with one label per
    matching listing row."""
    return lookup.lookup_labels(
        read_table(spark, folder, "name_lookups"), None, read_table(spark, folder, "split_cities"), name_index(spark, folder)
    )


_REQUEST_MATCHES = f"""
FROM (SELECT DISTINCT customer, location FROM name_lookups) q
JOIN {LISTED} r ON (q.location = 'all' OR r.city = q.location) AND contains(r.name, q.customer)
"""

BATCH_NAME_LOOKUPS_SQL = f"SELECT q.customer, q.location, r.name || '--> ' || r.city AS label {_REQUEST_MATCHES}"


def name_lookup_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct request_id: customer, location and the number of listing
    rows it finds."""
    return lookup.lookup_hit_counts(
        read_table(spark, folder, "name_lookups"), None, read_table(spark, folder, "split_cities"), name_index(spark, folder)
    )


NAME_LOOKUP_HIT_COUNTS_SQL = f"""
WITH hits AS (SELECT q.customer, q.location, count(*) AS hits {_REQUEST_MATCHES} GROUP BY q.customer, q.location),
req AS (SELECT DISTINCT ON (request_id) request_id, customer, location FROM name_lookups)
SELECT req.request_id, req.customer, req.location, CAST(coalesce(hits.hits, 0) AS BIGINT) AS hits
FROM req LEFT JOIN hits ON hits.customer = req.customer AND hits.location = req.location
"""


def approx_lookup_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hit count estimate per distinct request_id, at most 100 off. Most texts are answered
    from the counts of their rarest part; only those that may have many hits are searched."""
    requests = read_table(spark, folder, "name_lookups").dropDuplicates(["request_id"])
    hits = lookup.estimated_hits(lookup.request_pairs(requests), name_index(spark, folder), read_table(spark, folder, "split_cities"))
    return requests.join(hits, ["customer", "location"], "left").select("request_id", F.coalesce("hits", F.lit(0.0)).alias("hits_estimate"))
