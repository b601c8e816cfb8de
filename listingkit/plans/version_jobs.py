"""Jobs over listings that arrive in several versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingkit import workspace
from listingkit.operators import versions
from listingkit.plans.sqltext import RESTAURANT_COLUMNS
from listingkit.sources import city_store
from listingkit.sources.tables import read_table


def resolve_listing_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every listing in the loads, for a load keyed by listing id."""
    return versions.newest_versions(read_table(spark, folder, "listing_loads")).select(
        *read_table(spark, folder, "listing_loads").columns
    )


RESOLVE_LISTING_VERSIONS_SQL = "SELECT DISTINCT ON (id_ta) * FROM listing_loads ORDER BY id_ta, seen_at DESC, line_no DESC"


def listing_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """What each listing looked like, and from when to when."""
    return versions.version_history(read_table(spark, folder, "listing_loads"))


LISTING_VERSION_HISTORY_SQL = f"""
WITH counted AS (SELECT DISTINCT ON (id_ta, seen_at) * FROM listing_loads ORDER BY id_ta, seen_at, line_no DESC),
told AS (SELECT *, row({RESTAURANT_COLUMNS}) AS listing FROM counted),
compared AS (
    SELECT *, lag(listing) OVER w IS DISTINCT FROM listing AS begins FROM told WINDOW w AS (PARTITION BY id_ta ORDER BY seen_at))
SELECT {RESTAURANT_COLUMNS}, seen_at AS valid_from, lead(seen_at) OVER (PARTITION BY id_ta ORDER BY seen_at) AS valid_to
FROM compared WHERE begins
"""


def refresh_listings(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Bring the stored city split up to date with the listing loads and read it back.

    The store at ``store_root`` (a new one by default) begins with the master listings; later
    calls rewrite only the cities that new loads change.
    """
    root = store_root or f"{workspace.job_dir(spark, 'refresh_listings')}/by_city"
    cities = read_table(spark, folder, "split_cities")
    if not city_store.exists(spark, root):
        city_store.create(read_table(spark, folder, "restaurants"), cities, root)
    city_store.refresh(read_table(spark, folder, "listing_loads"), cities, root)
    return city_store.read_cities(spark, root)


REFRESH_LISTINGS_SQL = f"""
WITH newest AS ({RESOLVE_LISTING_VERSIONS_SQL}), every AS (
    SELECT {RESTAURANT_COLUMNS} FROM restaurants WHERE id_ta NOT IN (SELECT id_ta FROM newest)
    UNION ALL SELECT {RESTAURANT_COLUMNS} FROM newest)
SELECT * FROM every WHERE city IN (SELECT city FROM split_cities)
"""
