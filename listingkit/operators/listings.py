"""Checks and counts over the raw listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.operators.common import allow_list


def _listed(cities: DataFrame) -> DataFrame:
    return allow_list(cities)


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: the number of rows (partial then final count)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def city_row_counts(listings: DataFrame, cities: DataFrame) -> DataFrame:
    """Rows per listed city, 0 for a city without rows. Counting happens before
    the join, map-side, so a city holding most rows costs no more than any other."""
    counts = listings.groupBy("city").agg(F.count(F.lit(1)).alias("row_count"))
    return _listed(cities).join(counts, "city", "left").select(
        "city", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def unsplit_listing_rows(listings: DataFrame, cities: DataFrame) -> DataFrame:
    """Raw city values the split drops, with their row counts. Null is its own
    group, as is the empty string."""
    counts = listings.groupBy("city").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(_listed(cities), "city", "left_anti").select("city", "row_count")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats removed; nulls compare equal for this purpose."""
    return df.distinct()


def conflicting_versions(listings: DataFrame, key: str = "id_ta") -> DataFrame:
    """Keys seen with two or more different rows, with the number of versions.
    Exact repeats are removed map-side first, then versions are counted."""
    return (
        listings.distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def distinct_names_per_city(listings: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct non-null names per listed city, compared as exact text."""
    names = listings.where(F.col("name").isNotNull()).select("city", "name").distinct()
    counts = names.groupBy("city").agg(F.count(F.lit(1)).alias("names"))
    return _listed(cities).join(counts, "city", "left").select(
        "city", F.coalesce(F.col("names"), F.lit(0)).cast("long").alias("names")
    )
