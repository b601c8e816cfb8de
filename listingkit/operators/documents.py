"""Listing documents: six text fields made from a listing row.

| document field | listing column      | when null |
| -------------- | ------------------- | --------- |
| name           | name                | ``nil``   |
| city           | city                | ``nil``   |
| rank           | ranking             | ``0``     |
| rating         | rating              | ``0``     |
| reviewCount    | number_of_reviews   | ``0``     |
| url            | url_ta              | ``/``     |

Numbers are rendered by ``listingkit.functions.to_text``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from listingkit.functions.text import text_or_default
from listingkit.sources import collections

# (document field, listing column, default) in document order.
DOCUMENT_FIELDS = (
    ("name", "name", "nil"),
    ("city", "city", "nil"),
    ("rank", "ranking", "0"),
    ("rating", "rating", "0"),
    ("reviewCount", "number_of_reviews", "0"),
    ("url", "url_ta", "/"),
)
FIELD_NAMES = tuple(f for f, _, _ in DOCUMENT_FIELDS)


def to_documents(listings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One document per listing row, never dropping a row and never null.
    ``keep`` names listing columns to carry in front, such as the listing id."""
    return listings.select(
        *[F.col(k) for k in keep],
        *[text_or_default(F.col(src), default).alias(field) for field, src, default in DOCUMENT_FIELDS],
    )


def with_load_identity(docs: DataFrame) -> DataFrame:
    """Give each new document a unique 32-hex-digit ``doc_id`` and the load time."""
    return docs.select(
        F.regexp_replace(F.expr("uuid()"), "-", "").alias("doc_id"),
        *FIELD_NAMES,
        F.current_timestamp().alias("loaded_at"),
    )


@dataclass(frozen=True)
class LoadReport:
    rows_before: int
    documents_written: int
    load_path: str


def bulk_load(listings: DataFrame, collection_root: str, load_id: str) -> LoadReport:
    """Append one document per listing row to a collection, in one write.

    The rows are counted first; the write itself is observed, so the number of
    documents written is one exact total collected from the write job rather
    than a per-task counter. Nothing is keyed: loading the same rows twice adds
    them twice (see ``replace_city``).
    """
    rows_before = listings.count()
    obs = Observation("bulk_load")
    docs = with_load_identity(to_documents(listings)).observe(obs, F.count(F.lit(1)).alias("written"))
    path = collections.append(docs, collection_root, load_id)
    return LoadReport(rows_before, int(obs.get["written"]), path)


def written_per_city(spark, report: LoadReport) -> DataFrame:
    """Documents a finished load wrote, per city, counted from its own files."""
    return (
        spark.read.parquet(report.load_path)
        .groupBy("city")
        .agg(F.count(F.lit(1)).cast("long").alias("documents"))
    )


def replace_city(collection: DataFrame, listings_of_city: DataFrame, city: str, root: str) -> str:
    """Replace one city's documents by fresh ones, as one new collection version.

    The version holds the other cities' documents unchanged plus the new ones;
    readers switch to it in one step, so they see the old set or the new set of
    that city, never both or neither.
    """
    kept = collection.where(~F.coalesce(F.col("city") == F.lit(city), F.lit(False)))
    fresh = with_load_identity(to_documents(listings_of_city))
    return collections.replace(kept.unionByName(fresh), root)


def dedupe_reloaded(docs: DataFrame) -> DataFrame:
    """Keep one document per identical six-field content: the earliest
    ``loaded_at``, then the smallest ``doc_id``. A grouped ``min_by`` combines
    partially before the shuffle, so a very common document does not gather
    all its copies in one task."""
    keep = F.min_by(F.struct(*docs.columns), F.struct("loaded_at", "doc_id")).alias("_kept")
    return docs.groupBy(*FIELD_NAMES).agg(keep).select("_kept.*")
