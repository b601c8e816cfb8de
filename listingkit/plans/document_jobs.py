"""Jobs over listing documents: normalisation, loads, deletes and cleanup."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit import workspace
from listingkit.operators import documents, groups, mutations
from listingkit.plans.sqltext import number_text
from listingkit.sources import collections
from listingkit.sources.city_split import city_split_table, read_split, scan_location, split_by_city
from listingkit.sources.tables import HOTEL_DOCS, read_table

log = logging.getLogger(__name__)


def listing_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw listing row as a six-field document, with its listing id."""
    return documents.to_documents(read_table(spark, folder, "restaurants"), keep=("id_ta",))


LISTING_DOCUMENTS_SQL = f"""
SELECT id_ta, coalesce(name, 'nil') AS name, coalesce(city, 'nil') AS city,
       {number_text('ranking')} AS rank, {number_text('rating')} AS rating,
       {number_text('number_of_reviews')} AS reviewCount, coalesce(url_ta, '/') AS url
FROM restaurants
"""


def bulk_load_city(spark: SparkSession, folder: str, collection_root: str, city: str = "London") -> DataFrame:
    """Load one city's shard of ``folder``'s listings into the collection at
    ``collection_root``: count the shard, append one document per row in one
    write, report the exact total written; return the collection."""
    shard = scan_location(read_split(spark, city_split_table(spark, folder)), city)
    report = documents.bulk_load(shard, collection_root, load_id=f"{city}-{uuid.uuid4().hex}")
    log.info("bulk load of %s: %d rows, %d documents written", city, report.rows_before, report.documents_written)
    if report.rows_before != report.documents_written:
        raise RuntimeError(f"load of {city} wrote {report.documents_written} documents for {report.rows_before} rows")
    return collections.read(spark, collection_root, HOTEL_DOCS)


def bulk_load_all_cities(spark: SparkSession, folder: str, collection_root: str) -> DataFrame:
    """Split ``folder``'s master listings and load every split city into the
    collection in one append; the documents per city are written as a report
    table beside the split."""
    run = workspace.job_dir(spark, "bulk_load_all_cities")
    cities = read_table(spark, folder, "split_cities")
    split_by_city(read_table(spark, folder, "restaurants"), cities, f"{run}/by_city")
    split = read_split(spark, f"{run}/by_city")
    report = documents.bulk_load(split, collection_root, load_id=f"all-{uuid.uuid4().hex}")
    documents.written_per_city(spark, report).write.mode("overwrite").parquet(f"{run}/documents_per_city")
    log.info("bulk load of all cities: %d documents written", report.documents_written)
    return collections.read(spark, collection_root, HOTEL_DOCS)


def replace_city_documents(spark: SparkSession, folder: str, collection_root: str, city: str = "London") -> DataFrame:
    """Reload one city into the collection so its earlier documents are
    replaced, in one version switch."""
    shard = scan_location(read_split(spark, city_split_table(spark, folder)), city)
    documents.replace_city(collections.read(spark, collection_root, HOTEL_DOCS), shard, city, collection_root)
    return collections.read(spark, collection_root, HOTEL_DOCS)


def delete_all_documents(spark: SparkSession, collection_root: str) -> DataFrame:
    """Match-everything delete: the collection stays, empty, with its schema."""
    current = collections.read(spark, collection_root, HOTEL_DOCS)
    collections.replace(mutations.doc_delete_all(current), collection_root)
    return collections.read(spark, collection_root, HOTEL_DOCS)


def delete_city_documents(spark: SparkSession, folder: str, city: str = "London") -> DataFrame:
    """Delete by the field query city:<city>."""
    docs = read_table(spark, folder, "hotel_docs")
    return mutations.doc_delete_field(docs, "city", city)


DELETE_CITY_DOCUMENTS_SQL = "SELECT * FROM hotel_docs WHERE city IS DISTINCT FROM 'London'"


def dedupe_reloaded_documents(spark: SparkSession, folder: str) -> DataFrame:
    return documents.dedupe_reloaded(read_table(spark, folder, "hotel_docs"))


DEDUPE_RELOADED_DOCUMENTS_SQL = """
SELECT doc_id, name, city, rank, rating, reviewCount, url, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY name, city, rank, rating, reviewCount, url
                               ORDER BY loaded_at, doc_id) AS rn FROM hotel_docs)
WHERE rn = 1
"""


def listing_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the smallest doc_id of its group of linked documents."""
    return groups.duplicate_groups(read_table(spark, folder, "hotel_docs"))


LISTING_DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE keys AS (
  SELECT doc_id, 'u' || url AS k FROM hotel_docs WHERE url <> '/'
  UNION ALL
  SELECT doc_id, 'n' || length(name) || ':' || name || city FROM hotel_docs WHERE name <> 'nil'
),
edges AS (SELECT a.doc_id AS src, b.doc_id AS dst FROM keys a JOIN keys b ON a.k = b.k),
reach(src, dst) AS (
  SELECT doc_id, doc_id FROM hotel_docs
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS doc_id, min(dst) AS group_id FROM reach GROUP BY src
"""


def mixed_collection_union(spark: SparkSession, folder: str) -> DataFrame:
    """Add the keyed documents to the listing collection, fields bound by name."""
    return mutations.doc_add(read_table(spark, folder, "hotel_docs"), read_table(spark, folder, "core_docs"))


MIXED_COLLECTION_UNION_SQL = """
SELECT doc_id, name, city, rank, rating, reviewCount, url, loaded_at,
       NULL::VARCHAR AS id, NULL::VARCHAR AS age, NULL::VARCHAR AS addr FROM hotel_docs
UNION ALL
SELECT NULL, name, NULL, NULL, NULL, NULL, NULL, NULL, id, age, addr FROM core_docs
"""


def search_field_exists(spark: SparkSession, folder: str, field: str = "age") -> DataFrame:
    """In the two-shape collection, the documents that have ``field``."""
    mixed = mixed_collection_union(spark, folder)
    return mixed.where(F.col(field).isNotNull()).select("id", field)


SEARCH_FIELD_EXISTS_SQL = "SELECT id, age FROM core_docs WHERE age IS NOT NULL"
