"""Loads, reloads and streamed loads keep their laws: every old document
unchanged, one new document per listed row, unique ids."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from listingkit.operators.documents import FIELD_NAMES, to_documents
from listingkit.plans import document_jobs, lookup_jobs
from listingkit.sources import collections
from listingkit.sources.tables import read_table
from listingkit.streaming import listings as stream_listings


@pytest.fixture()
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def collection(spark, folder, tmp_path):
    """A writable collection holding the documents of hotel_docs."""
    root = str(tmp_path / "collection")
    collections.create(read_table(spark, folder, "hotel_docs"), root)
    return root


def _six(df):
    return Counter(tuple(r) for r in df.select(*FIELD_NAMES).collect())


def _check_load(spark, folder, out, new_rows):
    old = read_table(spark, folder, "hotel_docs")
    assert out.columns == old.columns
    assert out.select("doc_id").distinct().count() == out.count()
    kept = out.join(old.select("doc_id"), "doc_id", "left_semi")
    assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, old.collect()))
    fresh = out.join(old.select("doc_id"), "doc_id", "left_anti")
    assert _six(fresh) == _six(to_documents(new_rows))
    assert fresh.where(F.col("loaded_at").isNull() | (F.length("doc_id") != 32)).count() == 0


def test_bulk_load_city(spark, folder, collection):
    out = document_jobs.bulk_load_city(spark, folder, collection)
    london = read_table(spark, folder, "restaurants").where(F.col("city") == "London")
    _check_load(spark, folder, out, london)


def test_bulk_load_all_cities(spark, folder, collection):
    cities = read_table(spark, folder, "split_cities")
    listed = read_table(spark, folder, "restaurants").join(cities.select("city"), "city", "left_semi")
    _check_load(spark, folder, document_jobs.bulk_load_all_cities(spark, folder, collection), listed)


def test_stream_bulk_load(spark, folder, collection):
    cities = read_table(spark, folder, "split_cities")
    listed = read_table(spark, folder, "restaurants").join(cities.select("city"), "city", "left_semi")
    _check_load(spark, folder, stream_listings.stream_bulk_load(spark, folder, collection), listed)


def test_replace_city_twice_gives_same_documents(spark, folder, collection):
    first = document_jobs.replace_city_documents(spark, folder, collection)
    out = document_jobs.replace_city_documents(spark, folder, collection)
    assert _six(first) == _six(out)
    old = read_table(spark, folder, "hotel_docs")
    london = read_table(spark, folder, "restaurants").where(F.col("city") == "London")
    assert _six(out.where(F.col("city") == "London")) == _six(to_documents(london))
    others = old.where(F.col("city").isNull() | (F.col("city") != "London"))
    assert Counter(map(tuple, out.join(old.select("doc_id"), "doc_id", "left_semi").collect())) == Counter(
        map(tuple, others.collect())
    )


def test_delete_all_keeps_empty_collection(spark, collection):
    out = document_jobs.delete_all_documents(spark, collection)
    again = document_jobs.delete_all_documents(spark, collection)
    assert out.count() == 0 and again.count() == 0
    assert out.schema == again.schema == collections.read(spark, collection, out.schema).schema


def test_approx_hit_counts_within_error(spark, folder):
    exact = {r.request_id: r.hits for r in lookup_jobs.name_lookup_hit_counts(spark, folder).collect()}
    approx = {r.request_id: r.hits_estimate for r in lookup_jobs.approx_lookup_hit_counts(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= max(0.05 * v, 100) for k, v in exact.items())


def test_load_report_counts_written_documents_per_city(spark, folder, collection):
    from listingkit.operators import documents
    from listingkit.sources.city_split import city_split_table, read_split

    split = read_split(spark, city_split_table(spark, folder))
    report = documents.bulk_load(split, collection, "report-test")
    assert report.rows_before == report.documents_written == split.count()
    per_city = {r.city: r.documents for r in documents.written_per_city(spark, report).collect()}
    assert per_city == {r.city: r["count"] for r in split.groupBy("city").count().collect()}
