"""Batch jobs move rows in proportion to their input, not to requests times listings."""

from __future__ import annotations

import datetime

import pytest

from listingkit import storage, workspace
from listingkit.operators import ranking, typos
from listingkit.plans import lookup_jobs
from listingkit.sources import city_store
from listingkit.sources.tables import LISTING_LOADS, NAME_LOOKUPS, RESTAURANTS, SPLIT_CITIES
from listingkit.streaming import searches
from plan_rows import joined, shuffled


def test_queries_with_a_common_word_share_its_ranking(spark):
    docs = spark.createDataFrame([(f"d{i:03}", f"Cafe w{i}") for i in range(300)], "doc_id string, name string")
    asked = spark.createDataFrame([(i, ["cafe", f"w{i}"], 2) for i in range(300)], "request_id long, terms array<string>, rows int")
    hits = ranking.ranked_hits(asked, docs)
    assert shuffled(hits) < 20_000  # 300 queries x 300 documents are 90,000
    got = {(r.request_id, r.hit_rank): r.doc_id for r in hits.collect()}
    assert got == {(i, 1): f"d{i:03}" for i in range(300)} | {(i, 2): "d001" if i == 0 else "d000" for i in range(300)}


def test_stored_postings_answer_alike(spark, tmp_path):
    docs = spark.createDataFrame([(f"d{i:03}", f"Cafe w{i}") for i in range(300)], "doc_id string, name string")
    asked = spark.createDataFrame([(i, ["cafe", f"w{i}"], 2) for i in range(300)], "request_id long, terms array<string>, rows int")
    index, stats = searches.build_search_index(spark, docs, str(tmp_path / "index"))
    hits = ranking.ranked_hits(asked, None, index=index, stats=stats)
    assert shuffled(hits) < 20_000
    assert sorted(hits.collect()) == sorted(ranking.ranked_hits(asked, docs).collect())


def test_postings_move_each_document_once(spark):
    docs = spark.createDataFrame([(f"d{i:03}", f"The Old Noodle House House {i}") for i in range(100)], "doc_id string, name string")
    postings = ranking.postings(docs)
    assert shuffled(postings) == 100
    assert {(r["term"], r["tf"]) for r in postings.where("doc_id = 'd007'").collect()} == {("the", 1), ("old", 1), ("noodle", 1), ("house", 2), ("7", 1)}


def test_documents_with_a_common_word_are_counted_once_for_all_queries(spark):
    docs = spark.createDataFrame([(f"d{i:03}", f"Cafe w{i}") for i in range(300)], "doc_id string, name string")
    asked = spark.createDataFrame([(i, ["cafe", f"w{i}"], 2) for i in range(300)], "request_id long, terms array<string>, rows int")
    hits = ranking.hit_counts(asked, docs)
    assert joined(hits) < 5_000  # 300 queries x 300 documents are 90,000
    assert {(r["request_id"], r["hits"], r["returned"]) for r in hits.collect()} == {(i, 300, 2) for i in range(300)}


def test_only_asked_words_are_moved_to_count_hits(spark):
    docs = spark.createDataFrame([(f"d{i:03}", f"The Old Noodle House {i}") for i in range(1000)], "doc_id string, name string")
    asked = spark.createDataFrame([(1, ["7", "8"], None)], "request_id long, terms array<string>, rows int")
    assert shuffled(ranking.hit_counts(asked, docs)) < 100


@pytest.mark.parametrize("job", [searches.stream_name_lookup_counts, lookup_jobs.approx_lookup_hit_counts])
def test_batch_name_search_writes_no_listings(spark, tmp_path, job):
    seen = datetime.datetime(2026, 1, 1)
    listings = [(f"d{i}", f"Cafe {i}", city, *[None] * 7) for i, city in enumerate(["Oslo", "Oslo", "Rome", None])]
    for name, rows, schema in [("restaurants", listings, RESTAURANTS), ("split_cities", [("Oslo", "NO")], SPLIT_CITIES), ("name_lookups", [(1, "Cafe", "all", seen)], NAME_LOOKUPS)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    splits = workspace.materialized_dir(spark, "city_split", "")
    before = storage.list_dirs(spark, splits)
    (answer,) = job(spark, str(tmp_path)).collect()
    assert answer["request_id"] == 1
    assert storage.list_dirs(spark, splits) == before


def test_names_are_sent_once_for_each_character(spark):
    names = spark.createDataFrame([("Oslo", f"{i:010}") for i in range(0, 2000, 20)], "city string, name string")
    pairs = typos.one_edit_pairs(names, "city", "name")
    assert shuffled(pairs) <= 100 * 11
    assert pairs.count() == 100 * (1 + 9 + 4) / 2  # one of three digits differs


def test_long_names_are_not_sent_for_each_character(spark):
    rows = [(city, f"{i:02}" + "long name " * 20, i) for city in ("Oslo", None) for i in range(0, 100, 5)]
    pairs = typos.one_edit_pairs(spark.createDataFrame(rows, "city string, name string, listings long"), "city", "name")
    assert shuffled(pairs, "dataSize") < 40 * 203 * 50
    found = {(r["city"], r["name_a"][:2], r["name_b"][:2], r["listings_a"], r["listings_b"]) for r in pairs.collect()}
    one_digit = [(i, j) for i in range(0, 100, 5) for j in range(i + 5, 100, 5) if i // 10 == j // 10 or i % 10 == j % 10]
    assert found == {("Oslo", f"{i:02}", f"{j:02}", i, j) for i, j in one_digit}


def test_changed_listings_are_found_without_moving_their_texts(spark):
    listing = lambda i, rating: (f"d{i}", None, "Oslo", None, None, rating, None, None, "long text " * 1000, None)
    current = spark.createDataFrame([listing(i, 4.0) for i in range(50)], RESTAURANTS)
    seen = datetime.datetime(2026, 1, 1)
    loads = spark.createDataFrame([(i, seen, *listing(i, 5.0 if i == 7 else 4.0)) for i in range(50)], LISTING_LOADS)
    changed = city_store.changed_rows(current, loads, spark.createDataFrame([("Oslo",)], "city string"))
    assert shuffled(changed, "dataSize") < 50_000
    assert sorted((r["id_ta"], r["sum"]) for r in changed.collect()) == [("d7", -1), ("d7", 1)]
