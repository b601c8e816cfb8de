"""Query strings: syntax, precedence and pages."""

from __future__ import annotations

import os

import pytest

from listingkit.operators import query_text
from listingkit.operators.query_text import parse_query, search_query
from listingkit.plans import lookup_jobs, search_jobs
from listingkit.sources.tables import read_table

ROWS = [
    ("a", "Café Lomi", "Berlin", "1.0", "4.5", "12.0", "/a"),
    ("b", "The Noodle-House", "Oslo", "2.0", "nil", "0", "/b?x=1"),
    ("c", "bistro NOODLE", "Berlin", "0", "5.0", "1.0E7", "/"),
    ("d", "nil", "New York", "10.0", "3.0", "7.0", "/"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id string, name string, city string, rank string, rating string, reviewCount string, url string").cache()


@pytest.mark.parametrize(
    "query,found",
    [
        ("*:*", "abcd"), ("name:noodle", "bc"), ("name:NOODLE", "bc"), ("name:b?str*", "c"), ("name:no", ""), ("name:caf?", "a"),
        ('name:"noodle house"', "b"), ('name:"house noodle"', ""), ('name:"--"', ""), ('NOT name:"--"', "abcd"), ("city:berlin", ""), ("city:B*", "ac"),
        ('city:"New York"', "d"), ("city:New York", ""), ("rating:[4 TO *]", "ac"), ("rating:[* TO *]", "acd"), ("reviewCount:[1e7 TO 1.0E7]", "c"),
        ("rating:[4.5 TO 4.5]", "a"), ("url:/b?x=1", "b"), ("url:/", "cd"), ("rank:1.0", "a"), ("rank:1?0", "a"), ("rank:1*", "ad"),
        ("city:Berlin OR name:nil AND rating:5.0", "ac"), ("(city:Berlin OR name:nil) AND rating:5.0", "c"), ("NOT city:Berlin AND name:nil", "d"),
        ("NOT (city:Berlin AND rating:5.0)", "abd"), ("NOT NOT city:Oslo", "b"), (" ( *:* ) ", "abcd"),
    ],
)
def test_conditions(docs, query, found):
    assert parse_query(query) is not None or not found
    assert "".join(r["doc_id"] for r in search_query(docs, query).collect()) == found


@pytest.mark.parametrize(
    "query",
    [None, "", "  ", "cafe", "name:", 'name:"open', "(name:a", "name:a)", "()", "name:a name:b", "name:a and name:b", "AND name:a", "name:a OR", "NOT",
     "colour:red", "Name:a", "name:a:b", "rating:[4 TO]", "rating:[4 to 5]", "rating:[a TO b]", 'name:a"b"', "name: a", "*:*x", "name:[1 TO 2"],
)
def test_malformed_queries(spark, query):
    assert parse_query(query) is None


def test_every_request_gets_its_page(spark, docs, monkeypatch):
    monkeypatch.setattr(query_text, "TOGETHER", 2)
    asked = [(1, "*:*", 2), (1, "*:*", 2), (2, "*:*", None), (3, "*:*", 0), (4, "city:Berlin", 1), (5, "name:a and", 9), (6, "*:*", -1), (7, "name:nothing", 5), (8, "url:/", 10)]
    requests = spark.createDataFrame(asked, "request_id long, q string, rows int")
    got = query_text.answer_queries(requests, docs)
    assert got.columns == ["request_id", *docs.columns]
    pages = {}
    for r in sorted(got.collect()):
        pages[r["request_id"]] = pages.get(r["request_id"], "") + r["doc_id"]
    assert pages == {1: "ab", 2: "abcd", 4: "a", 8: "cd"}
    assert [r["request_id"] for r in query_text.malformed_requests(requests).collect()] == [5]
    assert query_text.answer_queries(requests.limit(0), docs).count() == 0


def test_documents_are_not_read_again_for_more_queries(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/searched_docs")
    requests = spark.createDataFrame([(i, f"rank:{i}.0", 5) for i in range(250)], "request_id long, q string, rows int")
    answers = query_text.answer_queries(requests, spark.read.parquet(f"{tmp_path}/searched_docs"))
    assert answers._jdf.queryExecution().toString().count("FileScan parquet") <= 1
    assert sorted((r["request_id"], r["doc_id"]) for r in answers.collect()) == [(1, "a"), (2, "b"), (10, "d")]


def test_pages_reach_over_all_parts_of_the_documents(spark, monkeypatch):
    for name, value in {"FIRST": 5, "WIDER": 2, "DOCS_PER_TASK": 7}.items():
        monkeypatch.setattr(query_text, name, value)
    cities = ["Oslo", "Rome", None]
    rows = [(None if i % 40 == 0 else f"{i // 2:03}", "Noodle House" if i % 3 else None, cities[i % 7 % 3], f"{i}.0", "4.5", "nil", "/") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id string, name string, city string, rank string, rating string, reviewCount string, url string")
    queries = ["*:*", "city:Rome", "NOT city:O*", 'name:"noodle house" AND rank:[90 TO *]', "rank:[* TO 3] OR rank:117.0", "name:h?use", "rating:[5 TO *]"]
    asked = [(i, q, n) for i, (q, n) in enumerate((q, n) for q in queries for n in (1, 9, 500))]
    pages = {}
    for r in query_text.answer_queries(spark.createDataFrame(asked, "request_id long, q string, rows int"), docs).collect():
        pages.setdefault(r["request_id"], []).append(r["doc_id"] or "")
    for i, q, n in asked:
        assert sorted(pages.get(i, [])) == [r["doc_id"] or "" for r in search_query(docs, q, n).collect()]


def test_the_log_is_answered_like_single_queries(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    pages = {}
    for r in search_jobs.raw_query_search(spark, folder).collect():
        pages.setdefault(r["request_id"], set()).add(r["doc_id"])
    requests = read_table(spark, folder, "query_requests").dropDuplicates(["request_id"]).orderBy("request_id").collect()
    for r in requests[:8]:
        single = search_jobs.search_query_string(spark, folder, r["q"], r["rows"]).collect()
        assert {d["doc_id"] for d in single} == pages.get(r["request_id"], set())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_estimated_hit_counts_are_near(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    exact = {r["request_id"]: r["hits"] for r in lookup_jobs.name_lookup_hit_counts(spark, folder).collect()}
    got = {r["request_id"]: r["hits_estimate"] for r in lookup_jobs.approx_lookup_hit_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[i] - n) <= max(100, 0.05 * n) for i, n in exact.items())
