"""Smaller operators: glob CSV scans, counts, column predicates, query terms."""

from __future__ import annotations

from pyspark.sql import functions as F

from listingkit.functions import has_any_token, query_terms
from listingkit.operators import listings, search
from listingkit.sources.tables import RESTAURANTS

# Made-up listing rows for the tests.
ROWS = [
    ("d1", "Cafe Alpha", "Berlin", None, 1.0, 4.5, None, 136.0, None, "/r/1"),
    ("d2", None, "Paris", None, 2.0, None, None, None, None, None),
]


def test_counts(spark):
    df = spark.createDataFrame(ROWS, RESTAURANTS)
    assert listings.row_count(df).first().row_count == 2
    assert search.hit_count(search.search_all(df, "id_ta", 1)).first().hits == 1


def test_query_terms_and_any_token(spark):
    assert query_terms(["Noodle House", "noodle", "Café_Bar", ""]) == ["noodle", "house", "café", "bar"]
    df = spark.createDataFrame([("a", "Noodle Bar"), ("b", None), ("c", "Cafe")], "doc_id string, name string")
    got = {r.doc_id: r.m for r in df.select("doc_id", has_any_token("name", ["bar", "x"]).alias("m")).collect()}
    assert got == {"a": True, "b": False, "c": False}
    assert df.where(has_any_token("name", [])).count() == 0
    assert df.where(F.col("name").isNull()).count() == 1
