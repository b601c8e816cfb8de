"""Edge cases of name search, documents and the split on hand-made rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from listingkit.operators import documents, listings
from listingkit.sources.city_split import read_split, split_by_city
from listingkit.sources.tables import RESTAURANTS

# Made-up listing rows for the tests, including odd ones: a repeat, a null
# name, an accented name with '%', a null city, an unlisted city, commas.
ROWS = [
    ("d1", "Cafe Alpha", "Berlin", None, 1.0, 4.5, None, 136.0, None, "/r/1"),
    ("d2", "cafe beta", "Berlin", None, 2.0, 4.0, None, None, None, "/r/2"),
    ("d3", "Grill, Cafe & Bar", "Berlin", None, None, None, None, 12.0, None, None),
    ("d1", "Cafe Alpha", "Berlin", None, 1.0, 4.5, None, 136.0, None, "/r/1"),
    ("d5", None, "Berlin", None, 5.0, 3.0, None, 7.0, None, "/r/5"),
    ("d6", "Café 100%", "Paris", None, 1.0, 5.0, None, 10000000.0, None, "/r/6"),
    ("d7", "Cafe Nowhere", None, None, 7.0, -1.0, None, 3.0, None, "/r/7"),
    ("d8", "Cafe Porto", "Porto", None, 8.0, 3.5, None, 9.0, None, "/r/8"),
]
CITIES = ["Berlin", "Paris", "Rome"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, RESTAURANTS)


@pytest.fixture(scope="module")
def cities(spark):
    return spark.createDataFrame([(c, "XX") for c in CITIES], "city string, country_code string")


@pytest.fixture(scope="module")
def split(spark, rows, cities, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("split") / "by_city")
    split_by_city(rows, cities, path)
    return read_split(spark, path)


def test_documents_defaults_and_number_text(rows):
    docs = {r.id_ta: r for r in documents.to_documents(rows, keep=("id_ta",)).collect()}
    assert tuple(docs["d3"])[1:] == ("Grill, Cafe & Bar", "Berlin", "0", "0", "12.0", "/")
    assert docs["d6"].reviewCount == "1.0E7"
    assert docs["d7"].city == "nil" and docs["d7"].rating == "-1.0"
    assert docs["d5"].name == "nil"


def test_documents_never_null_and_keep_row_count(rows):
    docs = documents.to_documents(rows)
    assert docs.count() == rows.count()
    assert docs.where(" OR ".join(f"`{c}` IS NULL" for c in docs.columns)).count() == 0


def test_split_keeps_only_listed_cities(split):
    counts = {r.city: r["count"] for r in split.groupBy("city").count().collect()}
    assert counts == {"Berlin": 5, "Paris": 1}


def test_split_rerun_replaces_the_whole_split(spark, rows, cities, tmp_path):
    path = str(tmp_path / "by_city")
    split_by_city(rows, cities, path)
    split_by_city(rows, cities, path)
    assert read_split(spark, path).count() == 6
    # Berlin has no rows any more, so its folder is gone from the newest version.
    newest = split_by_city(rows.where(F.col("city") == "Paris"), cities, path)
    assert {r.city for r in read_split(spark, path).collect()} == {"Paris"}
    assert sorted(n for n in os.listdir(newest) if n.startswith("city=")) == ["city=Paris"]


def test_city_counts_include_empty_cities(rows, cities):
    got = {r.city: r.row_count for r in listings.city_row_counts(rows, cities).collect()}
    assert got == {"Berlin": 5, "Paris": 1, "Rome": 0}


def test_unsplit_rows_group_null_and_unknown(rows, cities):
    got = {r.city: r.row_count for r in listings.unsplit_listing_rows(rows, cities).collect()}
    assert got == {None: 1, "Porto": 1}


# Made-up request texts: empty, one and two characters, wildcards taken
# literally, accents, longer than any name, grams absent from the city.
TEXTS = ["", "C", "Ca", "Caf", "Cafe", "afe", "cafe", "%", "_", "0%", "é", "Café 100%", "Grill, Cafe & Bar!", "zzz", ", "]
LOCATIONS = ["Berlin", "Paris", "all", "berlin", "Porto", ""]
