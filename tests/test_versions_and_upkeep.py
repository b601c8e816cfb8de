"""Stores that are kept up to date: refreshed cities and monthly collection runs."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from listingkit import storage
from listingkit.operators import reviews, typos
from listingkit.plans import cleaning_jobs, version_jobs
from listingkit.sources import city_store
from listingkit.sources.tables import  LISTING_LOADS, RESTAURANTS

UTC = dt.timezone.utc


def listing(id_ta, city, rating=1.0):
    return (id_ta, f"name {id_ta}", city, None, 1.0, rating, None, None, None, None)


def load(line, day, *args):
    return (line, dt.datetime(2026, 1, day, tzinfo=UTC), *listing(*args))


@pytest.fixture
def cities(spark):
    return spark.createDataFrame([("Oslo",), ("Rome",), ("Bern",), ("A/b %",)], "city string")


@pytest.fixture
def store(spark, cities, tmp_path):
    rows = [listing("d1", "Oslo"), listing("d1", "Oslo"), listing("d2", "Rome"), listing("d3", "Bern"), listing("d4", "porto"), listing("d5", "A/b %")]
    city_store.create(spark.createDataFrame(rows, RESTAURANTS), cities, str(tmp_path / "store"))
    return str(tmp_path / "store")


def stored_ids(spark, root, *wanted):
    return sorted((r["city"], r["id_ta"]) for r in city_store.read_cities(spark, root, *wanted).collect())


def test_refresh_rewrites_changed_cities_only(spark, cities, store):
    before = city_store.city_folders(spark, store)
    loads = spark.createDataFrame([load(1, 2, "d1", "Rome"), load(2, 1, "d1", "Bern"), load(3, 1, "d3", "Bern"), load(3, 1, "d3", "Bern")], LISTING_LOADS)
    assert city_store.refresh(loads, cities, store) == ["Oslo", "Rome"]
    after = city_store.city_folders(spark, store)
    assert stored_ids(spark, store) == [("A/b %", "d5"), ("Bern", "d3"), ("Rome", "d1"), ("Rome", "d2")]
    assert "Oslo" not in after and after["Bern"] == before["Bern"] and after["Rome"] != before["Rome"]
    assert city_store.refresh(loads, cities, store) == [] and city_store.city_folders(spark, store) == after
    # a listing whose newest city is not listed is in no city
    gone = spark.createDataFrame([load(9, 9, "d5", "Porto")], LISTING_LOADS)
    assert city_store.refresh(gone, cities, store) == ["A/b %"]
    assert stored_ids(spark, store, "Rome", "A/b %") == [("Rome", "d1"), ("Rome", "d2")]


def test_an_interrupted_refresh_leaves_the_old_split(spark, cities, store, monkeypatch):
    before = stored_ids(spark, store)
    loads = spark.createDataFrame([load(1, 2, "d1", "Rome")], LISTING_LOADS)

    def fail(*_):
        raise OSError("the machine went away")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(storage, "publish_as", fail)
        city_store.refresh(loads, cities, store)
    assert stored_ids(spark, store) == before
    assert city_store.refresh(loads, cities, store) == ["Oslo", "Rome"]


def test_two_refreshes_that_meet_both_count(spark, cities, store, monkeypatch):
    first = spark.createDataFrame([load(1, 2, "d1", "Rome")], LISTING_LOADS)
    second = spark.createDataFrame([load(2, 2, "d3", "Rome")], LISTING_LOADS)
    publish, waiting = storage.publish_as, [first]

    def overtaken(*args):
        if waiting:
            city_store.refresh(waiting.pop(), cities, store)
        return publish(*args)

    monkeypatch.setattr(storage, "publish_as", overtaken)
    city_store.refresh(second, cities, store)
    assert stored_ids(spark, store, "Rome", "Oslo", "Bern") == [("Rome", "d1"), ("Rome", "d2"), ("Rome", "d3")]


def replay(docs, changes):
    """The monthly runs in plain Python: reports and the documents left."""
    docs, applied, reports = {d[0]: d for d in docs}, {}, []
    valid = {c[0]: c for c in changes if c[3] in ("add", "update", "delete")}.values()
    month = lambda c: c[1].astimezone(UTC).strftime("%Y-%m") if c[1] else None
    for run in sorted({month(c) for c in valid}, key=lambda m: (m is None, m)):
        latest = {}
        for c in sorted(valid):
            if month(c) == run:
                latest[c[2]] = c
        written = removed = 0
        for key, (seq, _, _, op, *fields) in latest.items():
            if applied.get(key, -1) > seq:
                continue
            applied[key] = seq
            if op == "delete":
                removed += docs.pop(key, None) is not None
            else:
                docs[key] = (key, *fields)
                written += 1
        old = [k for k, d in docs.items() if d[2] == "40"]
        for key in old:
            del docs[key]
        reports.append((run, written, removed, len(old), len(docs)))
    return reports, sorted(docs.values(), key=str)


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r[0]))


def test_history_has_one_version_at_any_time(spark):
    rows = [load(1, 1, "d1", "Oslo"), load(2, 3, "d1", "Oslo"), load(3, 5, "d1", None), load(4, 7, "d1", "Oslo"), load(5, 5, "d1", "Rome"), load(5, 5, "d1", "Rome")]
    got = version_jobs.versions.version_history(spark.createDataFrame(rows, LISTING_LOADS)).orderBy("valid_from").collect()
    day = lambda t: t and t.astimezone(UTC).day
    assert [(r["city"], day(r["valid_from"]), day(r["valid_to"])) for r in got] == [("Oslo", 1, 5), ("Rome", 5, 7), ("Oslo", 7, None)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_pairs_and_suggestions_match_brute_force(spark):
    rng = random.Random(5)
    word = lambda most: "".join(rng.choice("abé🙂") for _ in range(rng.randint(1, most)))
    # "x?" names all share the key "x"
    names = {(rng.choice("12"), word(5)) for _ in range(150)} | {("1", f"x{chr(200 + i)}") for i in range(60)} | {("2", "long " * 60), ("2", "long " * 59 + "lon ")}
    got = typos.one_edit_pairs(spark.createDataFrame(sorted(names), "city string, name string"), "city", "name").collect()
    want = {(c, a, b) for c, a in names for d, b in names if c == d and a < b and edits(a, b) == 1}
    assert {tuple(r) for r in got} == want and len(got) == len(want)

    known = {word(9): rng.randint(1, 3) for _ in range(300)}
    asked = {word(10) for _ in range(150)} | {"a" * 12}
    found = typos.nearest_words(spark.createDataFrame([(w,) for w in asked], "word string"), spark.createDataFrame(list(known.items()), "word string, docs long"))
    want = {}
    for w in asked:
        best = min((edits(w, k), -n, k) for k, n in known.items())
        if best[0] <= 2:
            want[w] = (best[2], best[0])
    assert {r["word"]: (r["suggestion"], r["edits"]) for r in found.collect()} == want


def test_reviews_are_read_strictly(spark, data_dir, tmp_path):
    good = {
        "[['a, [b]', ''], ['12/31/2017', '01/02/2018']]": [("a, [b]", "2017-12-31"), ("", "2018-01-02")],
        "[['x\n]], [['], ['02/29/2016']]": [("x\n]], [[", "2016-02-29")],
        "[[], []]": [],
        None: [],
    }
    bad = ["", "[['a'], ['02/29/2017']]", "[['a'], ['1/2/2017']]", "[['a', 'b'], ['01/02/2017']]", "[['a'],['01/02/2017']]", "[['a'], []]",
           " [[], []]", "[['a'], ['01/02/2017']] ", "[['a' 'b'], ['01/02/2017', '01/02/2017']]", "[['a'], ['01/02/20170']]", "[['it's'], ['01/02/2017']]"]
    rows = [(f"g{i}", t) for i, t in enumerate(good)] * 2 + [(f"b{i}", t) for i, t in enumerate(bad)] * 2
    texts = spark.createDataFrame(rows, "id_ta string, reviews string")
    got = sorted((r["id_ta"], r["snippet"], str(r["review_date"])) for r in reviews.listing_reviews(texts).collect())
    assert got == sorted((f"g{i}", *review) for i, own in enumerate(good.values()) for review in own)
    assert sorted(tuple(r) for r in reviews.malformed_reviews(texts).collect()) == sorted((f"b{i}", t) for i, t in enumerate(bad))
    out = str(tmp_path / "out")
    cleaning_jobs.extract_listing_reviews(spark, os.path.join(data_dir, "odd"), out)
    assert set(storage.list_dirs(spark, out)) == {"reviews", "quarantine"}
