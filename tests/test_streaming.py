"""Streams restarted from their checkpoint neither lose nor repeat input."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from listingkit.sources import collections
from listingkit.sources.city_split import read_split
from listingkit.sources.tables import HOTEL_DOCS, read_table, stream_table
from listingkit.streaming import listings, sinks
from tests.compare import rows_of


def _parts(src: str, table: str, dst: str, n: int) -> list[str]:
    """Cut one table file into n files (the arriving files of a stream)."""
    t = pq.read_table(src)
    size = -(-t.num_rows // n)
    os.makedirs(dst, exist_ok=True)
    out = []
    for i in range(n):
        path = os.path.join(dst, f"{table}-part{i}.parquet")
        pq.write_table(t.slice(i * size, size), path)
        out.append(path)
    return out


def _arrive(parts: list[str], inbox: str, upto: int) -> None:
    os.makedirs(inbox, exist_ok=True)
    for p in parts[:upto]:
        target = os.path.join(inbox, os.path.basename(p))
        if not os.path.exists(target):
            shutil.copy(p, target)


@pytest.fixture()
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _run_twice(tmp_path, folder, table, start):
    """Deliver half of the files, run; deliver the rest, restart; return paths."""
    parts = _parts(os.path.join(folder, f"{table}.parquet"), table, str(tmp_path / "parts"), 4)
    inbox = str(tmp_path / "inbox")
    _arrive(parts, inbox, 2)
    sinks.finish(start(inbox))
    _arrive(parts, inbox, 4)
    sinks.finish(start(inbox))


def test_split_stream_restart_equals_batch(spark, tmp_path, folder):
    cities = read_table(spark, folder, "split_cities")
    out, ck = str(tmp_path / "by_city"), str(tmp_path / "ck")
    _run_twice(
        tmp_path,
        folder,
        "restaurants",
        lambda inbox: listings.start_split_by_city(
            stream_table(spark, inbox, "restaurants", 1), cities, out, ck, sinks.AVAILABLE_NOW
        ),
    )
    batch = read_table(spark, folder, "restaurants").join(cities.select("city"), "city", "left_semi")
    assert rows_of(read_split(spark, out)) == rows_of(batch.select(*read_split(spark, out).columns))


def test_load_counts_and_bulk_load_restart(spark, tmp_path, folder):
    cities = read_table(spark, folder, "split_cities")
    root = str(tmp_path / "coll")
    collections.create(read_table(spark, folder, "hotel_docs"), root)
    _run_twice(
        tmp_path,
        folder,
        "restaurants",
        lambda inbox: listings.start_bulk_load(
            stream_table(spark, inbox, "restaurants", 1), cities, root, str(tmp_path / "ck"), sinks.AVAILABLE_NOW
        ),
    )
    loaded = collections.read(spark, root, HOTEL_DOCS)
    listed = read_table(spark, folder, "restaurants").join(cities.select("city"), "city", "left_semi")
    assert loaded.count() == read_table(spark, folder, "hotel_docs").count() + listed.count()
    assert loaded.select("doc_id").distinct().count() == loaded.count()

    out = str(tmp_path / "counts")
    shutil.rmtree(tmp_path / "inbox")
    _run_twice(
        tmp_path,
        folder,
        "restaurants",
        lambda inbox: listings.start_load_counts(
            stream_table(spark, inbox, "restaurants", 1), cities, out, str(tmp_path / "ck2"), sinks.AVAILABLE_NOW
        ),
    )
    got = {r.city: r.row_count for r in listings.load_counts_table(spark, out, cities).collect()}
    want = {r.city: r["count"] for r in listed.groupBy("city").count().collect()}
    assert len(got) == 31 and all(got[c] == want.get(c, 0) for c in got)


def test_state_partitions_restore_the_session_setting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with sinks.state_partitions(spark, 3) as n:
        assert n == 3 and spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
