"""Inputs in other layouts, late rows, and jobs that run again."""

from __future__ import annotations

import os
import time

import pytest

from listingkit import storage
from listingkit.operators import search
from listingkit.sources import collections
from listingkit.sources.tables import HOTEL_DOCS, read_table
from listingkit.streaming import changes, listings


@pytest.fixture(scope="module")
def folder_tables(spark, data_dir, tmp_path_factory):
    """The stream inputs stored as folders of part files, latest changes first."""
    source, out = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("tables"))
    for name in ("doc_changes", "restaurants", "split_cities"):
        df = read_table(spark, source, name)
        df = df.orderBy(df["changed_at"].desc()) if name == "doc_changes" else df
        df.repartition(3).write.parquet(f"{out}/{name}.parquet")
    return source, out


@pytest.mark.parametrize("job", [changes.stream_dedupe_changes, changes.hourly_change_counts_stream, listings.stream_load_counts])
def test_streams_read_tables_stored_as_folders(spark, folder_tables, job):
    one, many = folder_tables
    want = sorted(map(str, job(spark, one).collect()))
    assert want and sorted(map(str, job(spark, many).collect())) == want


def test_two_streams_load_one_collection_and_replays_add_nothing(spark, folder_tables, tmp_path):
    source, root = folder_tables[0], str(tmp_path / "docs")
    collections.create(spark.createDataFrame([], HOTEL_DOCS), root)
    first = listings.stream_bulk_load(spark, source, root).count()
    assert first > 0 and listings.stream_bulk_load(spark, source, root).count() == 2 * first
    docs = collections.read(spark, root, HOTEL_DOCS).limit(3)
    collections.append(docs, root, "again")
    collections.replace(docs, root)
    collections.append(docs, root, "again")
    assert collections.read(spark, root, HOTEL_DOCS).count() == 3


def test_a_change_below_a_folder_changes_its_fingerprint(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(f"{path}/part=1")
    before = storage.fingerprint(spark, path)
    assert storage.fingerprint(spark, path) == before
    spark.range(5).write.parquet(f"{path}/part=2")
    assert storage.fingerprint(spark, path) != before


def test_rename_reports_an_existing_target_and_raises_on_failure(spark, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "deep" / "er" / "b")
    os.makedirs(a)
    assert storage.rename(spark, a, b) and os.path.isdir(b)
    os.makedirs(a)
    assert not storage.rename(spark, a, b)
    with pytest.raises(OSError):
        storage.rename(spark, str(tmp_path / "missing"), str(tmp_path / "c"))


def test_only_plain_numbers_are_in_a_range(spark):
    df = spark.createDataFrame([(t,) for t in ["4.5", "4.5d", "4.5f", "0x1.2p2", "1.0E7", "nan", "Infinity", "", None, "-.5", "4."]], "n string")
    assert {r["n"] for r in search.search_range(df, "n", lo=-1).collect()} == {"4.5", "1.0E7", "-.5", "4."}
