"""Versioned tables and input fingerprints."""

from __future__ import annotations

import os
import time

from listingkit import storage
from listingkit.sources.tables import CORE_DOCS


def test_versions_are_numbered_and_staging_is_gone(spark, tmp_path):
    root = str(tmp_path / "t")
    one = spark.createDataFrame([("1", "a", "1", None)], CORE_DOCS)
    first = storage.write_version(one, root)
    second = storage.write_version(one.union(one), root)
    assert first.endswith("v000001") and second.endswith("v000002")
    assert sorted(os.listdir(root)) == ["v000001", "v000002"]
    assert storage.read_version(spark, root, CORE_DOCS).count() == 2


def test_a_version_may_be_computed_from_the_current_one(spark, tmp_path):
    root = str(tmp_path / "t")
    storage.write_version(spark.createDataFrame([("1", "a", "1", None)], CORE_DOCS), root)
    current = storage.read_version(spark, root, CORE_DOCS)
    storage.write_version(current.union(current), root)
    assert storage.read_version(spark, root, CORE_DOCS).count() == 2


def test_fingerprint_follows_file_changes(spark, tmp_path):
    path = tmp_path / "f.txt"
    path.write_text("a")
    before = storage.fingerprint(spark, str(path))
    assert storage.fingerprint(spark, str(path)) == before
    assert storage.fingerprint(spark, str(path), salt="v2") != before
    time.sleep(0.01)
    path.write_text("ab")
    assert storage.fingerprint(spark, str(path)) != before
