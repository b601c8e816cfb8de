"""Keyed document mutations on hand-made documents."""

from __future__ import annotations

import os

from listingkit.operators import search
from listingkit.sources.tables import CORE_DOCS


def _ids_ages(df):
    return sorted((r.id, r.age) for r in df.collect())


def test_ids_keep_leading_zeros_and_sort_as_text(spark):
    docs = spark.createDataFrame([("001", "a", "1", None), ("0000000858", "b", "2", None)], CORE_DOCS)
    assert [r.id for r in search.search_all(docs, "id").collect()] == ["0000000858", "001"]
    assert search.search_first(spark.createDataFrame([], CORE_DOCS), "id").count() == 0


def test_temp_view_and_cached_scan(spark):
    from listingkit.sources.tables import cached_scan, temp_view

    docs = cached_scan(spark.createDataFrame([("1", "a", "40", None)], CORE_DOCS))
    temp_view(docs, "docs_view")
    assert spark.sql("SELECT count(*) AS n FROM docs_view WHERE age = '40'").first().n == 1
    assert docs.storageLevel.useDisk
    docs.unpersist()
