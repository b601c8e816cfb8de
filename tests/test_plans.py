"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import os

import pytest

from listingkit.plans import document_jobs, lookup_jobs, search_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_one_city_search_reads_one_partition_and_one_column(spark, folder):
    p = plan(lookup_jobs.find_in_location(spark, folder))
    assert "PartitionFilters: [isnotnull(city" in p and "(city#" in p and "= Berlin)" in p
    assert "ReadSchema: struct<name:string>" in p
    assert "StringContains(name,Cafe)" in p
    assert "Exchange" not in p


def test_batch_ranking_limits_each_query_before_the_shuffle(spark, folder):
    p = plan(search_jobs.batch_ranked_search(spark, folder))
    assert "WindowGroupLimit" in p and ", Partial" in p


def test_scan_pushes_filters(spark, folder):
    p = plan(document_jobs.delete_city_documents(spark, folder))
    assert "PushedFilters: [Or(IsNull(city),Not(EqualTo(city,London)))]" in p
    p = plan(search_jobs.search_term_in_city(spark, folder))
    assert "EqualTo(city,Paris)" in p


def test_indexed_word_search_filters_the_index_scan(spark, folder):
    df = search_jobs.search_term_indexed(spark, folder)
    p = plan(df)
    assert "EqualTo(term,cafe)" in p and "ReadSchema: struct<term:string,doc_id:string,name:string>" in p
    assert p.count("FileScan") == 1 and "hotel_docs" not in p  # the index alone answers
    assert sorted(df.collect()) == sorted(search_jobs.search_term(spark, folder).collect())
