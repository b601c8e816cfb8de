"""Duplicate groups against union-find; estimates within their stated error."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from listingkit.operators import groups, sketches
from listingkit.sources.tables import read_table


def union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for doc, name, city, url in rows:
        keys = []
        if url != "/":
            keys.append(("u", url))
        if name != "nil":
            keys.append(("n", name, city))
        for k in keys:
            if k in first:
                a, b = find(doc), find(first[k])
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = doc
    return {d: find(d) for d in parent}


def test_chain_of_links(spark):
    # Made-up documents: a-b share a url, b-c share name and city, c-d share a
    # url; e has only defaults; f shares a name with a but another city.
    rows = [
        ("a", "X", "Rome", "/1"),
        ("b", "Y", "Rome", "/1"),
        ("c", "Y", "Rome", "/2"),
        ("d", "Z", "Oslo", "/2"),
        ("e", "nil", "Oslo", "/"),
        ("f", "X", "Oslo", "/9"),
        ("g", "nil", "Rome", "/"),
    ]
    df = spark.createDataFrame(rows, "doc_id string, name string, city string, url string")
    got = {r.doc_id: r.group_id for r in groups.duplicate_groups(df).collect()}
    assert got == union_find(rows) == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "f", "g": "g"}


def test_groups_on_documents(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.01"), "hotel_docs")
    rows = [tuple(r) for r in docs.select("doc_id", "name", "city", "url").collect()]
    got = {r.doc_id: r.group_id for r in groups.duplicate_groups(docs).collect()}
    assert got == union_find(rows)


def _exact(folder, sql):
    con = duckdb.connect()
    for t in ("restaurants", "split_cities"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return {r[0]: r[1:] for r in con.sql(sql).fetchall()}


def test_quantile_definition_on_small_values(spark):
    df = spark.createDataFrame([("x", float(v)) for v in [0, 0, 1, 2, 3, 4, 5, 6, 7, 8]] + [("y", None)], "g string, v double")
    got = {r.g: (r.p50, r.p90, r.p99) for r in sketches.relative_quantiles(df, "g", "v").collect()}
    p50, p90, p99 = got["x"]
    assert abs(p50 - 3) <= 0.03 and abs(p90 - 7) <= 0.07 and abs(p99 - 8) <= 0.08
    assert "y" not in got
    assert df.where(F.col("v").isNull()).count() == 1
