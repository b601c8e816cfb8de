from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    """Reads a corpus table of the smallest scale."""
    return lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))


@pytest.fixture(scope="session")
def documents(spark):
    """Makes documents from texts; ids count from 0 unless (id, text) pairs are given.
    An extra column has the name of one that operators use inside."""

    def make(rows, lang="en"):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        rows = [(i, t, lang, "web", 1) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, node string, key int")

    return make
