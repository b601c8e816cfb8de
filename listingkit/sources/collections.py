"""Document collections stored as versioned Parquet tables.

A collection is a folder of versions (see ``listingkit.storage``). Loads append a
new folder of documents to the current version; deletes and replacements write
the whole next version, so the table being read is never overwritten and readers
switch from the old to the new version in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listingkit import storage


def create(df: DataFrame, root: str) -> str:
    """Start a collection at ``root`` holding ``df`` as its first version."""
    return storage.write_version(df, root)


def read(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return storage.read_version(spark, root, schema).select(*schema.fieldNames())


def append(df: DataFrame, root: str, load_id: str) -> str:
    """Add documents without rewriting existing ones; a retry of the same
    ``load_id`` replaces its own earlier attempt."""
    return storage.append_load(df, root, load_id)


def replace(df: DataFrame, root: str) -> str:
    """Make ``df`` the whole collection, as a new version."""
    return storage.write_version(df, root)
