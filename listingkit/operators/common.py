"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def allow_list(cities: DataFrame, column: str = "city", alias: str | None = None) -> DataFrame:
    """The city allow-list as a broadcast join side.

    The list names the cities the split writes: a few dozen values, one row
    per city, that do not grow with the listings. That bound makes the
    broadcast safe, and it keeps the listings side of every join against the
    list in place: no shuffle, and no hot city gathered in one task.
    """
    col = F.col(column) if alias is None else F.col(column).alias(alias)
    return F.broadcast(cities.select(col))


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df``, of a few short columns, as a broadcast join side if it has at most ``rows``
    rows; otherwise Spark shuffles both sides. ``df`` is counted, so it should be stored."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
