"""Versions of listings that arrive over time.

A line of a listing load carries the whole listing, the time its source read it
(``seen_at``) and its number in order of delivery (``line_no``). Lines can be delivered
late and more than once; equal line numbers mean equal lines. The version that counts is
the one seen last, and among those the one delivered last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_versions(loads: DataFrame, key: str = "id_ta") -> DataFrame:
    """The newest line of every listing, taken whole: nulls are not filled from older ones.

    Each task keeps one line per listing before the shuffle, so a listing with very many
    versions sends one row per task.
    """
    line = F.struct(*loads.columns)
    newest = loads.groupBy(key).agg(F.max_by(line, F.struct("seen_at", "line_no")).alias("line"))
    return newest.select("line.*")


def version_history(loads: DataFrame, key: str = "id_ta") -> DataFrame:
    """What every listing looked like, from when (``valid_from``) to when (``valid_to``,
    null for the newest version).

    Of the lines with one ``seen_at`` only the last delivered counts. A version begins
    where any column differs from the line before, null being equal to null, so a return
    to earlier values is a new version. A listing has at most one line per sweep after the
    first step, which bounds the rows that are ordered together.
    """
    fields = [c for c in loads.columns if c not in ("line_no", "seen_at")]
    listing = F.struct(*fields)
    counted = loads.groupBy(key, "seen_at").agg(F.max_by(listing, "line_no").alias("listing"))
    in_time = Window.partitionBy(key).orderBy("seen_at")
    before = counted.withColumns({"before": F.lag("listing").over(in_time), "nth": F.row_number().over(in_time)})
    begins = before.where((F.col("nth") == 1) | ~F.col("listing").eqNullSafe(F.col("before")))
    ends = begins.withColumn("valid_to", F.lead("seen_at").over(in_time))
    return ends.select("listing.*", F.col("seen_at").alias("valid_from"), "valid_to")
