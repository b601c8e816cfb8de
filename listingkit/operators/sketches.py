"""Estimates with a stated error for data too large to count exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingkit.operators.common import allow_list


def approx_distinct_per_group(
    df: DataFrame, groups: DataFrame, group_col: str, value_col: str, rsd: float = 0.015
) -> DataFrame:
    """HyperLogLog++ count of distinct non-null values per listed group (0 for
    a group without values). ``rsd`` = 1.5% gives 2^13 registers and a standard
    error of about 1.15%, so a 5% error bound holds at more than 4 standard
    errors; small counts use linear counting and are nearly exact. Sketches
    merge map-side, so the shuffle carries one sketch per group and task."""
    est = df.groupBy(group_col).agg(F.approx_count_distinct(value_col, rsd).alias("_est"))
    listed = allow_list(groups, group_col)
    return listed.join(est, group_col, "left").select(
        group_col, F.coalesce(F.col("_est"), F.lit(0)).cast("double").alias("estimate")
    )


def relative_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percents: Sequence[int] = (50, 90, 99),
    relative_error: float = 0.005,
) -> DataFrame:
    """Per group, each q-quantile (smallest value v with at least q of the values
    at most v) within ``relative_error`` of its value.

    Values fall into logarithmic buckets whose bounds grow by
    gamma = (1 + a) / (1 - a); every value in a bucket is within a of the
    bucket's representative 2 * gamma^i / (gamma + 1) (the DDSketch idea).
    Zero has its own bucket and negatives mirror positives. Bucket counts are
    a grouped sum, combined map-side; a group has at most a few thousand
    buckets however many values it has, and a running count over them finds
    the bucket holding each quantile. Columns: group, p<percent>...
    """
    gamma = (1.0 + relative_error) / (1.0 - relative_error)
    lg = math.log(gamma)
    v = F.col(value_col)
    idx = F.ceil(F.log(F.abs(v)) / F.lit(lg))
    rep = F.when(v == 0, F.lit(0.0)).otherwise(
        F.signum(v) * F.lit(2.0) * F.pow(F.lit(gamma), idx) / F.lit(gamma + 1.0)
    )
    buckets = (
        df.where(v.isNotNull() & ~F.isnan(v))
        .select(group_col, rep.alias("rep"))
        .groupBy(group_col, "rep")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy(group_col).orderBy("rep").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(group_col)
    running = buckets.select(
        group_col, "rep", F.sum("n").over(w).alias("cum"), F.sum("n").over(total).alias("total")
    )
    aggs = [
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, F.col("rep"))).alias(f"p{p}") for p in percents
    ]
    return running.groupBy(group_col).agg(*aggs)
