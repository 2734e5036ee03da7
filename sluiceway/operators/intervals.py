"""Sweep-line operations on half-open intervals that avoid self-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals for each key.

    Returns ``start``, ``end``, ``interval_count`` and ``previous_end``, the end of the preceding
    merged interval. Intervals with the same start are aggregated map-side, so for dates, even the
    hottest key's window partition has at most one row per calendar day.
    """
    by_start_df = intervals_df.groupBy(*keys, "start").agg(
        F.max("end").alias("end"), F.count("*").alias("interval_count")
    )
    window = Window.partitionBy(*keys).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_gap_count = F.count_if(F.col("start") > F.col("reached")).over(window)
    return (
        by_start_df.withColumn("reached", max_previous_end)
        .withColumn("run", running_gap_count)
        .groupBy(*keys, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("interval_count").alias("interval_count"),
            F.min_by("reached", "start").alias("previous_end"),
        )
        .drop("run")
    )


def count_covering_intervals(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``count`` of integer intervals ``[start, end)`` per key and covered ``point``.

    Only interval endpoints are shuffled, regardless of interval length, and each key's window
    partition has one row per point where the count changes.
    """
    endpoint_deltas = F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias(
        "point", "change"
    )
    window = Window.partitionBy(*keys).orderBy("point")
    return (
        intervals_df.filter(F.col("start") < F.col("end"))
        .select(*keys, endpoint_deltas)
        .groupBy(*keys, "point")
        .agg(F.sum("change").alias("change"))
        .withColumn("count", F.sum("change").over(window))
        .withColumn("until", F.lead("point").over(window))
        .filter(F.col("count") > 0)
        .select(
            *keys,
            F.explode(F.sequence("point", F.col("until") - 1)).alias("point"),
            "count"
        )
    )
