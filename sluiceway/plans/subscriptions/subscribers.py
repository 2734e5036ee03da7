"""Subscriber-level rollups. Subscriber IDs are compared ignoring case and trailing spaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.functions.terms import status_label
from sluiceway.functions.text import normalize_for_comparison, has_text
from sluiceway.operators.intervals import merge_intervals
from sluiceway.plans.subscriptions.rules import is_active_at, with_reporting_columns
from sluiceway.sources.tables import read_table

SUBSCRIBER_KEY = ("fi_id", "subscriber_key")


def _with_subscriber_key(subscriptions: DataFrame) -> DataFrame:
    return (
        with_reporting_columns(subscriptions)
        .filter(has_text("subscriber_id"))
        .withColumn("subscriber_key", normalize_for_comparison("subscriber_id"))
    )


def roll_up_subscribers(subscriptions: DataFrame, run: RunTime) -> DataFrame:
    """Aggregate to one row per subscriber, marked active if any of their subscriptions is active."""
    return (
        _with_subscriber_key(subscriptions)
        .groupBy(*SUBSCRIBER_KEY)
        .agg(
            F.min("effective_date").alias("first_acquired_date"),
            F.max("effective_date").alias("last_acquired_date"),
            F.count("*").alias("subscription_count"),
            F.count_if(is_active_at(run)).alias("active_count"),
        )
        .withColumn("current_status", status_label(F.col("active_count") > 0))
    )


def find_coverage_periods(subscriptions: DataFrame) -> DataFrame:
    """Merge each subscriber's overlapping or adjacent terms into coverage periods, across providers.

    ``spell_end`` is exclusive, and ``gap_days`` is the gap since the previous period.
    """
    intervals = (
        _with_subscriber_key(subscriptions)
        .withColumnsRenamed({"effective_date": "start", "end_date": "end"})
        .filter(F.col("end") > F.col("start"))
    )
    return merge_intervals(intervals, SUBSCRIBER_KEY).select(
        *SUBSCRIBER_KEY,
        F.col("start").alias("spell_start"),
        F.col("end").alias("spell_end"),
        F.col("interval_count").alias("subscription_count"),
        F.datediff("start", "previous_end").alias("gap_days"),
    )


def subscriber_first_acquired(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each subscriber's first and last acquisition dates and overall status."""
    return roll_up_subscribers(read_table(spark, data_dir, "subscriptions"), run)


def subscriber_coverage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's continuous coverage periods, to identify renewals, lapses and reactivations."""
    return find_coverage_periods(read_table(spark, data_dir, "subscriptions"))
