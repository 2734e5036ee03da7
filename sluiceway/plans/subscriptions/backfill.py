"""Backfill historical monthly subscription counts in a single pass."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.functions.dates import day_literal, month_end, month_index
from sluiceway.functions.text import has_text
from sluiceway.operators.intervals import count_covering_intervals
from sluiceway.plans.subscriptions.rules import (
    BILLING_TABLES,
    with_reporting_columns,
    filter_valid_payments,
    filter_known_providers,
)
from sluiceway.sinks.partitioned import replace_partitions
from sluiceway.sources.tables import read_tables
from sluiceway.workspace import new_output_path

_GROUP_COLUMNS = ("fi_id", "provider_id")


def _with_active_month_range(subscriptions: DataFrame) -> DataFrame:
    """Return the month index range ``[start, end)`` in which each subscription is active.

    Regardless of payments, a subscription is active in its start month and in each later month that
    ends before it does. The range is empty if it has no subscriber or no effective date.
    """
    is_eligible = has_text("subscriber_id") & F.col("effective_date").isNotNull()
    start = month_index("effective_date")
    end = F.greatest(start + 1, month_index("end_date"))
    return with_reporting_columns(subscriptions).select(
        "subscription_id",
        *_GROUP_COLUMNS,
        F.when(is_eligible, start).otherwise(0).alias("start"),
        F.when(is_eligible, end).otherwise(0).alias("end"),
    )


def count_by_month(
    subscriptions: DataFrame,
    providers: DataFrame,
    payments: DataFrame,
    run: RunTime,
    since: date | None = None,
) -> DataFrame:
    """Count active or paid subscriptions per tenant, provider and month.

    Covers the month of ``since`` through the run month. Unlike in a live run, a subscription is not
    active before it starts. Paid months are added only outside the active range, so a subscription's
    intervals never overlap and no distinct count is needed.
    """
    month = F.col("month")
    start = F.col("start")
    end = F.col("end")
    payments = filter_valid_payments(payments).filter(
        F.col("payment_date") <= run.month_end
    )
    clamped_bounds = {"end": F.least(end, month_index(F.lit(run.day)) + 1)}
    if since:
        payments = payments.filter(F.col("payment_date") >= since.replace(day=1))
        clamped_bounds["start"] = F.greatest(start, month_index(F.lit(since)))

    active = _with_active_month_range(subscriptions)
    paid_only = (
        payments.select("subscription_id", month_index("payment_date").alias("month"))
        .distinct()
        .join(active, "subscription_id")
        .filter((month < start) | (month >= end))
        .select(
            "subscription_id",
            *_GROUP_COLUMNS,
            month.alias("start"),
            (month + 1).alias("end"),
        )
    )
    counts = count_covering_intervals(
        active.unionByName(paid_only).withColumns(clamped_bounds), _GROUP_COLUMNS
    ).select(
        month_end(F.col("point")).alias("period_date"),
        *_GROUP_COLUMNS,
        F.col("count").alias("quantity"),
    )
    return filter_known_providers(counts, providers)


def monthly_report_backfill(
    spark: SparkSession,
    data_dir: str,
    run: RunTime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Backfill the monthly counts table, overwriting only the partitions in the backfill range."""
    counts = count_by_month(*read_tables(spark, data_dir, *BILLING_TABLES), run, since)
    path = output_dir or new_output_path(spark, "monthly-counts")
    in_backfill_range = F.col("period_date").between(
        day_literal(since or date.min), run.month_end
    )
    return replace_partitions(
        counts, path, ["period_date"], lambda df: df.filter(in_backfill_range)
    )
