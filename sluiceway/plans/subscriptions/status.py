"""Row-level detail reports that support the monthly totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.functions.terms import status_label
from sluiceway.functions.text import has_text
from sluiceway.plans.subscriptions.rules import (
    BILLING_TABLES,
    is_active_at,
    with_reporting_columns,
    filter_run_month_payments,
    with_provider,
    with_tenant,
)
from sluiceway.sources.tables import read_table, read_tables


def list_statuses(subscriptions: DataFrame, run: RunTime) -> DataFrame:
    """Return the status of every subscription, regardless of provider or subscriber."""
    return with_reporting_columns(subscriptions).select(
        "subscription_id",
        "fi_id",
        "term_months",
        "end_date",
        status_label(is_active_at(run)).alias("current_status"),
    )


def list_status_changes(
    subscriptions: DataFrame, previous_run: RunTime, run: RunTime
) -> DataFrame:
    """Return subscriptions that have a subscriber and whose status differs between the two runs."""
    return (
        with_reporting_columns(subscriptions)
        .filter(
            has_text("subscriber_id")
            & (is_active_at(previous_run) != is_active_at(run))
        )
        .select(
            "subscription_id",
            "fi_id",
            "provider_id",
            F.col("subscriber_id").alias("subscriber_reference"),
            "end_date",
            status_label(is_active_at(previous_run)).alias("previous_status"),
            status_label(is_active_at(run)).alias("current_status"),
        )
    )


def list_paid(
    subscriptions: DataFrame, providers: DataFrame, payments: DataFrame, run: RunTime
) -> DataFrame:
    """Return subscriptions with a known provider and a payment in the run month, active or not.

    Retries and duplicate rows share a payment ID, so they are counted once.
    """
    payment_stats = (
        filter_run_month_payments(payments, run)
        .groupBy("subscription_id")
        .agg(
            F.count_distinct("payment_id").alias("payment_count"),
            F.min("payment_date").alias("first_payment_date"),
            F.max("payment_date").alias("last_payment_date"),
        )
    )
    paid_df = with_tenant(subscriptions).join(payment_stats, "subscription_id")
    return with_provider(paid_df, providers).select(
        "subscription_id",
        "fi_id",
        "provider_id",
        "subscription_level",
        "referral_rate",
        "payment_count",
        "first_payment_date",
        "last_payment_date",
    )


def subscription_status(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return every subscription with its parsed term, end date and status."""
    return list_statuses(read_table(spark, data_dir, "subscriptions"), run)


def subscription_status_changes(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return subscriptions whose status differs from one month before the run."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return list_status_changes(subscriptions, run.plus_months(-1), run)


def paid_subscriptions(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return subscriptions paid in the run month, with provider details and a payment summary."""
    return list_paid(*read_tables(spark, data_dir, *BILLING_TABLES), run)
