"""Monthly totals per tenant. Each subscription is counted once, even if it has multiple payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.operators.grouping import group_ignoring_case
from sluiceway.plans.subscriptions.rules import (
    BILLING_TABLES,
    filter_known_providers,
    count_qualifying_subscriptions,
    with_status_flags,
)
from sluiceway.sources.tables import read_tables


def _with_period_date(totals: DataFrame, run: RunTime) -> DataFrame:
    return totals.select(F.lit(run.month_end).alias("period_date"), "*")


def count_by_provider_and_level(
    subscriptions: DataFrame, providers: DataFrame, payments: DataFrame, run: RunTime
) -> DataFrame:
    """Count current or paid subscriptions, grouping providers with the same reference, name and rate."""
    keys = (
        "fi_id",
        "provider_reference",
        "provider_name",
        "subscription_level",
        "referral_rate",
    )
    counts = count_qualifying_subscriptions(subscriptions, providers, payments, run)
    return _with_period_date(
        group_ignoring_case(counts, keys, quantity=F.sum("quantity")), run
    )


def count_by_level(
    subscriptions: DataFrame, providers: DataFrame, payments: DataFrame, run: RunTime
) -> DataFrame:
    """Count current or paid subscriptions by level, ignoring case and trailing spaces."""
    keys = ("fi_id", "subscription_level")
    counts = count_qualifying_subscriptions(subscriptions, providers, payments, run)
    return _with_period_date(
        group_ignoring_case(counts, keys, quantity=F.sum("quantity")), run
    )


def total_referral_fees(
    subscriptions: DataFrame, providers: DataFrame, payments: DataFrame, run: RunTime
) -> DataFrame:
    """Sum referral fees per tenant, treating the provider's rate as a flat fee per subscription."""
    quantity = F.col("quantity")
    rate = F.col("referral_rate")
    totals = (
        count_qualifying_subscriptions(subscriptions, providers, payments, run)
        .groupBy("fi_id")
        .agg(
            F.sum(quantity).alias("quantity"),
            F.sum(F.when(rate.isNull(), quantity).otherwise(0)).alias(
                "unrated_quantity"
            ),
            F.coalesce(F.sum(quantity * rate), F.lit(0))
            .cast("decimal(28,4)")
            .alias("fee_total"),
        )
    )
    return _with_period_date(totals, run)


def reconcile_subscription_status(
    subscriptions: DataFrame, providers: DataFrame, payments: DataFrame, run: RunTime
) -> DataFrame:
    """Count subscriptions with a known provider in four mutually exclusive status categories."""
    is_current = F.col("is_current")
    is_paid = F.col("is_paid")
    counts = (
        with_status_flags(subscriptions, payments, run)
        .groupBy("fi_id", "provider_id")
        .agg(
            F.count_if(is_current & is_paid).alias("current_and_paid"),
            F.count_if(is_current & ~is_paid).alias("current_only"),
            F.count_if(~is_current & is_paid).alias("paid_only"),
            F.count_if(~is_current & ~is_paid).alias("neither"),
        )
    )
    return filter_known_providers(counts, providers)


def subscriber_summary_counts(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count the run month's current or paid subscriptions per tenant, provider, level and rate."""
    return count_by_provider_and_level(
        *read_tables(spark, data_dir, *BILLING_TABLES), run
    )


def referral_summary_counts(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count the run month's current or paid subscriptions per tenant and level."""
    return count_by_level(*read_tables(spark, data_dir, *BILLING_TABLES), run)


def referral_fee_totals(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each tenant's referral fees for the run month and its count of subscriptions with no rate."""
    return total_referral_fees(*read_tables(spark, data_dir, *BILLING_TABLES), run)


def payment_reconciliation(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count subscriptions that are current, paid, both or neither, per tenant and provider."""
    return reconcile_subscription_status(
        *read_tables(spark, data_dir, *BILLING_TABLES), run
    )
