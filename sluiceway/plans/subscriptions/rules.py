"""Subscription and payment eligibility rules shared by all monthly reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.clock import RunTime
from sluiceway.functions.dates import is_in_run_month
from sluiceway.functions.evaluation import with_pushdown_barrier
from sluiceway.functions.terms import end_date, is_active, parse_term_months
from sluiceway.functions.text import has_text
from sluiceway.operators.joins import join_lookup

BILLING_TABLES = ("subscriptions", "providers", "payments")
# Default tenant ID for reporting subscriptions that have no tenant.
NO_TENANT = 0


def with_tenant(subscriptions: DataFrame) -> DataFrame:
    """Replace null tenant IDs with ``NO_TENANT``."""
    return subscriptions.withColumn("fi_id", F.coalesce("fi_id", F.lit(NO_TENANT)))


def with_reporting_columns(subscriptions: DataFrame) -> DataFrame:
    """Apply :func:`with_tenant` and add ``term_months`` and ``end_date``."""
    return (
        with_tenant(subscriptions)
        .withColumn("term_months", with_pushdown_barrier(parse_term_months("term")))
        .withColumn("end_date", end_date("effective_date", F.col("term_months")))
    )


def is_active_at(run: RunTime) -> Column:
    """Return whether a row from :func:`with_reporting_columns` is active as of ``run``."""
    return is_active("effective_date", F.col("end_date"), run)


def with_provider(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Add the provider columns and ``subscription_level``, dropping rows with unknown providers.

    The level is the provider name and product type separated by a space, or null if either is null.
    """
    level = F.concat("provider_name", F.lit(" "), "product_type")
    return join_lookup(df, providers, ["provider_id"]).withColumn(
        "subscription_level", level
    )


def filter_known_providers(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Keep rows whose ``provider_id`` exists in ``providers``, without adding columns."""
    # Avoid a semi-join: the optimizer would push it below an aggregation that reduces the row count.
    return join_lookup(df, providers.select("provider_id"), ["provider_id"]).select(
        df.columns
    )


def filter_valid_payments(payments: DataFrame) -> DataFrame:
    """Keep payments that have a payment ID, a subscription ID and a date."""
    return payments.filter(
        has_text("payment_id")
        & F.col("subscription_id").isNotNull()
        & F.col("payment_date").isNotNull()
    )


def filter_run_month_payments(payments: DataFrame, run: RunTime) -> DataFrame:
    """Keep valid payments dated in the run month, including future-dated ones."""
    return filter_valid_payments(payments).filter(is_in_run_month("payment_date", run))


def with_status_flags(
    subscriptions: DataFrame, payments: DataFrame, run: RunTime
) -> DataFrame:
    """Add ``is_current`` and ``is_paid``. Either qualifies a subscription for the monthly reports.

    Payments are deduplicated by subscription first, so the join has no hot key.
    """
    paid_ids = (
        filter_run_month_payments(payments, run).select("subscription_id").distinct()
    )
    return (
        with_reporting_columns(subscriptions)
        .withColumn("is_current", has_text("subscriber_id") & is_active_at(run))
        .join(paid_ids.withColumn("is_paid", F.lit(True)), "subscription_id", "left")
        .fillna({"is_paid": False})
    )


def count_qualifying_subscriptions(
    subscriptions: DataFrame, providers: DataFrame, payments: DataFrame, run: RunTime
) -> DataFrame:
    """Count current or paid subscriptions per tenant, provider and product as ``quantity``.

    Providers are joined after aggregation, when the largest provider is no longer a hot key.
    """
    counts = (
        with_status_flags(subscriptions, payments, run)
        .filter(F.col("is_current") | F.col("is_paid"))
        .groupBy("fi_id", "provider_id", "product_type")
        .agg(F.count("*").alias("quantity"))
    )
    return with_provider(counts, providers)
