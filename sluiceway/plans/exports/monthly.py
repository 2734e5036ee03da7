"""The three monthly subscription reports, in the layouts that downstream consumers expect.

The two summaries list which combinations occur in the month. Their ``quantity`` counts distinct
combinations, and is therefore always 1. :mod:`sluiceway.plans.subscriptions.summaries` provides the
same rows with their subscription counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway import schemas
from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.functions.terms import status_label
from sluiceway.functions.text import normalize_for_comparison, has_text
from sluiceway.operators.layout import conform_to_layout
from sluiceway.plans.subscriptions.rules import (
    BILLING_TABLES,
    is_active_at,
    with_reporting_columns,
    with_provider,
)
from sluiceway.plans.subscriptions.summaries import (
    count_by_level,
    count_by_provider_and_level,
)
from sluiceway.sources.tables import read_tables
from sluiceway.vendors import DETAIL_PROVIDER


def subscriber_summary(
    subscriptions: DataFrame, providers: DataFrame, payments: DataFrame, run: RunTime
) -> DataFrame:
    """Return one row per tenant, provider, level and rate in the run month."""
    return conform_to_layout(
        count_by_provider_and_level(subscriptions, providers, payments, run),
        schemas.SUBSCRIBER_SUMMARY_FILE,
        quantity=F.lit(1),
        file_creation_date_time=run.stamp,
    )


def referral_fee_summary(
    subscriptions: DataFrame, providers: DataFrame, payments: DataFrame, run: RunTime
) -> DataFrame:
    """Return one row per tenant and level in the run month. Fee amounts are not included."""
    return conform_to_layout(
        count_by_level(subscriptions, providers, payments, run),
        schemas.REFERRAL_SUMMARY_FILE,
        quantity=F.lit(1),
        file_creation_date_time=run.stamp,
    )


def subscriber_detail_status(
    subscriptions: DataFrame,
    providers: DataFrame,
    run: RunTime,
    provider: str = DETAIL_PROVIDER,
) -> DataFrame:
    """Return one row per subscription for ``provider``, matching its name case-insensitively.

    Payments are not considered, and ``first_acquired_date`` is the subscription's effective date.
    """
    matching_providers = providers.filter(
        normalize_for_comparison("provider_name")
        == normalize_for_comparison(F.lit(provider))
    )
    return conform_to_layout(
        with_reporting_columns(
            with_provider(
                subscriptions.filter(has_text("subscriber_id")), matching_providers
            )
        ),
        schemas.SUBSCRIBER_DETAIL_FILE,
        period_date=F.lit(run.month_end),
        subscriber_reference=F.col("subscriber_id"),
        first_acquired_date=F.col("effective_date"),
        current_status=status_label(is_active_at(run)),
        file_creation_date_time=run.stamp,
    )


def export_subscriber_summary(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each tenant's providers, levels and rates that have a current or paid subscription."""
    return subscriber_summary(*read_tables(spark, data_dir, *BILLING_TABLES), run)


def export_referral_fee_summary(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each tenant's levels that have a current or paid subscription."""
    return referral_fee_summary(*read_tables(spark, data_dir, *BILLING_TABLES), run)


def export_subscriber_detail_status(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each ``DETAIL_PROVIDER`` subscription that has a subscriber ID, with its status."""
    subscriptions, providers = read_tables(
        spark, data_dir, "subscriptions", "providers"
    )
    return subscriber_detail_status(subscriptions, providers, run)
