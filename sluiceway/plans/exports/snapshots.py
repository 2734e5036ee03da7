"""Daily exports of the campaign vendor's snapshots: each tenant's latest load on the run date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway import schemas
from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.operators.layout import layout_columns
from sluiceway.operators.loads import get_latest_load
from sluiceway.operators.tenants import Tenants
from sluiceway.sources.tables import read_table
from sluiceway.vendors import CAMPAIGN_VENDOR, LIST_NAME_TAG


def untagged_list_name() -> Column:
    """Remove the vendor tag from the list name (case-sensitive, single pass, no trimming)."""
    return F.replace("list_name", F.lit(LIST_NAME_TAG), F.lit(""))


def mailing_list_layout() -> list[Column | str]:
    return layout_columns(schemas.MAILING_LIST_FILE, list_name=untagged_list_name())


def campaign_customer_layout(created_at: Column) -> list[Column | str]:
    return layout_columns(
        schemas.CAMPAIGN_CUSTOMER_FILE,
        vendor=F.lit(CAMPAIGN_VENDOR),
        file_creation_date_time=created_at,
    )


def mailing_list_snapshot(mailing_list: DataFrame, run: RunTime) -> DataFrame:
    """Return the mailing list export records for the run date, including duplicates."""
    return get_latest_load(mailing_list, run.day).select(mailing_list_layout())


def campaign_customer_snapshot(customers: DataFrame, run: RunTime) -> DataFrame:
    """Return the customer export records for the run date, including duplicates."""
    return get_latest_load(customers, run.day).select(
        campaign_customer_layout(run.stamp)
    )


def export_mailing_list(
    spark: SparkSession,
    data_dir: str,
    run: RunTime = DEFAULT_RUN_TIME,
    tenants: Tenants = None,
) -> DataFrame:
    """Return the mailing list members from each tenant's latest load on the run date."""
    return mailing_list_snapshot(
        read_table(spark, data_dir, "mailing_list", tenants), run
    )


def export_campaign_customers(
    spark: SparkSession,
    data_dir: str,
    run: RunTime = DEFAULT_RUN_TIME,
    tenants: Tenants = None,
) -> DataFrame:
    """Return customers and their campaign flags from each tenant's latest load on the run date."""
    customers = read_table(spark, data_dir, "campaign_customers", tenants)
    return campaign_customer_snapshot(customers, run)
