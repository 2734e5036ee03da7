"""Full-table extracts that conform source tables to their delivery layouts.

Each extract is a single projection with no filter or shuffle. The layouts take the file creation
time as a column, so that runs with different timestamps can share one scan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway import schemas
from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.functions.dates import format_date, year_month_or_null
from sluiceway.functions.identifiers import fallback_key, hashed_person_id
from sluiceway.operators.layout import conform_to_layout, layout_columns
from sluiceway.operators.tenants import Tenants
from sluiceway.sources.tables import read_table
from sluiceway.vendors import MAIN_VENDOR, SPARSE_VENDOR

_SPARSE_VENDOR_MISSING_COLUMNS = (
    "email_append_flag",
    "suffix",
    *schemas.MOVE_COLUMNS,
    *schemas.HOUSEHOLD_COLUMNS,
    *schemas.SCORING_COLUMNS,
)


def _lineage_columns(vendor: str, created_at: Column) -> dict[str, Column]:
    return {
        "vendor_name": F.lit(vendor),
        "load_date": format_date(F.col("data_load_date")),
        schemas.CREATED_AT: created_at,
    }


def prospect_layout(created_at: Column) -> list[Column | str]:
    """Return the prospect columns, truncating move date to month and load time to day."""
    return layout_columns(
        schemas.PROSPECT_FILE,
        move_date=year_month_or_null(F.col("move_date")),
        **_lineage_columns(MAIN_VENDOR, created_at),
    )


def sparse_prospect_layout(created_at: Column) -> list[Column | str]:
    """Return the sparse vendor's prospect columns, generating IDs only where they are null.

    Column order matches :func:`prospect_layout`, so consumers can load both vendors the same way.
    """
    return layout_columns(
        schemas.SPARSE_PROSPECT_FILE,
        prospect_key=fallback_key("prospect_key", F.col("fi_id"), "vendor_person_id"),
        master_person_id=hashed_person_id("master_person_id", "vendor_person_id"),
        **dict.fromkeys(_SPARSE_VENDOR_MISSING_COLUMNS),
        **_lineage_columns(SPARSE_VENDOR, created_at),
    )


def vendor_customer_layout(created_at: Column) -> list[Column | str]:
    """Return the name, address and move columns, with dates formatted as for prospects."""
    return layout_columns(
        schemas.VENDOR_CUSTOMER_FILE,
        move_date=year_month_or_null(F.col("move_date")),
        **_lineage_columns(MAIN_VENDOR, created_at),
    )


def mapping_layout(created_at: Column) -> list[Column | str]:
    """Return both keys and the tenant ID unchanged, without checking referential integrity."""
    return layout_columns(
        schemas.MAPPING_FILE, **_lineage_columns(MAIN_VENDOR, created_at)
    )


def export_prospects(
    spark: SparkSession,
    data_dir: str,
    run: RunTime = DEFAULT_RUN_TIME,
    tenants: Tenants = None,
) -> DataFrame:
    """Return the main vendor's prospects in the 46-column prospect layout."""
    return read_table(spark, data_dir, "prospects", tenants).select(
        prospect_layout(run.stamp)
    )


def export_sparse_prospects(
    spark: SparkSession,
    data_dir: str,
    run: RunTime = DEFAULT_RUN_TIME,
    tenants: Tenants = None,
) -> DataFrame:
    """Return the sparse vendor's prospects, padded to the same 46 columns, with null IDs filled."""
    prospects = read_table(spark, data_dir, "sparse_prospects", tenants)
    return prospects.select(sparse_prospect_layout(run.stamp))


def export_vendor_customers(
    spark: SparkSession,
    data_dir: str,
    run: RunTime = DEFAULT_RUN_TIME,
    tenants: Tenants = None,
) -> DataFrame:
    """Return the customers enriched by the main vendor, in their 26-column layout."""
    customers = read_table(spark, data_dir, "vendor_customers", tenants)
    return customers.select(vendor_customer_layout(run.stamp))


def export_prospect_customer_mapping(
    spark: SparkSession,
    data_dir: str,
    run: RunTime = DEFAULT_RUN_TIME,
    tenants: Tenants = None,
) -> DataFrame:
    """Return the stored mapping from converted prospects to customers."""
    mapping = read_table(spark, data_dir, "prospect_customer_mapping", tenants)
    return mapping.select(mapping_layout(run.stamp))


def export_feature_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feature signups for all tenants, including deleted signups."""
    return conform_to_layout(
        read_table(spark, data_dir, "feature_signup"), schemas.FEATURE_SIGNUP_FILE
    )
