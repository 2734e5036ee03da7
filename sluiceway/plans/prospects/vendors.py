"""Unified table of both vendors' prospects, with email overlap and key collision reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.identifiers import fallback_key
from sluiceway.functions.text import normalize_email, has_text, text_or_null
from sluiceway.operators.layout import conform_to_layout
from sluiceway.operators.tenants import Tenants, filter_by_tenants
from sluiceway.plans.exports.extracts import prospect_layout, sparse_prospect_layout
from sluiceway.schemas import PROSPECT_KEY, UNIFIED_PROSPECTS
from sluiceway.sinks.partitioned import replace_partitions
from sluiceway.sources.tables import read_table, read_tables
from sluiceway.workspace import new_output_path

PROSPECT_TABLES = ("prospects", "sparse_prospects")


def union_vendor_prospects(
    prospects: DataFrame, sparse_prospects: DataFrame
) -> DataFrame:
    """Union both prospect tables, adding an ``is_sparse`` flag to identify the source."""
    return prospects.withColumn("is_sparse", F.lit(False)).unionByName(
        sparse_prospects.withColumn("is_sparse", F.lit(True)), allowMissingColumns=True
    )


def unify_prospects(prospects: DataFrame, sparse_prospects: DataFrame) -> DataFrame:
    """Union both exports by name, as their age columns share a position but differ in meaning."""
    null_created_at = F.lit(None)
    exports = prospects.select(prospect_layout(null_created_at)).unionByName(
        sparse_prospects.select(sparse_prospect_layout(null_created_at)),
        allowMissingColumns=True,
    )
    return conform_to_layout(exports, UNIFIED_PROSPECTS)


def load_prospect_table(
    unified: DataFrame, path: str, tenants: Tenants = None, vendor: str | None = None
) -> DataFrame:
    """Overwrite the partitions for the given tenants and vendor (all by default).

    Partitions in scope are cleared even if there are no new rows for them.
    """

    def filter_to_scope(df: DataFrame) -> DataFrame:
        return filter_by_tenants(
            df.filter(F.col("vendor_name") == vendor) if vendor else df, tenants
        )

    return replace_partitions(
        filter_to_scope(unified), path, ["fi_id", "vendor_name"], filter_to_scope
    )


def measure_email_overlap(
    prospects: DataFrame, sparse_prospects: DataFrame
) -> DataFrame:
    """Count distinct emails by supplying vendor, ignoring case and surrounding spaces.

    ``overlap_share`` is the fraction supplied by both vendors, or null if a tenant has no emails.
    """
    # Rows without an email form one uncounted group, which keeps their tenant in the output.
    in_main, in_sparse = (
        F.col("address").isNotNull() & F.col(source) for source in ("main", "sparse")
    )
    total_emails = F.col("main_only") + F.col("sparse_only") + F.col("in_both")
    return (
        union_vendor_prospects(prospects, sparse_prospects)
        .groupBy("fi_id", normalize_email("email").alias("address"))
        .agg(
            F.bool_or(~F.col("is_sparse")).alias("main"),
            F.bool_or("is_sparse").alias("sparse"),
        )
        .groupBy("fi_id")
        .agg(
            F.count_if(in_main & ~in_sparse).alias("main_only"),
            F.count_if(in_sparse & ~in_main).alias("sparse_only"),
            F.count_if(in_main & in_sparse).alias("in_both"),
        )
        .withColumn("overlap_share", F.try_divide("in_both", total_emails))
    )


def find_key_collisions(prospects: DataFrame, sparse_prospects: DataFrame) -> DataFrame:
    """Find exported prospect keys that appear in more than one row.

    A ``vendor_ids`` count above one suggests different people sharing a key, rather than a
    redelivery of the same person.
    """
    is_sparse = F.col("is_sparse")
    key = F.col("prospect_key")
    key_with_fallback = fallback_key(key, F.col("fi_id"), "vendor_person_id")
    return (
        union_vendor_prospects(prospects, sparse_prospects)
        .select(
            "fi_id",
            F.when(is_sparse, key_with_fallback).otherwise(key).alias("prospect_key"),
            is_sparse,
            key.isNull().alias("was_filled"),
            text_or_null("vendor_person_id").alias("vendor_id"),
        )
        .filter(has_text("prospect_key"))
        .groupBy(*PROSPECT_KEY)
        .agg(
            F.count_if(~is_sparse).alias("main_rows"),
            F.count_if(is_sparse).alias("sparse_rows"),
            F.count_if("was_filled").alias("filled_rows"),
            F.count_distinct("vendor_id").alias("vendor_ids"),
        )
        .filter(F.col("main_rows") + F.col("sparse_rows") > 1)
    )


def unified_prospects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tenants: Tenants = None,
    vendor: str | None = None,
) -> DataFrame:
    """Load both vendors' prospect exports into one warehouse table and return that table."""
    tables = (read_table(spark, data_dir, name, tenants) for name in PROSPECT_TABLES)
    path = output_dir or new_output_path(spark, "prospects")
    return load_prospect_table(unify_prospects(*tables), path, tenants, vendor)


def vendor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the email addresses supplied by both vendors and by only one, per tenant."""
    return measure_email_overlap(*read_tables(spark, data_dir, *PROSPECT_TABLES))


def prospect_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, including fallback keys, across each tenant's prospect files."""
    return find_key_collisions(*read_tables(spark, data_dir, *PROSPECT_TABLES))
