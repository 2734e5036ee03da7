"""Prospect conversion and mailing eligibility reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.functions.text import has_text
from sluiceway.operators.grouping import max_row_per_key
from sluiceway.operators.joins import join_salted
from sluiceway.schemas import CUSTOMER_KEY, PROSPECT_KEY
from sluiceway.sources.tables import read_tables

DO_NOT_MAIL = "Y"


def filter_complete_links(mapping: DataFrame) -> DataFrame:
    """Return the mapping rows where both the prospect key and the customer key are non-blank."""
    complete_links = mapping.filter(has_text("prospect_key") & has_text("customer_key"))
    return complete_links.select("fi_id", "prospect_key", "customer_key")


def converted_prospects(mapping: DataFrame) -> DataFrame:
    """Return the distinct keys of prospects linked to a customer."""
    return filter_complete_links(mapping).select(*PROSPECT_KEY).distinct()


def conversion_by_decile(
    prospects: DataFrame, mapping: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count distinct prospects and those linked to a customer, per tenant and decile.

    The decile comes from the prospect's latest row. A link is confirmed if its customer exists.
    """
    customer_keys = (
        customers.select(*CUSTOMER_KEY).distinct().withColumn("is_known", F.lit(True))
    )
    linked_prospects = (
        join_salted(filter_complete_links(mapping), customer_keys, CUSTOMER_KEY, "left")
        .groupBy(*PROSPECT_KEY)
        .agg(F.bool_or(F.col("is_known").isNotNull()).alias("is_confirmed"))
    )
    valid_prospects = prospects.filter(has_text("prospect_key"))
    return (
        max_row_per_key(valid_prospects, PROSPECT_KEY, ["data_load_date", "decile"])
        .join(linked_prospects, list(PROSPECT_KEY), "left")
        .groupBy("fi_id", "decile")
        .agg(
            F.count("*").alias("prospect_count"),
            F.count("is_confirmed").alias("linked_count"),
            F.count_if("is_confirmed").alias("confirmed_count"),
        )
        .withColumn("conversion_rate", F.col("linked_count") / F.col("prospect_count"))
    )


def mailable_prospects(
    prospects: DataFrame, mapping: DataFrame, run: RunTime
) -> DataFrame:
    """Return each prospect's latest row if it is mailable, with no fallback to older rows."""
    latest_prospects = max_row_per_key(
        prospects.filter(has_text("prospect_key")),
        PROSPECT_KEY,
        [
            "data_load_date",
            "expiration_date",
            "drop_flag",
            "score",
            "branch_id",
            "email",
        ],
    )
    expiration_date = F.col("expiration_date")
    return (
        latest_prospects.filter(expiration_date.isNull() | (expiration_date >= run.day))
        .filter(~F.col("drop_flag").eqNullSafe(DO_NOT_MAIL))
        .join(converted_prospects(mapping), list(PROSPECT_KEY), "left_anti")
        .select(*PROSPECT_KEY, "branch_id", "email", "score", "expiration_date")
    )


def prospect_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prospect-to-customer conversion per tenant and vendor decile."""
    return conversion_by_decile(
        *read_tables(
            spark,
            data_dir,
            "prospects",
            "prospect_customer_mapping",
            "vendor_customers",
        )
    )


def unconverted_prospects(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return prospects eligible for mailing: not expired, not dropped and not yet customers."""
    prospects, mapping = read_tables(
        spark, data_dir, "prospects", "prospect_customer_mapping"
    )
    return mailable_prospects(prospects, mapping, run)
