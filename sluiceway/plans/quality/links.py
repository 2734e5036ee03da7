"""Data quality checks for orphaned and many-to-many links between prospects and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import has_text
from sluiceway.operators.joins import join_salted
from sluiceway.schemas import CUSTOMER_KEY, PROSPECT_KEY
from sluiceway.sources.tables import read_tables
from sluiceway.workspace import checkpoint_eagerly


def _summarize_link_keys(
    links: DataFrame, records: DataFrame, key: str, other_key: str
) -> DataFrame:
    """Return each linked key with its ``partners`` count and whether it is ``found`` in ``records``."""
    link_keys = links.select("fi_id", key, has_text(other_key).alias("has_partner"))
    return (
        link_keys.unionByName(records.select("fi_id", key), allowMissingColumns=True)
        .filter(has_text(key))
        .groupBy("fi_id", key)
        .agg(
            F.bool_or(F.col("has_partner").isNull()).alias("found"),
            F.count_if("has_partner").alias("partners"),
            F.count("has_partner").alias("links"),
        )
        .filter(F.col("links") > 0)
        .drop("links")
    )


def check_links(
    mapping: DataFrame, prospects: DataFrame, customers: DataFrame
) -> DataFrame:
    """Check the referential integrity and cardinality of each distinct link.

    Blank keys are reported as not found, with a count of zero. Each side is aggregated by key and
    joined back with a salted join, because catch-all customers cause skew.
    """
    grouped_links = mapping.groupBy("fi_id", "prospect_key", "customer_key")
    links = checkpoint_eagerly(grouped_links.agg(F.count("*").alias("copies")))
    prospect_stats = _summarize_link_keys(
        links, prospects, "prospect_key", "customer_key"
    ).withColumnsRenamed(
        {"found": "prospect_found", "partners": "customers_of_prospect"}
    )
    customer_stats = _summarize_link_keys(
        links, customers, "customer_key", "prospect_key"
    ).withColumnsRenamed(
        {"found": "customer_found", "partners": "prospects_of_customer"}
    )
    checked_links = join_salted(links, prospect_stats, PROSPECT_KEY, "left")
    checked_links = join_salted(checked_links, customer_stats, CUSTOMER_KEY, "left")
    blank_key_defaults = {
        "prospect_found": False,
        "customer_found": False,
        "customers_of_prospect": 0,
        "prospects_of_customer": 0,
    }
    return checked_links.fillna(blank_key_defaults).select(
        *links.columns, *blank_key_defaults
    )


def audit_mapping_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct link with an existence flag and a link count for each side."""
    return check_links(
        *read_tables(
            spark,
            data_dir,
            "prospect_customer_mapping",
            "prospects",
            "vendor_customers",
        )
    )
