"""Cluster the keys and person IDs that co-occur in source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import text_or_null
from sluiceway.operators.components import connected_components
from sluiceway.sources.tables import read_tables

ID_TYPES = {
    "prospect_key": "prospect",
    "customer_key": "customer",
    "master_person_id": "person",
}


def _build_edges(df: DataFrame, *id_columns: str) -> DataFrame:
    """Build an edge between each row's two identifiers, or a self-loop if only one is present."""
    src, dst = (
        F.concat(F.lit(f"{ID_TYPES[name]}:"), text_or_null(name)) for name in id_columns
    )
    edges = df.select(
        "fi_id", F.coalesce(src, dst).alias("a"), F.coalesce(dst, src).alias("b")
    )
    return edges.filter(F.col("a").isNotNull())


def cluster_identifiers(
    prospects: DataFrame, customers: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Group each tenant's non-blank identifiers into connected components.

    ``cluster_id`` is the cluster's minimum ``id_type:id_value``, so it is deterministic.
    """
    edges = (
        _build_edges(prospects, "prospect_key", "master_person_id")
        .unionByName(_build_edges(customers, "customer_key", "master_person_id"))
        .unionByName(_build_edges(mapping, "prospect_key", "customer_key"))
    )
    id_parts = F.split("node", ":", 2)
    return connected_components(edges).select(
        "fi_id",
        id_parts[0].alias("id_type"),
        id_parts[1].alias("id_value"),
        F.col("component").alias("cluster_id"),
        F.col("size").alias("cluster_size"),
    )


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each identifier with its cluster. Unusually large clusters indicate over-merging."""
    return cluster_identifiers(
        *read_tables(
            spark,
            data_dir,
            "prospects",
            "vendor_customers",
            "prospect_customer_mapping",
        )
    )
