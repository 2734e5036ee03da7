"""Prospect-to-branch distance statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.plans.prospects.vendors import PROSPECT_TABLES, union_vendor_prospects
from sluiceway.sources.tables import read_tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each branch's quantiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000


def distance_quantiles(prospects: DataFrame, sparse_prospects: DataFrame) -> DataFrame:
    """Approximate distance quantiles with one mergeable sketch per branch (no interpolation)."""
    sketch = F.percentile_approx(
        "distance_to_branch", list(QUANTILES.values()), SKETCH_ACCURACY
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        union_vendor_prospects(prospects, sparse_prospects)
        .filter(F.col("distance_to_branch").isNotNull())
        .groupBy("fi_id", "branch_id")
        .agg(F.count("*").alias("prospect_rows"), sketch.alias("quantiles"))
        .select("fi_id", "branch_id", "prospect_rows", *quantiles)
    )


def approx_branch_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper quantiles of prospect distance per branch, across vendors."""
    return distance_quantiles(*read_tables(spark, data_dir, *PROSPECT_TABLES))
