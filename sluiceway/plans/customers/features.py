"""The product features that tenants are enrolled in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.functions.text import normalize_for_comparison, has_text
from sluiceway.sources.tables import read_table


def get_active_features(signups_df: DataFrame, run: RunTime) -> DataFrame:
    """Aggregate non-deleted enrolments that are active on the run date by tenant and feature.

    ``active_until`` is null if any of them is open-ended.
    """
    start_date = F.col("active_start_date")
    end_date = F.col("active_end_date")
    return (
        signups_df.filter(F.col("fi_id").isNotNull() & has_text("feature_name"))
        .filter(F.col("deleted_date").isNull())
        .filter((start_date <= run.day) & (end_date.isNull() | (end_date >= run.day)))
        .groupBy("fi_id", normalize_for_comparison("feature_name").alias("feature"))
        .agg(
            F.count("*").alias("enrolment_count"),
            F.min(start_date).alias("active_since"),
            F.when(F.every(end_date.isNotNull()), F.max(end_date)).alias(
                "active_until"
            ),
        )
    )


def active_feature_signups(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each tenant's active features on the run date."""
    return get_active_features(read_table(spark, data_dir, "feature_signup"), run)
