"""Audience counts per campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.functions.text import text_or_null
from sluiceway.operators.loads import get_latest_load
from sluiceway.schemas import CAMPAIGN_COLUMNS
from sluiceway.sources.tables import read_table

# Values that mark a campaign flag as enabled.
ENABLED_VALUES = ("1", "Y")


def count_audiences(customers_df: DataFrame, run: RunTime) -> DataFrame:
    """Count distinct customers per campaign for each tenant with a load on the run date.

    A customer is in the audience if any of their rows has the campaign flag enabled, and can be
    emailed if that same row has an email address. Flags are packed into a bitmask for the shuffle
    and exploded into rows only after aggregation.
    """
    campaign_bitmask = sum(
        F.when(F.col(campaign).isin(*ENABLED_VALUES), 1 << bit).otherwise(0)
        for bit, campaign in enumerate(CAMPAIGN_COLUMNS)
    )
    # Rows without a key form one group that is not counted but keeps its tenant in the output.
    per_customer_df = (
        get_latest_load(customers_df, run.day)
        .withColumn("customer", text_or_null("customer_key"))
        .withColumn("switches", F.when(F.col("customer").isNotNull(), campaign_bitmask))
        .groupBy("fi_id", "customer")
        .agg(
            F.bit_or("switches").alias("audience"),
            F.bit_or(F.when(F.col("email").contains("@"), F.col("switches"))).alias(
                "by_email"
            ),
        )
    )
    campaign_counts = [
        F.struct(
            F.lit(campaign).alias("campaign"),
            F.count("customer").alias("customer_count"),
            F.count_if(F.bit_get("audience", F.lit(bit)) == 1).alias("audience_count"),
            F.count_if(F.bit_get("by_email", F.lit(bit)) == 1).alias("email_count"),
        )
        for bit, campaign in enumerate(CAMPAIGN_COLUMNS)
    ]
    return (
        per_customer_df.groupBy("fi_id")
        .agg(F.array(*campaign_counts).alias("campaigns"))
        .select("fi_id", F.inline("campaigns"))
    )


def campaign_audience_counts(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count each campaign's audience on the run date, in total and with an email address."""
    return count_audiences(read_table(spark, data_dir, "campaign_customers"), run)
