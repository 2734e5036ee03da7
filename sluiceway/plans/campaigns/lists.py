"""Mailing list reports: current recipients, membership turnover and cumulative reach."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.functions.text import has_text
from sluiceway.operators.grouping import max_row_per_key
from sluiceway.operators.loads import (
    get_daily_latest_loads,
    get_latest_load,
    join_to_loads,
)
from sluiceway.plans.exports.snapshots import mailing_list_snapshot
from sluiceway.schemas import CUSTOMER_KEY
from sluiceway.sources.tables import read_table, read_tables

_CONTACT_COLUMNS = ("full_name", "email", "address_1", "city", "state", "zipcode")
# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def _filter_valid_memberships(mailing_list_df: DataFrame) -> DataFrame:
    has_list_key = F.col("fi_id").isNotNull() & F.col("list_id").isNotNull()
    return mailing_list_df.filter(has_list_key & has_text("customer_key"))


def attach_contacts(
    mailing_list_df: DataFrame, customers_df: DataFrame, run: RunTime
) -> DataFrame:
    """Left join distinct list members to customers, using only run-date snapshots.

    ``matched`` flags members found in the customer snapshot. Duplicate customers resolve to the
    greatest row by contact columns. Both sides are deduplicated before the join, so each key has
    one row per list name.
    """
    members_df = (
        mailing_list_snapshot(mailing_list_df, run)
        .filter(has_text("customer_key"))
        .select("fi_id", "list_name", "customer_key")
        .distinct()
    )
    contacts_df = max_row_per_key(
        get_latest_load(customers_df, run.day), CUSTOMER_KEY, _CONTACT_COLUMNS
    )
    return (
        members_df.join(
            contacts_df.withColumn("matched", F.lit(True)), list(CUSTOMER_KEY), "left"
        )
        .fillna({"matched": False})
        .select(*members_df.columns, "matched", *_CONTACT_COLUMNS)
    )


def measure_turnover(mailing_list_df: DataFrame) -> DataFrame:
    """Count members added and removed between each tenant's successive daily snapshots.

    Each membership is exploded into a current row for its own snapshot and a previous row for the
    next. A single aggregation then compares the two, avoiding a self-join or window over members.
    """
    next_date = F.lead("load_date").over(
        Window.partitionBy("fi_id").orderBy("load_date")
    )
    snapshots_df = get_daily_latest_loads(mailing_list_df).withColumn(
        "next_date", next_date
    )
    exploded_dates = F.posexplode(F.array("load_date", "next_date")).alias(
        "age", "snapshot_date"
    )
    is_member = F.col("is_member")
    was_member = F.col("was_member")
    return (
        join_to_loads(_filter_valid_memberships(mailing_list_df), snapshots_df)
        .select("fi_id", "list_id", "customer_key", exploded_dates)
        .filter(F.col("snapshot_date").isNotNull())
        .groupBy("fi_id", "snapshot_date", "list_id", "customer_key")
        .agg(
            (F.min("age") == 0).alias("is_member"),
            (F.max("age") == 1).alias("was_member"),
        )
        .groupBy("fi_id", "snapshot_date", "list_id")
        .agg(
            F.count_if(is_member).alias("member_count"),
            F.count_if(is_member & ~was_member).alias("added_count"),
            F.count_if(~is_member).alias("removed_count"),
        )
    )


def estimate_reach(mailing_list_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per list, with tenant totals under a null ``list_id``.

    Only HyperLogLog sketches are shuffled. A tenant's total is the union of its lists' sketches.
    """
    per_list_df = (
        _filter_valid_memberships(mailing_list_df)
        .groupBy("fi_id", "list_id")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("customer_key", _SKETCH_BITS).alias("customers"),
        )
    )
    return (
        per_list_df.withColumn("list_id", F.explode(F.array("list_id", F.lit(None))))
        .groupBy("fi_id", "list_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customer_estimate"
            ),
        )
    )


def mailing_list_recipients(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return list members and their contact details on the run date, flagging unmatched members."""
    return attach_contacts(
        *read_tables(spark, data_dir, "mailing_list", "campaign_customers"), run
    )


def mailing_list_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers added to and removed from each list between successive exported snapshots."""
    return measure_turnover(read_table(spark, data_dir, "mailing_list"))


def approx_list_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customers reached per list and per tenant across all loads."""
    return estimate_reach(read_table(spark, data_dir, "mailing_list"))
