"""Change feed between each tenant's run-date customer snapshot and its previous snapshot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.functions.dates import is_before_day, is_on_day
from sluiceway.functions.text import has_text
from sluiceway.operators.joins import join_by_size
from sluiceway.operators.loads import (
    filter_by_load_date,
    filter_loaded_rows,
    join_to_loads,
)
from sluiceway.schemas import CUSTOMER_KEY
from sluiceway.sources.tables import read_table
from sluiceway.workspace import checkpoint_eagerly


def compare_snapshots(customers_df: DataFrame, run: RunTime) -> DataFrame:
    """Return the added, removed and changed keys, with the names of the changed columns.

    A column has changed if its set of values for the key differs. Most customers are unchanged,
    which a 64-bit fingerprint detects without shuffling their columns. Only the rest are compared
    value by value. Fingerprints are compared only within a key, so the chance of a hash collision
    hiding a change is 2^-64 regardless of table size.
    """
    snapshots_df = _get_snapshot_pair_rows(customers_df, run)
    attributes = sorted(set(snapshots_df.columns) - {*CUSTOMER_KEY, "is_new"})
    diff_df = checkpoint_eagerly(_compare_fingerprints(snapshots_df, attributes))

    in_both = F.col("change_type").isNull()
    candidates_df = join_by_size(
        snapshots_df, diff_df.filter(in_both), CUSTOMER_KEY, "left_semi"
    )
    changed_df = _compare_values(candidates_df, attributes).withColumn(
        "change_type", F.lit("changed")
    )
    return diff_df.filter(~in_both).unionByName(changed_df, allowMissingColumns=True)


def _get_snapshot_pair_rows(customers_df: DataFrame, run: RunTime) -> DataFrame:
    """Return both snapshots' keyed rows, flagged ``is_new``, for tenants with a run-date load."""
    load_time = F.col("load_date_time")
    loads_df = (
        filter_loaded_rows(filter_by_load_date(customers_df, date.min, run.day))
        .groupBy("fi_id")
        .agg(
            F.max(F.when(is_before_day("load_date_time", run.day), load_time)).alias(
                "old_load"
            ),
            F.max(F.when(is_on_day("load_date_time", run.day), load_time)).alias(
                "new_load"
            ),
        )
        .filter(F.col("new_load").isNotNull())
        .select(
            "fi_id", F.explode(F.array("old_load", "new_load")).alias("load_date_time")
        )
    )
    return (
        join_to_loads(customers_df.filter(has_text("customer_key")), loads_df)
        .withColumn("is_new", is_on_day("load_date_time", run.day))
        .drop("load_date_time")
    )


def _compare_fingerprints(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return ``added`` and ``removed`` keys, plus keys whose rows differ (null ``change_type``)."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    fingerprint = F.xxhash64(*attributes, *map(F.isnull, attributes))
    change_type = F.when(F.every("is_new"), "added").when(~F.some("is_new"), "removed")
    return (
        df.withColumn("fingerprint", fingerprint)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            change_type.alias("change_type"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("has_unequal_rows"),
        )
        .filter(F.col("change_type").isNotNull() | F.col("has_unequal_rows"))
        .drop("has_unequal_rows")
    )


def _compare_values(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return each key's ``changed_columns``: those with a value found in only one snapshot."""
    values = F.array(*attributes).cast("array<string>")
    column_names = F.collect_set(F.lit(list(attributes))[F.col("position")])
    return (
        df.select(
            *CUSTOMER_KEY, "is_new", F.posexplode(values).alias("position", "value")
        )
        .groupBy(*CUSTOMER_KEY, "position", "value")
        .agg((F.min("is_new") == F.max("is_new")).alias("on_one_side"))
        .filter("on_one_side")
        .groupBy(*CUSTOMER_KEY)
        .agg(F.array_join(F.sort_array(column_names), ",").alias("changed_columns"))
    )


def campaign_customer_changes(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return customers added, removed or changed between the previous and run-date snapshots."""
    return compare_snapshots(read_table(spark, data_dir, "campaign_customers"), run)
