"""Reconcile the archive against the current source data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.functions.dates import format_timestamp
from sluiceway.operators.grouping import max_row_per_key
from sluiceway.operators.loads import load_date
from sluiceway.plans.campaigns.history import count_loads
from sluiceway.plans.delivery import outcomes
from sluiceway.plans.delivery.publishing import MAILING_LISTS, extract_tenant_id
from sluiceway.plans.delivery.requests import route_export_requests
from sluiceway.plans.exports.registry import EXPORTS, TenantSnapshot
from sluiceway.plans.exports.snapshots import export_mailing_list
from sluiceway.sources.delivered import DeliveredFiles
from sluiceway.sources.tables import read_table

SNAPSHOT_EXPORTS = {
    name: export.table
    for name, export in EXPORTS.items()
    if isinstance(export, TenantSnapshot)
}


def compare_with_archive(
    expected: DataFrame, archived: DeliveredFiles, columns: Sequence[str]
) -> DataFrame:
    """Compare archived and expected rows on ``columns`` for each tenant with an expected snapshot.

    Duplicates are counted, and null equals the empty string because the file format cannot
    distinguish them. Malformed records count as extra rows. Both sides are counted in a single
    aggregation to avoid a join.
    """
    archived_records = archived.records.select(
        extract_tenant_id(F.col("file")).alias("fi_id"),
        "fields",
        F.lit(False).alias("is_due"),
    )
    expected_records = expected.select(
        "fi_id", F.struct("*").alias("fields"), F.lit(True).alias("is_due")
    )

    fields = F.col("fields")
    is_expected = F.col("is_due")
    comparison_keys = [
        F.coalesce(fields[name].cast("string"), F.lit("")) for name in columns
    ]
    load_time = fields["load_date_time"]
    record_counts = (
        archived_records.unionByName(expected_records)
        .groupBy("fi_id", fields.isNull(), *comparison_keys)
        .agg(
            F.count_if(~is_expected).alias("archived"),
            F.count_if(is_expected).alias("expected"),
            F.min(load_time).alias("first_load"),
            F.max(load_time).alias("last_load"),
            F.count_if(load_time.isNull()).alias("without_load"),
        )
    )

    count_diff = F.col("archived") - F.col("expected")
    # A file is current if both sides share one load timestamp, at the files' one-second precision.
    is_same_load = format_timestamp(F.min("first_load")) == format_timestamp(
        F.max("last_load")
    )
    file_has_load_time = F.sum("without_load") < F.sum("archived")
    status = (
        F.when(F.sum("archived") == 0, "missing")
        .when(is_same_load & file_has_load_time, "current")
        .otherwise("stale")
    )
    return (
        record_counts.groupBy("fi_id")
        .agg(
            status.alias("status"),
            F.sum("archived").alias("archived_rows"),
            F.sum("expected").alias("expected_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("extra_rows"),
        )
        .filter(F.col("expected_rows") > 0)
    )


def find_unannounced_loads(
    tables: Mapping[str, DataFrame], routed_steps: DataFrame
) -> DataFrame:
    """Return the latest load per table, tenant and day if no request followed it that day.

    ``last_request_at`` is the day's last request for the table, if there was one before the load.
    """
    daily_key = ("source_table", "fi_id", "load_date")
    loads = count_loads(tables).withColumn("load_date", load_date())
    table_by_query = F.create_map(
        *[F.lit(name) for pair in SNAPSHOT_EXPORTS.items() for name in pair]
    )
    last_requests = (
        routed_steps.filter(F.col("status") == outcomes.ROUTED)
        .groupBy(
            table_by_query[F.col("query_name")].alias("source_table"),
            "fi_id",
            F.col("received_at").cast("date").alias("load_date"),
        )
        .agg(F.max("received_at").alias("last_request_at"))
    )
    requested_at = F.col("last_request_at")
    return (
        max_row_per_key(loads, daily_key, ["load_date_time", "row_count"])
        .join(last_requests, list(daily_key), "left")
        .filter(requested_at.isNull() | (requested_at < F.col("load_date_time")))
    )


def reconcile_mailing_lists(
    spark: SparkSession, data_dir: str, archive: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Classify each tenant's mailing list file for the run date as current, stale or missing."""
    return compare_with_archive(
        export_mailing_list(spark, data_dir, run),
        MAILING_LISTS.read(spark, archive, run),
        ["customer_key", "list_name"],
    )


def unannounced_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot loads that event-driven exports miss because no event followed them."""
    tables = {
        table: read_table(spark, data_dir, table) for table in SNAPSHOT_EXPORTS.values()
    }
    return find_unannounced_loads(tables, route_export_requests(spark, data_dir))
