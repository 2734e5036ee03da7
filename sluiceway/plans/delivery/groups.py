"""Run exports by key without waiting for events. These runs read tables with no as-of cutoff."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.operators.tenants import Tenants, normalize_tenant_ids
from sluiceway.plans.delivery import outcomes
from sluiceway.plans.delivery.log import BATCH_FOLDER, OutcomeLog
from sluiceway.plans.delivery.requests import Deployment, is_per_tenant, route_requests
from sluiceway.plans.delivery.serving import Exporter
from sluiceway.plans.exports.registry import get_tenant_source_tables
from sluiceway.sources.origins import FolderSource, TableSource
from sluiceway.sources.tables import read_table
from sluiceway.workspace import new_output_path


def run_exports(
    catalog_df: DataFrame,
    exporter: Exporter,
    run: RunTime,
    export_key: str | None = None,
    tenants: Tenants = None,
    deployment: Deployment = Deployment(),
) -> DataFrame:
    """Run exports and log their outcomes. Defaults to all keys and all tenants in the source."""
    spark = catalog_df.sparkSession
    steps_df = (
        catalog_df
        if export_key is None
        else catalog_df.filter(F.col("export_key") == export_key)
    )
    # Safe to collect: the catalog is configuration, with a row per export regardless of data size.
    steps = steps_df.select(
        "export_key", "query_name", is_per_tenant().alias("per_tenant")
    ).collect()
    tenant_keys = {step.export_key for step in steps if step.per_tenant}
    other_keys = (
        {export_key, *(step.export_key for step in steps)} - tenant_keys - {None}
    )

    def explode_keys(keys: set[str]) -> Column:
        return F.explode(F.lit(sorted(keys)).cast("array<string>")).alias("export_key")

    if tenants is None and tenant_keys:
        query_names = [step.query_name for step in steps if step.per_tenant]
        tables = get_tenant_source_tables(
            query_names, exporter.exports, exporter.statements
        )
        tenants_df = exporter.origin.tenants(spark, tables)
    else:
        tenants_df = spark.createDataFrame(
            [(fi_id,) for fi_id in normalize_tenant_ids(tenants) or ()], "fi_id bigint"
        )
    requests_df = (
        tenants_df.select(
            F.col("fi_id").cast("string").alias("requested_fi_id"),
            explode_keys(tenant_keys),
        )
        .unionByName(
            spark.range(1).select(explode_keys(other_keys)), allowMissingColumns=True
        )
        .withColumn(
            "request_id", F.xxhash64(run.stamp, "export_key", "requested_fi_id")
        )
    )
    return _process_requests(run, requests_df, catalog_df, exporter, deployment)


def retry_failed_requests(
    catalog_df: DataFrame,
    exporter: Exporter,
    run: RunTime,
    deployment: Deployment = Deployment(),
) -> DataFrame:
    """Retry, from their first step, requests whose last attempt had a source or write failure."""
    failures_df = get_run_log(catalog_df.sparkSession, exporter.archive).failures()
    retryable_df = failures_df.filter(
        F.col("reason").isin(*outcomes.TRANSIENT_FAILURE_REASONS)
    )
    retryable_df = retryable_df.select("request_id", "requested_fi_id", "export_key")
    return _process_requests(run, retryable_df, catalog_df, exporter, deployment)


def get_run_log(spark: SparkSession, archive: str) -> OutcomeLog:
    return OutcomeLog(spark, f"{archive}/{BATCH_FOLDER}")


def _process_requests(
    run: RunTime,
    requests_df: DataFrame,
    catalog_df: DataFrame,
    exporter: Exporter,
    deployment: Deployment,
) -> DataFrame:
    event_columns = {
        "received_at": run.stamp,
        "event_type": F.lit("scheduled"),
        "payload": F.lit(None).cast("string"),
    }
    routed_df = route_requests(
        requests_df.withColumns(event_columns), catalog_df, deployment
    )
    log_df = get_run_log(catalog_df.sparkSession, exporter.archive).append(
        exporter.serve(routed_df)
    )
    return log_df.select(outcomes.OUTCOME_SCHEMA.names).drop(
        "request_id", "received_at"
    )


def export_group(
    spark: SparkSession,
    data_dir: str,
    run: RunTime = DEFAULT_RUN_TIME,
    export_key: str | None = None,
    tenants: Tenants = None,
    output_dir: str | None = None,
    deployment: Deployment = Deployment(),
    origin: TableSource | None = None,
    statements: str | None = None,
) -> DataFrame:
    """Run exports for the given key and tenants (all by default) and return each step's outcome."""
    archive = output_dir or new_output_path(spark, "archive")
    exporter = Exporter(
        origin or FolderSource(data_dir), archive, statements=statements
    )
    catalog_df = read_table(spark, data_dir, "export_catalog")
    return run_exports(catalog_df, exporter, run, export_key, tenants, deployment)


def retry_deliveries(
    spark: SparkSession,
    data_dir: str,
    archive: str,
    run: RunTime = DEFAULT_RUN_TIME,
    deployment: Deployment = Deployment(),
    origin: TableSource | None = None,
    statements: str | None = None,
) -> DataFrame:
    """After an outage, retry only the tenants and export keys that the log shows as failed."""
    exporter = Exporter(
        origin or FolderSource(data_dir), archive, statements=statements
    )
    return retry_failed_requests(
        read_table(spark, data_dir, "export_catalog"), exporter, run, deployment
    )
