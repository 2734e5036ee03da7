"""Process export events. Each request reads the rows loaded as of the time it was received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.operators.joins import join_lookup
from sluiceway.plans.delivery import outcomes
from sluiceway.plans.delivery.log import BATCH_FOLDER, OutcomeLog
from sluiceway.plans.delivery.requests import (
    Deployment,
    decode_requests,
    route_requests,
)
from sluiceway.plans.delivery.serving import Exporter
from sluiceway.sources.origins import FolderSource, TableSource
from sluiceway.sources.tables import read_tables
from sluiceway.workspace import new_output_path


def process_and_log_events(
    events_df: DataFrame,
    catalog_df: DataFrame,
    exporter: Exporter,
    log: OutcomeLog,
    deployment: Deployment = Deployment(),
    batch_id: int | None = None,
) -> None:
    """Process events that have no final outcome in the log, and append their outcomes to it.

    An outcome is final if the request succeeded or failed for a non-retryable reason. Any other
    request is retried when its event is redelivered.
    """
    (min_date,) = events_df.agg(F.min(F.col("received_at").cast("date"))).first()
    if min_date is None:
        return
    is_final = F.col("reason").isNull() | F.col("reason").isin(
        *outcomes.NON_RETRYABLE_REASONS
    )
    status_df = (
        log.latest(min_date)
        .groupBy("request_id")
        .agg(F.every(is_final).alias("is_final"))
    )
    pending_df = decode_requests(events_df).join(
        status_df.filter("is_final"), "request_id", "left_anti"
    )
    routed_df = _prevent_backdating(
        route_requests(pending_df, catalog_df, deployment), log.read(min_date)
    )
    log.append(exporter.serve(routed_df, as_of_request=True), batch_id)


def _prevent_backdating(routed_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Advance a late request's run time to that of any newer request that wrote the same file."""
    last_writes_df = (
        log_df.filter(F.col("status") == outcomes.SUCCESS)
        .groupBy("bucket", "path")
        .agg(F.max("received_at").alias("written_at"))
    )
    return (
        join_lookup(routed_df, last_writes_df, ["bucket", "path"], "left")
        .withColumn("run_at", F.greatest("run_at", "written_at"))
        .drop("written_at")
    )


def export_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deployment: Deployment = Deployment(),
    origin: TableSource | None = None,
    statements: str | None = None,
) -> DataFrame:
    """Process stored export events into the archive at ``output_dir`` and return their outcomes."""
    archive = output_dir or new_output_path(spark, "archive")
    exporter = Exporter(
        origin or FolderSource(data_dir), archive, statements=statements
    )
    log = OutcomeLog(spark, f"{archive}/{BATCH_FOLDER}")
    events_df, catalog_df = read_tables(
        spark, data_dir, "export_requests", "export_catalog"
    )
    process_and_log_events(events_df, catalog_df, exporter, log, deployment)
    return log.latest().select(outcomes.OUTCOME_SCHEMA.names)


def export_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deployment: Deployment = Deployment(),
    origin: TableSource | None = None,
    statements: str | None = None,
) -> DataFrame:
    """Return each failed request's logged JSON alert. Process events only if the log is empty."""
    archive = output_dir or new_output_path(spark, "archive")
    log = OutcomeLog(spark, f"{archive}/{BATCH_FOLDER}")
    if log.read().isEmpty():
        export_outcomes(spark, data_dir, archive, deployment, origin, statements)
    return log.failures().select("request_id", "received_at", "status", "alert")
