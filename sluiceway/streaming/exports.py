"""Streaming jobs that process export events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluiceway.plans.delivery import outcomes
from sluiceway.plans.delivery.events import process_and_log_events
from sluiceway.plans.delivery.log import STREAM_FOLDER, OutcomeLog
from sluiceway.plans.delivery.requests import Deployment
from sluiceway.plans.delivery.serving import Exporter
from sluiceway.sources.origins import FolderSource, TableSource
from sluiceway.sources.tables import read_table, stream_table
from sluiceway.streaming.batches import start_foreach_batch
from sluiceway.workspace import new_output_path


def serve_events(
    events: DataFrame,
    catalog: DataFrame,
    exporter: Exporter,
    path: str,
    deployment: Deployment = Deployment(),
    every: str | None = None,
) -> StreamingQuery:
    """Export the files requested in each micro-batch and log outcomes and alerts under ``path``.

    File writes are idempotent, so replaying a batch is safe. A redelivered event is skipped if it
    previously succeeded and retried if it failed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log = OutcomeLog(batch_df.sparkSession, path)
        process_and_log_events(batch_df, catalog, exporter, log, deployment, batch_id)

    return start_foreach_batch(events, path, process_batch, every)


def stream_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deployment: Deployment = Deployment(),
    origin: TableSource | None = None,
    statements: str | None = None,
) -> DataFrame:
    """Process new export events, write their files to the archive and return the outcome log."""
    archive_dir = output_dir or new_output_path(spark, "archive")
    path = f"{archive_dir}/{STREAM_FOLDER}"
    events = stream_table(spark, data_dir, "export_requests")
    catalog = read_table(spark, data_dir, "export_catalog")
    exporter = Exporter(
        origin or FolderSource(data_dir), archive_dir, statements=statements
    )
    serve_events(events, catalog, exporter, path, deployment).awaitTermination()
    return OutcomeLog(spark, path).latest().select(outcomes.OUTCOME_SCHEMA.names)


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deployment: Deployment = Deployment(),
    origin: TableSource | None = None,
    statements: str | None = None,
) -> DataFrame:
    """Process new export events and return the stored alert for each failed request."""
    archive_dir = output_dir or new_output_path(spark, "archive")
    stream_exports(spark, data_dir, archive_dir, deployment, origin, statements)
    return OutcomeLog(spark, f"{archive_dir}/{STREAM_FOLDER}").alerts().drop("message")
