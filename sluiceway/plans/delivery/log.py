"""Persistent log of request outcomes, used for alerting and for selecting requests to retry."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.functions.dates import day_literal
from sluiceway.plans.delivery import outcomes
from sluiceway.sinks.merged import MergedTable

# A log supports one writer at a time, so batch and streaming runs use separate archive directories.
BATCH_FOLDER = "_runs"
STREAM_FOLDER = "_requests"

_ADDED_COLUMNS_SCHEMA = "reason string, alert string, attempt int, received_on date"


@dataclass(frozen=True)
class OutcomeLog:
    """A log of every attempt at every step. Rows for failed steps include a JSON ``alert``.

    ``attempt`` is the log's 1-based run or batch number. Each attempt is written atomically.
    """

    spark: SparkSession
    path: str

    def append(
        self, step_outcomes: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Append outcomes and return the stored rows. Replaying a ``batch_id`` is idempotent."""
        table = self._table()
        batch_id = table.next_batch() if batch_id is None else batch_id
        log_columns = {
            "alert": F.when(F.col("reason").isNotNull(), outcomes.build_alert()),
            "attempt": F.lit(batch_id + 1),
            "received_on": F.col("received_at").cast("date"),
        }
        table.merge(step_outcomes.withColumns(log_columns), batch_id)
        return self.read().filter(F.col("attempt") == batch_id + 1)

    def read(self, since: date | None = None) -> DataFrame:
        """Return all attempts, optionally limited to requests received on or after ``since``."""
        attempts = self._table().read()
        return (
            attempts.filter(F.col("received_on") >= day_literal(since))
            if since
            else attempts
        )

    def latest(self, since: date | None = None) -> DataFrame:
        """Return the latest attempt for each request."""
        latest_attempt = F.max("attempt").over(Window.partitionBy("request_id"))
        attempts = self.read(since).withColumn("newest", latest_attempt)
        return attempts.filter(F.col("attempt") == F.col("newest")).drop("newest")

    def failures(self) -> DataFrame:
        """Return the failed step of each request whose latest attempt failed."""
        return self.latest().filter(F.col("reason").isNotNull())

    def alerts(self) -> DataFrame:
        """Return the tenant, export key and failure reason for each failed request.

        ``failed_step`` is null if the request was rejected before any step started.
        """
        return self.failures().select(
            "request_id",
            "received_at",
            F.col("requested_fi_id").alias("tenant"),
            F.col("export_key").alias("request_key"),
            "reason",
            F.when(
                ~F.col("reason").isin(*outcomes.REJECTION_REASONS), F.col("step")
            ).alias("failed_step"),
            F.get_json_object("alert", "$.Alarm").alias("alarm"),
            "message",
        )

    def _table(self) -> MergedTable:
        schema = StructType(
            [*outcomes.OUTCOME_SCHEMA, *StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)]
        )
        return MergedTable(
            self.spark, f"{self.path}/outcomes", schema, sort_by=["received_on"]
        )


def stored_alerts(spark: SparkSession, data_dir: str, archive: str) -> DataFrame:
    """Read unresolved failures from an archive's logs without processing any requests."""
    logs = [
        OutcomeLog(spark, f"{archive}/{folder}")
        for folder in (BATCH_FOLDER, STREAM_FOLDER)
    ]
    return logs[0].alerts().union(logs[1].alerts())
