"""Incrementally track the latest load per tenant and day from a stream of snapshot rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sluiceway.operators.loads import load_date, filter_loaded_rows
from sluiceway.sinks.merged import MergedTable
from sluiceway.sources.tables import stream_table
from sluiceway.streaming.batches import start_foreach_batch
from sluiceway.workspace import new_output_path

_SCHEMA = (
    "fi_id bigint, load_date date, load_date_time timestamp_ntz, "
    "row_count bigint, superseded_rows bigint"
)


def latest_loads_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table of latest load time, row count and superseded rows per tenant and day."""
    return MergedTable(
        spark, f"{path}/latest_loads", StructType.fromDDL(_SCHEMA), _merge_load_counts
    )


def _merge_load_counts(counts: DataFrame) -> DataFrame:
    """Total the latest load per tenant and day, counting rows from earlier loads as superseded."""
    group_keys = ("fi_id", "load_date")
    load_counts = counts.groupBy(*group_keys, "load_date_time").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("superseded_rows").alias("superseded_rows"),
    )
    latest_row_count = F.max_by("row_count", "load_date_time")
    return load_counts.groupBy(*group_keys).agg(
        F.max("load_date_time").alias("load_date_time"),
        latest_row_count.alias("row_count"),
        (F.sum("superseded_rows") + F.sum("row_count") - latest_row_count).alias(
            "superseded_rows"
        ),
    )


def track_latest_loads(
    snapshots: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains :func:`latest_loads_table` from snapshot rows.

    Late-arriving rows count toward their own load; an older load never replaces a newer one.
    """
    counts = filter_loaded_rows(snapshots).select(
        "fi_id",
        load_date(),
        "load_date_time",
        F.lit(1).alias("row_count"),
        F.lit(0).alias("superseded_rows"),
    )
    return start_foreach_batch(
        counts, path, latest_loads_table(snapshots.sparkSession, path).merge, every
    )


def stream_latest_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new mailing list rows and return the latest load per tenant and day."""
    path = output_dir or new_output_path(spark, "latest-loads")
    track_latest_loads(
        stream_table(spark, data_dir, "mailing_list"), path
    ).awaitTermination()
    return latest_loads_table(spark, path).read()
