"""Purge prospect records with expired usage rights from the archive.

A partially expired file is replaced only once its replacement is fully written, so an interrupted
purge can safely be rerun. A fully expired file is only reported: this library never deletes archive
files and leaves that to someone authorized to do so.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.plans.delivery.publishing import (
    PROSPECTS,
    DailyFiles,
    relative_archive_path,
)
from sluiceway.sinks.archive import require_published, try_publish_records
from sluiceway.sources.delivered import parse_records
from sluiceway.sources.record_blocks import read_records
from sluiceway.workspace import materialize_to_parquet

UNTOUCHED = "untouched"
REWRITTEN = "rewritten"
TO_DELETE = "to_delete"
DAMAGED = "damaged"


def purge_expired(
    spark: SparkSession, archive: str, dataset: DailyFiles, run: RunTime
) -> DataFrame:
    """Remove records that expired before the run date and return one report row per file.

    ``action`` is ``untouched``, ``rewritten``, ``to_delete`` or ``damaged``. A damaged file has a
    malformed record, so it cannot be verified free of expired data and is left for manual review.
    Retained records are preserved byte for byte. ``byte_count`` is the size of the retained data.
    """
    files_df = materialize_to_parquet(dataset.list(spark, archive), "files")
    is_expired = (F.col("fields.expiration_date") < run.day).eqNullSafe(True)

    def read_parsed_records(listing_df: DataFrame) -> DataFrame:
        return parse_records(read_records(listing_df), dataset.layout)

    counts = read_parsed_records(files_df).groupBy(F.col("file").alias("path"))
    counts = counts.agg(
        F.count("*").alias("rows"),
        F.count_if(is_expired).alias("expired"),
        F.count("bad_record").alias("bad"),
    )
    action = (
        F.when(F.col("bad") > 0, DAMAGED)
        .when(F.col("expired") == 0, UNTOUCHED)
        .when(F.col("expired") < F.col("rows"), REWRITTEN)
        .otherwise(TO_DELETE)
    )
    file_stats_df = files_df.join(counts, "path", "left").fillna(0)
    plan_df = materialize_to_parquet(
        file_stats_df.withColumn("action", action), "files"
    )

    valid_df = read_parsed_records(plan_df.filter(F.col("action") == REWRITTEN)).filter(
        ~is_expired
    )
    valid_df = valid_df.select(
        relative_archive_path(F.col("file")).alias("path"), "record"
    )
    rewritten_df = require_published(try_publish_records(valid_df, archive))

    is_unchanged = F.col("action").isin(UNTOUCHED, DAMAGED)
    removed_count = F.when(is_unchanged, 0).otherwise(F.col("expired"))
    byte_count = F.when(is_unchanged, F.col("length")).otherwise(
        F.coalesce("byte_count", F.lit(0))
    )
    return (
        plan_df.withColumn("path", relative_archive_path(F.col("path")))
        .join(rewritten_df, "path", "left")
        .withColumns(
            {"kept_rows": F.col("rows") - removed_count, "removed_rows": removed_count}
        )
        .withColumn("byte_count", byte_count)
        .select(
            "fi_id",
            "file_date",
            "path",
            "action",
            "kept_rows",
            "removed_rows",
            "byte_count",
        )
    )


def purge_prospect_files(
    spark: SparkSession, data_dir: str, archive: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Remove expired records from the main vendor's prospect files, and list files to delete."""
    return purge_expired(spark, archive, PROSPECTS, run)
