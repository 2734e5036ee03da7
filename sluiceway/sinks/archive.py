"""Publish records as single flat files at exact paths.

Spark's writers produce directories of part files with generated names, while the archive's consumers
expect one file per dataset and tenant. Publishing takes three steps:

1. Records are rebalanced across tasks by size, so a large file is staged as multiple part files.
2. The part files of a large file are concatenated in parallel (see :mod:`sluiceway.sinks.joining`).
3. The finished file is committed to its target path, overwriting any file from an earlier run.

Part files have unique names and are used only if their task succeeds, and steps 2 and 3 are
idempotent, so lost or duplicate task attempts are safe. Paths with no records are left untouched,
and a failure to publish one file does not block the others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway import storage
from sluiceway.functions.delimited import RECORD_TERMINATOR, encode_record
from sluiceway.sinks.joining import PART_BYTES, FileConcatenator, get_concatenator
from sluiceway.sinks.staging import MANIFEST_SCHEMA, PART_FILE_SCHEMA, StagingDirectory
from sluiceway.workspace import checkpoint_eagerly, materialize_to_parquet


class PublishError(OSError):
    """Raised when one or more files fail to publish. All other files are still published."""


def publish_files(
    df: DataFrame, root: str, concatenator: FileConcatenator | None = None
) -> DataFrame:
    """Write each row to the file given by its ``path`` column, relative to ``root``.

    The remaining columns, in order, are the fields of the record. Returns one row per file written,
    with ``path``, ``row_count`` and ``byte_count``, or raises :class:`PublishError`.
    """
    return require_published(try_publish_records(encode_rows(df), root, concatenator))


def encode_rows(df: DataFrame) -> DataFrame:
    """Keep ``path`` and encode the remaining columns as a single delimited ``record``."""
    return df.select("path", encode_record(df.drop("path").schema).alias("record"))


def try_publish_records(
    records: DataFrame, root: str, concatenator: FileConcatenator | None = None
) -> DataFrame:
    """Publish encoded records and return a manifest, with ``error`` set for each failed file."""
    spark = records.sparkSession
    record_bytes = F.concat("record", F.lit(RECORD_TERMINATOR)).cast("binary")
    part_file = F.struct("piece", "byte_count", "checksum")

    with StagingDirectory(storage.qualify_path(spark, root)) as staging:
        files = checkpoint_eagerly(
            records.select("path", record_bytes.alias("record"))
            .hint("rebalance", "path")
            .sortWithinPartitions("path")
            .mapInArrow(staging.write_pieces, PART_FILE_SCHEMA)
            .repartition(spark.sparkContext.defaultParallelism, "path")
            .groupBy("path")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("byte_count").alias("byte_count"),
                F.collect_list(part_file).alias("pieces"),
            )
        )
        is_large = (F.size("pieces") > 1) | (F.col("byte_count") > PART_BYTES)
        manifest = files.filter(~is_large).mapInArrow(
            staging.move_into_place, MANIFEST_SCHEMA
        )
        if not files.filter(is_large).coalesce(1).isEmpty():
            concatenator = concatenator or get_concatenator(staging.root)
            manifest = manifest.union(concatenator(files.filter(is_large), staging))
        return materialize_to_parquet(manifest, "manifest")


def require_published(manifest: DataFrame) -> DataFrame:
    """Return the manifest without ``error``, or raise :class:`PublishError` if any file failed."""
    for failed_file in manifest.filter(F.col("error").isNotNull()).coalesce(1).take(1):
        raise PublishError(f"Could not publish {failed_file.path}: {failed_file.error}")
    return manifest.drop("error")
