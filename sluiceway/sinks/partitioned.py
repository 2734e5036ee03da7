"""Write partitioned warehouse tables, overwriting only the partitions being reloaded."""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway import storage
from sluiceway.workspace import materialize_to_parquet

Scope = Callable[[DataFrame], DataFrame]


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], scope: Scope | None = None
) -> DataFrame:
    """Overwrite partitions of a Parquet table with ``df`` and return the full table.

    ``scope`` filters a table to the partitions being rebuilt. Partitions that receive no new rows
    are truncated if they are in scope and left unchanged otherwise. Rebalancing writes one file per
    small partition and splits large partitions across tasks.
    """
    spark = df.sparkSession

    def read_target() -> DataFrame:
        return spark.read.schema(df.schema).parquet(path)

    def list_files_in_scope() -> DataFrame:
        return scope(
            read_target().select(*partition_by, "_metadata.file_path").distinct()
        )

    old_files_df = (
        materialize_to_parquet(list_files_in_scope(), "files")
        if scope and storage.exists(spark, path)
        else None
    )
    (
        df.hint("rebalance", *partition_by)
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite", partitionBy=list(partition_by))
    )
    if old_files_df is not None:
        # Dynamic overwrite skips partitions with no new rows, so any remaining old files are stale.
        stale_files_df = list_files_in_scope().join(
            old_files_df.hint("merge"), "file_path", "left_semi"
        )
        stale_dirs_df = stale_files_df.select(
            F.regexp_replace("file_path", "/[^/]*$", "")
        ).distinct()
        empty_df = spark.createDataFrame([], df.drop(*partition_by).schema).coalesce(1)
        for (partition_dir,) in materialize_to_parquet(
            stale_dirs_df.toDF("folder"), "emptied"
        ).toLocalIterator():
            empty_df.write.parquet(unquote(partition_dir), mode="overwrite")
    return read_target().select(*df.columns)
