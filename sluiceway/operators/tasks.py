"""Partition DataFrames whose rows describe work items, such as files to read."""

from pyspark.sql import DataFrame

_BYTES_PER_TASK = 128 * 1024 * 1024


def repartition_by_file_size(
    df: DataFrame, num_items: int, total_bytes: int
) -> DataFrame:
    """Repartition work items by total file size, using all cores if there are enough items.

    A row that references a file or file block is tiny, so adaptive query execution, which coalesces
    partitions by data size, would assign all of them to one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = max(parallelism, total_bytes // _BYTES_PER_TASK)
    return df.repartition(max(min(num_items, target_partitions), 1))
