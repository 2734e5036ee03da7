"""Read and write Parquet source tables, each a file or directory named ``<table>.parquet``.

Directories may be partitioned by ``fi_id`` and, for snapshot tables, also by ``load_date``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sluiceway import storage
from sluiceway.operators.loads import load_date
from sluiceway.operators.tenants import Tenants, filter_by_tenants
from sluiceway.schemas import LOAD_DATE, SOURCE_TABLES


def read_table(
    spark: SparkSession, data_dir: str, name: str, tenants: Tenants = None
) -> DataFrame:
    """Read a source table with its declared schema, optionally filtered to ``tenants``."""
    df = spark.read.schema(SOURCE_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    return filter_by_tenants(_restore_column_order(df, name), tenants)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SOURCE_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    if storage.is_file(spark, path):
        # The streaming file source accepts a single file only if the path is a glob pattern.
        path = f"{data_dir}/{name}[.]parquet"
    return _restore_column_order(reader.parquet(path), name)


def land_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    This gives downstream jobs a consistent snapshot without querying the source again.
    """
    if LOAD_DATE in partition_by:
        df = df.withColumn(LOAD_DATE, load_date())
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def _restore_column_order(df: DataFrame, name: str) -> DataFrame:
    """Restore the declared column order, since Spark moves partition columns to the end.

    ``load_date`` is kept, if present, for partition pruning.
    """
    columns = SOURCE_TABLES[name].names + [LOAD_DATE] * (LOAD_DATE in df.columns)
    return df if df.columns == columns else df.select(columns)
