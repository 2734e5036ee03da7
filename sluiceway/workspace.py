"""Store intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sluiceway import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all nodes in the cluster.

    It must be configured except in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluiceway-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared ``scratch`` directory, safe to delete after the run."""
    scratch_dir = _scratch.get() or f"{shared_folder(spark)}/scratch"
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory scoped to a ``with`` block and delete it on exit.

    DataFrames created inside the block must not be used after it. Other threads are unaffected.
    """
    scratch_dir = new_scratch_path(spark, "run")
    storage.make_folder(spark, scratch_dir)
    token = _scratch.set(scratch_dir)
    try:
        yield
    finally:
        _scratch.reset(token)
        fs, hadoop_path = storage.get_hadoop_filesystem(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``outputs``, the default location for persistent job output."""
    return f"{shared_folder(spark)}/outputs/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` to a reliable checkpoint."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    Unlike a checkpoint, Parquet supports column pruning and has accurate size statistics. A
    checkpoint inherits a size estimate whose error compounds across loop iterations.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def union_in_groups(parts: Iterable[DataFrame], group_size: int = 32) -> DataFrame:
    """Union one or more DataFrames, materializing groups of ``group_size`` to bound plan size."""
    group, staging_dir = [], None
    for df in parts:
        if len(group) == group_size:
            staging_dir = staging_dir or new_scratch_path(df.sparkSession, "parts")
            reduce(DataFrame.union, group).write.parquet(staging_dir, mode="append")
            group = []
        group.append(df)
    if staging_dir:
        group.append(group[0].sparkSession.read.parquet(staging_dir))
    return reduce(DataFrame.union, group)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_RELEASE_SHUFFLES_SETTING)
    spark.conf.set(_RELEASE_SHUFFLES_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES_SETTING, previous_value)
