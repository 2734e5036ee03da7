"""Distributed file listing for large directory trees.

Spark's built-in listing holds every file entry in driver memory. An archive has one file per tenant
per day, so this module lists files on the executors and keeps the results in a DataFrame.
"""

from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sluiceway import storage
from sluiceway.workspace import materialize_to_parquet

_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = pa.schema({"path": "string", "length": "int64", "modified": "int64"})


def find_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Snapshot ``path``, ``length`` and ``modified`` for matching non-empty files under ``root``.

    ``pattern`` supports ``*`` and ``?``. It must contain ``*/``, and the directories matched at that
    level are distributed across tasks. A directory that matches the full pattern expands to the
    non-hidden files it contains.
    """
    root = storage.qualify_path(spark, root).rstrip("/")
    pattern_prefix, pattern_suffix = pattern.split("*/", 1)
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    files_df = (
        spark.range(0, 1, numPartitions=1)
        .select(F.lit("").alias("path"))
        .mapInArrow(
            partial(_search_folders, _iter_folders, root, f"{pattern_prefix}*"), schema
        )
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(partial(_search_folders, _iter_files, root, pattern_suffix), schema)
    )
    return materialize_to_parquet(
        files_df.withColumn("path", F.concat(F.lit(root), "path")), "files"
    )


def _search_folders(
    find, root: str, pattern: str, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``find`` results for each folder. Input and output paths are relative to ``root``."""
    file_system, root_path = storage.get_arrow_filesystem(f"{root}/")
    root_path = root_path.rstrip("/")
    entries = (
        entry | {"path": entry["path"].removeprefix(root_path)}
        for batch in folders
        for folder in batch["path"].to_pylist()
        for entry in find(file_system, root_path + folder, pattern.split("/"))
    )
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)


def _iter_folders(
    store: fs.FileSystem, folder: str, names: Sequence[str]
) -> Iterator[dict]:
    return (
        {"path": match.path}
        for match in _iter_glob_matches(store, folder, names)
        if not match.is_file
    )


def _iter_files(
    store: fs.FileSystem, folder: str, names: Sequence[str]
) -> Iterator[dict]:
    for match in _iter_glob_matches(store, folder, names):
        for file in (
            [match] if match.is_file else _iter_glob_matches(store, match.path, ["*"])
        ):
            if file.is_file and file.size and not file.base_name.startswith(("_", ".")):
                yield {
                    "path": file.path,
                    "length": file.size,
                    "modified": file.mtime_ns // 10**6,
                }


def _iter_glob_matches(
    store: fs.FileSystem, folder: str, names: Sequence[str]
) -> Iterator[fs.FileInfo]:
    """Yield entries matching the glob segments in ``names``, listing folders only for wildcards."""
    segment, *remaining = names
    if "*" in segment or "?" in segment:
        entries = store.get_file_info(
            fs.FileSelector(folder or "/", allow_not_found=True)
        )
    else:
        entries = store.get_file_info([f"{folder}/{segment}"])
    for entry in (entry for entry in entries if fnmatchcase(entry.base_name, segment)):
        if entry.type == fs.FileType.Directory:
            yield from (
                _iter_glob_matches(store, entry.path, remaining)
                if remaining
                else [entry]
            )
        elif entry.is_file and not remaining:
            yield entry
