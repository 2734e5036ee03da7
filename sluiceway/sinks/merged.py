"""Merge-on-read Parquet tables with atomic, exactly-once batch commits."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluiceway import storage

# Compact a directory with all newer ones once their total size reaches this fraction of its size.
# Sizes then decrease geometrically, which keeps the directory count and write amplification low.
_COMPACTION_RATIO = 0.5


class _Commit(NamedTuple):
    """Table snapshot after a batch: the name and size of each data directory, oldest first."""

    batch: int
    folders: dict[str, int]


@dataclass(frozen=True)
class MergedTable:
    """A table stored as Parquet directories whose rows are merged on read by ``combine``.

    ``combine`` must reduce rows of ``schema`` to one per key, and be commutative and associative.
    Without it, the table is append-only. ``sort_by`` sorts rows within files to enable data skipping
    for reads that filter on those columns.

    Write cost scales with batch size rather than table size: each batch goes to a new directory,
    which becomes visible only once a commit file references it. Nothing is overwritten or deleted,
    so a failed merge leaves the table unchanged and concurrent readers are unaffected. Concurrent
    writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame] | None = None
    sort_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        return self._read(self._last_commit().folders)

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Commit a batch, skipping it as a replay if ``batch_id`` is at or below the last committed ID."""
        last_commit = self._last_commit()
        batch_id = last_commit.batch + 1 if batch_id is None else batch_id
        if batch_id <= last_commit.batch:
            return
        new_dir_sizes = self._write(self.combine(df) if self.combine else df)
        commit = _Commit(batch_id, self._compacted(last_commit.folders | new_dir_sizes))
        # Nest commit files 1,000 per directory, so finding the latest never requires a full listing.
        commit_path = (
            f"{self.path}/commits/{format(batch_id, '015,d').replace(',', '/')}.json"
        )
        storage.write_text(self.spark, commit_path, json.dumps(commit._asdict()))

    def next_batch(self) -> int:
        return self._last_commit().batch + 1

    def folders_in_use(self) -> list[str]:
        """Return the directories a retention job must keep, along with the latest file in ``commits``."""
        return [f"{self.path}/data/{name}" for name in self._last_commit().folders]

    def _last_commit(self) -> _Commit:
        commit_path = storage.find_last_match(
            self.spark, f"{self.path}/commits/*/*/*/*.json"
        )
        if commit_path is None:
            return _Commit(batch=-1, folders={})
        return _Commit(**json.loads(storage.read_text(self.spark, commit_path)))

    def _read(self, dir_names: Iterable[str]) -> DataFrame:
        data_dirs = [f"{self.path}/data/{name}" for name in dir_names]
        if not data_dirs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self.spark.read.schema(self.schema).parquet(*data_dirs)
        return self.combine(df) if self.combine and len(data_dirs) > 1 else df

    def _write(self, df: DataFrame) -> dict[str, int]:
        dir_name = uuid.uuid4().hex
        data_dir = f"{self.path}/data/{dir_name}"
        if self.sort_by:
            df = df.sortWithinPartitions(*self.sort_by)
        df.select(self.schema.names).write.parquet(data_dir)
        return {dir_name: storage.get_size_bytes(self.spark, data_dir)}

    def _compacted(self, dir_sizes: dict[str, int]) -> dict[str, int]:
        names = list(dir_sizes)
        sizes = list(dir_sizes.values())
        for index, size in enumerate(sizes[:-1]):
            if sum(sizes[index + 1 :]) >= _COMPACTION_RATIO * size:
                return dict(zip(names[:index], sizes)) | self._write(
                    self._read(names[index:])
                )
        return dir_sizes
