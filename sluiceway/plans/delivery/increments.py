"""Incrementally load the date-partitioned archive into a warehouse table."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway import storage
from sluiceway.functions.dates import day_literal
from sluiceway.operators.grouping import max_row_per_key
from sluiceway.plans.delivery.publishing import MAILING_LISTS, DailyFiles
from sluiceway.sinks.merged import MergedTable
from sluiceway.sinks.partitioned import replace_partitions
from sluiceway.sources.delivered import parse_records
from sluiceway.sources.record_blocks import read_records
from sluiceway.workspace import new_output_path, materialize_to_parquet

_DAY_KEY = ("vendor", "file_date")
_FILE_KEY = (*_DAY_KEY, "fi_id")
_VERSION_COLUMNS = ("length", "modified")
_LOAD_METADATA_SCHEMA = "fi_id bigint, vendor string, file_date date, loaded_in_run int"


@dataclass(frozen=True)
class ArchiveTable:
    """A table of one dataset's daily files, partitioned by day, with a ledger of loaded files.

    A file has changed if its size or modification time differs from the ledger. Each affected
    partition is rewritten from the changed files and the existing rows of its unchanged files.
    Spark tracks every partition in the application, so partitioning by file would not scale.

    Unchanged rows are backed up first and the ledger is written last, so an interrupted run is
    safe to retry. Only an interrupted run leaves its ``backup-*`` directory behind.
    """

    spark: SparkSession
    path: str
    dataset: DailyFiles

    def load(self, archive: str) -> DataFrame:
        """Load new or replaced files and return their listing. Unchanged files are not opened."""
        ledger = self._ledger()
        run = ledger.next_batch() + 1
        archive_files = self.dataset.list(self.spark, archive)
        changed_files = materialize_to_parquet(
            _exclude_files(
                archive_files, ledger.read(), [*_FILE_KEY, *_VERSION_COLUMNS]
            ),
            "files",
        )
        existing_backup_path = storage.find_last_match(
            self.spark, f"{self.path}/backup-{run}-*"
        )
        if changed_files.isEmpty() and not existing_backup_path:
            return changed_files

        new_backup_path = f"{self.path}/backup-{run}-{uuid.uuid4().hex}"
        self._rewrite_days(changed_files, run, existing_backup_path or new_backup_path)
        ledger.merge(changed_files.withColumn("loaded_in_run", F.lit(run)))
        if not existing_backup_path:
            file_system, hadoop_path = storage.get_hadoop_filesystem(
                self.spark, new_backup_path
            )
            file_system.delete(hadoop_path, True)
        return changed_files

    def rows(self) -> DataFrame:
        """Return the valid records, with tenant, vendor and date taken from the file path."""
        data_columns = [
            f"fields.{name}"
            for name in self.dataset.layout.names
            if name not in _FILE_KEY
        ]
        valid_records = self._stored().filter(F.col("bad_record").isNull())
        return valid_records.select(
            "fi_id", "vendor", "file_date", *data_columns, "loaded_in_run"
        )

    def rejected(self) -> DataFrame:
        """Return the malformed records, with their contents in ``bad_record``."""
        return self._stored().filter(F.col("bad_record").isNotNull()).drop("fields")

    def _rewrite_days(
        self, changed_files: DataFrame, run: int, backup_path: str
    ) -> None:
        """Overwrite the affected date partitions.

        Spark deletes a partition before moving its replacement in, so back up unchanged rows first.
        """
        existing_rows = self._stored()
        backup = MergedTable(self.spark, backup_path, existing_rows.schema)
        is_retry = backup.next_batch() > 0
        recoverable_files = changed_files.select(*_FILE_KEY).union(
            backup.read().select(*_FILE_KEY).distinct()
        )
        affected_dates = recoverable_files.select("file_date")
        if existing_rows.columns[-1] == "fi_id":
            # Partition columns come last. A table partitioned by file is migrated in full.
            affected_dates = affected_dates.union(existing_rows.select("file_date"))
        date_filter = F.col("file_date").isin(
            [day_literal(d) for (d,) in affected_dates.distinct().collect()]
        )

        backup.merge(
            _exclude_files(
                existing_rows.filter(date_filter), recoverable_files, _FILE_KEY
            )
        )
        unchanged_rows = (
            _exclude_files(backup.read(), changed_files, _FILE_KEY)
            if is_retry
            else backup.read()
        )
        new_rows = (
            parse_records(read_records(changed_files), self.dataset.layout)
            .withColumns({**self.dataset.place_of("file"), "loaded_in_run": F.lit(run)})
            .drop("file", "record")
        )
        replace_partitions(
            new_rows.unionByName(unchanged_rows),
            f"{self.path}/records",
            _DAY_KEY,
            scope=lambda table: table.filter(date_filter),
        )

    def _stored(self) -> DataFrame:
        schema = StructType.fromDDL(f"{_LOAD_METADATA_SCHEMA}, bad_record string")
        existing_paths = [
            path
            for path in [f"{self.path}/records"]
            if storage.exists(self.spark, path)
        ]
        return self.spark.read.schema(
            schema.add("fields", self.dataset.layout)
        ).parquet(*existing_paths)

    def _ledger(self) -> MergedTable:
        return MergedTable(
            self.spark,
            f"{self.path}/ledger",
            StructType.fromDDL(
                f"{_LOAD_METADATA_SCHEMA}, length bigint, modified bigint"
            ),
            lambda files: max_row_per_key(
                files, _FILE_KEY, ["loaded_in_run", *_VERSION_COLUMNS]
            ),
        )


def _exclude_files(
    df: DataFrame, files: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Anti-join ``df`` against ``files`` using a sort-merge join.

    File listings compress so well that Spark would otherwise broadcast even a very large one.
    """
    return df.join(files.select(*join_keys).hint("merge"), list(join_keys), "left_anti")


def load_archived_lists(
    spark: SparkSession, data_dir: str, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the archived mailing lists and return the full table."""
    table = ArchiveTable(
        spark, output_dir or new_output_path(spark, "archived-lists"), MAILING_LISTS
    )
    table.load(archive)
    return table.rows()
