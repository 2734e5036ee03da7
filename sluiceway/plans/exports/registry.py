"""Registry of the exports that a catalog step can reference in ``query_name``.

An export takes the target files and returns their rows, each tagged with its output ``path``.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sluiceway.clock import RunTime
from sluiceway.functions.dates import is_on_day
from sluiceway.operators.joins import join_lookup
from sluiceway.operators.loads import (
    LOAD_KEY,
    load_date,
    filter_by_load_date,
    join_to_loads,
)
from sluiceway.plans.exports import extracts, monthly, snapshots
from sluiceway.plans.subscriptions.rules import BILLING_TABLES
from sluiceway.schemas import SOURCE_TABLES, PER_TENANT_TABLES
from sluiceway.sources.sql import (
    TableReader,
    run_for_each_tenant,
    run_query,
    extract_table_names,
)
from sluiceway.workspace import union_in_groups

logger = logging.getLogger(__name__)

Layout = Callable[[Column], list[Column | str]]

# SQL statements bundled with the library.
STATEMENTS_DIR = Path(__file__).with_name("statements")


@dataclass(frozen=True)
class ExportTargets:
    """The target files of one catalog step and their shared metadata."""

    # Columns: ``path``, ``run_at`` and ``fi_id`` (null unless the step is ``per_tenant``).
    files: DataFrame
    # First and last run dates.
    days: tuple[date, date]
    per_tenant: bool
    # Tenant IDs, set only when there are few of them.
    tenants: Sequence[int] | None
    # Run parameters shared by all files.
    settings: Mapping[str, str]
    # Whether to exclude rows loaded after each file's ``run_at``.
    as_of_run: bool

    def visible(self, df: DataFrame, load_time_col: str) -> DataFrame:
        loaded_after_run = (F.col(load_time_col) > F.col("run_at")).eqNullSafe(True)
        return df.filter(~loaded_after_run) if self.as_of_run else df


class Export(Protocol):
    """Interface for building the rows of the target files from the source ``tables``."""

    tables: Sequence[str]

    def rows(self, reader: TableReader, targets: ExportTargets) -> DataFrame: ...

    def available_at(
        self, reader: TableReader, targets: ExportTargets
    ) -> DataFrame | None:
        """Return the earliest load time for each ``path``, or None if rows have no load times."""
        return None


@dataclass(frozen=True)
class TenantExtract(Export):
    """Full extract of a tenant's rows. A single scan covers all tenants and run dates."""

    table: str
    layout: Layout

    @property
    def tables(self) -> Sequence[str]:
        return [self.table]

    def rows(self, reader: TableReader, targets: ExportTargets) -> DataFrame:
        df = join_lookup(
            reader(self.table),
            targets.files.select("fi_id", "path", "run_at"),
            ["fi_id"],
        )
        return targets.visible(df, "data_load_date").select(
            "path", *self.layout(F.col("run_at"))
        )

    def available_at(self, reader: TableReader, targets: ExportTargets) -> DataFrame:
        first_load_time = F.when(
            F.every(F.isnotnull("data_load_date")), F.min("data_load_date")
        )
        first_loads = (
            reader(self.table)
            .groupBy("fi_id")
            .agg(first_load_time.alias("available_at"))
        )
        return first_loads.join(targets.files, "fi_id").select("path", "available_at")


@dataclass(frozen=True)
class TenantSnapshot(TenantExtract):
    """A tenant's latest load on the run date. A single scan covers all tenants and run dates."""

    def rows(self, reader: TableReader, targets: ExportTargets) -> DataFrame:
        latest_loads = (
            targets.visible(self._loads(reader, targets), "load_date_time")
            .groupBy("fi_id", "path", "run_at")
            .agg(F.max("load_date_time").alias("load_date_time"))
        )
        df = join_to_loads(
            filter_by_load_date(reader(self.table), *targets.days), latest_loads
        )
        return df.select("path", *self.layout(F.col("run_at")))

    def available_at(self, reader: TableReader, targets: ExportTargets) -> DataFrame:
        first_load_time = F.min("load_date_time").alias("available_at")
        return self._loads(reader, targets).groupBy("path").agg(first_load_time)

    def _loads(self, reader: TableReader, targets: ExportTargets) -> DataFrame:
        """Join each target file to all loads for its tenant and run date."""
        loads = (
            filter_by_load_date(reader(self.table), *targets.days)
            .select(*LOAD_KEY, load_date())
            .distinct()
        )
        files = targets.files.withColumn("load_date", F.col("run_at").cast("date"))
        return loads.join(files, ["fi_id", "load_date"])


@dataclass(frozen=True)
class Report(Export):
    """Export built by a function of the source tables and run time, once per target run date.

    For per-tenant catalog steps, rows are routed to files by ``fi_id``.
    """

    tables: Sequence[str]
    build: Callable[[TableReader, RunTime, Mapping[str, str]], DataFrame]

    def rows(self, reader: TableReader, targets: ExportTargets) -> DataFrame:
        def build_run_rows(run_date: date, path: str | None, run_at) -> DataFrame:
            df = self.build(reader, RunTime(run_at), targets.settings)
            if path is not None:
                return df.select(F.lit(path).alias("path"), "*")
            run_files = targets.files.filter(is_on_day("run_at", run_date)).select(
                "fi_id", "path"
            )
            return join_lookup(df, run_files, ["fi_id"]).select("path", *df.columns)

        shared_path = F.when(F.col("fi_id").isNull(), F.col("path"))
        # There is one run per day, regardless of the number of tenants and requests.
        runs = targets.files.groupBy(F.col("run_at").cast("date"), shared_path).agg(
            F.max("run_at")
        )
        return union_in_groups(build_run_rows(*run) for run in runs.collect())


@dataclass(frozen=True)
class Statement(Export):
    """Export defined by a SELECT written for a single file, with access to all ten run parameters.

    In a per-tenant step, tables with a ``fi_id`` column are filtered to the file's tenant. Tenants
    with the same run time share one query plan when the statement supports it.
    """

    sql: str

    @property
    def tables(self) -> Sequence[str]:
        return extract_table_names(self.sql)

    def rows(self, reader: TableReader, targets: ExportTargets) -> DataFrame:
        sql = self.sql.rstrip().rstrip(";")
        for table in filter(
            _has_tenant_column, self.tables if targets.per_tenant else ()
        ):
            sql = sql.replace(
                f"{{{table}}}", f"(SELECT * FROM {{{table}}} WHERE fi_id = :fi_id)"
            )

        def build_file_rows(path: str, fi_id: int | None, run: RunTime) -> DataFrame:
            df = run_query(sql, reader, run, {**targets.settings, "fi_id": fi_id})
            return df.select(F.lit(path), "*")

        def build_run_rows(
            run_at: datetime, file_count: int, first_file: Row
        ) -> Iterable[DataFrame]:
            run = RunTime(run_at)
            if file_count == 1:
                return [build_file_rows(*first_file, run)]
            files = targets.files.filter(
                F.col("run_at") == F.lit(str(run_at)).cast("timestamp_ntz")
            )
            batched = run_for_each_tenant(sql, reader, files, run, targets.settings)
            if batched is not None:
                return [batched]
            logger.warning("%s is run file by file", targets.settings["query_name"])
            return (
                build_file_rows(file.path, file.fi_id, run)
                for file in files.toLocalIterator()
            )

        runs = targets.files.groupBy("run_at").agg(
            F.count("*"), F.min(F.struct("path", "fi_id"))
        )
        return union_in_groups(
            df.toDF("path", *[f"field_{index}" for index in range(1, len(df.columns))])
            for run in runs.toLocalIterator()
            for df in build_run_rows(*run)
        )


def make_report(transform: Callable[..., DataFrame], *tables: str) -> Report:
    """Create a report from a function that takes the given tables followed by the run time."""
    return Report(tables, lambda reader, run, _: transform(*map(reader, tables), run))


def sql_report(sql: str, parameters: Mapping[str, object] | None = None) -> Report:
    """Create a report from a cross-tenant SELECT; see :func:`sluiceway.sources.sql.run_query`."""
    return Report(
        extract_table_names(sql),
        lambda reader, run, settings: run_query(
            sql, reader, run, {**settings, **(parameters or {})}
        ),
    )


def find_export(
    name: str, exports: Mapping[str, Export], statements_dir: str | None
) -> Export:
    """Look up an export by name, falling back to a ``.sql`` file in ``statements_dir``."""
    if name in exports:
        return exports[name]
    sql_file = Path(statements_dir or STATEMENTS_DIR, name)
    if sql_file.name != name or sql_file.suffix != ".sql" or not sql_file.is_file():
        raise LookupError(f"No export or statement is called {name}")
    return Statement(sql_file.read_text(encoding="utf-8"))


def get_tenant_source_tables(
    export_names: Iterable[str],
    exports: Mapping[str, Export],
    statements_dir: str | None,
) -> list[str]:
    """Return the source tables used to discover tenants for the given exports."""
    tables = set()
    for name in export_names:
        try:
            tables.update(
                filter(
                    _has_tenant_column,
                    find_export(name, exports, statements_dir).tables,
                )
            )
        except (LookupError, ValueError):
            logger.warning("%s will fail for every tenant", name, exc_info=True)
    return sorted(tables or PER_TENANT_TABLES)


def _has_tenant_column(table: str) -> bool:
    return "fi_id" in SOURCE_TABLES[table].names


EXPORTS: Mapping[str, Export] = {
    "export_prospects": TenantExtract("prospects", extracts.prospect_layout),
    "export_sparse_prospects": TenantExtract(
        "sparse_prospects", extracts.sparse_prospect_layout
    ),
    "export_vendor_customers": TenantExtract(
        "vendor_customers", extracts.vendor_customer_layout
    ),
    "export_prospect_customer_mapping": TenantExtract(
        "prospect_customer_mapping", extracts.mapping_layout
    ),
    "export_mailing_list": TenantSnapshot(
        "mailing_list", lambda created_at: snapshots.mailing_list_layout()
    ),
    "export_campaign_customers": TenantSnapshot(
        "campaign_customers", snapshots.campaign_customer_layout
    ),
    "export_feature_signup": make_report(
        lambda signups, run: signups, "feature_signup"
    ),
    "export_subscriber_summary": make_report(
        monthly.subscriber_summary, *BILLING_TABLES
    ),
    "export_referral_fee_summary": make_report(
        monthly.referral_fee_summary, *BILLING_TABLES
    ),
    "export_subscriber_detail_status": make_report(
        monthly.subscriber_detail_status, "subscriptions", "providers"
    ),
}
