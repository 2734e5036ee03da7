"""Table sources for export requests."""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from pathlib import Path
from typing import NamedTuple, Protocol
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sluiceway import storage
from sluiceway.operators.tenants import TENANT_ID_PATTERN, MissingTenantError, Tenants
from sluiceway.schemas import STRING_DATE_COLUMNS, SOURCE_TABLES, PER_TENANT_TABLES
from sluiceway.sources.database import (
    Connection,
    read_database_table,
    read_together,
    small_databases,
)
from sluiceway.sources.tables import read_table, read_tables
from sluiceway.sources.tenant_copies import (
    DATABASE_PREFIX,
    read_copies,
    tenants_with_copies,
)
from sluiceway.workspace import new_scratch_path

logger = logging.getLogger(__name__)

_DATABASES_PER_GROUP = 256
_DATABASES_PER_STATEMENT = 24


class FetchResult(NamedTuple):
    """A table's rows and the IDs of tenants whose copy could not be read."""

    rows: DataFrame
    unreadable: Sequence[int] = ()


class TableSource(Protocol):
    """Interface for reading source tables."""

    def read(self, table: str, requests_df: DataFrame, tenants: Tenants) -> FetchResult:
        """Read the requested rows of ``table``. The result may include additional rows.

        ``requests_df`` has ``source_cluster``, ``source_database`` and ``fi_id`` columns, where a
        null ``fi_id`` means all tenants. ``tenants`` lists the requested IDs if there are only a few.
        """

    def tenants(self, spark: SparkSession, tables: Sequence[str]) -> DataFrame:
        """Return the ``fi_id`` of every tenant that may have rows in any of ``tables``."""


@dataclass(frozen=True)
class FolderSource:
    """Reads multi-tenant Parquet tables from a single directory."""

    data_dir: str

    def read(self, table: str, requests_df: DataFrame, tenants: Tenants) -> FetchResult:
        return FetchResult(
            read_table(requests_df.sparkSession, self.data_dir, table, tenants)
        )

    def tenants(self, spark: SparkSession, tables: Sequence[str]) -> DataFrame:
        tenant_dfs = [
            df.select("fi_id") for df in read_tables(spark, self.data_dir, *tables)
        ]
        return reduce(DataFrame.union, tenant_dfs).dropna().distinct()


@dataclass(frozen=True)
class TenantCopySource:
    """Reads landed copies of per-tenant databases and delegates shared tables to ``shared``."""

    root: str
    shared: TableSource

    def read(self, table: str, requests_df: DataFrame, tenants: Tenants) -> FetchResult:
        spark = requests_df.sparkSession
        if table not in PER_TENANT_TABLES:
            return self.shared.read(table, requests_df, tenants)
        try:
            df, missing_ids = read_copies(spark, self.root, table, tenants), []
        except MissingTenantError as error:
            missing_ids = error.tenants
            df = read_copies(spark, self.root, table, set(tenants) - set(missing_ids))
        if tenants is None:
            missing_df = requests_df.select("fi_id").subtract(
                tenants_with_copies(spark, self.root, table)
            )
            missing_ids = [row.fi_id for row in missing_df.dropna().collect()]
        return FetchResult(df.drop("source_database"), missing_ids)

    def tenants(self, spark: SparkSession, tables: Sequence[str]) -> DataFrame:
        tenant_dfs = [
            (
                tenants_with_copies(spark, self.root, table)
                if table in PER_TENANT_TABLES
                else self.shared.tenants(spark, [table])
            )
            for table in tables
        ]
        return reduce(DataFrame.union, tenant_dfs).distinct()


@dataclass(frozen=True)
class DatabaseOrigin:
    """Reads the live databases listed in the catalog, with one connection per ``source_cluster``.

    For a shared database, tenant and date filters and column pruning are pushed down. Per-tenant
    databases are landed in shared scratch storage, ``databases_at_once`` at a time, and read back
    in a single scan. This keeps query plan size independent of the tenant count, bounds the number
    of connections, and isolates failures to a single database. Small databases are batched into one
    query because per-job overhead would outweigh the read itself; if that query fails, they are
    retried individually.
    """

    connections: Mapping[str, Connection]
    databases_at_once: int = 8

    @classmethod
    def from_file(cls, path: str) -> "DatabaseOrigin":
        """Load a JSON config that maps each cluster to its :class:`Connection` fields."""
        clusters = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls({name: Connection(**fields) for name, fields in clusters.items()})

    def read(self, table: str, requests_df: DataFrame, tenants: Tenants) -> FetchResult:
        spark = requests_df.sparkSession
        # If a database serves only one requested tenant, a read failure affects only that tenant.
        single_tenant_id = F.when(
            F.min("fi_id") == F.max("fi_id"), F.min("fi_id")
        ).alias("fi_id")
        databases_df = requests_df.groupBy("source_cluster", "source_database").agg(
            single_tenant_id
        )
        database_iter = databases_df.toLocalIterator()
        group = list(islice(database_iter, _DATABASES_PER_GROUP))
        if len(group) == 1 and table not in PER_TENANT_TABLES:
            return FetchResult(self._fetch(spark, table, tenants, group[0]))

        landing_dir = new_scratch_path(spark, table)
        failed_tenants = []
        storage.make_folder(spark, landing_dir)
        with ThreadPoolExecutor(self.databases_at_once) as pool:
            while group:
                land_small = partial(
                    self._land_small, spark, table, tenants, landing_dir
                )
                remaining = [
                    database
                    for pending in pool.map(land_small, self._batches(group))
                    for database in pending
                ]
                results = pool.map(
                    partial(self._land, spark, table, tenants, landing_dir), remaining
                )
                failed_tenants += [
                    database.fi_id
                    for database, succeeded in zip(remaining, results)
                    if not succeeded
                ]
                group = list(islice(database_iter, _DATABASES_PER_GROUP))
        reader = spark.read.schema(SOURCE_TABLES[table])
        return FetchResult(
            reader.parquet(landing_dir, recursiveFileLookup=True), failed_tenants
        )

    def tenants(self, spark: SparkSession, tables: Sequence[str]) -> DataFrame:
        """Return the ``fi_id`` of every tenant with a dedicated database."""
        databases_df = reduce(
            DataFrame.union, [c.databases(spark) for c in self.connections.values()]
        )
        tenant_id = F.regexp_extract(
            "name", rf"(?i)^{DATABASE_PREFIX}({TENANT_ID_PATTERN})\z", 1
        )
        return (
            databases_df.select(tenant_id.try_cast("bigint").alias("fi_id"))
            .dropna()
            .distinct()
        )

    def _fetch(
        self, spark: SparkSession, table: str, tenants: Tenants, database: Row
    ) -> DataFrame:
        cluster, name, single_tenant_id = database
        tenant_filter = tenants if single_tenant_id is None else single_tenant_id
        connection = self.connections[cluster]
        schema = SOURCE_TABLES[table]
        return read_database_table(
            spark, connection, name, table, schema, tenant_filter, STRING_DATE_COLUMNS
        )

    def _batches(self, databases: Sequence[Row]) -> Iterator[list[Row]]:
        """Split databases into per-cluster batches small enough to keep all connections busy."""
        batch_size = min(
            max(len(databases) // self.databases_at_once, 1), _DATABASES_PER_STATEMENT
        )
        for cluster in {database.source_cluster for database in databases}:
            cluster_databases = [
                database for database in databases if database.source_cluster == cluster
            ]
            yield from (
                cluster_databases[i : i + batch_size]
                for i in range(0, len(cluster_databases), batch_size)
            )

    def _land_small(
        self,
        spark: SparkSession,
        table: str,
        tenants: Tenants,
        landing_dir: str,
        batch: list[Row],
    ) -> list[Row]:
        """Land a batch's small databases with one query and return the databases still pending."""
        if len(batch) == 1:
            return batch
        connection = self.connections[batch[0].source_cluster]
        schema = SOURCE_TABLES[table]
        tenant_filters = {
            name: tenants if tenant_id is None else tenant_id
            for _, name, tenant_id in batch
        }
        try:
            if small_dbs := small_databases(spark, connection, tenant_filters, table):
                df = read_together(
                    spark, connection, small_dbs, table, schema, STRING_DATE_COLUMNS
                )
                df.write.parquet(f"{landing_dir}/{uuid4().hex}")
        except (Py4JJavaError, PySparkException):
            logger.warning(
                "Cannot read %s from %d databases together", table, len(batch)
            )
            return batch
        return [
            database for database in batch if database.source_database not in small_dbs
        ]

    def _land(
        self,
        spark: SparkSession,
        table: str,
        tenants: Tenants,
        landing_dir: str,
        database: Row,
    ) -> bool:
        try:
            self._fetch(spark, table, tenants, database).write.parquet(
                f"{landing_dir}/{uuid4().hex}"
            )
        except (Py4JJavaError, PySparkException):
            if database.fi_id is None:
                raise
            logger.exception("Cannot read %s.%s", database.source_database, table)
            return False
        return True
