"""Read per-tenant table copies stored under ``<root>/fi_<tenant>/<table>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway import storage
from sluiceway.operators.tenants import (
    MissingTenantError,
    Tenants,
    normalize_tenant_ids,
)
from sluiceway.schemas import SOURCE_TABLES
from sluiceway.sources.record_blocks import list_files

DATABASE_PREFIX = "fi_"
_DATABASE_PATTERN = rf"^{DATABASE_PREFIX}-?[0-9]+$"


def read_copies(
    spark: SparkSession, root: str, table: str, tenants: Tenants = None
) -> DataFrame:
    """Read the copies of ``table`` for the given tenants (all by default) in a single scan.

    ``source_database`` identifies the copy each row came from. Other tenants' directories are never
    listed. Raises :class:`MissingTenantError` if a requested tenant has no copy.
    """
    tenant_ids = normalize_tenant_ids(tenants)
    if tenant_ids is None:
        pattern = f"{root}/{DATABASE_PREFIX}*/{table}"
        paths = [pattern] if storage.find_last_match(spark, pattern) else []
    else:
        paths = [
            f"{root}/{DATABASE_PREFIX}{tenant_id}/{table}" for tenant_id in tenant_ids
        ]
        missing_ids = [
            tenant_id
            for tenant_id, path in zip(tenant_ids, paths)
            if not storage.exists(spark, path)
        ]
        if missing_ids:
            raise MissingTenantError(table, missing_ids)

    database = F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(-3))
    schema = SOURCE_TABLES[table]
    # Filter on the path so files in similarly named directories (fi_1_backup) are never opened.
    copies_df = (
        spark.read.schema(schema)
        .parquet(*paths)
        .filter(database.rlike(_DATABASE_PATTERN))
    )
    return copies_df.select(database.alias("source_database"), *schema.names)


def tenants_with_copies(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Return the ``fi_id`` of every tenant with a copy of ``table``, using only a file listing."""
    files_df = list_files(spark, f"{root}/{DATABASE_PREFIX}*/{table}")
    database = F.split_part("path", F.lit("/"), F.lit(-3))
    tenant_id = F.substr(database, F.lit(len(DATABASE_PREFIX) + 1)).try_cast("bigint")
    return (
        files_df.filter(database.rlike(_DATABASE_PATTERN))
        .select(tenant_id.alias("fi_id"))
        .distinct()
    )
