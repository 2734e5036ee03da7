"""Tests for reading from databases, tenant copies, partitioned directories and custom SQL."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME
from sluiceway.operators.tenants import MissingTenantError
from sluiceway.schemas import SOURCE_TABLES, build_schema
from sluiceway.sources.sql import run_query
from sluiceway.sources.tables import land_table, read_table
from sluiceway.sources.tenant_copies import read_copies
from tests.database import execute, new_database, write_jdbc_table
from tests.tables import make_df, values

PROSPECTS_TABLE = SOURCE_TABLES["prospects"]
MAPPING_TABLE_NAME = "prospect_customer_mapping"


@pytest.fixture(scope="module")
def prospects(spark, awkward_dir):
    return read_table(spark, awkward_dir, "prospects")


@pytest.fixture(scope="module")
def url(spark, prospects):
    jdbc_url = new_database(spark)
    write_jdbc_table(
        prospects.withColumn("id", F.monotonically_increasing_id()),
        jdbc_url,
        "marketing.prospects",
    )
    return jdbc_url


@pytest.fixture
def copies(spark, tmp_path):
    for folder, tenant in [("fi_1", 1), ("fi_12", 12), ("fi_1_backup", 1)]:
        rows = [{"fi_id": tenant, "prospect_key": key} for key in (None, "", "")]
        make_df(spark, MAPPING_TABLE_NAME, rows).write.parquet(
            str(tmp_path / folder / MAPPING_TABLE_NAME)
        )
    # Add a deliberately corrupt Parquet file to the backup directory.
    (tmp_path / "fi_1_backup" / MAPPING_TABLE_NAME / "part-9.parquet").write_bytes(
        b"not Parquet"
    )
    (tmp_path / "fi_3").mkdir()
    return str(tmp_path)


def test_discovers_copies_without_tenant_list(spark, copies):
    all_tenants_df = read_copies(spark, copies, MAPPING_TABLE_NAME)
    assert values(all_tenants_df, "source_database", "fi_id", "prospect_key") == [
        (f"fi_{tenant}", tenant, key) for tenant in (1, 12) for key in (None, "", "")
    ]
    assert values(
        read_copies(spark, copies, MAPPING_TABLE_NAME, [12, 1, "1"])
    ) == values(all_tenants_df)


def test_single_tenant_read_scans_only_its_copy(spark, copies):
    files = read_copies(spark, copies, MAPPING_TABLE_NAME, 1).inputFiles()
    assert files and all("/fi_1/" in file for file in files)


def test_missing_tenant_copies_raise_error(spark, copies):
    with pytest.raises(MissingTenantError) as exc_info:
        read_copies(spark, copies, MAPPING_TABLE_NAME, [1, 3, 4])
    assert exc_info.value.tenants == [3, 4]


def test_returns_empty_dataframe_when_no_copies_exist(spark, tmp_path):
    assert read_copies(spark, str(tmp_path), MAPPING_TABLE_NAME).isEmpty()


def test_tenant_partitioned_table_preserves_column_order(spark, prospects, tmp_path):
    land_table(prospects, str(tmp_path / "prospects.parquet"), ["fi_id"])
    df = read_table(spark, str(tmp_path), "prospects", tenants=2)
    assert values(df) == values(prospects.filter(F.col("fi_id") == 2))


def write_daily_snapshots(spark, source_dir, output_dir) -> str:
    for table in ("mailing_list", "campaign_customers"):
        df = read_table(spark, source_dir, table)
        land_table(df, f"{output_dir}/{table}.parquet", ["load_date", "fi_id"])
    return str(output_dir)


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory):
    return write_daily_snapshots(
        spark, awkward_dir, tmp_path_factory.mktemp("partitioned")
    )


def test_sql_parameters_are_bound_not_interpolated(spark, awkward_dir):
    sql = """
        SELECT count(*), :date, :current_month_last_date, :creation_date_time
        FROM {providers} WHERE provider_name = :name
    """
    query = partial(
        run_query, sql, partial(read_table, spark, awkward_dir), DEFAULT_RUN_TIME
    )
    run_time_values = (date(2024, 2, 15), date(2024, 2, 29), "2024-02-15 18:00:00")
    assert values(query({"name": "Other"})) == [(1, *run_time_values)]
    assert values(query({"name": "' OR '' = '"})) == [(0, *run_time_values)]
