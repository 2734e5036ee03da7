"""Tests for table merges, upserts and partition overwrites."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.clock import RunTime
from sluiceway.definitions import load_sql_definition
from sluiceway.plans.customers.current import VENDOR_CUSTOMERS
from sluiceway.plans.prospects.vendors import unified_prospects
from sluiceway.plans.subscriptions.backfill import monthly_report_backfill
from sluiceway.sinks.merged import MergedTable
from sluiceway.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.tables import read_folder_contents, make_df, values, write_tables

TOTALS_SCHEMA = "key bigint, total bigint"


@pytest.fixture
def totals(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return MergedTable(
        spark, str(tmp_path), StructType.fromDDL(TOTALS_SCHEMA), sum_by_key
    )


def make_unit_totals_df(spark, num_keys: int):
    return spark.range(num_keys).selectExpr("id AS key", "1L AS total")


def count_input_directories(table: MergedTable) -> int:
    return len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()})


def test_merge_is_idempotent_for_replayed_batches(spark, totals):
    assert totals.read().isEmpty()
    for batch_id in (0, 0, 1, 1, 0):
        totals.merge(make_unit_totals_df(spark, 2), batch_id)
    assert values(totals.read()) == [(0, 2), (1, 2)]


def test_failed_merge_leaves_table_readable(spark, totals):
    totals.merge(make_unit_totals_df(spark, 1), 0)
    with pytest.raises((PySparkException, Py4JJavaError)):
        totals.merge(
            make_unit_totals_df(spark, 5).withColumn(
                "total", F.expr("1 div (key - 4)")
            ),
            1,
        )
    assert values(totals.read()) == [(0, 1)]
    totals.merge(make_unit_totals_df(spark, 1), 1)
    assert values(totals.read()) == [(0, 2)]


def test_small_batches_do_not_rewrite_table(spark, totals, tmp_path):
    totals.merge(make_unit_totals_df(spark, 50_000))
    base_files, (base_folder,) = read_folder_contents(tmp_path), totals.folders_in_use()
    for _ in range(3):
        totals.merge(make_unit_totals_df(spark, 2))
    assert count_input_directories(totals) == 2
    assert base_folder in totals.folders_in_use()
    totals.merge(make_unit_totals_df(spark, 50_000))
    assert count_input_directories(totals) == 1
    assert values(totals.read().groupBy("total").count()) == [(2, 49_998), (5, 2)]
    assert base_files.items() <= read_folder_contents(tmp_path).items()


def test_compaction_preserves_all_rows_in_append_only_log(spark, tmp_path):
    log_table = MergedTable(spark, str(tmp_path), StructType.fromDDL(TOTALS_SCHEMA))
    for _ in range(7):
        log_table.merge(make_unit_totals_df(spark, 1))
    assert count_input_directories(log_table) <= 3
    assert values(log_table.read()) == [(0, 1)] * 7


def test_upsert_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    customers_df = read_table(spark, awkward_dir, "vendor_customers")
    for bucket in (2, 0, 1, 0):
        VENDOR_CUSTOMERS.upsert(
            customers_df.filter(F.pmod(F.hash("*"), 3) == bucket), str(tmp_path)
        )
    stored_df = VENDOR_CUSTOMERS.table(spark, str(tmp_path)).read()
    assert_matches_sql(
        stored_df, load_sql_definition("merge_vendor_customers"), awkward_dir
    )


def test_rows_with_missing_keys_are_quarantined_once(spark, tmp_path):
    rows = [{"fi_id": 1, "customer_key": key} for key in ("k", " ", None)]
    for _ in range(2):
        VENDOR_CUSTOMERS.upsert(make_df(spark, "vendor_customers", rows), str(tmp_path))
    quarantined_df = VENDOR_CUSTOMERS.set_aside(spark, str(tmp_path)).read()
    assert values(quarantined_df, "customer_key") == [(None,), (" ",)]


def test_reload_overwrites_only_selected_tenant_and_vendor(spark, tmp_path):
    def make_prospect_rows(key, *tenants):
        return [{"fi_id": tenant, "prospect_key": key} for tenant in tenants]

    table_path = str(tmp_path / "table")
    initial_dir = write_tables(
        tmp_path / "first",
        prospects=make_prospect_rows("old", 1, 1, 2),
        sparse_prospects=make_prospect_rows("old", 1),
    )
    updated_dir = write_tables(
        tmp_path / "second", prospects=make_prospect_rows("new", 1, 2)
    )
    unified_prospects(spark, initial_dir, table_path)
    vendor_reload_df = unified_prospects(
        spark, updated_dir, table_path, tenants=1, vendor="FICO"
    )
    assert values(vendor_reload_df, "fi_id", "vendor_name", "prospect_key") == [
        (1, "Acxiom", "old"),
        (1, "FICO", "new"),
        (2, "FICO", "old"),
    ]
    tenant_reload_df = unified_prospects(spark, updated_dir, table_path, tenants=1)
    assert values(tenant_reload_df, "fi_id", "prospect_key") == [(1, "new"), (2, "old")]
    assert unified_prospects(spark, initial_dir, table_path).count() == 4


def test_backfill_clears_month_with_no_data(spark, tmp_path):
    def write_payment_sources(*days):
        subscription = {"subscription_id": 1, "provider_id": 1}
        payments = [
            {"subscription_id": 1, "payment_id": "p", "payment_date": day}
            for day in days
        ]
        tables = {"subscriptions": [subscription], "providers": [{"provider_id": 1}]}
        return write_tables(tmp_path / days[-1], payments=payments, **tables)

    table_path = str(tmp_path / "a table")
    monthly_report_backfill(
        spark, write_payment_sources("2023-12-10", "2024-01-10"), output_dir=table_path
    )
    updated_dir = write_payment_sources("2024-02-10")
    backfilled_df = monthly_report_backfill(
        spark, updated_dir, output_dir=table_path, since=date(2024, 1, 31)
    )
    assert values(backfilled_df, "period_date") == [
        (date(2023, 12, 31),),
        (date(2024, 2, 29),),
    ]


def test_backfill_overwrites_only_selected_month(spark, tmp_path):
    def write_subscription_sources(count):
        provider = {"provider_id": 1}
        terms = {"subscriber_id": "s", "effective_date": "2023-12-05", "term": "9"}
        rows = [{**provider, **terms, "subscription_id": i} for i in range(count)]
        return write_tables(
            tmp_path / str(count), subscriptions=rows, providers=[provider]
        )

    table_path = str(tmp_path / "table")
    monthly_report_backfill(spark, write_subscription_sources(1), output_dir=table_path)
    january_run = RunTime.parse("2024-01-20")
    backfilled_df = monthly_report_backfill(
        spark, write_subscription_sources(5), january_run, table_path, january_run.day
    )
    assert values(backfilled_df, "period_date", "quantity") == [
        (date(2023, 12, 31), 1),
        (date(2024, 1, 31), 5),
        (date(2024, 2, 29), 1),
    ]
