"""Tests for the exported datasets, using small hand-written inputs."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from sluiceway import schemas
from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.jobs import JOBS
from sluiceway.operators.layout import conform_to_layout
from sluiceway.plans.exports import extracts, monthly, snapshots
from sluiceway.plans.subscriptions.summaries import subscriber_summary_counts
from tests.tables import make_df, values, write_tables

EXPECTED_COLUMN_COUNTS = {
    "export_prospects": 46,
    "export_sparse_prospects": 46,
    "export_vendor_customers": 26,
    "export_prospect_customer_mapping": 6,
    "export_feature_signup": 10,
    "export_mailing_list": 4,
    "export_campaign_customers": 32,
    "export_subscriber_summary": 8,
    "export_referral_fee_summary": 5,
    "export_subscriber_detail_status": 7,
}


def test_exports_have_expected_column_counts(spark, empty_dir):
    assert {
        name: len(JOBS[name](spark, empty_dir).columns)
        for name in EXPECTED_COLUMN_COUNTS
    } == EXPECTED_COLUMN_COUNTS


def test_sparse_prospects_follow_main_layout_column_order(spark, tmp_path):
    source_schema = schemas.SOURCE_TABLES["sparse_prospects"]
    row = {name: name for name in source_schema.names} | {
        "fi_id": 7,
        "age": 40,
        "distance_to_branch": "1.50",
        "expiration_date": "2024-05-01",
        "data_load_date": "2024-01-02 23:59:59",
    }
    data_dir = write_tables(tmp_path, sparse_prospects=[row])
    (record,) = extracts.export_sparse_prospects(spark, data_dir).collect()

    assert record[:6] == (
        "prospect_key",
        7,
        "branch_id",
        "master_person_id",
        "email",
        None,
    )
    assert record[6:11] == ("full_name", "first_name", "middle_name", "last_name", None)
    assert record[11:20] == schemas.ADDRESS_COLUMNS
    assert record[20:41] == (None,) * 14 + (40, Decimal("1.50")) + (None,) * 5
    assert record[41:] == (
        date(2024, 5, 1),
        "Acxiom",
        "vendor_person_id",
        "2024-01-02",
        DEFAULT_RUN_TIME.at,
    )


def test_snapshot_keeps_all_rows_of_latest_daily_load_per_tenant(spark):
    loads = [
        (1, "yesterday", "2024-02-14 23:59:59"),
        (1, "morning", "2024-02-15 08:00:00"),
        (1, "noon", "2024-02-15 12:00:00"),
        (1, "noon", "2024-02-15 12:00:00"),
        (1, "tomorrow", "2024-02-16 00:00:00"),
        (2, "midnight", "2024-02-15 00:00:00"),
        (3, "yesterday", "2024-02-14 12:00:00"),
        (None, "nobody's", "2024-02-15 12:00:00"),
    ]
    rows = [
        dict(zip(("fi_id", "customer_key", "load_date_time"), load)) for load in loads
    ]
    result = snapshots.mailing_list_snapshot(
        make_df(spark, "mailing_list", rows), DEFAULT_RUN_TIME
    )
    assert values(result, "fi_id", "customer_key") == [
        (1, "noon"),
        (1, "noon"),
        (2, "midnight"),
    ]


def test_tag_is_removed_in_one_case_sensitive_pass(spark):
    cases = {
        "[Entity] a[Entity]": " a",
        "[entity]t": "[entity]t",
        "[En[Entity]tity]": "[Entity]",
    }
    df = make_df(spark, "mailing_list", [{"list_name": name} for name in cases])
    assert (
        dict(df.select("list_name", snapshots.untagged_list_name()).collect()) == cases
    )


def test_summary_deduplicates_product_levels_and_counts_report_totals(spark, tmp_path):
    base_subscription = {
        "subscriber_id": "s",
        "provider_id": 1,
        "effective_date": "2024-02-20",
    }
    data_dir = write_tables(
        tmp_path,
        providers=[{"provider_id": 1, "provider_name": "Acme"}],
        subscriptions=[
            {**base_subscription, "subscription_id": 1, "product_type": "Basic"},
            {**base_subscription, "subscription_id": 2, "product_type": "BASIC "},
            {
                **base_subscription,
                "subscription_id": 3,
                "product_type": "Basic",
                "subscriber_id": " ",
            },
            {
                **base_subscription,
                "subscription_id": 4,
                "product_type": "Basic",
                "subscriber_id": " ",
            },
            {
                **base_subscription,
                "subscription_id": 5,
                "product_type": "Basic",
                "provider_id": 9,
            },
        ],
        payments=[
            {
                "payment_id": payment_id,
                "subscription_id": subscription_id,
                "payment_date": "2024-02-29",
            }
            for payment_id, subscription_id in [
                ("p1", 1),
                ("p2", 1),
                ("p3", 3),
                ("", 4),
            ]
        ],
    )
    expected_prefix = (date(2024, 2, 29), 0, None, "Acme", "Acme BASIC ", None)
    assert values(monthly.export_subscriber_summary(spark, data_dir)) == [
        (*expected_prefix, 1, DEFAULT_RUN_TIME.at)
    ]
    assert values(subscriber_summary_counts(spark, data_dir)) == [(*expected_prefix, 3)]


@pytest.mark.parametrize("name", ["export_vendor_customers", "export_mailing_list"])
def test_full_export_equals_union_of_tenant_exports(spark, awkward_dir, name):
    run = RunTime(datetime(2024, 2, 15, 9, 30))
    full_df = JOBS[name](spark, awkward_dir, run)
    first, *others = [
        tenant for (tenant,) in values(full_df.select("fi_id").distinct())
    ]
    first_df, others_df = (
        JOBS[name](spark, awkward_dir, run, tenants) for tenants in (str(first), others)
    )
    assert values(first_df.select("fi_id").distinct()) == [(first,)]
    assert values(first_df.union(others_df)) == values(full_df)


@pytest.mark.parametrize("tenant", ["1 OR 1=1", "../1", "", "1\n", "-1", "9" * 19])
def test_invalid_tenant_id_is_rejected(spark, empty_dir, tenant):
    with pytest.raises(ValueError, match="Not a tenant id"):
        extracts.export_prospects(spark, empty_dir, tenants=tenant)


def test_conform_to_layout_rejects_missing_columns_and_unknown_overrides(spark):
    df = make_df(spark, "payments", [])
    with pytest.raises(AnalysisException):
        conform_to_layout(df, schemas.build_schema("payment_id", "email"))
    with pytest.raises(ValueError, match="emial"):
        conform_to_layout(df, schemas.build_schema("payment_id", "email"), emial=None)
