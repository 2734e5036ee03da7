"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from sluiceway.jobs import JOBS

PROJECTION_QUERIES = (
    "export_prospects",
    "export_sparse_prospects",
    "export_vendor_customers",
    "export_prospect_customer_mapping",
    "export_feature_signup",
    "subscription_status",
    "subscription_status_changes",
)
EXPECTED_SCAN_COUNTS = {
    "export_subscriber_summary": 3,
    "payment_reconciliation": 3,
    "subscriber_coverage_spells": 1,
    "customer_address_history": 1,
    "approx_list_reach": 1,
    "profile_prospect_columns": 1,
    "vendor_overlap": 2,
    "prospect_conversion": 3,
    "route_export_requests": 2,
}


@pytest.fixture
def plan_of(spark, sample_dir, settings, capsys):
    def get_physical_plan(name: str, **kwargs) -> str:
        with settings({"spark.sql.maxMetadataStringLength": "2000"}):
            JOBS[name](spark, sample_dir, **kwargs).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", PROJECTION_QUERIES)
def test_projections_do_not_shuffle(plan_of, name):
    assert not re.search("Exchange|Python|Arrow", plan_of(name))


@pytest.mark.parametrize(("name", "tables"), EXPECTED_SCAN_COUNTS.items())
def test_reports_scan_each_table_once_and_stay_in_the_jvm(plan_of, name, tables):
    plan = plan_of(name)
    assert plan.count("FileScan") == tables
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Arrow", plan)


def test_large_snapshot_is_filtered_without_shuffle(plan_of, no_automatic_broadcast):
    plan = plan_of("export_campaign_customers")
    assert "BroadcastHashJoin" in plan
    assert not re.search("Exchange hashpartitioning|Window", plan)


def test_tenant_and_date_filters_are_pushed_down(plan_of):
    filters_per_scan = re.findall(
        r"PushedFilters: \[(.*?)\]", plan_of("export_mailing_list", tenants=7)
    )
    assert len(filters_per_scan) == 2
    for pushed_filters in filters_per_scan:
        assert "EqualTo(fi_id,7)" in pushed_filters
        assert "GreaterThanOrEqual(load_date_time,2024-02-15T00:00)" in pushed_filters
        assert "LessThan(load_date_time,2024-02-16T00:00)" in pushed_filters


def test_month_filter_is_pushed_down_to_payments_scan(plan_of):
    assert "GreaterThanOrEqual(payment_date,2024-02-01)" in plan_of(
        "referral_fee_totals"
    )


def test_unused_columns_are_pruned(plan_of):
    read_schemas = re.findall(r"ReadSchema: (\S+)", plan_of("vendor_overlap"))
    assert read_schemas == ["struct<fi_id:bigint,email:string>"] * 2
