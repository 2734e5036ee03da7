"""Tests for per-tenant failure isolation, logging and retries. All events are synthetic."""

import json
from sluiceway.clock import RunTime
from sluiceway.plans.delivery.events import export_alerts, export_outcomes
from sluiceway.plans.delivery.groups import export_group, retry_deliveries
from sluiceway.plans.delivery.log import stored_alerts
from sluiceway.plans.delivery.reconciliation import unannounced_loads
from sluiceway.sources.origins import FolderSource
from sluiceway.streaming.exports import stream_exports, stream_failure_alerts
from tests.awkward import make_scheduled_event
from tests.tables import CATALOG, add_file, read_folder_contents, values, write_tables

BUCKET = "archive-prod-west"


def build_prospect_file_key(tenant: int) -> str:
    return f"reservoir/prospects/{tenant}/vendor_main/2024-02-15/prospects.txt"


def make_request_row(
    request_id: int, tenant: int, export_key: str, hour: int = 12
) -> dict:
    payload = make_scheduled_event(tenant, export_key)
    return {
        "request_id": request_id,
        "received_at": f"2024-02-15 {hour}:00",
        "payload": payload,
    }


def test_write_failure_is_isolated_to_one_tenant_and_retry_succeeds(spark, tmp_path):
    tenants = range(1, 13)
    archive = tmp_path / "archive"
    data_dir = write_tables(
        tmp_path / "data",
        export_catalog=CATALOG,
        prospects=[{"fi_id": t} for t in tenants],
    )
    (conflicting_dir := archive / BUCKET / build_prospect_file_key(5)).mkdir(
        parents=True
    )

    outcomes = export_group(
        spark, data_dir, export_key="prospects", output_dir=str(archive)
    )
    assert values(outcomes.filter("status <> 'success'"), "path", "status") == [
        (build_prospect_file_key(5), "error")
    ]
    published = read_folder_contents(archive / BUCKET)
    assert set(published) == {
        build_prospect_file_key(tenant) for tenant in tenants if tenant != 5
    }
    assert values(stored_alerts(spark, data_dir, str(archive)), "tenant") == [("5",)]

    conflicting_dir.rmdir()
    retried = retry_deliveries(
        spark, data_dir, str(archive), RunTime.parse("2024-02-15 19:00")
    )
    assert values(retried, "path", "status") == [
        (build_prospect_file_key(5), "success")
    ]
    assert published.items() < read_folder_contents(archive / BUCKET).items()
    assert stored_alerts(spark, data_dir, str(archive)).isEmpty()


def test_failed_request_succeeds_on_redelivery(spark, tmp_path):
    events = [
        make_request_row(1, 1, "prospects"),
        make_request_row(2, "x", "prospects"),
    ]
    archive = tmp_path / "out"
    data_dir = write_tables(
        tmp_path / "data",
        export_catalog=CATALOG,
        prospects=[{"fi_id": 1}],
        export_requests=events,
    )
    missing_source = FolderSource(str(tmp_path / "nowhere"))
    alerts = stream_failure_alerts(spark, data_dir, str(archive), origin=missing_source)
    assert values(alerts, "request_id", "reason") == [
        (1, "failed"),
        (2, "invalid_tenant"),
    ]

    add_file(data_dir, "export_requests", events)
    outcomes = stream_exports(spark, data_dir, str(archive))
    assert values(outcomes, "request_id", "status") == [(1, "success"), (2, "error")]
    assert list(read_folder_contents(archive / BUCKET)) == [build_prospect_file_key(1)]
    assert values(stored_alerts(spark, data_dir, str(archive)), "request_id") == [(2,)]


def test_request_excludes_later_loads_and_alerts_do_not_rerun_exports(spark, tmp_path):
    archive = tmp_path / "archive"
    data_dir = write_tables(
        tmp_path / "data",
        export_catalog=CATALOG,
        mailing_list=[
            {"fi_id": 1, "load_date_time": f"2024-02-15 {hour}:00"} for hour in (11, 15)
        ],
        export_requests=[
            make_request_row(1, 1, "lists", 10),
            make_request_row(2, 1, "lists", 12),
        ],
    )
    outcomes = export_outcomes(spark, data_dir, str(archive))
    assert values(outcomes, "request_id", "status") == [(1, "empty"), (2, "success")]
    assert [*read_folder_contents(archive / BUCKET).values()] == [
        b"\x1f\x1f1\x1f2024-02-15 11:00:00\r\n"
    ]
    assert [
        row.load_date_time.hour for row in unannounced_loads(spark, data_dir).collect()
    ] == [15]

    contents_before = read_folder_contents(archive)
    assert values(export_alerts(spark, data_dir, str(archive)), "request_id") == [(1,)]
    assert read_folder_contents(archive) == contents_before
