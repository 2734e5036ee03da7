"""Tests for processing request events into export files and outcomes. All events are synthetic."""

import csv
import json

import pytest
from sluiceway.plans.delivery.groups import export_group
from sluiceway.plans.delivery.log import BATCH_FOLDER
from sluiceway.plans.delivery.outcomes import build_alerts
from sluiceway.plans.delivery.requests import (
    Deployment,
    decode_requests,
    route_requests,
)
from sluiceway.plans.delivery.serving import Exporter
from sluiceway.plans.exports.registry import EXPORTS, sql_report
from sluiceway.sources.origins import FolderSource, TenantCopySource
from tests.awkward import make_notification_event, make_scheduled_event
from tests.tables import (
    CATALOG,
    make_catalog_step,
    read_folder_contents,
    make_df,
    values,
    write_tables,
)

BUCKET = "archive-test-east"
NOON = "2024-02-15 12:00:00"


def make_event_rows(*events):
    """Build request rows from events, each a payload or a (payload, received_at) tuple."""
    timestamped_events = [
        event if isinstance(event, tuple) else (event, NOON) for event in events
    ]
    return [
        {"request_id": request_id, "payload": payload, "received_at": received_at}
        for request_id, (payload, received_at) in enumerate(timestamped_events)
    ]


def serve(spark, exporter, *events, catalog=CATALOG):
    requests = decode_requests(
        make_df(spark, "export_requests", make_event_rows(*events))
    )
    catalog_df = make_df(spark, "export_catalog", catalog)
    return exporter.serve(
        route_requests(requests, catalog_df, Deployment("test", "east"))
    )


def build_daily_export_path(export_name, tenant, day="2024-02-15"):
    return (
        f"{BUCKET}/reservoir/{export_name}/{tenant}/vendor_main/{day}/{export_name}.txt"
    )


def encode_record(*fields) -> bytes:
    return "\x1f".join(map(str, fields)).encode() + b"\r\n"


def test_classifies_and_parses_events(spark):
    message = {"FIID": "7", "Table": "lists"}
    hybrid_event = json.loads(make_notification_event(message)) | {
        "FIID": 8,
        "Table": "features",
    }
    cases = [
        (make_notification_event(message), "notification", "7", "lists"),
        (make_notification_event({"FIID": 7, "Extra": [1]}), "notification", "7", None),
        (make_notification_event({"Name": "loader"}), "notification", None, None),
        (make_notification_event(message, {"FIID": "8"}), "notification", "7", "lists"),
        (
            json.dumps({"Records": [*hybrid_event["Records"], 5]}),
            "notification",
            "7",
            "lists",
        ),
        (
            json.dumps({"Records": [5, *hybrid_event["Records"]]}),
            "malformed",
            None,
            None,
        ),
        (f"{make_scheduled_event(7, 'lists')} and more", "malformed", None, None),
        (make_scheduled_event(None, "monthly"), "scheduled", None, "monthly"),
        (
            make_scheduled_event(7, "lists", source="AWS.Events"),
            "scheduled",
            "7",
            "lists",
        ),
        (make_scheduled_event(7, "lists", source=""), "scheduled", "7", "lists"),
        (json.dumps(hybrid_event | {"source": "aws"}), "scheduled", "8", "features"),
        (
            json.dumps(hybrid_event | {"source": "aws.events.relay"}),
            "notification",
            "7",
            "lists",
        ),
        (
            '{"source": "aws.events", "fiid": 7, "table": "lists"}',
            "scheduled",
            None,
            None,
        ),
        (make_scheduled_event(7, "lists", source="console"), "unknown", None, None),
        ("{}", "unknown", None, None),
        ('{"Records": [ ]}', "unknown", None, None),
        ('{"Records": [{}]}', "malformed", None, None),
        (make_notification_event("{'FIID': '7'}"), "malformed", None, None),
        (
            make_notification_event('{"FIID": "7", "Table": "li'),
            "malformed",
            None,
            None,
        ),
        (f"[{make_scheduled_event(7, 'lists')}]", "malformed", None, None),
        ("null", "malformed", None, None),
        (None, "malformed", None, None),
    ]
    rows = make_event_rows(*[case[0] for case in cases])
    decoded_df = decode_requests(make_df(spark, "export_requests", rows + rows[:3]))
    assert values(
        decoded_df, "request_id", "event_type", "requested_fi_id", "export_key"
    ) == [(request_id, *case[1:]) for request_id, case in enumerate(cases)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("sources"),
        vendor_customers=[{"fi_id": tenant, "customer_key": "c"} for tenant in (1, 2)],
        prospect_customer_mapping=[
            {"fi_id": tenant, "prospect_key": "p", "customer_key": "c"}
            for tenant in (1, 3)
        ],
        mailing_list=[
            {
                "fi_id": 1,
                "customer_key": key,
                "list_name": "[Entity]Gold",
                "load_date_time": time,
            }
            for key, time in [
                ("old", "2024-02-14 09:00:00"),
                ("new", "2024-02-15 09:00:00"),
            ]
        ],
        feature_signup=[{"fi_id": 5, "feature_name": "f"}],
        export_catalog=CATALOG,
    )


@pytest.fixture
def exporter(data_dir, tmp_path):
    return Exporter(FolderSource(data_dir), str(tmp_path))


def test_export_group_stops_at_first_empty_step(spark, exporter, tmp_path):
    outcomes = serve(
        spark,
        exporter,
        *[make_scheduled_event(tenant, "enriched") for tenant in (1, 2, 3)],
    )
    assert values(outcomes, "request_id", "step", "status", "message") == [
        (0, 1, "success", "successful export for FIID: 1 and Export Name: enriched"),
        (0, 2, "success", "successful export for FIID: 1 and Export Name: links"),
        (1, 1, "success", "successful export for FIID: 2 and Export Name: enriched"),
        (
            1,
            2,
            "empty",
            "ValueError ('No results to export! FIID: 2 Export Name: links',)",
        ),
        (
            2,
            1,
            "empty",
            "ValueError ('No results to export! FIID: 3 Export Name: enriched',)",
        ),
        (2, 2, "skipped", None),
    ]
    files = read_folder_contents(tmp_path)
    assert set(files) == {
        build_daily_export_path("enriched", 1),
        build_daily_export_path("enriched", 2),
        build_daily_export_path("links", 1),
    }
    assert files[build_daily_export_path("links", 1)] == encode_record(
        "p", "c", 1, "FICO", "", NOON
    )


def test_writes_one_file_per_day_as_of_latest_request(spark, exporter, tmp_path):
    times = ["2024-02-14 23:59:59", "2024-02-15 17:00:00.5", "2024-02-15 10:00:00"]
    events = [
        (make_scheduled_event(1, key), time)
        for key in ("lists", "enriched")
        for time in times
    ]
    serve(spark, exporter, *events, (make_scheduled_event("all", "features"), times[0]))
    files = read_folder_contents(tmp_path)
    assert len(files) == 7
    assert files[build_daily_export_path("lists", 1, "2024-02-14")] == encode_record(
        "old", "Gold", 1, "2024-02-14 09:00:00"
    )
    assert files[build_daily_export_path("lists", 1)] == encode_record(
        "new", "Gold", 1, "2024-02-15 09:00:00"
    )
    assert files[build_daily_export_path("links", 1)] == encode_record(
        "p", "c", 1, "FICO", "", "2024-02-15 17:00:00"
    )
    assert files[f"{BUCKET}/settings/2024-02-14/features.txt"] == encode_record(
        5, "f", *[""] * 8
    )


def test_invalid_requests_write_no_files_and_alert_once_each(spark, exporter, tmp_path):
    invalid_events = [
        make_scheduled_event("x", "no_such_key"),
        make_scheduled_event("../1", "enriched"),
        "{}",
        make_notification_event({}),
    ]
    outcomes = serve(spark, exporter, *invalid_events)
    assert values(outcomes, "request_id", "status", "message") == [
        (0, "unknown_key", "export_file_key no_such_key not found!"),
        (1, "error", "invalid FIID: ../1"),
        (1, "skipped", None),
        (2, "error", "unknown event: {}"),
        (3, "unknown_key", "export_file_key None not found!"),
    ]
    assert read_folder_contents(tmp_path) == {}

    alerts = values(build_alerts(outcomes, "nightly", "archive"), "request_id", "alert")
    assert [request_id for request_id, _ in alerts] == [0, 1, 2, 3]
    assert json.loads(alerts[0][1]) == {
        "Error": "export_file_key no_such_key not found!",
        "FIID": "x",
        "ExportFileKey": "no_such_key",
        "Alarm": "FAILURE",
        "Type": "spark",
        "Name": "nightly",
        "Product": "archive",
    }


def test_custom_sql_exports_run_and_fail_independently(spark, data_dir, tmp_path):
    counts_sql = (
        "SELECT :date AS day, fi_id, count(*) FROM {mailing_list} GROUP BY fi_id"
    )
    exports = {
        **EXPORTS,
        "counts": sql_report(counts_sql),
        "broken": sql_report("SELECT fi_id, 1 / 0 AS n FROM {mailing_list}"),
    }
    catalog = [
        make_catalog_step(name, 1, name, name)
        for name in ("counts", "broken", "undefined")
    ]
    exporter = Exporter(FolderSource(data_dir), str(tmp_path), exports)
    events = [make_scheduled_event(1, step["export_key"]) for step in catalog]
    outcomes_df = serve(spark, exporter, *events, catalog=catalog)
    outcomes = values(outcomes_df, "request_id", "status", "message")
    assert [status for _, status, _ in outcomes] == ["success", "error", "error"]
    assert "DIVIDE_BY_ZERO" in outcomes[1][2]
    assert read_folder_contents(tmp_path) == {
        build_daily_export_path("counts", 1): encode_record("2024-02-15", 1, 2)
    }


def test_exports_from_landed_tenant_copies(spark, data_dir, tmp_path):
    make_df(spark, "prospects", [{"fi_id": 1}]).write.parquet(
        f"{tmp_path}/copies/fi_1/prospects"
    )
    source = TenantCopySource(f"{tmp_path}/copies", FolderSource(data_dir))
    events = [
        make_scheduled_event(1, "prospects"),
        make_scheduled_event(2, "prospects"),
        make_scheduled_event(1, "lists"),
    ]
    outcomes = serve(spark, Exporter(source, f"{tmp_path}/archive"), *events)
    assert values(outcomes.filter("status <> 'success'"), "message") == [
        ("no readable source for FIID: 2 and Export Name: prospects",)
    ]
    assert set(read_folder_contents(tmp_path / "archive")) == {
        build_daily_export_path("prospects", 1),
        build_daily_export_path("lists", 1),
    }


def test_export_group_runs_single_key_for_single_tenant(spark, data_dir, tmp_path):
    outcomes = export_group(
        spark, data_dir, export_key="lists", tenants=1, output_dir=str(tmp_path)
    )
    assert values(outcomes, "status", "row_count") == [("success", 1)]
    assert (
        len(
            [
                path
                for path in read_folder_contents(tmp_path)
                if not path.startswith(BATCH_FOLDER)
            ]
        )
        == 1
    )
    unknown_key_outcomes = export_group(spark, data_dir, export_key="nothing")
    assert values(unknown_key_outcomes, "message") == [
        ("export_file_key nothing not found!",)
    ]
