"""Tests that streaming results match batch results regardless of ordering, batching or restarts.

All events and addresses are synthetic.
"""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sluiceway.definitions import load_sql_definition
from sluiceway.jobs import JOBS
from sluiceway.plans.customers.current import CAMPAIGN_CONTACTS
from sluiceway.plans.delivery.serving import Exporter
from sluiceway.plans.exports.registry import sql_report
from sluiceway.schemas import SOURCE_TABLES
from sluiceway.sinks.merged import MergedTable
from sluiceway.sources.origins import FolderSource
from sluiceway.sources.tables import stream_table
from sluiceway.streaming.exports import serve_events, stream_exports
from sluiceway.streaming.loads import latest_loads_table, track_latest_loads
from tests.awkward import make_scheduled_event
from tests.comparison import assert_matches_sql
from tests.tables import (
    CATALOG,
    add_file,
    make_catalog_step,
    read_folder_contents,
    make_df,
    values,
    write_tables,
)

STREAMED_TABLES = {
    "stream_latest_loads": "mailing_list",
    "stream_customer_upserts": "campaign_customers",
    "stream_paid_subscriptions": "payments",
}


def split_into_shuffled_batches(data_dir, table_name):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(5).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    return [arrow_table.take(shuffled_indices[offset::3]) for offset in range(3)]


def interrupt_after_first_write(monkeypatch, run_stream):
    """Interrupt a stream after it writes a table but before it checkpoints the micro-batch."""
    original_merge = MergedTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(MergedTable, "merge", merge_then_fail)
        run_stream()


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_stream_matches_batch_after_late_data_and_restart(
    spark, awkward_dir, tmp_path, monkeypatch, name, streamed
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    for table in SOURCE_TABLES.keys() - {streamed}:
        add_file(data_dir, table, pq.read_table(f"{awkward_dir}/{table}.parquet"))

    def run_stream():
        return JOBS[name](spark, data_dir, output_dir)

    first_batch, second_batch, third_batch = split_into_shuffled_batches(
        awkward_dir, streamed
    )
    add_file(data_dir, streamed, first_batch)
    assert_matches_sql(run_stream(), load_sql_definition(name), data_dir)
    add_file(data_dir, streamed, second_batch)
    interrupt_after_first_write(monkeypatch, run_stream)
    add_file(data_dir, streamed, third_batch)
    assert_matches_sql(run_stream(), load_sql_definition(name), awkward_dir)
    assert_matches_sql(run_stream(), load_sql_definition(name), awkward_dir)

    if streamed == "campaign_customers":
        invalid_rows_sql = """
            SELECT * FROM campaign_customers
            WHERE fi_id IS NULL OR load_date_time IS NULL OR coalesce(trim(customer_key), '') = ''
        """
        quarantined_df = CAMPAIGN_CONTACTS.set_aside(spark, output_dir).read()
        assert_matches_sql(quarantined_df, invalid_rows_sql, awkward_dir)


def test_running_stream_updates_table_after_each_file(spark, awkward_dir, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    stream_df = stream_table(spark, data_dir, "mailing_list", files_per_batch=1)
    query = track_latest_loads(stream_df, output_dir, every="100 milliseconds")
    try:
        for batch in split_into_shuffled_batches(awkward_dir, "mailing_list"):
            add_file(data_dir, "mailing_list", batch)
            # Wait twice: the first call can return on a poll that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            latest_loads_df = latest_loads_table(spark, output_dir).read()
            assert_matches_sql(
                latest_loads_df, load_sql_definition("stream_latest_loads"), data_dir
            )
    finally:
        query.stop()


def test_streaming_export_outcomes_match_batch(spark, sample_dir):
    outcomes = stream_exports(spark, sample_dir)
    assert_matches_sql(outcomes, load_sql_definition("export_outcomes"), sample_dir)


def test_handles_duplicate_late_and_replayed_requests(spark, tmp_path, monkeypatch):
    def make_request(request_id, tenant, hour):
        payload = make_scheduled_event(tenant, "prospects")
        return {
            "request_id": request_id,
            "received_at": f"2024-02-15 {hour}:00:00",
            "payload": payload,
        }

    archive_dir = tmp_path / "archive"
    data_dir = write_tables(
        tmp_path / "data",
        export_catalog=CATALOG,
        prospects=[{"fi_id": 1}, {"fi_id": 2}],
        export_requests=[make_request(0, 1, 15)],
    )

    def run_stream():
        return stream_exports(spark, data_dir, str(archive_dir))

    run_stream()
    add_file(
        data_dir,
        "export_requests",
        [make_request(0, 1, 15), make_request(1, 1, 10), make_request(2, 2, 11)],
    )
    interrupt_after_first_write(monkeypatch, run_stream)
    assert values(run_stream(), "request_id", "status") == [
        (request_id, "success") for request_id in range(3)
    ]

    files = sorted(read_folder_contents(archive_dir / "archive-prod-west").items())
    assert [data.split()[-1] for _, data in files] == [b"15:00:00", b"11:00:00"]


def test_custom_sql_export_supports_streaming(spark, tmp_path):
    event = {
        "request_id": 1,
        "received_at": "2024-02-15 10:00",
        "payload": make_scheduled_event(1, "emails"),
    }
    data_dir = write_tables(
        tmp_path / "data",
        prospects=[{"fi_id": 1, "email": "a@x.test"}],
        export_requests=[event],
    )
    catalog_df = make_df(
        spark, "export_catalog", [make_catalog_step("emails", 1, "emails", "emails")]
    )
    exports = {"emails": sql_report("SELECT fi_id, email, :date FROM {prospects}")}
    exporter = Exporter(FolderSource(data_dir), f"{tmp_path}/archive", exports)
    events_df = stream_table(spark, data_dir, "export_requests")
    serve_events(
        events_df, catalog_df, exporter, f"{tmp_path}/state"
    ).awaitTermination()
    assert [*read_folder_contents(tmp_path / "archive").values()] == [
        b"1\x1fa@x.test\x1f2024-02-15\r\n"
    ]
