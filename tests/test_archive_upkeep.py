"""Tests for loading the archive incrementally and purging expired records."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME
from sluiceway.plans.delivery import increments
from sluiceway.plans.delivery.expiry import purge_prospect_files
from sluiceway.plans.delivery.increments import ArchiveTable, load_archived_lists
from sluiceway.plans.delivery.publishing import MAILING_LISTS, PROSPECTS
from sluiceway.plans.exports.extracts import prospect_layout
from sluiceway.sinks.merged import MergedTable
from sluiceway.sources.record_blocks import list_files
from tests.tables import read_folder_contents, make_df, values


def write_mailing_list(archive: Path, tenant: object, day: int, *keys: str) -> None:
    folder = archive / f"reservoir/mailing_list/{tenant}/vendor_livetech/2024-02-{day}"
    folder.mkdir(parents=True, exist_ok=True)
    records = "".join(f"{key}\x1f\x1f{tenant}\x1f\r\n" for key in keys)
    (folder / "mailing_list.txt").write_bytes(records.encode())


def test_loads_only_changed_files_and_recovers_from_failed_run(
    spark, tmp_path, monkeypatch
):
    archive = tmp_path / "archive"
    table = ArchiveTable(spark, f"{tmp_path}/table", MAILING_LISTS)

    def write_file(tenant: int, day: int, *keys: str, trailing_text: str = "") -> None:
        folder = (
            archive / f"reservoir/mailing_list/{tenant}/vendor_livetech/2024-02-{day}"
        )
        folder.mkdir(parents=True, exist_ok=True)
        records = "".join(f"{key}\x1f\x1f{tenant}\x1f\r\n" for key in keys)
        (folder / "mailing_list.txt").write_bytes(f"{records}{trailing_text}".encode())

    assert table.load(str(archive)).isEmpty() and table.rows().isEmpty()
    write_file(1, 14, "kept", "kept")
    write_file(1, 15, "old")
    write_file(2, 15, "withdrawn")
    assert table.load(str(archive)).count() == 3

    # The last record is deliberately malformed.
    write_file(1, 15, "newer", trailing_text="cut off")
    write_file(2, 15, trailing_text="\r\n")
    write_file(3, 15, "added")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(MergedTable, "merge", None)
        table.load(str(archive))
    loaded_df = load_archived_lists(spark, "", str(archive), table.path)
    assert values(loaded_df, "fi_id", "file_date", "customer_key", "loaded_in_run") == [
        *[(1, date(2024, 2, 14), "kept", 1)] * 2,
        (1, date(2024, 2, 15), "newer", 2),
        (3, date(2024, 2, 15), "added", 2),
    ]
    assert values(table.rejected(), "fi_id", "bad_record") == [(1, "cut off"), (2, "")]

    before = read_folder_contents(tmp_path / "table")
    assert (
        table.load(str(archive)).isEmpty()
        and read_folder_contents(tmp_path / "table") == before
    )


def test_avoids_per_file_listing_tasks_and_table_partitions(spark, tmp_path):
    archive = tmp_path / "an archive"
    sc = spark.sparkContext
    tenants = range(10 * sc.defaultParallelism + 40)
    for tenant in tenants:
        write_mailing_list(archive, tenant, 15, "member")
    write_mailing_list(archive, 1, 14)
    write_mailing_list(archive, "lookalike", 15, "member")
    (archive / "reservoir/mailing_list/notes.txt").write_text("not a tenant")

    sc.addJobTag("listing")
    try:
        listed_files = values(
            MAILING_LISTS.list(spark, str(archive)), "path", "length", "modified"
        )
    finally:
        sc.removeJobTag("listing")
    tracker = sc.statusTracker()
    jobs = map(
        tracker.getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag("listing")
    )
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert 0 < sum(stage.numTasks for stage in stages if stage) < len(tenants)
    expected_df = list_files(spark, f"{archive}/reservoir/mailing_list/[0-9]*/*/*/*")
    assert listed_files == values(expected_df, "path", "length", "modified")

    loaded_df = load_archived_lists(spark, "", str(archive), f"{tmp_path}/table")
    assert sorted(row.fi_id for row in loaded_df.collect()) == list(tenants)
    assert len({Path(file).parent for file in loaded_df.inputFiles()}) == 1
    assert {folder.name for folder in (tmp_path / "table").iterdir()} == {
        "ledger",
        "records",
    }


def test_interrupted_partition_overwrite_preserves_other_tenants(
    spark, tmp_path, monkeypatch
):
    archive = tmp_path / "archive"
    table = ArchiveTable(spark, f"{tmp_path}/table", MAILING_LISTS)
    for tenant in (1, 2, 3):
        write_mailing_list(archive, tenant, 15, "old", "old")
    table.load(str(archive))

    def delete_partition_and_fail(*_, **__) -> None:
        shutil.rmtree(tmp_path / "table/records/vendor=livetech/file_date=2024-02-15")
        raise InterruptedError

    write_mailing_list(archive, 1, 15, "new")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(increments, "replace_partitions", delete_partition_and_fail)
        table.load(str(archive))
    write_mailing_list(archive, 2, 15, "newer")
    assert values(table.load(str(archive)), "fi_id", "vendor") == [
        (1, "livetech"),
        (2, "livetech"),
    ]
    assert values(table.rows(), "fi_id", "customer_key", "loaded_in_run") == [
        (1, "new", 2),
        (2, "newer", 2),
        *[(3, "old", 1)] * 2,
    ]


def test_migrates_table_with_one_partition_per_file(spark, tmp_path):
    archive = tmp_path / "archive"
    table = ArchiveTable(spark, f"{tmp_path}/table", MAILING_LISTS)
    write_mailing_list(archive, 1, 14, "first")
    write_mailing_list(archive, 1, 15, "second")
    table.load(str(archive))
    records = spark.read.parquet(f"{table.path}/records").localCheckpoint()
    records.write.parquet(
        f"{table.path}/records", "overwrite", ["vendor", "file_date", "fi_id"]
    )

    write_mailing_list(archive, 2, 15, "third")
    table.load(str(archive))
    assert values(table.rows(), "fi_id", "customer_key", "loaded_in_run") == [
        (1, "first", 1),
        (1, "second", 1),
        (2, "third", 2),
    ]
    assert not list(tmp_path.rglob("fi_id=*"))


def test_purge_rewrites_only_files_with_expired_records_and_deletes_no_files(
    spark, tmp_path
):
    yesterday, today = "2024-02-14", "2024-02-15"
    expiration_dates = {
        1: [today, None],
        2: [yesterday, today, yesterday],
        3: [yesterday],
        4: [yesterday, None],
    }
    rows = [
        {"fi_id": tenant, "full_name": 'a "b"\r\nc', "expiration_date": day}
        for tenant, days in expiration_dates.items()
        for day in days
    ]
    records = make_df(spark, "prospects", rows).select(
        prospect_layout(DEFAULT_RUN_TIME.stamp)
    )
    paths = dict(
        values(
            PROSPECTS.publish(records, str(tmp_path), DEFAULT_RUN_TIME), "fi_id", "path"
        )
    )
    # Truncate this file to simulate corruption.
    (tmp_path / paths[4]).write_bytes((tmp_path / paths[4]).read_bytes()[:-9])
    before = read_folder_contents(tmp_path)

    report = purge_prospect_files(spark, "", str(tmp_path))
    assert values(report, "fi_id", "action", "kept_rows", "removed_rows") == [
        (1, "untouched", 2, 0),
        (2, "rewritten", 1, 2),
        (3, "to_delete", 0, 1),
        (4, "damaged", 2, 0),
    ]
    after = read_folder_contents(tmp_path)
    assert after == before | {paths[2]: after[paths[2]]}
    assert (
        after[paths[2]] in before[paths[2]]
        and yesterday.encode() not in after[paths[2]]
    )
    sizes = values(report.filter(F.col("action") != "to_delete"), "path", "byte_count")
    assert all(len(after[file_path]) == size for file_path, size in sizes)

    assert (
        purge_prospect_files(spark, "", str(tmp_path))
        .filter("action = 'rewritten'")
        .isEmpty()
    )
    assert read_folder_contents(tmp_path) == after
