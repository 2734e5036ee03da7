"""Tests for publishing single files and reconciling them against the source tables."""

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sluiceway import storage
from sluiceway.clock import DEFAULT_RUN_TIME
from sluiceway.plans.delivery.publishing import MAILING_LISTS, publish_single_files
from sluiceway.plans.delivery.reconciliation import reconcile_mailing_lists
from sluiceway.sinks import joining
from sluiceway.sinks.archive import PublishError, publish_files
from sluiceway.sinks.staging import StagingDirectory
from tests.stores import PART_BYTES, FakeObjectStore, append_local_files
from tests.tables import add_file, read_folder_contents, values, write_tables

SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
}


def publish(spark, root, *rows):
    return publish_files(
        spark.createDataFrame(list(rows), "path string, text string"), str(root)
    )


def make_skewed_file_rows(spark):
    small_file_path = F.format_string("%d/small.txt", "id")
    path = F.when(F.col("id") % 100 > 0, "large.txt").otherwise(small_file_path)
    return spark.range(0, 20_000, numPartitions=6).select(path.alias("path"), "id")


def assert_every_id_is_stored_once(manifest, root):
    files = read_folder_contents(root)
    assert sorted(int(line) for data in files.values() for line in data.split()) == [
        *range(20_000)
    ]
    assert files["300/small.txt"] == b"300\r\n"
    assert values(manifest) == sorted(
        (path, data.count(b"\r\n"), len(data)) for path, data in files.items()
    )


@pytest.mark.parametrize("store", ["mounted", "multipart", "appending", "plain"])
def test_concatenates_large_file_from_parts(
    spark, settings, tmp_path, monkeypatch, store
):
    monkeypatch.setattr(storage, "append_files", append_local_files)
    concat_inputs = []
    concatenate = {
        "mounted": joining.join_at_offsets,
        "multipart": joining.MultipartUpload(
            lambda: FakeObjectStore(tmp_path / "uploads"), PART_BYTES
        ),
        "appending": joining.join_in_the_store,
        "plain": joining.join_by_copying,
    }[store]
    with settings(SMALL_PARTITION_SETTINGS):
        manifest = publish_files(
            make_skewed_file_rows(spark),
            str(tmp_path / "archive"),
            lambda files, staging: concat_inputs.append(files)
            or concatenate(files, staging),
        )
    assert len(concat_inputs[0].filter(F.col("path") == "large.txt").first().pieces) > 1
    assert_every_id_is_stored_once(manifest, tmp_path / "archive")


def test_failed_multipart_upload_preserves_existing_file(spark, settings, tmp_path):
    root = tmp_path / "archive"
    publish(spark, root, ("large.txt", "old"))
    failing_upload = joining.MultipartUpload(
        lambda: FakeObjectStore(tmp_path / "uploads", 3), PART_BYTES
    )
    with settings(SMALL_PARTITION_SETTINGS), pytest.raises(
        PublishError, match="large.txt.*part 3 was lost"
    ):
        publish_files(make_skewed_file_rows(spark), str(root), failing_upload)
    assert (
        read_folder_contents(root)["large.txt"] == b"old\r\n"
        and len(read_folder_contents(root)) == 201
    )


@pytest.mark.parametrize("step", ["write_pieces", "move_into_place"])
def test_task_retries_are_idempotent(spark, settings, tmp_path, monkeypatch, step):
    original_method = getattr(StagingDirectory, step)

    def fail_on_first_attempt(*args):
        results = list(original_method(*args))
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        yield from results

    monkeypatch.setattr(StagingDirectory, step, fail_on_first_attempt)
    with settings(SMALL_PARTITION_SETTINGS):
        manifest = publish_files(make_skewed_file_rows(spark), str(tmp_path))
    assert_every_id_is_stored_once(manifest, tmp_path)


def test_incomplete_file_is_not_published(spark, settings, tmp_path, monkeypatch):
    monkeypatch.setattr(joining, "copy_to_offset", lambda staging, placement: None)
    with settings(SMALL_PARTITION_SETTINGS), pytest.raises(
        PublishError, match="large.txt is damaged"
    ):
        publish_files(make_skewed_file_rows(spark), str(tmp_path))
    assert set(read_folder_contents(tmp_path)) == {
        f"{row_id}/small.txt" for row_id in range(0, 20_000, 100)
    }


def test_rerun_overwrites_only_its_target_files(spark, tmp_path):
    publish(spark, tmp_path, ("a/x.txt", "a long first version"), ("a/y.txt", "kept"))
    publish(spark, tmp_path, ("a/x.txt", "new"))
    assert publish(spark, tmp_path).isEmpty()
    assert read_folder_contents(tmp_path) == {
        "a/x.txt": b"new\r\n",
        "a/y.txt": b"kept\r\n",
    }


def test_failed_run_leaves_archive_unchanged(spark, tmp_path):
    publish(spark, tmp_path, ("x.txt", "old"))
    failing_df = spark.range(10).select(
        F.lit("x.txt").alias("path"), (1 / (F.col("id") - 9)).alias("n")
    )
    with pytest.raises(PySparkException):
        publish_files(failing_df, str(tmp_path))
    assert read_folder_contents(tmp_path) == {"x.txt": b"old\r\n"}
    assert [entry.name for entry in tmp_path.iterdir()] == ["x.txt"]


@pytest.mark.parametrize("path", ["../x.txt", "/x.txt", None])
def test_rejects_paths_outside_archive(spark, tmp_path, path):
    with pytest.raises(PySparkException, match="Not a path inside the archive"):
        publish(spark, tmp_path / "archive", ("fine.txt", "a"), (path, "b"))
    assert read_folder_contents(tmp_path) == {}


def test_newly_published_archive_reconciles_as_current(spark, awkward_dir, tmp_path):
    manifest = publish_single_files(spark, awkward_dir, output_dir=str(tmp_path))
    assert values(reconcile_mailing_lists(spark, awkward_dir, str(tmp_path))) == [
        (tenant, "current", row_count, row_count, 0, 0)
        for tenant, row_count in values(manifest, "fi_id", "row_count")
    ]


def test_reconciliation_detects_missing_stale_and_corrupt_files(spark, tmp_path):
    def make_batch(tenant, hour, *keys):
        load_time = f"2024-02-15 {hour}:00:00"
        return [
            {"fi_id": tenant, "customer_key": key, "load_date_time": load_time}
            for key in keys
        ]

    root = tmp_path / "archive"
    initial_rows = (
        make_batch(1, 10, "a")
        + make_batch(2, 10, "a", "a", "b", "")
        + make_batch(3, 10, "a")
    )
    data_dir = write_tables(tmp_path / "data", mailing_list=initial_rows)
    manifest = publish_single_files(spark, data_dir, output_dir=str(root))
    paths = dict(values(manifest, "fi_id", "path"))
    add_file(
        data_dir,
        "mailing_list",
        make_batch(2, 15, "a", "c", None) + make_batch(4, 15, "a"),
    )
    # Append a synthetic, deliberately malformed record.
    (root / paths[3]).write_bytes((root / paths[3]).read_bytes() + b"cut off\r\n")

    before = read_folder_contents(root)
    assert values(reconcile_mailing_lists(spark, data_dir, str(root))) == [
        (1, "current", 1, 1, 0, 0),
        (2, "stale", 4, 3, 1, 2),
        (3, "current", 2, 1, 0, 1),
        (4, "missing", 0, 1, 1, 0),
    ]
    assert read_folder_contents(root) == before
    assert MAILING_LISTS.read(spark, str(root), DEFAULT_RUN_TIME).rejected.count() == 1
