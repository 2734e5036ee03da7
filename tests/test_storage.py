"""Tests that paths resolve identically in Hadoop on the driver and Arrow on executors."""

import pytest

from sluiceway import storage
from sluiceway.workspace import new_output_path, own_scratch, materialize_to_parquet


@pytest.mark.parametrize(
    ("path", "kind", "inside"),
    [
        ("file:/data/a b/100%#?.txt", "local", "/data/a b/100%#?.txt"),
        ("file:///data/x.txt", "local", "/data/x.txt"),
        # The bucket is a placeholder and is never contacted.
        ("gs://anonymous@made-up/a b/x.txt", "gcs", "made-up/a b/x.txt"),
    ],
)
def test_hadoop_paths_are_parsed_literally(path, kind, inside):
    filesystem, resolved_path = storage.get_arrow_filesystem(path)
    assert (filesystem.type_name, resolved_path) == (kind, inside)


def test_qualified_path_resolves_to_original_directory(spark, tmp_path):
    folder = str(tmp_path / "é 100%")
    assert (
        storage.get_arrow_filesystem(storage.qualify_path(spark, folder))[1] == folder
    )


def test_find_last_match_orders_by_name_not_modification_time(spark, tmp_path):
    pattern = f"{tmp_path}/commits/*.json"
    assert storage.find_last_match(spark, pattern) is None
    for version in (2, 10, 9):
        storage.write_text(
            spark, f"{tmp_path}/commits/{version:03d}.json", f"é{version}"
        )
    assert storage.read_text(spark, storage.find_last_match(spark, pattern)) == "é10"


def test_scratch_context_cleans_up_only_its_own_scratch_tables(spark):
    session = spark.newSession()
    existing_df = materialize_to_parquet(session.range(1), "earlier")
    with own_scratch(session):
        scratch_file, *_ = materialize_to_parquet(
            session.range(1), "inner"
        ).inputFiles()
        session.range(1).write.parquet(
            output_path := new_output_path(session, "result")
        )
    assert not storage.exists(spark, scratch_file)
    assert (
        storage.exists(spark, output_path)
        and "/scratch/" not in output_path
        and existing_df.count() == 1
    )
