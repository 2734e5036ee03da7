"""Tests that compare the generic operators with simple or brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sluiceway.operators.components import connected_components
from sluiceway.operators.intervals import count_covering_intervals, merge_intervals
from sluiceway.operators.joins import join_by_size, join_salted, size_in_bytes
from sluiceway.workspace import shared_folder
from tests.tables import values


@pytest.fixture
def skewed(spark):
    """Skewed data: a third of the rows are identical, and a fifth of the rest have a null key."""
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 5 > 0, F.col("id"))
    return spark.range(0, 3000, numPartitions=60).select(
        key.alias("key"), (-key).alias("value")
    )


@pytest.fixture
def lookup(spark):
    """Lookup table whose join key (int) is narrower than the key in `skewed` (bigint)."""
    rows = [(1, "hot"), (1, "twice"), (2, "cold"), (None, "never"), (-1, "unused")]
    return spark.createDataFrame(rows, "key int, label string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, no_automatic_broadcast, how):
    salted = join_salted(skewed, lookup, ["key"], how, rows_per_piece=50)
    assert values(salted) == values(skewed.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(
    skewed, lookup, settings, no_automatic_broadcast
):
    with settings({"spark.sql.adaptive.enabled": "false"}):
        salted = join_salted(skewed, lookup, ["key"], "left", rows_per_piece=10)
        rows_per_partition = values(
            salted.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(rows_per_partition)[0] < 3000 / 5


def test_salted_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        join_salted(skewed, lookup, ["key"], "full")


@pytest.mark.parametrize(("spare_bytes", "is_broadcast"), [(0, True), (-1, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    skewed, lookup, no_automatic_broadcast, capsys, spare_bytes, is_broadcast
):
    limit = size_in_bytes(lookup) + spare_bytes
    joined = join_by_size(skewed, lookup, ["key"], broadcast_limit=limit)
    joined.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert values(joined) == values(skewed.join(lookup, "key"))


def brute_force_components(edges) -> list[tuple]:
    components = {}
    for tenant, a, b in edges:
        merged = components.get((tenant, a), {a}) | components.get((tenant, b), {b})
        components.update({(tenant, node): merged for node in merged})
    return sorted(
        (*node, min(component), len(component))
        for node, component in components.items()
    )


@pytest.mark.parametrize("edges_per_task", [10**6, 150])
def test_connected_components_match_brute_force(spark, edges_per_task):
    rng = random.Random(3)
    nodes = [f"n{number}" for number in rng.sample(range(600), 600)]
    edges = [
        *[(1, a, b) for a, b in zip(nodes, nodes[1:])],
        *[(2, "hub", node) for node in nodes],
        *[(3, *rng.choices(nodes, k=2)) for _ in range(300)],
        *[(3, "alone", "alone"), (4, "😀", "￮"), (4, "😀", "￮"), (4, "n1", "n1")],
    ]
    edges_df = spark.createDataFrame(edges, "fi_id bigint, a string, b string")
    assert values(
        connected_components(edges_df, edges_per_task)
    ) == brute_force_components(edges)


def test_overlapping_and_adjacent_intervals_are_merged(spark):
    rng = random.Random(4)
    starts = [(rng.randrange(20), rng.randrange(100)) for _ in range(300)]
    intervals = [(key, start, start + rng.randint(1, 9)) for key, start in starts]
    covered_points = defaultdict(set)
    for key, start, end in intervals:
        covered_points[key].update(range(start, end))

    expected = []
    for key, points in sorted(covered_points.items()):
        merged_starts = sorted(point for point in points if point - 1 not in points)
        merged_ends = sorted(point + 1 for point in points if point + 1 not in points)
        for merged_start, end, previous_end in zip(
            merged_starts, merged_ends, [None, *merged_ends]
        ):
            count = sum(
                row_key == key and merged_start <= start < end
                for row_key, start in starts
            )
            expected.append((key, merged_start, end, count, previous_end))

    df = spark.createDataFrame(intervals, "key int, start int, end int")
    assert values(merge_intervals(df, ["key"])) == expected


def test_covering_intervals_are_counted_at_every_point(spark):
    rng = random.Random(6)
    intervals = [(rng.randrange(40), *rng.choices(range(30), k=2)) for _ in range(200)]
    counts = Counter(
        (key, point) for key, start, end in intervals for point in range(start, end)
    )
    df = spark.createDataFrame(
        [*intervals, (0, None, 5)], "key int, start int, end int"
    )
    assert values(count_covering_intervals(df, ["key"])) == sorted(
        (*key_point, n) for key_point, n in counts.items()
    )


def make_mock_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(
            make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:/work/"})
        )
        == "hdfs:/work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_cluster_session({}))
