import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from sluiceway.llm import queries, simhash
from sluiceway.llm.corpus import read_corpus_table
from sluiceway.operators import components
from tests.llm.samples import (
    assert_extras_unchanged,
    collect_multiset,
    lowered,
    generate_text,
    table,
    split_into_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_into_words(lowered(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(nodes, edges) -> dict:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[a] | component_by_node[b], merged
                )
            )
    return component_by_node


def brute_force_edges(fingerprints, max_distance: int = 4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(rows) -> Counter:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    component_by_node = find_components(fingerprints, brute_force_edges(fingerprints))

    def get_component_id(fp):
        return min(
            (
                i
                for i, v in doc_fingerprints
                if i is not None and v in component_by_node[fp]
            ),
            default=None,
        )

    return Counter(
        (doc_id, f"{fp:016x}", get_component_id(fp)) for doc_id, fp in doc_fingerprints
    )


def test_components_match_reference(docs, rows):
    clustered_rows = simhash.cluster_near_duplicates(docs).collect()
    assert Counter(
        (i, f"{v % 2**64:016x}", c) for i, v, c in clustered_rows
    ) == reference_components(rows)


@pytest.mark.parametrize(
    ("distance", "part_size"), [(4, 4096), (4, 7), (2, 20), (0, 5)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, distance, part_size
):
    rng = random.Random(1)
    fingerprints = set()
    for _ in range(8):
        fp = rng.getrandbits(64)
        for _ in range(40):
            fingerprints.add(fp - 2**63)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                fp ^= 1 << bit
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = simhash.link_fingerprints(fingerprints_df, distance, part_size).collect()
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, brute_force_edges(fingerprints, distance)
    )


def test_connects_dense_cluster_without_emitting_all_pairs(spark):
    dense_df = spark.range(4096).toDF("fingerprint")
    edges = simhash.link_fingerprints(dense_df, part_size=500).collect()
    assert len(edges) < 10 * 4096
    assert len(find_components(range(4096), edges)[0]) == 4096


@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**9, 10**11])
def test_near_duplicates_share_blocking_key_at_any_corpus_size(fingerprints):
    masks = simhash.block_masks(4, fingerprints)
    rng = random.Random(2)
    assert all(fingerprints / 2 ** (mask % 2**64).bit_count() < 1024 for mask in masks)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_deduplication_keeps_one_row_per_component(spark, rows):
    near_duplicates = [
        (100 + n, generate_text(7, 3000).replace(". ", f". Edit{n} ", 1))
        for n in range(6)
    ]
    deduped_rows = simhash.drop_near_duplicates(
        table(spark, rows + near_duplicates, clashing=True)
    ).collect()
    fingerprints = {reference_fingerprint(text) for _, text in rows + near_duplicates}
    component_by_node = find_components(fingerprints, brute_force_edges(fingerprints))
    assert Counter(
        component_by_node[reference_fingerprint(row["text"])] for row in deduped_rows
    ) == Counter(set(component_by_node.values()))
    assert {row["doc_id"] for row in deduped_rows} == {
        c for _, _, c in reference_components(rows + near_duplicates)
    }
    assert len(deduped_rows) < len(fingerprints)
    assert_extras_unchanged(deduped_rows)


def test_deduplicates_skewed_corpus_too_large_to_broadcast(hot_docs, as_if_huge):
    deduped_rows = simhash.drop_near_duplicates(hot_docs).select("doc_id").collect()
    assert sorted(row[0] for row in deduped_rows) == [
        n for n in range(63_000) if n % 3 or n == 0
    ]


def test_empty_table(no_docs):
    assert simhash.cluster_near_duplicates(no_docs).collect() == []
    assert simhash.drop_near_duplicates(no_docs).collect() == []


def test_sample_report_matches_reference(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_multiset(
        queries.simhash_components(spark, sample_dir), "*"
    ) == reference_components(rows)


def test_edges_are_not_collected_into_single_task(spark, monkeypatch):
    def fail_if_called(edges):
        raise AssertionError(f"One task got {len(edges)} links")

    monkeypatch.setattr(components, "_solve_tenant", fail_if_called)
    rows = [
        (doc_id, f"{generate_text(doc_id % 3, 300)} {doc_id}") for doc_id in range(30)
    ]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    similar_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    clustered_df = simhash.cluster_near_duplicates(table(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert dict(clustered_df.collect()) == {
        n: min(component)
        for n, component in find_components(fingerprints, similar_pairs).items()
    }
