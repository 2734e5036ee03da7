"""Near-duplicate detection with SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007).

Each document gets a 64-bit fingerprint, and fingerprints within a small Hamming distance are
linked. If a fingerprint is split into b blocks and at most d bits differ, then at least b - d
blocks match. Fingerprints are therefore bucketed by every combination of b - d blocks and compared
only within buckets.

Fingerprints are deduplicated before any comparison. Skewed buckets are split into parts, each pair
of parts is compared independently, and each task emits only a spanning forest of the edges it
finds. No step holds a whole cluster in memory or enumerates all of its pairs.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.evaluation import with_pushdown_barrier, let
from sluiceway.llm.batches import iter_with_memory_release, slice_by_size
from sluiceway.llm.corpus import (
    WORD_PATTERN,
    first_value_by_id,
    lower_ascii,
    restore_input_columns,
    text_or_empty,
    add_working_columns,
)
from sluiceway.operators.components import connected_components, min_reachable_nodes
from sluiceway.operators.joins import join_by_size
from sluiceway.workspace import materialize_to_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PART_SIZE = 4096

_FINGERPRINT_BITS = 64
# More blocks give longer bucket keys but replicate each fingerprint more often. They pay off once
# a bucket would hold this many unrelated fingerprints.
_EXPECTED_BUCKET_SIZE = 256
_CELLS_PER_BATCH = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and is
    null only if all those ids are null. A null or blank text has fingerprint 0 and is clustered
    normally. Duplicate rows are preserved, other columns are ignored, and empty input produces no
    rows.
    """
    clustered = _assign_components(docs, shingle_words, max_distance, part_size)
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return exactly one unchanged row per component found by :func:`cluster_near_duplicates`.

    The row with the smallest id is kept. If several rows share that id, including exact duplicates,
    only one of them is kept.
    """
    keep_flags = materialize_to_parquet(
        _assign_components(docs, shingle_words, max_distance, part_size)
        .filter(F.col("keeper").isNotNull())
        .select("row_key", (F.col("row_key") == F.col("keeper")).alias("stays"))
        .distinct(),
        "near-copy-verdicts",
    )
    flagged_docs = join_by_size(
        add_working_columns(docs, row_key=_row_key()), keep_flags, ["row_key"], "left"
    )
    singletons = flagged_docs.filter(F.col("stays").isNull())
    return restore_input_columns(singletons).union(
        restore_input_columns(flagged_docs.filter("stays").dropDuplicates(["row_key"]))
    )


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``: the bits set in more than half of the XXH64 hashes of the word shingles.

    ASCII letters are lowercased, and a text shorter than ``shingle_words`` forms a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                F.array_join(F.slice(words, start, shingle_words), " ")
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    words = F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(WORD_PATTERN), 0)
    hashed_docs = add_working_columns(
        docs, hashes=with_pushdown_barrier(let(words, hash_shingles))
    )
    return restore_input_columns(
        hashed_docs,
        {"fingerprint": F.arrow_udf(_compute_simhashes, "bigint")("hashes")},
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and have one row per ``fingerprint``.
    """
    masks = F.array(*map(F.lit, block_masks(max_distance, fingerprints.count())))
    buckets = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
    )
    skewed_buckets = materialize_to_parquet(
        buckets.groupBy("bucket")
        .agg(F.ceil(F.count("*") / part_size).alias("parts"))
        .filter(F.col("parts") > 1),
        "crowded-buckets",
    )
    bucket_parts = materialize_to_parquet(
        join_by_size(buckets, skewed_buckets, ["bucket"], "left")
        .fillna({"parts": 1})
        .groupBy(
            "bucket", "parts", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter((F.col("parts") > 1) | (F.size("members") > 1)),
        "bucket-parts",
    )
    left = bucket_parts.selectExpr(
        "bucket",
        "members AS left",
        "part AS low",
        "explode(sequence(part, parts - 1)) AS high",
    )
    right = bucket_parts.selectExpr(
        "bucket",
        "members AS right",
        "part AS high",
        "explode(sequence(0, part)) AS low",
    )
    part_pairs = left.join(right, ["bucket", "low", "high"]).select("left", "right")
    return part_pairs.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance), "a bigint, b bigint"
    )


def block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return signed bit masks such that any pair within ``max_distance`` matches under at least one."""
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16")
    min_key_bits = math.log2(max(n_fingerprints, 1) / _EXPECTED_BUCKET_SIZE)
    n_key_blocks = 2
    while (
        _FINGERPRINT_BITS * n_key_blocks / (n_key_blocks + max_distance) < min_key_bits
    ):
        n_key_blocks += 1
    n_blocks = n_key_blocks + max_distance
    boundaries = [
        1 << (_FINGERPRINT_BITS * block // n_blocks) for block in range(n_blocks + 1)
    ]
    blocks = [high - low for low, high in pairwise(boundaries)]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, n_key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, part_size: int
) -> DataFrame:
    """Assign each row to a component. ``keeper`` is the canonical row's key, or null for singletons."""
    keyed_docs = docs.select("doc_id", "text", _row_key().alias("row_key"))
    doc_fingerprints = materialize_to_parquet(
        add_fingerprints(keyed_docs, shingle_words).drop("text"), "fingerprints"
    )
    first_by_id = first_value_by_id(
        F.col("first"), F.col("first.doc_id"), "smallest", F.col("first.row_key")
    )
    distinct_fingerprints = materialize_to_parquet(
        doc_fingerprints.select(
            "fingerprint", F.struct("doc_id", "row_key").alias("first")
        )
        .groupBy("fingerprint")
        .agg(first_by_id.alias("first"), F.count("*").alias("copies")),
        "distinct-fingerprints",
    )
    edges = materialize_to_parquet(
        link_fingerprints(distinct_fingerprints, max_distance, part_size).distinct(),
        "links",
    )
    # Components are computed per tenant. The corpus is one tenant, which must not go to a single task.
    components = connected_components(
        edges.withColumn("fi_id", F.lit(0).cast("bigint")), edges_per_task=0
    )
    cluster_members = materialize_to_parquet(
        distinct_fingerprints.join(
            components.selectExpr("node AS fingerprint", "component"),
            "fingerprint",
            "left",
        )
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
        ),
        "grouped-fingerprints",
    )
    canonical_rows = materialize_to_parquet(
        cluster_members.groupBy("root").agg(first_by_id.alias("first")), "keepers"
    ).selectExpr("root", "first.doc_id AS keeper_id", "first.row_key AS keeper")
    canonical_lookup = join_by_size(
        cluster_members.drop("first"), canonical_rows, ["root"]
    ).drop("root")
    return join_by_size(
        doc_fingerprints, canonical_lookup, ["fingerprint"], "left"
    ).withColumn("component_id", F.coalesce("keeper_id", "doc_id"))


def _row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that distinguishes rows with null or duplicate ids."""
    return F.md5(
        F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")
    )


def _compute_simhashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute the SimHash of each list of shingle hashes.

    Bits are counted with per-byte histograms, which is cheaper than unpacking all 64 bits.
    """
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    for batch in iter_with_memory_release(batches):
        sizes = pc.list_value_length(batch).to_numpy()
        for row_slice in slice_by_size(sizes + 256, _CELLS_PER_BATCH):
            hash_bytes = (
                batch[row_slice].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
            )
            n_shingles = sizes[row_slice]
            bin_offsets = np.repeat(np.arange(len(n_shingles)) * 256, n_shingles)
            bit_counts = [
                np.bincount(
                    bin_offsets + byte, minlength=256 * len(n_shingles)
                ).reshape(-1, 256)
                @ byte_to_bits
                for byte in hash_bytes.T
            ]
            majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
            yield pa.array(np.packbits(majority, axis=1).view(np.int64).ravel())


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges within the Hamming distance limit, periodically compacted to a spanning forest."""
    for batch in batches:
        edges = [np.empty((2, 0), np.uint64)]
        n_new_edges = 0
        for left, right in zip(*map(_iter_fingerprint_lists, batch.columns)):
            chunk_size = max(_CELLS_PER_BATCH // len(right), 1)
            for start in range(0, len(left), chunk_size):
                left_chunk = left[start : start + chunk_size]
                i, j = np.nonzero(
                    np.bitwise_count(left_chunk[:, None] ^ right) <= max_distance
                )
                edges.append(np.array([left_chunk[i], right[j]]))
                n_new_edges += len(i)
                if n_new_edges > _CELLS_PER_BATCH:
                    edges, n_new_edges = [_spanning_forest(edges)], 0
        yield pa.record_batch(
            list(_spanning_forest(edges).view(np.int64)), names=["a", "b"]
        )


def _iter_fingerprint_lists(lists: pa.ListArray) -> Iterator[np.ndarray]:
    values = lists.values.to_numpy().view(np.uint64)
    return (
        values[start:end] for start, end in pairwise(lists.offsets.to_numpy().tolist())
    )


def _spanning_forest(edges: list[np.ndarray]) -> np.ndarray:
    """Return a minimal set of edges with the same connected components."""
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    roots = nodes[min_reachable_nodes(*endpoints.reshape(2, -1), len(nodes))]
    return np.array([roots, nodes])[:, roots != nodes].copy(order="C")
