"""Counts keyed by integer columns, packed into compressed blocks for a shuffle.

A block holds one task's partial counts for one shard, in about a fifth of the space of one Spark
row per key. Columns are stored as byte planes (bytes of equal significance are contiguous), and
all-zero high-order planes are omitted.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sluiceway.llm.batches import hash_rows, approximate_argsort, run_starts

Columns = list[np.ndarray]
HashFunction = Callable[[Columns], np.ndarray]

BLOCK_SCHEMA = pa.schema(
    {"shard": "int32", "size": "int64", "widths": "binary", "block": "binary"}
)
BLOCK_SCHEMA_DDL = "shard int, size bigint, widths binary, block binary"
ENTRIES_AT_ONCE = 1 << 20


class Counts(NamedTuple):
    hashes: np.ndarray
    keys: Columns
    counts: Columns


def partition_counts(
    keys: Columns, counts: Columns, shards: int, hash_fn: HashFunction = hash_rows
) -> pa.Table:
    """Pre-aggregate counts into one block per shard, sorted by first key for better compression."""
    hashes = hash_fn(keys)
    shard_bits = shards.bit_length()
    sort_key = (
        hashes % shards << 64 - shard_bits
        | (keys[0] << 48 | hashes >> 16) >> shard_bits
    )
    hashes, keys, counts = _sum_by_hash(
        Counts(hashes, keys, counts), approximate_argsort(sort_key)
    )

    columns = keys + counts
    widths = bytes(
        (int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns
    )
    planes = np.array(
        [c.view("u1")[byte::8] for c, n in zip(columns, widths) for byte in range(n)]
    )
    shard_ids = hashes % shards
    starts = run_starts(shard_ids)
    sizes = np.diff(starts, append=len(shard_ids))
    blocks = [
        pa.compress(planes[:, start : start + size].ravel(), "zstd", asbytes=True)
        for start, size in zip(starts, sizes)
    ]
    return pa.table(
        [shard_ids[starts], sizes, [widths] * len(blocks), blocks], schema=BLOCK_SCHEMA
    )


def aggregate_blocks(
    blocks: pa.Table, keys: int, counts: int, hash_fn: HashFunction = hash_rows
) -> Iterator[Counts]:
    """Sum a shard's blocks by key. Large shards are yielded in hash-partitioned chunks."""
    planes, widths = _unpack_byte_planes(blocks, keys + counts)
    num_chunks = planes.shape[1] // ENTRIES_AT_ONCE + 1
    chunk_ids = np.zeros(planes.shape[1], np.uint16)
    for start in range(0, len(chunk_ids), ENTRIES_AT_ONCE) if num_chunks > 1 else ():
        batch = slice(start, start + ENTRIES_AT_ONCE)
        chunk_ids[batch] = (
            hash_fn(_planes_to_columns(planes[:, batch], widths[:keys])) >> 32
        ) % num_chunks

    for chunk_id in range(num_chunks):
        columns = _planes_to_columns(
            planes[:, chunk_ids == chunk_id] if num_chunks > 1 else planes, widths
        )
        hashes = hash_fn(columns[:keys])
        order = approximate_argsort(hashes)
        # A stable sort takes linear time on nearly sorted input.
        order = order[np.argsort(hashes[order], kind="stable")]
        yield _sum_by_hash(Counts(hashes, columns[:keys], columns[keys:]), order)


def _sum_by_hash(entries: Counts, order: np.ndarray) -> Counts:
    """Reorder entries by ``order`` and sum the counts of adjacent entries with equal hashes."""
    starts = run_starts(entries.hashes[order])
    first_indices = order[starts]
    run_ends = np.append(starts, len(order))[1:] - 1

    def sum_runs(column: np.ndarray) -> np.ndarray:
        if not column.any():
            return np.zeros(len(starts), np.int64)
        return np.diff(np.cumsum(column[order], dtype=np.int64)[run_ends], prepend=0)

    keys = [column[first_indices] for column in entries.keys]
    return Counts(
        entries.hashes[first_indices], keys, list(map(sum_runs, entries.counts))
    )


def _unpack_byte_planes(
    blocks: pa.Table, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress blocks and return their concatenated byte planes and each column's byte width."""
    blocks = blocks.drop_null().to_pylist()
    widths = np.max(
        [[0] * num_columns, *(list(block["widths"]) for block in blocks)], axis=0
    )
    plane_offsets = np.cumsum(widths) - widths
    planes = np.zeros((widths.sum(), sum(block["size"] for block in blocks)), np.uint8)
    start = 0
    for block in blocks:
        plane_ids = [
            offset + byte
            for offset, n in zip(plane_offsets, block["widths"])
            for byte in range(n)
        ]
        data = np.frombuffer(
            pa.decompress(block["block"], len(plane_ids) * block["size"], "zstd"), "u1"
        )
        planes[plane_ids, start : start + block["size"]] = data.reshape(
            len(plane_ids), -1
        )
        start += block["size"]
    return planes, widths


def _planes_to_columns(planes: np.ndarray, widths: Sequence[int]) -> Columns:
    columns = [np.zeros(planes.shape[1], np.uint64) for _ in widths]
    targets = (
        c.view("u1")[byte::8] for c, n in zip(columns, widths) for byte in range(n)
    )
    for target, plane in zip(targets, planes):
        target[:] = plane
    return columns
