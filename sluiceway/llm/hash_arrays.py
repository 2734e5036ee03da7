"""A read-only lookup table from 64-bit hashes to count rows, stored as memory-mapped sorted arrays.

The table is hash-partitioned into shards, each a file written by one task. A file holds the shard's
distinct count rows and one sorted 64-bit entry per key: the high bits of the hash, with the row
index in the low bits. Most keys share a few rows, so a key costs eight bytes. Hash collisions
affect at most about one lookup in 10**8.

Workers memory-map the files, so all tasks on a machine share one copy and the operating system
keeps only the pages in use resident.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from sluiceway.llm.batches import approximate_argsort, run_starts
from sluiceway.storage import create_file, get_arrow_filesystem

_WORD_DTYPE = np.dtype("<u8")
# The operating system limits the number of memory mappings per process.
_MAX_MAPPED = 8192
_INTERPOLATION_SEARCH_THRESHOLD = 256


def group_by_shard(
    hashes: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each non-empty shard's id and the indices of its hashes, preserving input order."""
    shard_ids = (hashes % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    starts = run_starts(shard_ids[order])
    return zip(shard_ids[order[starts]].tolist(), np.split(order, starts[1:]))


@dataclass(frozen=True)
class ShardedCountTable:
    """A table of ``width`` counts per key, in a fully qualified ``folder`` with a unique basename."""

    folder: str
    shards: int
    width: int
    _mapped: dict = field(default_factory=dict, repr=False, compare=False)

    def write_shard(
        self, shard: int, hashes: np.ndarray, rows: np.ndarray, row_indices: np.ndarray
    ):
        """Write a shard file that maps ``hashes[i]`` to the counts ``rows[row_indices[i]]``."""
        row_bits = _row_bits(len(rows))
        entries = hashes >> row_bits << row_bits
        np.bitwise_or(
            entries, row_indices, out=entries, dtype=np.uint64, casting="unsafe"
        )
        entries.sort()
        with create_file(f"{self.folder}/{_shard_file_name(shard)}") as stream:
            for section in (np.array([len(rows)]), rows, entries):
                stream.write(np.ascontiguousarray(section, _WORD_DTYPE).ravel())

    def distribute(self, spark: SparkSession) -> None:
        """Have Spark copy the files to each executor, unless they are on a mounted filesystem."""
        if not self._is_mounted():
            spark.sparkContext.addFile(self.folder, recursive=True)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count row for each hash, or zeros if the hash is not in the table."""
        counts = np.zeros((len(hashes), self.width), np.int64)
        order = approximate_argsort(hashes)
        for shard, positions in group_by_shard(hashes[order], self.shards):
            rows, entries = self._map(shard)
            if len(entries):
                row_bits = _row_bits(len(rows))
                query_indices = order[positions]
                keys = hashes[query_indices] >> row_bits << row_bits
                row_indices = (
                    entries.take(_interpolation_search(entries, keys), mode="clip")
                    ^ keys
                )
                is_hit = row_indices < len(rows)
                counts[query_indices[is_hit]] = rows.take(
                    row_indices[is_hit].view(np.int64), axis=0
                )
        return counts

    def tally(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct count rows and the number of keys that map to each."""
        rows, entries = self._map(shard)
        row_indices = entries & np.uint64((1 << _row_bits(len(rows))) - 1)
        return rows, np.bincount(row_indices.astype(np.int64), minlength=len(rows))

    def _is_mounted(self) -> bool:
        return self.folder.startswith("file:")

    def _map(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        if shard not in self._mapped:
            if len(self._mapped) == _MAX_MAPPED:
                self._mapped.popitem()
            if self._is_mounted():
                _, local_dir = get_arrow_filesystem(self.folder)
            else:
                local_dir = SparkFiles.get(self.folder.rpartition("/")[2])
            with pa.memory_map(
                os.path.join(local_dir, _shard_file_name(shard))
            ) as file:
                words = np.frombuffer(file.read_buffer(), _WORD_DTYPE)
            end = 1 + int(words[0]) * self.width
            self._mapped[shard] = (
                words[1:end].view(np.int64).reshape(-1, self.width),
                words[end:],
            )
        return self._mapped[shard]


def _interpolation_search(entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Find insertion points like ``np.searchsorted``, with fewer CPU cache misses.

    Hashes are uniformly distributed, so the difference between a key and an entry estimates their
    index distance. Three interpolation steps get close for most keys; the rest use a full search.
    """
    if len(keys) < _INTERPOLATION_SEARCH_THRESHOLD:
        return np.searchsorted(entries, keys)
    entry_at = partial(entries.take, mode="clip")
    density = len(entries) / 2**64
    positions = (keys * density).astype(np.int64)
    for _ in range(3):
        positions += ((keys - entry_at(positions)).view(np.int64) * density).astype(
            np.int64
        )
    positions -= 8
    for step in (8, 4, 2, 1):
        positions += step * (entry_at(positions + (step - 1)) < keys)
    unresolved = np.flatnonzero(
        (entry_at(positions) < keys) | (entry_at(positions - 1) >= keys)
    )
    positions[unresolved] = np.searchsorted(entries, keys[unresolved])
    return positions


def _row_bits(num_rows: int) -> int:
    return max(num_rows - 1, 0).bit_length()


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"
