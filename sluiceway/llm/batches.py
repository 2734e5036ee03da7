"""Helpers for processing Arrow batches of text on executors, in slices of bounded size."""

import pickle
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Batch = TypeVar("Batch")

SLICE_BYTES = 2 * 1024 * 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_PUNCTUATION = string.punctuation + "¡¿«»‹›“”„‘’‚–—…·。、，：；！？（）「」،؟।"
# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def set_arrow_batch_size(spark: SparkSession, megabytes: int = 4) -> None:
    """Cap the session's Arrow batch size, since both the JVM and Python hold batches off-heap."""
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF,
        min(spark._jconf.arrowMaxBytesPerBatch(), megabytes << 20),
    )


def iter_with_memory_release(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield a task's batches, releasing unused Arrow memory before and after the task.

    Python workers are reused and would otherwise retain that memory.
    """
    for remaining in (batches, ()):
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        yield from remaining


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``. An oversized row gets its own."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        max_offset = cumulative_sizes[start] - sizes[start] + max_size
        stop = max(
            int(np.searchsorted(cumulative_sizes, max_offset, "right")), start + 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    for texts in iter_with_memory_release(batches):
        yield from (
            texts[rows]
            for rows in slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)
        )


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice record batches by the byte size of their ``text`` column."""
    for batch in iter_with_memory_release(batches):
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (batch[rows] for rows in slice_by_size(sizes, max_bytes))


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to non-null texts, one slice at a time."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_text_slices(batches))

    return F.arrow_udf(apply_to_slices, return_type)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class, which executors may lack."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


@dataclass
class _CloudpickleWrapper:
    model: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)


def to_struct_array(fields: dict[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(v) for v in fields.values()], list(fields)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace."""

    distinct: pa.Array
    # For each word in order: its index into ``distinct``, and the index of its source text.
    index: np.ndarray
    text: np.ndarray
    texts: int

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum integer word weights per text, or count words if no weights are given."""
        return np.bincount(self.text, weights, self.texts).astype(np.int64)

    def spread(self, distinct_word_values: pa.Array) -> np.ndarray:
        """Expand one value per distinct word to one value per word occurrence."""
        return distinct_word_values.to_numpy(zero_copy_only=False)[self.index]


def split_words(texts: pa.Array) -> Words:
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[word_indices]
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    return Words(
        encoded.dictionary, word_indices[is_word], text_indices[is_word], len(texts)
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row of integer columns. The hash depends on column order."""
    state = np.uint64(0)
    for column in columns:
        state = (column.astype(np.uint64, copy=False) + np.uint64(1)) * np.uint64(
            _GOLDEN
        ) + state
        state ^= state >> 30
        state *= np.uint64(_MIX_1)
        state ^= state >> 27
        state *= np.uint64(_MIX_2)
        state ^= state >> 31
    return state


def approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort unsigned 64-bit keys, ignoring their lowest bits.

    Each key's index is packed into those bits, since a sort is far faster than an argsort.
    """
    index_bits = len(keys).bit_length()
    packed = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    return (packed & np.uint64((1 << index_bits) - 1)).view(np.int64)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)
