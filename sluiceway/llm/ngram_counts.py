"""Count the n-grams of a corpus and store them in tables of sorted hash arrays.

Words are counted first and assigned token ids by frequency. N-grams of those ids are then
pre-aggregated within each slice of text, hash-partitioned into shards, and aggregated again by the
task that writes the shard. The hash covers the whole n-gram, so a frequent word or context does not
cause skew.

That task also emits the statistics that the next lower order needs: each distinct n-gram adds one
preceding word to its suffix and one following word to its context. The corpus is therefore shuffled
only once, and each lower order shuffles less data.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sluiceway.llm.batches import hash_rows, hash_strings, split_words, iter_text_slices
from sluiceway.llm.count_blocks import (
    BLOCK_SCHEMA,
    BLOCK_SCHEMA_DDL,
    Columns,
    partition_counts,
    aggregate_blocks,
)
from sluiceway.llm.hash_arrays import ShardedCountTable
from sluiceway.workspace import own_scratch, releasing_shuffles, materialize_to_parquet

# Token id of the padding before a text. Id 0 means unknown, and vocabulary ids start above this one.
START_TOKEN = 1
# Indices of an n-gram's statistics. COUNT is its number of occurrences or, below the highest order,
# its continuation count (distinct preceding words). The others describe its one-word extensions:
# the sum of their counts (TOTAL), the sum of the counts above one (REPEATED), and the number of
# extensions with a count of exactly two (TWICE) or more than two (OFTEN).
COUNT, TOTAL, REPEATED, TWICE, OFTEN = range(5)
COUNTS_PER_KEY = 5

# Word counts are already keyed by hash, so the keys need no rehashing.
_IDENTITY_HASH = itemgetter(0)
_SLICE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts: each text's lowercased words, followed by an end token."""

    # The hash of each distinct token, each token's index into those hashes, and the offset of each
    # text's first token.
    hashes: np.ndarray
    index: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = split_words(pc.ascii_lower(texts))
        # A newline is never a word, so it is safe to use as the end token.
        hashes = np.append(hash_strings(words.distinct), hash_strings(pa.array(["\n"])))
        lengths = words.per_text()
        index = np.insert(words.index, np.cumsum(lengths), len(words.distinct))
        return cls(hashes, index, np.cumsum(lengths + 1) - lengths - 1)

    def before(self, values: np.ndarray, padding) -> np.ndarray:
        """Lag ``values`` by one token, filling in ``padding`` at the start of each text."""
        shifted = np.roll(values, 1, axis=0)
        shifted[self.firsts] = padding
        return shifted

    def grams(self, token_ids: np.ndarray, order: int) -> list[np.ndarray]:
        """Return the n-gram ending at each token, as one column per position."""
        columns = [token_ids[self.index]]
        while len(columns) < order:
            columns.insert(0, self.before(columns[0], START_TOKEN))
        return columns


@dataclass(frozen=True)
class NgramTables:
    """Count tables: ``vocabulary`` holds token ids and counts, and ``grams[k - 1]`` the k-grams."""

    vocabulary: ShardedCountTable
    grams: tuple[ShardedCountTable, ...]

    @classmethod
    def at(cls, directory: str, name: str, order: int, shards: int) -> "NgramTables":
        def make_table(suffix: object, width: int) -> ShardedCountTable:
            return ShardedCountTable(f"{directory}/{name}-{suffix}", shards, width)

        widths = [*[COUNTS_PER_KEY] * (order - 1), 1]
        return cls(
            make_table("words", 2),
            tuple(make_table(k, w) for k, w in enumerate(widths, 1)),
        )


def count_ngrams(texts: DataFrame, output_dir: str, order: int, shards: int) -> str:
    """Write n-gram count tables for the ``text`` column and return their shared name prefix.

    ``text`` must not contain nulls, and ``output_dir`` must be a fully qualified path.
    """
    spark, name = texts.sparkSession, uuid.uuid4().hex
    tables = NgramTables.at(output_dir, name, order, shards)

    def map_texts(count_fn: Callable[[Tokens], pa.Table]) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for text_slice in iter_text_slices(
                (batch["text"] for batch in batches), _SLICE_BYTES
            ):
                yield from count_fn(Tokens.of(text_slice)).to_batches()

        return texts.mapInArrow(count_partition, BLOCK_SCHEMA_DDL)

    def apply_per_shard(
        blocks: DataFrame, write_fn: Callable[[int, pa.Table], pa.Table]
    ) -> DataFrame:
        all_shards = spark.range(shards, numPartitions=1).selectExpr("int(id) AS shard")
        return (
            blocks.unionByName(all_shards, allowMissingColumns=True)
            .repartitionById(shards, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda rows: write_fn(rows["shard"][0].as_py(), rows), BLOCK_SCHEMA_DDL
            )
        )

    with releasing_shuffles(spark), own_scratch(spark):
        apply_per_shard(
            map_texts(partial(_count_words, shards)),
            partial(_write_vocabulary_shard, tables),
        ).count()
        tables.vocabulary.distribute(spark)
        blocks = map_texts(partial(_count_batch_ngrams, tables))
        # Materialize here so that the highest order's shuffle, which is the largest, can be released.
        blocks = materialize_to_parquet(
            apply_per_shard(blocks, partial(_write_ngram_shard, tables, order)),
            "lower-orders",
        )
        for lower_order in range(order - 1, 0, -1):
            blocks = apply_per_shard(
                blocks, partial(_write_ngram_shard, tables, lower_order)
            )
        blocks.count()
    return name


def _count_words(shards: int, tokens: Tokens) -> pa.Table:
    counts = np.bincount(tokens.index, minlength=len(tokens.hashes))
    return partition_counts(
        [tokens.hashes[counts > 0]], [counts[counts > 0]], shards, _IDENTITY_HASH
    )


def _write_vocabulary_shard(
    tables: NgramTables, shard: int, blocks: pa.Table
) -> pa.Table:
    """Write a vocabulary shard, assigning ids by rank within it so frequent words get small ids."""
    parts = [
        (part.hashes, part.counts[0])
        for part in aggregate_blocks(blocks, 1, 1, _IDENTITY_HASH)
    ]
    hashes, counts = map(np.concatenate, zip(*parts))
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    rows = np.column_stack(
        [START_TOKEN + 1 + shard + ranks * tables.vocabulary.shards, counts]
    )
    tables.vocabulary.write_shard(shard, hashes, rows, np.arange(len(rows)))
    return BLOCK_SCHEMA.empty_table()


def _count_batch_ngrams(tables: NgramTables, tokens: Tokens) -> pa.Table:
    token_ids = tables.vocabulary.look_up(tokens.hashes)[:, 0].astype(np.uint64)
    ngrams = tokens.grams(token_ids, len(tables.grams))
    return partition_counts(
        ngrams, [np.ones(len(tokens.index), bool)], tables.vocabulary.shards
    )


def _write_ngram_shard(
    tables: NgramTables, order: int, shard: int, blocks: pa.Table
) -> pa.Table:
    """Write one shard of the given order and return the count blocks for the next lower order."""
    table = tables.grams[order - 1]
    is_highest_order = order == len(tables.grams)
    parts = []
    row_offset = 0
    lower_order_blocks = [BLOCK_SCHEMA.empty_table()]
    for hashes, ngrams, counts in aggregate_blocks(blocks, order, table.width):
        rows, row_indices = _distinct_rows(counts)
        parts.append((hashes, rows, row_indices + row_offset))
        row_offset += len(rows)
        if order > 1:
            lower_order_blocks.append(
                _partition_lower_order_counts(
                    ngrams, counts[COUNT], is_highest_order, table.shards
                )
            )
    table.write_shard(shard, *map(np.concatenate, zip(*parts)))
    return pa.concat_tables(lower_order_blocks)


def _distinct_rows(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(hash_rows(columns)).dictionary_encode()
    row_indices = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[row_indices] = np.arange(len(row_indices))
    return np.column_stack([column[unique_indices] for column in columns]), row_indices


def _partition_lower_order_counts(
    ngrams: Columns, count: np.ndarray, is_highest_order: bool, shards: int
) -> pa.Table:
    """Partition each distinct n-gram's contributions to the counts of its suffix and its context.

    At the highest order, counts are raw occurrences, and every context except the start of a text
    occurs equally often as a suffix. Its total can therefore be emitted with the suffixes, which
    avoids shuffling the many singleton n-grams a second time.
    """
    zeros = np.zeros(len(count), bool)
    total = count * (ngrams[-2] == START_TOKEN) if is_highest_order else count
    suffix_counts = [
        count > 0,
        count if is_highest_order else zeros,
        zeros,
        zeros,
        zeros,
    ]
    context_counts = [zeros, total, count * (count > 1), count == 2, count > 2]
    emit_indices = np.flatnonzero((total > 0) | (count > 1))
    context_blocks = partition_counts(
        [g[emit_indices] for g in ngrams[:-1]],
        [c[emit_indices] for c in context_counts],
        shards,
    )
    return pa.concat_tables(
        [partition_counts(ngrams[1:], suffix_counts, shards), context_blocks]
    )
