"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Text is pre-tokenized into words with a regex. Each word's bytes are then merged iteratively: every
step merges the adjacent token pair whose concatenated bytes have the lowest rank, taking the
leftmost on a tie. The resulting token ids match tiktoken's.

The corpus's frequent distinct words are encoded once into a dictionary of bounded size, which is
broadcast to the executors. Rare words are encoded inline, so neither texts nor ids are shuffled.
"""

import base64
import heapq
import json
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.evaluation import with_pushdown_barrier, let
from sluiceway.llm.batches import (
    iter_with_memory_release,
    slice_by_size,
    to_struct_array,
    set_arrow_batch_size,
)
from sluiceway.llm.corpus import (
    most_frequent,
    restore_input_columns,
    text_or_empty,
    add_working_columns,
)
from sluiceway.workspace import materialize_to_parquet

Ranks = Mapping[bytes, int]

# Matches contractions, then runs of letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# At four bytes per id, these two limits cap the dictionary at 90 MB. It is usually a fifth of that.
MAX_DICTIONARY_WORDS = 1 << 19
MAX_DICTIONARY_WORD_BYTES = 32
# Merging with F.aggregate is quadratic in word length. Longer words use a heap-based algorithm
# with the same merge order.
MAX_FOLD_BYTES = 512

_HASH_MULTIPLIER = 257
_WORDS_PER_BATCH = 1 << 21
_PARTIAL_ENCODING_SCHEMA = "runs array<array<int>>, rare array<array<int>>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as rank_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }


def encode_documents(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    dictionary_words: int = MAX_DICTIONARY_WORDS,
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, without truncation or special tokens.

    Null or empty text yields no ids. Document ids are ignored, duplicate rows are kept, other
    columns pass through, and empty input yields no rows. ``dictionary_words`` only affects
    performance. Letters and digits are classified according to the JVM's Unicode version.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a rank for each single byte")
    set_arrow_batch_size(docs.sparkSession, 8)
    words = F.regexp_extract_all(text_or_empty(), F.lit(f"(?U){pattern}"), 0)
    sc = docs.sparkSession.sparkContext
    rank_map_literal = _build_rank_map(ranks)
    ranks_bc = sc.broadcast(dict(ranks))
    frequent_words_df = _get_frequent_words(
        docs.select(F.explode(words)), dictionary_words
    )
    dictionary_bc = sc.broadcast(
        _encode_words(frequent_words_df, ranks_bc, rank_map_literal)
    )

    def look_up_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            for rows in slice_by_size(
                pc.list_value_length(batch).to_numpy(), _WORDS_PER_BATCH
            ):
                yield _encode_known_words(
                    batch[rows], dictionary_bc.value, ranks_bc.value
                )

    def encode_rare_words(rank_map: Column) -> Column:
        def append_rare_word(run: Column, word: Column) -> Column:
            return F.array(
                run,
                F.when(word.isNull(), F.array()).otherwise(
                    _apply_merges(word, rank_map)
                ),
            )

        return F.zip_with("parts.runs", "parts.rare", append_rare_word)

    working_df = add_working_columns(docs, words=with_pushdown_barrier(words))
    working_df = working_df.withColumn(
        "parts", F.arrow_udf(look_up_words, _PARTIAL_ENCODING_SCHEMA)("words")
    )
    ids = F.flatten(F.flatten(let(rank_map_literal, encode_rare_words)))
    return restore_input_columns(working_df, {"ids": with_pushdown_barrier(ids)})


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode token ids to bytes, skipping unknown ids. Return null for null input."""
    tokens = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = base64.b64encode(token).decode()
    # Only strings can be joined in linear time. The casts reinterpret the bytes without validation.
    tokens_by_id = F.from_json(F.lit(json.dumps(tokens)), "array<binary>").cast(
        "array<string>"
    )
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(tokens_by_id, token_id)), ""
    ).cast("binary")


def _get_frequent_words(words_df: DataFrame, limit: int) -> DataFrame:
    short_words_df = words_df.toDF("word").filter(
        F.octet_length("word") <= MAX_DICTIONARY_WORD_BYTES
    )
    frequent_words_df = most_frequent(
        materialize_to_parquet(short_words_df.groupBy("word").count(), "word-counts"),
        limit,
    )
    return frequent_words_df.repartition(
        words_df.sparkSession.sparkContext.defaultParallelism
    )


def _encode_words(
    words_df: DataFrame, ranks_bc: Broadcast, rank_map_literal: Column
) -> pa.Table:
    """Encode each ``word`` and collect it with its token ``ids`` into an Arrow table."""

    def get_initial_ids(words: pa.Array) -> pa.Array:
        return _initial_token_ids(words, ranks_bc.value)

    return (
        words_df.withColumn("bytes", F.arrow_udf(get_initial_ids, "array<int>")("word"))
        .select(
            "word",
            let(
                rank_map_literal,
                lambda rank_map: _apply_merges(F.col("bytes"), rank_map),
            ).alias("ids"),
        )
        .toArrow()
        .cast(pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())}))
        .combine_chunks()
    )


def _build_rank_map(ranks: Ranks) -> Column:
    """Build a literal hash table that maps each mergeable token pair to its rank.

    Spark map lookups are linear scans, so the table is an array of small maps. Both ids are hashed
    to select a bucket, which is keyed by the right id. Bucket and key uniquely identify the left id.
    """
    buckets = [{} for _ in range(1 << max(ranks.values()).bit_length())]
    for token, rank in ranks.items():
        for split_pos in range(1, len(token)):
            left = ranks.get(token[:split_pos])
            right = ranks.get(token[split_pos:])
            if left is not None and right is not None:
                buckets[(left * _HASH_MULTIPLIER + right) % len(buckets)][right] = rank
    literal = F.from_json(
        F.lit(json.dumps(buckets, separators=",:")), "array<map<string,int>>"
    )
    return literal.cast("array<map<int,int>>")


def _apply_merges(initial_ids: Column, rank_map: Column) -> Column:
    """Apply BPE merges to one word's byte-level token ids.

    The aggregation state holds the current token ``ids`` and, in ``ranks``, the rank of merging each
    token with the previous one, or null. A merge's rank is also the id of the resulting token.
    """

    def get_pair_rank(left: Column, right: Column) -> Column:
        return rank_map[
            (left * _HASH_MULTIPLIER + right).bitwiseAND(F.size(rank_map) - 1)
        ][right]

    def merge_pair(state: Column, merged_id: Column, pos: Column) -> Column:
        """Replace the tokens at 1-based positions ``pos - 1`` and ``pos`` with ``merged_id``."""
        ids, ranks = state["ids"], state["ranks"]
        adjacent_ranks = F.array(
            get_pair_rank(F.get(ids, pos - 3), merged_id),
            get_pair_rank(merged_id, F.get(ids, pos)),
        )
        ids = F.array(
            F.slice(ids, 1, pos - 2),
            F.array(merged_id),
            F.slice(ids, pos + 1, MAX_FOLD_BYTES),
        )
        ranks = F.array(
            F.slice(ranks, 1, pos - 2),
            adjacent_ranks,
            F.slice(ranks, pos + 2, MAX_FOLD_BYTES),
        )
        return F.struct(F.flatten(ids).alias("ids"), F.flatten(ranks).alias("ranks"))

    def merge_leftmost(state: Column, rank: Column) -> Column:
        leftmost_pos = F.array_position(state["ranks"], rank).cast("int")
        merged = let(leftmost_pos, lambda pos: merge_pair(state, rank, pos))
        return F.when(rank.isNull(), state).otherwise(merged)

    def merge_lowest_rank(state: Column, _: Column) -> Column:
        return let(
            F.array_min(state["ranks"]),
            lambda min_rank: merge_leftmost(state, min_rank),
        )

    ranks = F.transform(
        initial_ids,
        lambda token_id, i: get_pair_rank(F.get(initial_ids, i - 1), token_id),
    )
    initial_state = F.struct(initial_ids.alias("ids"), ranks.alias("ranks"))
    return F.aggregate(
        F.slice(initial_ids, 2, MAX_FOLD_BYTES), initial_state, merge_lowest_rank
    )["ids"]


def _initial_token_ids(words: pa.Array, ranks: Ranks) -> pa.ListArray:
    """Return each word's byte-level token ids, or a single id if the word is in the vocabulary."""
    word_bytes = words.cast(pa.binary()).to_pylist()
    byte_to_id = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    ids = byte_to_id[np.frombuffer(b"".join(word_bytes), np.uint8)]
    byte_id_lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, word_bytes)]), ids)
    whole_word_ids = pa.array(map(ranks.get, word_bytes), pa.int32())
    single_id_lists = pa.ListArray.from_arrays(
        np.arange(len(word_bytes) + 1), whole_word_ids
    )
    return pc.if_else(whole_word_ids.is_null(), byte_id_lists, single_id_lists)


def _encode_known_words(
    words: pa.ListArray, dictionary: pa.Table, ranks: Ranks
) -> pa.StructArray:
    """Return each text's unmerged ``rare`` words and the ``runs`` of encoded ids around them."""
    flat_words = words.flatten().cast(pa.string())
    long_words = flat_words.filter(
        pc.greater(pc.binary_length(flat_words), MAX_FOLD_BYTES)
    ).unique()
    long_word_ids = [
        _merge_from_heap(word.encode(), ranks) for word in long_words.to_pylist()
    ]
    lookup_table = pa.concat_tables(
        [dictionary, pa.table([long_words, long_word_ids], schema=dictionary.schema)]
    )
    ids = (
        lookup_table["ids"]
        .combine_chunks()
        .take(pc.index_in(flat_words, lookup_table["word"]))
    )

    word_offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
    rare_indices = np.flatnonzero(ids.is_null())
    rare_offsets = np.searchsorted(rare_indices, word_offsets)
    run_offsets = ids.offsets.take(
        np.sort(np.concatenate([word_offsets, rare_indices]))
    )
    runs = pa.ListArray.from_arrays(run_offsets, ids.values)
    return to_struct_array(
        {
            "runs": pa.ListArray.from_arrays(
                rare_offsets + np.arange(len(rare_offsets)), runs
            ),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, _initial_token_ids(flat_words.take(rare_indices), ranks)
            ),
        }
    )


def _merge_from_heap(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word using a min-heap of candidate merges.

    Tokens form a doubly linked list indexed by start offset. Each heap entry packs a rank and a
    start offset into one integer.
    """
    size = len(word)
    next_start = array("i", range(1, size + 2))
    prev_start = array("i", range(-1, size))
    heap: list[int] = []

    def get_pair_rank(start: int) -> int | None:
        has_pair = start >= 0 and next_start[start] < size
        return (
            ranks.get(word[start : next_start[next_start[start]]]) if has_pair else None
        )

    def push_candidate(start: int) -> None:
        if (rank := get_pair_rank(start)) is not None:
            heapq.heappush(heap, rank * size + start)

    for start in range(size):
        push_candidate(start)
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        if get_pair_rank(start) == rank:
            right_start = next_start[start]
            next_start[start], prev_start[next_start[right_start]] = (
                next_start[right_start],
                start,
            )
            next_start[right_start] = size + 1
            push_candidate(prev_start[start])
            push_candidate(start)
    return [
        ranks[word[start:end]] for start, end in enumerate(next_start) if end <= size
    ]
