"""Sequence packing by power-of-two decomposition (Pouransari et al. 2024, "Dataset decomposition").

A document's tokens are split into chunks of the maximum length, and the remainder into one chunk
per set bit of its length: 1,300 tokens give 1024, 256, 16 and 4. Each chunk is a separate sequence,
and sequences are bucketed by length. A batch drawn from one bucket needs no padding, and there is
no cross-document attention.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.llm.batches import iter_row_slices, broadcast_model, set_arrow_batch_size
from sluiceway.llm.corpus import text_or_empty
from sluiceway.llm.tokenizing import BatchTokenizer
from sluiceway.operators.joins import join_by_size
from sluiceway.workspace import new_output_path, materialize_to_parquet

MAX_SEQUENCE_LENGTH = 1024

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, tokens binary"
)
_TOKEN_DTYPE = np.dtype("<u4")
_FILE_GROUPS = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = MAX_SEQUENCE_LENGTH,
    path: str | None = None,
) -> DataFrame:
    """Tokenize and chunk documents, and write the chunks to a new ``path``, partitioned by length.

    Returns one row per chunk: ``doc_id``, its ``start`` position in the document, the document's
    token count ``doc_tokens``, its ``length``, its ``tokens`` as little-endian uint32 ids, its
    ``sequence_id`` and its ``offset`` in that sequence, which is always 0. Sequence ids are
    consecutive from 0, longest bucket first, so a batch can be selected by id range.

    ``eos_token_id`` is appended to every document and is the only token of a null or empty text.
    Rows with null or duplicate ids are packed normally, other columns are ignored, and empty input
    produces no chunks. Tokens are never shuffled.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    spark = docs.sparkSession
    set_arrow_batch_size(spark)
    tokenizer = broadcast_model(spark, BatchTokenizer(tokenizer_path))

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has a single core, and every tokenizer thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for rows in iter_row_slices(batches):
            yield _split_into_chunks(
                rows["doc_id"],
                tokenizer.value.encode(rows["text"]),
                eos_token_id,
                max_length,
            )

    path = path or new_output_path(spark, "sequences")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    chunks = texts.mapInArrow(tokenize_and_chunk, _CHUNK_SCHEMA)
    chunks.write.partitionBy("length").parquet(path)
    sequences = _assign_sequence_ids(spark.read.schema(_CHUNK_SCHEMA).parquet(path))
    return sequences.select(
        *chunks.columns, "sequence_id", F.lit(0).cast("bigint").alias("offset")
    )


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: pa.ListArray, eos_token_id: int, max_length: int
) -> pa.RecordBatch:
    """Split each document's tokens into power-of-two chunks.

    Chunks are contiguous in the batch's token buffer, so splitting only requires new offsets.
    """
    doc_offsets = token_ids.offsets.to_numpy()
    tokens = np.insert(
        token_ids.values.to_numpy(), doc_offsets[1:], eos_token_id
    ).astype(_TOKEN_DTYPE, copy=False)
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1

    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    chunk_counts = doc_lengths[:, None] // bucket_lengths
    chunk_counts[:, 1:] %= 2
    chunk_lengths = np.repeat(
        np.tile(bucket_lengths, len(token_ids)), chunk_counts.ravel()
    )
    doc_indices = np.repeat(np.arange(len(token_ids)), chunk_counts.sum(axis=1))
    chunk_offsets = np.concatenate([[0], np.cumsum(chunk_lengths)])

    buffers = [
        None,
        pa.py_buffer((chunk_offsets * _TOKEN_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(tokens),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": chunk_offsets[:-1]
            - (np.cumsum(doc_lengths) - doc_lengths)[doc_indices],
            "length": chunk_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "tokens": pa.Array.from_buffers(pa.binary(), len(chunk_lengths), buffers),
        }
    )


def _assign_sequence_ids(stored_chunks: DataFrame) -> DataFrame:
    """Add ``sequence_id``: a chunk's row index in its file plus the row count of all earlier files.

    The prefix sum is computed in two levels, within a fixed number of file groups and then across
    the groups, so no single task processes all files.
    """
    chunks = stored_chunks.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS row"
    )
    file_counts = materialize_to_parquet(
        chunks.groupBy("length", "file").count(), "sequence-files"
    ).withColumn("group", F.pmod(F.xxhash64("file"), F.lit(_FILE_GROUPS)))
    count = F.col("count")
    group_start = F.sum(count).over(Window.orderBy(F.desc("length"), "group")) - count
    offset_in_group = (
        F.sum(count).over(Window.partitionBy("length", "group").orderBy("file")) - count
    )
    group_offsets = (
        file_counts.groupBy("length", "group")
        .agg(F.sum(count).alias("count"))
        .select("length", "group", group_start.alias("before"))
    )
    file_offsets = file_counts.join(group_offsets, ["length", "group"]).select(
        "length", "file", (F.col("before") + offset_in_group).alias("first")
    )
    chunks_with_offsets = join_by_size(
        chunks,
        materialize_to_parquet(file_offsets, "first-sequences"),
        ["length", "file"],
    )
    return chunks_with_offsets.withColumn("sequence_id", F.col("first") + F.col("row"))
