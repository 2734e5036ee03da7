"""Split delivered files into records in parallel, one block of bytes per task.

Spark reads a file with multiline fields in a single task, and one tenant's file can account for a
large share of the data. Whether a line break ends a record depends on quotes that may be
arbitrarily far away, but the quote state reduces to two flags: whether a quote is open at the start
of the block, and whether the next quote after the block can close a field. Large files are
therefore read in three steps:

1. Summarize each block under all four possible quote states.
2. Chain each file's summaries, which are a few bytes each, to resolve each block's actual state.
3. Read the records that start in each block.

The output is independent of block size. A quote opens a field only at the start of the field, and
only if the next unpaired quote ends a field, so a stray quote does not consume later records.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sluiceway import storage
from sluiceway.operators.tasks import repartition_by_file_size

BLOCK_BYTES = 32 * 1024 * 1024
# Several copies of a row must fit in memory. Records over this limit are split into fragments.
MAX_RECORD_BYTES = 256 * 1024 * 1024

_FRAGMENT_BYTES = 1024 * 1024
_RECORDS_PER_BATCH = 10_000
_QUOTE, _SEPARATOR, _CR, _LF = b'"\x1f\r\n'

_BLOCK_FIELDS = {"path": "string", "length": "int64", "start": "int64"}
_QUOTE_CASE_TYPE = pa.struct(
    {"stays_open": "bool", "first_end": "int64", "last_end": "int64"}
)
_BLOCK_SUMMARY_SCHEMA = pa.schema(
    _BLOCK_FIELDS | {"first_closes": "bool", "cases": pa.list_(_QUOTE_CASE_TYPE)}
)
_RESOLVED_BLOCK_SCHEMA = pa.schema(
    _BLOCK_FIELDS
    | {
        "is_open": "bool",
        "next_closes": "bool",
        "end_before": "int64",
        "end_after": "int64",
    }
)
_RECORDS_SCHEMA = (
    "file string, records array<struct<record: binary, is_fragment: boolean>>"
)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``path``, ``length`` and ``modified`` for the files at a path, directory or glob."""
    if not storage.find_last_match(spark, path):
        return spark.createDataFrame([], "path string, length bigint, modified bigint")
    modified = F.unix_millis("modificationTime").alias("modified")
    return spark.read.format("binaryFile").load(path).select("path", "length", modified)


def read_records(
    files_df: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read each ``record`` with its source ``file``, stripping the trailing CRLF.

    ``is_fragment`` flags data that cannot form a valid record: lines delimited by unquoted bare line
    feeds (as in a file with non-CRLF line endings), or chunks of an oversized record.
    """
    files_df = files_df.where(F.col("length") > 0)
    block_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))
    blocks_df = files_df.select(
        "path", "length", F.explode(block_starts).alias("start")
    )
    stats_df = files_df.agg(
        F.sum(F.size(block_starts)), F.sum("length"), F.max("length")
    )
    block_count, total_bytes, max_file_bytes = stats_df.fillna(0).first()

    is_single_block = F.col("length") <= block_bytes
    resolved_df = blocks_df.where(is_single_block).selectExpr(
        "*",
        "false AS is_open",
        "false AS next_closes",
        "0L AS end_before",
        "length AS end_after",
    )
    if max_file_bytes > block_bytes:
        resolved_df = resolved_df.unionByName(
            repartition_by_file_size(
                blocks_df.where(~is_single_block), block_count, total_bytes
            )
            .mapInArrow(
                partial(_summarize_blocks, block_bytes),
                from_arrow_schema(_BLOCK_SUMMARY_SCHEMA),
            )
            .groupBy("path")
            .applyInArrow(
                _resolve_file_boundaries, from_arrow_schema(_RESOLVED_BLOCK_SCHEMA)
            )
        )
    return (
        repartition_by_file_size(resolved_df, block_count, total_bytes)
        .mapInArrow(
            partial(_read_blocks, block_bytes, max_record_bytes), _RECORDS_SCHEMA
        )
        .select("file", F.inline("records"))
        .withColumn("record", F.col("record").cast("string"))
    )


class Block:
    """A byte range of a file, with an index of its line feeds and unpaired quotes."""

    def __init__(self, file: pa.NativeFile, start: int, block_bytes: int) -> None:
        self._file, self._start = file, start
        self._data = file.read_at(block_bytes, start)
        self._stop = start + len(self._data)
        # Pad with one byte of context on each side, so index i maps to file offset start+i-1.
        prev_byte = file.read_at(1, start - 1) if start else b"\n"
        quotes_after, next_byte = (
            self._skip_quotes() if self._data.endswith(b'"') else (0, b" ")
        )
        byte_values = np.frombuffer(prev_byte + self._data + next_byte, np.uint8)

        # A run of quotes belongs to the block it starts in. Even-length runs do not change state.
        quote_indices = np.flatnonzero(byte_values[1:] == _QUOTE) + 1
        run_starts = quote_indices[byte_values[quote_indices - 1] != _QUOTE]
        run_ends = quote_indices[byte_values[quote_indices + 1] != _QUOTE]
        run_ends = run_ends[len(run_ends) - len(run_starts) :]
        is_odd_run = (
            run_ends - run_starts + quotes_after * (run_ends == len(self._data))
        ) % 2 == 0
        self._may_open = np.isin(
            byte_values[run_starts[is_odd_run] - 1], (_SEPARATOR, _LF)
        )
        self._may_close = np.isin(
            byte_values[run_ends[is_odd_run] + 1], (_SEPARATOR, _CR)
        )

        lf_indices = np.flatnonzero(byte_values[1:-1] == _LF) + 1
        self._line_ends = lf_indices + start
        self._quotes_before_line = np.searchsorted(run_starts[is_odd_run], lf_indices)

    def report(self) -> dict:
        """Return each quote state's outcome and whether the first unpaired quote can close a field."""
        cases = []
        for is_open, next_closes in product((False, True), repeat=2):
            record_ends, stays_open = self._record_ends(is_open, next_closes)
            first_end, last_end = (
                record_ends[[0, -1]].tolist() if len(record_ends) else (0, 0)
            )
            cases.append(
                {"stays_open": stays_open, "first_end": first_end, "last_end": last_end}
            )
        return {"first_closes": next(map(bool, self._may_close), None), "cases": cases}

    def records(
        self, place: dict, max_record_bytes: int = MAX_RECORD_BYTES
    ) -> pa.StructArray:
        """Return the records that start in this block.

        ``place`` holds the quote state and adjacent record boundaries resolved by :func:`chain`.
        """
        record_ends, _ = self._record_ends(place["is_open"], place["next_closes"])
        boundaries = np.unique(
            np.concatenate([[place["end_before"]], record_ends, [place["end_after"]]])
        )
        is_oversized = np.diff(boundaries) > max_record_bytes
        fragment_bytes = min(_FRAGMENT_BYTES, max_record_bytes)
        splits = [boundaries]
        for start, end in zip(
            boundaries[:-1][is_oversized], boundaries[1:][is_oversized]
        ):
            skipped_bytes = (
                max(self._start - start, 0) // fragment_bytes * fragment_bytes
            )
            splits.append(
                np.arange(
                    start + skipped_bytes,
                    min(end, self._stop + fragment_bytes),
                    fragment_bytes,
                )
            )
        splits = np.unique(np.concatenate(splits))
        splits = splits[
            np.searchsorted(splits, self._start) : np.searchsorted(splits, self._stop)
            + 1
        ]

        start, stop = (
            splits[[0, -1]].tolist() if len(splits) > 1 else (self._start, self._start)
        )
        lookbehind = (
            self._file.read_at(min(start, 2), max(start - 2, 0)).rjust(2)
            if start
            else b"\r\n"
        )
        overflow = self._file.read_at(max(stop - self._stop, 0), self._stop)
        data = b"".join(
            [lookbehind, memoryview(self._data)[start - self._start :], overflow]
        )
        byte_values = np.frombuffer(data, np.uint8)
        offsets = splits - splits[0] + len(lookbehind)
        after_crlf = (byte_values[offsets - 2] == _CR) & (
            byte_values[offsets - 1] == _LF
        )
        after_bare_lf = (byte_values[offsets - 1] == _LF) & ~after_crlf
        is_fragment = after_bare_lf[:-1] | after_bare_lf[1:]
        is_fragment |= is_oversized[
            np.searchsorted(boundaries, splits[:-1], "right") - 1
        ]

        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        raw_records = pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
        records = pc.if_else(
            after_crlf[1:] & ~is_fragment,
            pc.binary_slice(raw_records, 0, -2),
            raw_records,
        )
        return pa.StructArray.from_arrays(
            [records, is_fragment], ["record", "is_fragment"]
        )

    def _record_ends(self, is_open: bool, next_closes: bool) -> tuple[np.ndarray, bool]:
        """Return the offsets after unquoted line feeds and whether a quote is open at block end.

        A quote that could both open and close a field toggles the state; any other quote sets it.
        """
        sets_state = np.append(True, ~(self._may_open & self._may_close))
        indices = np.arange(len(sets_state))
        last_set_index = np.maximum.accumulate(indices * sets_state)
        open_after = np.append(is_open, self._may_open)[last_set_index] ^ (
            (indices - last_set_index) % 2 == 1
        )
        is_quoted = open_after & np.append(self._may_close, next_closes)
        return self._line_ends[~is_quoted[self._quotes_before_line]], bool(
            open_after[-1]
        )

    def _skip_quotes(self) -> tuple[int, bytes]:
        """Return the number of consecutive quotes after the block and the next non-quote byte."""
        position = self._stop
        while lookahead := self._file.read_at(1 << 16, position):
            remainder = lookahead.lstrip(b'"')
            position += len(lookahead) - len(remainder)
            if remainder:
                return position - self._stop, remainder[:1]
        return position - self._stop, b"\r"


def chain(reports: Sequence[dict]) -> list[dict]:
    """Resolve the quote state and nearest surrounding record boundaries for each block of a file."""
    reports = sorted(reports, key=lambda report: report["start"])
    resolved_blocks = [
        {name: report[name] for name in ("path", "length", "start")}
        for report in reports
    ]

    next_closes = False
    for report, block in zip(reports[::-1], resolved_blocks[::-1]):
        block["next_closes"] = next_closes
        next_closes = (
            next_closes if report["first_closes"] is None else report["first_closes"]
        )

    cases, is_open, record_end = [], False, 0
    for report, block in zip(reports, resolved_blocks):
        block.update(is_open=is_open, end_before=record_end)
        cases.append(report["cases"][2 * is_open + block["next_closes"]])
        is_open = cases[-1]["stays_open"]
        record_end = cases[-1]["last_end"] or record_end

    record_end = resolved_blocks[-1]["length"]
    for case, block in zip(cases[::-1], resolved_blocks[::-1]):
        block["end_after"] = record_end
        record_end = case["first_end"] or record_end
    return resolved_blocks


def _resolve_file_boundaries(reports: pa.Table) -> pa.Table:
    return pa.Table.from_pylist(chain(reports.to_pylist()), _RESOLVED_BLOCK_SCHEMA)


def _open_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[dict, Block]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        file_system, path = storage.get_arrow_filesystem(row["path"])
        with file_system.open_input_file(path) as file:
            if file.size() != row["length"]:
                raise OSError(f"{row['path']} was replaced while it was being read")
            yield row, Block(file, row["start"], block_bytes)


def _summarize_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, block in _open_blocks(batches, block_bytes):
        yield pa.RecordBatch.from_pylist([row | block.report()], _BLOCK_SUMMARY_SCHEMA)


def _read_blocks(
    block_bytes: int, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's records in arrays to avoid repeating the file path for every record."""
    for row, block in _open_blocks(batches, block_bytes):
        records = block.records(row, max_record_bytes)
        for offset in range(0, len(records), _RECORDS_PER_BATCH):
            chunk = records.slice(offset, _RECORDS_PER_BATCH)
            list_array = pa.ListArray.from_arrays([0, len(chunk)], chunk)
            yield pa.record_batch({"file": [row["path"]], "records": list_array})
