"""Write pages as WARC files, deduplicate web archives, and resolve revisit records.

A revisit record represents a capture whose payload is already stored in an earlier response record.
Only headers are shuffled, by payload digest, to find each payload's original. The results are then
grouped by file, and tasks stream and rewrite each file, so payloads never cross the network twice.

An archive is a directory of ``*.warc`` or ``*.warc.gz`` files. Gzip is not splittable, so each file
is one unit of work and is read one record at a time. By convention, files are at most about 1 GB.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sluiceway import storage
from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.llm.corpus import first_value_by_id
from sluiceway.llm.warc_format import (
    REVISIT_PROFILE,
    Record,
    read_records,
    record_id,
    sha1_base32,
    write_records,
)
from sluiceway.operators.joins import join_salted
from sluiceway.operators.tasks import repartition_by_file_size
from sluiceway.workspace import materialize_to_parquet

# WARC extension field that stores the page id.
PAGE_ID_HEADER = "Page-ID"

_HEADER_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "ordinal": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)
_RECORD_SCHEMA = _HEADER_SCHEMA.append(pa.field("payload", pa.binary()))
_ORIGINAL_COLUMNS = (
    "file",
    "ordinal",
    "record_id",
    "page_id",
    "url",
    "date",
    "payload_bytes",
)
_ID_FIELDS = (
    "warc-record-id",
    "warc-concurrent-to",
    "warc-refers-to",
    "warc-warcinfo-id",
)
_BATCH_BYTES = 8 * 1024 * 1024
_HEADER_BYTES = 1024


def write_archive(
    pages_df: DataFrame, archive_dir: str, run_time: RunTime = DEFAULT_RUN_TIME
) -> None:
    """Write a response record for each ``(page_id, url, html)`` row to a new directory.

    Each partition produces one file. A null html becomes an empty payload, a null url becomes
    "about:blank", and a null id is omitted. Control characters in URLs are percent-encoded. Rows
    are not deduplicated, other columns are ignored, and empty input produces an empty archive.
    """
    archive_dir, date = _prepare_archive_path(
        pages_df.sparkSession, archive_dir
    ), _format_warc_date(run_time)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{archive_dir}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        records = (
            _build_response_record(record_id(path, n), date, **row)
            for n, row in enumerate(rows)
        )
        yield pa.record_batch({"records": [_write_file(path, date, records)]})

    output_df = pages_df.select("page_id", "url", F.col("html").cast("binary"))
    output_df.mapInArrow(write_partition, "records bigint").write.format("noop").mode(
        "append"
    ).save()


def deduplicate_archive(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    min_bytes: int = 0,
    keep: str = "smallest",
    run_time: RunTime = DEFAULT_RUN_TIME,
) -> None:
    """Copy an archive to a new directory, deduplicating payloads of at least ``min_bytes``.

    Among responses with the same payload, ``keep`` selects the one with the "smallest" or "largest"
    page id as the original. Null ids sort last, and archive position breaks ties. The remaining
    responses and any existing revisits of that payload become revisits of the original. Other
    record types pass through. All records get new ids and recomputed lengths and digests, and
    cross-references are updated to match.
    """
    target_dir, date = _prepare_archive_path(spark, target_dir), _format_warc_date(
        run_time
    )

    def rewrite_file(duplicates: pa.Table) -> pa.Table:
        file = duplicates["file"][0].as_py()
        originals = dict(
            zip(duplicates["ordinal"].to_pylist(), duplicates["original"].to_pylist())
        )
        records = (
            _rewrite_record(
                record,
                originals.get(ordinal),
                lambda old_id: record_id(target_dir, old_id),
            )
            for ordinal, record in enumerate(read_records(file))
        )
        path = f"{target_dir}/{sha1_base32(file.encode()).lower()}.warc.gz"
        return pa.table({"records": [_write_file(path, date, records)]})

    is_duplicate = (
        F.struct("file", "ordinal") != F.struct("original.file", "original.ordinal")
    ) & ((F.col("payload_bytes") >= min_bytes) | (F.col("record_type") == "revisit"))
    duplicates_df = resolve_revisits(read_headers(spark, source_dir), keep).where(
        is_duplicate
    )
    files_df, num_files, _ = _list_files(spark, source_dir)
    (
        duplicates_df.select("file", "ordinal", "original")
        .unionByName(files_df, allowMissingColumns=True)
        .repartition(max(num_files, 1), "file")
        .groupBy("file")
        .applyInArrow(rewrite_file, "records bigint")
        .write.format("noop")
        .mode("append")
        .save()
    )


def read_headers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return a materialized DataFrame of the archive's responses and revisits, without payloads.

    For responses, ``payload_digest`` (unprefixed base32 SHA-1) and ``payload_bytes`` are computed
    from the payload. Revisits use their declared digest and have a null size until resolved.
    """
    return materialize_to_parquet(
        _read_captures(spark, archive_dir, _HEADER_SCHEMA), "warc-headers"
    )


def resolve_revisits(headers_df: DataFrame, keep: str = "smallest") -> DataFrame:
    """Add ``original``, the canonical response for each record's payload, and fill in its size.

    Both are null for a revisit whose payload is not in the archive. Responses are aggregated
    map-side to one per digest before the shuffle, and the join is salted for skewed digests.
    """
    original = first_value_by_id(
        F.struct(*_ORIGINAL_COLUMNS),
        F.col("page_id"),
        keep,
        F.col("file"),
        F.col("ordinal"),
    )
    originals_df = (
        headers_df.where(F.col("record_type") == "response")
        .groupBy("payload_digest")
        .agg(original.alias("original"))
    )
    return join_salted(headers_df, originals_df, ["payload_digest"], "left").withColumn(
        "payload_bytes", F.col("original.payload_bytes")
    )


def read_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``page_id``, ``url``, ``date`` and the full ``payload`` of every response and revisit.

    The payload is null for a revisit whose original is not in the archive.
    """
    captures_df = _read_captures(spark, archive_dir, _RECORD_SCHEMA)
    responses_df = captures_df.where(F.col("record_type") == "response")
    revisits_df = read_headers(spark, archive_dir).where(
        F.col("record_type") == "revisit"
    )
    payloads_df = responses_df.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    resolved_df = join_salted(revisits_df, payloads_df, ["payload_digest"], "left")
    return responses_df.unionByName(resolved_df).select(
        "page_id", "url", "date", "payload"
    )


def _prepare_archive_path(spark: SparkSession, archive_dir: str) -> str:
    if storage.exists(spark, archive_dir):
        raise FileExistsError(archive_dir)
    storage.make_folder(spark, archive_dir)
    return storage.qualify_path(spark, archive_dir)


def _list_files(spark: SparkSession, archive_dir: str) -> tuple[DataFrame, int, int]:
    """Return a DataFrame of the archive's ``file`` paths, the file count, and the total bytes."""
    files_df = spark.read.load(
        archive_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    num_files, total_bytes = files_df.agg(F.count("*"), F.sum("length")).first()
    return files_df.select(F.col("path").alias("file")), num_files, total_bytes or 0


def _read_captures(
    spark: SparkSession, archive_dir: str, schema: pa.Schema
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            for ordinal, record in enumerate(read_records(file)):
                if record.get("WARC-Type") in ("response", "revisit"):
                    rows.append(
                        {"file": file, "ordinal": ordinal, **_record_to_row(record)}
                    )
                    buffered_bytes += _HEADER_BYTES + len(record.block)
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = repartition_by_file_size(*_list_files(spark, archive_dir))
    return files_df.mapInArrow(read_partition, from_arrow_schema(schema))


def _record_to_row(record: Record) -> dict:
    page_id = record.get(PAGE_ID_HEADER)
    row = {
        "record_id": record.get("WARC-Record-ID"),
        "record_type": record.get("WARC-Type"),
        "page_id": int(page_id) if page_id else None,
        "url": record.get("WARC-Target-URI"),
        "date": record.get("WARC-Date"),
    }
    if row["record_type"] == "revisit":
        declared_digest = record.get("WARC-Payload-Digest")
        return row | {
            "payload_digest": declared_digest
            and declared_digest.upper().removeprefix("SHA1:")
        }
    _, payload = record.head_and_payload()
    payload_metadata = {
        "payload_digest": sha1_base32(payload),
        "payload_bytes": len(payload),
    }
    return row | payload_metadata | {"payload": payload}


def _build_response_record(
    response_id: str,
    date: str,
    page_id: int | None,
    url: str | None,
    html: bytes | None,
):
    payload = html or b""
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": response_id,
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        PAGE_ID_HEADER: None if page_id is None else str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    return Record().changed(
        fields, header_template.format(len(payload)).encode() + payload
    )


def _rewrite_record(
    record: Record, original: dict | None, remap_id: Callable[[str], str]
) -> Record:
    """Remap the record's ids, converting it to a revisit if ``original`` is given."""
    if original:
        http_headers, payload = record.head_and_payload()
        updates = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
        if record.get("WARC-Type") == "response":
            updates["WARC-Payload-Digest"] = f"sha1:{sha1_base32(payload)}"
        record = record.changed(updates, http_headers)
    # An unresolved revisit references a record outside this archive, so that id is not remapped.
    external_field = (
        "warc-refers-to"
        if not original and record.get("WARC-Type") == "revisit"
        else None
    )
    fields = tuple(
        (
            name,
            (
                remap_id(value)
                if name.lower() in _ID_FIELDS and name.lower() != external_field
                else value
            ),
        )
        for name, value in record.fields
    )
    return Record(fields, record.block)


def _write_file(path: str, date: str, records: Iterable[Record]) -> int:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(path),
        "WARC-Date": date,
        "WARC-Filename": path.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    warcinfo = Record().changed(
        fields, b"software: sluiceway\r\nformat: WARC File Format 1.1\r\n"
    )
    return write_records(path, chain([warcinfo], records))


def _format_warc_date(run_time: RunTime) -> str:
    return f"{run_time.at.isoformat()}Z"
