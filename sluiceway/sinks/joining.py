"""Concatenate staged part files, where possible without a single task copying the whole file.

Each storage backend has its own strategy. A concatenator takes output files with their part files
(``pieces``), publishes them, and returns a manifest with ``error`` set for each failed file.
"""

import fcntl
import logging
import shutil
import uuid
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluiceway import storage
from sluiceway.operators.tasks import repartition_by_file_size
from sluiceway.sinks.staging import (
    MANIFEST_SCHEMA,
    Batches,
    StagingDirectory,
    try_call,
    publish_each,
)
from sluiceway.workspace import checkpoint_eagerly

logger = logging.getLogger(__name__)

FileConcatenator = Callable[[DataFrame, StagingDirectory], DataFrame]

PART_BYTES = 128 * 1024 * 1024
_MAX_PARTS = 10_000
_COPY_BUFFER_BYTES = 8 * 1024 * 1024


def get_concatenator(qualified_root: str) -> FileConcatenator:
    match urlsplit(qualified_root).scheme:
        case "file":
            return join_at_offsets
        case "s3" | "s3a" | "s3n":
            return MultipartUpload(_s3_client)
        case "hdfs" | "gs":
            return join_in_the_store
    logger.warning("%s has no way to join files in parallel", qualified_root)
    return join_by_copying


def join_at_offsets(files: DataFrame, staging: StagingDirectory) -> DataFrame:
    """Concatenate on a mounted filesystem: tasks copy each part file to its offset in the first one."""
    copied_parts = _apply_to_rows(
        _repartition_by_size(_compute_part_offsets(files)),
        partial(copy_to_offset, staging),
    )
    # Verify checksums: some mounts silently lose writes when multiple hosts write to the same file.
    verified_parts = _apply_to_rows(copied_parts, partial(_verify_at_offset, staging))
    errors = verified_parts.groupBy("path").agg(F.min("error").alias("error"))
    return files.join(errors, "path").mapInArrow(
        staging.move_into_place, MANIFEST_SCHEMA
    )


def join_in_the_store(files: DataFrame, staging: StagingDirectory) -> DataFrame:
    """Concatenate server-side with HDFS concat or GCS compose, so no data passes through Spark.

    Only the driver can make these calls, one per large file. If a call fails, the file is detected
    as incomplete during the final move.
    """
    for file in files.filter(F.size("pieces") > 1).toLocalIterator():
        first_part, *remaining_parts = (
            f"{staging.location}/{part_file.piece}" for part_file in file.pieces
        )
        try:
            storage.append_files(files.sparkSession, first_part, remaining_parts)
        except (Py4JJavaError, PySparkException):
            logger.exception("Cannot join the pieces of %s", file.path)
    return files.mapInArrow(staging.move_into_place, MANIFEST_SCHEMA)


def join_by_copying(files: DataFrame, staging: StagingDirectory) -> DataFrame:
    """Concatenate each file in a single task, as a fallback for backends with no parallel option."""

    def publish(file: dict) -> None:
        fs, staging_dir = staging.open()
        concatenated_name = uuid.uuid4().hex
        with fs.open_output_stream(f"{staging_dir}/{concatenated_name}") as target:
            for part_file in file["pieces"]:
                with fs.open_input_stream(
                    f"{staging_dir}/{part_file['piece']}"
                ) as source:
                    shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)
        staging.move(file, concatenated_name)

    return files.mapInArrow(partial(publish_each, publish), MANIFEST_SCHEMA)


@dataclass(frozen=True)
class MultipartUpload:
    """Concatenate with an S3 multipart upload: tasks upload parts, then one call commits the object.

    ``connect`` returns a boto3-compatible client. Upload parts are equal-sized byte ranges rather
    than the staged part files, because S3 enforces a maximum part count and a minimum part size.
    """

    connect: Callable[[], object]
    part_bytes: int = PART_BYTES

    def __call__(self, files: DataFrame, staging: StagingDirectory) -> DataFrame:
        part_size = F.greatest(
            F.lit(self.part_bytes), F.ceil(F.col("byte_count") / _MAX_PARTS)
        )
        uploads = _apply_to_rows(
            files.withColumn("part_bytes", part_size), partial(self._begin, staging)
        )
        uploads = uploads.withColumnRenamed("result", "upload")
        part_indices = F.expr(
            "sequence(offset DIV part_bytes, (offset + size - 1) DIV part_bytes)"
        )
        parts = (
            _compute_part_offsets(uploads)
            .withColumn("part", F.explode(part_indices))
            .groupBy("path", "upload", "error", "part", "part_bytes")
            .agg(
                F.sort_array(F.collect_list(F.struct("offset", "size", "piece"))).alias(
                    "sources"
                )
            )
            .withColumnRenamed("part_bytes", "size")
        )
        completed_part = F.struct(
            (F.col("part") + 1).alias("PartNumber"), F.col("result").alias("ETag")
        )
        completed_parts = F.sort_array(F.collect_list(completed_part))
        upload_results = (
            _apply_to_rows(
                _repartition_by_size(parts), partial(self._upload_part, staging)
            )
            .groupBy("path", "upload")
            .agg(completed_parts.alias("parts"), F.min("error").alias("failed"))
        )
        complete_uploads = partial(publish_each, partial(self._complete, staging))
        return files.join(upload_results, "path").mapInArrow(
            complete_uploads, MANIFEST_SCHEMA
        )

    def _begin(self, staging: StagingDirectory, file: dict) -> str:
        upload_args = {**_key(staging, file), "Metadata": {"staging": staging.name}}
        return self.connect().create_multipart_upload(**upload_args)["UploadId"]

    def _upload_part(self, staging: StagingDirectory, part: dict) -> str:
        fs, staging_dir = staging.open()
        start = part["part"] * part["size"]
        body = bytearray()
        for source in part["sources"]:
            with fs.open_input_file(f"{staging_dir}/{source['piece']}") as part_file:
                read_offset = max(start - source["offset"], 0)
                body += part_file.read_at(
                    min(source["size"] - read_offset, part["size"] - len(body)),
                    read_offset,
                )
        upload_args = {**_key(staging, part), "UploadId": part["upload"]}
        return self.connect().upload_part(
            **upload_args, PartNumber=part["part"] + 1, Body=body
        )["ETag"]

    def _complete(self, staging: StagingDirectory, file: dict) -> None:
        client = self.connect()
        object_args = _key(staging, file)
        upload_args = {**object_args, "UploadId": file["upload"]}
        if file["failed"]:
            try_call(lambda: client.abort_multipart_upload(**upload_args))
            raise OSError(file["failed"])
        # A previous task attempt may have already completed the upload.
        staging_name, _ = try_call(
            lambda: client.head_object(**object_args)["Metadata"]["staging"]
        )
        if staging_name != staging.name:
            client.complete_multipart_upload(
                **upload_args, MultipartUpload={"Parts": file["parts"]}
            )


def copy_to_offset(staging: StagingDirectory, placed: dict) -> None:
    """Copy a part file (``piece``) to its ``offset`` in the first part file (``first_piece``)."""
    if placed["piece"] == placed["first_piece"]:
        return
    _, staging_dir = staging.open()
    with (
        open(f"{staging_dir}/{placed['piece']}", "rb") as source,
        open(f"{staging_dir}/{placed['first_piece']}", "r+b") as target,
    ):
        # Without a byte-range lock, NFS may write back whole pages and overwrite an adjacent part.
        fcntl.lockf(target, fcntl.LOCK_EX, placed["size"], placed["offset"])
        target.seek(placed["offset"])
        shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)


def _verify_at_offset(staging: StagingDirectory, placed: dict) -> None:
    fs, staging_dir = staging.open()
    checksum = 0
    with fs.open_input_file(f"{staging_dir}/{placed['first_piece']}") as file:
        stream = file.get_stream(placed["offset"], placed["size"])
        while chunk := stream.read(_COPY_BUFFER_BYTES):
            checksum = zlib.crc32(chunk, checksum)
    if checksum != placed["checksum"]:
        raise OSError(f"The staged copy of {placed['path']} is damaged")


def _compute_part_offsets(files: DataFrame) -> DataFrame:
    """Return one row per part file, with its ``size``, ``offset`` and the output's ``first_piece``."""
    file_columns = files.drop("pieces", "row_count", "byte_count").columns
    first_part = F.col("pieces")[0]["piece"].alias("first_piece")
    size = F.col("col.byte_count")
    offset = F.sum(size).over(Window.partitionBy("path").orderBy("pos")) - size
    part_columns = (
        "col.piece",
        "col.checksum",
        size.alias("size"),
        offset.alias("offset"),
    )
    return files.select(*file_columns, first_part, F.posexplode("pieces")).select(
        *file_columns, "first_piece", *part_columns
    )


def _repartition_by_size(parts: DataFrame) -> DataFrame:
    return repartition_by_file_size(
        parts, *parts.agg(F.count("*"), F.sum("size")).first()
    )


def _apply_to_rows(df: DataFrame, func: Callable[[dict], str | None]) -> DataFrame:
    """Eagerly apply ``func`` to each row with no ``error``, recording its ``result`` or ``error``."""
    base_schema = df.drop("result", "error").schema

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            outcomes = [
                (
                    (None, row["error"])
                    if row.get("error")
                    else try_call(partial(func, row))
                )
                for row in batch.to_pylist()
            ]
            outcome_columns = [
                pa.array([outcome[i] for outcome in outcomes], pa.string())
                for i in (0, 1)
            ]
            columns = [*batch.select(base_schema.names).columns, *outcome_columns]
            yield pa.record_batch(columns, [*base_schema.names, "result", "error"])

    return checkpoint_eagerly(
        df.mapInArrow(
            process_batches, f"{base_schema.toDDL()}, result string, error string"
        )
    )


def _key(staging: StagingDirectory, file: dict) -> dict[str, str]:
    bucket, _, key = staging.target(file).partition("/")
    return {"Bucket": bucket, "Key": key}


def _s3_client() -> object:
    """Create an S3 client. boto3 is imported lazily, as only executors writing large S3 files need it."""
    import boto3

    return boto3.client("s3")
