"""Staging directory for a publish run, and the executor-side operations on its files."""

from __future__ import annotations

import logging
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from sluiceway import storage

logger = logging.getLogger(__name__)

Batches = Iterator[pa.RecordBatch]
_FILE_STATS_SCHEMA = "path string, row_count bigint, byte_count bigint"
PART_FILE_SCHEMA = f"{_FILE_STATS_SCHEMA}, checksum bigint, piece string"
MANIFEST_SCHEMA = f"{_FILE_STATS_SCHEMA}, error string"


@dataclass(frozen=True)
class StagingDirectory:
    """Context manager that creates a temporary staging directory and deletes it on exit.

    The directory is created under the archive's fully qualified ``root`` because moves are only
    atomic within a single file system.
    """

    root: str
    name: str = field(
        init=False, default_factory=lambda: f"_staging-{uuid.uuid4().hex}"
    )

    def __enter__(self) -> StagingDirectory:
        file_system, staging_dir = self.open()
        file_system.create_dir(staging_dir)
        return self

    def __exit__(self, *error) -> None:
        file_system, staging_dir = self.open()
        try:
            file_system.delete_dir(staging_dir)
        except OSError:
            # An abandoned task may still be writing; failed cleanup must not affect the result.
            logger.warning("Could not remove %s", staging_dir, exc_info=True)

    @property
    def location(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}"

    def open(self) -> tuple[fs.FileSystem, str]:
        return storage.get_arrow_filesystem(self.location)

    def target(self, file: dict) -> str:
        """Return the file's destination path within the file system."""
        return f"{posixpath.dirname(self.open()[1])}/{file['path']}"

    def write_pieces(self, sorted_batches: Batches) -> Batches:
        """Write one part file per ``path`` in a sorted partition and yield its metadata."""
        file_system, staging_dir = self.open()
        if file_system.get_file_info(staging_dir).type != fs.FileType.Directory:
            raise OSError(
                f"This executor does not share {self.root} with the application"
            )
        for path, runs in groupby(
            _group_consecutive_by_path(sorted_batches), key=itemgetter(0)
        ):
            if path is None or {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"Not a path inside the archive: {path!r}")
            part_name = uuid.uuid4().hex
            part_info = {
                "path": path,
                "row_count": 0,
                "byte_count": 0,
                "checksum": 0,
                "piece": part_name,
            }
            with file_system.open_output_stream(f"{staging_dir}/{part_name}") as stream:
                for _, records in runs:
                    data = _get_values_buffer(records)
                    part_info["row_count"] += len(records)
                    part_info["byte_count"] += stream.write(data)
                    part_info["checksum"] = zlib.crc32(data, part_info["checksum"])
            yield pa.RecordBatch.from_pylist([part_info])

    def move_into_place(self, files: Batches) -> Batches:
        """Publish files whose full contents are in the first part file listed in ``pieces``."""
        return publish_each(
            lambda file: self.move(file, file["pieces"][0]["piece"]), files
        )

    def move(self, file: dict, part_name: str) -> None:
        file_system, staging_dir = self.open()
        staged_path = f"{staging_dir}/{part_name}"
        target_path = self.target(file)
        # A previous task attempt may have already moved the file.
        already_moved = not file_system.get_file_info(staged_path).is_file
        if (
            file_system.get_file_info(
                target_path if already_moved else staged_path
            ).size
            != file["byte_count"]
        ):
            raise OSError(f"The staged copy of {file['path']} is incomplete")
        if not already_moved:
            file_system.create_dir(posixpath.dirname(target_path))
            file_system.move(staged_path, target_path)


def publish_each(publish: Callable[[dict], None], files: Batches) -> Batches:
    """Publish each file that has no ``error`` yet, and yield manifest rows for all files."""
    for batch in files:
        errors = [
            f.get("error") or try_call(partial(publish, f))[1]
            for f in batch.to_pylist()
        ]
        file_stats = batch.select(["path", "row_count", "byte_count"])
        yield file_stats.append_column("error", pa.array(errors, pa.string()))


def try_call(action: Callable[[], str | None]) -> tuple[str | None, str | None]:
    """Call ``action`` and return ``(result, None)``, or ``(None, error_message)`` on failure.

    Catches any ``Exception`` because each storage backend raises its own exception types.
    """
    try:
        return action(), None
    except Exception as error:
        return None, format_error(error)


def format_error(error: Exception) -> str:
    """Format the error's type and first line, to avoid repeating a stack trace per request."""
    summary = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__} {(summary,)}"


def _group_consecutive_by_path(batches: Batches) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        run_ends = runs.run_ends.to_pylist()
        for path, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield path, batch["record"][start:end]


def _get_values_buffer(records: pa.Array) -> pa.Buffer:
    """Return the concatenated bytes of all values, which Arrow already stores contiguously."""
    records = records.cast(pa.large_binary())
    _, offsets_buffer, data = records.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[records.offset :]
    return data[int(offsets[0]) : int(offsets[len(records)])]
