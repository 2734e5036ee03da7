"""Streaming record reader and writer for WARC 1.1 files (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

from sluiceway.storage import create_file, get_arrow_filesystem

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3


@dataclass(frozen=True)
class Record:
    """A WARC record: repeatable header fields with case-insensitive names, and a content block."""

    fields: tuple[tuple[str, str], ...] = ()
    block: bytes = b""

    def get(self, name: str) -> str | None:
        return next(
            (value for key, value in self.fields if key.lower() == name.lower()), None
        )

    def changed(
        self, fields: dict[str, str | None], block: bytes | None = None
    ) -> "Record":
        """Return a copy with the given fields replaced, or removed where the value is ``None``."""
        replaced_names = {name.lower() for name in fields}
        unchanged_fields = [
            field for field in self.fields if field[0].lower() not in replaced_names
        ]
        new_fields = [field for field in fields.items() if field[1] is not None]
        return Record(
            (*new_fields, *unchanged_fields), self.block if block is None else block
        )

    def head_and_payload(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP headers and payload. Headers are empty for non-HTTP blocks."""
        if not (self.get("Content-Type") or "").lower().startswith("application/http"):
            return b"", self.block
        separator = _HEADER_END_PATTERN.search(self.block)
        payload_start = separator.end() if separator else len(self.block)
        return self.block[:payload_start], self.block[payload_start:]


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: object) -> str:
    """Derive a deterministic record id from ``parts``, so task retries produce the same id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def write_records(path: str, records: Iterable[Record]) -> int:
    """Write a file with one gzip member per record and return the record count.

    Each record's content length and block digest are recomputed.
    """
    count = 0
    with create_file(path) as stream:
        for count, record in enumerate(records, 1):
            stream.write(gzip.compress(_serialize(record), _GZIP_LEVEL, mtime=0))
    return count


def read_records(path: str) -> Iterator[Record]:
    """Yield records from a plain or gzipped file. Raise ``ValueError`` with the path if corrupt."""
    filesystem, fs_path = get_arrow_filesystem(path)
    with io.BufferedReader(
        filesystem.open_input_stream(fs_path, compression=None), 1 << 20
    ) as raw:
        is_gzip = raw.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
        stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if is_gzip else raw
        try:
            for line in stream:
                if line.startswith(b"WARC/"):
                    yield _parse(stream)
                elif line.strip():
                    raise ValueError("expected the start of a record")
        except (ValueError, EOFError, gzip.BadGzipFile) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def _serialize(record: Record) -> bytes:
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(record.block)}",
        "Content-Length": str(len(record.block)),
    }
    fields = (
        *record.changed(dict.fromkeys(computed_fields)).fields,
        *computed_fields.items(),
    )
    lines = [
        f"{name}: {_CONTROL_CHAR_PATTERN.sub(lambda m: quote(m[0]), value)}"
        for name, value in fields
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + record.block + b"\r\n\r\n"
    )


def _parse(stream: io.BufferedReader) -> Record:
    fields: list[tuple[str, str]] = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}".lstrip())
        else:
            name, _, value = line.partition(":")
            fields.append((name, value.strip(" \t")))
    length = int(Record(tuple(fields)).get("Content-Length") or -1)
    block = stream.read(max(length, 0))
    if len(block) != length:
        raise ValueError("a record is cut short or has no length")
    return Record(tuple(fields), block)
