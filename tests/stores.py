"""Test doubles for file concatenation in remote stores, backed by local directories."""

import sys
import uuid
import zlib
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_BYTES = 10_000


@dataclass(frozen=True)
class FakeObjectStore:
    """Fake multipart upload client. Parts must be ``PART_BYTES`` long; the last may be smaller."""

    uploads: Path
    lost_part: int | None = None

    def create_multipart_upload(self, Bucket, Key, Metadata):
        (self.uploads / (upload_id := uuid.uuid4().hex)).mkdir(parents=True)
        return {"UploadId": upload_id}

    def upload_part(self, Bucket, Key, UploadId, PartNumber, Body):
        assert len(Body) <= PART_BYTES
        if PartNumber == self.lost_part:
            raise ConnectionError(f"part {PartNumber} was lost")
        (self.uploads / UploadId / str(PartNumber)).write_bytes(Body)
        return {"ETag": str(zlib.crc32(Body))}

    def complete_multipart_upload(self, Bucket, Key, UploadId, MultipartUpload):
        part_metadata = MultipartUpload["Parts"]
        parts = [
            (self.uploads / UploadId / str(p["PartNumber"])).read_bytes()
            for p in part_metadata
        ]
        assert [p["PartNumber"] for p in part_metadata] == list(
            range(1, len(parts) + 1)
        )
        assert [p["ETag"] for p in part_metadata] == [
            str(zlib.crc32(part)) for part in parts
        ]
        assert {len(part) for part in parts[:-1]} == {PART_BYTES}
        Path(f"{Bucket}/{Key}").write_bytes(b"".join(parts))

    def head_object(self, Bucket, Key):
        raise FileNotFoundError(Key)

    def abort_multipart_upload(self, Bucket, Key, UploadId):
        (self.uploads / UploadId / "aborted").touch()


def append_local_files(spark, target: str, others: list[str]) -> None:
    with open(target.removeprefix("file:"), "ab") as target_file:
        for source_path in others:
            target_file.write(Path(source_path.removeprefix("file:")).read_bytes())
