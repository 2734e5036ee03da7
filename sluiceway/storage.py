"""File system helpers that use Hadoop on the driver and Arrow on the executors."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

_QUALIFIED_PATH = re.compile(
    r"(?P<scheme>\w+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)
_FIRST_WILDCARD = re.compile(r"([^*?\[]*[^/]*)(.*)", re.DOTALL)
_GLOB_METACHARACTER = re.compile(r"[*?\[\]{}\\]")
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def get_arrow_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path from :func:`qualify_path` to an Arrow file system and a path within it."""
    scheme, authority, path = _QUALIFIED_PATH.fullmatch(qualified_path).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    file_system, root_path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, root_path.rstrip("/") + path


@contextmanager
def create_file(qualified_path: str) -> Iterator[NativeFile]:
    """Write a file from a task, creating or overwriting the target only once the write completes.

    Each attempt uses its own hidden temp file, so retries and concurrent attempts are safe.
    """
    file_system, path = get_arrow_filesystem(qualified_path)
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def get_hadoop_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and authority Spark would use."""
    file_system, hadoop_path = get_hadoop_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_hadoop_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = get_hadoop_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_hadoop_filesystem(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def append_files(spark: SparkSession, target: str, others: Sequence[str]) -> None:
    """Append files to ``target`` using native concat, which not all file systems support."""
    file_system, hadoop_path = get_hadoop_filesystem(spark, target)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    sources = spark.sparkContext._gateway.new_array(path_class, len(others))
    for index, source_path in enumerate(others):
        sources[index] = path_class(source_path)
    file_system.concat(hadoop_path, sources)


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or ``None`` if none does.

    Wildcards are expanded one level at a time, visiting candidates in reverse order, to avoid
    listing every match.
    """
    prefix, suffix = _FIRST_WILDCARD.fullmatch(pattern).groups()
    file_system, hadoop_path = get_hadoop_filesystem(spark, prefix)
    statuses = file_system.globStatus(hadoop_path) or ()
    for index in reversed(range(len(statuses))):
        path = statuses[index].getPath().toString()
        if match := (
            find_last_match(spark, _GLOB_METACHARACTER.sub(r"\\\g<0>", path) + suffix)
            if suffix
            else path
        ):
            return match
    return None


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory tree at ``path``."""
    file_system, hadoop_path = get_hadoop_filesystem(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = get_hadoop_filesystem(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file via a temp file and rename, so readers never see a partial write."""
    file_system, hadoop_path = get_hadoop_filesystem(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Cannot create {path}")
