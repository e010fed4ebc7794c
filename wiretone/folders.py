"""File system utilities.

The driver uses the Hadoop FileSystem API, so any path Spark supports works. Tasks use PyArrow.
"""

import re
from collections.abc import Iterator
from itertools import dropwhile
from typing import Any, NamedTuple

from pyarrow import ArrowException
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession

_MOUNTED = "file:"
_STORE = re.compile(r"[^:/]+:(?://[^/]*)?")

_arrow_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


class Match(NamedTuple):
    """A file or directory matched by a path or glob: relative name, full path and Hadoop status."""

    name: str
    path: str
    status: Any


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI that Arrow file systems accept."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri().toASCIIString()
    return uri.replace("s3a://", "s3://", 1)


def get_storage_root(path: str) -> str:
    """Return the scheme and authority (host or bucket) of a fully qualified path."""
    return _STORE.match(path).group()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and path, without a Spark session."""
    storage_root = get_storage_root(path)
    if storage_root not in _arrow_filesystem_cache:
        _arrow_filesystem_cache[storage_root] = FileSystem.from_uri(
            f"{storage_root}/".replace("s3a://", "s3://", 1)
        )
    fs, base_path = _arrow_filesystem_cache[storage_root]
    return fs, base_path.rstrip("/") + path.removeprefix(storage_root)


def arrow_reaches(path: str) -> bool:
    """Return whether Arrow supports and is permitted to access an existing fully qualified path."""
    if is_mounted(path):
        return True
    try:
        fs, arrow_path = resolve_arrow_path(path)
        return fs.get_file_info(arrow_path).type != FileType.NotFound
    except (ArrowException, OSError):
        _arrow_filesystem_cache.pop(get_storage_root(path), None)
        return False


def has_codec(spark: SparkSession, path: str) -> bool:
    """Return whether Hadoop infers a compression codec from the file name."""
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
    return (
        codec_factory(spark._jsc.hadoopConfiguration()).getCodec(
            _resolve_hadoop_path(spark, path)[1]
        )
        is not None
    )


def create_new_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its Arrow URI. Raise `FileExistsError` if the path exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return to_arrow_uri(spark, path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def matches(spark: SparkSession, path: str) -> Iterator[Match]:
    """Yield the matches for a path or glob. Raise `FileNotFoundError` if there are none.

    A literal directory path has an empty name. Names of glob matches start at the first path
    segment that contains a wildcard.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        raise FileNotFoundError(path)
    segments = path.rstrip("/").split("/")
    glob_segments = list(
        dropwhile(lambda segment: not re.search(r"[*?\[{]", segment), segments)
    )
    for status in statuses:
        match_path = status.getPath().toString()
        base_path = match_path.rstrip("/").rsplit(
            "/", len(glob_segments) or int(status.isFile())
        )[0]
        yield Match(match_path[len(base_path) + 1 :], match_path, status)


def walk(spark: SparkSession, path: str) -> Iterator[tuple[str, str, int, int]]:
    """Recursively yield (name, full path, size, mtime) for each file under a path or glob."""
    for name, match_path, status in matches(spark, path):
        for file_path, n_bytes, mtime in list_files_recursive(
            spark, match_path, status
        ):
            relative_path = file_path.removeprefix(match_path.rstrip("/"))
            yield (name + relative_path).lstrip("/"), file_path, n_bytes, mtime


def is_mounted(path: str) -> bool:
    """Return whether a fully qualified path is on a local mount, where lookups are cheap."""
    return path.startswith(_MOUNTED)


def list_files_recursive(
    spark: SparkSession, path: str, status
) -> Iterator[tuple[str, int, int]]:
    """Yield (full path, size, mtime) for each file at or under a single `Match`."""
    if status.isFile():
        yield path, status.getLen(), status.getModificationTime()
    elif arrow_reaches(path):
        # Prefer Arrow: listing through Hadoop takes several Py4J calls per file.
        fs, fs_path = resolve_arrow_path(path)
        for file in fs.get_file_info(FileSelector(fs_path, recursive=True)):
            if file.is_file:
                relative_path = file.path.removeprefix(fs_path.rstrip("/"))
                yield path.rstrip(
                    "/"
                ) + relative_path, file.size, file.mtime_ns // 10**6
    else:
        fs, fs_path = _resolve_hadoop_path(spark, path)
        files = fs.listFiles(fs_path, True)
        while files.hasNext():
            file = files.next()
            yield file.getPath().toString(), file.getLen(), file.getModificationTime()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories. Fail if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths into one string in the JVM to avoid a Py4J round trip per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(
        entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
    )


def iter_completed_outputs(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names of subdirectories that have a `_SUCCESS` marker, in descending order.

    Markers are checked lazily as the caller iterates.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    for name in reversed(list_names(spark, path)):
        if fs.exists(hadoop_path.suffix(f"/{name}/_SUCCESS")):
            yield name
