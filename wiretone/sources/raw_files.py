"""Read files block by block inside Spark tasks, keeping memory use low for any file size."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import SparkSession

from wiretone import folders
from wiretone.sources.block_codecs import (
    DecompressFn,
    read_chunks,
    unpack_lz4,
    unpack_snappy,
)

BLOCK_BYTES = 1 << 20


class CorruptFileError(OSError):
    """Raised when a file cannot be fully decompressed."""


class _Codec(NamedTuple):
    name: str
    signature: bytes
    highest_ratio: float
    unpack_chunk: DecompressFn | None = None


# Codec name, magic bytes and maximum compression ratio for each file extension.
_GZIP = _Codec("gzip", b"\x1f\x8b", 1032)
_ZSTD = _Codec("zstd", b"", math.inf)
_CODECS = {
    "gz": _GZIP,
    "gzip": _GZIP,
    "deflate": _GZIP._replace(signature=b""),
    "bz2": _Codec("bz2", b"BZh", math.inf),
    "zst": _ZSTD,
    "zstd": _ZSTD,
    "snappy": _Codec("snappy", b"", 22, unpack_snappy),
    "lz4": _Codec("lz4", b"", 255, unpack_lz4),
}


def is_compressed(path: str) -> bool:
    """Return whether `read_blocks` decompresses this file, and so must read it from the start."""
    return _get_extension(path) in _CODECS


def max_decompressed_size(path: str, n_bytes: int) -> float:
    """Return an upper bound on the bytes that `read_blocks` yields for a file of this size."""
    codec = _CODECS.get(_get_extension(path))
    return n_bytes * codec.highest_ratio if codec and n_bytes else n_bytes


def readable_in_tasks(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return the paths for which `read_blocks` yields the same bytes as Spark's own readers.

    This excludes files whose storage or custom compression codec is supported only by Hadoop.
    """
    path_by_root = {folders.get_storage_root(path): path for path in paths}
    arrow_roots = {
        root for root, path in path_by_root.items() if folders.arrow_reaches(path)
    }
    path_by_extension = {
        _get_extension(path): path for path in paths if not is_compressed(path)
    }
    hadoop_extensions = {
        ext for ext, path in path_by_extension.items() if folders.has_codec(spark, path)
    }
    return [
        p
        for p in paths
        if folders.get_storage_root(p) in arrow_roots
        and _get_extension(p) not in hadoop_extensions
    ]


def read_blocks(path: str, offset: int = 0, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Yield a file's decompressed content in blocks. `offset` applies only to uncompressed files.

    Corrupt content raises `CorruptFileError`. Storage failures raise a different exception.
    """
    file_system, location = folders.resolve_arrow_path(path)
    with file_system.open_input_file(location) as file:
        if is_compressed(path):
            yield from decompress(file, path, size)
        else:
            file.seek(offset)
            yield from iter(lambda: file.read(size), b"")


def decompress(
    file: pa.NativeFile, path: str, size: int = BLOCK_BYTES
) -> Iterator[bytes]:
    """Like `read_blocks`, but for an already open file whose path satisfies `is_compressed`."""
    codec = _CODECS[_get_extension(path)]
    if file.read(len(codec.signature)) != codec.signature:
        raise CorruptFileError(f"not a {codec.name} file")
    file.seek(0)
    try:
        if codec.unpack_chunk:
            yield from read_chunks(_ErrorTrackingReader(file).read, codec.unpack_chunk)
        else:
            stream = pa.CompressedInputStream(
                pa.PythonFile(_ErrorTrackingReader(file), "r"), codec.name
            )
            yield from iter(lambda: stream.read(size), b"")
    except OSError as error:
        raise CorruptFileError(str(error)) from error


def _get_extension(path: str) -> str:
    _, dot, extension = path.rpartition("/")[2].rpartition(".")
    return extension.lower() if dot else ""


class _ErrorTrackingReader:
    """A file wrapper that makes storage errors distinguishable from decompression errors."""

    closed = False

    def __init__(self, file: pa.NativeFile):
        self.file, self.close = file, file.close

    def read(self, n_bytes: int) -> bytes:
        try:
            return self.file.read(n_bytes)
        except OSError as error:
            raise RuntimeError("The storage failed.") from error
