"""List a run's input files once, directly from the file system, so none is dropped unnoticed.

Spark's own listing silently skips empty and hidden files.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone import folders
from wiretone.functions.file_names import NAME_SIDECAR_PREFIX, parse_exported_name
from wiretone.session import resolve_settings, temporary_settings

FILE_SCHEMA = (
    "file_name string, number bigint, path string, n_bytes bigint, modified bigint"
)
SKIPPED_SCHEMA = "file_name string, reason string"
HIDDEN_FILE_REASON = (
    "Spark reads no file whose name starts with _ or . or ends with ._COPYING_"
)

# Marker and metadata files that Spark and Hadoop write alongside the data, plus name sidecars.
_MARKER_FILE_PATTERN = re.compile(
    rf"_SUCCESS|_(common_)?metadata|\..*\.crc|{NAME_SIDECAR_PREFIX}.*", re.DOTALL
)
_SCHEMAS = {
    "text": "value string",
    "binaryFile": "path string, modificationTime timestamp, length bigint, content binary",
}


class File(NamedTuple):
    """A listed file. `number` is the part number or delivery id, set only for exported files."""

    name: str
    number: int | None
    path: str
    n_bytes: int
    modified: int


class Skipped(NamedTuple):
    """A skipped file and the reason it was skipped."""

    file_name: str
    reason: str


def list_files(
    spark: SparkSession, paths: str | Sequence[str]
) -> tuple[list[File], list[Skipped]]:
    """Recursively list the given files, globs and folders, returning readable and hidden files.

    Each file is named by its path relative to the input folder, or to the part of a glob before its
    first wildcard. A path that matches nothing raises `FileNotFoundError`.
    """
    files, skipped = {}, {}
    for input_path in [paths] if isinstance(paths, str) else paths:
        for name, path, n_bytes, modified in folders.walk(spark, input_path):
            if entry := classify_file(
                name, path, n_bytes, modified, partial(folders.read_text, spark)
            ):
                (files if isinstance(entry, File) else skipped).setdefault(path, entry)
    sorted_files = sorted(
        files.values(), key=lambda file: (file.name, file.number or 0)
    )
    return sorted_files, sorted(skipped.values())


def classify_file(
    name: str, path: str, n_bytes: int, modified: int, read_text: Callable[[str], str]
) -> File | Skipped | None:
    """Return a `File` for a data file, `Skipped` for a hidden file, or `None` for a marker file."""
    folder, _, base_name = path.rpartition("/")
    if _MARKER_FILE_PATTERN.fullmatch(base_name):
        return None
    if re.search(r"(^|/)[_.]|\._COPYING_$", name):
        return Skipped(name, HIDDEN_FILE_REASON)
    name_and_number = parse_exported_name(
        base_name, lambda sidecar: read_text(f"{folder}/{sidecar}")
    )
    return File(*(name_and_number or (name, None)), path, n_bytes, modified)


def scan_files(
    spark: SparkSession, files: Iterable[File], file_format: str, **options: str
) -> DataFrame:
    """Read exactly the given files in `text` or `binaryFile` format."""
    paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", file.path) for file in files]
    # Parallel partition discovery starts a task per file, which only pays off on remote storage.
    driver_listing = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": str(len(paths))
    }
    settings = driver_listing if all(map(folders.is_mounted, paths)) else {}
    with temporary_settings(spark, resolve_settings(spark, settings)):
        return spark.read.load(paths, file_format, _SCHEMAS[file_format], **options)


def scanned_path(uri: Column | str = "_metadata.file_path") -> Column:
    """Decode a scanned row's source file URI into the matching `File.path`."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))).alias("path")
