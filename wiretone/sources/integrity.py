"""Detect corrupt files before a job reads them.

A Spark scan either fails on the first corrupt file or silently keeps the data read up to that
point. This module validates each file once as a stream, so memory use is low for any file size.

Tasks open files directly where possible. For storage that only Hadoop can access, Spark passes the
bytes of small compressed files to the tasks and scans each large file in a separate job.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from wiretone import folders
from wiretone.sources.manifest import File, scan_files, scanned_path
from wiretone.sources.raw_files import (
    CorruptFileError,
    decompress,
    is_compressed,
    read_blocks,
    readable_in_tasks,
)
from wiretone.sources.tables import create_table_from_rows

MAX_WHOLE_FILE_BYTES = 16 << 20

_BYTES_PER_TASK = 128 << 20
_MAX_CONCURRENT_JOBS = 256
_READ_FAILURE_SCHEMA = pa.schema(
    {"path": pa.string(), "error": pa.string(), "is_damage": pa.bool_()}
)


class ReadFailure(NamedTuple):
    """The reason a file is unreadable. Failures other than corruption may be transient."""

    error: str
    is_damage: bool


def find_unreadable_files(
    spark: SparkSession, files: Sequence[File]
) -> dict[str, ReadFailure]:
    """Return failures by file name for missing files, denied access and decompression errors.

    Empty files are valid. Any other storage error says nothing about the file, so it fails the
    task. On storage that only Hadoop can access, permission errors fail the task too, and large
    files are never reported as corrupt because a scan cannot tell corruption from storage errors.
    """
    files_by_path = {file.path: file for file in files if file.n_bytes}
    direct_paths = set(readable_in_tasks(spark, list(files_by_path)))
    failures = _validate_in_tasks(
        spark, [files_by_path[path] for path in sorted(direct_paths)]
    )
    failures |= _validate_with_spark_reader(
        spark, [f for f in files_by_path.values() if f.path not in direct_paths]
    )
    return {
        files_by_path[path].name: failure for path, failure in sorted(failures.items())
    }


def _validate_in_tasks(
    spark: SparkSession, files: list[File]
) -> dict[str, ReadFailure]:
    if not files:
        return {}

    def read(path: str) -> Iterator[bytes]:
        return islice(read_blocks(path), None if is_compressed(path) else 1)

    compressed_bytes = sum(file.n_bytes for file in files if is_compressed(file.path))
    n_tasks = max(
        spark.sparkContext.defaultParallelism, compressed_bytes // _BYTES_PER_TASK
    )
    paths_df = create_table_from_rows(
        spark, "path string", ((file.path,) for file in files)
    )
    return _collect_read_failures(paths_df.repartition(min(n_tasks, len(files))), read)


def _validate_with_spark_reader(
    spark: SparkSession, files: list[File]
) -> dict[str, ReadFailure]:
    failures, small_files, large_files = {}, [], []
    for file in files:
        if not folders.exists(spark, file.path):
            failures[file.path] = ReadFailure(f"{file.path} is gone", False)
        elif is_compressed(file.path) and file.n_bytes <= MAX_WHOLE_FILE_BYTES:
            small_files.append(file)
        elif is_compressed(file.path) or folders.has_codec(spark, file.path):
            large_files.append(file)

    def read(path: str, content: bytes) -> Iterator[bytes]:
        return decompress(pa.BufferReader(content), path)

    if small_files:
        contents = scan_files(spark, small_files, "binaryFile").select(
            scanned_path(), "content"
        )
        failures |= _collect_read_failures(contents, read)
    scans = [
        scan_files(spark, [file], "text", lineSep=" ", ignoreCorruptFiles="false")
        for file in large_files
    ]
    with ThreadPoolExecutor(
        min(spark.sparkContext.defaultParallelism, _MAX_CONCURRENT_JOBS)
    ) as pool:
        scan_results = zip(large_files, pool.map(_try_scan, scans))
        return failures | {
            file.path: failure for file, failure in scan_results if failure
        }


def _collect_read_failures(
    df: DataFrame, read: Callable[..., Iterator[bytes]]
) -> dict[str, ReadFailure]:
    """Call `read` on the executors with each row's columns, and return the failures by `path`."""

    def validate_batches(batches):
        for batch in batches:
            batch_failures = []
            for row in batch.to_pylist():
                try:
                    deque(read(**row), maxlen=0)
                except (CorruptFileError, FileNotFoundError, PermissionError) as error:
                    is_corrupt = isinstance(error, CorruptFileError)
                    batch_failures.append(
                        {
                            "path": row["path"],
                            "error": str(error),
                            "is_damage": is_corrupt,
                        }
                    )
            yield pa.RecordBatch.from_pylist(batch_failures, _READ_FAILURE_SCHEMA)

    failures = df.mapInArrow(
        validate_batches, "path string, error string, is_damage boolean"
    ).collect()
    return {path: ReadFailure(*fields) for path, *fields in failures}


def _try_scan(scanned: DataFrame) -> ReadFailure | None:
    try:
        scanned.count()
    except Py4JJavaError as error:
        cause = error.java_exception
        if "FAILED_READ_FILE" not in cause.toString():
            raise
        while (next_cause := cause.getCause()) is not None:
            cause = next_cause
        return ReadFailure(cause.toString(), False)
    return None
