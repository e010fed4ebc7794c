"""Stream files in executor tasks when Spark's text reader is inefficient or cannot read them.

With a record tag as its delimiter, Spark's reader buffers everything between two tags, or before
the first, as one value, and every split inside such a gap reads to the end of the gap. Tasks
therefore first probe files large enough to contain a long preamble or long stretches of non-record
text between or after records. Files with such gaps are read here, discarding the unneeded text.
Probing only selects the reader; both return the same results.

This module also reads multipart exports whose parts end mid-record or mid-word, and large numbers
of small compressed files, which Spark's reader spends longer listing and opening than reading.
"""

import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiretone.session import get_size_setting_bytes
from wiretone.sources.manifest import File
from wiretone.sources.raw_files import (
    BLOCK_BYTES,
    CorruptFileError,
    is_compressed,
    max_decompressed_size,
    read_blocks,
    readable_in_tasks,
)
from wiretone.sources.tables import create_table_from_rows

LONG_PREAMBLE = 16 << 20
LONG_LITTER = 16 << 20
MANY_FILES = 256
SMALL_FILE = 1 << 20

_LOOK_BLOCK_BYTES = 64 << 10
_LOOKS_PER_TASK = 256
_SMALLEST_TASK_BYTES = 1 << 20
_LENIENCY = ("spark.sql.files.ignoreCorruptFiles", "spark.sql.files.ignoreMissingFiles")
_CHUNK_SCHEMA = "_uri string, _split bigint, _length bigint, _row bigint, value binary"


def select_small_compressed_files(
    spark: SparkSession, files: Iterable[File]
) -> list[File]:
    """Return the small compressed files if there are at least `MANY_FILES` of them.

    Sessions configured to ignore corrupt or missing files use Spark's reader instead.
    """
    small = {
        f.path: f
        for f in files
        if 0 < f.n_bytes <= SMALL_FILE and is_compressed(f.path)
    }
    if len(small) < MANY_FILES or any(
        spark.conf.get(key).lower() == "true" for key in _LENIENCY
    ):
        return []
    return [small[path] for path in readable_in_tasks(spark, list(small))]


def find_files_with_long_gap(
    spark: SparkSession, files: Iterable[File], start: str, limit: int | None = None
) -> list[File]:
    """Return the files in which a probe finds a long gap without the record delimiter `start`.

    The first probe checks for a preamble longer than `LONG_PREAMBLE`. Uncompressed files are also
    probed every `LONG_LITTER` bytes, so any gap of twice that length is detected; compressed files
    are not seekable. Each probe stops at the first record, and files too small to contain a long
    gap are skipped. `limit` overrides both thresholds.
    """
    tag = start.encode()
    max_preamble = limit or LONG_PREAMBLE
    max_gap = limit or LONG_LITTER
    min_size = min(max_preamble, max_gap)
    large_files = {
        f.path: f for f in files if max_decompressed_size(f.path, f.n_bytes) > min_size
    }
    if not (paths := readable_in_tasks(spark, list(large_files))):
        return []

    def probe_files(batches):
        found = set()
        for batch in batches:
            for path, offset in zip(*batch.to_pydict().values()):
                if path not in found and _is_gap(
                    path, offset, tag, max_gap if offset else max_preamble
                ):
                    found.add(path)
        yield pa.record_batch({"path": pa.array(found, pa.string())})

    n_inner_probes = {
        path: (
            0
            if is_compressed(path)
            else max(large_files[path].n_bytes // max_gap - 1, 0)
        )
        for path in paths
    }
    files_df = create_table_from_rows(
        spark, "path string, n_inner bigint", n_inner_probes.items()
    )
    offset = F.explode(F.sequence(F.lit(0), F.col("n_inner") * max_gap, F.lit(max_gap)))
    n_probes = len(paths) + sum(n_inner_probes.values())
    probes = _repartition_by_row_count(
        files_df.select("path", offset), n_probes, _LOOKS_PER_TASK
    )
    paths_with_gap = {
        path for (path,) in probes.mapInArrow(probe_files, "path string").collect()
    }
    return [large_files[path] for path in paths if path in paths_with_gap]


def find_files_without_long_gap(
    spark: SparkSession, files: Iterable[File], separator: str, limit: int
) -> list[File]:
    """Return the files guaranteed to have no gap over twice `limit` bytes without `separator`.

    Compressed files and files that tasks cannot read are excluded.
    """
    uncompressed = {file.path: file for file in files if not is_compressed(file.path)}
    readable = [
        uncompressed[path] for path in readable_in_tasks(spark, list(uncompressed))
    ]
    files_with_gap = set(find_files_with_long_gap(spark, readable, separator, limit))
    return [file for file in readable if file not in files_with_gap]


def stream_chunks(
    spark: SparkSession,
    files: Sequence[Sequence[File]],
    separator: str,
    keep_first: bool = False,
    ends: Collection[str] = (),
) -> DataFrame:
    """Read files, each a sequence of parts, like a text scan delimited by `separator`.

    `value` holds the text after a separator, and `_row` is its index within the split where it
    begins, which covers `_length` bytes from offset `_split`. The splits of an uncompressed part
    are read in parallel. Text before a file's first separator is replaced with an empty value
    unless `keep_first` is set. A value may be truncated once it contains all the `ends` markers.
    """
    end_markers = [end.encode() for end in ends]
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))
    tag = separator.encode()
    split_size = get_size_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")
    paths = [[part.path for part in parts] for parts in files]
    splits = [
        (file_no, part_no, offset)
        for file_no, parts in enumerate(files)
        for part_no, part in enumerate(parts)
        for offset in (
            [0] if is_compressed(part.path) else range(0, part.n_bytes, split_size)
        )
    ]

    def read_split(file_no: int, part_no: int, offset: int) -> Iterator[tuple]:
        path, *next_paths = paths[file_no][part_no:]
        is_first_split = part_no == offset == 0
        prefix = tag if is_first_split and keep_first else b""
        length = math.inf if is_compressed(path) else len(prefix) + split_size
        next_blocks = chain.from_iterable(map(read_blocks, next_paths))
        records = split_records(
            chain([prefix], read_blocks(path, offset)),
            tag,
            length,
            next_blocks,
            end_markers,
        )
        uri = quote(path)
        values = chain([b""], records) if is_first_split and not prefix else records
        return (
            (uri, offset, split_size, row_no, value)
            for row_no, value in enumerate(values)
        )

    def read_partition(batches):
        task_splits = (split for batch in batches for split in batch.to_pylist())
        for rows in _batch_rows(
            row for split in task_splits for row in read_split(**split)
        ):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    splits_df = create_table_from_rows(
        spark, "file_no int, part_no int, offset bigint", splits
    )
    n_bytes = sum(part.n_bytes for parts in files for part in parts)
    avg_split_size = min(n_bytes // max(len(splits), 1) + 1, split_size)
    partitioned = _repartition_by_row_count(
        splits_df, len(splits), max(_SMALLEST_TASK_BYTES // avg_split_size, 1)
    )
    # Row numbers within a split do not depend on which task reads it.
    output_columns = {"value": F.col("value").cast("string"), "_task": F.lit(0)}
    return partitioned.mapInArrow(read_partition, _CHUNK_SCHEMA).withColumns(
        output_columns
    )


def split_records(
    blocks: Iterable[bytes],
    tag: bytes,
    n_bytes: float,
    next_blocks: Iterable[bytes] = (),
    ends: Collection[bytes] = (),
) -> Iterator[bytes]:
    """Yield the record after each `tag` that starts within the first `n_bytes` of `blocks`.

    A record runs up to the next tag, and the last may continue into `next_blocks`. Only one record
    is buffered at a time, and text before the first is discarded. As in Spark's reader, a trailing
    tag yields no row: its record continues in the next part of a multipart export.

    If `ends` is given, a record is truncated in the block where the last of those markers is found.
    """
    max_tag_len = max(map(len, [tag, *ends]))
    fragments, pending_ends, tail, position = None, ends, b"", 0
    for block in chain(blocks, [None], next_blocks):
        if block is None:
            n_bytes = min(n_bytes, position + len(tail))
            continue
        data, cursor = tail + block, 0
        while (tag_index := data.find(tag, cursor)) >= 0:
            if fragments is not None:
                yield b"".join([*fragments, data[cursor:tag_index]])
            if position + tag_index >= n_bytes:
                return
            fragments, pending_ends, cursor = [], ends, tag_index + len(tag)
        if fragments is not None and ends:
            end_indexes = {end: data.find(end, cursor) for end in pending_ends}
            if not (
                pending_ends := [end for end in pending_ends if end_indexes[end] < 0]
            ):
                stop = max(index + len(end) for end, index in end_indexes.items())
                yield b"".join([*fragments, data[cursor:stop]])
                fragments = None
        # Carry over the last few bytes, since a tag may span the block boundary.
        consumed = max(cursor, len(data) - max_tag_len + 1)
        tail = data[consumed:]
        position = position + consumed
        if fragments is not None:
            fragments.append(data[cursor:consumed])
        elif position >= n_bytes:
            return
    if fragments is not None and (last_record := b"".join([*fragments, tail])):
        yield last_record


def _is_gap(path: str, offset: int, tag: bytes, limit: int) -> bool:
    n_read, data = 0, b""
    try:
        for block in read_blocks(path, offset, _LOOK_BLOCK_BYTES):
            data = data[-len(tag) :] + block[: limit - n_read]
            if tag in data:
                return False
            if (n_read := n_read + len(block)) > limit:
                return True
    except CorruptFileError:
        # Either reader will hit the same corruption, so leave error handling to its caller.
        pass
    return False


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        # Allow for the file path stored in each row.
        if (n_bytes := n_bytes + len(row[-1]) + 256) >= BLOCK_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _repartition_by_row_count(
    rows: DataFrame, n_rows: int, rows_per_task: int
) -> DataFrame:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(min(n_rows, cores), n_rows // rows_per_task, 1))
