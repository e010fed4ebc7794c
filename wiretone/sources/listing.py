"""List a directory tree of any size into a checkpointed table, and batch its files for scanning.

The listing is distributed and runs in rounds. Each task lists a few dozen folders and defers the
remaining subfolders to the next round. The driver holds only the batch being processed.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiretone import folders
from wiretone.operators.ordered import top_k
from wiretone.sources.manifest import (
    FILE_SCHEMA,
    HIDDEN_FILE_REASON,
    File,
    Skipped,
    classify_file,
    list_files,
)
from wiretone.sources.raw_files import read_blocks
from wiretone.sources.tables import create_table_from_rows
from wiretone.workspace import checkpoint_to_parquet

FILES_PER_INSTALMENT = 10_000
FOLDERS_PER_WALK = 32

_WALKS_PER_TASK = 16
_ENTRIES_AT_ONCE = 10_000
_ENTRY_SCHEMA = f"{FILE_SCHEMA}, kind string"
_FILE = "file"
_HIDDEN = "hidden"
_FOLDER = "folder"


class Listing(NamedTuple):
    """DataFrames of the readable `files`, with the fields of `File`, and of the `skipped` files."""

    files: DataFrame
    skipped: DataFrame


def list_tree(spark: SparkSession, paths: str | Sequence[str]) -> Listing:
    """Like `list_files`, but return DataFrames. Only one folder's entries must fit in task memory.

    Falls back to listing on the driver if tasks cannot access the storage through Arrow.
    """
    input_paths = [paths] if isinstance(paths, str) else list(paths)
    tops = [match for path in input_paths for match in folders.matches(spark, path)]
    path_by_storage_root = {
        folders.get_storage_root(top.path): top.path for top in tops
    }
    if all(map(folders.arrow_reaches, path_by_storage_root.values())):
        entries = _list_breadth_first(spark, tops)
    else:
        files, skipped = list_files(spark, input_paths)
        entries = create_table_from_rows(
            spark, _ENTRY_SCHEMA, map(_to_listing_row, [*files, *skipped])
        )

    kind = F.col("kind")
    files = entries.where(kind == _FILE).drop("kind")
    skipped = entries.where(kind == _HIDDEN).select(
        "file_name", F.lit(HIDDEN_FILE_REASON).alias("reason")
    )
    if len(input_paths) > 1:
        return Listing(_deduplicate_files(files), skipped.distinct())
    return Listing(files, skipped)


def is_small_tree(
    spark: SparkSession, paths: str | Sequence[str], max_files: int
) -> bool:
    """Return whether listing a few dozen folders finds all files, and at most `max_files`."""
    input_paths = [paths] if isinstance(paths, str) else paths
    tops = [match for path in input_paths for match in folders.matches(spark, path)]

    def iter_entry_kinds(top: folders.Match) -> Iterator[str]:
        if folders.arrow_reaches(top.path):
            return (entry[-1] for entry in _walk(top.name, top.path, FOLDERS_PER_WALK))
        return (
            _FILE for _ in folders.list_files_recursive(spark, top.path, top.status)
        )

    kinds = list(
        islice((kind for top in tops for kind in iter_entry_kinds(top)), max_files + 1)
    )
    return len(kinds) <= max_files and _FOLDER not in kinds


def instalments(
    files: DataFrame,
    max_files: int = FILES_PER_INSTALMENT,
    stop_after: int | None = None,
) -> Iterator[list[File]]:
    """Yield files in name order, in batches of `max_files` names and up to `stop_after` in total.

    All parts of a file stay in one batch. The listing is checkpointed before the first is yielded.
    """
    snapshot = checkpoint_to_parquet(
        files.select(*StructType.fromDDL(FILE_SCHEMA).names), "pending-files"
    )
    if not (n_files := snapshot.count()):
        return
    partitioned = snapshot.repartitionByRange(
        -(-n_files // _ENTRIES_AT_ONCE), "file_name"
    )
    rows = partitioned.sortWithinPartitions("file_name", "number").toLocalIterator()
    by_name = groupby(map(File._make, rows), key=lambda file: file.name)
    file_groups = islice((list(parts) for _, parts in by_name), stop_after)
    while batch := [part for parts in islice(file_groups, max_files) for part in parts]:
        yield batch


def _list_breadth_first(
    spark: SparkSession, tops: Sequence[folders.Match]
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))
    folder_budget = FOLDERS_PER_WALK

    def list_partition(batches):
        roots = (root for batch in batches for root in batch.to_pylist())
        found = (
            entry for root in roots for entry in _walk(*root.values(), folder_budget)
        )
        while rows := list(islice(found, _ENTRIES_AT_ONCE)):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    top_rows = ((top.name, top.path) for top in tops)
    pending = create_table_from_rows(spark, "file_name string, path string", top_rows)
    n_pending = len(tops)
    entries = create_table_from_rows(spark, _ENTRY_SCHEMA, [])
    while n_pending:
        parallelism = spark.sparkContext.defaultParallelism
        n_tasks = max(min(n_pending, parallelism), n_pending // _WALKS_PER_TASK)
        new_entries = checkpoint_to_parquet(
            pending.repartition(n_tasks).mapInArrow(list_partition, _ENTRY_SCHEMA),
            "listing",
        )
        entries = entries.union(new_entries)
        pending = new_entries.where(F.col("kind") == _FOLDER).select(
            "file_name", "path"
        )
        n_pending = pending.count()
    return entries


def _walk(name: str, path: str, folder_budget: int) -> Iterator[tuple]:
    """Yield files and unvisited folders at or under `path`, listing `folder_budget` folders at most."""
    file_system, location = folders.resolve_arrow_path(path)
    queue = deque([(name, path, file_system.get_file_info(location))])
    while queue:
        name, path, info = queue.popleft()
        if info.is_file:
            if found := classify_file(
                name, path, info.size, info.mtime_ns // 10**6, _read_text
            ):
                yield _to_listing_row(found)
        elif info.type == FileType.Directory and not folder_budget:
            yield name, None, path, None, None, _FOLDER
        elif info.type == FileType.Directory:
            folder_budget -= 1
            for child in file_system.get_file_info(FileSelector(info.path)):
                child_name = f"{name}/{child.base_name}" if name else child.base_name
                queue.append(
                    (child_name, f"{path.rstrip('/')}/{child.base_name}", child)
                )


def _to_listing_row(found: File | Skipped) -> Iterable:
    if isinstance(found, File):
        return *found, _FILE
    return found.file_name, None, None, None, None, _HIDDEN


def _read_text(path: str) -> str:
    return b"".join(read_blocks(path)).decode()


def _deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate files from overlapping input paths. Raise if two distinct files share a name."""
    files = checkpoint_to_parquet(
        top_k(files, ["path"], ["file_name"], 1, "rank").drop("rank"), "listing"
    )
    paths_by_name = files.groupBy("file_name", "number").agg(
        F.min("path"), F.max("path")
    )
    if conflict := paths_by_name.where(paths_by_name[2] != paths_by_name[3]).first():
        raise ValueError(
            f"{conflict[2]} and {conflict[3]} are both named {conflict.file_name!r}."
        )
    return files
