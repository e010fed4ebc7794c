"""Read arbitrarily many newswire files, for jobs that process all of them in one run.

A Spark scan keeps the path and status of every file on the driver. Large directory trees are
therefore listed in executor tasks and scanned in batches, with the results combined on shared
storage. A tree small enough to list quickly is read as a single batch, without this overhead.
"""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone.functions.markup import DEFAULT_TAGS, Tags
from wiretone.sources.archive import FileArchive, ArchiveTransform, size_based_splits
from wiretone.sources.listing import (
    FILES_PER_INSTALMENT,
    instalments,
    is_small_tree,
    list_tree,
)
from wiretone.sources.manifest import Skipped
from wiretone.workspace import scratch_path


class FileTree:
    """A directory tree, listed once and read in `FileArchive` batches of at most `max_files`."""

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        tags: Tags = DEFAULT_TAGS,
        max_files: int = FILES_PER_INSTALMENT,
    ):
        if max_files < 1:
            raise ValueError("An instalment must take at least one file.")
        self.spark = spark
        self.tags = tags
        self._max_files = max_files
        self._listing = list_tree(spark, paths)

    @property
    def skipped(self) -> Iterable[Skipped]:
        """The skipped files, fetched lazily as the caller iterates."""
        yield from map(Skipped._make, self._listing.skipped.toLocalIterator())

    def skipped_files(self, spark: SparkSession) -> DataFrame:
        """Return the skipped files as a DataFrame."""
        return self._listing.skipped

    def instalments(self) -> Iterator[FileArchive]:
        """Yield one or more archives that together cover each file exactly once, in name order."""
        file_batches = instalments(self._listing.files, self._max_files)
        yield FileArchive.of(self.spark, next(file_batches, []), self.tags)
        for files in file_batches:
            yield FileArchive.of(self.spark, files, self.tags)

    def gather(
        self, transform: ArchiveTransform, total: str | None = None
    ) -> DataFrame:
        """Eagerly apply `transform` to each batch in turn and return the union of the results.

        If `total` names a column, sum it, grouping by all other columns.
        """
        staging_dir = scratch_path(self.spark, "instalments")
        for archive in self.instalments():
            with size_based_splits(self.spark):
                df = transform(archive)
                df.write.mode("append").parquet(staging_dir)
        df = self.spark.read.schema(df.schema).parquet(staging_dir)
        if total is None:
            return df
        return df.groupBy(df.drop(total).columns).agg(F.sum(total).alias(total))


def open_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    tags: Tags = DEFAULT_TAGS,
    max_files: int = FILES_PER_INSTALMENT,
) -> FileArchive | FileTree:
    """Open the files at or under `paths` with the cheaper of two equivalent readers."""
    if is_small_tree(spark, paths, max_files):
        return FileArchive(spark, paths, tags)
    return FileTree(spark, paths, tags, max_files)
