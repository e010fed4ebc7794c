"""Load an archive's articles into a store."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone.functions.markup import DEFAULT_TAGS, Tags
from wiretone.operators import records
from wiretone.sinks.documents import DocumentStore, write_articles
from wiretone.sinks.tables import AppendTable
from wiretone.sources.archive import Archive, FileArchive, size_based_splits
from wiretone.sources.integrity import find_unreadable_files
from wiretone.sources.listing import FILES_PER_INSTALMENT, Listing, instalments
from wiretone.sources.manifest import SKIPPED_SCHEMA, Skipped
from wiretone.sources.tables import create_table_from_rows
from wiretone.sources.trees import FileTree, open_files
from wiretone.workspace import scratch_path

MISSING_BODY_SCHEMA = "file_name string, news_no bigint, title string"


def store_articles(
    archive: Archive | FileTree,
    outlines: DataFrame,
    store: DocumentStore,
    report: DocumentStore,
) -> None:
    """Append complete articles to `store`, and titles without a body to `report`.

    Articles are read and written in a single stage. The report is built from the archive's
    `record_outlines`.
    """
    for batch in archive.instalments():
        articles = records.archive_articles(batch)
        with size_based_splits(articles.sparkSession):
            write_articles(articles, store)
    missing_body_df = outlines.filter(F.col("fate") == records.MISSING_BODY)
    report.append(missing_body_df.select("file_name", "news_no", "title"))


def ingest_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    store: DocumentStore,
    report: DocumentStore,
    tags: Tags = DEFAULT_TAGS,
    max_files: int = FILES_PER_INSTALMENT,
) -> Iterable[Skipped]:
    """Load the closed records of newswire files using `tags`, and return the skipped files.

    A missing path or unreadable file raises an error before anything is written. The load is not
    idempotent: a rerun appends everything again. Each scan reads at most `max_files` files.
    """
    archive = open_files(spark, paths, tags, max_files)
    store_articles(archive, archive.gather(records.record_outlines), store, report)
    return archive.skipped


class ResumableLoader:
    """An article store that loads each archive file exactly once across repeated runs.

    Files are loaded in numbered batches. A batch writes its articles, then its file names, and is
    committed only when both writes succeed. A run can therefore be interrupted at any point, and
    the next run resumes from the committed file names alone. Each batch's files are validated
    together before loading. Unreadable files are reported, skipped and retried on every later run.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "file_name string, news_no bigint, title string, body string"
        self._spark = spark
        self._articles = AppendTable(spark, f"{path}/articles", schema)
        self._finished = AppendTable(spark, f"{path}/finished", "file_name string")
        self._skipped = AppendTable(spark, f"{path}/skipped", SKIPPED_SCHEMA)

    def articles(self) -> DataFrame:
        """Return the committed articles: `file_name`, `news_no`, `title` and `body`."""
        return self._articles.read(self._finished.versions())

    def finished_files(self) -> DataFrame:
        """Return the names of the loaded files, including those with no articles."""
        return self._finished.read()

    def skipped_files(self) -> DataFrame:
        """Return the files that the last run could not load, each with its `reason`."""
        return self._skipped.read({self._skipped.version()})

    def load_all(
        self,
        listing: Listing,
        tags: Tags = DEFAULT_TAGS,
        max_files: int = FILES_PER_INSTALMENT,
        stop_after: int | None = None,
    ) -> int:
        """Load pending files in batches of `max_files` and return the number loaded.

        If `stop_after` is set, attempt at most that many files and leave the rest for a later run.
        """
        spark, n_loaded = self._spark, 0
        unreadable_table = AppendTable(
            spark, scratch_path(spark, "unreadable"), SKIPPED_SCHEMA
        )
        pending_df = listing.files.join(self.finished_files(), "file_name", "left_anti")
        for batch_id, batch in enumerate(
            instalments(pending_df, max_files, stop_after)
        ):
            if failures := find_unreadable_files(spark, batch):
                reasons = ((name, failure.error) for name, failure in failures.items())
                unreadable_table.append(
                    create_table_from_rows(spark, SKIPPED_SCHEMA, reasons), batch_id
                )
            if readable_files := [file for file in batch if file.name not in failures]:
                n_loaded += self._load(FileArchive.of(spark, readable_files, tags))
        self._skipped.append(
            listing.skipped.union(unreadable_table.read()), self._skipped.version() + 1
        )
        return n_loaded

    def _load(self, batch: FileArchive) -> int:
        version = max(self._articles.version(), self._finished.version()) + 1
        with size_based_splits(self._spark):
            self._articles.append(
                records.filter_complete_articles(records.archive_fields(batch)), version
            )
        self._finished.append(batch.file_names(), version)
        return len(batch.names)
