"""Incrementally load and score new files from a directory tree into caller-provided stores."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone.functions.markup import DEFAULT_TAGS, Tags
from wiretone.operators import records
from wiretone.operators.joins import broadcast_if_small
from wiretone.operators.scoring import Scorer
from wiretone.plans.ingest import MISSING_BODY_SCHEMA
from wiretone.sinks import documents
from wiretone.sinks.documents import DocumentStore
from wiretone.sinks.tables import AppendTable, KeyedTable
from wiretone.sources.archive import FileArchive, size_based_splits
from wiretone.sources.integrity import find_unreadable_files
from wiretone.sources.listing import FILES_PER_INSTALMENT, instalments, list_tree
from wiretone.sources.manifest import File
from wiretone.sources.tables import create_table_from_rows

EMPTY = "empty"
CORRUPT = "corrupt"
LOADED = "loaded"

_FILE_SCHEMA = "file_name string, n_bytes bigint, modified bigint, status string"


class RunResult(NamedTuple):
    """A run's processed file count, skipped files, and store and report locations."""

    n_files: int
    skipped: DataFrame
    locations: dict[str, str]


class IncrementalArchiveLoader:
    """Appends the articles and scored headlines of each file under `root` to two stores, exactly once.

    The `output` directory holds the reports and the state needed to resume. Files are processed in
    numbered batches. A batch is marked as started before any data is appended, and its files are
    marked as processed after all appends succeed. When recovering an incomplete batch, a run appends
    only the missing rows, so the stores need no transactions. Concurrent runs are not supported.

    A loaded file is never read again. An empty or corrupt file adds nothing to the stores and is
    retried when its size or modification time changes. A file that could not be opened is treated
    as corrupt and retried on every run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        output: str,
        articles: DocumentStore,
        sentiment: DocumentStore,
        tags: Tags = DEFAULT_TAGS,
    ):
        self._spark = spark
        self._root = root
        self._tags = tags
        self._articles = articles
        self._sentiment = sentiment
        self._begun = AppendTable(
            spark, f"{output}/begun", f"{_FILE_SCHEMA}, error string"
        )
        self._handled = KeyedTable(
            spark, f"{output}/handled", _FILE_SCHEMA, ["file_name"]
        )
        self._corrupt = AppendTable(
            spark, f"{output}/corrupt", "file_name string, error string"
        )
        self._missing_body = AppendTable(
            spark, f"{output}/missing_body", MISSING_BODY_SCHEMA
        )

    def load_new_files(
        self, scorer: Scorer, max_files: int = FILES_PER_INSTALMENT
    ) -> RunResult:
        """List the directory tree once and process its new files in batches of `max_files`."""
        listing = list_tree(self._spark, self._root)
        n_files, version = 0, self._begun.version()
        if version > self._handled.version():
            incomplete_df = listing.files.join(
                self._begun.read({version}), "file_name", "left_semi"
            )
            batch = list(map(File._make, incomplete_df.collect()))
            n_files += self._finish(batch, version, scorer, half_done=True)
        for batch in instalments(self._pending(listing.files), max_files):
            version += 1
            self._begin(batch, version)
            n_files += self._finish(batch, version, scorer)
        return RunResult(n_files, listing.skipped, self.locations())

    def locations(self) -> dict[str, str]:
        """Return the path of each store and report. Report Parquet files are in subdirectories."""
        return {
            "articles": self._articles.location,
            "sentiment": self._sentiment.location,
            "handled files": self._handled.path,
            "corrupt files": self._corrupt.path,
            "titles without a body": self._missing_body.path,
        }

    def corrupt_files(self) -> DataFrame:
        """Return the `file_name` and `error` of every failed read attempt."""
        return self._corrupt.read()

    def missing_bodies(self) -> DataFrame:
        """Return `file_name`, `news_no` and `title` for closed records that have no body."""
        return self._missing_body.read()

    def file_totals(self) -> DataFrame:
        """Return `status` and the stored `articles`, `headlines` and `score_sum` per processed file."""
        articles, scored_df = self._stored()
        article_counts = articles.groupBy("file_name").agg(
            F.count("*").alias("articles")
        )
        score_totals = scored_df.groupBy("file_name").agg(
            F.count("*").alias("headlines"), F.sum("score").alias("score_sum")
        )
        totals = article_counts.join(score_totals, "file_name", "full")
        files = self._handled.read().select("file_name", "status")
        return files.join(totals, "file_name", "left").fillna(0)

    def _stored(self) -> tuple[DataFrame, DataFrame]:
        return (
            documents.read_articles(self._spark, self._articles, missing_ok=True),
            documents.read_sentiment(self._spark, self._sentiment, missing_ok=True),
        )

    def _pending(self, listed_df: DataFrame) -> DataFrame:
        processed_df = self._handled.read()
        is_unchanged = (listed_df.n_bytes == processed_df.n_bytes) & (
            listed_df.modified == processed_df.modified
        )
        is_done = (listed_df.file_name == processed_df.file_name) & (
            (processed_df.status == LOADED) | is_unchanged
        )
        return listed_df.join(processed_df, is_done, "left_anti")

    def _begin(self, files: list[File], version: int) -> None:
        failures = find_unreadable_files(self._spark, files)

        def get_file_state(file: File) -> tuple:
            if (failure := failures.get(file.name)) is None:
                return file.modified, LOADED if file.n_bytes else EMPTY, None
            return file.modified if failure.is_damage else None, CORRUPT, failure.error

        rows = ((file.name, file.n_bytes, *get_file_state(file)) for file in files)
        self._begun.append(
            create_table_from_rows(self._spark, self._begun.schema, rows), version
        )

    def _finish(
        self,
        listed_files: list[File],
        version: int,
        scorer: Scorer,
        half_done: bool = False,
    ) -> int:
        """Write the data and reports for a started batch, and return its file count."""
        batch_df = self._begun.read({version})
        statuses = dict(batch_df.select("file_name", "status").collect())
        loadable_names = {name for name, status in statuses.items() if status == LOADED}
        if missing_names := loadable_names.difference(
            file.name for file in listed_files
        ):
            raise FileNotFoundError(
                f"{min(missing_names)} is gone from {self._root} but not fully loaded."
            )
        files = FileArchive.of(self._spark, listed_files, self._tags).subset(
            loadable_names
        )

        outlines = records.record_outlines(files, with_headline=True)
        headlines = outlines.select(
            "file_name", "news_no", F.col("headline").alias("title")
        )
        scored_df = scorer.explain(headlines.filter(F.col("title") != ""), "title")
        articles = records.archive_articles(files)
        if half_done:
            stored_articles, stored_scores = self._stored()
            articles = _find_missing_rows(articles, stored_articles, files)
            scored_df = _find_missing_rows(scored_df, stored_scores, files)
        with size_based_splits(self._spark):
            documents.write_articles(articles, self._articles)
        documents.write_sentiment(scored_df, self._sentiment)

        self._missing_body.append(
            outlines.filter(F.col("fate") == records.MISSING_BODY), version
        )
        self._corrupt.append(batch_df.filter(F.col("status") == CORRUPT), version)
        self._handled.merge(batch_df, version=version)
        return len(statuses)


def _find_missing_rows(
    source_df: DataFrame, stored_df: DataFrame, files: FileArchive
) -> DataFrame:
    """Return the rows from `files` that are not stored yet, preserving duplicates."""
    existing_df = stored_df.join(
        broadcast_if_small(files.file_names()), "file_name", "left_semi"
    )
    return source_df.select(*existing_df.columns).exceptAll(existing_df)
