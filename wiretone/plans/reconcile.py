"""Audit an article store against its source files and repair any discrepancies.

An append-only store can drift from its source: a repeated load duplicates articles, an interrupted
load omits some, and a replaced file leaves stale ones. Both sides are aggregated to counts by file
and article digest before the join. Article text is fetched only where the counts differ.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone import folders
from wiretone.functions.markup import DEFAULT_TAGS, Tags
from wiretone.operators import records
from wiretone.operators.copies import repeat_rows
from wiretone.operators.joins import broadcast_or_salted_join, is_broadcastable
from wiretone.sinks import documents
from wiretone.sinks.documents import (
    ARTICLE_KEY,
    ARTICLE_SCHEMA,
    DocumentStore,
    with_digest,
)
from wiretone.sources.archive import FileArchive, size_based_splits
from wiretone.sources.integrity import find_unreadable_files
from wiretone.sources.listing import FILES_PER_INSTALMENT, instalments, list_tree
from wiretone.sources.manifest import File
from wiretone.sources.tables import create_table_from_rows
from wiretone.workspace import scratch_path, checkpoint_to_parquet, write_and_read

PROBLEM_TYPES = MISSING, DOUBLED, STALE, CORRUPT = (
    "missing",
    "doubled",
    "stale",
    "corrupt",
)

_CORRUPT_SCHEMA = "file_name string, error string"
_FINDING_COLUMNS = ("file_name", "title", "body", "problem", "n_in_file", "n_in_store")


class ReconciliationResult(NamedTuple):
    """Audit findings from before and after a repair."""

    findings: DataFrame
    remaining: DataFrame


def reconcile(
    spark: SparkSession,
    root: str,
    store: DocumentStore,
    output: str,
    tags: Tags = DEFAULT_TAGS,
    max_files: int = FILES_PER_INSTALMENT,
) -> ReconciliationResult:
    """Audit a store, repair it to match the files under `root`, and audit it again.

    `output` must be a new directory. It receives the `ArchiveAuditor` reports, the pre-repair
    `findings` and the post-repair `remaining` findings. Only corrupt files remain, unless another
    writer modified the store concurrently. An interrupted run can be retried with a different
    output directory.
    """
    auditor = ArchiveAuditor(spark, root, output, tags, max_files)
    findings = auditor.compare(store, "findings")
    repair(store, findings)
    return ReconciliationResult(findings, auditor.compare(store, "remaining"))


def repair(store: DocumentStore, findings: DataFrame) -> None:
    """Append the missing copies of each article, and retract duplicate and stale copies.

    No data is deleted or rewritten, and articles from corrupt files are retained.
    """
    count_diff = F.col("n_in_store") - F.col("n_in_file")
    problem = F.col("problem")
    if not (missing_df := findings.filter(problem == MISSING)).isEmpty():
        documents.write_articles(repeat_rows(missing_df, -count_diff), store)
    if not (excess_df := findings.filter(problem.isin(DOUBLED, STALE))).isEmpty():
        documents.retract_articles(excess_df.withColumn("copies", count_diff), store)


class ArchiveAuditor:
    """Counts the articles in the files under `root` once, then compares stores against the counts.

    `output` must be a new directory. It receives a `files` listing and a `corrupt` report with each
    corrupt file's error. Hidden files are listed with the `reason` they were skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        output: str,
        tags: Tags = DEFAULT_TAGS,
        max_files: int = FILES_PER_INSTALMENT,
    ):
        self._spark = spark
        self._output = output
        self._tags = tags
        self._max_files = max_files
        self._files, self._hidden = list_tree(spark, root)
        folders.create_new_folder(spark, output)
        all_files_df = self._files.unionByName(self._hidden, allowMissingColumns=True)
        all_files_df.write.parquet(f"{output}/files")

        corrupt_table = _ParquetAppender(spark, f"{output}/corrupt", _CORRUPT_SCHEMA)
        counts_table = _ParquetAppender(
            spark,
            scratch_path(spark, "digests"),
            "file_name string, digest string, count bigint",
        )
        for batch in instalments(self._files, max_files):
            failures = find_unreadable_files(spark, batch)
            errors = ((name, failure.error) for name, failure in failures.items())
            corrupt_table.add(create_table_from_rows(spark, _CORRUPT_SCHEMA, errors))
            articles = self._articles(
                file for file in batch if file.name not in failures
            )
            counts_table.add(with_digest(articles).groupBy(*ARTICLE_KEY).count())
        self.corrupt_files = corrupt_table.read()
        self._in_files = counts_table.read().withColumnRenamed("count", "n_in_file")

    def compare(self, store: DocumentStore, report_name: str) -> DataFrame:
        """Write the findings to a new table `report_name` in the output directory and return it.

        The table has one row per `file_name`, `title` and `body` whose `n_in_file` and `n_in_store`
        differ. Its `problem` is `missing` if the store has fewer copies, `stale` if the file has
        none or no longer exists, and `doubled` otherwise. A corrupt file instead gets a single
        `corrupt` row with its total stored article count. Articles from hidden files or without a
        file name are ignored, and a store that does not exist yet is treated as empty.
        """
        stored_counts = checkpoint_to_parquet(
            self._stored_counts(store), "stored-digests"
        )
        n_in_file = F.col("n_in_file")
        n_in_store = F.col("n_in_store")
        differences = checkpoint_to_parquet(
            stored_counts.filter(F.isnull("is_unread"))
            .join(self._in_files, list(ARTICLE_KEY), "full")
            .select(*ARTICLE_KEY, "n_in_file", "n_in_store")
            .fillna(0)
            .filter(n_in_file != n_in_store),
            "differences",
        )
        problem = (
            F.when(n_in_store < n_in_file, MISSING)
            .when(n_in_file == 0, STALE)
            .otherwise(DOUBLED)
        )
        article_findings = self._with_texts(differences, store).withColumn(
            "problem", problem
        )

        retained_counts = (
            stored_counts.filter("is_unread")
            .groupBy("file_name")
            .agg(F.sum(n_in_store).alias("kept"))
        )
        file_findings = self.corrupt_files.join(
            retained_counts, "file_name", "left"
        ).withColumns(
            {"problem": F.lit(CORRUPT), "n_in_store": F.coalesce("kept", F.lit(0))}
        )
        combined_df = article_findings.unionByName(
            file_findings, allowMissingColumns=True
        )
        findings = write_and_read(
            combined_df.select(*_FINDING_COLUMNS), f"{self._output}/{report_name}"
        )
        if findings.filter(F.col("problem") != CORRUPT).count() != differences.count():
            raise RuntimeError("The tree or the store changed during the audit.")
        return findings

    def _stored_counts(self, store: DocumentStore) -> DataFrame:
        """Return `n_in_store` per `ARTICLE_KEY`, flagging corrupt or hidden files as `is_unread`."""
        counts = documents.count_copies(self._spark, store).dropna(subset="file_name")
        unread_files = self.corrupt_files.select("file_name").union(
            self._hidden.select("file_name")
        )
        flagged_df = broadcast_or_salted_join(
            counts,
            unread_files.withColumn("is_unread", F.lit(True)),
            ["file_name"],
            ["digest"],
            "left",
        )
        return flagged_df.withColumnRenamed("copies", "n_in_store")

    def _with_texts(self, differences: DataFrame, store: DocumentStore) -> DataFrame:
        """Add `title` and `body`, rereading only files with an article absent from the store."""
        files_to_reread = (
            differences.filter(F.col("n_in_store") == 0).select("file_name").distinct()
        )
        reread_table = _ParquetAppender(
            self._spark, scratch_path(self._spark, "articles"), ARTICLE_SCHEMA
        )
        for batch in instalments(
            self._files.join(files_to_reread, "file_name"), self._max_files
        ):
            reread_table.add(self._articles(batch))
        texts = with_digest(
            documents.read_all_articles(self._spark, store).union(reread_table.read())
        )
        join_keys = list(ARTICLE_KEY)
        if is_broadcastable(differences):
            return texts.join(F.broadcast(differences), join_keys).dropDuplicates(
                join_keys
            )
        return texts.dropDuplicates(join_keys).join(differences, join_keys)

    def _articles(self, files: Iterable[File]) -> DataFrame:
        return records.archive_articles(FileArchive.of(self._spark, files, self._tags))


class _ParquetAppender:
    """Creates a Parquet table and appends to it one batch at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        folders.create_new_folder(spark, path)

    def add(self, df: DataFrame) -> None:
        with size_based_splits(self._spark):
            df.write.mode("append").parquet(self._path)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._path)
