"""Compute archive word statistics and incrementally maintain word counts for an article store."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone.functions.text import STOP_WORDS
from wiretone.operators.joins import broadcast_if_small
from wiretone.operators.vocabulary import hapax_words, summarize_word_counts
from wiretone.operators.words import compare_counts, count_words
from wiretone.plans.revisions import ArticleStore
from wiretone.sinks.tables import NO_VERSION, KeyedTable
from wiretone.sources.archive import FileArchive, size_based_splits
from wiretone.sources.trees import FileTree
from wiretone.workspace import checkpoint, write_and_read


def write_word_report(counts: DataFrame, output_dir: str) -> DataFrame:
    """Write `word_counts`, `hapax_words` and `summary` under `output_dir` and return the summary."""
    stored_counts = write_and_read(counts, f"{output_dir}/word_counts")
    hapax_words(stored_counts).write.parquet(f"{output_dir}/hapax_words")
    return write_and_read(summarize_word_counts(stored_counts), f"{output_dir}/summary")


def analyze_files(
    archive: FileArchive | FileTree,
    output_dir: str,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Count the words in raw files, including markup, write the report and return its summary."""
    with size_based_splits(archive.spark):
        counts = archive.gather(
            lambda batch: batch.word_counts(stop_words), total="freq"
        )
        return write_word_report(counts, output_dir)


class WordCountStore:
    """Incrementally maintains word counts for the article bodies in an `ArticleStore`.

    The counts are tagged with the article store version they reflect. A refresh processes only the
    articles changed since that version, so it is idempotent, and a failure between updating the two
    stores is recoverable.
    """

    def __init__(self, spark: SparkSession, path: str, articles: ArticleStore):
        self._table = KeyedTable(spark, path, "word string, freq bigint", ["word"])
        self._articles = articles

    def exists(self) -> bool:
        """Return whether the word count table has been created."""
        return self._table.version() != NO_VERSION

    def create(self) -> None:
        """Initialise the store by counting the words in all articles."""
        version = self._articles.version()
        self._table.create(count_words(self._articles.read(version), "body"), version)

    def read(self) -> DataFrame:
        """Return the stored `freq` of each `word`."""
        return self._table.read()

    def refresh(self) -> DataFrame:
        """Apply pending article changes and return `old_freq` and `new_freq` for changed words."""
        synced_version = self._table.version()
        current_version = self._articles.version()
        if synced_version == NO_VERSION:
            raise FileNotFoundError(
                f"There are no counts to refresh at {self._table.path}."
            )
        changed_ids = broadcast_if_small(
            self._articles.changed_ids(synced_version, current_version)
        )
        before_df, after_df = (
            self._articles.read(version)
            .join(changed_ids, "article_id", "left_semi")
            .select(F.col("body").alias("text"))
            for version in (synced_version, current_version)
        )
        old_freq = F.coalesce("freq", F.lit(0))
        new_freq = old_freq - F.col("removed") + F.col("added")
        changes = checkpoint(
            compare_counts(before_df, after_df, ("removed", "added"))
            .join(self._table.read(), "word", "left")
            .select("word", old_freq.alias("old_freq"), new_freq.alias("new_freq"))
        )
        counts = changes.withColumnRenamed("new_freq", "freq")
        self._table.merge(counts, delete_if=F.col("freq") == 0, version=current_version)
        return changes
