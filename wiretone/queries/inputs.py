"""Helpers that load the named jobs' inputs from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from wiretone.operators.lexicon import parse_list_entries, build_lexicon
from wiretone.operators.scoring import Scorer
from wiretone.operators.search import PhraseFinder
from wiretone.sinks.files import export_archive, export_word_lists
from wiretone.sources.archive import LineArchive
from wiretone.sources.tables import read_table, read_text_table
from wiretone.workspace import scratch_path


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored articles for jobs that process the body text."""
    return read_text_table(spark, data_dir, "news_articles")


def read_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored articles without the `body` column."""
    return read_table(spark, data_dir, "news_articles").drop("body")


def archive(spark: SparkSession, data_dir: str) -> LineArchive:
    """Read the archive directly from the `archive_lines` table."""
    return LineArchive(read_table(spark, data_dir, "archive_lines"))


def restore_archive_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archive as text files and return their directory."""
    archive_dir = scratch_path(spark, "archive")
    export_archive(read_table(spark, data_dir, "archive_lines"), archive_dir)
    return archive_dir


def restore_word_list_files(spark: SparkSession, data_dir: str) -> list[str]:
    """Restore the positive and negative word lists as text files and return their paths."""
    lines = read_table(spark, data_dir, "lexicon_lines")
    return export_word_lists(lines, scratch_path(spark, "word-lists"))


def read_lexicon_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries of the positive and negative word lists."""
    return parse_list_entries(read_table(spark, data_dir, "lexicon_lines"))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lexicon of words and their weights from the stored word lists."""
    return build_lexicon(read_lexicon_entries(spark, data_dir))


def build_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Build a sentiment scorer from the stored word lists."""
    return Scorer(lexicon(spark, data_dir))


def build_phrase_finder(spark: SparkSession, data_dir: str) -> PhraseFinder:
    """Build a phrase finder from the analysts' watch phrases."""
    return PhraseFinder(read_table(spark, data_dir, "watch_phrases"))
