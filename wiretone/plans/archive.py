"""Archive-wide jobs: a combined run of the three main jobs with reconciliation, and the catalog."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone import folders
from wiretone.functions.dates import utc_month
from wiretone.functions.text import STOP_WORDS
from wiretone.operators import records
from wiretone.operators.scoring import Scorer
from wiretone.operators.words import explode_words
from wiretone.plans.ingest import MISSING_BODY_SCHEMA, store_articles
from wiretone.plans.words import write_word_report
from wiretone.sinks.documents import (
    DocumentStore,
    read_articles,
    read_sentiment,
    write_sentiment,
)
from wiretone.sources.archive import Archive, size_based_splits
from wiretone.sources.trees import FileTree
from wiretone.workspace import checkpoint, write_and_read

UNDATED = "undated"

_REPORT_COUNTS = (
    "opened",
    "unclosed",
    "articles",
    "missing_body",
    "untitled",
    "headlines",
    "score_sum",
    "word_total",
)


class RowCountMismatchError(RuntimeError):
    """Raised when a run's output counts do not match its input counts."""


def run_all_jobs(
    spark: SparkSession,
    archive: Archive | FileTree,
    lexicon: DataFrame,
    output: str,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Load articles, count words and score headlines, and return the per-file run report.

    `output` must be a new directory. The run writes `articles`, `missing_body`, `sentiment`,
    `words` and the list of `skipped` files to it, then writes `report` once the output rows have
    been reconciled with the input records.
    """
    folders.create_new_folder(spark, output)
    archive.skipped_files(spark).write.parquet(f"{output}/skipped")
    parsed = archive.gather(
        lambda files: records.record_outlines(files, with_headline=True)
    )
    article_store, missing_body_store, sentiment_store = (
        DocumentStore(f"{output}/{name}")
        for name in ("articles", "missing_body", "sentiment")
    )
    store_articles(archive, parsed, article_store, missing_body_store)
    headlines = parsed.select("file_name", "news_no", F.col("headline").alias("title"))
    scored = Scorer(lexicon).explain(headlines.filter(F.col("title") != ""), "title")
    write_sentiment(scored, sentiment_store)
    with size_based_splits(spark):
        word_totals, n_stored = _write_word_counts(
            archive, f"{output}/words", stop_words
        )

    one = F.lit(1)
    metric_dfs = [
        _expected_record_counts(parsed),
        read_articles(spark, article_store).select("file_name", one.alias("articles")),
        missing_body_store.read(spark, MISSING_BODY_SCHEMA).select(
            "file_name", one.alias("missing_body")
        ),
        read_sentiment(spark, sentiment_store).select(
            "file_name", one.alias("headlines"), F.col("score").alias("score_sum")
        ),
        word_totals,
        archive.gather(lambda files: files.file_names()),
    ]
    report = _reconcile_counts(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs)
    )
    n_read = report.agg(F.sum("word_total")).first()[0] or 0
    if n_read != n_stored:
        raise RowCountMismatchError(
            f"The files hold {n_read} words, but the stored counts {n_stored}."
        )
    return write_and_read(report, f"{output}/report")


def _expected_record_counts(parsed: DataFrame) -> DataFrame:
    """Return each record's expected contribution to its file's counts, as 0/1 flags."""
    status = F.col("fate")
    flags = {
        "opened": F.lit(True),
        "unclosed": status == records.UNCLOSED,
        "untitled": status == records.UNTITLED,
        "expected_articles": status == records.STORED,
        "expected_missing_body": status == records.MISSING_BODY,
        "expected_headlines": F.col("headline") != "",
    }
    return parsed.select(
        "file_name", *(flag.cast("int").alias(name) for name, flag in flags.items())
    )


def _write_word_counts(
    archive: Archive | FileTree, output: str, stop_words: Collection[str]
) -> tuple[DataFrame, int]:
    """Write the word report in a single pass over the text.

    Returns each file's `word_total` and the sum of the stored word counts.
    """

    def count_by_word_and_by_file(files: Archive) -> DataFrame:
        grouped_counts = checkpoint(
            explode_words(files.passages(), "text", ["file_key"], stop_words)
            .groupingSets([["word"], ["file_key"]], "word", "file_key")
            .agg(F.count("*").alias("freq"))
        )
        by_file = files.with_file_name(
            grouped_counts.dropna(subset="file_key").drop("word")
        )
        by_word = grouped_counts.dropna(subset="word").drop("file_key")
        return by_file.unionByName(by_word, allowMissingColumns=True)

    counts = archive.gather(count_by_word_and_by_file, total="freq")
    summary = write_word_report(
        counts.dropna(subset="word").select("word", "freq"), output
    )
    file_totals = counts.dropna(subset="file_name").selectExpr(
        "file_name", "freq AS word_total"
    )
    return file_totals, summary.first().word_total


def _reconcile_counts(metrics: DataFrame) -> DataFrame:
    """Sum the metrics by file, and raise if the written row counts differ from those expected."""
    metric_cols = [name for name in metrics.columns if name != "file_name"]
    sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols)
    file_totals = checkpoint(metrics.groupBy("file_name").agg(*sums))

    checked_cols = ("articles", "missing_body", "headlines")
    expected = F.array(*(f"expected_{name}" for name in checked_cols))
    mismatch = file_totals.filter(F.array(*checked_cols) != expected).first()
    if mismatch is not None:
        raise RowCountMismatchError(
            f"The stored rows differ from the records read: {mismatch}"
        )
    return file_totals.select("file_name", *_REPORT_COUNTS)


def write_catalog(archive: Archive, output: str) -> DataFrame:
    """Write the typed catalog partitioned by `month`, with a partition for undated records.

    Returns the stored catalog. Skewed months are split across multiple tasks.
    """
    year_and_month = F.substring_index(utc_month("published_at").cast("string"), "-", 2)
    month = F.coalesce(year_and_month, F.lit(UNDATED))
    entries = records.catalog_entries(archive).withColumn("month", month)
    entries.hint("rebalance", "month").write.partitionBy("month").parquet(output)
    return entries.sparkSession.read.schema(entries.schema).parquet(output)
