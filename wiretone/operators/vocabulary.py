"""Vocabulary statistics. `counts` is always a frequency table with `word` and `freq` columns."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretone.functions import text
from wiretone.functions.dates import utc_day
from wiretone.operators.joins import broadcast_if_small
from wiretone.operators.ordered import with_running_sums
from wiretone.operators.records import archive_fields, filter_complete_articles
from wiretone.operators.words import compare_counts, document_frequencies, count_words
from wiretone.sources.archive import Archive
from wiretone.workspace import checkpoint

_RANKS_PER_ROW = 50_000


def hapax_words(counts: DataFrame) -> DataFrame:
    """Return the words that occur exactly once."""
    return counts.filter(F.col("freq") == 1).drop("freq")


def vocabulary_size(counts: DataFrame) -> DataFrame:
    """Return one row with the number of distinct words."""
    return summarize_word_counts(counts).select("vocabulary_size")


def hapax_count(counts: DataFrame) -> DataFrame:
    """Return one row with the number of words that occur exactly once."""
    return summarize_word_counts(counts).select("hapax_count")


def most_frequent_word(counts: DataFrame) -> DataFrame:
    """Return the word with the highest count, breaking ties alphabetically."""
    return counts.orderBy(F.desc("freq"), "word").limit(1)


def least_frequent_word(counts: DataFrame) -> DataFrame:
    """Return the word with the lowest count, breaking ties alphabetically."""
    return counts.orderBy("freq", "word").limit(1)


def summarize_word_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute totals and the most and least frequent word of each group in one pass.

    A row with a null word is a placeholder that keeps its group in the result. A group without
    words gets zero totals and nulls in the `top_*` and `bottom_*` columns.
    """
    freq = F.when(F.col("word").isNotNull(), F.col("freq"))

    def min_word_by(sort_key: Column) -> Column:
        return F.min_by("word", F.when(freq.isNotNull(), F.struct(sort_key, "word")))

    return counts.groupBy(*keys).agg(
        F.coalesce(F.sum(freq), F.lit(0)).alias("word_total"),
        F.count(freq).alias("vocabulary_size"),
        F.count_if(freq == 1).alias("hapax_count"),
        min_word_by(-freq).alias("top_word"),
        F.max(freq).alias("top_freq"),
        min_word_by(freq).alias("bottom_word"),
        F.min(freq).alias("bottom_freq"),
    )


def count_by_group(df: DataFrame, column: str, key: str) -> DataFrame:
    """Count words per `key`. Rows without words count under a null word to preserve their group."""
    occurrences = df.select(
        key, F.explode_outer(text.extract_words(column)).alias("word")
    )
    return occurrences.groupBy(key, "word").agg(F.count("*").alias("freq"))


def locate_hapax_words(archive: Archive) -> DataFrame:
    """Return the words that occur once in the raw files (markup included) and their source file."""
    counts = (
        count_words(archive.text(), "text", ["file_key"])
        .groupBy("word")
        .agg(F.sum("freq").alias("freq"), F.min("file_key").alias("file_key"))
    )
    return archive.with_file_name(hapax_words(counts)).select("word", "file_name")


def compare_raw_and_clean_counts(archive: Archive) -> DataFrame:
    """Return words whose `raw_freq` in the raw files differs from their `clean_freq` in articles.

    In the articles, line breaks and tabs are replaced with spaces so adjacent words are not merged.
    """
    articles = filter_complete_articles(archive_fields(archive))
    normalized_text = F.regexp_replace(F.concat_ws(" ", "title", "body"), "[\n\t]", " ")
    clean_df = articles.select(normalized_text.alias("text"))
    return compare_counts(archive.text(), clean_df, ("raw_freq", "clean_freq"))


def frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Count the words with each `freq`, and compute their shares of the vocabulary and tokens."""
    spectrum = counts.groupBy("freq").agg(F.count("*").alias("n_words"))
    # An unpartitioned window is safe: n words have fewer than sqrt(2n) distinct frequencies.
    global_window = Window.partitionBy()
    n_tokens = F.col("freq") * F.col("n_words")
    return spectrum.withColumns(
        {
            "vocabulary_share": F.col("n_words") / F.sum("n_words").over(global_window),
            "token_share": n_tokens / F.sum(n_tokens).over(global_window),
        }
    )


def rank_coverage(counts: DataFrame) -> DataFrame:
    """Add each word's `word_rank` and the cumulative `coverage` of the text up to that rank."""
    counts = checkpoint(counts)
    sum_exprs = {"word_rank": F.lit(1), "covered": F.col("freq")}
    ranked = with_running_sums(counts, [], [F.desc("freq"), "word"], sum_exprs)
    coverage = F.col("covered") / counts.agg(F.sum("freq")).scalar()
    return ranked.select("word", "freq", "word_rank", coverage.alias("coverage"))


def vocabulary_growth(articles: DataFrame) -> DataFrame:
    """Compute the word total, new words and cumulative vocabulary for each day with articles."""
    dated = articles.dropna(subset="published_at").withColumn(
        "news_day", utc_day("published_at")
    )
    counts = count_by_group(dated, "body", "news_day")

    # Both windows have at most one row per day in a partition, so the date range bounds their size.
    freq = F.when(F.col("word").isNotNull(), F.col("freq"))
    running_freq = F.sum(freq).over(Window.partitionBy("word").orderBy("news_day"))
    running_counts = counts.select(
        "news_day",
        freq.alias("freq"),
        (running_freq - freq).alias("before"),
        running_freq.alias("after"),
    )
    daily = running_counts.groupBy("news_day").agg(
        F.coalesce(F.sum("freq"), F.lit(0)).alias("word_total"),
        F.count_if(F.col("before") == 0).alias("new_words"),
        (F.count_if(F.col("after") == 1) - F.count_if(F.col("before") == 1)).alias(
            "hapax_change"
        ),
    )
    cumulative_window = Window.orderBy("news_day")
    return daily.select(
        "news_day",
        "word_total",
        "new_words",
        F.sum("new_words").over(cumulative_window).alias("vocabulary_size"),
        F.sum("hapax_change").over(cumulative_window).alias("hapax_count"),
    )


def high_doc_frequency_words(
    df: DataFrame, column: str, key: str, min_share: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Return words in at least `min_share` of a group's rows, with `n_docs` and `doc_share`."""
    group_sizes = df.groupBy(F.col(key).alias("group")).agg(
        F.count("*").alias("group_size")
    )
    n_docs = F.col("n_docs")
    group_size = F.col("group_size")
    return (
        document_frequencies(df, column, [key], "n_docs")
        .join(
            broadcast_if_small(checkpoint(group_sizes)),
            F.col(key).eqNullSafe(F.col("group")),
        )
        .filter(n_docs * min_share.denominator >= group_size * min_share.numerator)
        .select(key, "word", n_docs, (n_docs / group_size).alias("doc_share"))
    )


def fit_zipf_law(df: DataFrame, column: str, key: str) -> DataFrame:
    """Fit ln(count) = intercept + slope * ln(rank) to the words of each group by least squares.

    Avoids sorting the vocabulary: words with equal counts occupy a known range of ranks, so the
    points are generated from the frequency spectrum. The fit is null for groups with fewer than
    two distinct counts.
    """
    counts = count_by_group(df, column, key)
    spectrum = counts.groupBy(key, "freq").agg(F.count("word").alias("n_words"))

    n_words = F.col("n_words")
    last_rank = F.col("last_rank")
    chunk_starts = F.sequence(
        last_rank - n_words + 1, last_rank, F.lit(_RANKS_PER_ROW).cast("long")
    )
    ranks = F.sequence("start", F.least(F.col("start") + _RANKS_PER_ROW - 1, last_rank))
    freq_window = Window.partitionBy(key).orderBy(F.desc("freq"))
    points = (
        spectrum.withColumn("last_rank", F.sum(n_words).over(freq_window))
        .withColumn("start", F.explode_outer(F.when(n_words > 0, chunk_starts)))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, key, "start")
        .select(key, "freq", F.explode_outer(ranks).alias("rank"))
    )

    x = F.log("rank")
    y = F.when(F.col("rank").isNotNull(), F.log("freq"))
    has_variance = F.min(y) < F.max(y)
    return points.groupBy(key).agg(
        F.count("rank").alias("vocabulary_size"),
        F.when(has_variance, F.regr_slope(y, x)).alias("slope"),
        F.when(has_variance, F.regr_intercept(y, x)).alias("intercept"),
        F.when(has_variance, F.regr_r2(y, x)).alias("r_squared"),
    )
