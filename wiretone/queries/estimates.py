"""Named jobs that compute approximate results from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from wiretone.operators import sketches
from wiretone.queries import inputs
from wiretone.workspace import output_path, write_and_read


def approx_word_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the raw archive's distinct and hapax word counts without a full frequency table."""
    return sketches.estimate_vocabulary(inputs.archive(spark, data_dir).text(), "text")


def approx_rolling_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's daily and rolling 28-day vocabulary size from stored daily sketches."""
    daily_sketches = sketches.daily_vocabulary_sketches(
        inputs.articles(spark, data_dir)
    )
    return sketches.rolling_vocabulary(
        write_and_read(daily_sketches, output_path(spark, "daily-sketches"))
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter words (0.1% threshold) in article bodies without counting every word."""
    return sketches.frequent_words(inputs.articles(spark, data_dir), "body")


def approx_lexicon_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lexicon word's frequency from a stored count-min sketch of the article bodies."""
    sketch = sketches.build_count_min_sketch(inputs.articles(spark, data_dir), "body")
    stored_sketch = write_and_read(sketch, output_path(spark, "count-min"))
    return sketches.query_count_min_sketch(
        inputs.lexicon(spark, data_dir), stored_sketch
    )


def approx_tone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the article bodies' per-token sentiment score for each feed."""
    return sketches.sentiment_quantiles(
        inputs.articles(spark, data_dir), inputs.build_scorer(spark, data_dir)
    )
