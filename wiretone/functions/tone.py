"""Polarity labels and aggregates shared by the sentiment reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wiretone.functions.columns import ColumnOrName, as_column

POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"
POLARITIES = (POSITIVE, NEGATIVE, NEUTRAL)


def polarity(score: ColumnOrName) -> Column:
    """Map a score to a polarity label: Positive if > 0, Negative if < 0, otherwise Neutral."""
    score = as_column(score)
    return F.when(score > 0, POSITIVE).when(score < 0, NEGATIVE).otherwise(NEUTRAL)


def format_matched_words(matched_words: ColumnOrName) -> Column:
    """Deduplicate and sort an array of matched words, then join them with ", "."""
    return F.array_join(F.sort_array(F.array_distinct(matched_words)), ", ")


def tone_aggregates() -> list[Column]:
    """Return the `score` aggregates `n_headlines`, `n_positive`, `n_negative` and `score_sum`."""
    score = F.col("score")
    return [
        F.count("*").alias("n_headlines"),
        F.count_if(score > 0).alias("n_positive"),
        F.count_if(score < 0).alias("n_negative"),
        F.sum(score).alias("score_sum"),
    ]
