"""Learn a weighted sentiment lexicon from reader ratings using ridge regression."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiretone.functions import text
from wiretone.functions.columns import digest
from wiretone.functions.tone import NEGATIVE, POSITIVE
from wiretone.operators.joins import WordJoin
from wiretone.operators.labels import valid_ratings
from wiretone.operators.linear_systems import conjugate_gradient
from wiretone.operators.words import count_terms_per_row
from wiretone.workspace import cached_by_key, checkpoint

# Preconditioning with a fraction of the diagonal converges faster than using the full diagonal
# when words frequently co-occur.
_DIAGONAL_SHARE = 0.2


def learn_word_weights(
    articles: DataFrame,
    ratings: DataFrame,
    penalty: float = 10.0,
    min_headlines: int = 3,
    max_error: float = 0.001,
) -> DataFrame:
    """Fit a `weight` for each word that appears in at least `min_headlines` rated headlines.

    A headline's rating (1, 0 or -1) is modelled as the sum of its token weights. The weights
    minimise the squared error with L2 regularisation of strength `penalty`, and each is accurate to
    within `max_error`. They are kept in a DataFrame throughout, so vocabulary size is not limited.
    """
    freq = F.col("freq")
    copies = F.col("copies")
    value = F.col("value")
    with cached_by_key(
        _build_rated_bags_of_words(articles, ratings), "headline"
    ) as term_counts:
        linear_system = checkpoint(
            term_counts.groupBy("word")
            .agg(
                F.sum(copies).alias("n_headlines"),
                F.sum(freq * F.col("tone_sum")).alias("target"),
                (_DIAGONAL_SHARE * F.sum(freq * freq) + penalty).alias("scale"),
            )
            .filter(F.col("n_headlines") >= min_headlines)
        )
        word_join = WordJoin(linear_system, "n_headlines")
        prediction = F.sum(freq * value).over(Window.partitionBy("headline"))

        def matvec(vector: DataFrame) -> DataFrame:
            penalty_df = vector.select("word", (penalty * value).alias("product"))
            weighted_df = word_join(
                term_counts, vector.select("word", "n_headlines", value)
            )
            return penalty_df.union(
                weighted_df.select("word", copies * freq * prediction)
            )

        # Every eigenvalue of the normal equations is at least `penalty`, so this residual
        # tolerance bounds the weight error by `max_error`.
        solution_df = conjugate_gradient(
            linear_system, matvec, tolerance=penalty * max_error
        )
    return solution_df.select("word", "n_headlines", F.col("solution").alias("weight"))


def _build_rated_bags_of_words(articles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count terms per distinct rated `headline`, with its row count (`copies`) and rating sum."""
    rating = F.col("rating")
    rating_score = (
        F.when(rating == POSITIVE, 1.0).when(rating == NEGATIVE, -1.0).otherwise(0.0)
    )
    headlines = (
        articles.join(valid_ratings(ratings), "article_id")
        .groupBy(text.tone_tokens("title").alias("tokens"))
        .agg(F.count("*").alias("copies"), F.sum(rating_score).alias("tone_sum"))
        .withColumn("headline", digest(F.array_join("tokens", " ")))
    )
    return count_terms_per_row(
        headlines, F.col("tokens"), ["headline", "copies", "tone_sum"]
    )
