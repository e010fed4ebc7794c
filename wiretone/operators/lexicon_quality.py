"""Lexicon quality metrics: word usage, agreement with ratings and suggestions for missing words."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.functions.columns import decimal_product
from wiretone.functions.tone import POLARITIES
from wiretone.operators.labels import valid_ratings
from wiretone.operators.lexicon import NEGATIVE_LIST, POSITIVE_LIST
from wiretone.operators.scoring import (
    Scorer,
    net_hit_score,
    label_polarity,
    filter_nonblank_headlines,
)
from wiretone.operators.words import count_terms_per_row
from wiretone.workspace import checkpoint


def lexicon_usage(articles: DataFrame, scorer: Scorer) -> DataFrame:
    """Count the hits and matching headlines for each lexicon word.

    `n_decisive` is the number of headlines whose polarity would change without the word.
    """
    hits = scorer.with_hits(articles.select("title"), "title").withColumn(
        "score", net_hit_score()
    )
    term_counts = count_terms_per_row(hits, F.concat("positive", "negative"), ["score"])

    def count_polarity_changes(weight: int) -> Column:
        return F.count_if(
            F.sign("score") != F.sign(F.col("score") - weight * F.col("freq"))
        )

    usage = term_counts.groupBy("word").agg(
        F.sum("freq").alias("n_hits"),
        F.count("*").alias("n_headlines"),
        count_polarity_changes(1).alias("if_positive"),
        count_polarity_changes(-1).alias("if_negative"),
    )
    n_decisive = F.when(F.col("weight") > 0, F.col("if_positive")).otherwise(
        F.col("if_negative")
    )
    return (
        scorer.lexicon.join(usage, "word", "left")
        .select(
            "word", "weight", "n_hits", "n_headlines", n_decisive.alias("n_decisive")
        )
        .fillna(0, ["n_hits", "n_headlines", "n_decisive"])
    )


def confusion_matrix(
    articles: DataFrame, ratings: DataFrame, scorer: Scorer
) -> DataFrame:
    """Count the headlines for all nine combinations of `rating` and `polarity`.

    On the diagonal, `share_of_rating` is recall and `share_of_polarity` is precision.
    """
    scored = scorer.score(
        filter_nonblank_headlines(articles).select("article_id", "title"), "title"
    )
    rated = label_polarity(scored).join(valid_ratings(ratings), "article_id")

    def build_cell(rating: str, polarity: str) -> Column:
        has_rating = F.col("rating") == rating
        has_polarity = F.col("polarity") == polarity
        n_headlines = F.count_if(has_rating & has_polarity)
        return F.struct(
            F.lit(rating).alias("rating"),
            F.lit(polarity).alias("polarity"),
            n_headlines.alias("n_headlines"),
            F.try_divide(n_headlines, F.count_if(has_rating)).alias("share_of_rating"),
            F.try_divide(n_headlines, F.count_if(has_polarity)).alias(
                "share_of_polarity"
            ),
        )

    cells = F.array(*(build_cell(*pair) for pair in product(POLARITIES, POLARITIES)))
    return rated.agg(cells.alias("cells")).select(F.inline("cells"))


def suggest_words(
    articles: DataFrame, scorer: Scorer, min_articles: int = 5, min_ratio: int = 3
) -> DataFrame:
    """Suggest new lexicon words that are associated with one polarity.

    A word qualifies if its smoothed document frequency rate in bodies of one polarity is at least
    `min_ratio` times its rate in bodies of the other.
    """
    # Append an empty-string sentinel to every body; its counts give the total bodies per polarity.
    unmatched_words = F.array_append(
        F.array_except("tokens", F.concat("positive", "negative")), ""
    )
    hits = scorer.with_hits(articles.select("body"), "body").withColumn(
        "score", net_hit_score()
    )
    counts = checkpoint(
        hits.filter(F.col("score") != 0)
        .select("score", F.explode(unmatched_words).alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("score") > 0).alias("n_positive"),
            F.count_if(F.col("score") < 0).alias("n_negative"),
        )
    )
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    body_counts = (
        counts.filter(F.col("word") == "").select(n_positive, n_negative).first()
    )
    n_positive_bodies, n_negative_bodies = body_counts or (0, 0)

    pos_scaled = decimal_product(n_positive + 1, n_negative_bodies + 2)
    neg_scaled = decimal_product(n_negative + 1, n_positive_bodies + 2)
    suggestion = F.when(
        pos_scaled >= decimal_product(neg_scaled, min_ratio), POSITIVE_LIST
    ).when(neg_scaled >= decimal_product(pos_scaled, min_ratio), NEGATIVE_LIST)
    return (
        counts.filter((F.col("word") != "") & (n_positive + n_negative >= min_articles))
        .withColumn("ratio", pos_scaled.cast("double") / neg_scaled.cast("double"))
        .withColumn("suggested_list", suggestion)
        .dropna(subset="suggested_list")
    )
