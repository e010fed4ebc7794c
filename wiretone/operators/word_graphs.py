"""Iterative algorithms on word graphs: PageRank centrality and polarity propagation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiretone.functions.columns import digest
from wiretone.operators.cooccurrence import extract_bigrams
from wiretone.operators.graphs import symmetrize_edges
from wiretone.operators.joins import WordJoin
from wiretone.operators.linear_systems import conjugate_gradient
from wiretone.operators.link_tiles import neighbour_sums, with_shard_positions
from wiretone.operators.scoring import Scorer
from wiretone.workspace import cached_by_key, checkpoint, checkpoint_to_parquet


def word_centrality(
    rows: DataFrame, column: str, damping: float = 0.85, relative_error: float = 1e-6
) -> DataFrame:
    """Compute weighted PageRank on the undirected graph of adjacent words, scaled to a mean of 1.

    With edge weights W and weighted degrees D, centrality / D solves the symmetric system
    (D - damping W) y = 1 - damping. The conjugate gradient method needs far fewer passes than
    power iteration, and its residual bounds the `relative_error` of every value.
    """
    first = F.col("first_word")
    second = F.col("second_word")
    undirected_edges = (
        extract_bigrams(rows, column)
        .filter(first != second)
        .groupBy(
            F.least(first, second).alias("word"),
            F.greatest(first, second).alias("neighbour"),
        )
        .agg(F.count("*").alias("weight"))
    )
    edges = checkpoint_to_parquet(undirected_edges, "links")
    edges_by_word = symmetrize_edges(edges, "word", "neighbour").groupBy("word")
    degrees = edges_by_word.agg(
        F.count("*").alias("n_neighbours"), F.sum("weight").alias("scale")
    )
    vertices = checkpoint_to_parquet(
        with_shard_positions(checkpoint_to_parquet(degrees, "words")), "placed-words"
    )
    with neighbour_sums(edges, vertices) as sum_neighbours:

        def matvec(vector: DataFrame) -> DataFrame:
            diagonal = vector.select(
                "word", (F.col("scale") * F.col("value")).alias("product")
            )
            return diagonal.union(
                sum_neighbours(vector).select("word", -damping * F.col("total"))
            )

        system = vertices.withColumn("target", F.lit(1 - damping))
        solution = conjugate_gradient(system, matvec, relative_error * (1 - damping))
    centrality = F.col("scale") * F.col("solution")
    return solution.select("word", "n_neighbours", centrality.alias("centrality"))


def propagate_polarity(
    articles: DataFrame, scorer: Scorer, steps: int = 10
) -> DataFrame:
    """Estimate the `positivity` (0 to 1) of out-of-lexicon headline words by label propagation.

    Positive words are fixed at 1, negative words at 0, and out-of-lexicon words start at 0.5. Each
    step sets a headline to the mean of its distinct words, then sets each out-of-lexicon word to
    the mean of its headlines.
    """
    distinct_tokens = F.sort_array(F.array_distinct("tokens"))
    headlines = (
        scorer.with_hits(articles.select("title"), "title")
        .groupBy(
            digest(F.array_join(distinct_tokens, " ")).alias("headline"),
            F.array_except(distinct_tokens, F.concat("positive", "negative")).alias(
                "unlisted"
            ),
            F.array_size(F.array_distinct("positive")).alias("n_positive"),
            F.array_size(distinct_tokens).alias("n_words"),
        )
        .agg(F.count("*").alias("copies"))
    )
    headline_words = headlines.withColumn("word", F.explode("unlisted")).drop(
        "unlisted"
    )

    n_headlines = F.sum("copies").alias("n_headlines")
    unlabeled_sum = F.sum("positivity").over(Window.partitionBy("headline"))
    headline_value = (unlabeled_sum + F.col("n_positive")) / F.col("n_words")
    word_value = F.sum(F.col("headline_value") * F.col("copies")) / F.sum("copies")
    with cached_by_key(headline_words, "headline") as cached_words:
        initial_scores = cached_words.groupBy("word").agg(
            n_headlines, F.lit(0.5).alias("positivity")
        )
        scores = checkpoint(initial_scores)
        join_on_word = WordJoin(scores, "n_headlines")
        for _ in range(steps):
            scores = checkpoint(
                join_on_word(cached_words, scores)
                .withColumn("headline_value", headline_value)
                .groupBy("word")
                .agg(n_headlines, word_value.alias("positivity"))
            )
    return scores
