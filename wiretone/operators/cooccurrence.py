"""Bigrams, collocations and word co-occurrence within headlines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretone.functions import text
from wiretone.functions.columns import with_pushdown_barrier, digest, decimal_product
from wiretone.operators.graphs import symmetrize_edges
from wiretone.operators.joins import WordJoin
from wiretone.operators.ordered import top_k
from wiretone.workspace import checkpoint

_ANCHORS_PER_ROW = 32


def extract_bigrams(df: DataFrame, column: str) -> DataFrame:
    """Return one row of `first_word` and `second_word` per pair of adjacent words in a text."""
    words = F.col("words")
    n_pairs = F.array_size(words) - 1
    pairs = F.arrays_zip(
        F.slice(words, 1, n_pairs).alias("first_word"),
        F.slice(words, 2, n_pairs).alias("second_word"),
    )
    tokenized = df.select(with_pushdown_barrier(words=text.extract_words(column)))
    return tokenized.filter(n_pairs > 0).select(F.inline(pairs))


def collocations(
    df: DataFrame, column: str, min_freq: int = 5, min_lift: int = 10
) -> DataFrame:
    """Find bigrams that occur at least `min_lift` times as often as expected by chance."""
    word_cols = ("first_word", "second_word")
    freq = F.col("freq")
    bigram_counts = checkpoint(
        extract_bigrams(df, column).groupBy(*word_cols).agg(F.count("*").alias("freq"))
    )

    frequent = bigram_counts.filter(freq >= min_freq)
    for word_col in word_cols:
        total_col = f"{word_col}_total"
        totals = bigram_counts.groupBy(F.col(word_col).alias("word")).agg(
            F.sum(freq).alias(total_col)
        )
        marginals = checkpoint(totals.filter(F.col(total_col) >= min_freq))
        frequent = WordJoin(marginals, total_col)(
            frequent.withColumn("word", F.col(word_col)), marginals
        )

    observed = decimal_product(freq, F.col("n_pairs"))
    expected = decimal_product(F.col("first_word_total"), F.col("second_word_total"))
    lift = observed.cast("double") / expected.cast("double")
    return (
        frequent.withColumn("n_pairs", bigram_counts.agg(F.sum(freq)).scalar())
        .filter(observed >= decimal_product(expected, min_lift))
        .select(*word_cols, freq, lift.alias("lift"))
    )


def associated_words(
    df: DataFrame, column: str, k: int = 5, min_together: int = 3
) -> DataFrame:
    """Return each word's top `k` associated words by Jaccard similarity of their headline sets.

    Pairs are generated within each headline rather than by a self-join on word, so the cost is
    linear in the number of headlines however frequent a word is. Headlines with the same word set
    are deduplicated first, and words too rare to qualify are pruned.
    """
    word_sets = df.select(
        F.sort_array(F.array_distinct(text.extract_words(column))).alias("words")
    )
    headlines = checkpoint(
        word_sets.groupBy("words")
        .agg(F.count("*").alias("copies"))
        .withColumn("headline", digest(F.array_join("words", " ")))
    )
    headline_words = headlines.select(
        "headline", "copies", F.explode("words").alias("word")
    )
    doc_freqs = headline_words.groupBy("word").agg(F.sum("copies").alias("n_titles"))
    vocabulary = checkpoint(doc_freqs.filter(F.col("n_titles") >= min_together))
    pruned = (
        WordJoin(vocabulary, "n_titles")(headline_words, vocabulary)
        .groupBy("headline", "copies")
        .agg(F.sort_array(F.collect_list(F.struct("word", "n_titles"))).alias("terms"))
    )

    n_together = F.col("n_together")
    pairs = _count_cooccurrences(pruned).filter(n_together >= min_together)
    scored = pairs.withColumn(
        "overlap", n_together / (F.col("n_titles_sum") - n_together)
    )
    edges = symmetrize_edges(scored, "word", "other_word")
    top_pairs = top_k(
        edges, ["word"], [F.desc("overlap"), "other_word"], k, "word_rank"
    )
    return top_pairs.select("word", "word_rank", "other_word", "n_together", "overlap")


def _count_cooccurrences(headlines: DataFrame) -> DataFrame:
    """Count unordered term pairs within headlines, splitting long headlines across tasks."""
    terms = F.col("terms")
    chunk_start = F.col("first")
    n_terms = F.array_size(terms)
    chunk_starts = F.sequence(F.lit(1), n_terms, F.lit(_ANCHORS_PER_ROW))
    anchors = F.sequence(
        chunk_start, F.least(chunk_start + _ANCHORS_PER_ROW - 1, n_terms)
    )
    later_terms = F.slice(terms, F.col("anchor") + 1, n_terms)
    n_partitions = int(headlines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        headlines.withColumn("first", F.explode(chunk_starts))
        .repartition(n_partitions, "headline", chunk_start)
        .withColumn("anchor", F.explode(anchors))
        .withColumn("one", F.element_at(terms, F.col("anchor")))
        .withColumn("other", F.explode(later_terms))
        .groupBy(
            F.col("one.word").alias("word"),
            F.col("other.word").alias("other_word"),
            (F.col("one.n_titles") + F.col("other.n_titles")).alias("n_titles_sum"),
        )
        .agg(F.sum("copies").alias("n_together"))
    )
