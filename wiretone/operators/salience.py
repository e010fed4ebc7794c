"""Keyword extraction and word ranking by article, topic, feed or day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretone.functions import text
from wiretone.functions.columns import decimal_product, rounded_sort_key
from wiretone.functions.dates import day_range_window, utc_day
from wiretone.operators.joins import WordJoin, broadcast_if_small
from wiretone.operators.labels import topic_labels
from wiretone.operators.ordered import top_k
from wiretone.operators.words import document_frequencies, count_words, term_frequencies
from wiretone.workspace import checkpoint


def top_words(df: DataFrame, column: str, key: str, k: int = 20) -> DataFrame:
    """Return the `k` most frequent words per group, with their `share` of its total word count."""
    counts = checkpoint(count_words(df, column, [key]))
    totals = counts.groupBy(F.col(key).alias("group")).agg(F.sum("freq").alias("total"))
    return (
        top_k(counts, [key], [F.desc("freq"), "word"], k, "word_rank")
        .join(totals, F.col(key).eqNullSafe(F.col("group")))
        .select(
            key,
            "word_rank",
            "word",
            "freq",
            (F.col("freq") / F.col("total")).alias("share"),
        )
    )


def top_words_by_topic(
    articles: DataFrame, article_topics: DataFrame, k: int = 20
) -> DataFrame:
    """Return the `top_words` per topic. An article counts in full towards each of its topics."""
    labels = broadcast_if_small(checkpoint(topic_labels(article_topics)))
    return top_words(articles.join(labels, "article_id"), "body", "topic", k)


def extract_keywords(articles: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` words with the highest TF-IDF `weight` in each article body."""
    article_words = articles.select(
        F.posexplode(F.array_distinct(text.extract_words("body"))).alias("nth", "word")
    )
    # Each non-empty article has exactly one word at position 0, so counting those gives the
    # document count in the same pass.
    vocabulary = checkpoint(
        article_words.groupBy("word").agg(
            F.count("*").alias("n_articles"),
            F.count_if(F.col("nth") == 0).alias("n_first"),
        )
    )
    n_documents = vocabulary.agg(F.sum("n_first")).scalar()
    idf = vocabulary.select(
        "word", "n_articles", F.log(n_documents / F.col("n_articles")).alias("idf")
    )

    join = WordJoin(vocabulary, "n_articles")
    tf_idf = join(term_frequencies(articles, "body", ["article_id"]), idf).select(
        "article_id", "word", (F.col("freq") * F.col("idf")).alias("weight")
    )
    order = [rounded_sort_key("weight", 9).desc(), "word"]
    ranked = top_k(tf_idf, ["article_id"], order, k, "word_rank")
    return ranked.select("article_id", "word_rank", "word", "weight")


def distinctive_words(
    df: DataFrame, column: str, key: str, k: int = 10, min_freq: int = 3
) -> DataFrame:
    """Return the `k` most overrepresented words per group, ranked by log-likelihood `keyness`.

    Each group is compared with all other groups combined. Rows with a null `key` are excluded.
    """
    counts = checkpoint(count_words(df.dropna(subset=key), column, [key]))
    group_sizes = checkpoint(counts.groupBy(key).agg(F.sum("freq").alias("size")))

    freq, size = F.col("freq"), F.col("size")
    reference_freq = F.col("freq_elsewhere")
    reference_size = F.col("size_elsewhere")
    candidates = (
        counts.withColumn(
            "freq_elsewhere", F.sum(freq).over(Window.partitionBy("word")) - freq
        )
        .filter(freq >= min_freq)
        .join(broadcast_if_small(group_sizes), key)
        .withColumn("size_elsewhere", group_sizes.agg(F.sum(size)).scalar() - size)
        .filter(
            decimal_product(freq, reference_size)
            > decimal_product(reference_freq, size)
        )
    )

    pooled_rate = (freq + reference_freq) / (size + reference_size)

    def log_likelihood_term(observed: Column, total: Column) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (total * pooled_rate))
        ).otherwise(0.0)

    keyness = 2 * (
        log_likelihood_term(freq, size)
        + log_likelihood_term(reference_freq, reference_size)
    )
    scored = candidates.select(key, "word", freq, keyness.alias("keyness"))
    ranked = top_k(
        scored, [key], [rounded_sort_key("keyness", 6).desc(), "word"], k, "word_rank"
    )
    return ranked.select(key, "word_rank", "word", "freq", "keyness")


def trending_words(
    articles: DataFrame, days_before: int = 7, min_articles: int = 3, min_lift: int = 3
) -> DataFrame:
    """Return words whose share of a day's articles is at least `min_lift` times their baseline.

    The baseline is the word's smoothed share over the preceding `days_before` days.
    """
    dated_articles = articles.dropna(subset="published_at").withColumn(
        "news_day", utc_day("published_at")
    )
    n_articles = F.col("n_articles")
    n_before = F.col("n_before")
    trailing_count = F.sum(n_articles).over(day_range_window("word", -days_before, -1))
    candidates = (
        document_frequencies(dated_articles, "body", ["news_day"], "n_articles")
        .withColumn("n_before", F.coalesce(trailing_count, F.lit(0)))
        .filter(n_articles >= min_articles)
    )

    observed = decimal_product(n_articles, F.col("volume_before") + 1)
    expected = decimal_product(F.col("volume"), n_before + 1)
    lift = observed.cast("double") / expected.cast("double")
    return (
        candidates.join(
            broadcast_if_small(_daily_volume(dated_articles, days_before)), "news_day"
        )
        .filter(observed >= decimal_product(expected, min_lift))
        .select("news_day", "word", n_articles, n_before, lift.alias("lift"))
    )


def _daily_volume(dated_articles: DataFrame, days_before: int) -> DataFrame:
    """Count the articles on each day and over the preceding `days_before` days."""
    lag, count = F.col("lag"), F.col("count")
    return checkpoint(
        dated_articles.groupBy("news_day")
        .count()
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(days_before))))
        .groupBy(F.date_add("news_day", lag).alias("news_day"))
        .agg(
            F.sum(F.when(lag == 0, count).otherwise(0)).alias("volume"),
            F.sum(F.when(lag > 0, count).otherwise(0)).alias("volume_before"),
        )
    )
