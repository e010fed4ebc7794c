"""Approximate statistics from bounded-size sketches, for corpora with very large vocabularies."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.functions import text
from wiretone.functions.dates import day_range_window, utc_day
from wiretone.operators.scoring import Scorer, net_hit_score
from wiretone.operators.words import explode_words

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in 16 KB.
HLL_BITS = 14

# The probability of overestimating a count by 0.01% of the total word count is below 16% for one
# row of the count-min sketch, and below 0.06% across all four rows.
COUNT_MIN_DEPTH = 4
COUNT_MIN_WIDTH = 1 << 16

# Number of vocabulary shards for frequent-word sketches. Each shard is merged by its own task.
_WORD_SHARDS = 64


def estimate_vocabulary(
    df: DataFrame, column: str, sample_words: int = 1 << 14
) -> DataFrame:
    """Return one row with the exact `word_total`, a `vocabulary_estimate` and a `hapax_estimate`.

    Uses a single-pass k-minimum-values (KMV) sketch that counts only the `sample_words` words with
    the smallest hashes. The largest retained hash estimates the vocabulary size with a standard
    error of 1 / sqrt(`sample_words`), and the retained words are a uniform sample of the
    vocabulary. A vocabulary smaller than the sample is counted exactly.
    """

    def build_kmv_sketch(batches):
        hashes = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        n_words = 0
        for batch in batches:
            batch_hashes = batch["hash"].to_numpy()
            n_words += len(batch_hashes)
            if len(hashes) == sample_words:
                batch_hashes = batch_hashes[batch_hashes <= hashes[-1]]
            merged, inverse = np.unique(
                np.concatenate([hashes, batch_hashes]), return_inverse=True
            )
            totals = np.bincount(
                inverse, np.concatenate([counts, np.ones_like(batch_hashes)])
            )
            hashes = merged[:sample_words]
            counts = totals[:sample_words].astype(np.int64)
        yield pa.record_batch({"hash": hashes, "count": counts})
        yield pa.record_batch({"hash": pa.nulls(1, pa.int64()), "count": [n_words]})

    # The sentinel row with a null hash holds the total word count and sorts first.
    hashed = explode_words(df, column).select(F.xxhash64("word").alias("hash"))
    sketch = (
        hashed.mapInArrow(build_kmv_sketch, "hash bigint, count bigint")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
        .orderBy("hash")
        .limit(sample_words + 1)
    )
    is_total = F.col("hash").isNull()
    n_sampled = F.count("hash")
    sample_fraction = F.max("hash") / 2.0**64 + 0.5
    scale = F.when(n_sampled < sample_words, 1.0).otherwise(1 / sample_fraction)
    n_hapax = F.count_if(~is_total & (F.col("count") == 1))
    return sketch.agg(
        F.coalesce(F.sum(F.when(is_total, F.col("count"))), F.lit(0)).alias(
            "word_total"
        ),
        F.rint(n_sampled * scale).cast("long").alias("vocabulary_estimate"),
        F.rint(n_hapax * scale).cast("long").alias("hapax_estimate"),
    )


def daily_vocabulary_sketches(articles: DataFrame) -> DataFrame:
    """Compute `n_articles` and a HyperLogLog `sketch` of body words per feed and day."""
    words = articles.dropna(subset="published_at").select(
        "feed",
        utc_day("published_at").alias("news_day"),
        F.posexplode_outer(F.array_distinct(text.extract_words("body"))).alias(
            "nth", "word"
        ),
    )
    return words.groupBy("feed", "news_day").agg(
        F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("n_articles"),
        F.hll_sketch_agg("word", HLL_BITS).alias("sketch"),
    )


def rolling_vocabulary(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate each feed's daily and trailing `days`-day vocabulary size from daily sketches."""
    rolling_sketch = F.hll_union_agg("sketch").over(
        day_range_window("feed", 1 - days, 0)
    )
    return sketches.select(
        "feed",
        "news_day",
        "n_articles",
        F.hll_sketch_estimate("sketch").alias("day_estimate"),
        F.hll_sketch_estimate(rolling_sketch).alias("rolling_estimate"),
    )


def frequent_words(
    df: DataFrame, column: str, min_share: float = 0.001, error_share: float = 0.0001
) -> DataFrame:
    """Find all words with at least `min_share` of occurrences, using frequent-items sketches.

    The error in `freq_estimate` is at most `error_share` of `word_total`, so the result may include
    words up to twice that share below `min_share`.
    """
    # A sketch's error is at most 3.5 / (sketch size) of the rare words it receives, and hashing
    # distributes those evenly. The size tolerates a shard with four times the average load.
    n_reported = math.ceil(1 / (min_share - 2 * error_share))
    n_tracked = max(math.ceil(4 * 3.5 / (error_share * _WORD_SHARDS)), n_reported)
    top_words = F.call_function(
        "approx_top_k", F.col("word"), F.lit(n_reported), F.lit(n_tracked)
    )
    return (
        explode_words(df, column)
        .groupBy(F.pmod(F.xxhash64("word"), F.lit(_WORD_SHARDS)))
        .agg(top_words.alias("leaders"), F.count("*").alias("n"))
        .agg(
            F.flatten(F.collect_list("leaders")).alias("leaders"),
            F.sum("n").alias("word_total"),
        )
        .select(F.inline("leaders").alias("word", "freq_estimate"), "word_total")
        .filter(
            F.col("freq_estimate") >= (min_share - error_share) * F.col("word_total")
        )
    )


def build_count_min_sketch(df: DataFrame, column: str) -> DataFrame:
    """Build a count-min sketch of the words, with one (`cell`, `count`) row per non-empty cell."""
    return (
        explode_words(df, column)
        .select(_explode_sketch_cells().alias("cell"))
        .groupBy("cell")
        .count()
    )


def query_count_min_sketch(words: DataFrame, sketch: DataFrame) -> DataFrame:
    """Return an upper-bound `freq_estimate` per `word` from `build_count_min_sketch` output."""
    first_row = sketch.filter(F.col("cell") < COUNT_MIN_WIDTH)
    word_total = first_row.agg(F.coalesce(F.sum("count"), F.lit(0))).scalar()
    # Safe to broadcast: at most COUNT_MIN_DEPTH * COUNT_MIN_WIDTH rows of two numbers.
    return (
        words.select("word", _explode_sketch_cells().alias("cell"))
        .join(F.broadcast(sketch), "cell", "left")
        .groupBy("word")
        .agg(F.min(F.coalesce("count", F.lit(0))).alias("freq_estimate"))
        .withColumn("word_total", word_total)
    )


def _explode_sketch_cells() -> Column:
    cells = (
        row * COUNT_MIN_WIDTH
        + F.pmod(F.xxhash64(F.lit(row), "word"), F.lit(COUNT_MIN_WIDTH))
        for row in range(COUNT_MIN_DEPTH)
    )
    return F.explode(F.array(*cells))


def sentiment_quantiles(
    articles: DataFrame, scorer: Scorer, accuracy: int = 1000
) -> DataFrame:
    """Estimate each feed's 5th, 50th and 95th percentiles of body score per token.

    Each result is a value observed in the feed, with a relative rank error of at most
    1 / `accuracy`.
    """
    n_tokens = F.array_size("tokens")
    bodies = scorer.with_hits(articles.select("feed", "body"), "body").filter(
        n_tokens > 0
    )
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx(
        net_hit_score() / n_tokens, list(percentiles.values()), accuracy
    )
    return bodies.groupBy("feed").agg(
        F.count("*").alias("n_articles"),
        *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
    )
