"""Headline sentiment by company. Every ticker mentioned in a headline gets its full score."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiretone.functions import text
from wiretone.functions.columns import with_pushdown_barrier
from wiretone.functions.dates import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    period_index,
    utc_week,
)
from wiretone.operators.graphs import connected_components
from wiretone.operators.joins import broadcast_or_salted_join
from wiretone.operators.ordered import with_running_sums
from wiretone.operators.scoring import Scorer
from wiretone.workspace import checkpoint

BURST_GAP_SECONDS = 2 * SECONDS_PER_HOUR


def _scored_with_tickers(headlines: DataFrame, scorer: Scorer) -> DataFrame:
    with_tickers = headlines.select(
        "*", with_pushdown_barrier(tickers=text.tickers("title"))
    )
    return scorer.score(with_tickers.filter(F.array_size("tickers") > 0), "title").drop(
        "title"
    )


def ticker_scores(headlines: DataFrame, scorer: Scorer) -> DataFrame:
    """Return one row per `ticker` in each headline, replacing `title` with its `score`."""
    scored = _scored_with_tickers(headlines, scorer)
    return scored.withColumn("ticker", F.explode("tickers")).drop("tickers")


def weekly_sentiment(articles: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute each ticker's weekly mean score alongside the previous calendar week's mean."""
    weekly = (
        ticker_scores(articles.dropna(subset="published_at"), scorer)
        .groupBy("ticker", utc_week("published_at").alias("week_start"))
        .agg(F.count("*").alias("n_headlines"), F.avg("score").alias("mean_score"))
    )
    window = Window.partitionBy("ticker").orderBy(F.unix_date("week_start"))
    prior_mean = F.first("mean_score").over(window.rangeBetween(-7, -7))
    return weekly.withColumn("prior_mean_score", prior_mean)


def negative_streaks(
    articles: DataFrame, scorer: Scorer, min_length: int = 3
) -> DataFrame:
    """Find streaks of at least `min_length` consecutive negative headlines per ticker."""
    order_cols = ["published_at", "article_id"]
    mentions = ticker_scores(
        articles.dropna(subset="published_at").select(*order_cols, "title"), scorer
    )
    is_negative = F.col("score") < 0
    # Gaps and islands: the running count of non-negative headlines is constant within a streak.
    with_streak_id = with_running_sums(
        mentions, ["ticker"], order_cols, {"streak": (~is_negative).cast("int")}
    )
    return (
        with_streak_id.filter(is_negative)
        .groupBy("ticker", "streak")
        .agg(
            F.min_by("article_id", F.struct(*order_cols)).alias("first_article_id"),
            F.min("published_at").alias("started_at"),
            F.max("published_at").alias("ended_at"),
            F.count("*").alias("n_headlines"),
            F.sum("score").alias("score_sum"),
        )
        .filter(F.col("n_headlines") >= min_length)
        .drop("streak")
    )


def group_tone(articles: DataFrame, scorer: Scorer) -> DataFrame:
    """Group tickers connected by shared headlines and return each with its group's totals."""
    scored = _scored_with_tickers(articles.select("title"), scorer)
    # Linking each ticker to its headline's smallest ticker connects them without generating all
    # pairs. Headline metrics are read from that ticker's self-loop, so they are counted once.
    edges = checkpoint(
        scored.withColumn("anchor", F.array_min("tickers"))
        .select("anchor", "score", F.explode("tickers").alias("ticker"))
        .groupBy("anchor", "ticker")
        .agg(F.count("*").alias("n_headlines"), F.sum("score").alias("score_sum"))
    )
    self_loops = edges.filter(F.col("anchor") == F.col("ticker")).drop("anchor")
    groups = connected_components(edges.select("anchor", "ticker")).toDF(
        "ticker", "group_ticker"
    )
    members = checkpoint(groups.join(self_loops, "ticker", "left"))
    totals = members.groupBy("group_ticker").agg(
        F.count("*").alias("group_size"),
        F.sum("n_headlines").alias("group_headlines"),
        F.sum("score_sum").alias("group_score"),
    )
    with_totals = broadcast_or_salted_join(
        members, checkpoint(totals), ["group_ticker"], ["ticker"]
    )
    return with_totals.select("ticker", *totals.columns)


def merge_bursts(spans: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Sessionize each ticker's coverage by merging spans at most `gap_seconds` apart.

    A span has `started_at`, `ended_at`, `n_messages` and `score_sum`; it can be a single message or
    an existing burst. Spans starting in the same `gap_seconds`-long period always merge, so they
    are pre-aggregated, and the window sees one row per period even for a hot ticker.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_messages").alias("n_messages"),
        F.sum("score_sum").alias("score_sum"),
    ]
    period = period_index("started_at", gap_seconds).alias("period")
    periods = spans.groupBy("ticker", period).agg(*aggregations)

    window = Window.partitionBy("ticker").orderBy("period")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("started_at") - F.unix_micros(previous_end)
    return (
        periods.withColumn("is_start", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("burst", F.count_if("is_start").over(window))
        .groupBy("ticker", "burst")
        .agg(*aggregations)
        .drop("burst")
    )
