"""Streaming jobs, backfilled from the stored messages and deliveries in arrival order."""

import math

from pyspark.sql import DataFrame, SparkSession

from wiretone import folders
from wiretone.queries import inputs, sql
from wiretone.sinks.files import export_deliveries
from wiretone.sources.landing import FILES_FOLDER
from wiretone.sources.tables import read_table, table_path
from wiretone.streaming import articles, sentiment, words
from wiretone.streaming.job import StreamJob
from wiretone.streaming.replay import split_by_arrival_time, replay
from wiretone.workspace import output_path, scratch_path

_BYTES_PER_STATE_PARTITION = 1 << 20
_BYTES_PER_FULL_STATE_PARTITION = 32 << 20


def _choose_state_partitions(spark: SparkSession, feed_bytes: int) -> int:
    """Choose the state partition count from the feed size, capped at the shuffle partition count.

    Each state partition adds files to every micro-batch and a metric to every stateful task's
    report, so small feeds use few partitions. Once there is one per core, more are added only
    when the existing partitions reach their target size.
    """
    cores = spark.sparkContext.defaultParallelism
    min_partitions = min(math.ceil(feed_bytes / _BYTES_PER_STATE_PARTITION), cores)
    target_partitions = max(
        min_partitions, math.ceil(feed_bytes / _BYTES_PER_FULL_STATE_PARTITION)
    )
    return min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _replay_feed(
    spark: SparkSession, data_dir: str, job_class: type[StreamJob], *arguments
) -> DataFrame:
    feed_bytes = folders.get_total_bytes(spark, table_path(data_dir, "wire_messages"))
    job = job_class(spark, output_path(spark, "stream"), *arguments)
    messages = read_table(spark, data_dir, "wire_messages")
    return replay(
        job,
        messages,
        "received_at",
        state_partitions=_choose_state_partitions(spark, feed_bytes),
    )


STREAM_INGEST_ARTICLES_SQL = f"""
SELECT message_id, article_id, title, body FROM {sql.STORY_MESSAGES}
WHERE title IS NOT NULL AND body IS NOT NULL
"""


def stream_ingest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the article from each feed message exactly once."""
    return _replay_feed(spark, data_dir, articles.ArticleIngest)


STREAM_QUICK_CORRECTIONS_SQL = f"""
WITH messages AS {sql.MESSAGES}
SELECT a.message_id AS first_message_id, b.message_id AS later_message_id, article_id, b.kind,
    (epoch_us(b.sent_at) - epoch_us(a.sent_at)) // 1000000 AS delay_seconds,
    if(b.kind = 'fix', a.title IS DISTINCT FROM b.title, NULL) AS title_changed
FROM messages AS a JOIN messages AS b USING (article_id)
WHERE a.kind = 'new' AND b.kind IN ('fix', 'kill')
    AND b.sent_at BETWEEN a.sent_at AND a.sent_at + INTERVAL 6 HOURS
"""


def stream_quick_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new story to its corrections and withdrawals sent within six hours."""
    return _replay_feed(spark, data_dir, articles.QuickCorrections)


STREAM_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS freq, count(DISTINCT message_id) AS n_messages,
    min(sent_at) AS first_sent_at
FROM (SELECT message_id, sent_at, unnest({sql.words("body")}) AS word FROM {sql.STORY_MESSAGES})
GROUP BY word
"""


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word counts over the live feed."""
    return _replay_feed(spark, data_dir, words.RunningWordCounts)


STREAM_TOP_WORDS_SQL = f"""
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word))::INT AS word_rank,
    word, count(*) AS freq
FROM (
    SELECT word, to_timestamp(21600 * (floor(epoch(sent_at) / 21600) - unnest([0, 1, 2, 3])))
        AS window_start
    FROM (SELECT sent_at, unnest({sql.words("title")}) AS word FROM {sql.STORY_MESSAGES})
    WHERE sent_at IS NOT NULL
)
GROUP BY window_start, word QUALIFY word_rank <= 10
"""


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ten most frequent headline words in each 24-hour sliding window."""
    return _replay_feed(spark, data_dir, words.TopHeadlineWords)


def stream_file_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the headlines of each delivered file as it lands."""
    scorer = inputs.build_scorer(spark, data_dir)
    job = sentiment.FileSentiment(spark, output_path(spark, "stream"), scorer)
    landing_dir = scratch_path(spark, "landing")
    deliveries = read_table(spark, data_dir, "landed_files")
    for batch_index, batch in enumerate(
        split_by_arrival_time(deliveries, "landed_at", 3)
    ):
        export_deliveries(batch, f"{landing_dir}/{batch_index}")
        job.score_new_files(f"{landing_dir}/*/{FILES_FOLDER}")
    return job.results().drop("file_name")


STREAM_POLARITY_WINDOWS_SQL = f"""
SELECT feed, to_timestamp(3600 * floor(epoch(sent_at) / 3600)) AS window_start,
    count(*) FILTER (score > 0) AS n_positive, count(*) FILTER (score < 0) AS n_negative,
    count(*) FILTER (score = 0) AS n_neutral, sum(score)::BIGINT AS score_sum
FROM {sql.with_scores(sql.STORY_MESSAGES)} WHERE title <> '' AND sent_at IS NOT NULL GROUP BY ALL
"""


def stream_polarity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly polarity counts per feed, updating them as late messages arrive."""
    return _replay_feed(
        spark, data_dir, sentiment.HourlyPolarity, inputs.build_scorer(spark, data_dir)
    )


STREAM_CURRENT_HEADLINES_SQL = f"""
SELECT article_id, message_id, revision, title, score, polarity
FROM {sql.with_scores(sql.MESSAGES)} WHERE kind = 'kill' OR title <> ''
QUALIFY kind <> 'kill'
    AND row_number() OVER (PARTITION BY article_id ORDER BY revision DESC, message_id DESC) = 1
"""


def stream_current_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each story's latest headline and score, applying corrections and withdrawals."""
    return _replay_feed(
        spark,
        data_dir,
        sentiment.CurrentHeadlines,
        inputs.build_scorer(spark, data_dir),
    )


STREAM_COMPANY_BURSTS_SQL = f"""
WITH gaps AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY ticker ORDER BY sent_at)
        + INTERVAL 2 HOURS AS after_pause
    FROM (
        SELECT sent_at, score, unnest({sql.tickers("title")}) AS ticker
        FROM {sql.with_scores(sql.STORY_MESSAGES)} WHERE sent_at IS NOT NULL
    )
)
SELECT ticker, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_messages,
    sum(score)::BIGINT AS score_sum
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ticker ORDER BY sent_at) AS burst
    FROM gaps
)
GROUP BY ticker, burst
"""


def stream_company_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each company's headlines with a two-hour gap and aggregate their sentiment."""
    return _replay_feed(
        spark, data_dir, sentiment.CompanyBursts, inputs.build_scorer(spark, data_dir)
    )


STREAM_WATCH_ALERTS_SQL = f"""
SELECT message_id, phrase_id, article_id, sent_at, score
FROM {sql.mentions(sql.with_scores(sql.STORY_MESSAGES))} WHERE score < 0
"""


def stream_watch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an incoming story with a negative headline mentions a watch phrase."""
    scorer = inputs.build_scorer(spark, data_dir)
    finder = inputs.build_phrase_finder(spark, data_dir)
    return _replay_feed(spark, data_dir, sentiment.WatchAlerts, scorer, finder)
