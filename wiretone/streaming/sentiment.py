"""Streaming headline sentiment jobs. Late messages are always included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone.functions.markup import DEFAULT_TAGS, TITLE_TAG, Tags
from wiretone.operators.companies import merge_bursts, ticker_scores
from wiretone.operators.deliveries import extract_file_headlines
from wiretone.operators.records import (
    filter_complete_articles,
    extract_fields,
    extract_headlines,
)
from wiretone.operators.revisions import MESSAGE_ORDER, is_kill
from wiretone.operators.scoring import Scorer, label_polarity
from wiretone.operators.search import PhraseFinder
from wiretone.sources.landing import DELIVERY_SCHEMA, ingest_deliveries
from wiretone.streaming.job import MESSAGE_KEY, MessageJob, StreamJob
from wiretone.streaming.replay import read_inbox_stream


class FileSentiment(StreamJob):
    """Scores the headlines in each incoming file, including redeliveries of the same file name."""

    schema = (
        "delivery_id bigint, file_name string, news_no bigint, title string, matched string, "
        "score bigint, polarity string"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: Scorer,
        tags: Tags = DEFAULT_TAGS,
    ):
        super().__init__(spark, folder)
        self._scorer = scorer
        self._tags = tags

    def score_new_files(self, landing_dir: str) -> None:
        """Ingest new deliveries from `landing_dir` and stream their scores to the result table."""
        inbox = f"{self.folder}/inbox"
        ingest_deliveries(self.spark, landing_dir, inbox)
        self.catch_up(read_inbox_stream(self.spark, inbox, DELIVERY_SCHEMA))

    def transform(self, stream: DataFrame) -> DataFrame:
        return extract_file_headlines(stream, ["delivery_id", "file_name"], self._tags)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(self._scorer.explain(batch, "title"), batch_id)


class _ScoringJob(MessageJob):
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: Scorer,
        redelivery_horizon: str | None = None,
    ):
        super().__init__(spark, folder, redelivery_horizon)
        self._scorer = scorer

    def _timed_headlines(self, stream: DataFrame, *extra_cols: str) -> DataFrame:
        valid = stream.filter(~is_kill() & F.col("sent_at").isNotNull())
        keep_cols = [*MESSAGE_KEY, "sent_at", *extra_cols]
        return self.once_each(extract_headlines(valid, "markup", keep_cols))


class HourlyPolarity(_ScoringJob):
    """Maintains polarity counts per feed and hourly `sent_at` window.

    Each batch's counts are added to the stored totals, so windows never close and need no
    streaming state.
    """

    schema = (
        "feed string, window_start timestamp, n_positive bigint, n_negative bigint, "
        "n_neutral bigint, score_sum bigint"
    )
    keys = ("feed", "window_start")

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._timed_headlines(stream, "feed")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        score = F.col("score")
        hour = F.window("sent_at", "1 hour")["start"]
        scored = self._scorer.score(batch, "title").withColumn("window_start", hour)
        counts = scored.groupBy(*self.keys).agg(
            F.count_if(score > 0).alias("n_positive"),
            F.count_if(score < 0).alias("n_negative"),
            F.count_if(score == 0).alias("n_neutral"),
            F.sum(score).alias("score_sum"),
        )
        sums = (
            F.sum(name).alias(name)
            for name in self.table.columns
            if name not in self.keys
        )
        batch_counts = self.set_aside(counts, batch_id)
        combined = batch_counts.unionByName(self.stored_like(batch_counts, self.keys))
        self.table.merge(combined.groupBy(*self.keys).agg(*sums), version=batch_id)


class CurrentHeadlines(_ScoringJob):
    """Maintains the latest headline and score of every article that has not been withdrawn.

    The state holds each article's highest revision, so duplicates and late older revisions have no
    effect and need no separate deduplication state.
    """

    schema = (
        "article_id bigint, message_id bigint, revision int, title string, score bigint, "
        "polarity string"
    )
    keys = ("article_id",)
    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        keep_cols = ["article_id", *MESSAGE_ORDER, "kind"]
        return (
            extract_fields(stream, "markup", keep_cols, {"title": TITLE_TAG})
            .filter(is_kill() | (F.col("title") != ""))
            .groupBy("article_id")
            .agg(F.max(F.struct(*MESSAGE_ORDER, "kind", "title")).alias("winner"))
            .select("article_id", "winner.*")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        scored = label_polarity(self._scorer.score(batch, "title"))
        self.table.merge(scored, delete_if=is_kill(), version=batch_id)


class CompanyBursts(_ScoringJob):
    """Sessionizes each company's headlines into bursts with gaps of at most two hours.

    A session window would close bursts at the watermark. Instead, each batch is merged with the
    stored bursts for its tickers, so an arbitrarily late message can extend a burst or merge two.
    """

    schema = (
        "ticker string, started_at timestamp, ended_at timestamp, n_messages bigint, "
        "score_sum bigint"
    )
    keys = ("ticker", "started_at")

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._timed_headlines(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        mentions = ticker_scores(batch, self._scorer).select(
            "ticker",
            F.col("sent_at").alias("started_at"),
            F.col("sent_at").alias("ended_at"),
            F.lit(1).alias("n_messages"),
            F.col("score").alias("score_sum"),
        )
        new_bursts = self.set_aside(merge_bursts(mentions), batch_id)
        existing = self.table.read().join(
            new_bursts.select("ticker").distinct(), "ticker", "left_semi"
        )
        merged = merge_bursts(existing.unionByName(new_bursts))
        previous_counts = existing.select(
            *self.keys, F.col("n_messages").alias("n_before")
        )
        changes = merged.join(previous_counts, list(self.keys), "full").filter(
            ~F.col("n_messages").eqNullSafe(F.col("n_before"))
        )
        self.table.merge(
            changes, delete_if=F.col("n_messages").isNull(), version=batch_id
        )


class WatchAlerts(_ScoringJob):
    """Emits one alert per watch phrase found in the body of a message with a negative headline."""

    schema = "message_id bigint, phrase_id bigint, article_id bigint, sent_at timestamp, score bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: Scorer,
        finder: PhraseFinder,
        redelivery_horizon: str | None = None,
    ):
        super().__init__(spark, folder, scorer, redelivery_horizon)
        self._finder = finder

    def transform(self, stream: DataFrame) -> DataFrame:
        keep_cols = [*MESSAGE_KEY, "article_id", "sent_at"]
        parsed = extract_fields(stream.filter(~is_kill()), "markup", keep_cols)
        return self.once_each(filter_complete_articles(parsed))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        negative = self._scorer.score(batch, "title").filter(F.col("score") < 0)
        keep_cols = ["message_id", "article_id", "sent_at", "score"]
        self.table.append(self._finder.mentions(negative, "body", keep_cols), batch_id)
