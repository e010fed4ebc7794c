"""Streaming jobs that ingest articles and track their corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone.functions.columns import digest
from wiretone.functions.dates import SECONDS_PER_HOUR, MICROS_PER_SECOND
from wiretone.functions.markup import TITLE_TAG, field
from wiretone.operators.joins import broadcast_if_small, salted_join
from wiretone.operators.records import (
    filter_complete_articles,
    extract_fields,
    missing_bodies,
)
from wiretone.operators.revisions import FIX, KILL, NEW, is_kill
from wiretone.sinks.tables import AppendTable, PeriodTable
from wiretone.streaming.job import MESSAGE_KEY, MessageJob, StreamJob
from wiretone.workspace import cached


class ArticleIngest(MessageJob):
    """Stores each message's article exactly once and reports titles with a missing body."""

    schema = "message_id bigint, article_id bigint, title string, body string"

    @property
    def _missing_body(self) -> AppendTable:
        schema = "message_id bigint, article_id bigint, title string"
        return AppendTable(self.spark, f"{self.folder}/missing_body", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        parsed = extract_fields(
            stream.filter(~is_kill()), "markup", [*MESSAGE_KEY, "article_id"]
        )
        return self.once_each(parsed.dropna(subset="title"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._missing_body.append(missing_bodies(batch), batch_id)
            self.table.append(filter_complete_articles(batch), batch_id)

    def missing_body_report(self) -> DataFrame:
        """Return the messages that have a title but no body."""
        return self._missing_body.read()


class QuickCorrections(StreamJob):
    """Joins each new article to the corrections and withdrawals sent within the next six hours.

    Messages may arrive in any order and with any delay. The query is stateless: each message is
    stored once in `messages` with a hash of its title, partitioned by the six-hour period in which
    it was sent. A batch reads only the partitions that can contain matches, regardless of their
    age. The join is salted to handle skew from articles with many follow-ups.
    """

    schema = (
        "first_message_id bigint, later_message_id bigint, article_id bigint, kind string, "
        "delay_seconds bigint, title_changed boolean"
    )
    max_delay_seconds = 6 * SECONDS_PER_HOUR

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "message_id bigint, article_id bigint, kind string, micros bigint, title binary"
        self.messages = PeriodTable(spark, f"{folder}/messages", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        valid = stream.filter(
            F.col("kind").isin(NEW, FIX, KILL) & F.col("sent_at").isNotNull()
        )
        title_hash = digest(field("markup", TITLE_TAG)).alias("title")
        micros = F.unix_micros("sent_at").alias("micros")
        return valid.select("message_id", "article_id", "kind", micros, title_hash)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        max_delay = self.max_delay_seconds * MICROS_PER_SECOND
        period = self._period()
        adjacent_period = F.when(F.col("kind") == NEW, period + max_delay).otherwise(
            period - max_delay
        )
        with cached(batch.distinct()) as incoming:
            periods_df = incoming.select(
                F.explode(F.array(period, adjacent_period))
            ).distinct()
            periods = [start for (start,) in periods_df.collect()]
            article_ids = broadcast_if_small(incoming.select("article_id"))
            history = self.messages.read(periods, range(batch_id))
            existing = history.join(article_ids, "article_id", "left_semi")
            self.messages.append(
                incoming.join(existing, "message_id", "left_anti"), period, batch_id
            )
        inserted = self.messages.read(periods, {batch_id})
        pairs = self._pair(inserted, existing.unionByName(inserted)).union(
            self._pair(existing, inserted)
        )
        self.table.append(pairs, batch_id)

    def _period(self) -> Column:
        return F.col("micros") - F.pmod(
            "micros", F.lit(self.max_delay_seconds * MICROS_PER_SECOND)
        )

    def _pair(self, first_messages: DataFrame, later_messages: DataFrame) -> DataFrame:
        max_delay = self.max_delay_seconds * MICROS_PER_SECOND
        period = self._period()
        originals = first_messages.filter(F.col("kind") == NEW).select(
            "article_id",
            F.explode(F.array(period, period + max_delay)).alias("period"),
            F.struct("message_id", "micros", "title").alias("first"),
        )
        follow_ups = later_messages.filter(F.col("kind") != NEW).withColumn(
            "period", period
        )
        delay = F.col("micros") - F.col("first.micros")
        title_changed = F.when(
            ~is_kill(), ~F.col("title").eqNullSafe(F.col("first.title"))
        )
        return (
            salted_join(follow_ups, originals, ["article_id", "period"], ["message_id"])
            .filter(delay.between(0, max_delay))
            .select(
                F.col("first.message_id").alias("first_message_id"),
                F.col("message_id").alias("later_message_id"),
                "article_id",
                "kind",
                F.floor(delay / MICROS_PER_SECOND).alias("delay_seconds"),
                title_changed.alias("title_changed"),
            )
        )
