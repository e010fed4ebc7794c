"""Streaming word count jobs. There is no watermark on `sent_at`, so late messages are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretone.functions.markup import BODY_TAG
from wiretone.operators.ordered import top_k
from wiretone.operators.records import extract_fields, extract_headlines
from wiretone.operators.revisions import is_kill
from wiretone.operators.words import explode_words, term_frequencies
from wiretone.streaming.job import MESSAGE_KEY, MessageJob


class RunningWordCounts(MessageJob):
    """Maintains the frequency, message count and earliest `sent_at` of each body word."""

    schema = "word string, freq bigint, n_messages bigint, first_sent_at timestamp"
    keys = ("word",)
    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        keep_cols = [*MESSAGE_KEY, "sent_at"]
        bodies = extract_fields(
            stream.filter(~is_kill()), "markup", keep_cols, {"body": BODY_TAG}
        )
        return (
            term_frequencies(
                self.once_each(bodies.dropna(subset="body")), "body", ["sent_at"]
            )
            .groupBy("word")
            .agg(
                F.sum("freq").alias("freq"),
                F.count("*").alias("n_messages"),
                F.min("sent_at").alias("first_sent_at"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch, version=batch_id)


class TopHeadlineWords(MessageJob):
    """Maintains the ten most frequent headline words per 24-hour window, sliding by six hours."""

    schema = "window_start timestamp, word_rank int, word string, freq bigint"
    keys = ("window_start", "word_rank")
    output_mode = "update"
    window_length = "24 hours"
    window_step = "6 hours"
    n_words = 10

    def transform(self, stream: DataFrame) -> DataFrame:
        valid = stream.filter(~is_kill() & F.col("sent_at").isNotNull())
        headlines = self.once_each(
            extract_headlines(valid, "markup", [*MESSAGE_KEY, "sent_at"])
        )
        return (
            explode_words(headlines, "title", ["sent_at"])
            .groupBy(F.window("sent_at", self.window_length, self.window_step), "word")
            .agg(F.count("*").alias("freq"))
            .select(F.col("window.start").alias("window_start"), "word", "freq")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Counts only increase, so a window's new top k come from its old top k and updated words.
        batch_top_k = self.set_aside(self._leaders(batch), batch_id)
        candidates = batch_top_k.unionByName(
            self.stored_like(batch_top_k, ["window_start"])
        )
        counts = candidates.groupBy("window_start", "word").agg(
            F.max("freq").alias("freq")
        )
        self.table.merge(self._leaders(counts), version=batch_id)

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_k(
            counts,
            ["window_start"],
            [F.desc("freq"), "word"],
            self.n_words,
            "word_rank",
        )
