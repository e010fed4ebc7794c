"""Process live feed messages: new stories, corrections (`fix`) and withdrawals (`kill`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.functions.tone import polarity
from wiretone.operators.ordered import get_latest_records, with_previous_row
from wiretone.operators.records import extract_fields, extract_headlines, is_complete
from wiretone.operators.scoring import Scorer

NEW = "new"
FIX = "fix"
KILL = "kill"

# Sort key for a story's messages. Arrival order is never used.
MESSAGE_ORDER = ("revision", "message_id")


def is_kill() -> Column:
    """Return whether a message withdraws its story."""
    return F.col("kind") == KILL


def get_latest_valid_messages(messages: DataFrame) -> DataFrame:
    """Return each story's latest message that is a withdrawal or contains a complete article."""
    parsed = extract_fields(
        messages, "markup", ["article_id", *MESSAGE_ORDER, "kind", "feed"]
    )
    latest = get_latest_records(
        parsed.filter(is_kill() | is_complete()), ["article_id"], MESSAGE_ORDER
    )
    return latest.withColumn("withdrawn", is_kill()).drop("kind")


def get_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the distinct messages that neither withdraw a story nor contain a complete article."""
    parsed = extract_fields(messages.filter(~is_kill()), "markup", messages.columns)
    return parsed.filter(~is_complete()).select(*messages.columns).distinct()


def polarity_flips(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Return messages whose headline differs in polarity from the story's previous headline."""
    key_cols = ["article_id", *MESSAGE_ORDER]
    headlines = extract_headlines(messages.filter(~is_kill()), "markup", key_cols)
    scored = scorer.score(headlines, "title").select(*key_cols, "score").distinct()
    with_previous = with_previous_row(
        scored, ["article_id"], MESSAGE_ORDER, ["message_id", "score"]
    )
    return with_previous.select(
        "message_id",
        "article_id",
        F.col("previous.message_id").alias("previous_message_id"),
        polarity("previous.score").alias("old_polarity"),
        polarity("score").alias("new_polarity"),
        (F.col("score") - F.col("previous.score")).alias("score_change"),
    ).filter(
        F.col("score_change").isNotNull()
        & (F.col("old_polarity") != F.col("new_polarity"))
    )
