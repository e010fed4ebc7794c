"""An article store that applies new stories, corrections and withdrawals from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone.operators.ordered import filter_newer_records
from wiretone.operators.revisions import (
    MESSAGE_ORDER,
    get_invalid_messages,
    get_latest_valid_messages,
)
from wiretone.sinks.tables import KeyedTable
from wiretone.sources.tables import SCHEMAS

_SCHEMA = (
    "article_id bigint, revision int, feed string, title string, body string, "
    "message_id bigint, withdrawn boolean"
)


class ArticleStore:
    """Stores the current version of every article.

    Each row records its source message, and a withdrawn article leaves a tombstone row with no
    text. Merges therefore give the same result for late, out-of-order or duplicate messages.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, f"{path}/articles", _SCHEMA, ["article_id"])
        self._quarantine = KeyedTable(
            spark, f"{path}/quarantine", SCHEMAS["wire_messages"], ["message_id"]
        )

    def create(self, articles: DataFrame) -> None:
        """Initialise the store with articles at revision 1, which any valid message overwrites."""
        initial_values = {
            "revision": F.lit(1),
            "message_id": F.lit(None).cast("long"),
            "withdrawn": F.lit(False),
        }
        self._table.create(articles.withColumns(initial_values))

    def merge(self, messages: DataFrame) -> None:
        """Upsert the latest valid message for each article, and quarantine invalid messages."""
        self._quarantine.merge(get_invalid_messages(messages))
        revised_df = self._table.read().filter(F.col("message_id").isNotNull())
        updates_df = filter_newer_records(
            get_latest_valid_messages(messages), revised_df, "article_id", MESSAGE_ORDER
        )
        text_columns = {
            name: F.when(~F.col("withdrawn"), F.col(name)) for name in ("title", "body")
        }
        self._table.merge(updates_df.withColumns(text_columns))

    def read(self, version: int | None = None) -> DataFrame:
        """Return the non-withdrawn articles as of `version`, which defaults to the latest."""
        return (
            self._table.read(version)
            .filter(~F.col("withdrawn"))
            .drop("message_id", "withdrawn")
        )

    def quarantined(self) -> DataFrame:
        """Return the messages that were neither a withdrawal nor a complete article."""
        return self._quarantine.read()

    def version(self) -> int:
        """Return the current table version, which increases with every merge."""
        return self._table.version()

    def changed_ids(self, after_version: int, through_version: int) -> DataFrame:
        """Return the `article_id`s that were upserted or withdrawn between two versions."""
        return self._table.changed_keys(after_version, through_version)
