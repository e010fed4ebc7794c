"""Validate and load files delivered to a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone.functions.markup import DEFAULT_TAGS, Tags
from wiretone.operators.deliveries import ACCEPTED, validate_files, parse_file_articles
from wiretone.operators.ordered import get_latest_records, filter_newer_records
from wiretone.sinks.tables import KeyedTable

_VERSION_COLUMNS = ("landed_at", "delivery_id")
_DELIVERY_SCHEMA = "file_name string, landed_at timestamp, delivery_id bigint"
_ARTICLES_SCHEMA = (
    "articles array<struct<news_no: bigint, title: string, body: string>>"
)


def route_deliveries(
    deliveries: DataFrame, output_dir: str, tags: Tags = DEFAULT_TAGS
) -> DataFrame:
    """Validate each delivery and write it to the `shelf=accepted` or `shelf=quarantine` partition.

    The raw bytes are written unchanged. Returns the table at `output_dir`, with both partitions.
    """
    partition_value = F.when(F.col("verdict") == ACCEPTED, "accepted").otherwise(
        "quarantine"
    )
    validated_df = validate_files(deliveries, tags).withColumn("shelf", partition_value)
    validated_df.write.partitionBy("shelf").parquet(output_dir)
    return deliveries.sparkSession.read.schema(validated_df.schema).parquet(output_dir)


class DeliveryStore:
    """Stores the articles from the latest readable delivery of each file name.

    Each file name maps to one row, so a new delivery atomically replaces all of that file's
    articles, even if it contains none. Loads are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str, tags: Tags = DEFAULT_TAGS):
        self._files = KeyedTable(
            spark,
            f"{path}/files",
            f"{_DELIVERY_SCHEMA}, {_ARTICLES_SCHEMA}",
            ["file_name"],
        )
        self._unreadable = KeyedTable(
            spark, f"{path}/unreadable", _DELIVERY_SCHEMA, ["delivery_id"]
        )
        self._tags = tags

    def load(self, deliveries: DataFrame) -> None:
        """Upsert deliveries that are newer than the stored ones, and record unreadable ones."""
        is_readable = F.col("raw_bytes").isNotNull()
        self._unreadable.merge(deliveries.filter(~is_readable))
        latest_df = get_latest_records(
            deliveries.filter(is_readable), ["file_name"], _VERSION_COLUMNS
        )
        updates_df = filter_newer_records(
            latest_df, self._files.read(), "file_name", _VERSION_COLUMNS
        )
        self._files.merge(
            updates_df.withColumn("articles", parse_file_articles(self._tags))
        )

    def articles(self) -> DataFrame:
        """Return one row per stored article, with the ID of its source delivery."""
        articles = self._files.read().select(
            "file_name", "delivery_id", F.inline("articles")
        )
        return articles.select("file_name", "news_no", "delivery_id", "title", "body")

    def unreadable(self) -> DataFrame:
        """Return the deliveries whose transfer failed."""
        return self._unreadable.read()
