"""Schemas and readers for the newsroom's Parquet tables, stored as `<data_dir>/<name>.parquet`."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiretone import folders

SCHEMAS = {
    "archive_lines": "file_name string, line_no bigint, line_text string",
    "landed_files": "delivery_id bigint, file_name string, landed_at timestamp, raw_bytes binary",
    "wire_messages": (
        "message_id bigint, article_id bigint, revision int, kind string, feed string, "
        "sent_at timestamp, received_at timestamp, markup string"
    ),
    "news_articles": (
        "article_id bigint, feed string, published_at timestamp, title string, body string"
    ),
    "article_topics": "article_id bigint, topic string",
    "headline_ratings": "article_id bigint, rating string",
    "lexicon_lines": "list_name string, line_no bigint, line_text string",
    "lexicon_edits": (
        "edit_id bigint, edited_at timestamp, list_name string, kind string, entry string"
    ),
    "watch_phrases": "phrase_id bigint, phrase string",
    "documents": "doc_id bigint, text string, lang string",
    "pages": "page_id bigint, html string",
}

_SMALL_BYTES_PER_CORE = 4 << 20


def create_table_from_rows(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from rows on the driver, such as the entries of a file listing."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for CPU-intensive text processing, repartitioning it if it is small."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition by the first (ID) column if the table at `path` is too small to use every core.

    Larger tables keep their input partitioning.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if folders.get_total_bytes(df.sparkSession, path) < cores * _SMALL_BYTES_PER_CORE:
        return df.repartition(cores, df.columns[0])
    return df
