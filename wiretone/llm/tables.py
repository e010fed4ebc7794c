"""Readers for the corpus tables, each stored as `<data_dir>/<name>.parquet`.

| Table       | Columns                                       |
| ----------- | --------------------------------------------- |
| `documents` | `doc_id`, `text`, `lang`, `source`, `n_chars` |
| `labels`    | `doc_id`, `quality` (1 good, 0 bad)           |
| `benchmark` | `item_id`, `text`                             |
| `pages`     | `page_id`, `url`, `html`                      |
"""

from pyspark.sql import DataFrame, SparkSession

from wiretone.sources.tables import repartition_if_small, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for CPU-heavy text processing, repartitioning it across cores if it is small."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )
