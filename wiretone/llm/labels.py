"""Quality labels, stored as a table of `doc_id` and `quality` (1 for good, 0 for bad)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretone.llm.rows import doc_id
from wiretone.operators.joins import with_hash_join_hint


def join_quality_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled rows of `docs`, with an added `is_good` column.

    Labels with a null id or a value other than 0 or 1 are ignored, as are conflicting labels.
    """
    valid_labels = labels.select(doc_id(), "quality").filter(
        F.col("quality").isin(0, 1)
    )
    is_good = F.col("quality") == 1
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(
            F.bool_and(is_good).alias("is_good"), F.bool_or(is_good).alias("ever_good")
        )
        .filter(F.col("is_good") == F.col("ever_good"))
    )
    return docs.join(with_hash_join_hint(consistent_labels.drop("ever_good")), "doc_id")
