"""Expand counts into repeated rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COPIES_AT_ONCE = 1 << 16


def repeat_rows(rows: DataFrame, count: Column) -> DataFrame:
    """Repeat each row `count` times, or drop it if `count` <= 0. Chunking avoids large arrays."""
    chunk_size = F.lit(_COPIES_AT_ONCE)
    remaining = F.explode(F.sequence(count, F.lit(1), -chunk_size))
    copy_index = F.explode(F.sequence(F.lit(1), F.least("_rest", chunk_size)))
    repeated = (
        rows.filter(count > 0)
        .withColumn("_rest", remaining)
        .withColumn("_copy", copy_index)
    )
    return repeated.drop("_rest", "_copy")
