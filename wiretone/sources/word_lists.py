"""Read the positive and negative word lists from text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone.functions.text import decode_utf8
from wiretone.operators.lexicon import (
    HEADER_LINES,
    NEGATIVE_LIST,
    POSITIVE_LIST,
    build_lexicon,
)


def read_word_list(
    spark: SparkSession, path: str, header_lines: int = HEADER_LINES
) -> DataFrame:
    """Read the non-empty lines after the header, unmodified, into an `entry` column.

    The first `header_lines` lines are skipped regardless of content. Lines end in LF or CRLF, or in
    CR if the file contains no LF. A missing file raises an error.
    """
    text = decode_utf8("value")
    lines = F.when(text.contains("\n"), F.split(text, "\r?\n")).otherwise(
        F.split(text, "\r")
    )
    return (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(lines).alias("position", "entry"))
        .filter((F.col("position") >= header_lines) & (F.col("entry") != ""))
        .select("entry")
    )


def read_lexicon(
    spark: SparkSession,
    positive_path: str,
    negative_path: str,
    header_lines: int = HEADER_LINES,
) -> DataFrame:
    """Read both word lists into a single lexicon with `word` and `weight` columns."""
    positive, negative = (
        read_word_list(spark, path, header_lines).withColumn("list_name", F.lit(name))
        for name, path in (
            (POSITIVE_LIST, positive_path),
            (NEGATIVE_LIST, negative_path),
        )
    )
    return build_lexicon(positive.unionByName(negative))
