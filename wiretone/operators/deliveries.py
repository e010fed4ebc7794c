"""Decode, validate and parse delivered files. Each row holds one whole file in `raw_bytes`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.functions import markup
from wiretone.functions.columns import with_pushdown_barrier
from wiretone.functions.markup import DEFAULT_TAGS, Tags
from wiretone.functions.text import (
    decode_utf8,
    count_occurrences,
    split_literal,
    normalize_line_endings,
)
from wiretone.operators.records import article_columns, headline_column

ACCEPTED = "ok"


def decode_files(files: DataFrame) -> DataFrame:
    """Replace `raw_bytes` with `file_text` and `n_lines`.

    The text is decoded as UTF-8 with invalid bytes replaced. Every line, including the last, ends
    in LF.
    """
    other_cols = [name for name in files.columns if name != "raw_bytes"]
    text = F.col("file_text")
    needs_newline = (text != "") & ~text.endswith("\n")
    return (
        files.select(
            *other_cols,
            normalize_line_endings(decode_utf8("raw_bytes")).alias("file_text")
        )
        .withColumn(
            "file_text",
            F.when(needs_newline, F.concat(text, F.lit("\n"))).otherwise(text),
        )
        .withColumn("n_lines", count_occurrences(text, "\n"))
    )


def validate_files(files: DataFrame, tags: Tags = DEFAULT_TAGS) -> DataFrame:
    """Validate each file, adding `verdict`, `n_bytes` and `n_records` columns.

    The verdict is the first failed check among `unreadable`, `empty`, `bad_encoding`, `no_records`
    and `truncated` (the last record is not closed), or `ok` if all pass.
    """
    start_marker = markup.record_start_marker(tags.record)
    raw, text = F.col("raw_bytes"), F.col("_text")
    n_bytes = F.octet_length(raw).cast("long")
    verdict = (
        F.when(raw.isNull(), "unreadable")
        .when(n_bytes == 0, "empty")
        .when(~F.is_valid_utf8(raw.cast("string")), "bad_encoding")
        .when(~text.contains(start_marker), "no_records")
        .when(
            ~markup.is_closed(F.substring_index(text, start_marker, -1), tags.record),
            "truncated",
        )
        .otherwise(ACCEPTED)
    )
    result_cols = {
        "verdict": verdict,
        "n_bytes": n_bytes,
        "n_records": count_occurrences(text, start_marker),
    }
    return (
        files.withColumn("_text", decode_utf8(raw))
        .withColumns(result_cols)
        .drop("_text")
    )


def parse_file_articles(tags: Tags = DEFAULT_TAGS) -> Column:
    """Parse the complete articles in `raw_bytes` into an array of (`news_no`, `title`, `body`)."""

    def parse_record(record: Column, position: Column) -> Column:
        fields = (
            value.alias(name) for name, value in article_columns(tags, record).items()
        )
        return F.struct(position.cast("long").alias("news_no"), *fields)

    def is_complete_article(parsed: Column) -> Column:
        return (
            (parsed["news_no"] > 0)
            & parsed["title"].isNotNull()
            & parsed["body"].isNotNull()
        )

    return F.filter(
        F.transform(_preamble_and_records(tags), parse_record), is_complete_article
    )


def extract_file_headlines(
    files: DataFrame, keep_cols: Sequence[str], tags: Tags = DEFAULT_TAGS
) -> DataFrame:
    """Return `keep_cols`, `news_no` and `title` for each record with a non-empty title."""
    records = files.select(
        *keep_cols, F.posexplode(_preamble_and_records(tags)).alias("news_no", "record")
    )
    return (
        records.filter(F.col("news_no") > 0)
        .select(
            *keep_cols,
            F.col("news_no").cast("long"),
            with_pushdown_barrier(title=headline_column(tags))
        )
        .filter(F.col("title") != "")
    )


def _preamble_and_records(tags: Tags) -> Column:
    return split_literal(
        decode_utf8("raw_bytes"), markup.record_start_marker(tags.record)
    )
