"""Column expressions for parsing tagged newswire records.

The markup is not XML: tags are literal and case-sensitive, entities are not decoded, and malformed
records produce nulls instead of errors.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wiretone.functions.columns import ColumnOrName, as_column
from wiretone.functions.text import (
    substring_after,
    substring_before,
    remove_line_breaks,
    trim_blank,
    normalize_line_endings,
)

RECORD_TAG = "STORY"
TITLE_TAG = "TITLE"
BODY_TAG = "BODY"

MONTHS = tuple("JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split())
_WIRE_TIME_PATTERN = (
    rf"\A\d\d?-(?:{'|'.join(MONTHS)})-(?!0000)\d{{4}} \d\d:\d\d:[0-5]\d\.\d\d"
)


class Tags(NamedTuple):
    """Tag names for a newswire record, its title and its body."""

    record: str = RECORD_TAG
    title: str = TITLE_TAG
    body: str = BODY_TAG


DEFAULT_TAGS = Tags()


def record_start_marker(record_tag: str) -> str:
    """Return the prefix of a record's opening tag, which may be followed by attributes."""
    return f"<{record_tag}"


def closing_tag(tag: str) -> str:
    """Return the closing tag for a record or field."""
    return f"</{tag}>"


def field(markup: ColumnOrName, tag: str) -> Column:
    """Extract the trimmed text between the first `<tag>` and the first `</tag>`.

    Returns null if either tag is missing or they are out of order. An empty field is "", not null.
    """
    return trim_blank(
        substring_after(substring_before(markup, closing_tag(tag)), f"<{tag}>")
    )


def is_closed(record: ColumnOrName, record_tag: str) -> Column:
    """Check whether a record (the text up to the next record's start) contains its closing tag."""
    return as_column(record).contains(closing_tag(record_tag))


def extract_closed_record(record: ColumnOrName, record_tag: str) -> Column:
    """Extract the record through its first closing tag, with LF line endings; null if unclosed."""
    end_tag = closing_tag(record_tag)
    return F.concat(
        normalize_line_endings(substring_before(record, end_tag)), F.lit(end_tag)
    )


def extract_closed_field(record: ColumnOrName, tag: str, record_tag: str) -> Column:
    """Extract a field from a closed record, with LF line endings. Used for article ingestion."""
    return normalize_line_endings(
        field(substring_before(record, closing_tag(record_tag)), tag)
    )


def has_closed_field(record: ColumnOrName, tag: str, record_tag: str) -> Column:
    """Check whether `extract_closed_field` would find the field, without the extraction cost."""
    before_end_tag = substring_before(
        substring_before(record, closing_tag(record_tag)), closing_tag(tag)
    )
    return F.coalesce(before_end_tag.contains(f"<{tag}>"), F.lit(False))


def extract_single_line_field(record: ColumnOrName, tag: str) -> Column:
    """Extract a field from anywhere in the record, without line breaks, for headline scoring."""
    return field(remove_line_breaks(record), tag)


def codes(listing: ColumnOrName) -> Column:
    """Extract the sorted, distinct codes from a `<D>code</D>` list; empty array for null input."""
    matches = F.regexp_extract_all(
        F.coalesce(listing, F.lit("")), F.lit("<D>([^<]+)</D>"), 1
    )
    return F.sort_array(F.array_distinct(matches))


def wire_time(date: ColumnOrName) -> Column:
    """The UTC time at the start of a text such as `7-AUG-2023 09:05:31.25`, or null."""
    parts = F.split(F.regexp_substr(date, F.lit(_WIRE_TIME_PATTERN)), "[- :]")
    day, month, year, hour, minute, second = (F.get(parts, index) for index in range(6))
    return F.try_make_timestamp_ltz(
        year.cast("int"),
        F.array_position(F.lit(list(MONTHS)), month).cast("int"),
        day.cast("int"),
        hour.cast("int"),
        minute.cast("int"),
        second.cast("decimal(4,2)"),
        F.lit("UTC"),
    )
