"""Parse tagged markup into fields, articles, headlines, markup errors and catalogue entries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.functions import markup
from wiretone.functions.columns import ColumnOrName, with_pushdown_barrier
from wiretone.functions.markup import BODY_TAG, TITLE_TAG, Tags
from wiretone.functions.text import remove_line_breaks, count_occurrences
from wiretone.sources.archive import Archive

ARTICLE_TAGS = {"title": TITLE_TAG, "body": BODY_TAG}

# Possible statuses of a record in the article load.
RECORD_STATUSES = UNCLOSED, UNTITLED, MISSING_BODY, STORED = (
    "unclosed",
    "untitled",
    "missing_body",
    "stored",
)


def extract_fields(
    df: DataFrame,
    column: str,
    keep_cols: Sequence[str],
    tags: Mapping[str, str] = ARTICLE_TAGS,
) -> DataFrame:
    """Select `keep_cols` and one field per entry in `tags`, parsed from the markup in `column`."""
    fields = {name: markup.field(column, tag) for name, tag in tags.items()}
    return df.select(*keep_cols, with_pushdown_barrier(**fields))


def filter_complete_articles(df: DataFrame) -> DataFrame:
    """Return rows that have both a `title` and a `body`. Empty strings count as present."""
    return df.filter(is_complete())


def missing_bodies(df: DataFrame) -> DataFrame:
    """Return rows that have a `title` but no `body`, dropping the `body` column."""
    return df.filter(is_missing_body()).drop("body")


def is_complete() -> Column:
    """Return whether both `title` and `body` are non-null."""
    return F.col("title").isNotNull() & F.col("body").isNotNull()


def is_missing_body() -> Column:
    """Return whether a row has a `title` but no `body`."""
    return F.col("title").isNotNull() & F.col("body").isNull()


def extract_headlines(
    df: DataFrame, column: str, keep_cols: Sequence[str], title_tag: str = TITLE_TAG
) -> DataFrame:
    """Select `keep_cols` and the trimmed `title`, dropping rows with a missing or empty title."""
    return extract_fields(df, column, keep_cols, {"title": title_tag}).filter(
        F.col("title") != ""
    )


def article_columns(tags: Tags, record: ColumnOrName = "record") -> dict[str, Column]:
    """Return the `title` and `body` columns of a raw record. Both are null if it is not closed."""
    return {
        "title": markup.extract_closed_field(record, tags.title, tags.record),
        "body": markup.extract_closed_field(record, tags.body, tags.record),
    }


def headline_column(tags: Tags) -> Column:
    """Extract the title of a raw `record`, closed or not, with line breaks removed."""
    return markup.extract_single_line_field("record", tags.title)


def closed_records(archive: Archive) -> DataFrame:
    """Return `file_name` and `record` for each record that is closed before the next one starts."""
    closed_record = markup.extract_closed_record("record", archive.tags.record)
    return (
        _truncate_at_closing_tag(archive)
        .unnumbered_records(record=closed_record)
        .dropna(subset="record")
    )


def numbered_records(archive: Archive) -> DataFrame:
    """Return `file_name`, `news_no` and the single-line `record` for each opening tag."""
    return archive.records(record=remove_line_breaks("record"))


def archive_fields(archive: Archive, stored: bool = False) -> DataFrame:
    """Return `file_name`, `news_no` and the `article_columns` of every record.

    If `stored` is true, the result is materialized eagerly in a single scan so it can be reused.
    """
    source = _truncate_at_closing_tag(archive)
    read_records = source.stored_records if stored else source.records
    return read_records(**article_columns(archive.tags))


def archive_articles(archive: Archive) -> DataFrame:
    """Return `file_name`, `title` and `body` of complete articles, avoiding the numbering cost."""
    fields = _truncate_at_closing_tag(archive).unnumbered_records(
        **article_columns(archive.tags)
    )
    return filter_complete_articles(fields)


def record_outlines(archive: Archive, with_headline: bool = False) -> DataFrame:
    """Materialize each record's position, `title`, load status (`fate`) and optional `headline`."""
    tags = archive.tags
    extra_columns = {"headline": headline_column(tags)} if with_headline else {}
    required_tags = (tags.record, tags.title) if with_headline else (tags.record,)
    summaries = archive.through(*required_tags).stored_records(
        closed=markup.is_closed("record", tags.record),
        title=article_columns(tags)["title"],
        has_body=markup.has_closed_field("record", tags.body, tags.record),
        **extra_columns,
    )
    status = (
        F.when(~F.col("closed"), UNCLOSED)
        .when(F.col("title").isNull(), UNTITLED)
        .when(F.col("has_body"), STORED)
        .otherwise(MISSING_BODY)
    )
    return summaries.withColumn("fate", status).drop("closed", "has_body")


def archive_headlines(archive: Archive, **columns: Column) -> DataFrame:
    """Return `file_name`, `news_no`, `title` and `columns` for records with a non-empty title."""
    source = archive if columns else archive.through(archive.tags.title)
    records = source.records(title=headline_column(archive.tags), **columns)
    return records.filter(F.col("title") != "")


def stored_headlines(archive: Archive) -> DataFrame:
    """Return the same rows as `archive_headlines`, materialized eagerly in a single scan."""
    tags = archive.tags
    records = archive.through(tags.title).stored_records(title=headline_column(tags))
    return records.filter(F.col("title") != "")


def catalog_entries(archive: Archive) -> DataFrame:
    """Return the position, `published_at`, `title`, `topics` and `places` of each closed record."""

    def extract_field(tag: str) -> Column:
        return markup.extract_closed_field("record", tag, archive.tags.record)

    records = _truncate_at_closing_tag(archive).records(
        closed=markup.is_closed("record", archive.tags.record),
        date=extract_field("DATE"),
        title=extract_field(archive.tags.title),
        topics=markup.codes(extract_field("TOPICS")),
        places=markup.codes(extract_field("PLACES")),
    )
    published_at = markup.wire_time("date").alias("published_at")
    return records.filter("closed").select(
        "file_name", "news_no", published_at, "title", "topics", "places"
    )


def find_markup_errors(archive: Archive) -> DataFrame:
    """Return `file_name`, `news_no` and `fault` for each error that drops or corrupts a record.

    `fault` is one of `unclosed`, `stray_close`, `no_title`, `broken_title`, `blank_title`,
    `split_title`, `no_body` and `broken_body`.
    """
    records = archive.records(
        n_closes=count_occurrences("record", markup.closing_tag(archive.tags.record)),
        title=markup.field("record", archive.tags.title),
        title_fault=_check_tag(archive.tags.title, "title"),
        body_fault=_check_tag(archive.tags.body, "body"),
    )
    n_closing_tags = F.col("n_closes")
    title = F.col("title")
    errors = F.array(
        F.when(n_closing_tags == 0, "unclosed").when(n_closing_tags > 1, "stray_close"),
        F.when(title == "", "blank_title").when(
            title != remove_line_breaks(title), "split_title"
        ),
        "title_fault",
        "body_fault",
    )
    return records.select(
        "file_name", "news_no", F.explode(errors).alias("fault")
    ).dropna()


def _truncate_at_closing_tag(archive: Archive) -> Archive:
    return archive.through(archive.tags.record)


def _check_tag(tag: str, field_name: str) -> Column:
    open_pos = F.instr("record", f"<{tag}>")
    close_pos = F.instr("record", markup.closing_tag(tag))
    is_missing = open_pos + close_pos == 0
    is_malformed = (open_pos == 0) | (close_pos < open_pos)
    return F.when(is_missing, f"no_{field_name}").when(
        is_malformed, f"broken_{field_name}"
    )
