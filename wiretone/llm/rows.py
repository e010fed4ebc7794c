"""Document keys and helpers for joining narrow result tables back to their documents.

A document is keyed by its `doc_id` and a hash of its text. Rows with different texts are therefore
distinct documents even if their ids are null or equal, while duplicate rows share the same key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.operators.joins import with_hash_join_hint

DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def text_or_empty(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)


def doc_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_key_columns() -> list[Column]:
    """Return expressions that derive `DOC_KEY_COLUMNS` from `doc_id` and `text`."""
    return [doc_id(), F.xxhash64("text").alias("text_hash")]


def corpus_sort_key(*tiebreakers: str) -> Column:
    """Return a struct that sorts keyed documents by id, with null ids last."""
    return F.struct(
        F.isnull("doc_id").alias("without_id"), *DOC_KEY_COLUMNS, *tiebreakers
    )


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a materialized table that is unique on `DOC_KEY_COLUMNS`.

    The document columns are nested in a `row` struct to avoid name collisions. The texts are
    shuffled only if `results` is too large to broadcast.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.struct(*doc_key_columns()).alias("identity")
    )
    keyed_results = results.withColumn("identity", F.struct(*DOC_KEY_COLUMNS)).drop(
        *DOC_KEY_COLUMNS
    )
    return keyed_docs.join(with_hash_join_hint(keyed_results), "identity", how).drop(
        "identity"
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join documents to a materialized table on `DOC_KEY_COLUMNS`, preserving all columns."""
    return join_on_doc_key(
        docs, excluded.select(*DOC_KEY_COLUMNS).distinct(), "left_anti"
    ).select("row.*")


def positions_to_spans(positions: str) -> Column:
    """Merge an array column of sorted, distinct positions into half-open [start, end) spans."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~F.get(positions, i + step).eqNullSafe(pos + step)
        )

    def make_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last + 1).alias("end"))

    return F.zip_with(find_boundaries(-1), find_boundaries(1), make_span)


def spans_to_positions(spans: str) -> Column:
    """Expand an array column of spans into a flat array of the positions they cover."""
    return F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
    )
