"""Corpus-wide deduplication of line sequences, using only built-in Spark functions.

Every three consecutive lines of a text form a window. The first occurrence of a window, ordered by
`doc_id` and then position, is kept. Every line covered by a later occurrence is removed.

Windows are never joined to their first occurrence, as a common window would skew the join. Instead,
one aggregation with map-side combining finds the first occurrences. These are regrouped by
document, and any window position missing from a document's list is a duplicate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.functions.columns import with_pushdown_barrier
from wiretone.llm.rows import (
    DOC_KEY_COLUMNS,
    corpus_sort_key,
    doc_key_columns,
    spans_to_positions,
    positions_to_spans,
    join_on_doc_key,
)
from wiretone.workspace import checkpoint_to_parquet

WINDOW_LINES = 3

_WHITESPACE = " \t\n\x0b\f\r"


def dedup_lines(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `n_lines`, `n_removed` and `removed`.

    `removed` lists the merged spans of removed lines as zero-based, half-open [`start`, `end`)
    ranges. Lines are split on LF, trimmed of ASCII whitespace and compared by 128-bit hash. Blank
    lines belong to no window, and are removed only if the non-blank lines on both sides are.

    A null text stays null and has no lines. A text with fewer than `window_size` non-blank lines is
    never changed. Null ids sort last, rows that share an id are ordered by text hash, and duplicate
    rows all get the same result. Other columns are ignored; empty input gives empty output.
    Long texts are never truncated; each must fit in one task's memory with its working arrays.
    """
    return _cut(docs, window_size).select(
        "row.doc_id", "text", "n_lines", "n_removed", "removed"
    )


def drop_repeated_lines(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Deduplicate each document's text as in `dedup_lines`, preserving the input columns.

    Documents that lose all their non-blank lines are dropped. If there is an `n_chars` column, it
    is recomputed for documents whose text changed.
    """
    is_changed = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_changed, length).otherwise(F.col("row.n_chars"))
        )
    remaining_docs = _cut(docs, window_size).filter(
        ~is_changed | (_trim_whitespace(F.col("text")) != "")
    )
    return remaining_docs.select(row.alias("row")).select("row.*")


def _trim_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE))


def _hash128_columns(value: Column) -> list[Column]:
    return [F.xxhash64(F.lit(seed), value).alias(f"hash_{seed}") for seed in (1, 2)]


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the hash and `position` of each window, followed by a sentinel unique to the document.

    The sentinel is always a first occurrence, so its position gives the document's window count.
    """
    non_blank_lines = F.filter(
        F.transform(F.split("text", "\n"), _trim_whitespace), lambda line: line != ""
    )
    line_hashes = F.transform(
        non_blank_lines, lambda line: F.struct(*_hash128_columns(line))
    )
    hashed_docs = docs.select(
        *doc_key_columns(), with_pushdown_barrier(lines=line_hashes)
    )

    n_windows = F.size("lines") - (window_size - 1)
    shifted = (F.slice("lines", offset + 1, n_windows) for offset in range(window_size))
    with_sentinel = F.array_append(F.arrays_zip(*shifted), F.lit(None))
    exploded = F.posexplode(with_sentinel).alias("position", "of")
    windows = hashed_docs.filter(n_windows > 0).select(*DOC_KEY_COLUMNS, exploded)
    hash_input = F.struct("of", F.when(F.isnull("of"), F.struct(*DOC_KEY_COLUMNS)))
    return windows.select(*DOC_KEY_COLUMNS, "position", *_hash128_columns(hash_input))


def _find_duplicate_spans(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the `spans` to remove, indexed by non-blank line, for documents with duplicates."""
    by_hash = _hash_line_windows(docs, window_size).groupBy("hash_1", "hash_2")
    first_occurrences = by_hash.agg(
        F.min(corpus_sort_key("position")).alias("first")
    ).select("first.*")
    positions_by_doc = first_occurrences.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list("position").alias("firsts")
    )

    duplicate_starts = F.array_except(
        F.sequence(F.lit(0), F.array_max("firsts")), "firsts"
    )
    duplicate_lines = F.flatten(
        F.transform(
            duplicate_starts, lambda start: F.sequence(start, start + (window_size - 1))
        )
    )
    return (
        positions_by_doc.filter(F.size("firsts") <= F.array_max("firsts"))
        .select(
            *DOC_KEY_COLUMNS,
            with_pushdown_barrier(
                covered=F.sort_array(F.array_distinct(duplicate_lines))
            ),
        )
        .select(*DOC_KEY_COLUMNS, positions_to_spans("covered").alias("spans"))
    )


def _cut(docs: DataFrame, window_size: int) -> DataFrame:
    if window_size < 1:
        raise ValueError("A window needs at least one line.")
    spans = checkpoint_to_parquet(
        _find_duplicate_spans(docs, window_size), "repeated-lines"
    )
    text = F.col("row.text")
    lines = F.col("lines")
    non_blank_indices = F.col("filled")
    line_indices = F.transform(lines, lambda _, i: i)

    def to_original_span(span: Column) -> Column:
        end = non_blank_indices[span["end"] - 1] + 1
        return F.struct(
            non_blank_indices[span["start"]].alias("start"), end.alias("end")
        )

    removed_indices = spans_to_positions("removed")
    remaining_text = F.array_join(
        F.transform(F.array_except(line_indices, removed_indices), lambda i: lines[i]),
        "\n",
    )
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return (
        join_on_doc_key(docs, spans)
        .select(
            "*",
            with_pushdown_barrier(
                lines=F.when(F.isnotnull("spans"), F.split(text, "\n"))
            ),
        )
        .select(
            "*",
            with_pushdown_barrier(
                filled=F.filter(
                    line_indices, lambda i: _trim_whitespace(lines[i]) != ""
                )
            ),
        )
        .withColumn(
            "removed", F.coalesce(F.transform("spans", to_original_span), F.array())
        )
        .select(
            "row",
            with_pushdown_barrier(text=F.coalesce(remaining_text, text)),
            F.coalesce(n_newlines + 1, F.lit(0)).cast("long").alias("n_lines"),
            F.size(removed_indices).cast("long").alias("n_removed"),
            "removed",
        )
    )
