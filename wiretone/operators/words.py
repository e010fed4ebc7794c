"""Text normalization, tokenization and word counts."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.functions import text
from wiretone.functions.columns import ColumnOrName, with_pushdown_barrier
from wiretone.functions.text import STOP_WORDS


def normalize_text(
    df: DataFrame, column: ColumnOrName, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `keep_cols` and `clean_text`: lower-case ASCII words of two or more letters."""
    return df.select(*keep_cols, text.clean_text(column).alias("clean_text"))


def tokenize(
    df: DataFrame, column: ColumnOrName, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cleaned token, with `keep_cols`, a 1-based `token_no` and `word`."""
    return explode_with_position(df, text.extract_tokens(column), keep_cols)


def explode_with_position(
    df: DataFrame, terms: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode the `terms` array into rows of `keep_cols`, a 1-based `token_no` and `word`."""
    exploded = df.select(*keep_cols, F.posexplode(terms).alias("position", "word"))
    return exploded.select(
        *keep_cols, (F.col("position").cast("long") + 1).alias("token_no"), "word"
    )


def remove_stop_words(
    tokens: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Drop rows whose `word` is a stop word (case-insensitive)."""
    return tokens.filter(~F.lower("word").isin([word.lower() for word in stop_words]))


def explode_words(
    df: DataFrame,
    column: ColumnOrName,
    keep_cols: Sequence[str] = (),
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return one row per `word` occurrence: `tokenize` plus `remove_stop_words`, minus positions."""
    tokens = df.select(
        *keep_cols, F.explode(text.extract_letter_runs(column)).alias("word")
    )
    return tokens.filter(text.is_word(F.col("word"), stop_words))


def count_words(
    df: DataFrame,
    column: ColumnOrName,
    keys: Sequence[str] = (),
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Build a frequency table with the `freq` of each `word`, grouped by `keys`."""
    occurrences = explode_words(df, column, keys, stop_words)
    return occurrences.groupBy(*keys, "word").agg(F.count("*").alias("freq"))


def document_frequencies(
    df: DataFrame, column: ColumnOrName, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count the rows containing each `word`, grouped by `keys`, into `output_col`."""
    doc_words = df.select(
        *keys, F.explode(F.array_distinct(text.extract_words(column))).alias("word")
    )
    return doc_words.groupBy(*keys, "word").agg(F.count("*").alias(output_col))


def with_value_counts(
    df: DataFrame, values: Column, keep_cols: Sequence[str], field_name: str
) -> DataFrame:
    """Return `keep_cols` and `tally`, an array of (`field_name`, `freq`) per distinct value.

    Each row's `values` array is sorted and run-length encoded, avoiding the shuffle of a `groupBy`.
    """
    sorted_values = F.col("_ordered")
    boundaries = F.col("_edges")

    def is_run_boundary(index: Column) -> Column:
        return ~F.get(sorted_values, index).eqNullSafe(F.get(sorted_values, index - 1))

    def encode_run(end: Column, index: Column) -> Column:
        length = (end - F.get(boundaries, index)).cast("long")
        return F.struct(
            F.get(sorted_values, end - 1).alias(field_name), length.alias("freq")
        )

    boundaries_expr = F.filter(
        F.sequence(F.lit(0), F.array_size(sorted_values)), is_run_boundary
    )
    runs = F.transform(F.slice(boundaries, 2, F.array_size(boundaries)), encode_run)
    return (
        df.select(*keep_cols, with_pushdown_barrier(_ordered=F.sort_array(values)))
        .select("*", with_pushdown_barrier(_edges=boundaries_expr))
        .select(*keep_cols, with_pushdown_barrier(tally=runs))
    )


def count_terms_per_row(
    df: DataFrame, terms: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols`, `word` and `freq` for each distinct element of each row's `terms`."""
    return with_value_counts(df, terms, keep_cols, "word").select(
        *keep_cols, F.inline("tally")
    )


def term_frequencies(
    df: DataFrame, column: ColumnOrName, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` and the `freq` of each `word` within each row's text."""
    return count_terms_per_row(df, text.extract_words(column), keep_cols)


def compare_counts(
    left: DataFrame, right: DataFrame, count_cols: tuple[str, str]
) -> DataFrame:
    """Return words whose counts differ between two `text` columns, with both in `count_cols`."""
    is_left = F.col("is_left")
    texts = left.select(F.lit(True).alias("is_left"), "text").union(
        right.select(F.lit(False), "text")
    )
    return (
        explode_words(texts, "text", ["is_left"])
        .groupBy("word")
        .agg(
            F.count_if(is_left).alias(count_cols[0]),
            F.count_if(~is_left).alias(count_cols[1]),
        )
        .filter(F.col(count_cols[0]) != F.col(count_cols[1]))
    )
