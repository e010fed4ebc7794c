"""Tokenizers and other plain-text column expressions.

Word statistics use `extract_tokens` and `extract_words`, which split on spaces only, so words
separated by a line break are concatenated. Sentiment scoring uses `headline_tokens` and
`tone_tokens`, which split on all ASCII whitespace and keep stop words and single letters.
"""

from collections.abc import Collection
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from wiretone.functions.columns import ColumnOrName, as_column

# Default English stop words excluded from word statistics.
STOP_WORDS = tuple("""
    a an and are as at be but by for if in into is it no not of on or such that the
    their then there these they this to was will with
    """.split())

# Matches any character above U+0020 (space). Text with no such character is considered blank.
_NON_BLANK_PATTERN = r"[^\x00-\x20]"
_WHITESPACE = r" \t\n\x0b\f\r"

# Character classes are enumerated: the JVM matches an explicit list with one table lookup, whereas
# ranges such as a-zA-Z become chained predicates that are up to ten times slower on many cores.
_NOT_LETTER_OR_SPACE = f"[^{ascii_letters} ]+"
_NOT_LOWER_OR_WHITESPACE = f"[^{ascii_lowercase}{_WHITESPACE}]+"
_WHITESPACE_RUN = f"[{_WHITESPACE}]+"
_TICKER_PATTERN = f"&lt;([{ascii_uppercase}{digits}.]+)>"


def trim_blank(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces and control characters (U+0000 to U+0020)."""
    return F.regexp_extract(
        text, f"(?s){_NON_BLANK_PATTERN}(?:.*{_NON_BLANK_PATTERN})?", 0
    )


def is_non_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-blank character; null for null input."""
    return as_column(text).rlike(_NON_BLANK_PATTERN)


def decode_utf8(raw_bytes: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(as_column(raw_bytes).cast("string"))


def normalize_line_endings(text: ColumnOrName) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )


def remove_line_breaks(text: ColumnOrName) -> Column:
    """Remove CR, LF, U+0085, U+2028 and U+2029 without inserting a separator."""
    without_latin1_breaks = F.regexp_replace(text, r"[\r\n\x85]", "")
    return F.replace(F.replace(without_latin1_breaks, F.lit("\u2028")), F.lit("\u2029"))


def split_literal(text: ColumnOrName, delimiter: str, limit: int = -1) -> Column:
    """Split the text on a literal `delimiter`, into at most `limit` parts if it is positive."""
    return F.split(text, rf"\Q{delimiter}\E", limit)


def substring_before(text: ColumnOrName, delimiter: str) -> Column:
    """Return the substring before the first `delimiter`, or null if it is not found."""
    return F.try_element_at(split_literal(text, delimiter, 2), F.lit(-2))


def substring_after(text: ColumnOrName, delimiter: str) -> Column:
    """Return the substring after the first `delimiter`, or null if it is not found."""
    return F.get(split_literal(text, delimiter, 2), 1)


def count_occurrences(text: ColumnOrName, substring: str) -> Column:
    """Count non-overlapping occurrences of a literal `substring` in the text."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("long")


def extract_letter_runs(text: ColumnOrName) -> Column:
    """Remove `&lt;`, keep only ASCII letters and spaces, then lowercase and split on spaces."""
    cleaned = F.regexp_replace(F.replace(text, F.lit("&lt;")), _NOT_LETTER_OR_SPACE, "")
    return F.split(F.lower(cleaned), " ")


def is_token(run: Column) -> Column:
    """Check whether a run of letters meets the minimum token length of two."""
    return F.octet_length(run) > 1


def is_word(run: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Check whether a run of lowercase letters is a token and not a stop word."""
    return is_token(run) & ~run.isin([word.lower() for word in stop_words])


def extract_tokens(text: ColumnOrName) -> Column:
    """Extract lowercase ASCII tokens of two or more letters, in order, including stop words."""
    return F.filter(extract_letter_runs(text), is_token)


def extract_words(
    text: ColumnOrName, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Extract tokens in order, excluding stop words."""
    return F.filter(extract_letter_runs(text), lambda run: is_word(run, stop_words))


def clean_text(text: ColumnOrName) -> Column:
    """Normalize the text by joining its tokens with single spaces. This is idempotent."""
    return F.array_join(extract_tokens(text), " ")


def headline_tokens(title: ColumnOrName) -> Column:
    """Lowercase and split on whitespace, keeping only a-z; tokens without letters become ""."""
    normalized = F.regexp_replace(F.lower(trim_blank(title)), _WHITESPACE_RUN, " ")
    return F.split(F.regexp_replace(normalized, _NOT_LOWER_OR_WHITESPACE, ""), " ")


def tone_tokens(text: ColumnOrName) -> Column:
    """Return the non-empty `headline_tokens`, which are the ones that can match a lexicon entry."""
    cleaned = F.regexp_replace(F.lower(text), _NOT_LOWER_OR_WHITESPACE, "")
    return F.array_remove(F.split(cleaned, _WHITESPACE_RUN), "")


def is_matchable(entry: ColumnOrName) -> Column:
    """Check whether a lexicon entry consists only of a-z, so it can match `tone_tokens` output."""
    return as_column(entry).rlike(rf"\A[{ascii_lowercase}]+\z")


def tickers(title: ColumnOrName) -> Column:
    """Extract the distinct ticker symbols written as `&lt;CODE>`."""
    return F.array_distinct(F.regexp_extract_all(title, F.lit(_TICKER_PATTERN), 1))
