"""Lexicon-based sentiment scoring: each positive token adds 1 and each negative token adds -1.

The standalone functions expose each intermediate step as a DataFrame, which helps explain a score.
`Scorer` computes the same result per row in a single step, and is what the jobs use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.functions import text
from wiretone.functions.columns import with_pushdown_barrier, digest
from wiretone.functions.tone import format_matched_words, polarity
from wiretone.operators.joins import broadcast_or_salted_join, salted_join
from wiretone.operators.words import count_terms_per_row, explode_with_position
from wiretone.workspace import checkpoint

NEGATION_WORDS = ("not", "no")

MAX_INLINE_WORDS = 50_000
_MAX_INLINE_WORD_BYTES = 100


def filter_nonblank_headlines(df: DataFrame, column: str = "title") -> DataFrame:
    """Return rows whose title is neither null nor blank."""
    return df.filter(text.is_non_blank(column))


def tokenize_headlines(
    df: DataFrame, column: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per token, with a 1-based `token_no` and its letters, if any, as `word`."""
    return explode_with_position(
        filter_nonblank_headlines(df, column), text.headline_tokens(column), keep_cols
    )


def bag_of_words(df: DataFrame, column: str, keep_cols: Sequence[str]) -> DataFrame:
    """Count each `word` per headline as `freq`. Tokens with no letters become the empty string."""
    return count_terms_per_row(
        filter_nonblank_headlines(df, column), text.headline_tokens(column), keep_cols
    )


def bag_as_map(word_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate a bag of words into one row per headline, with a word-to-count map in `bag`."""
    entries = F.sort_array(F.collect_list(F.struct("word", "freq")))
    return word_counts.groupBy(*keys).agg(F.map_from_entries(entries).alias("bag"))


def match_lexicon(word_counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add each word's `weight`, or null if it is not in the lexicon."""
    weights = checkpoint(lexicon.filter(F.col("word") != ""))
    matches = broadcast_or_salted_join(
        word_counts, weights, ["word"], word_counts.columns, "left"
    )
    return matches.select(*word_counts.columns, "weight")


def sentiment_score(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each headline's `score` as positive minus negative word occurrences."""
    score = F.coalesce(F.sum(F.col("freq") * F.col("weight")), F.lit(0))
    return matches.groupBy(*keys).agg(score.alias("score"))


def matched_words(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Format each headline's lexicon words as the string `matched`, empty if there are none."""
    hits = F.collect_list(F.when(F.col("weight").isNotNull(), F.col("word")))
    return matches.groupBy(*keys).agg(format_matched_words(hits).alias("matched"))


def label_polarity(df: DataFrame, column: str = "score") -> DataFrame:
    """Add a `polarity` label derived from the score in `column`."""
    return df.withColumn("polarity", polarity(column))


def score_as_of(
    headlines: DataFrame, lexicon_history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each title's point-in-time `score` using the weights valid at its `published_at`."""
    published_at = F.col("published_at")
    token = F.explode_outer(text.tone_tokens("title"))
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= published_at)
    not_expired = F.col("valid_until").isNull() | (published_at < F.col("valid_until"))
    tokens = headlines.select(*keys, published_at, token.alias("word"))
    matches = broadcast_or_salted_join(
        tokens, checkpoint(lexicon_history), ["word"], keys, "left"
    )
    return sentiment_score(
        matches.withColumn("freq", F.when(has_started & not_expired, 1)), keys
    )


class Scorer:
    """Scores texts against a lexicon of `word` and `weight` (1 or -1, one row per word).

    A lexicon of up to `inline_words` short words is inlined into the query as two constant hash
    sets, so scoring needs no shuffle or join. A larger one is joined to the tokens of the
    deduplicated texts.
    """

    def __init__(self, lexicon: DataFrame, inline_words: int = MAX_INLINE_WORDS):
        self.lexicon = lexicon
        short_word = F.when(
            F.octet_length("word") <= _MAX_INLINE_WORD_BYTES, F.col("word")
        )
        matchable = lexicon.filter(text.is_matchable("word")).select(
            short_word, "weight"
        )
        entries = matchable.take(inline_words + 1)
        can_inline = len(entries) <= inline_words and all(
            word is not None for word, _ in entries
        )
        self._inline_weights = dict(entries) if can_inline else None

    def with_hits(self, df: DataFrame, column: str) -> DataFrame:
        """Add the text's `tokens` and its `positive` and `negative` lexicon matches."""
        tokenized = df.select(
            "*", with_pushdown_barrier(tokens=text.tone_tokens(column))
        )
        if self._inline_weights is None:
            return self._join_hits(tokenized, column)
        hits = with_pushdown_barrier(
            positive=self._inline_hits(1), negative=self._inline_hits(-1)
        )
        return tokenized.select("*", hits)

    def score(self, df: DataFrame, column: str, output_col: str = "score") -> DataFrame:
        """Add the text's score as `output_col`. The score is null if the text is null."""
        return self.with_hits(df, column).select(
            *df.columns, net_hit_score().alias(output_col)
        )

    def explain(self, df: DataFrame, column: str) -> DataFrame:
        """Add the text's `matched` words, `score` and `polarity`."""
        matched = format_matched_words(F.concat("positive", "negative")).alias(
            "matched"
        )
        hits = self.with_hits(df, column)
        return label_polarity(
            hits.select(*df.columns, matched, net_hit_score().alias("score"))
        )

    def _inline_hits(self, weight: int) -> Column:
        # The words contain only a-z, so they need no escaping. Building a single SQL expression
        # avoids one JVM call per word.
        words = sorted(
            word
            for word, word_weight in self._inline_weights.items()
            if word_weight == weight
        )
        in_list = "', '".join(words)
        return F.expr(f"filter(tokens, token -> token IN ('{in_list}'))")

    def _join_hits(self, tokenized: DataFrame, column: str) -> DataFrame:
        keyed = tokenized.withColumn("_text_id", digest(column))
        weight, word = F.col("weight"), F.col("word")
        distinct_texts = checkpoint(keyed.select("_text_id", "tokens").distinct())
        words = distinct_texts.select("_text_id", F.explode("tokens").alias("word"))
        hits = (
            broadcast_or_salted_join(
                words, checkpoint(self.lexicon), ["word"], ["_text_id"]
            )
            .groupBy("_text_id")
            .agg(
                F.collect_list(F.when(weight > 0, word)).alias("positive"),
                F.collect_list(F.when(weight < 0, word)).alias("negative"),
            )
        )
        no_hits = F.slice("tokens", 1, 0)
        joined = salted_join(
            keyed, checkpoint(hits), ["_text_id"], tokenized.columns, "left"
        )
        return joined.select(
            *tokenized.columns,
            F.coalesce("positive", no_hits).alias("positive"),
            F.coalesce("negative", no_hits).alias("negative"),
        )


def net_hit_score() -> Column:
    """Return the positive minus negative hit count for rows produced by `Scorer.with_hits`."""
    return (F.array_size("positive") - F.array_size("negative")).cast("long")


def negation_aware_score(
    negators: Sequence[str] = NEGATION_WORDS, window_size: int = 2
) -> Column:
    """Like `net_hit_score`, but invert hits with a negator in the previous `window_size` tokens."""

    def is_negated(_token: Column, index: Column) -> Column:
        preceding_tokens = F.array(
            *(F.get("tokens", index - offset) for offset in range(1, window_size + 1))
        )
        return F.arrays_overlap(preceding_tokens, F.lit(list(negators)))

    def add_weight(acc: Column, token: Column) -> Column:
        positive_hit = F.array_contains("positive", token).cast("int")
        return acc + positive_hit - F.array_contains("negative", token).cast("int")

    return net_hit_score() - 2 * F.aggregate(
        F.filter("tokens", is_negated), F.lit(0), add_weight
    )
