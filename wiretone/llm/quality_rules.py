"""Quality rules with calibrated cutoffs that bound the false rejection rate on good documents.

Two fixed base rules reject very short and very repetitive texts. Each additional rule computes a
ratio, such as the fraction of characters that are symbols, and rejects texts above a cutoff.

`calibrate` selects per-stratum cutoffs from a labelled holdout set that is not used for any other
fitting. It follows Learn then Test (Angelopoulos et al., 2021): a cutoff is certified if an exact
binomial test on the good documents shows that it stays within its share of the risk budget.
Cutoffs are tested in fixed sequences, most lenient first, so the significance levels need a
Bonferroni correction only across strata and sequences. Each rule gets its own sequence if there are
enough labels. Otherwise the last rules, or all of them, share one and are tested as a single rule.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.functions.columns import ColumnOrName, with_pushdown_barrier
from wiretone.llm.arrays import (
    offsets_to_segment_ids,
    run_offsets,
    sliced_udf,
    make_struct_array,
    to_bytes,
)
from wiretone.llm.labels import join_quality_labels
from wiretone.llm.rows import doc_key_columns, text_or_empty
from wiretone.llm.words import (
    PRESERVE_CASE_TABLE,
    HashedWords,
    ngram_hashes,
    ngram_starts,
    tokenize_and_hash,
)
from wiretone.operators.joins import broadcast_or_salted_join
from wiretone.workspace import checkpoint_to_parquet

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

# The (numerator, denominator) signals of each rule's ratio. The most useful rule comes first.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Ratios and cutoffs are expressed in thousandths, so a cutoff of `SCALE` rejects nothing.
SCALE = 1000

_CUTOFF_SCHEMA = (
    "stratum string, rule string, cutoff long, risk double, n_good long, "
    "n_good_rejected long, n_bad_rejected long"
)
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))


def compute_signals(text: ColumnOrName) -> Column:
    """Compute a struct of `SIGNALS` for a non-null text column.

    Words are split on ASCII whitespace. `word_chars` counts their code points and `n_capitals`
    counts the letters A to Z. `n_lines` counts non-blank lines, and `n_dup_lines` counts those that
    duplicate an earlier line. `n_repeat_words` counts the words covered by any word trigram that
    occurs more than once in the text.
    """
    return sliced_udf(
        _compute_batch_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )(text)


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.9,
) -> DataFrame:
    """Return a checkpointed table of the `cutoff` per `stratum` and `rule`, with supporting counts.

    With probability `confidence`, simultaneously across all strata, the combined rules reject at
    most `max_false_rejection` of the good documents that pass the base rules, provided the labelled
    documents are a random sample. Each rule uses the certified cutoff with the fewest errors on the
    labels, so the actual false rejection rate is usually far below that bound.

    A stratum gets a row for every rule, or no rows if it has too few good labels for any test.
    Rules that share a sequence also share their `risk` budget. Null is treated as its own stratum.
    Duplicate rows are counted once.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("The risk and the confidence must lie between 0 and 1.")
    texts = docs.select(*doc_key_columns(), text_or_empty(), _stratum_column(stratum))
    with_signals = join_quality_labels(texts, labels).select(
        "*", with_pushdown_barrier(signals=compute_signals("text"))
    )
    holdout = with_signals.drop("text").distinct().filter(~_fails_base_rules())
    rule_ratios = [
        F.struct(F.lit(rule).alias("rule"), _scaled_rule_ratio(rule).alias("level"))
        for rule in RULES
    ]
    # Attribute each bad document to the rule with the highest ratio.
    max_ratio = F.greatest(*map(_scaled_rule_ratio, RULES)).alias("highest")
    is_bad = ~F.col("is_good")
    n_attributed = F.count_if(is_bad & (F.col("level") == F.col("highest"))).alias(
        "n_blamed"
    )
    histogram = checkpoint_to_parquet(
        holdout.select("stratum", "is_good", max_ratio, F.inline(F.array(*rule_ratios)))
        .groupBy("stratum", "rule", "level")
        .agg(
            F.count_if("is_good").alias("n_good"),
            F.count_if(is_bad).alias("n_bad"),
            n_attributed,
        ),
        "rule-levels",
    )
    alpha = (1 - confidence) / max(histogram.select("stratum").distinct().count(), 1)

    def calibrate_stratum(counts: pa.Table) -> pa.Table:
        return _choose_cutoffs(counts, max_false_rejection, alpha)

    return checkpoint_to_parquet(
        histogram.groupBy("stratum").applyInArrow(calibrate_stratum, _CUTOFF_SCHEMA),
        "cutoffs",
    )


def evaluate_rules(
    docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Return `doc_id`, the `SIGNALS`, `base_failed`, `failed_rules` and `kept` for each row.

    A null or empty text has no words and fails the base rules. Only the base rules apply in a
    stratum without cutoffs. Each row is evaluated independently, regardless of its id. Other
    columns are ignored, and empty input produces empty output.
    Long texts are never truncated; each must fit in one task's memory with its working arrays.
    """
    results = _with_rule_results(docs, cutoffs, stratum)
    return results.select(
        "row.doc_id", "signals.*", "base_failed", "failed_rules", "kept"
    )


def drop_rejected(
    docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Return the rows that pass `evaluate_rules`, preserving all columns."""
    return _with_rule_results(docs, cutoffs, stratum).filter("kept").select("row.*")


def max_allowed_errors(n: int, risk: float, alpha: float) -> int:
    """Return the maximum number of errors in `n` trials that certifies an error rate below `risk`.

    This is the largest k such that P(X <= k) <= `alpha` for X ~ Binomial(n, risk), or -1 if there
    is no such k.
    """
    k = np.arange(min(math.ceil(n * risk), n))
    log_pmf_ratios = np.log((n - k) / (k + 1)) + math.log(risk / (1 - risk))
    log_pmf = n * math.log1p(-risk) + np.concatenate([[0], np.cumsum(log_pmf_ratios)])
    return int((np.logaddexp.accumulate(log_pmf) <= math.log(alpha)).sum()) - 1


def _stratum_column(name: str) -> Column:
    return F.col(name).cast("string").alias("stratum")


def _fails_base_rules() -> Column:
    n_words = F.col("signals.n_words")
    n_repeated = F.col("signals.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def _scaled_rule_ratio(rule: str) -> Column:
    numerator, denominator = (F.col("signals")[name] for name in RULES[rule])
    return F.ceil(SCALE * numerator / F.greatest(denominator, F.lit(1)))


def _with_rule_results(docs: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    # Wrap the stratum in a struct to make the join null-safe.
    join_key = F.struct("stratum").alias("key")
    cutoff_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", "cutoff"))
    ).alias("cutoffs")
    keyed_docs = docs.select(
        F.struct("*").alias("row"), _stratum_column(stratum)
    ).select("row", join_key)
    joined = broadcast_or_salted_join(
        keyed_docs,
        cutoffs.groupBy(join_key).agg(cutoff_by_rule),
        ["key"],
        ["row.doc_id", "row.text"],
        "left",
    )
    violations = (
        F.when(_scaled_rule_ratio(rule) > F.col("cutoffs")[rule], rule)
        for rule in RULES
    )
    return (
        joined.select(
            "row",
            "cutoffs",
            with_pushdown_barrier(signals=compute_signals(text_or_empty("row.text"))),
        )
        .withColumn("base_failed", _fails_base_rules())
        .withColumn("failed_rules", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def _choose_cutoffs(counts: pa.Table, risk: float, alpha: float) -> pa.Table:
    """Select the cutoffs for one stratum from a histogram of at most `SCALE + 1` bins per rule."""
    good_hist, bad_hist, attributed_hist = np.zeros(
        (3, len(RULES), SCALE + 1), np.int64
    )
    rule_indices = [list(RULES).index(rule) for rule in counts["rule"].to_pylist()]
    bins = rule_indices, counts["level"].to_numpy()
    good_hist[bins], bad_hist[bins] = (
        counts["n_good"].to_numpy(),
        counts["n_bad"].to_numpy(),
    )
    attributed_hist[bins] = counts["n_blamed"].to_numpy()
    n_good = int(good_hist[0].sum())
    good_rejected = n_good - good_hist.cumsum(axis=1)
    bad_rejected = bad_hist[0].sum() - bad_hist.cumsum(axis=1)

    # The number of sequences depends only on the label count, so choosing it keeps the tests valid.
    error_budgets = [
        max_allowed_errors(n_good, risk / n, alpha / n)
        for n in range(1, len(RULES) + 1)
    ]
    n_sequences = sum(budget >= 0 for budget in error_budgets)
    min_cutoffs = []
    for sequence_idx in range(n_sequences):
        rule_slice = slice(
            sequence_idx, sequence_idx + 1 if sequence_idx + 1 < n_sequences else None
        )
        min_cutoffs.extend(
            _certify_cutoffs(
                good_rejected[rule_slice],
                attributed_hist[rule_slice],
                error_budgets[n_sequences - 1],
            )
        )

    n_rules = len(min_cutoffs)
    cutoffs = np.zeros(n_rules, np.int64)
    for rule_idx, min_cutoff in enumerate(min_cutoffs):
        gains = (bad_rejected - good_rejected)[rule_idx, min_cutoff:]
        best_cutoffs = min_cutoff + np.flatnonzero(gains == gains.max())
        cutoffs[rule_idx] = (
            best_cutoffs[len(best_cutoffs) // 2] if gains.max() > 0 else SCALE
        )
    selected_bins = np.arange(n_rules), cutoffs
    return pa.table(
        {
            "stratum": pa.repeat(counts["stratum"][0], n_rules),
            "rule": pa.array(list(RULES)[:n_rules], pa.string()),
            "cutoff": cutoffs,
            "risk": np.full(n_rules, risk / max(n_sequences, 1)),
            "n_good": np.full(n_rules, n_good),
            "n_good_rejected": good_rejected[selected_bins],
            "n_bad_rejected": bad_rejected[selected_bins],
        }
    )


def _certify_cutoffs(
    good_rejected: np.ndarray, attributed_hist: np.ndarray, error_budget: int
) -> np.ndarray:
    """Return the strictest cutoffs that one test sequence jointly certifies for the given rules.

    Each step decrements the cutoff of the rule with the largest product of its cutoff and the
    number of attributed bad documents it still accepts. The order must not depend on the good
    documents. They only determine where the sequence stops: before the total number of false
    rejections across the rules exceeds `error_budget`.
    """
    rule_indices, cutoffs = np.indices((len(attributed_hist), SCALE))
    bad_accepted = attributed_hist.cumsum(axis=1)[:, 1:]
    has_attributed_docs = attributed_hist.any(axis=1)[rule_indices]
    order = np.lexsort(
        [key.ravel() for key in (cutoffs, has_attributed_docs, cutoffs * bad_accepted)]
    )[::-1]
    n_rejected = np.cumsum(-np.diff(good_rejected).ravel()[order])
    return SCALE - np.bincount(
        rule_indices.ravel()[order[n_rejected <= error_budget]],
        minlength=len(attributed_hist),
    )


def _compute_batch_signals(texts: pa.Array) -> pa.Array:
    data, offsets = to_bytes(texts)
    words = tokenize_and_hash(texts, PRESERVE_CASE_TABLE)
    word_bytes = np.diff(to_bytes(words.spellings)[1][words.offsets])
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return make_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=word_bytes - _count_per_segment((data & 0xC0) == 0x80, offsets),
        n_symbols=_count_per_segment(
            np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool), offsets
        ),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        n_repeat_words=_count_per_segment(_repeated_window_mask(words), words.offsets),
        n_lines=np.array([len(lines) for lines in lines_per_text]),
        n_capitals=_count_per_segment((data >= ord("A")) & (data <= ord("Z")), offsets),
    )


def _count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _repeated_window_mask(words: HashedWords) -> np.ndarray:
    text_indices = offsets_to_segment_ids(words.offsets)
    starts = ngram_starts(text_indices, REPEAT_WINDOW)
    # Add the text index to each hash so that identical n-grams in different texts do not match.
    ngram_keys = ngram_hashes(words.hashes, REPEAT_WINDOW)[starts] + text_indices[
        starts
    ].view(np.uint64)
    order = np.argsort(ngram_keys)
    counts = np.diff(run_offsets(ngram_keys[order]))
    repeated_starts = starts[order[np.repeat(counts > 1, counts)]]
    mask = np.zeros(len(text_indices), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
