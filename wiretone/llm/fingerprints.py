"""Compact document fingerprints for estimating Jaccard similarity.

Implements one-permutation MinHash (Li, Owen and Zhang, 2012): each shingle is hashed once, the high
bits of the hash select a bin, and each bin keeps its minimum hash. An empty bin copies the first
non-empty bin in its own random probe sequence (optimal densification; Shrivastava, 2017). Only a
few low-order bits are stored per bin, and the estimator corrects for the resulting chance
collisions (b-bit MinHash; Li and König, 2010).

Uses only built-in, row-level Spark functions, so it needs no Python worker and no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.functions.columns import ColumnOrName, with_pushdown_barrier
from wiretone.llm.rows import text_or_empty

_WORD_BITS = 64
_RANDOM_PROBE_ATTEMPTS = 12


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of `n_bins` * `bits` bits over shingles of `shingle_words` words.

    Fingerprints are comparable only if computed with the same settings. With the defaults, each
    takes 128 bytes, and the similarity estimate has a standard error of about 0.035 or less,
    provided the texts are long enough to fill the bins.
    """

    shingle_words: int = 5
    n_bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("A shingle needs a word, and a bin 1, 2, 4, 8 or 16 bits.")
        if self.n_bins < _WORD_BITS or self.n_bins & (self.n_bins - 1):
            raise ValueError(
                "The number of bins must be a power of two, and at least 64."
            )

    def with_fingerprint(
        self, df: DataFrame, text_col: str = "text", name: str = "fingerprint"
    ) -> DataFrame:
        """Add column `name` with the fingerprint of `text_col`, packed as an array of 64-bit words.

        Text is lowercased and split on ASCII whitespace. A text shorter than one shingle is treated
        as a single shingle, so null, empty and blank texts share a fingerprint. The fingerprint
        depends only on the text. Long texts are never truncated, so each text and its tokens must
        fit in one task's memory. An existing `name` column is replaced and all other columns are
        preserved. Empty input yields empty output.
        """
        # Temporarily rename input columns by position to avoid collisions with intermediate ones.
        temp_cols = [f"kept_{i}" for i in range(len(df.columns))]
        fingerprinted_df = (
            df.select("*", text_or_empty(text_col))
            .toDF(*temp_cols, "text")
            .select(*temp_cols, with_pushdown_barrier(words=self._words()))
            .select(
                *temp_cols,
                with_pushdown_barrier(hashes=F.sort_array(self._shingle_hashes())),
            )
            .select(*temp_cols, with_pushdown_barrier(minima=self._minima()))
            .select(*temp_cols, "minima", with_pushdown_barrier(bins=self._bins()))
            .select(*temp_cols, with_pushdown_barrier(packed=self._packed()))
        )
        output_to_source = dict(zip(df.columns, temp_cols)) | {name: "packed"}
        return fingerprinted_df.select(*output_to_source.values()).toDF(
            *output_to_source
        )

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints; null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            diff_bits = folded = left_word.bitwiseXOR(right_word)
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftrightunsigned(diff_bits, shift))
            return F.bit_count(
                folded if self.bits == 1 else folded.bitwiseAND(low_bit_mask)
            )

        n_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        # Bins with different minima still collide with probability 1 / 2 ** bits.
        estimate = 1 - n_mismatches / (self.n_bins * (1 - 0.5**self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def _words(self) -> Column:
        normalized = F.lower("text")
        for whitespace in "\t\n\x0b\f\r":
            normalized = F.replace(normalized, F.lit(whitespace), F.lit(" "))
        return F.array_remove(F.split(normalized, " "), "")

    def _shingle_hashes(self) -> Column:
        # xxhash64 skips the nulls that get() returns past the end of a short text.
        word_exprs = ", ".join(
            f"get(words, at + {i})" for i in range(self.shingle_words)
        )
        last_start = f"greatest(size(words) - {self.shingle_words}, 0)"
        return F.expr(
            f"transform(sequence(0, {last_start}), at -> xxhash64({word_exprs}))"
        )

    def _bin(self, hash_expr: str) -> str:
        shift = _WORD_BITS + 1 - self.n_bins.bit_length()
        return f"(int({hash_expr} >> {shift}) + {self.n_bins // 2})"

    def _minima(self) -> Column:
        """Return the minimum hash of each non-empty bin, which is its first in sorted order."""
        is_bin_start = f"at = 0 OR {self._bin('value')} > {self._bin('hashes[at - 1]')}"
        return F.expr(f"filter(hashes, (value, at) -> {is_bin_start})")

    def _bins(self) -> Column:
        """Return the minima indexed by bin, padded with nulls for the empty bins before each."""
        n_empty = (
            f"{self._bin('value')} - nvl({self._bin('get(minima, at - 1)')} + 1, 0)"
        )
        padded = f"concat(array_repeat(bigint(NULL), {n_empty}), array(value))"
        return F.expr(f"flatten(transform(minima, (value, at) -> {padded}))")

    def _densified(self, bin_index: str) -> str:
        """Return SQL for a bin's minimum or, if it is empty, that of the first non-empty bin probed.

        After a fixed number of failed probes, the non-empty bins are ranked by hash instead. This
        selects each with the same probability as further probing, uses the same order for every
        text, and is guaranteed to terminate.
        """
        probes = (
            f"get(bins, hash({bin_index}, {attempt}) & {self.n_bins - 1})"
            for attempt in range(_RANDOM_PROBE_ATTEMPTS)
        )
        rank = f"hash({self._bin('value')}, {bin_index}, -1) & {-self.n_bins} | {self._bin('value')}"
        fallback = (
            f"bins[array_min(transform(minima, value -> {rank})) & {self.n_bins - 1}]"
        )
        return f"coalesce(get(bins, {bin_index}), {', '.join(probes)}, {fallback})"

    def _packed(self) -> Column:
        # Salt with the bin index so that bins copying the same minimum collide independently.
        low_bits = f"xxhash64({self._densified('bin_no')}, bin_no) & {2**self.bits - 1}"
        bins_per_word = _WORD_BITS // self.bits
        word = (
            f"aggregate(sequence(start, start + {bins_per_word - 1}), 0L, "
            f"(word, bin_no) -> shiftleft(word, {self.bits}) | ({low_bits}))"
        )
        return F.expr(
            f"transform(sequence(0, {self.n_bins - 1}, {bins_per_word}), start -> {word})"
        )


def to_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a fixed-length hex string."""
    hex_words = F.transform(
        fingerprint, lambda word: F.lpad(F.hex(word), _WORD_BITS // 4, "0")
    )
    return F.lower(F.array_join(hex_words, ""))
