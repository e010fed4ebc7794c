"""Join helpers that check table size before broadcasting and mitigate skew from hot keys."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

from wiretone.workspace import cached_by_key, checkpoint

BROADCAST_BYTES = 48 << 20

_FIELD_BYTES = 12
_LONGEST_COMMON_WORD = 64
_HOT_KEYS = 10_000
_ROWS_PER_SALT = 64
_MOST_SALTS = 8192


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size = F.lit(_FIELD_BYTES * len(rows.columns)).cast("long")
    for field in rows.schema:
        if not isinstance(field.dataType, (NumericType, DateType, TimestampType)):
            size += F.coalesce(
                F.octet_length(rows[field.name].cast("string")), F.lit(0)
            )
    return size


def _fits(rows: DataFrame, limit: int) -> bool:
    return (rows.agg(F.sum(_estimate_row_bytes(rows))).first()[0] or 0) <= limit


def is_broadcastable(rows: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Return whether `rows` is small enough to broadcast, for callers with their own fallback."""
    return _fits(rows, limit)


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if `rows` fits in `limit` bytes; otherwise leave it for a shuffle join.

    The size check triggers a job, so pass a DataFrame that is checkpointed or cheap to compute.
    """
    return F.broadcast(rows) if _fits(rows, limit) else rows


def with_hash_join_hint(rows: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast join if `rows` is small enough, otherwise a shuffle hash join.

    Use on the narrow side of a join to avoid sorting the wide side.
    """
    return rows.hint("broadcast" if _fits(rows, limit) else "shuffle_hash")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join on `keys`, salting hot keys to handle arbitrary skew in `rows`.

    Rows with one of the 10,000 most frequent keys are salted by a hash of their `spread_by`
    columns, and the matching rows of `table` are replicated for each salt. Any other key accounts
    for less than 1/10,000 of the rows. Hot key hashes are inlined in the query as literal sets.

    Counting keys triggers a job over `rows`. Pass `counted` to count a cheaper DataFrame with the
    same keys instead.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = (
        (rows if counted is None else counted).groupBy(key_hash.alias("_key")).count()
    )
    hot_keys = key_counts.filter(F.col("count") > _ROWS_PER_SALT).orderBy(
        F.desc("count"), "_key"
    )
    hashes_by_salt_count = defaultdict(list)
    for key, count in hot_keys.take(_HOT_KEYS):
        power_of_four = 4 ** math.ceil(math.log(count / _ROWS_PER_SALT, 4))
        hashes_by_salt_count[min(power_of_four, _MOST_SALTS)].append(f"{key}L")
    if not hashes_by_salt_count:
        return rows.join(table, list(keys), how)
    cases = (
        f"WHEN _key IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_salt_count.items()
    )
    n_salts = F.expr(f"CASE {' '.join(cases)} ELSE 1L END")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = df.withColumn("_key", key_hash).withColumn("_salts", n_salts)
        return with_salt_count.withColumn("_salt", salt).drop("_key", "_salts")

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*spread_by), "_salts"))
    replicated_table = add_salt(
        table, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted_rows.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    limit: int = BROADCAST_BYTES,
) -> DataFrame:
    """Use a broadcast join if `table` fits in `limit` bytes, otherwise a `salted_join`."""
    if _fits(table, limit):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, spread_by, how)


class WordJoin:
    """A skew-aware inner join of word occurrences to a table with one row per word.

    A plain shuffle join would send every occurrence of a common word to one task. A vocabulary
    that fits in `limit` bytes is broadcast in full. Otherwise only the common words are broadcast:
    those with at least 1/k of all occurrences, of which there are at most k. The remaining words
    have no hot keys and use a shuffle join.

    `count_col` is the `vocabulary` column holding each word's occurrence count. The vocabulary is
    sized once, so an iterative job can join new values for the same words without sizing it again.
    """

    def __init__(
        self, vocabulary: DataFrame, count_col: str, limit: int = BROADCAST_BYTES
    ):
        n_bytes, total_count = vocabulary.agg(
            F.sum(_estimate_row_bytes(vocabulary)), F.sum(count_col)
        ).first()
        self.fits = (n_bytes or 0) <= limit
        max_row_bytes = _LONGEST_COMMON_WORD + _FIELD_BYTES * len(vocabulary.columns)
        min_count = (total_count or 0) / max(limit // max_row_bytes, 1)
        is_short = F.octet_length("word") <= _LONGEST_COMMON_WORD
        self._is_common = (F.col(count_col) >= min_count) & is_short
        self._common_words = F.broadcast(
            vocabulary.filter(self._is_common).select("word")
        )

    def __call__(self, occurrences: DataFrame, table: DataFrame) -> DataFrame:
        """Join on `word`. `table` holds the vocabulary's words, count column and numeric values."""
        if self.fits:
            return occurrences.join(F.broadcast(table), "word")
        common = F.broadcast(table.filter(self._is_common))
        rare = table.filter(~self._is_common).hint("merge")
        rare_joined = occurrences.join(common, "word", "left_anti").join(rare, "word")
        return occurrences.join(common, "word").unionByName(rare_joined)

    @contextmanager
    def prepared(
        self, occurrences: DataFrame
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that joins `occurrences` to successive tables without reshuffling them.

        Occurrences of common words are never shuffled; those of rare words are partitioned by word
        once.
        """
        if self.fits:
            yield lambda table: self(occurrences, table)
            return
        common_occurrences = checkpoint(
            occurrences.join(self._common_words, "word", "left_semi")
        )
        rare_occurrences = occurrences.join(self._common_words, "word", "left_anti")
        with cached_by_key(rare_occurrences, "word") as cached_rare:

            def join(table: DataFrame) -> DataFrame:
                common_joined = common_occurrences.join(
                    F.broadcast(table.filter(self._is_common)), "word"
                )
                rare_joined = cached_rare.join(
                    table.filter(~self._is_common).hint("merge"), "word"
                )
                return common_joined.unionByName(rare_joined)

            yield join
