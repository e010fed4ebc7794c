"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the word n-gram with the lowest hash in
each sliding window. Two texts that share a full window therefore share that fingerprint, at the
same offset within the window. Documents are joined to benchmark items on fingerprint, and each
candidate is extended in both directions by comparing the actual words. No shared window is missed,
and hash collisions cannot cause false positives.

A fingerprint shared by many items, such as one from boilerplate, would pair each of those items
with every document that contains it. Such hot keys get a secondary join key, the hash of each full
window around the fingerprint, so they only join to windows that actually match.

A fixed-size Bloom filter of the item fingerprints discards nearly all document fingerprints before
the join. Neither the corpus nor the benchmark has to fit on a single machine.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.functions.columns import with_pushdown_barrier, digest
from wiretone.llm.arrays import (
    from_values,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sliced_udf,
    make_struct_array,
)
from wiretone.llm.rows import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    spans_to_positions,
    positions_to_spans,
    text_or_empty,
    exclude_documents,
)
from wiretone.llm.words import (
    STRIP_PUNCTUATION_TABLE,
    ngram_hashes,
    ngram_starts,
    tokenize_and_hash,
)
from wiretone.operators.joins import broadcast_or_salted_join
from wiretone.workspace import checkpoint_to_parquet

WINDOW_WORDS = 10
GRAM_WORDS = 5

# A fingerprint that occurs in more than this many distinct benchmark passages is a hot key.
FEW_PASSAGES = 4

# Number of 64-bit cells in the Bloom filter (16 MB). Each fingerprint sets three bits in one cell.
_FILTER_CELLS = 1 << 21
_FILTER_SHIFTS = (21, 27, 33)

_SKETCH_SCHEMA = (
    "n_words long, marks array<struct<fingerprint: long, window: long, position: long, "
    "onward: array<string>, backward: array<string>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    ngram_size: int = GRAM_WORDS,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, the matched `item_ids` and their `spans` for each row.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased.
    An item's windows are all its runs of `window` words; a shorter item is a single window. A word
    counts as a hit if it falls within any occurrence of a window. `spans` are the merged runs of
    hits, as zero-based [`start`, `end`) ranges. `ngram_size` affects performance, not the result.

    Null or empty text has no words, so such an item matches nothing. An item with a null id still
    matches words but is not listed; duplicate items are listed once. Every row gets a result,
    regardless of id. Other columns are ignored, empty input gives empty output, and an empty
    benchmark matches nothing.
    A very long text is never split, so it must fit in one task along with its intermediate arrays.
    """
    sketches, matches, passage_items = _find_matches(
        docs, benchmark, window, ngram_size
    )
    join_key = F.struct(*DOC_KEY_COLUMNS).alias("identity")
    hits = _aggregate_hits(matches, passage_items)
    contaminated = hits.select(
        join_key, "covered", positions_to_spans("covered").alias("spans"), "item_ids"
    )
    return (
        sketches.select(join_key, "n_words")
        .join(contaminated, "identity", "left")
        .select(
            "identity.doc_id",
            "n_words",
            F.coalesce(F.array_size("covered"), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("spans", F.array()).alias("spans"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    ngram_size: int = GRAM_WORDS,
) -> DataFrame:
    """Return the rows for which `find_contamination` reports no hits, preserving all columns."""
    _, matches, _ = _find_matches(docs, benchmark, window, ngram_size)
    return exclude_documents(
        docs,
        checkpoint_to_parquet(
            matches.select(*DOC_KEY_COLUMNS).distinct(), "contaminated"
        ),
    )


def winnow(
    hashes: np.ndarray, text_ids: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and fingerprints of the n-grams with the minimum hash in a window.

    `hashes` and `text_ids` give each word's hash and text index. N-grams are compared by the upper
    32 bits of their hash, and ties go to the rightmost.
    """
    ngram_size = min(ngram_size, window)
    ngrams = ngram_hashes(hashes, ngram_size)
    position_mask = np.uint64(0xFFFFFFFF)
    sort_keys = (ngrams | position_mask) - np.arange(len(ngrams), dtype=np.uint64)
    n_windows = max(len(hashes) - window + 1, 0)
    min_keys = sort_keys[:n_windows].copy()
    for shift in range(1, window - ngram_size + 1):
        np.minimum(min_keys, sort_keys[shift : shift + n_windows], out=min_keys)
    is_selected = np.zeros(len(ngrams), bool)
    is_selected[
        (~min_keys[ngram_starts(text_ids, window)] & position_mask).view(np.int64)
    ] = True
    positions = np.flatnonzero(is_selected)
    return positions, (ngrams[positions] + np.uint64(window)).view(np.int64)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, ngram_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's sketch and word count, its passage matches, and each passage's item ids."""
    if min(window, ngram_size) < 1:
        raise ValueError("A window and a gram need at least one word.")
    item_fingerprints, window_sizes = _fingerprint_items(benchmark, window, ngram_size)
    sketch = _make_fingerprint_udf(
        window_sizes, ngram_size, _build_fingerprint_filter(item_fingerprints)
    )(text_or_empty())
    sketches = checkpoint_to_parquet(
        docs.select(*doc_key_columns(), F.inline(F.array(sketch))), "fingerprints"
    )

    n_passages = F.count_distinct("window", "onward", "backward").alias("n_passages")
    passage_counts = item_fingerprints.groupBy("fingerprint").agg(n_passages)
    hot_keys = checkpoint_to_parquet(
        passage_counts.filter(F.col("n_passages") > FEW_PASSAGES), "common-fingerprints"
    )
    words = F.concat(F.reverse("backward"), "onward")
    passage_id = digest(F.to_json(F.struct("window", words.alias("words"))))
    passages = checkpoint_to_parquet(
        _with_secondary_keys(item_fingerprints, hot_keys).withColumn(
            "passage", passage_id
        ),
        "passages",
    )

    candidates = _find_candidates(
        _with_secondary_keys(
            sketches.select(*DOC_KEY_COLUMNS, F.inline("marks")), hot_keys
        ),
        passages,
    )
    start = F.col("position") - _common_prefix_length("backward", "item.backward")
    end = F.col("position") + _common_prefix_length("onward", "item.onward")
    extended = candidates.select(
        *DOC_KEY_COLUMNS,
        "passage",
        "window",
        with_pushdown_barrier(start=start, end=end),
    )
    matches = extended.filter(F.col("end") - F.col("start") >= F.col("window"))
    return sketches, matches, passages.select("passage", "item_id").distinct()


def _with_secondary_keys(marks: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add the `second_key` join key, exploding each hot key into one row per enclosing window."""
    window = F.col("window").cast("int")
    onward = F.col("onward")
    backward = F.col("backward")

    def make_context(following: Column, preceding: Column, key: Column) -> Column:
        return F.struct(
            following.alias("onward"),
            preceding.alias("backward"),
            key.alias("second_key"),
        )

    def make_window_context(n_preceding: Column) -> Column:
        words = F.slice(onward, 1, window - n_preceding), F.slice(
            backward, 1, n_preceding
        )
        return make_context(*words, F.xxhash64(n_preceding, *words))

    shifts = F.sequence(F.lit(0), F.size(backward))
    valid_shifts = F.filter(
        shifts, lambda n_preceding: n_preceding + F.size(onward) >= window
    )
    default_contexts = F.array(make_context(onward, backward, F.lit(0).cast("long")))
    contexts = F.when(F.isnull("n_passages"), default_contexts).otherwise(
        F.transform(valid_shifts, make_window_context)
    )
    other_columns = marks.drop("onward", "backward").columns
    joined = broadcast_or_salted_join(
        marks, hot_keys, ["fingerprint"], other_columns, "left"
    )
    return joined.select(*other_columns, F.inline(contexts))


def _find_candidates(marks: DataFrame, passages: DataFrame) -> DataFrame:
    """Join each document fingerprint to every distinct `passage` with the same join keys."""
    join_keys = ["fingerprint", "window", "second_key"]
    item_context = F.struct("onward", "backward").alias("item")
    distinct_passages = passages.select(*join_keys, "passage", item_context).distinct()
    return broadcast_or_salted_join(
        marks, distinct_passages, join_keys, DOC_KEY_COLUMNS
    )


def _aggregate_hits(matches: DataFrame, passage_items: DataFrame) -> DataFrame:
    """Return the `covered` word positions and the `item_ids` of each matched document.

    Items are looked up once per distinct set of passages, so a window shared by many documents and
    many items does not produce a row for every document-item pair.
    """
    by_document = matches.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("matches"),
        F.sort_array(F.collect_set("passage")).alias("passages"),
    )
    hits = checkpoint_to_parquet(
        by_document.withColumn("set_id", digest(F.to_json("passages"))), "hits"
    )
    passage_sets = hits.select(
        "set_id", F.explode("passages").alias("passage")
    ).distinct()
    by_set = broadcast_or_salted_join(
        passage_sets, passage_items, ["passage"], ["set_id"]
    ).groupBy("set_id")
    set_items = checkpoint_to_parquet(
        by_set.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")), "items"
    )
    covered = with_pushdown_barrier(
        covered=F.sort_array(F.array_distinct(spans_to_positions("matches")))
    )
    hits_with_items = broadcast_or_salted_join(
        hits, set_items, ["set_id"], DOC_KEY_COLUMNS
    )
    return hits_with_items.select(*DOC_KEY_COLUMNS, "item_ids", covered)


def _fingerprint_items(
    benchmark: DataFrame, window: int, ngram_size: int
) -> tuple[DataFrame, list[int]]:
    """Return the checkpointed item fingerprints and their distinct window sizes, up to `window`."""
    sketch = _make_fingerprint_udf(range(1, window + 1), ngram_size, longest_only=True)(
        text_or_empty()
    )
    fingerprints = checkpoint_to_parquet(
        benchmark.select("item_id", F.inline(sketch["marks"])), "benchmark-fingerprints"
    )
    return fingerprints, sorted(
        size for (size,) in fingerprints.select("window").distinct().collect()
    )


def _build_fingerprint_filter(marks: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of the fingerprints in `marks` and return its membership test."""
    bitmask_sql = " | ".join(
        f"(1L << int(fingerprint >> {shift} & 63))" for shift in _FILTER_SHIFTS
    )
    cell = F.pmod("fingerprint", F.lit(_FILTER_CELLS)).alias("cell")
    nonzero_cells = (
        marks.groupBy(cell).agg(F.bit_or(F.expr(bitmask_sql)).alias("bits")).toArrow()
    )
    cells = np.zeros(_FILTER_CELLS, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    broadcast_cells = marks.sparkSession.sparkContext.broadcast(cells)

    def might_contain(fingerprints: np.ndarray) -> np.ndarray:
        cell_bits = broadcast_cells.value[fingerprints & (_FILTER_CELLS - 1)]
        return np.all(
            [cell_bits >> (fingerprints >> shift & 63) & 1 for shift in _FILTER_SHIFTS],
            axis=0,
        )

    return might_contain


def _make_fingerprint_udf(
    window_sizes: Sequence[int],
    ngram_size: int,
    might_contain: Callable[[np.ndarray], np.ndarray] | None = None,
    longest_only: bool = False,
) -> Callable[[Column], Column]:
    """Create a UDF that returns a text's word count and its fingerprints for each window size.

    Each fingerprint carries its context: the words from its position on (`onward`) and the
    preceding words in reverse order (`backward`), as far as a window containing its n-gram can
    extend. With `longest_only`, only fingerprints for the largest window that fits the text are
    kept.
    """

    def compute_sketch(texts: pa.Array) -> pa.Array:
        words = tokenize_and_hash(texts, STRIP_PUNCTUATION_TABLE)
        text_ids = offsets_to_segment_ids(words.offsets)
        n_words = np.diff(words.offsets)
        selected = [np.zeros((3, 0), np.int64)]
        for size in window_sizes:
            positions, fingerprints = winnow(words.hashes, text_ids, size, ngram_size)
            mask = (
                might_contain(fingerprints)
                if might_contain
                else np.ones(len(positions), bool)
            )
            if longest_only:
                mask &= (
                    np.minimum(n_words[text_ids[positions]], max(window_sizes)) == size
                )
            selected.append(
                [positions[mask], fingerprints[mask], np.full(mask.sum(), size)]
            )
        selected = np.concatenate(selected, axis=1)
        positions, fingerprints, sizes = selected[:, np.argsort(selected[0])]
        n_preceding = positions - words.offsets[text_ids[positions]]
        n_remaining = words.offsets[text_ids[positions] + 1] - positions

        def extract_context(
            starts: np.ndarray, counts: np.ndarray, step: int
        ) -> pa.Array:
            context_words = words.spellings.take(
                concat_ranges(starts, counts, step)
            ).cast(pa.string())
            return from_values(context_words, lengths_to_offsets(counts))

        fingerprint_structs = make_struct_array(
            fingerprint=fingerprints,
            window=sizes,
            position=n_preceding,
            onward=extract_context(positions, np.minimum(sizes, n_remaining), 1),
            backward=extract_context(
                positions - 1, np.clip(sizes - ngram_size, 0, n_preceding), -1
            ),
        )
        offsets = np.searchsorted(positions, words.offsets)
        return make_struct_array(
            n_words=n_words, marks=from_values(fingerprint_structs, offsets)
        )

    return sliced_udf(compute_sketch, _SKETCH_SCHEMA)


def _common_prefix_length(column: str, other: str) -> Column:
    """Return the length of the common prefix of two word array columns."""
    is_equal = F.zip_with(column, other, lambda left, right: left.eqNullSafe(right))
    return F.array_position(F.array_append(is_equal, False), False) - 1
