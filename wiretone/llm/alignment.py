"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Each side yields a sorted list of token end offsets, in bytes. For each text, the shorter list is
looked up in the longer one by galloping search (Bentley and Yao, 1976). Shared end offsets split
the tokens into groups that decode to the same bytes, and the ranks of the remaining offsets
identify overlapping tokens. A link is a pair of tokens that end at the same offset. Link counts
over a corpus map one vocabulary to the other, as required for cross-tokenizer distillation.

Alignment runs within each partition. Only the counts of id pairs are shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretone.functions.columns import ColumnOrName
from wiretone.llm.arrays import (
    from_bytes,
    from_values,
    map_slices,
    lengths_to_offsets,
    sliced_udf,
    make_struct_array,
    to_bytes,
    to_values,
)
from wiretone.llm.rows import doc_id, text_or_empty
from wiretone.llm.spelling import TokenCodec, broadcast_codec, split_at_spaces
from wiretone.llm.tokenizing import read_tokenizer
from wiretone.workspace import checkpoint_to_parquet

COLUMNS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_cuts": "array<int>",
    "b_cuts": "array<int>",
    "overlap_starts": "array<int>",
    "overlap_ends": "array<int>",
    "groups": "string",
    "links": "array<long>",
}

# Maps each token position column to the token count column of the side it indexes.
_PLACES = {
    "a_cuts": "n_a",
    "b_cuts": "n_b",
    "overlap_starts": "n_b",
    "overlap_ends": "n_b",
}

_ID_BITS = 32
_SLICE_BYTES = 1 << 20
_LANE_LENGTH = 32


def align_tokens(
    docs: DataFrame, a_path: str, b_path: str, columns: Sequence[str] = tuple(COLUMNS)
) -> DataFrame:
    """Return `doc_id` and the requested alignment `columns` for each text, prefixed with a space.

    - `a_ids`, `b_ids`, `n_a`, `n_b`: the token ids and token count of each side.
    - `a_cuts`, `b_cuts`, `n_groups`: each side's cumulative token count at the end of each group,
      and the number of groups.
    - `overlap_starts`, `overlap_ends`: for each A token, the zero-based, half-open range of B
      tokens that share bytes with it.
    - `groups`: the ids of each group, formatted as `a1,a2|b1;a3|b2,b3`.
    - `links`: for each group, its last A id times 2 ** 32 plus its last B id.

    A text yields no tokens if it is null or empty, or if either tokenizer fails to round-trip it
    byte for byte. Rows are aligned independently, regardless of id. Other columns are ignored, and
    empty input gives empty output. A very long text is aligned in full, so it must fit in one task
    along with its result. Its intermediate arrays are built one chunk at a time, unless either
    tokenizer has tokens that span words.
    """
    codec_getters = [
        broadcast_codec(docs.sparkSession, read_tokenizer(p)) for p in (a_path, b_path)
    ]
    names, slice_bytes = list(columns), _SLICE_BYTES

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = (get_codec() for get_codec in codec_getters)
        vocab_size = max(len(a.spellings), len(b.spellings))
        id_strings = pa.array(
            [f"{token_id}," for token_id in range(vocab_size)], pa.large_string()
        )

        def align_texts(texts: pa.Array) -> _Alignment:
            return _Alignment(*_tokenize_both_sides(texts, a, b), id_strings)

        for batch in batches:
            # Only the last text in a slice can exceed the slice size.
            is_oversized = pc.binary_length(batch["text"][-1:])[0].as_py() > slice_bytes
            n_unchunked = len(batch) - (
                is_oversized and a.parts_words and b.parts_words
            )
            if len(unchunked := batch[:n_unchunked]):
                results = align_texts(unchunked["text"]).columns(names)
                yield pa.record_batch(
                    [unchunked["doc_id"], *results], ["doc_id", *names]
                )
            if len(oversized := batch[n_unchunked:]):
                results = _merge_chunk_alignments(
                    split_at_spaces(oversized["text"], slice_bytes), align_texts, names
                )
                yield pa.record_batch(
                    [oversized["doc_id"], *results], ["doc_id", *names]
                )

    prefixed_df = docs.select(
        doc_id(), F.concat(F.lit(" "), text_or_empty()).alias("text")
    )
    schema = ", ".join(["doc_id long", *(f"{name} {COLUMNS[name]}" for name in names)])
    return map_slices(prefixed_df, "text", align_batches, schema, slice_bytes)


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return a checkpointed table of `n_links` per (`a_id`, `b_id`) pair in the `links` column.

    `is_best` flags the most frequent pairs for each B id. One token of a link is always a suffix of
    the other, so the row count is bounded by the vocabularies' size in bytes, for any corpus.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = pa.table(
            {"link": pa.array([], pa.int64()), "n": pa.array([], pa.int64())}
        )
        for batch in batches:
            batch_counts = pa.table(
                batch["links"].flatten().value_counts().flatten(), totals.column_names
            )
            by_link = pa.concat_tables([totals, batch_counts]).group_by(
                "link", use_threads=False
            )
            totals = by_link.aggregate([("n", "sum")]).rename_columns(
                totals.column_names
            )
        yield from totals.to_batches()

    partial_counts = map_slices(
        aligned_df.select("links"), "links", count_partition, "link long, n long"
    )
    a_id = F.shiftright("link", _ID_BITS)
    b_id = F.col("link") % 2**_ID_BITS
    by_pair = partial_counts.groupBy(
        a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id")
    )
    is_best = F.col("n_links") == F.max("n_links").over(Window.partitionBy("b_id"))
    return checkpoint_to_parquet(
        by_pair.agg(F.sum("n").alias("n_links")).withColumn("is_best", is_best), "links"
    )


def compute_link_support(links: ColumnOrName, counts: DataFrame) -> Column:
    """Look up a row's links in the output of `count_links` and return a struct of totals.

    `n_best` is the number of links flagged `is_best`, and `count_sum` sums the counts of all links.
    Links missing from `counts`, such as those from another corpus, contribute zero.
    """
    link = F.shiftleft(F.col("a_id").cast("long"), _ID_BITS) + F.col("b_id")
    table = counts.select(
        link.alias("link"), F.col("is_best").cast("long"), "n_links"
    ).toArrow()
    broadcast_counts = counts.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in table.columns]
    )

    def compute_support(link_lists: pa.Array) -> pa.Array:
        known_links, is_best, n_links = broadcast_counts.value
        flat_links, offsets = to_values(link_lists)
        indices = (
            pc.index_in(flat_links, pa.array(known_links))
            .fill_null(len(known_links))
            .to_numpy()
        )

        def sum_per_row(values: np.ndarray) -> np.ndarray:
            return np.diff(lengths_to_offsets(np.append(values, 0)[indices])[offsets])

        return make_struct_array(
            n_best=sum_per_row(is_best), count_sum=sum_per_row(n_links)
        )

    return sliced_udf(compute_support, "n_best long, count_sum long")(links)


def galloping_searchsorted(needles: np.ndarray, haystack: np.ndarray) -> np.ndarray:
    """Return the leftmost insertion index of each needle in `haystack`. Both must be sorted.

    Each search resumes where the previous one ended. To vectorize the searches, the needles are
    split into lanes that advance in lockstep. No needle may exceed the last haystack value.
    """
    if not len(needles):
        return np.zeros(0, np.int64)
    padded = np.pad(needles, (0, -len(needles) % _LANE_LENGTH), "edge")
    steps = np.ascontiguousarray(padded.reshape(-1, _LANE_LENGTH).T)
    ranks = np.empty(steps.shape, np.int64)
    cursors = np.zeros(steps.shape[1], np.int64)
    for step, targets in enumerate(steps):
        cursors = ranks[step] = _gallop(haystack, targets, cursors)
    return ranks.T.ravel()[: len(needles)]


def _gallop(
    haystack: np.ndarray, needles: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Advance from each start in doubling strides to bracket the needle, then binary search."""
    indices = starts.copy()
    pending = np.flatnonzero(haystack[starts] < needles)
    lower = starts[pending]
    targets = needles[pending]
    stride = 1
    while len(pending):
        is_bracketed = haystack.take(lower + stride, mode="clip") >= targets
        if len(done := np.flatnonzero(is_bracketed)):
            last_below = lower[done]
            done_targets = targets[done]
            for bit in reversed(range(stride.bit_length() - 1)):
                last_below += (
                    haystack.take(last_below + 2**bit, mode="clip") < done_targets
                ) * 2**bit
            indices[pending[done]] = last_below + 1
            remaining = np.flatnonzero(~is_bracketed)
            pending = pending[remaining]
            targets = targets[remaining]
            lower = lower[remaining]
        lower, stride = lower + stride, 2 * stride
    return indices


class _TokenBatch(NamedTuple):
    """One side's tokens for a batch of texts. `ends` are byte offsets from the batch start."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> np.ndarray:
        """Return the token indices of the texts selected by `text_mask`."""
        return np.flatnonzero(np.repeat(text_mask, np.diff(self.offsets)))


def _tokenize_both_sides(
    prefixed_texts: pa.Array, *codecs: TokenCodec
) -> Iterator[_TokenBatch]:
    """Yield each side's tokens, skipping texts that are empty or fail either side's round trip."""
    sides = []
    is_valid_text = np.asarray(pc.binary_length(prefixed_texts)) > 1
    for codec in codecs:
        ids, offsets = to_values(codec.encode(prefixed_texts))
        data, byte_offsets = to_bytes(codec.spellings.take(ids))
        decoded = from_bytes(data, byte_offsets[offsets])
        is_valid_text &= np.asarray(
            pc.equal(decoded, prefixed_texts.cast(decoded.type))
        )
        sides.append((ids, np.diff(byte_offsets), np.diff(offsets)))
    for ids, lengths, n_tokens in sides:
        token_mask = np.repeat(is_valid_text, n_tokens)
        yield _TokenBatch(
            ids[token_mask],
            np.cumsum(lengths[token_mask]),
            lengths_to_offsets(n_tokens * is_valid_text),
        )


class _Alignment:
    """The alignment `COLUMNS` for a batch of texts. Large columns are computed on demand."""

    def __init__(self, a: _TokenBatch, b: _TokenBatch, id_strings: pa.Array):
        self._a = a
        self._b = b
        self._numerals = id_strings
        self.n_a = np.diff(a.offsets)
        self.n_b = np.diff(b.offsets)

        # Count the B tokens ending at or before each A token's end, probing with the shorter side.
        n_ended = np.zeros(len(a.ids), np.int64)
        probe_indices = a.of_texts(self.n_a <= self.n_b)
        ranks = galloping_searchsorted(a.ends[probe_indices], b.ends)
        n_ended[probe_indices] = ranks + (b.ends[ranks] == a.ends[probe_indices])
        probe_indices = b.of_texts(self.n_a > self.n_b)
        np.maximum.at(
            n_ended,
            galloping_searchsorted(b.ends[probe_indices], a.ends),
            probe_indices + 1,
        )
        self._n_ended = np.maximum.accumulate(n_ended)

        self._is_common = b.ends[self._n_ended - 1] == a.ends
        self._a_cuts = np.flatnonzero(self._is_common) + 1
        self._b_cuts = self._n_ended[self._a_cuts - 1]
        self._group_offsets = np.searchsorted(self._a_cuts, a.offsets, "right")
        self.n_groups = np.diff(self._group_offsets)
        self.a_ids = from_values(a.ids, a.offsets)
        self.b_ids = from_values(b.ids, b.offsets)

    def columns(self, names: Sequence[str]) -> list:
        return [getattr(self, name) for name in names]

    @property
    def a_cuts(self) -> pa.Array:
        return _to_text_relative_positions(self._a_cuts, self._group_offsets, self._a)

    @property
    def b_cuts(self) -> pa.Array:
        return _to_text_relative_positions(self._b_cuts, self._group_offsets, self._b)

    @property
    def overlap_starts(self) -> pa.Array:
        return _to_text_relative_positions(
            np.append(0, self._n_ended)[:-1], self._a.offsets, self._b
        )

    @property
    def overlap_ends(self) -> pa.Array:
        return _to_text_relative_positions(
            self._n_ended + ~self._is_common, self._a.offsets, self._b
        )

    @property
    def links(self) -> pa.Array:
        a_ids = self._a.ids[self._a_cuts - 1]
        b_ids = self._b.ids[self._b_cuts - 1]
        return from_values(
            a_ids.astype(np.int64) << _ID_BITS | b_ids, self._group_offsets
        )

    @property
    def groups(self) -> pa.Array:
        a_ends = self._a_cuts + np.append(0, self._b_cuts)[:-1]
        b_ends = self._a_cuts + self._b_cuts
        switches_side = np.zeros(len(self._a.ids) + len(self._b.ids) + 1, bool)
        switches_side[a_ends] = switches_side[b_ends] = True
        is_b = np.logical_xor.accumulate(switches_side[:-1])
        ids = np.empty(len(is_b), np.int32)
        ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = self._a.ids, self._b.ids

        id_bytes, byte_offsets = to_bytes(self._numerals.take(ids))
        chars = id_bytes.copy()
        chars[byte_offsets[a_ends] - 1], chars[byte_offsets[b_ends] - 1] = ord(
            "|"
        ), ord(";")
        formatted = from_bytes(
            chars, byte_offsets[self._a.offsets + self._b.offsets]
        ).cast(pa.string())
        return pc.ascii_rtrim(formatted, ";")


def _merge_chunk_alignments(
    chunks: pa.Array,
    align_texts: Callable[[pa.Array], _Alignment],
    names: Sequence[str],
) -> list:
    """Align one text's chunks and merge their columns. Each chunk must end on a group boundary."""
    parts, totals = {name: [] for name in names}, dict.fromkeys(
        ("n_a", "n_b", "n_groups"), 0
    )
    for i in range(len(chunks)):
        alignment = align_texts(chunks[i : i + 1])
        if not alignment.n_groups[0]:
            return alignment.columns(names)
        for name, column in zip(names, alignment.columns(names)):
            if name in _PLACES:
                positions, offsets = to_values(column)
                column = from_values(
                    positions + np.int32(totals[_PLACES[name]]), offsets
                )
            parts[name].append(column)
        totals = {
            name: total + getattr(alignment, name)[0] for name, total in totals.items()
        }

    def merge_column(name: str) -> pa.Array:
        if name in totals:
            return pa.array([totals[name]], pa.int64())
        rows = pa.concat_arrays(parts.pop(name))
        if name == "groups":
            return pc.binary_join(from_values(rows, [0, len(rows)]), ";")
        return from_values(rows.values, [0, len(rows.values)])

    return [merge_column(name) for name in names]


def _to_text_relative_positions(
    places: np.ndarray, offsets: np.ndarray, tokens: _TokenBatch
) -> pa.Array:
    """Convert batch-level token positions to lists relative to each text's first token."""
    text_starts = np.repeat(tokens.offsets[:-1], np.diff(offsets))
    return from_values((places - text_starts).astype(np.int32), offsets)
