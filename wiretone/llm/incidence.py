"""Prefix filtering over a block-partitioned document-by-shingle incidence matrix.

A set of n shingles that meets the similarity threshold with another has a minimum overlap that
depends only on n. If all sets use the same shingle order, two similar sets must therefore share a
shingle within short prefixes (Bayardo, Ma and Srikant, 2007; Xiao et al., 2008). Shingles are
ordered here by column sum (document frequency), rarest first. Most prefixes then contain only
shingles unique to their document and need no candidate search.

Column sums are exact and cover all documents. To compute them, the matrix is split into row blocks,
following the existing partitioning, and column blocks, by hash. The resulting cells are shuffled as
packed arrays to their column blocks and back. This costs about ten bytes per entry while cells are
well populated and at worst, at many terabytes, one shuffled row per entry each way. Each cell lists
a column only once, so a shingle present in every document costs at most one entry per row block.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wiretone.llm.arrays import (
    from_bytes,
    from_values,
    map_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    sorted_unique,
    make_struct_array,
    to_bytes,
)
from wiretone.llm.rows import DOC_KEY_COLUMNS, doc_key_columns, text_or_empty
from wiretone.llm.words import LOWERCASE_TABLE, ngram_hashes, tokenize_and_hash

ROW_BLOCK_BYTES = 4 << 20
TEXT_BYTES_PER_COLUMN_BLOCK = 12 << 20

_ROW = pa.struct(
    [(name, pa.int64()) for name in (*DOC_KEY_COLUMNS, "set_id", "n_shingles")]
)

# A row block is shuffled as cells plus one header, marked by a negative column block. The header
# stores the block's `rows` and, in `values`, the row index of every entry, sorted by column.
_CELL = pa.schema(
    {
        "row_block": pa.int64(),
        "column_block": pa.int64(),
        "columns": pa.binary(),
        "values": pa.binary(),
        "rows": pa.list_(_ROW),
    }
)
_PREFIX = pa.schema(
    [
        *_ROW,
        ("n_private", pa.int64()),
        ("prefix", pa.list_(pa.int64())),
        ("n_indexed", pa.int64()),
    ]
)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `size`-word shingles.

    A shorter text yields a single shingle of all its words; a text with no words yields none.
    """
    words = tokenize_and_hash(texts, LOWERCASE_TABLE)
    ngrams = ngram_hashes(words.hashes, size)
    return [
        (
            sorted_unique(ngrams[start : end - size + 1])
            if end - start >= size
            else ngram_hashes(words.hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())
    ]


def compute_rare_prefixes(docs: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Return each document's key columns, shingle set hash `set_id`, `n_shingles` and `prefix`.

    If two sets meet the threshold, the larger set's `prefix` shares a column with the first
    `n_indexed` entries of the smaller set's. The `n_private` columns unique to a row are omitted.
    """
    texts_df = docs.select(*doc_key_columns(), text_or_empty())
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_column_blocks = max(math.ceil(n_bytes / TEXT_BYTES_PER_COLUMN_BLOCK), parallelism)

    def split_row_blocks(
        row_blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in row_blocks:
            yield from _split_into_cells(block, size, n_column_blocks).to_batches()

    def select_block_prefixes(cells: pa.Table) -> pa.Table:
        return _select_prefixes(cells, threshold)

    # Sort so that a retried task produces the same row blocks regardless of input order.
    sorted_df = texts_df.sortWithinPartitions(*DOC_KEY_COLUMNS)
    numbered_df = sorted_df.withColumn("row_no", F.monotonically_increasing_id())
    return (
        map_slices(
            numbered_df,
            "text",
            split_row_blocks,
            from_arrow_schema(_CELL),
            ROW_BLOCK_BYTES,
        )
        .groupBy("column_block")
        .applyInArrow(_sum_columns, from_arrow_schema(_CELL))
        .groupBy("row_block")
        .applyInArrow(select_block_prefixes, from_arrow_schema(_PREFIX))
    )


def _pack(values: np.ndarray, kind: str, offsets: np.ndarray) -> pa.Array:
    values = values.astype(kind, copy=False)
    return from_bytes(values, np.asarray(offsets) * values.itemsize).cast(pa.binary())


def _unpack(packed: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes(packed.combine_chunks())
    return data.view(kind), offsets // np.dtype(kind).itemsize


def _build_cell_table(**columns: np.ndarray | pa.Array | list) -> pa.Table:
    null_columns = {name: pa.nulls(len(columns["values"])) for name in _CELL.names}
    return pa.table(null_columns | columns).cast(_CELL)


def _split_into_cells(
    block: pa.RecordBatch, size: int, n_column_blocks: int
) -> pa.Table:
    """Split a row block into a header and cells. A cell's `values` are its partial column sums."""
    sets = shingle_sets(block["text"], size)
    sizes = np.array([len(shingles) for shingles in sets])
    set_ids = np.array(
        [xxhash.xxh3_64_intdigest(shingles) for shingles in sets], np.uint64
    )
    rows = make_struct_array(
        **{name: block[name] for name in DOC_KEY_COLUMNS},
        set_id=set_ids.view(np.int64),
        n_shingles=sizes
    )

    # A column id is its block plus 32 hash bits. Collisions only inflate a shingle's frequency.
    shingles = np.concatenate(sets)
    columns = (shingles >> 32) % n_column_blocks << 32 | shingles & 0xFFFFFFFF
    order = np.argsort(columns)
    columns = columns[order].view(np.int64)
    column_offsets = run_offsets(columns)
    distinct_columns = columns[column_offsets[:-1]]
    cell_offsets = run_offsets(distinct_columns >> 32)

    row_block = block["row_no"][0].as_py()
    header = _build_cell_table(
        row_block=[row_block],
        column_block=[-1 - row_block],
        values=_pack(
            offsets_to_segment_ids(lengths_to_offsets(sizes))[order],
            "<u2",
            [0, len(order)],
        ),
        rows=from_values(rows, [0, len(rows)]),
    )
    body = _build_cell_table(
        row_block=np.full(len(cell_offsets) - 1, row_block),
        column_block=distinct_columns[cell_offsets[:-1]] >> 32,
        columns=_pack(distinct_columns, "<u4", cell_offsets),
        values=_pack(np.diff(column_offsets), "<u2", cell_offsets),
    )
    return pa.concat_tables([header, body])


def _sum_columns(cells: pa.Table) -> pa.Table:
    """Compute the global column sum for each entry of a column block. Headers pass through as is.

    `values` become the log-scaled column sums, where only a sum of one maps to zero.
    `columns` are returned only for the non-zero entries.
    """
    if cells["column_block"][0].as_py() < 0:
        return cells
    columns, offsets = _unpack(cells["columns"], "<u4")
    counts, _ = _unpack(cells["values"], "<u2")
    order = np.argsort(columns)
    column_offsets = run_offsets(columns[order])
    sums = np.add.reduceat(counts[order], column_offsets[:-1], dtype=np.float64)
    log_freqs = np.empty(len(columns), np.uint8)
    log_freqs[order] = np.repeat(
        np.ceil(4 * np.log2(sums)).astype(np.uint8), np.diff(column_offsets)
    )

    shared_counts = np.where(log_freqs > 0, counts, 0)
    return _build_cell_table(
        row_block=cells["row_block"],
        column_block=cells["column_block"],
        columns=_pack(
            np.repeat(columns, shared_counts),
            "<u4",
            lengths_to_offsets(shared_counts)[offsets],
        ),
        values=_pack(
            np.repeat(log_freqs, counts), "u1", lengths_to_offsets(counts)[offsets]
        ),
    )


def _select_prefixes(cells: pa.Table, threshold: Fraction) -> pa.Table:
    """Compute each row's prefix from a row block's header and its cells from `_sum_columns`."""
    cells = cells.sort_by("column_block")
    header, body = cells[:1], cells[1:]
    rows = pa.Table.from_struct_array(header["rows"][0].values)
    sizes = rows["n_shingles"].to_numpy()
    log_freqs, _ = _unpack(body["values"], "u1")
    row_ids = _unpack(header["values"], "<u2")[0][log_freqs > 0]
    log_freqs = log_freqs[log_freqs > 0]
    columns, offsets = _unpack(body["columns"], "<u4")
    columns = (
        np.repeat(body["column_block"].to_numpy(), np.diff(offsets)) << 32 | columns
    )

    n_shared = np.bincount(row_ids, minlength=len(rows))

    def compute_prefix_lengths(overlap_ratio: Fraction) -> np.ndarray:
        """Return each row's prefix length, in shared entries, for a minimum overlap ratio."""
        min_overlap = -(-sizes * overlap_ratio.numerator // overlap_ratio.denominator)
        return np.clip(n_shared - min_overlap + 1, 0, n_shared)

    lengths = compute_prefix_lengths(threshold)
    candidates = np.flatnonzero(lengths[row_ids] > 0)
    candidates = candidates[
        np.lexsort((columns[candidates], log_freqs[candidates], row_ids[candidates]))
    ]
    ranks = np.arange(len(candidates)) - np.searchsorted(
        row_ids[candidates], row_ids[candidates]
    )
    prefixes = from_values(
        columns[candidates[ranks < lengths[row_ids[candidates]]]],
        lengths_to_offsets(lengths),
    )
    n_indexed = compute_prefix_lengths(2 * threshold / (1 + threshold))
    return pa.table(
        [*rows.columns, sizes - n_shared, prefixes, n_indexed], schema=_PREFIX
    )
