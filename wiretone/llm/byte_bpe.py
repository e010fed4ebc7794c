"""Byte-level BPE encoding and decoding from a ranks file, with merges vectorized in NumPy.

Texts are pre-tokenized into pieces by a regex. Pieces are bucketed by length into the rows of
padded token id matrices. At each step, every row merges its leftmost lowest-ranked pair and shifts
the remaining tokens left; finished rows are removed. Pair ranks are looked up in a hash table.
Encoding and decoding both run within each partition, without a shuffle.
"""

import base64
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from wiretone.llm.arrays import (
    from_bytes,
    from_values,
    concat_lists,
    map_slices,
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
    to_bytes,
    to_values,
)
from wiretone.llm.rows import doc_id, text_or_empty
from wiretone.llm.tokenizing import (
    Encoder,
    CachingWordEncoder,
    read_tokenizer,
    to_python_strings,
)

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTERS_AND_DIGITS = r"[\p{L}\p{N}]+"
_UNASSIGNED_CHAR = "\uffff"

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"

_NO_RANK = np.iinfo(np.int32).max
_BUCKET_WIDTHS = np.array([4, 8, 12, 16, 24, 32, 64, 128, 256, 512])


def encode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    and_decode: bool = False,
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each row's full text, without special tokens.

    The ranks file has one base64 token and its rank per line; a token's id is its rank. Each match
    of `pattern` is encoded independently. `and_decode` also adds the output of `decode`, without
    needing a second Python worker per task.

    Null or empty text yields no ids, and invalid UTF-8 is treated as U+FFFD. Rows are encoded
    independently, regardless of id. Other columns are ignored, and empty input gives empty output.
    A very long text is never split, so it must fit in one task along with its intermediate arrays.
    """
    content = read_tokenizer(ranks_path).content
    get_encoder = cache_per_worker(docs.sparkSession, _build_encoder, content, pattern)
    decode_slices = _build_decoder(docs.sparkSession, content) if and_decode else iter

    def encode_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decode_slices(
            pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_encoder()(batch["text"])}
            )
            for batch in batches
        )

    texts_df = docs.select(doc_id(), text_or_empty())
    return map_slices(
        texts_df,
        "text",
        encode_slices,
        _DECODED_SCHEMA if and_decode else _ENCODED_SCHEMA,
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Return `doc_id`, `ids` and the `decoded` bytes for each row.

    Null `ids` are treated as empty. An out-of-vocabulary id raises an error.
    """
    decode_slices = _build_decoder(
        encoded_df.sparkSession, read_tokenizer(ranks_path).content
    )
    ids_df = encoded_df.select(
        doc_id(), F.coalesce("ids", F.array()).cast("array<int>").alias("ids")
    )
    return map_slices(ids_df, "ids", decode_slices, _DECODED_SCHEMA)


def _build_decoder(spark: SparkSession, content: bytes) -> Callable:
    get_vocab = cache_per_worker(spark, _tokens_by_rank, content)

    def decode_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = to_values(batch["ids"])
            tokens = get_vocab().take(ids)
            if tokens.null_count:
                raise ValueError("An id is not in the vocabulary.")
            data, token_offsets = to_bytes(tokens)
            decoded = from_bytes(data, token_offsets[offsets]).cast(pa.binary())
            yield batch.append_column("decoded", decoded)

    return decode_slices


def _read_ranks(content: bytes) -> dict[bytes, int]:
    fields = content.split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


def _tokens_by_rank(content: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in _read_ranks(content).items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
    )


def _build_encoder(content: bytes, pattern: str) -> Encoder:
    merger = _BpeMerger(content)
    find_matches = regex.compile(pattern).finditer

    def encode_texts(texts: pa.Array) -> pa.Array:
        strings = to_python_strings(texts)
        pieces_per_text = [
            [text[match.start() : match.end()] for match in find_matches(masked)]
            for text, masked in zip(strings, _mask_new_characters(strings))
        ]
        pieces = pa.array(pieces_per_text, pa.list_(pa.large_string()))
        return concat_lists(merger.merge(pieces.flatten()), pieces.offsets.to_numpy())

    return (
        CachingWordEncoder(encode_texts) if pattern == SPLIT_PATTERN else encode_texts
    )


def _mask_new_characters(texts: list[str]) -> list[str]:
    """Replace letters and digits unknown to the reference tokenizers with an unassigned character.

    `regex` uses a newer Unicode version than tiktoken and `tokenizers`, which agree with each
    other. The `tokenizers` splitter only runs on the distinct characters, because it uses a lot of
    memory per piece.
    """
    alphanumerics = "".join(
        regex.findall(_LETTERS_AND_DIGITS, "".join(set("".join(texts))))
    )
    unknown_runs = Split(Regex(_LETTERS_AND_DIGITS), "removed").pre_tokenize_str(
        alphanumerics
    )
    replacements = {
        ord(char): _UNASSIGNED_CHAR for run, _ in unknown_runs for char in run
    }
    return [text.translate(replacements) for text in texts] if replacements else texts


class _PairRankTable:
    """Linear-probing hash table that maps a pair of token ids to the rank of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._bits = len(merges).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys = left << 32 | right
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            is_inserted = self._keys[slots] == keys
            self._ranks[slots[is_inserted]] = merged[is_inserted]
            keys = keys[~is_inserted]
            merged = merged[~is_inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the first empty slot in its probe sequence if it is absent."""
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        slots = (hashes >> np.uint64(64 - self._bits)).view(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys != -1)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return slots

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._ranks[self._slots(keys.ravel())].reshape(keys.shape)


class _BpeMerger:
    """Applies BPE merges to convert pre-tokenized pieces into token ids."""

    def __init__(self, content: bytes):
        self._ranks = _read_ranks(content)
        self._tokens = _tokens_by_rank(content)
        self._pairs = _PairRankTable(self._ranks)
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. A piece found in the vocabulary is not split."""
        data, offsets = to_bytes(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        vocab_ids = (
            pc.index_in(from_bytes(data, offsets), self._tokens)
            .fill_null(-1)
            .to_numpy()
        )
        ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        lengths[vocab_ids >= 0] = 1

        buckets = np.where(lengths > 1, np.searchsorted(_BUCKET_WIDTHS, lengths), -1)
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(rows), width), _NO_RANK, np.int32)
            token_mask = np.arange(width) < lengths[rows, None]
            matrix[token_mask] = ids[concat_ranges(starts[rows], lengths[rows])]
            merged = self._merge_rows(matrix)
            lengths[rows] = (merged != _NO_RANK).sum(axis=1)
            ids[concat_ranges(starts[rows], lengths[rows])] = merged[merged != _NO_RANK]
        for row in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            merged = self._merge_long(data[offsets[row] : offsets[row + 1]].tobytes())
            lengths[row] = len(merged)
            ids[starts[row] : starts[row] + len(merged)] = merged
        return from_values(
            ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        result = np.full_like(matrix, _NO_RANK)
        rows = np.arange(len(matrix))
        # Pad both ends so that every token has two neighbours.
        matrix = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_RANK)
        ranks = self._pairs.ranks(matrix[:, :-1], matrix[:, 1:])
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_pos]
            active = merged != _NO_RANK
            result[rows[~active], : matrix.shape[1] - 2] = matrix[~active, 1:-1]
            rows = rows[active]
            merge_pos = merge_pos[active]
            merged = merged[active]
            matrix = _drop_cell_per_row(matrix[active], merge_pos)
            ranks = _drop_cell_per_row(ranks[active], merge_pos)
            row_idx = np.arange(len(rows))
            matrix[row_idx, merge_pos] = merged
            ranks[row_idx, merge_pos - 1] = self._pairs.ranks(
                matrix[row_idx, merge_pos - 1], merged
            )
            ranks[row_idx, merge_pos] = self._pairs.ranks(
                merged, matrix[row_idx, merge_pos + 1]
            )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a long piece in the same order as `_merge_rows`, using a heap to avoid O(n^2)."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < size:
                end = ends[ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < size and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _drop_cell_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the matrix with the cell at `columns[i]` removed from each row `i`."""
    is_before = np.arange(matrix.shape[1] - 1) < columns[:, None]
    return np.where(is_before, matrix[:, :-1], matrix[:, 1:])
