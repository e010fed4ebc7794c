"""Tokenizer loading and batch encoding, with a cache so each distinct word is encoded once."""

import hashlib
import os
from collections.abc import Callable
from importlib.metadata import version
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from wiretone.llm.arrays import (
    from_bytes,
    from_values,
    hash_strings,
    concat_lists,
    lengths_to_offsets,
    cache_per_worker,
    sorted_unique,
    to_bytes,
    to_values,
)

Encoder = Callable[[pa.Array], pa.Array]
"""Maps an array of non-null texts to an array of token ID lists."""

ID_LIST_TYPE = pa.list_(pa.int32())
MAX_TOKENIZER_BYTES = 64 << 20

_WORD_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 256

# Lookup table of the bytes that can end the UTF-8 encoding of a Unicode whitespace character.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


class TokenizerFile(NamedTuple):
    """The contents of a tokenizer file and the suffix that identifies its format."""

    suffix: str
    content: bytes

    def version(self) -> str:
        """Return a digest of the file contents and the version of the library that loads it."""
        library = "sentencepiece" if self.suffix == ".model" else "tokenizers"
        return hashlib.sha256(
            f"{library} {version(library)}\n".encode() + self.content
        ).hexdigest()


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> TokenizerFile:
    """Read a tokenizer file small enough to broadcast. Executors do not need access to `path`."""
    file = Path(path)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes.")
    return TokenizerFile(file.suffix, file.read_bytes())


def broadcast_encoder(
    spark: SparkSession, file: TokenizerFile
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get its encoder.

    Supports `tokenizers` .json and `sentencepiece` .model files. The encoder does not add special
    tokens, truncate or pad. Special token strings in the input get the library's default handling.
    """
    builders = {".json": json_encoder, ".model": _sentencepiece_encoder}
    if file.suffix not in builders:
        raise ValueError(f"Expected a .json or a .model file, not {file.suffix!r}.")
    return cache_per_worker(spark, builders[file.suffix], file.content)


def word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that split texts into words, each with its leading whitespace.

    A text is split only where ASCII whitespace follows a character known not to be whitespace.
    The byte-level BPE split pattern never matches or looks across such a boundary.
    """
    space_indices = np.flatnonzero((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    space_indices = space_indices[space_indices >= 1]
    lead_bytes = data[np.maximum(space_indices - 2, 0)]
    after_letter = (lead_bytes >= 0xC3) & (lead_bytes <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_indices[after_letter | ~_IS_WHITESPACE_LAST_BYTE[data[space_indices - 1]]]
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class CachingWordEncoder:
    """An `Encoder` that splits texts into words with `split_fn` and encodes only cache misses.

    The cache grows up to a fixed memory limit and never evicts. Frequent words tend to appear
    early, so they are the ones that get cached.
    """

    def __init__(
        self,
        encode_words: Encoder,
        split_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = word_offsets,
    ):
        self._encode_words = encode_words
        self._cut = split_fn
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], ID_LIST_TYPE)
        # Sorted hashes of the cached words, and each one's index into `_words` and `_ids`.
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_bytes(texts)
        offsets = self._cut(data, text_offsets)
        words = from_bytes(data, offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return concat_lists(ids, np.searchsorted(offsets, text_offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        n_in_bounds = np.searchsorted(slots, len(self._hashes))
        cache_indices = self._places[slots[:n_in_bounds]]
        is_match = pc.equal(
            self._words.take(cache_indices), words.take(order[:n_in_bounds])
        )
        is_cached = np.zeros(len(words), bool)
        is_cached[:n_in_bounds] = np.asarray(is_match)

        hits, misses = order[is_cached], order[~is_cached]
        new_words = words.take(misses)
        new_ids = self._encode_words(new_words) if len(misses) else self._ids[:0]
        ids = pa.concat_arrays(
            [self._ids.take(cache_indices[is_cached[:n_in_bounds]]), new_ids]
        )
        n_bytes = sum(
            array.nbytes for array in (self._words, self._ids, new_words, new_ids)
        )
        if n_bytes < _WORD_CACHE_BYTES:
            insert_at = slots[~is_cached]
            new_indices = len(self._words) + np.arange(len(misses))
            self._hashes = np.insert(self._hashes, insert_at, hashes[misses])
            self._places = np.insert(self._places, insert_at, new_indices)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hits, misses])))


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array of UTF-8 texts to a list of Python strings."""
    return texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def to_id_list_array(sequences: list[list[int]]) -> pa.Array:
    """Convert Python lists of token IDs to an Arrow list array."""
    ids = np.fromiter(chain.from_iterable(sequences), np.int32)
    return from_values(
        ids, lengths_to_offsets([len(sequence) for sequence in sequences])
    )


def _sentencepiece_encoder(content: bytes) -> Encoder:
    processor = SentencePieceProcessor(model_proto=content)
    return lambda texts: to_id_list_array(
        processor.encode(to_python_strings(texts), num_threads=1)
    )


def json_encoder(content: bytes, specials_as_text: bool = False) -> Encoder:
    """Build an encoder from a `tokenizers` file, optionally treating special tokens as text."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = specials_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(
            to_python_strings(texts), add_special_tokens=False
        )
        return to_id_list_array([encoding.ids for encoding in encodings])

    if not _is_plain_byte_level(tokenizer):
        return encode

    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode_words(words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks for speed, then split the IDs by byte offset."""
        data, offsets = to_bytes(words)
        forced_splits = offsets[~np.isin(offsets, word_offsets(data, offsets[:0]))]
        chunk_offsets = sorted_unique(
            np.concatenate([offsets[::_WORDS_PER_CALL], forced_splits])
        )
        ids, _ = to_values(encode(from_bytes(data, chunk_offsets)))
        return from_values(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )

    return CachingWordEncoder(encode_words)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether words are encoded independently, into tokens that match their exact bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            all("!" <= character <= "~" for character in token.content)
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
