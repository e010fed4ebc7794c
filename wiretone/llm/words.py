"""Vectorized word tokenization and n-gram hashing.

Tokenization uses a byte translation table that maps separators to spaces and may normalize other
bytes, e.g. by lowercasing. All separators are ASCII, so a UTF-8 character is never split.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wiretone.llm.arrays import from_bytes, hash_strings, lengths_to_offsets, to_bytes

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

PRESERVE_CASE_TABLE = re.sub(rb"[\x09-\x0D]", b" ", bytes(range(256)))
LOWERCASE_TABLE = PRESERVE_CASE_TABLE.lower()
STRIP_PUNCTUATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", LOWERCASE_TABLE
)


class HashedWords(NamedTuple):
    """The words of a batch of texts, their 64-bit hashes, and each text's offset into them."""

    spellings: pa.Array
    hashes: np.ndarray
    offsets: np.ndarray


def tokenize_texts(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Apply `translation_table` and split on separators. Return the words and per-text offsets."""
    data, text_offsets = to_bytes(texts)
    translated = (
        np.insert(data, text_offsets, _SPACE).tobytes().translate(translation_table)
    )
    in_word = np.frombuffer(translated, np.uint8) != _SPACE
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    words = from_bytes(
        translated.translate(None, b" "), lengths_to_offsets(ends - starts)
    )
    return words, np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))


def tokenize_and_hash(texts: pa.Array, translation_table: bytes) -> HashedWords:
    """Tokenize with `tokenize_texts` and hash each word."""
    words, offsets = tokenize_texts(texts, translation_table)
    encoded = words.dictionary_encode()
    return HashedWords(
        words, hash_strings(encoded.dictionary)[encoded.indices.to_numpy()], offsets
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position, including those that cross text boundaries."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, n):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[shift : shift + count]
    return ngrams


def ngram_starts(text_indices: np.ndarray, n: int) -> np.ndarray:
    """Return the start positions of n-grams within a single text, given each word's text index."""
    return np.flatnonzero(
        text_indices[: max(len(text_indices) - n + 1, 0)] == text_indices[n - 1 :]
    )
