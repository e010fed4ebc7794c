"""Token codecs, which pair a tokenizer with the byte sequence of each of its tokens."""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wiretone.llm.arrays import (
    from_bytes,
    from_values,
    lengths_to_offsets,
    cache_per_worker,
    sorted_unique,
    to_bytes,
    to_values,
)
from wiretone.llm.tokenizing import (
    Encoder,
    TokenizerFile,
    CachingWordEncoder,
    to_id_list_array,
    json_encoder,
    to_python_strings,
    word_offsets,
)

_SPACE = ord(" ")
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_WORDS_PER_CALL = 16

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): bytes([byte]) for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): bytes([byte])
    for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}

# This text fails to round-trip if a model applies whitespace or Unicode normalization.
_NORMALIZATION_PROBE = (
    "  Two\t\N{LATIN SMALL LIGATURE FI}  e\N{COMBINING ACUTE ACCENT}\n "
)


class TokenCodec(NamedTuple):
    """An encoder for space-prefixed texts, and the byte sequence of each token id.

    If `parts_words` is true, encoding the chunks from `split_at_spaces` and concatenating the
    results gives the same tokens as encoding the whole text.
    """

    encode: Encoder
    spellings: pa.Array
    parts_words: bool


def broadcast_codec(
    spark: SparkSession, file: TokenizerFile
) -> Callable[[], TokenCodec]:
    """Return a task-side `TokenCodec` loader for a byte-level .json or `sentencepiece` .model file.

    No special tokens are added, and special token strings in the input are encoded as plain text.
    A .model file is assumed to add the leading space itself.
    """
    builders = {".json": _build_byte_level_codec, ".model": _build_sentencepiece_codec}
    if file.suffix not in builders:
        raise ValueError(f"Expected a .json or a .model file, not {file.suffix!r}.")
    return cache_per_worker(spark, builders[file.suffix], file.content)


def split_at_spaces(text: pa.Array, chunk_size: int) -> pa.Array:
    """Split the text in a single-element array into chunks of roughly `chunk_size` bytes.

    Splits occur only before a space that follows a word, so a segment without such a boundary is
    left intact. No chunk consists of a single space.
    """
    data, text_offsets = to_bytes(text)
    split_offsets = [text_offsets]
    for start in range(chunk_size, len(data) - 1, chunk_size):
        window = data[:-1][start : start + chunk_size]
        boundaries = word_offsets(window, text_offsets[:0])
        split_offsets.append(start + boundaries[window[boundaries] == _SPACE][:1])
    return from_bytes(data, np.sort(np.concatenate(split_offsets))).cast(
        pa.large_string()
    )


def _build_byte_level_codec(content: bytes) -> TokenCodec:
    vocabulary = Tokenizer.from_buffer(content).get_vocab()
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = b"".join(
            _CHAR_TO_BYTE.get(char) or char.encode() for char in token
        )
    encode = json_encoder(content, specials_as_text=True)
    return TokenCodec(
        encode,
        pa.array(token_bytes, pa.large_binary()),
        isinstance(encode, CachingWordEncoder),
    )


def _build_sentencepiece_codec(content: bytes) -> TokenCodec:
    model = SentencePieceProcessor(model_proto=content)
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
    ]
    token_lengths = np.array(list(map(len, token_bytes)))
    n_prefix_tokens = len(model.encode("a"))

    def encode_texts(prefixed_texts: pa.Array) -> pa.Array:
        return to_id_list_array(
            [model.encode(text[1:]) for text in to_python_strings(prefixed_texts)]
        )

    def encode_words(words: pa.Array) -> pa.Array:
        """Encode words in chunks, then split the token ids by word.

        Each chunk is prefixed with a dummy word that absorbs the leading space added by the model.
        """
        data, offsets = to_bytes(words)
        trailing_space_ends = offsets[1:][data[offsets[1:] - 1] == _SPACE]
        split_offsets = np.concatenate(
            [offsets[::_WORDS_PER_CALL], trailing_space_ends, offsets[-1:]]
        )
        chunks = [
            f"a{chunk}"
            for chunk in to_python_strings(
                from_bytes(data, sorted_unique(split_offsets))
            )
        ]
        ids, _ = to_values(
            to_id_list_array(
                [
                    chunk_ids[n_prefix_tokens:]
                    for chunk_ids in model.encode(chunks, num_threads=1)
                ]
            )
        )
        return from_values(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )

    preserves_text = (
        b"".join(
            token_bytes[token_id] for token_id in model.encode(_NORMALIZATION_PROBE)
        )
        == f" {_NORMALIZATION_PROBE}".encode()
    )
    has_byte_fallback = sum(map(model.is_byte, range(len(model)))) == 256
    has_cross_word_tokens = any(re.search(rb"[^ ] ", token) for token in token_bytes)
    caching_encoder = CachingWordEncoder(encode_words, _find_word_offsets)

    def encode_by_words(prefixed_texts: pa.Array) -> pa.Array:
        # SentencePiece does not distinguish its whitespace marker from a space.
        return caching_encoder(pc.replace_substring(prefixed_texts, _SPACE_MARK, " "))

    splits_on_words = preserves_text and has_byte_fallback and not has_cross_word_tokens
    encode = encode_by_words if splits_on_words else encode_texts
    return TokenCodec(encode, pa.array(token_bytes, pa.large_binary()), splits_on_words)


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of the text boundaries and of the start of each run of spaces."""
    is_space = data == _SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
