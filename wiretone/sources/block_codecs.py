"""Decompress Hadoop's `.snappy` and `.lz4` files one chunk at a time.

These files are a sequence of blocks. Each block starts with its uncompressed length, followed by
chunks that are each prefixed with their compressed length. Lengths are 32-bit and big-endian.
There are no checksums, so corruption is detected only if it invalidates a length or a chunk.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa

MAX_CHUNK_BYTES = 256 << 20

_LENGTH_BYTES = 4
_LZ4_MIN_MATCH = 4

ReadFn = Callable[[int], bytes]
DecompressFn = Callable[[bytes, int], bytes]


def read_chunks(read: ReadFn, decompress: DecompressFn) -> Iterator[bytes]:
    """Yield a file's decompressed chunks. Raise `OSError` if it is corrupt or truncated."""
    while first_byte := read(1):
        remaining_bytes = int.from_bytes(
            first_byte + _read_exact(read, _LENGTH_BYTES - 1), "big"
        )
        while remaining_bytes > 0:
            compressed_size = int.from_bytes(_read_exact(read, _LENGTH_BYTES), "big")
            content = decompress(
                _read_exact(read, _check_size_limit(compressed_size, MAX_CHUNK_BYTES)),
                remaining_bytes,
            )
            remaining_bytes -= len(content)
            yield content


def unpack_snappy(chunk: bytes, most_bytes: int) -> bytes:
    """Decompress a Snappy chunk, which starts with its uncompressed length as a varint."""
    n_bytes = 0
    for index, byte in enumerate(chunk[:5]):
        n_bytes |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            break
    return pa.decompress(
        chunk, _check_size_limit(n_bytes, most_bytes), "snappy", asbytes=True
    )


def unpack_lz4(chunk: bytes, most_bytes: int) -> bytes:
    """Decompress an LZ4 chunk. Arrow needs the uncompressed size, which the chunk doesn't store."""
    try:
        n_bytes = _lz4_decompressed_size(chunk)
    except IndexError:
        raise OSError("an LZ4 chunk is cut off") from None
    return pa.decompress(
        chunk, _check_size_limit(n_bytes, most_bytes), "lz4_raw", asbytes=True
    )


def _lz4_decompressed_size(chunk: bytes) -> int:
    """Sum a chunk's literal and match lengths. A token length of 15 continues in extra bytes."""
    pos = total = 0
    while True:
        literal_length, match_length = divmod(chunk[pos], 16)
        if literal_length == 15:
            pos, literal_length = _read_extended_length(chunk, pos, literal_length)
        pos = pos + literal_length
        total = total + literal_length
        if pos == len(chunk) - 1:
            return total
        pos += 2
        if match_length == 15:
            pos, match_length = _read_extended_length(chunk, pos, match_length)
        pos = pos + 1
        total = total + match_length + _LZ4_MIN_MATCH


def _read_extended_length(chunk: bytes, pos: int, length: int) -> tuple[int, int]:
    while chunk[pos := pos + 1] == 255:
        length += 255
    return pos, length + chunk[pos]


def _read_exact(read: ReadFn, n_bytes: int) -> bytes:
    if len(data := read(n_bytes)) < n_bytes:
        raise OSError("the file ends in the middle of a block")
    return data


def _check_size_limit(n_bytes: int, most_bytes: int) -> int:
    if not 0 < n_bytes <= min(most_bytes, MAX_CHUNK_BYTES):
        raise OSError(f"a chunk of {n_bytes} bytes does not fit its block")
    return n_bytes
