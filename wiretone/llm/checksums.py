"""Vectorized masked CRC-32C checksums for batches of messages.

CRCs are linear: the CRC of a concatenation is the CRC of the first part, advanced by the length of
the second, XORed with the CRC of the second. The 32-bit words of all messages can therefore be
folded in lockstep, sixteen at a time, repeating until one value remains per message.
"""

from collections.abc import Sequence

import numpy as np

from wiretone.llm.arrays import lengths_to_offsets, concat_ranges

# The bit-reversed Castagnoli polynomial, and the masking constant used by record files.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)

_FOLD_FACTOR = 16


def _advance_crc(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    crc_bytes = (
        np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(*values.shape, 4)
    )
    low = table[0].take(crc_bytes[..., 0]) ^ table[1].take(crc_bytes[..., 1])
    return low ^ table[2].take(crc_bytes[..., 2]) ^ table[3].take(crc_bytes[..., 3])


def _build_tables() -> list[np.ndarray]:
    """Build lookup tables. Table `n` advances each CRC byte past `_FOLD_FACTOR ** n` zero words."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(32):
        table = (table >> 1) ^ (table & 1) * _POLYNOMIAL
    tables = []
    for _ in range(8):
        tables.append(table)
        for _ in range(_FOLD_FACTOR - 1):
            table = _advance_crc(table, tables[-1])
    return tables


def _compute_preset() -> bytes:
    """Return the prefix word that takes a CRC from zero to the standard all-ones initial value."""
    value = 0xFFFFFFFF
    for _ in range(32):
        value = ((value ^ int(_POLYNOMIAL)) << 1 | 1) if value >> 31 else value << 1
    return value.to_bytes(4, "little")


_TABLES = _build_tables()
_PRESET = _compute_preset()


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the CRC-32C of each message."""
    # Left-pad each message, because leading zeros leave a zero CRC unchanged.
    padded = [bytes(-len(message) % 4) + _PRESET + message for message in messages]
    values = np.frombuffer(b"".join(padded), "<u4")
    word_counts = np.array([len(message) // 4 for message in padded], np.int64)
    for table in _TABLES:
        if len(values) == len(messages):
            break
        n_rows = -(-word_counts // _FOLD_FACTOR)
        matrix = np.zeros((n_rows.sum(), _FOLD_FACTOR), np.uint32)
        matrix.put(
            concat_ranges(
                lengths_to_offsets(n_rows)[1:] * _FOLD_FACTOR - word_counts, word_counts
            ),
            values,
        )
        values, word_counts = matrix[:, 0], n_rows
        for column in range(1, _FOLD_FACTOR):
            values = _advance_crc(values, table) ^ matrix[:, column]
    return ~_advance_crc(values, _TABLES[0])


def masked_crc32c(messages: Sequence[bytes]) -> list[int]:
    """Return the CRC-32C of each message, masked by rotating it and adding a constant.

    Masking keeps the checksum effective for data that contains embedded checksums.
    """
    checksums = crc32c(messages)
    return ((checksums >> 15 | checksums << 17) + _MASK_DELTA).tolist()
