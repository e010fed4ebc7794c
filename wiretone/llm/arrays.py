"""Arrow and NumPy utilities for vectorized processing of text batches.

Variable-length sequences are stored contiguously in one flat array. Their `offsets` hold the start
of each sequence, followed by the total length.

Intermediate arrays are many times larger than the input texts, so tasks process slices of bounded
size. The slicing functions also lower the session's Arrow batch size, unless it is already
configured.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wiretone.session import set_defaults

SLICE_SIZE = 2 << 20
SLICE_ROWS = 1 << 14

_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + step * np.arange(
        offsets[-1]
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each element of a binary array without nulls."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def to_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array without nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def from_values(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the `lists` between each pair of consecutive offsets into one list."""
    values, inner_offsets = to_values(lists)
    return from_values(values, inner_offsets[offsets])


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Run `mapInArrow` over row slices whose `column` holds at most `slice_size` plus one row."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        return func(
            batch[rows]
            for batch in batches
            for rows in _iter_slices(batch[column], slice_size)
        )

    set_defaults(df.sparkSession, _ARROW_BATCH_CONF)
    return df.mapInArrow(apply, schema)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to a column without nulls, one slice at a time."""

    def apply(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(column[rows]) for rows in _iter_slices(column, SLICE_SIZE)]
        )

    set_defaults(SparkSession.active(), _ARROW_BATCH_CONF)
    return F.arrow_udf(apply, return_type)


def _iter_slices(column: pa.Array, slice_size: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    weights = np.maximum(length_func(column).to_numpy(), -(-slice_size // SLICE_ROWS))
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(weights)[:-1] // slice_size)
    ):
        yield slice(start, end)
        # Otherwise Arrow's memory pool retains the slice's freed memory, even on an idle worker.
        pa.default_memory_pool().release_unused()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *inputs: Any
) -> Callable:
    """Broadcast `inputs` and return a getter that tasks call to obtain `factory(*inputs)`.

    Each Python worker builds the object once and caches it for as long as it holds the broadcast.
    """
    broadcast_state = spark.sparkContext.broadcast({"inputs": inputs})

    def get_or_build():
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["inputs"])
        return state["built"]

    return get_or_build
