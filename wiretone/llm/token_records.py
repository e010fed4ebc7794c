"""Storage for token ids as length-delimited binary records, with an index for shuffled reads.

All numbers are little-endian. Records use TFRecord framing:

    uint64 length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of payload

Each payload holds one document:

    int64 doc_id | uint8 1 if it has an id | uint8 bytes per token, 2 or 4 | the token ids

A store contains the record files in `records/` and a Parquet table with one row per record in
`index/`. Each task attempt writes its own file, and only files referenced by the committed index
belong to the store, so task failures and duplicate attempts are safe.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wiretone import folders
from wiretone.llm.arrays import (
    SLICE_SIZE,
    from_bytes,
    from_values,
    map_slices,
    lengths_to_offsets,
    run_offsets,
    to_values,
)
from wiretone.llm.checksums import masked_crc32c
from wiretone.llm.rows import doc_key_columns, text_or_empty
from wiretone.llm.tokenizing import read_tokenizer, broadcast_encoder
from wiretone.operators.joins import broadcast_if_small
from wiretone.workspace import checkpoint_to_parquet

RECORDS_FOLDER = "records"
INDEX_TABLE = "index"
INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, file string, offset long, n_bytes long"
)

_PAYLOAD_SLICE = slice(12, -4)
_DOC_HEADER_FORMAT = "<q?B"


def write_records(
    docs: DataFrame, store_path: str, tokenizer_path: str, end_id: int
) -> None:
    """Encode each row's full text, append `end_id`, and write the token ids to a new store.

    Records are sorted by ascending `doc_id` across files in file name order. Null ids come last,
    ties are broken by text hash, and duplicate rows each get a record. A null or empty text
    produces only `end_id`. Other columns are ignored, and empty input produces an empty store.
    The store must be on a file system that Arrow can write to from every executor: a shared mount,
    HDFS, S3 or GCS. Long texts are never truncated; each must fit in one task's memory with its
    working arrays.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, read_tokenizer(tokenizer_path))
    uri = folders.create_new_folder(spark, f"{store_path}/{RECORDS_FOLDER}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, root = FileSystem.from_uri(uri)
        file_name = f"{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}.rec"
        tokens_written = bytes_written = 0
        with file_system.open_output_stream(f"{root}/{file_name}") as output:
            for batch in chain([first_batch], batches):
                ids, offsets = to_values(get_encoder()(batch["text"]))
                sequences = [
                    np.append(ids[start:end], end_id)
                    for start, end in pairwise(offsets)
                ]
                records = frame_records(
                    list(map(_serialize, batch["doc_id"].to_pylist(), sequences))
                )
                output.write(b"".join(records))
                token_offsets = tokens_written + lengths_to_offsets(
                    np.diff(offsets) + 1
                )
                byte_offsets = bytes_written + lengths_to_offsets(
                    [len(record) for record in records]
                )
                tokens_written, bytes_written = token_offsets[-1], byte_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "start": token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                        "file": pa.repeat(file_name, len(batch)),
                        "offset": byte_offsets[:-1],
                        "n_bytes": np.diff(byte_offsets),
                    }
                )

    # Sort before encoding so that the range partitioner's sampling pass does not run the tokenizer.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    partitioned_docs = docs.select(
        *doc_key_columns(), text_or_empty()
    ).repartitionByRange(*sort_keys)
    index = map_slices(
        partitioned_docs.sortWithinPartitions(*sort_keys),
        "text",
        write_partition,
        INDEX_SCHEMA,
    )
    _to_global_offsets(checkpoint_to_parquet(index, "record-index")).write.parquet(
        f"{store_path}/{INDEX_TABLE}"
    )


def read_index(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the index of each record's `doc_id`, global token offset (`start`) and file location."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{store_path}/{INDEX_TABLE}")


def read_records(
    spark: SparkSession,
    store_path: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read `doc_id` and `ids` from every record in the store, along with `start` from the index.

    `ids` is an array, or a binary column of little-endian uint32 values if `packed` is true.

    If `shuffle_seed` is set, records are returned in a random order that depends only on the seed.
    Only the index is shuffled; each record is fetched by its offset. A corrupt or truncated record
    raises an error.
    """
    uri = folders.to_arrow_uri(spark, f"{store_path}/{RECORDS_FOLDER}")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            byte_offsets = lengths_to_offsets(batch["n_bytes"].to_numpy())[:-1]
            for start, end in pairwise(run_offsets(byte_offsets // SLICE_SIZE)):
                entries = batch[start:end]
                payloads = unframe_records(
                    list(_read_indexed_records(file_system, root, entries.to_pylist()))
                )
                doc_ids, sequences = zip(*map(_deserialize, payloads))
                values = np.concatenate(sequences, dtype="<u4")
                offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
                if packed:
                    ids = from_bytes(values, offsets * values.itemsize).cast(
                        pa.binary()
                    )
                else:
                    ids = from_values(values.astype(np.int32), offsets)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": entries["start"],
                        "ids": ids,
                    }
                )

    index = read_index(spark, store_path)
    # The index is tiny relative to the records, so Spark would coalesce it into too few partitions.
    n_partitions = max(index.select("file").distinct().count(), 1)
    sort_key = (
        "start" if shuffle_seed is None else F.xxhash64("start", F.lit(shuffle_seed))
    )
    entries = index.drop("doc_id", "n_tokens").repartitionByRange(
        n_partitions, sort_key
    )
    return entries.sortWithinPartitions(sort_key).mapInArrow(
        read_partition,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def frame_records(payloads: list[bytes]) -> list[bytes]:
    """Frame each payload as a record with a length prefix and both checksums."""
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    fields = zip(lengths, masked_crc32c(lengths), payloads, masked_crc32c(payloads))
    return [
        length
        + struct.pack("<I", length_crc)
        + payload
        + struct.pack("<I", payload_crc)
        for length, length_crc, payload, payload_crc in fields
    ]


def unframe_records(records: list[bytes]) -> list[bytes]:
    """Return each record's payload, raising `ValueError` on any length or checksum mismatch."""
    payloads = [record[_PAYLOAD_SLICE] for record in records]
    if frame_records(payloads) != records:
        raise ValueError("A record is damaged: its length or a checksum is wrong.")
    return payloads


def _serialize(doc_id: int | None, ids: np.ndarray) -> bytes:
    bytes_per_token = 2 if ids.max() < 1 << 16 else 4
    header = struct.pack(
        _DOC_HEADER_FORMAT, doc_id or 0, doc_id is not None, bytes_per_token
    )
    return header + ids.astype(f"<u{bytes_per_token}").tobytes()


def _deserialize(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, bytes_per_token = struct.unpack_from(_DOC_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=struct.calcsize(_DOC_HEADER_FORMAT)
    )
    return doc_id if has_id else None, ids


def _read_indexed_records(
    file_system: FileSystem, root: str, entries: list[dict]
) -> Iterator[bytes]:
    for file_name, file_entries in groupby(entries, key=lambda entry: entry["file"]):
        with file_system.open_input_file(f"{root}/{file_name}") as file:
            for entry in file_entries:
                yield file.read_at(entry["n_bytes"], entry["offset"])


def _to_global_offsets(index: DataFrame) -> DataFrame:
    """Convert `start` from a per-file token offset to a global offset across the store."""
    # An unpartitioned window is safe here because its input has only one row per file.
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_totals = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    preceding_tokens = F.coalesce(F.sum("total").over(preceding_files), F.lit(0))
    file_offsets = file_totals.select("file", preceding_tokens.alias("before"))
    joined = index.join(broadcast_if_small(file_offsets), "file")
    return joined.withColumn("start", F.col("start") + F.col("before")).select(
        *index.columns
    )
