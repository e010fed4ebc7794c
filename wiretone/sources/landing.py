"""Read small delivered files as rows of `delivery_id`, `file_name` and `raw_bytes`.

A delivery is identified by its file name, modification time and size, so a file redelivered under
the same name counts as a new delivery. Exported deliveries keep their original ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone import folders
from wiretone.operators.joins import with_hash_join_hint
from wiretone.sources.listing import instalments, list_tree
from wiretone.sources.manifest import (
    FILE_SCHEMA,
    File,
    list_files,
    scan_files,
    scanned_path,
)
from wiretone.sources.tables import create_table_from_rows

DELIVERY_SCHEMA = "delivery_id bigint, file_name string, raw_bytes binary"

# A failed transfer leaves no file, so landing folders record these deliveries in a separate table.
FAILED_TABLE = "failed"
FILES_FOLDER = "files"


def read_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return one row per non-hidden file. Use `FileArchive` for large files."""
    files, _ = list_files(spark, paths)
    input_paths = paths if isinstance(paths, str) else list(paths)
    return _join_file_metadata(
        spark.read.load(input_paths, "binaryFile", recursiveFileLookup=True), files
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all deliveries that `export_deliveries` wrote to a folder, including failed ones."""
    failed = spark.read.schema(DELIVERY_SCHEMA).parquet(f"{folder}/{FAILED_TABLE}")
    return read_files(spark, f"{folder}/{FILES_FOLDER}").unionByName(failed)


def ingest_deliveries(spark: SparkSession, folder: str, inbox: str) -> None:
    """Append a folder's deliveries to the Parquet table `inbox`, skipping those already ingested.

    A stream reading the inbox can replay a batch even after the source files have been replaced.
    Files must be complete when they appear; prefix the name with a dot to hide one while writing.
    """
    new_files = list_tree(spark, folder).files.select("*", _delivery_id())
    if folders.exists(spark, inbox):
        ingested = spark.read.schema(DELIVERY_SCHEMA).parquet(inbox)
        new_files = new_files.join(ingested, "delivery_id", "left_anti")
    else:
        folders.create_new_folder(spark, inbox)
    for files in instalments(new_files):
        _join_file_metadata(scan_files(spark, files, "binaryFile"), files).write.mode(
            "append"
        ).parquet(inbox)


def _delivery_id() -> Column:
    return F.coalesce("number", F.xxhash64("file_name", "modified", "n_bytes")).alias(
        "delivery_id"
    )


def _assign_delivery_ids(spark: SparkSession, files: list[File]) -> DataFrame:
    return create_table_from_rows(spark, FILE_SCHEMA, files).select(
        _delivery_id(), "file_name", "path"
    )


def _join_file_metadata(scan_df: DataFrame, files: list[File]) -> DataFrame:
    """Return one delivery row per listed file, including the empty files that a scan skips."""
    spark = scan_df.sparkSession
    contents = scan_df.filter(F.col("length") > 0).select(scanned_path(), "content")
    non_empty_files = _assign_delivery_ids(
        spark, [file for file in files if file.n_bytes]
    )
    empty_files = _assign_delivery_ids(
        spark, [file for file in files if not file.n_bytes]
    )
    return (
        contents.join(with_hash_join_hint(non_empty_files), "path")
        .unionByName(empty_files.withColumn("content", F.lit(b"")))
        .select("delivery_id", "file_name", F.col("content").alias("raw_bytes"))
    )
