"""Export files, byte for byte, from the tables that store their contents.

Spark's built-in writers generate their own file names and append a separator to every row, so
tasks write directly through Arrow's file systems instead (local or mounted, HDFS, S3, GCS).
"""

import uuid
from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretone import folders
from wiretone.functions.file_names import (
    archive_part_name,
    delivery_file_name,
    build_name_sidecars,
    raw_piece_name,
)
from wiretone.functions.markup import RECORD_TAG, record_start_marker
from wiretone.operators.joins import broadcast_if_small
from wiretone.operators.lexicon import LIST_NAMES
from wiretone.sources.landing import FAILED_TABLE, FILES_FOLDER
from wiretone.workspace import checkpoint


def write_files(
    chunks_df: DataFrame, output_dir: str, order_by: Sequence[str] = ()
) -> None:
    """Create `output_dir` with one file per `name`, concatenating `content` sorted by `order_by`.

    Each file is written to a temporary path and renamed once complete, so failed or duplicate
    task attempts are safe.
    """
    uri = folders.create_new_folder(chunks_df.sparkSession, output_dir)

    def concat_chunks_by_name(batches):
        for batch in batches:
            runs = pc.run_end_encode(batch["name"])
            grouped_chunks = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["content"]
            )
            separator = pa.scalar(b"", batch["content"].type)
            yield from zip(
                runs.values.to_pylist(), pc.binary_join(grouped_chunks, separator)
            )

    def write_partition(batches):
        file_system, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        for name, chunks in groupby(
            concat_chunks_by_name(batches), key=lambda chunk: chunk[0]
        ):
            with file_system.open_output_stream(temp_path) as output:
                for _, content in chunks:
                    output.write(content.as_buffer())
            file_system.move(temp_path, f"{root}/{name}")
        yield from ()

    (
        chunks_df.repartition("name")
        .sortWithinPartitions("name", *order_by)
        .select("name", F.col("content").cast("binary"))
        .mapInArrow(write_partition, "name string")
        .write.format("noop")
        .mode("append")
        .save()
    )


def export_archive(
    lines_df: DataFrame,
    output_dir: str,
    record_tag: str = RECORD_TAG,
    part_bits: int | None = None,
) -> None:
    """Write a table of `file_name`, `line_no` and `line_text` as text files for `FileArchive`.

    Large files are written in parallel as parts of about `2 ** part_bits` lines, which concatenate
    to the original file. Parts are split between a record's tag name and the following space, the
    only position that is both a record boundary and a word boundary. A file with a gap of more than
    one part between such boundaries is split at line ends instead, and is slower to read. By
    default, parts are small enough to use all cores and are capped at about two million lines.
    """
    if part_bits is None:
        lines_per_core = (
            lines_df.count() // lines_df.sparkSession.sparkContext.defaultParallelism
        )
        part_bits = min(max((lines_per_core // 8).bit_length(), 12), 21)
    start_marker = record_start_marker(record_tag)
    boundary = f"{start_marker} "
    lines_df = lines_df.withColumn("region", F.shiftright("line_no", part_bits))
    regions_df = _assign_region_parts(lines_df, boundary, part_bits)

    line_no = F.col("line_no")
    line = F.concat("line_text", F.lit("\n"))
    split_pos = F.instr("line_text", boundary) + len(start_marker)
    name_before = F.col("name_before")
    name_after = F.col("name_after")

    def build_chunk(name, content):
        return F.struct(name.alias("name"), content.alias("content"))

    whole_line = F.array(
        build_chunk(
            F.when(line_no > F.col("cut_line"), name_after).otherwise(name_before), line
        )
    )
    split_line = F.array(
        build_chunk(name_before, F.left(line, split_pos - 1)),
        build_chunk(name_after, F.substr(line, split_pos)),
    )
    chunks_df = lines_df.join(
        broadcast_if_small(regions_df), ["file_name", "region"]
    ).select(
        "line_no",
        F.inline(
            F.when(line_no == F.col("cut_line"), split_line).otherwise(whole_line)
        ),
    )
    with_sidecars_df = chunks_df.unionByName(
        build_name_sidecars(regions_df), allowMissingColumns=True
    )
    write_files(with_sidecars_df, output_dir, ["line_no"])


def _assign_region_parts(
    lines_df: DataFrame, boundary: str, part_bits: int
) -> DataFrame:
    """Return each region's first line containing `boundary` and the part names on either side."""
    has_boundary = F.col("line_text").contains(boundary)
    regions_df = lines_df.groupBy("file_name", "region").agg(
        F.min(F.when(has_boundary, F.col("line_no"))).alias("cut_line"),
        F.count("*").alias("n_lines"),
    )
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("region").rowsBetween(
        Window.unboundedPreceding, -1
    )
    unsplit_line_count = F.when(F.isnull("cut_line"), F.col("n_lines")).otherwise(0)
    cuts_before = F.col("cuts_before")
    is_raw = F.col("is_raw")
    region_stats_df = (
        regions_df.withColumn("cuts_before", F.count("cut_line").over(preceding_window))
        .withColumn(
            "lines_before",
            F.coalesce(F.sum("n_lines").over(preceding_window), F.lit(0)),
        )
        .withColumn(
            "run",
            F.sum(unsplit_line_count).over(
                Window.partitionBy("file_name", cuts_before)
            ),
        )
        .withColumn("is_raw", F.max("run").over(file_window) > 2**part_bits)
    )

    def build_part_name(part_no: Column) -> Column:
        raw_name = raw_piece_name(F.shiftright("lines_before", part_bits))
        return F.when(is_raw, raw_name).otherwise(archive_part_name(part_no))

    # Both sides of a file's first split point map to part 1, so small files are not split.
    region_parts_df = region_stats_df.select(
        "file_name",
        "region",
        F.when(~is_raw, F.col("cut_line")).alias("cut_line"),
        build_part_name(F.greatest(cuts_before, F.lit(1))).alias("name_before"),
        build_part_name(cuts_before + 1).alias("name_after"),
    )
    return checkpoint(region_parts_df)


def export_word_lists(lines_df: DataFrame, output_dir: str) -> list[str]:
    """Write the positive and negative word lists from a table of lines and return their paths.

    Lines end in CRLF, so an entry that itself ends in CR round-trips unchanged.
    """
    content = F.concat("line_text", F.lit("\r\n")).alias("content")
    entries_df = lines_df.filter(F.col("list_name").isin(*LIST_NAMES))
    placeholders_df = lines_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(LIST_NAMES))), F.lit(None), F.lit("")
    )
    chunks_df = entries_df.select("list_name", "line_no", content).union(
        placeholders_df
    )
    named_chunks_df = chunks_df.withColumn("name", F.concat("list_name", F.lit(".txt")))
    write_files(named_chunks_df, output_dir, ["line_no"])
    return [f"{output_dir}/{name}.txt" for name in LIST_NAMES]


def export_deliveries(deliveries_df: DataFrame, output_dir: str) -> None:
    """Write a table of `delivery_id`, `file_name` and `raw_bytes` as a landing directory."""
    received_df = deliveries_df.filter(F.col("raw_bytes").isNotNull())
    files_df = received_df.select(
        delivery_file_name().alias("name"), F.col("raw_bytes").alias("content")
    )
    sidecars_df = build_name_sidecars(received_df).withColumn(
        "content", F.col("content").cast("binary")
    )
    write_files(files_df.union(sidecars_df), f"{output_dir}/{FILES_FOLDER}")
    failed_df = deliveries_df.filter(F.col("raw_bytes").isNull())
    failed_df.select("delivery_id", "file_name", "raw_bytes").write.parquet(
        f"{output_dir}/{FAILED_TABLE}"
    )
