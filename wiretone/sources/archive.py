"""Read an archive of tagged newswire files, stored as text files or as a table of lines.

In both cases, large files are split across tasks and only a single record has to fit in memory.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from copy import copy
from functools import cached_property
from itertools import chain, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wiretone.functions.columns import with_pushdown_barrier
from wiretone.functions.file_names import is_raw_piece
from wiretone.functions.markup import (
    DEFAULT_TAGS,
    Tags,
    closing_tag,
    record_start_marker,
)
from wiretone.functions.text import (
    STOP_WORDS,
    decode_utf8,
    count_occurrences,
    split_literal,
)
from wiretone.operators.ordered import with_running_sums
from wiretone.operators.words import explode_words
from wiretone.session import (
    get_size_setting_bytes,
    resolve_settings,
    set_defaults,
    temporary_settings,
)
from wiretone.sources import streamed
from wiretone.sources.manifest import (
    SKIPPED_SCHEMA,
    File,
    Skipped,
    list_files,
    scan_files,
    scanned_path,
)
from wiretone.sources.tables import create_table_from_rows
from wiretone.workspace import checkpoint, checkpoint_to_parquet

LONG_SENTENCE = 1 << 20

_SENTENCE_END = ". "
_SPLIT = ("_uri", "_split", "_length", "_task")
_BLOCK = ("file_name", "block_no")
_LARGEST_SPLIT_TABLE = 256 << 20

ArchiveTransform = Callable[["Archive"], DataFrame]


def size_based_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which scans balance their partitions by file size.

    Spark's default file open cost is 4 MB. In an archive with many small files and a few large
    ones, that skews most of the text into a single task.
    """
    settings = resolve_settings(spark, {"spark.sql.files.openCostInBytes": "128k"})
    return temporary_settings(spark, settings)


class Archive(ABC):
    """A set of newswire files marked up with `tags`. Files not read are listed in `skipped`."""

    def __init__(self, tags: Tags):
        self.tags = tags
        self.skipped: list[Skipped] = []

    @abstractmethod
    def records(self, **columns: Column) -> DataFrame:
        """Return one row per record: `file_name`, `news_no` and `columns`, derived from `record`.

        `record` is the raw text from an opening tag to the next one or the end of the file, and
        `news_no` is its 1-based position in the file. Text before the first record is ignored.
        """

    def through(self, *tags: str) -> "Archive":
        """Return a view for columns that only need each record until all `tags` have closed.

        `record` may be truncated after that point, so long trailing junk is never held in memory.
        """
        return self

    def unnumbered_records(self, **columns: Column) -> DataFrame:
        """Return `records` without `news_no`, which may be cheaper to compute."""
        return self.records(**columns).drop("news_no")

    def stored_records(self, **columns: Column) -> DataFrame:
        """Eagerly materialize `records`. Use this for columns that are small or read repeatedly."""
        return checkpoint_to_parquet(self.records(**columns), "records")

    @abstractmethod
    def text(self) -> DataFrame:
        """Return the full text of the files as `file_key` and `text`, split only at spaces."""

    def passages(self) -> DataFrame:
        """Return the same words as `text`, in chunks that may be longer and lack a final period."""
        return self.text()

    @abstractmethod
    def with_file_name(self, rows: DataFrame) -> DataFrame:
        """Replace `file_key` with the matching `file_name`. Apply this after aggregating."""

    @abstractmethod
    def file_names(self) -> DataFrame:
        """Return one `file_name` row per file, including empty files."""

    def skipped_files(self, spark: SparkSession) -> DataFrame:
        """Return the `skipped` files as a DataFrame."""
        return create_table_from_rows(spark, SKIPPED_SCHEMA, self.skipped)

    def instalments(self) -> Iterator["Archive"]:
        """Yield this archive as a single batch, so batched jobs accept it like a `FileTree`."""
        yield self

    def gather(self, compute: ArchiveTransform, total: str | None = None) -> DataFrame:
        """Apply `compute` to this archive. `total` is ignored because there is only one batch."""
        return compute(self)


class FileArchive(Archive):
    """An archive of UTF-8 text files, given as files, folders or globs and listed by `list_files`.

    Paths are listed once, and duplicate file names raise an error. The parts that `export_archive`
    writes for a large file are read as one file. Records are split by Spark's text reader. The
    `streamed` reader is used only for files that Spark cannot handle, such as those with a very
    long gap between records, and for small compressed files when there are many of them.
    """

    def __init__(
        self, spark: SparkSession, paths: str | Sequence[str], tags: Tags = DEFAULT_TAGS
    ):
        super().__init__(tags)
        self.spark = spark
        files, self.skipped = list_files(spark, paths)
        self._parts = _group_files_by_name(files)
        self._ends: Sequence[str] = ()

    @classmethod
    def of(
        cls, spark: SparkSession, files: Iterable[File], tags: Tags = DEFAULT_TAGS
    ) -> "FileArchive":
        """Create an archive from files that have already been listed."""
        archive = cls(spark, [], tags)
        archive._parts = _group_files_by_name(files)
        return archive

    @property
    def names(self) -> list[str]:
        """The file names, in sorted order."""
        return list(self._parts)

    @property
    def files(self) -> list[File]:
        """The physical files, with one entry per part."""
        return [part for parts in self._parts.values() for part in parts]

    def subset(self, names: Iterable[str]) -> "FileArchive":
        """Return an archive of only the named files, without relisting or opening the others."""
        parts = (part for name in names for part in self._parts[name])
        return self.of(self.spark, parts, self.tags)

    def through(self, *tags: str) -> "FileArchive":
        view = copy(self)
        # Share the cached `_streamed` result so the files are probed only once across all views.
        view._streamed, view._ends = self._streamed, [closing_tag(tag) for tag in tags]
        return view

    def records(self, **columns: Column) -> DataFrame:
        # One scan counts the rows per split and a second parses them, so no text is copied or
        # shuffled. Both must produce the same splits, even if the cluster scales up in between.
        parallelism = self.spark.sparkContext.defaultParallelism
        set_defaults(self.spark, {"spark.sql.files.minPartitionNum": str(parallelism)})
        chunks = self._chunks()
        parsed = chunks.select(*_SPLIT, "_row", with_pushdown_barrier(**columns))
        return self._numbered(parsed, self._offsets(chunks))

    def unnumbered_records(self, **columns: Column) -> DataFrame:
        parsed = self._chunks().select(
            F.col("_uri").alias("file_key"), "_split", with_pushdown_barrier(**columns)
        )
        flagged = self._with_listing(
            parsed.withColumn("_is_first", _is_first_row_of_file())
        )
        is_preamble = F.col("_is_first") & (F.col("_part") == 0)
        return flagged.filter(~is_preamble).select("file_name", *columns)

    def stored_records(self, **columns: Column) -> DataFrame:
        with size_based_splits(self.spark):
            parsed = self._chunks().select(
                *_SPLIT, "_row", with_pushdown_barrier(**columns)
            )
            staged = checkpoint_to_parquet(parsed, "records")
        return self._numbered(staged, checkpoint(self._offsets(staged)))

    def text(self) -> DataFrame:
        chunks = self._cut_at(" ", self._raw_exports(), keep_first=True)
        return chunks.select("_uri", "value").toDF("file_key", "text")

    def passages(self) -> DataFrame:
        # One row per sentence is much cheaper than one per word, but each must fit in memory.
        raw_parts = set(chain.from_iterable(self._raw_exports()))
        candidates = (file for file in self.files if file not in raw_parts)
        prose_files = streamed.find_files_without_long_gap(
            self.spark, candidates, _SENTENCE_END, LONG_SENTENCE
        )
        sentences = scan_files(self.spark, prose_files, "text", lineSep=_SENTENCE_END)
        remaining = self.of(
            self.spark, set(self.files).difference(prose_files), self.tags
        )
        return remaining.text().union(sentences.select("_metadata.file_path", "value"))

    def word_counts(self, stop_words: Collection[str] = STOP_WORDS) -> DataFrame:
        """Count words across all files, pre-aggregating so each distinct chunk is cleaned once."""
        chunk_counts = self.text().groupBy("text").count()
        words = explode_words(chunk_counts, "text", ["count"], stop_words)
        return words.groupBy("word").agg(F.sum("count").alias("freq"))

    def with_file_name(self, rows: DataFrame) -> DataFrame:
        return self._with_listing(rows).drop("file_key", "_file", "_part")

    def file_names(self) -> DataFrame:
        return create_table_from_rows(self.spark, "file_name string", zip(self.names))

    def _raw_exports(self) -> list[list[File]]:
        return [parts for parts in self._parts.values() if is_raw_piece(parts[0].path)]

    @cached_property
    def _streamed(self) -> list[list[File]]:
        groups = [
            parts for parts in self._parts.values() if not is_raw_piece(parts[0].path)
        ]
        marker = record_start_marker(self.tags.record)
        files = list(chain.from_iterable(groups))
        to_stream = set(streamed.select_small_compressed_files(self.spark, files))
        remaining = [file for file in files if file not in to_stream]
        to_stream.update(
            streamed.find_files_with_long_gap(self.spark, remaining, marker)
        )
        return [
            *self._raw_exports(),
            *(parts for parts in groups if not to_stream.isdisjoint(parts)),
        ]

    def _chunks(self) -> DataFrame:
        """Return one row per file preamble and per record, with increasing row ids."""
        marker = record_start_marker(self.tags.record)
        record = F.concat(F.lit(marker), decode_utf8("value")).alias("record")
        return self._cut_at(marker, self._streamed, ends=self._ends).select(
            *_SPLIT, "_row", record
        )

    def _cut_at(
        self, separator: str, streamed_groups: list[list[File]], **options
    ) -> DataFrame:
        """Split text on `separator` into `value`, using `stream_chunks` for `streamed_groups`."""
        to_stream = {part for parts in streamed_groups for part in parts}
        to_scan = (file for file in self.files if file not in to_stream)
        chunks = scan_files(self.spark, to_scan, "text", lineSep=separator).select(
            F.col("_metadata.file_path").alias("_uri"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.col("_metadata.file_block_length").alias("_length"),
            F.spark_partition_id().alias("_task"),
            F.monotonically_increasing_id().alias("_row"),
            "value",
        )
        if not streamed_groups:
            return chunks
        return chunks.unionByName(
            streamed.stream_chunks(self.spark, streamed_groups, separator, **options)
        )

    def _offsets(self, counted: DataFrame) -> DataFrame:
        """Return each split's `file_name` and the `_offset` that maps its row ids to positions."""
        splits = counted.groupBy(*_SPLIT).agg(
            F.min("_row").alias("first"), F.count("*").alias("n")
        )
        file_window = Window.partitionBy("_file").orderBy("_part", "_split")
        offset = F.sum("n").over(file_window) - F.col("n") - F.col("first")
        return self._with_listing(splits.withColumn("file_key", F.col("_uri"))).select(
            *_SPLIT, "file_name", offset.alias("_offset")
        )

    def _numbered(self, parsed: DataFrame, offsets: DataFrame) -> DataFrame:
        """Convert row ids to record positions using per-split `offsets`, and drop the preambles."""
        checked_offset = F.coalesce(
            "_offset", F.raise_error("Two scans split the files differently.")
        )
        columns = parsed.drop(*_SPLIT, "_row").columns
        return (
            parsed.join(self._broadcast_per_split(offsets), list(_SPLIT), "left")
            .select(
                "file_name", (F.col("_row") + checked_offset).alias("news_no"), *columns
            )
            .filter(F.col("news_no") > 0)
        )

    def _with_listing(self, rows: DataFrame) -> DataFrame:
        """Add the `file_name`, file index (`_file`) and part index (`_part`) of each `file_key`."""
        entries = (
            (part.path, name, file_no, part_no)
            for file_no, (name, parts) in enumerate(self._parts.items())
            for part_no, part in enumerate(parts)
        )
        schema = "path string, file_name string, _file bigint, _part bigint"
        listing = self._broadcast_per_split(
            create_table_from_rows(self.spark, schema, entries)
        )
        with_path = rows.withColumn("path", scanned_path("file_key"))
        return with_path.join(listing, "path", "left").drop("path")

    def _broadcast_per_split(self, rows: DataFrame) -> DataFrame:
        """Broadcast a table with at most one row per split, if its estimated size is small."""
        split_bytes = get_size_setting_bytes(
            self.spark, "spark.sql.files.maxPartitionBytes"
        )
        estimated_bytes = sum(
            (2 * len(file.path) + 64) * (1 + file.n_bytes // split_bytes)
            for file in self.files
        )
        return F.broadcast(rows) if estimated_bytes <= _LARGEST_SPLIT_TABLE else rows


class LineArchive(Archive):
    """An archive stored as unordered rows of `file_name`, `line_no` and `line_text`.

    `line_no` must be unique within a file. One shuffle groups the lines into blocks of at most
    `2 ** block_bits` lines. Text between a block's first and last separator stays in its task. Only
    the two edge fragments are shuffled again, to be merged with those of adjacent blocks.
    """

    def __init__(
        self, lines: DataFrame, tags: Tags = DEFAULT_TAGS, block_bits: int = 12
    ):
        super().__init__(tags)
        self._lines = lines.withColumn("block_no", F.shiftright("line_no", block_bits))
        self._block_bits = block_bits

    def records(self, **columns: Column) -> DataFrame:
        marker = record_start_marker(self.tags.record)
        position = F.col("position")
        interiors, edges = self._cut(
            marker, F.sum(count_occurrences("line_text", marker))
        )
        inner = (
            interiors.select(
                "*",
                F.posexplode(split_literal("block", marker)).alias("position", "text"),
            )
            .filter((position > 0) & (position < F.col("n_cuts")))
            .select(
                "file_name", (F.col("cuts_before") + position).alias("news_no"), "text"
            )
        )
        chunks = inner.union(_merge_edge_fragments(edges.filter(F.col("piece_no") > 0)))
        records = chunks.withColumn("record", F.concat(F.lit(marker), "text"))
        return records.select("file_name", "news_no", with_pushdown_barrier(**columns))

    def stored_records(self, **columns: Column) -> DataFrame:
        # In one pass, checkpoint each block's parsed inner records and its raw edge fragments.
        marker = record_start_marker(self.tags.record)
        position = F.col("position")
        record = F.concat(F.lit(marker), "text")
        fields = F.struct(*(value.alias(name) for name, value in columns.items()))
        is_edge = (position == 0) | (position == F.col("n_cuts"))
        stored_columns = {
            "text": F.when(is_edge, F.col("text")),
            "fields": F.when(~is_edge, fields),
        }
        chunks = checkpoint_to_parquet(
            _repartition_by_block(self._lines.dropna(subset="line_text"))
            .groupBy(*_BLOCK)
            .agg(_concat_block_text())
            .withColumn("n_cuts", count_occurrences("block", marker))
            .select(
                "*",
                F.posexplode(split_literal("block", marker)).alias("position", "text"),
            )
            .withColumn("record", record)
            .withColumns(stored_columns)
            .select(*_BLOCK, "n_cuts", position, *stored_columns),
            "records",
        )

        edges = checkpoint(chunks.filter(is_edge).drop("fields"))
        block_stats = self._with_cuts_before(
            edges.filter(position == 0).select(*_BLOCK, "n_cuts")
        )
        record_no = F.col("cuts_before") + position
        fragments = edges.join(
            block_stats.hint("shuffle_hash"), list(_BLOCK)
        ).withColumn("piece_no", record_no)
        edge_records = (
            _merge_edge_fragments(fragments.filter(F.col("piece_no") > 0))
            .withColumn("record", record)
            .select("file_name", "piece_no", with_pushdown_barrier(**columns))
        )

        # Grouping by the join keys lets Spark eliminate the left join when `news_no` is unused.
        offsets = block_stats.groupBy(*_BLOCK).agg(
            F.min("cuts_before").alias("cuts_before")
        )
        inner = (
            chunks.filter(~is_edge)
            .dropna(subset=_BLOCK)
            .join(offsets.hint("shuffle_hash"), list(_BLOCK), "left")
            .select("file_name", record_no.alias("news_no"), "fields.*")
        )
        return inner.union(checkpoint_to_parquet(edge_records, "records"))

    def text(self) -> DataFrame:
        # Treat everything from a block's first space to its last as a single separator.
        interiors, edges = self._cut(
            " ", F.max(F.col("line_text").contains(" ").cast("long"))
        )
        head_bytes, tail_bytes = (
            F.octet_length(F.substring_index("block", " ", side)) for side in (1, -1)
        )
        inner_bytes = F.octet_length("block") - head_bytes - tail_bytes
        inner = F.substr(
            F.col("block").cast("binary"), head_bytes + 1, inner_bytes
        ).cast("string")
        chunks = interiors.select("file_name", inner).union(
            _merge_edge_fragments(edges).drop("piece_no")
        )
        return chunks.toDF("file_key", "text")

    def with_file_name(self, rows: DataFrame) -> DataFrame:
        return rows.withColumnRenamed("file_key", "file_name")

    def file_names(self) -> DataFrame:
        return self._lines.select("file_name").distinct()

    def _cut(
        self, separator: str, separator_count: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Split the blocks into their interiors and edge fragments.

        An interior's `block` spans the first to the last line containing a separator. An edge is
        the `text` before the first separator or after the last, and its `piece_no` is the number of
        separators preceding it in the file.
        """
        keys, line_no = list(_BLOCK), F.col("line_no")
        separator_line_no = F.when(F.col("line_text").contains(separator), line_no)
        bounds = F.min(separator_line_no).alias("first"), F.max(
            separator_line_no
        ).alias("last")
        block_stats = self._with_cuts_before(
            checkpoint(
                self._lines.groupBy(*keys).agg(separator_count.alias("n_cuts"), *bounds)
            )
        )

        # This shuffle is identical in every branch of the query, so Spark reuses the exchange.
        by_block = _repartition_by_block(self._lines.filter(line_no.isNotNull()))
        lines = by_block.join(block_stats.hint("shuffle_hash"), keys)

        def build_blocks(condition: Column) -> DataFrame:
            return (
                lines.filter(condition)
                .groupBy(*keys, "n_cuts", "cuts_before")
                .agg(_concat_block_text())
            )

        first, last = F.col("first"), F.col("last")
        head_and_tail = F.array(
            *(F.substring_index("block", separator, side) for side in (1, -1))
        )
        edges = (
            build_blocks(first.isNull() | (line_no <= first) | (line_no >= last))
            .select("*", F.posexplode(head_and_tail).alias("is_tail", "text"))
            .filter(F.col("is_tail") <= F.col("n_cuts"))
            .withColumn(
                "piece_no", F.col("cuts_before") + F.col("is_tail") * F.col("n_cuts")
            )
        )
        return build_blocks(line_no.between(first, last)), edges

    def _with_cuts_before(self, blocks: DataFrame) -> DataFrame:
        """Add `cuts_before`, the sum of `n_cuts` over the preceding blocks of the same file."""
        return with_running_sums(
            blocks,
            keys=["file_name"],
            order=["block_no"],
            sums={"cuts_so_far": F.col("n_cuts")},
            slice_no=F.shiftright("block_no", self._block_bits),
        ).withColumn("cuts_before", F.col("cuts_so_far") - F.col("n_cuts"))


def _group_files_by_name(files: Iterable[File]) -> dict[str, list[File]]:
    sorted_files = sorted(files, key=lambda file: (file.name, file.number or 0))
    for previous, current in pairwise(sorted_files):
        if previous.name == current.name and previous.number in (None, current.number):
            raise ValueError(
                f"{previous.path} and {current.path} are both named {previous.name!r}."
            )
    parts_by_name = {}
    for file in sorted_files:
        parts_by_name.setdefault(file.name, []).append(file)
    return parts_by_name


def _is_first_row_of_file() -> Column:
    """Flag the first row of each `file_key`. Rows must still be in scan order.

    Spark's built-in functions cannot access the previous row without a shuffle, so this uses an
    Arrow UDF and sends only the keys to Python.
    """

    def is_new_key(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key = ""
        for keys in batches:
            shifted = pa.concat_arrays([pa.array([last_key], keys.type), keys])
            yield pc.and_(pc.not_equal(keys, shifted[:-1]), pc.not_equal(keys, ""))
            last_key = shifted[-1].as_py()

    first_split_key = F.when(F.col("_split") == 0, F.col("file_key")).otherwise("")
    return F.arrow_udf(is_new_key, "boolean").asNondeterministic()(first_split_key)


def _repartition_by_block(lines: DataFrame) -> DataFrame:
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(n_partitions, *_BLOCK)


def _concat_block_text() -> Column:
    return F.concat(_concat_ordered("line_text", "line_no", "\n"), F.lit("\n")).alias(
        "block"
    )


def _merge_edge_fragments(edges: DataFrame) -> DataFrame:
    text = _concat_ordered("text", "block_no", "").alias("text")
    return edges.groupBy("file_name", "piece_no").agg(text)


def _concat_ordered(text: str, order: str, separator: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order, text)))[text], separator
    )
