"""Tests that records are read after a preamble of any length without buffering the preamble."""

import bz2
import gzip
import math
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import chain, repeat

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force as plain
from tests import samples
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect,
    collect_sorted_rows,
)
from tests.odd_rows import EdgeCaseGenerator
from tests.samples import story, write_folder
from wiretone.operators import records
from wiretone.plans.growing import IncrementalArchiveLoader
from wiretone.queries import archive as jobs
from wiretone.session import temporary_settings
from wiretone.sinks.documents import DocumentStore
from wiretone.sinks.files import export_archive
from wiretone.sources import raw_files, streamed
from wiretone.sources.archive import FileArchive
from wiretone.sources.streamed import split_records, find_files_with_long_gap
from wiretone.sources.tables import SCHEMAS, table_path

# The preamble and the invalid byte are synthetic. The preamble closely resembles a record.
PREAMBLE = "<STOR <TITLE>note</TITLE><BODY>not news</BODY></STORY> é\n" * 40
NEWS = (
    b"<STORY><TITLE>caf\xe9</TITLE>"
    + "".join(EdgeCaseGenerator(n).record() for n in range(30)).encode()
)
COMPRESSORS = {
    "": bytes,
    ".gz": gzip.compress,
    ".bz2": bz2.compress,
    ".deflate": zlib.compress,
    ".zst": lambda raw: pa.compress(raw, "zstd", asbytes=True),
}


@pytest.fixture
def notes_are_long(monkeypatch):
    monkeypatch.setattr(streamed, "LONG_PREAMBLE", len(PREAMBLE) // 2)


@pytest.mark.parametrize("seed", range(20))
def test_split_records_yields_each_record_once_for_any_block_and_split_size(seed):
    rng = random.Random(seed)
    text = (
        b"".join(rng.choices([b"<STORY", b"<STOR", b"<", b"Y", b"text"], k=60)) + b"\n"
    )
    for block_size, split_size in ((1, 1), (2, 7), (5, 3), (16, 40), (1000, 1000)):
        actual = []
        for offset in range(0, len(text), split_size):
            blocks = (
                text[start : start + block_size]
                for start in range(offset, len(text), block_size)
            )
            actual += split_records(blocks, b"<STORY", split_size)
        assert actual == text.split(b"<STORY")[1:]


def test_preamble_is_not_buffered_and_scan_stops_at_split_boundary():
    block = b"notes " * 10_000
    tracemalloc.start()
    actual = list(
        split_records(chain(repeat(block, 5000), [b"<STORY>a"]), b"<STORY", math.inf)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [b">a"] and peak_bytes < 5 * len(block)
    assert list(split_records(repeat(block), b"<STORY", 3 * len(block))) == []


@pytest.mark.parametrize("split_bytes", [211, 1 << 20])
def test_native_and_streamed_readers_return_same_records(
    spark, tmp_path, notes_are_long, split_bytes
):
    contents = {
        "early": NEWS,
        "late +%": PREAMBLE.encode() + NEWS,
        "never": PREAMBLE.encode(),
    }
    texts = {name + ext: raw for name, raw in contents.items() for ext in COMPRESSORS}
    files = {
        name + ext: COMPRESSORS[ext](raw)
        for name, raw in contents.items()
        for ext in COMPRESSORS
    }
    archive = FileArchive(spark, write_folder(tmp_path / "in", files))
    long_gap_names = {
        file.name for file in find_files_with_long_gap(spark, archive.files, "<STORY")
    }
    assert long_gap_names == {name for name in files if not name.startswith("early")}

    def parse_files(parser):
        return [(name, *row) for name, raw in texts.items() for row in parser(raw)]

    fields = records.article_columns(archive.tags)
    articles = parse_files(plain.articles)
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        assert_rows_equal(
            records.archive_headlines(archive), parse_files(plain.headlines)
        )
        assert_rows_equal(
            records.filter_complete_articles(archive.stored_records(**fields)), articles
        )
        unnumbered_df = records.filter_complete_articles(
            archive.unnumbered_records(**fields)
        )
        assert_rows_equal(
            unnumbered_df, [(name, *article) for name, _, *article in articles]
        )
    assert archive.skipped == []


def test_reads_records_after_70_mb_preamble(spark, tmp_path):
    preamble = PREAMBLE.encode() * (70 * 2**20 // len(PREAMBLE))
    news = "".join(map(story, "abc")).encode()
    files = {"big": preamble + news, "big.gz": gzip.compress(preamble + news, 1)}
    folder = write_folder(
        tmp_path / "in", files | {"notes.gz": gzip.compress(preamble, 1)}
    )
    archive = FileArchive(spark, folder)
    expected = [
        (name, n, story(title)) for name in files for n, title in enumerate("abc", 1)
    ]
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        assert_rows_equal(records.numbered_records(archive), expected)
        assert_rows_equal(
            records.closed_records(archive),
            [(name, text) for name, _, text in expected],
        )
        # Columns are also evaluated on preamble rows, before those rows are filtered out.
        is_short = F.assert_true(F.length("record") < 100).isNull()
        assert len(
            collect_sorted_rows(archive.stored_records(is_short=is_short))
        ) == len(expected)


@pytest.mark.parametrize("codec", ["lz4", "snappy"])
def test_hadoop_block_compressed_files_are_streamed(
    spark, table, tmp_path, notes_are_long, codec
):
    text_df = table(
        "value string", (PREAMBLE * 300 + story("a"),), (story("b"),)
    ).coalesce(1)
    text_df.write.text(str(tmp_path / "in"), compression=codec)
    archive = FileArchive(spark, str(tmp_path / "in"))
    assert find_files_with_long_gap(spark, archive.files, "<STORY") == archive.files
    assert_rows_equal(
        records.archive_headlines(archive).drop("file_name"), [(1, "a"), (2, "b")]
    )


def test_unsupported_codec_falls_back_to_hadoop(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(streamed, "LONG_PREAMBLE", 10)
    monkeypatch.delitem(raw_files._CODECS, "lz4")
    text_df = table("value string", (PREAMBLE + story("a"),)).coalesce(1)
    text_df.write.text(str(tmp_path / "in"), compression="lz4")
    headlines = records.archive_headlines(FileArchive(spark, str(tmp_path / "in")))
    assert_rows_equal(headlines.drop("file_name"), [(1, "a")])


def test_record_numbering_continues_across_export_parts(
    spark, table, tmp_path, notes_are_long
):
    lines = [PREAMBLE, *(story(str(n)) for n in range(1, 41))]
    lines_df = table(
        SCHEMAS["archive_lines"], *(("a", *line) for line in enumerate(lines))
    )
    export_archive(lines_df, str(tmp_path / "in"), part_bits=3)
    headlines = records.archive_headlines(FileArchive(spark, str(tmp_path / "in")))
    assert_rows_equal(headlines, [("a", n, str(n)) for n in range(1, 41)])


@pytest.mark.parametrize("split_bytes", [53, 1 << 20])
def test_file_without_safe_split_points_is_exported_in_parallel(
    spark, table, tmp_path, split_bytes
):
    multiline_text = (
        "<STORY"
        + "x\n" * 30
        + "<STORY><TITLE>a\nb</TITLE><BODY>c\nd oil</BODY></STORY>\n" * 9
    )
    texts = {
        "bare": multiline_text,
        "late": PREAMBLE + story("a") + "\n",
        "never": PREAMBLE,
    }
    rows = [
        (name, *line) for name in texts for line in enumerate(texts[name].splitlines())
    ]
    export_archive(
        table(SCHEMAS["archive_lines"], *rows), str(tmp_path / "in"), part_bits=3
    )
    parts = [part.read_text() for part in sorted((tmp_path / "in").iterdir())]
    assert "".join(parts) == "".join(texts.values())
    assert max(part.count("\n") for part in parts) == 8

    def parse_files(parser):
        return [
            (name, *row)
            for name, text in texts.items()
            for row in parser(text.encode())
        ]

    archive = FileArchive(spark, str(tmp_path / "in"))
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        assert_rows_equal(
            records.archive_headlines(archive), parse_files(plain.headlines)
        )
        assert records.closed_records(archive).count() == len(
            parse_files(plain.articles)
        )
        word_counts = Counter(
            word for text in texts.values() for word in plain.extract_words(text)
        )
        assert_rows_equal(archive.word_counts(), word_counts.items())


@pytest.fixture(scope="module")
def late_tables(table, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("late"))
    files = {
        "late": PREAMBLE + samples.FILES[samples.A],
        "never": PREAMBLE,
        **samples.FILES,
    }
    word_lists = {
        name.removesuffix(".txt"): text for name, text in samples.WORD_LISTS.items()
    }
    for name, texts in (("archive_lines", files), ("lexicon_lines", word_lists)):
        rows = [
            (key, *line) for key in texts for line in enumerate(texts[key].splitlines())
        ]
        table(SCHEMAS[name], *rows).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize(
    "name",
    [
        "scan_records",
        "scan_numbered_records",
        "ingest_articles",
        "headline_sentiment",
        "resume_ingest",
        "run_archive_jobs",
    ],
)
def test_job_reads_past_long_preamble(spark, late_tables, notes_are_long, name):
    result = getattr(jobs, name)(spark, late_tables)
    assert not result.filter("file_name = 'late'").isEmpty()
    with connect(late_tables, ["archive_lines", "lexicon_lines"]) as connection:
        assert_matches_sql(result, connection, getattr(jobs, f"{name.upper()}_SQL"))


def test_incremental_load_reads_past_preamble_and_lists_files_without_records(
    spark, tmp_path, scorer, notes_are_long
):
    with_records = (PREAMBLE + story("GOOD") + story("GAIN", None)).encode()
    preamble_only = PREAMBLE.encode()
    files = {
        "a": with_records,
        "a.gz": gzip.compress(with_records),
        "b": preamble_only,
        "b.gz": gzip.compress(preamble_only),
    }
    stores = [DocumentStore(str(tmp_path / name)) for name in ("articles", "scores")]
    loader = IncrementalArchiveLoader(
        spark, write_folder(tmp_path / "in", files), f"{tmp_path}/out", *stores
    )
    loader.load_new_files(scorer)
    totals = {"a": (1, 2, 2), "b": (0, 0, 0)}
    assert_rows_equal(
        loader.file_totals(), [(name, "loaded", *totals[name[0]]) for name in files]
    )
