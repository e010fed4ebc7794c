"""Tests that junk text of any length between or after records changes no results and is not buffered."""

import math
import random
import tracemalloc
from itertools import chain, repeat

import pytest
from pyspark.sql import functions as F

from tests import brute_force as plain
from tests.compare import assert_rows_equal
from tests.odd_rows import EdgeCaseGenerator
from tests.samples import story, write_folder
from wiretone.operators import records
from wiretone.plans.growing import IncrementalArchiveLoader
from wiretone.plans.ingest import MISSING_BODY_SCHEMA, ingest_files
from wiretone.session import temporary_settings
from wiretone.sinks.documents import DocumentStore, read_articles
from wiretone.sinks.files import export_archive
from wiretone.sources import streamed
from wiretone.sources.archive import FileArchive
from wiretone.sources.streamed import split_records, find_files_with_long_gap
from wiretone.sources.tables import SCHEMAS

# Synthetic junk text. It contains fields and closing tags but never opens a record of its own.
JUNK_TEXT = "<STOR <TITLE>late</TITLE><BODY>not news</BODY></STORY> é\n" * 40
CLOSING_TAGS = b"</STORY>", b"</TITLE>"


@pytest.fixture
def litter_is_long(monkeypatch):
    monkeypatch.setattr(streamed, "LONG_LITTER", len(JUNK_TEXT) // 2)


@pytest.mark.parametrize("seed", range(20))
@pytest.mark.parametrize("ends", [CLOSING_TAGS[:1], CLOSING_TAGS])
def test_record_is_truncated_only_after_all_closing_tags(seed, ends):
    fragments = [
        b"<STORY",
        *CLOSING_TAGS,
        b"</STOR",
        b"<STOR",
        b"Y>",
        b"<",
        b"text",
        b"more text",
    ]
    text = b"".join(random.Random(seed).choices(fragments, k=120)) + b"\n"
    for block_size, split_size in ((1, 1), (2, 7), (5, 3), (16, 40), (2000, 2000)):
        actual = []
        for offset in range(0, len(text), split_size):
            blocks = (
                text[start : start + block_size]
                for start in range(offset, len(text), block_size)
            )
            actual += split_records(blocks, b"<STORY", split_size, ends=ends)
        for record, full_record in zip(actual, text.split(b"<STORY")[1:], strict=True):
            assert record == full_record or (
                full_record.startswith(record) and all(tag in record for tag in ends)
            )


def test_junk_is_not_buffered_and_reading_stops_at_split_boundary():
    block = b"notes " * 10_000
    record = b"<STORY>a</STORY>"
    tracemalloc.start()
    blocks = chain([record], repeat(block, 5000), [record], repeat(block, 5000))
    actual = list(split_records(blocks, b"<STORY", math.inf, ends=CLOSING_TAGS[:1]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [b">a</STORY>"] * 2 and peak_bytes < 5 * len(block)
    infinite_blocks = chain([record], repeat(block))
    assert (
        list(
            split_records(
                infinite_blocks, b"<STORY", 3 * len(block), ends=CLOSING_TAGS[:1]
            )
        )
        == actual[:1]
    )


def test_gap_of_twice_the_threshold_is_detected_at_any_position(
    spark, tmp_path, litter_is_long
):
    stories = [story(str(n)) for n in range(60)]
    files = {
        f"at {n}": "".join([*stories[:n], JUNK_TEXT, *stories[n:]]) for n in range(61)
    }
    contents = {
        name: text.encode()
        for name, text in (files | {"clean": "".join(stories)}).items()
    }
    archive = FileArchive(spark, write_folder(tmp_path / "in", contents))
    assert {
        file.name for file in find_files_with_long_gap(spark, archive.files, "<STORY")
    } == set(files)


@pytest.mark.parametrize("split_bytes", [977, 1 << 20])
def test_results_match_parsing_the_full_text(
    spark, tmp_path, litter_is_long, split_bytes
):
    # An untitled record gets its headline from the junk text, and an unclosed one its closing tag.
    edge_cases = [
        "<STORY></STORY>",
        "<STORY>",
        *(EdgeCaseGenerator(n).record() for n in range(12)),
    ]
    raw = JUNK_TEXT.join([*edge_cases, ""]).encode()
    archive = FileArchive(spark, write_folder(tmp_path / "in", {"a": raw}))
    headlines = plain.headlines(raw)
    articles = list(plain.articles(raw))
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        assert_rows_equal(
            records.stored_headlines(archive).drop("file_name"), headlines
        )
        numbered_df = records.filter_complete_articles(records.archive_fields(archive))
        assert_rows_equal(numbered_df.drop("file_name"), articles)
        assert_rows_equal(
            records.archive_articles(archive), [("a", *row) for _, *row in articles]
        )
        n_accents = F.sum(F.regexp_count("record", F.lit("é")))
        assert_rows_equal(
            records.numbered_records(archive).agg(n_accents),
            [(raw.decode().count("é"),)],
        )


def test_junk_in_later_part_file_of_export(spark, table, tmp_path, litter_is_long):
    lines = [story(str(n)) + (JUNK_TEXT if n == 20 else "") for n in range(1, 41)]
    lines_df = table(
        SCHEMAS["archive_lines"], *(("a", *line) for line in enumerate(lines))
    )
    export_archive(lines_df, str(tmp_path / "in"), part_bits=3)
    archive = FileArchive(spark, str(tmp_path / "in"))
    assert find_files_with_long_gap(spark, archive.files[1:], "<STORY")
    assert_rows_equal(
        records.archive_headlines(archive), [("a", n, str(n)) for n in range(1, 41)]
    )
    assert_rows_equal(
        records.closed_records(archive), [("a", story(str(n))) for n in range(1, 41)]
    )


def test_jobs_skip_40mb_of_junk_between_and_after_records(spark, tmp_path, scorer):
    junk = JUNK_TEXT * (40 * 2**20 // len(JUNK_TEXT))
    stories = [story("GOOD"), story("WEAK", None), story("GAIN")]
    text = stories[0] + junk + stories[1] + stories[2] + junk
    folder = write_folder(tmp_path / "in", {"a": text.encode()})
    archive = FileArchive(spark, folder)
    stores = [DocumentStore(str(tmp_path / f"store-{n}")) for n in range(4)]
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        lengths_df = archive.through("STORY").records(n_chars=F.length("record"))
        assert_rows_equal(
            lengths_df, [("a", n, len(text)) for n, text in enumerate(stories, 1)]
        )
        assert_rows_equal(
            records.closed_records(archive), [("a", text) for text in stories]
        )
        ingest_files(spark, folder, *stores[:2])
        loader = IncrementalArchiveLoader(spark, folder, f"{tmp_path}/out", *stores[2:])
        loader.load_new_files(scorer)
    assert_rows_equal(
        read_articles(spark, stores[0]).select("title"), [("GOOD",), ("GAIN",)]
    )
    assert_rows_equal(stores[1].read(spark, MISSING_BODY_SCHEMA), [("a", 2, "WEAK")])
    assert_rows_equal(loader.file_totals(), [("a", "loaded", 2, 3, 1)])
