"""Tests for reading archives, word lists and landing folders."""

import gzip
from collections import Counter
from itertools import product

import pytest
from pyspark.errors import AnalysisException

from tests import brute_force as plain
from tests import samples
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.odd_rows import EdgeCaseGenerator
from tests.samples import story, write_folder
from wiretone.functions.markup import Tags
from wiretone.operators import records
from wiretone.operators.deliveries import decode_files
from wiretone.operators.words import count_words
from wiretone.session import temporary_settings
from wiretone.sinks.files import export_archive, export_deliveries, export_word_lists
from wiretone.sources import streamed
from wiretone.sources.archive import FileArchive, LineArchive
from wiretone.sources.landing import DELIVERY_SCHEMA, read_files, read_landing_folder
from wiretone.sources.tables import SCHEMAS
from wiretone.sources.word_lists import read_lexicon

EDGE_CASE_FILES = {
    f"odd {seed}.sgm": "".join(
        EdgeCaseGenerator(100 * seed + n).record() for n in range(25)
    )
    + "\n"
    for seed in (1, 2)
}


@pytest.fixture(scope="module")
def odd_lines(table):
    rows = [
        (name, 3 * line_no - 40, line)
        for name, text in EDGE_CASE_FILES.items()
        for line_no, line in enumerate(text.split("\n")[:-1])
    ]
    return table(SCHEMAS["archive_lines"], *reversed(rows))


def assert_contains_edge_case_files(archive):
    def parse_files(parser):
        return [
            (name, *row)
            for name, text in EDGE_CASE_FILES.items()
            for row in parser(text.encode())
        ]

    assert_rows_equal(
        records.filter_complete_articles(records.archive_fields(archive)),
        parse_files(plain.articles),
    )
    assert_rows_equal(records.archive_headlines(archive), parse_files(plain.headlines))
    fields = records.article_columns(archive.tags)
    assert_rows_equal(
        records.filter_complete_articles(archive.stored_records(**fields)),
        parse_files(plain.articles),
    )
    expected_unnumbered = [
        (name, *article) for name, _, *article in parse_files(plain.articles)
    ]
    assert_rows_equal(
        records.filter_complete_articles(archive.unnumbered_records(**fields)),
        expected_unnumbered,
    )
    counts = Counter(
        word for text in EDGE_CASE_FILES.values() for word in plain.extract_words(text)
    )
    assert_rows_equal(count_words(archive.text(), "text"), counts.items())
    assert_rows_equal(archive.file_names(), [(name,) for name in EDGE_CASE_FILES])


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_results_are_independent_of_split_size(spark, tmp_path, split_bytes):
    folder = write_folder(tmp_path / "in", EDGE_CASE_FILES)
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        assert_contains_edge_case_files(FileArchive(spark, folder))


def test_handles_split_boundary_inside_tag(spark, tmp_path):
    folder = write_folder(
        tmp_path / "in", {"a": "<<STORY1<S<STORY<STORY é<STOR<STORY3\n"}
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1"}):
        records_df = records.numbered_records(FileArchive(spark, folder)).drop(
            "file_name"
        )
        assert_rows_equal(
            records_df,
            enumerate(["<STORY1<S", "<STORY", "<STORY é<STOR", "<STORY3"], 1),
        )


@pytest.mark.parametrize("block_bits", [1, 5])
def test_results_are_independent_of_line_block_size(odd_lines, block_bits):
    assert_contains_edge_case_files(LineArchive(odd_lines, block_bits=block_bits))


def test_exported_parts_concatenate_to_original_files(spark, odd_lines, tmp_path):
    folder = tmp_path / "new folder"
    export_archive(odd_lines, str(folder), part_bits=5)
    parts = sorted(folder.iterdir())
    assert len(parts) > 10
    assert (
        b"".join(part.read_bytes() for part in parts)
        == "".join(EDGE_CASE_FILES.values()).encode()
    )
    assert_contains_edge_case_files(FileArchive(spark, str(folder)))
    with pytest.raises(FileExistsError):
        export_archive(odd_lines, str(folder))


def test_records_are_delimited_by_tags(spark, tmp_path):
    files = {
        "stray": story("a") + "\n</STORY>\n",
        "shared": story("b") + story("c"),
        "headless": story("lost")[3:] + story("d"),
        "unclosed": story("lost")[:-3] + story("e") + story("lost")[:-1],
    }
    records_df = records.closed_records(
        FileArchive(spark, write_folder(tmp_path / "in", files))
    )
    assert_rows_equal(
        records_df.select("record"), [(story(title),) for title in "abcde"]
    )


def test_handles_custom_tags_invalid_utf8_and_compression(spark, tmp_path):
    # The malformed bytes are synthetic test data.
    content = b"\xef\xbb\xbf<ITEM><HEAD>broken</ITEM><ITEM><HEAD>caf\xe9</HEAD></ITEM>"
    folder = write_folder(
        tmp_path / "in", {"a": content, "b.gz": gzip.compress(content)}
    )
    paths = [f"{folder}/a", f"{folder}/*.gz", f"{folder}/a"]
    archive = FileArchive(spark, paths, Tags(record="ITEM", title="HEAD"))
    title = "caf\N{REPLACEMENT CHARACTER}"
    assert_rows_equal(
        records.archive_headlines(archive), [("a", 2, title), ("b.gz", 2, title)]
    )


def test_files_in_subfolders_are_read_and_numbered_separately(spark, tmp_path):
    folder = write_folder(tmp_path / "in", {"a": story("top")})
    write_folder(tmp_path / "in" / "older", {"a": story("nested")})
    headlines = records.archive_headlines(FileArchive(spark, folder))
    assert_rows_equal(headlines, [("a", 1, "top"), ("older/a", 1, "nested")])
    assert FileArchive(spark, f"{folder}/o*/a").names == ["older/a"]
    with pytest.raises(ValueError, match="both named 'a'"):
        FileArchive(spark, [f"{folder}/a", f"{folder}/older"])


def test_data_files_are_listed_or_reported_as_skipped(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streamed, "LONG_PREAMBLE", 100)
    files = {"_late": story("a"), "empty": "", "[x]* %41+é": story("b"), "_SUCCESS": ""}
    folder = write_folder(
        tmp_path / "in", files | {"dump": "x" * 200, "long": story("c" * 200)}
    )
    archive = FileArchive(spark, folder)
    assert archive.names == ["[x]* %41+é", "dump", "empty", "long"]
    assert [file.file_name for file in archive.skipped] == ["_late"]
    headlines = records.archive_headlines(archive)
    assert_rows_equal(headlines, [("[x]* %41+é", 1, "b"), ("long", 1, "c" * 200)])
    assert records.archive_headlines(archive.subset([])).isEmpty()


def test_exports_preserve_file_names_of_any_length(spark, table, tmp_path):
    names = ["новости " * 60 + ".sgm", "_a/../b", ""]
    lines = table(SCHEMAS["archive_lines"], *((name, 1, story("a")) for name in names))
    export_archive(lines, str(tmp_path / "archive"))
    headlines = records.archive_headlines(FileArchive(spark, str(tmp_path / "archive")))
    assert_rows_equal(headlines, [(name, 1, "a") for name in names])

    contents = [b"x", b"", None]
    deliveries = [(n - 2, *pair) for n, pair in enumerate(product(names, contents))]
    export_deliveries(table(DELIVERY_SCHEMA, *deliveries), str(tmp_path / "landing"))
    assert_rows_equal(read_landing_folder(spark, str(tmp_path / "landing")), deliveries)


def test_subset_does_not_open_excluded_files(spark, tmp_path):
    folder = write_folder(
        tmp_path / "in", {"a b": story("a"), "damaged.gz": "not gzip"}
    )
    subset = FileArchive(spark, folder).subset(["a b"])
    assert_rows_equal(records.archive_headlines(subset), [("a b", 1, "a")])


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_reads_word_lists_with_any_line_ending(spark, tmp_path, lexicon, line_end):
    files = {
        name: text.replace("\n", line_end) for name, text in samples.WORD_LISTS.items()
    }
    folder = write_folder(tmp_path / "in", files)
    assert_rows_equal(
        read_lexicon(spark, *(f"{folder}/{name}" for name in files)),
        collect_sorted_rows(lexicon),
    )


def test_short_and_missing_word_lists(spark, table, tmp_path):
    lines = table(
        SCHEMAS["lexicon_lines"], ("positive", 9, "good"), ("positive", 2, "header")
    )
    positive_path, negative_path = export_word_lists(lines, str(tmp_path / "lists"))
    assert_rows_equal(read_lexicon(spark, positive_path, negative_path), [])
    assert_rows_equal(
        read_lexicon(spark, positive_path, negative_path, header_lines=1), [("good", 1)]
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lexicon(spark, positive_path, str(tmp_path / "absent.txt"))


def test_reads_folder_of_small_files_as_corpus(spark, tmp_path):
    folder = write_folder(tmp_path / "in", {"a+b c": "one\r\ntwo\rthree", "d": "\n"})
    texts = decode_files(read_files(spark, folder))
    assert_rows_equal(
        texts.drop("delivery_id"), [("a+b c", "one\ntwo\nthree\n", 3), ("d", "\n", 1)]
    )
    assert texts.select("delivery_id").dropna().distinct().count() == 2
