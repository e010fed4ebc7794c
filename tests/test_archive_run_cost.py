"""Tests for the read cost of running all three jobs, using synthetic files."""

import gzip
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute_force as plain
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.costs import measure_cost
from tests.samples import story, write_folder
from wiretone.operators.records import record_outlines
from wiretone.operators.words import count_words
from wiretone.plans.archive import RowCountMismatchError, run_all_jobs
from wiretone.plans.words import write_word_report
from wiretone.session import temporary_settings
from wiretone.sinks.files import export_archive
from wiretone.sources import archive, streamed
from wiretone.sources.archive import FileArchive
from wiretone.sources.tables import SCHEMAS

SENTENCE = "Oil and gas rose " * 5 + "again. "


def count_words_by_file(file_archive, text_df):
    counts_df = file_archive.with_file_name(count_words(text_df, "text", ["file_key"]))
    return counts_df.select("file_name", "word", "freq")


def longest_passage_by_file(file_archive):
    max_length_df = (
        file_archive.passages()
        .groupBy("file_key")
        .agg(F.max(F.length("text")).alias("n"))
    )
    return dict(
        collect_sorted_rows(
            file_archive.with_file_name(max_length_df).select("file_name", "n")
        )
    )


def test_run_reads_far_fewer_rows_than_words(spark, lexicon, tmp_path):
    folder = write_folder(tmp_path / "in", {"a": story("gain", SENTENCE * 100) * 10})
    file_archive = FileArchive(spark, folder)
    output = str(tmp_path / "out")
    cost = measure_cost(
        spark, lambda: run_all_jobs(spark, file_archive, lexicon, output)
    )
    word_total = spark.read.parquet(f"{output}/report").first().word_total
    assert word_total == len(
        list(plain.extract_words((tmp_path / "in" / "a").read_text()))
    )
    assert 0 < cost["rows_read"] < word_total / 10


@pytest.mark.parametrize("split_bytes", [1, 3, 1 << 20])
def test_passage_word_counts_match_full_text(spark, tmp_path, split_bytes):
    contents = {
        "dots": ". U.S. oil.. . tin.\ngas .up &lt. ;ox &l.t; end. ",
        "empty": "",
        "no stop": "oil tin",
        "packed.gz": gzip.compress(b"Oil up. Tin down."),
        # Deliberately invalid UTF-8.
        "bytes": b"ab\xe2. cd\xf0 ef\xf0g. \xc3",
    }
    file_archive = FileArchive(spark, write_folder(tmp_path / "in", contents))
    expected = collect_sorted_rows(
        count_words_by_file(file_archive, file_archive.text())
    )
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        assert_rows_equal(
            count_words_by_file(file_archive, file_archive.passages()), expected
        )


def test_words_span_exported_part_files(spark, table, tmp_path):
    lines_df = table(
        SCHEMAS["archive_lines"], *(("a", n, "up. Oil") for n in range(20))
    )
    export_archive(lines_df, str(tmp_path / "in"), part_bits=2)
    file_archive = FileArchive(spark, str(tmp_path / "in"))
    assert len(file_archive.files) > 1
    expected = Counter(plain.extract_words("up. Oil\n" * 20))
    assert_rows_equal(count_words(file_archive.passages(), "text"), expected.items())


def test_only_files_with_short_sentences_are_split_by_sentence(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "LONG_SENTENCE", 200)
    prose, numbers = SENTENCE * 20, "12 " * 200
    contents = {
        "prose": prose,
        "early": numbers + prose,
        "middle": prose + numbers + prose,
        "late": prose + numbers,
        "late.gz": gzip.compress((prose + numbers).encode()),
    }
    file_archive = FileArchive(spark, write_folder(tmp_path / "in", contents))
    max_word_lengths = dict.fromkeys(contents, len("again."))
    assert longest_passage_by_file(file_archive) == max_word_lengths | {
        "prose": len(SENTENCE) - 2
    }

    monkeypatch.setattr(streamed, "readable_in_tasks", lambda spark, paths: [])
    assert longest_passage_by_file(file_archive) == max_word_lengths


def test_materialized_records_are_not_renumbered_on_read(spark, tmp_path):
    contents = {"a": story("gain") * 500, "empty": "", "litter": "no record"}
    outlines_df = record_outlines(
        FileArchive(spark, write_folder(tmp_path / "in", contents))
    )
    positions_df = outlines_df.select("file_name", "news_no")
    cost = measure_cost(
        spark,
        lambda: assert_rows_equal(positions_df, [("a", n) for n in range(1, 501)]),
    )
    assert 500 <= cost["rows_read"] < 600


def test_word_count_mismatch_raises_and_writes_no_report(
    spark, lexicon, tmp_path, monkeypatch
):
    def write_truncated_report(counts, output):
        return write_word_report(counts.limit(1), output)

    monkeypatch.setattr(
        "wiretone.plans.archive.write_word_report", write_truncated_report
    )
    file_archive = FileArchive(
        spark, write_folder(tmp_path / "in", {"a": story("gain", SENTENCE)})
    )
    with pytest.raises(RowCountMismatchError, match="words"):
        run_all_jobs(spark, file_archive, lexicon, str(tmp_path / "out"))
    assert not (tmp_path / "out" / "report").exists()
