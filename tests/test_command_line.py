"""End-to-end tests of the three main jobs through the CLI."""

import gzip
import json

import pytest

from tests import samples
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import story, write_folder
from wiretone.cli import main, get_named_jobs
from wiretone.plans.ingest import ResumableLoader
from wiretone.sinks.documents import DocumentStore, read_articles, read_sentiment
from wiretone.streaming.sentiment import FileSentiment


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def archive(tmp_path):
    return write_folder(tmp_path / "archive", samples.FILES)


@pytest.fixture
def word_lists(tmp_path):
    folder = write_folder(tmp_path / "lists", samples.WORD_LISTS)
    return (
        "--positive",
        f"{folder}/positive.txt",
        "--negative",
        f"{folder}/negative.txt",
    )


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_ingest_is_append_only(spark, run, archive, tmp_path, file_format):
    store = DocumentStore(str(tmp_path / "store"), file_format)
    report = str(tmp_path / "report")
    for n_runs in (1, 2):
        run(
            "ingest",
            archive,
            "--store",
            store.path,
            "--format",
            file_format,
            "--report",
            report,
        )
        assert_rows_equal(read_articles(spark, store), samples.ARTICLES * n_runs)
        assert_rows_equal(spark.read.parquet(report), samples.MISSING_BODY * n_runs)


def test_store_can_be_configured_with_options_only(spark, run, archive, tmp_path):
    store = DocumentStore(None, "json", {"path": str(tmp_path / "store")})
    options = ("--format", "json", "--option", "path", store.options["path"])
    run("ingest", archive, *options, "--report", tmp_path / "report")
    assert_rows_equal(read_articles(spark, store), samples.ARTICLES)


def test_missing_input_path_fails_before_writing(run, archive, tmp_path):
    store = tmp_path / "store"
    report = tmp_path / "report"
    with pytest.raises(FileNotFoundError, match="absent"):
        run(
            "ingest", archive, tmp_path / "absent", "--store", store, "--report", report
        )
    assert not store.exists()


def test_sentiment_documents(spark, run, archive, word_lists, tmp_path):
    store = tmp_path / "store"
    run("sentiment", archive, *word_lists, "--store", store, "--format", "json")
    assert_rows_equal(
        read_sentiment(spark, DocumentStore(str(store), "json")), samples.SENTIMENT
    )
    lines = [
        line for part in store.glob("*.json") for line in part.read_text().splitlines()
    ]
    assert (
        list(json.loads(lines[0]))
        == "file_name News# Title Match Score Polarity".split()
    )


def test_word_statistics(spark, run, tmp_path):
    text = (
        "<TITLE>Oil up</TITLE>\n"
        "The oil price and the OIL output of U.S. firms &lt;XON> rose 5 pct\n"
        "in a B-2 price war &amp; oil fell\n"
    )
    run(
        "words",
        write_folder(tmp_path / "in", {"a": text}),
        "--output",
        tmp_path / "out",
    )
    summary_df, hapax_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("summary", "hapax_words")
    )
    assert_rows_equal(summary_df, [(16, 13, 11, "oil", 3, "amp", 1)])
    expected_hapax = "amp fell firms output pctin rose titleoil uptitlethe us war xon"
    assert_rows_equal(hapax_df, [(word,) for word in expected_hapax.split()])


def test_word_statistics_without_words(spark, run, tmp_path):
    folder = write_folder(tmp_path / "in", {"a": "1 2 3 Oil", "b": ""})
    run("words", folder, "--output", tmp_path / "out", "--stop-words", "oil")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/summary"),
        [(0, 0, 0, None, None, None, None)],
    )


def test_all_jobs_reconcile_record_counts(spark, run, archive, word_lists, tmp_path):
    output = tmp_path / "out"
    notices = write_folder(tmp_path / "notices", {"notice": "no news today"})
    run("all", archive, notices, *word_lists, "--output", output)
    report_df = spark.read.parquet(f"{output}/report")
    assert_rows_equal(
        report_df.drop("word_total"),
        [
            (samples.A, 6, 1, 3, 1, 1, 4, 2),
            (samples.B, 1, 0, 1, 0, 0, 1, 1),
            ("notice", *[0] * 7),
        ],
    )
    assert collect_sorted_rows(report_df)[-1][-1] == 2
    assert_rows_equal(
        read_articles(spark, DocumentStore(f"{output}/articles")), samples.ARTICLES
    )
    assert_rows_equal(
        read_sentiment(spark, DocumentStore(f"{output}/sentiment")), samples.SENTIMENT
    )


def test_all_jobs_report_empty_and_hidden_files(
    spark, run, word_lists, tmp_path, capsys
):
    folder = write_folder(tmp_path / "in", {"_late.sgm": story("a"), "empty.sgm": ""})
    run("all", folder, *word_lists, "--output", tmp_path / "out")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/report"), [("empty.sgm", *[0] * 8)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/skipped").drop("reason"), [("_late.sgm",)]
    )
    assert "Skipped _late.sgm" in capsys.readouterr().err


def test_resume_distinguishes_folders_and_skips_corrupt_file(
    spark, run, tmp_path, capsys
):
    folder = tmp_path / "in put"
    loader = ResumableLoader(spark, str(tmp_path / "store"))
    folder.mkdir()

    def resume_and_list_skipped():
        run("resume", folder, "--store", tmp_path / "store")
        assert capsys.readouterr().out == "Loaded 1 files.\n"
        return [row.file_name for row in loader.skipped_files().collect()]

    # The corrupt file is synthetic test data.
    write_folder(folder / "jul", {"a b.gz": "not gzip", "news.sgm": story("July")})
    assert resume_and_list_skipped() == ["jul/a b.gz"]
    write_folder(folder / "aug", {"news.sgm": story("August")})
    assert resume_and_list_skipped() == ["jul/a b.gz"]
    (folder / "jul" / "a b.gz").write_bytes(gzip.compress(story("Mended").encode()))
    assert resume_and_list_skipped() == []
    titles = {"jul/news.sgm": "July", "aug/news.sgm": "August", "jul/a b.gz": "Mended"}
    expected = [(name, 1, title) for name, title in titles.items()]
    assert_rows_equal(loader.articles().drop("body"), expected)


def test_resume_loads_each_file_once(run, archive, tmp_path, capsys):
    for _ in range(2):
        run(
            "resume",
            archive,
            "--store",
            tmp_path / "store",
            "--files-per-instalment",
            1,
        )
    assert capsys.readouterr().out == "Loaded 2 files.\nLoaded 0 files.\n"


def test_watch_scores_each_landed_file_once(spark, run, word_lists, scorer, tmp_path):
    landing_dir = tmp_path / "landing"
    store = str(tmp_path / "store")
    landing_dir.mkdir()
    for name, text in samples.FILES.items():
        (landing_dir / name).write_text(text)
        run("watch", landing_dir, *word_lists, "--store", store)
    results_df = FileSentiment(spark, store, scorer).results()
    assert_rows_equal(results_df.drop("delivery_id"), samples.SENTIMENT)


def test_watch_scores_overwritten_file_as_new_delivery(
    spark, run, word_lists, scorer, tmp_path
):
    landing_dir = write_folder(tmp_path / "landing", {})
    store = str(tmp_path / "store")
    for title in (None, "good", None, "weak loss"):
        if title:
            (tmp_path / "landing" / "x.sgm").write_text(story(title))
        run("watch", landing_dir, *word_lists, "--store", store)
    results_df = FileSentiment(spark, store, scorer).results()
    assert_rows_equal(
        results_df.select("file_name", "score"), [("x.sgm", 1), ("x.sgm", -2)]
    )
    assert results_df.select("delivery_id").dropna().distinct().count() == 2


def test_watch_sleeps_between_polls(run, word_lists, tmp_path, monkeypatch):
    def interrupt(seconds):
        raise InterruptedError(seconds)

    monkeypatch.setattr("wiretone.cli.sleep", interrupt)
    landing_dir = write_folder(tmp_path / "landing", {})
    with pytest.raises(InterruptedError, match="120"):
        run(
            "watch",
            landing_dir,
            *word_lists,
            "--store",
            tmp_path / "store",
            "--every",
            "2 minutes",
        )


def test_named_jobs_are_listed_and_run(spark, run, sample_dir, tmp_path, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_named_jobs()
    )
    run(
        "run",
        "most_frequent_word",
        "--tables",
        sample_dir,
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
