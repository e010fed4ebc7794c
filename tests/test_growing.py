"""Tests that incremental loads ingest each file once despite corruption, reruns and failures."""

import bz2
import gzip
import zlib

import pytest

from tests import samples
from tests.compare import assert_rows_equal
from tests.samples import story, write_folder
from wiretone.cli import main
from wiretone.plans.growing import IncrementalArchiveLoader
from wiretone.sinks.documents import DocumentStore, read_articles, read_sentiment

NEWS = (story("STRONG GAIN") * 2 + story("LOSS", None)).encode()
GZIPPED_NEWS = gzip.compress(NEWS)
EXPECTED_TOTALS = "loaded", 2, 3, 3

# Synthetic files, deliberately corrupted.
CORRUPT_FILES = {
    "text.gz": b"transfer failed",
    "cut.gz": gzip.compress(NEWS * 50_000)[:-20],
    "checksum.gz": GZIPPED_NEWS[:-8] + bytes(4) + GZIPPED_NEWS[-4:],
    "litter.gz": GZIPPED_NEWS + b"litter",
    "zlib.gz": zlib.compress(NEWS),
    "cut.bz2": bz2.compress(NEWS)[:-20],
}


@pytest.fixture
def add(tmp_path):
    (tmp_path / "tree").mkdir()
    return lambda folder, files: write_folder(tmp_path / "tree" / folder, files)


@pytest.fixture
def tree(spark, tmp_path, add):
    """Return a factory that creates a new loader on each call, simulating separate runs."""
    stores = [
        DocumentStore(None, "json", {"path": str(tmp_path / name)}) for name in "as"
    ]
    return lambda: IncrementalArchiveLoader(
        spark, str(tmp_path / "tree"), str(tmp_path / "out"), *stores
    )


def test_each_file_is_processed_once(tree, add, scorer, tmp_path):
    assert tree().load_new_files(scorer).n_files == 0
    assert_rows_equal(tree().file_totals(), [])

    add(
        "jul",
        {
            "1.gz": GZIPPED_NEWS,
            "empty.gz": b"",
            "blank.gz": gzip.compress(b""),
            **CORRUPT_FILES,
        },
    )
    assert tree().load_new_files(scorer).n_files == 9
    add(
        "aug",
        {
            "1.gz": GZIPPED_NEWS,
            "2 +%.bz2": bz2.compress(NEWS),
            "3": NEWS,
            "_4.gz": GZIPPED_NEWS,
        },
    )
    add("sep", {"twice.gz": GZIPPED_NEWS * 2})
    result = tree().load_new_files(scorer, max_files=3)
    assert (result.n_files, [name for name, _ in result.skipped.collect()]) == (
        4,
        ["aug/_4.gz"],
    )

    loaded_files = ["jul/1.gz", "aug/1.gz", "aug/2 +%.bz2", "aug/3"]
    expected = [
        *((name, *EXPECTED_TOTALS) for name in loaded_files),
        *((f"jul/{name}", "corrupt", 0, 0, 0) for name in CORRUPT_FILES),
        ("jul/empty.gz", "empty", 0, 0, 0),
        ("jul/blank.gz", "loaded", 0, 0, 0),
        ("sep/twice.gz", "loaded", 4, 6, 6),
    ]
    assert_rows_equal(tree().file_totals(), expected)
    errors = dict(tree().corrupt_files().collect())
    assert errors.keys() == {f"jul/{name}" for name in CORRUPT_FILES} and all(
        errors.values()
    )
    missing_body_rows = [(name, 3, "LOSS") for name in (*loaded_files, "sep/twice.gz")]
    assert_rows_equal(
        tree().missing_bodies(), [*missing_body_rows, ("sep/twice.gz", 6, "LOSS")]
    )

    paths_before = set(tmp_path.rglob("*"))
    assert tree().load_new_files(scorer).n_files == 0
    assert set(tmp_path.rglob("*")) == paths_before


def test_corrupt_file_is_loaded_after_repair(tree, add, scorer, tmp_path):
    add("jul", {"1.gz": GZIPPED_NEWS[:-3]})
    tree().load_new_files(scorer)
    assert_rows_equal(tree().file_totals(), [("jul/1.gz", "corrupt", 0, 0, 0)])
    (tmp_path / "tree/jul/1.gz").write_bytes(GZIPPED_NEWS)
    tree().load_new_files(scorer)
    assert_rows_equal(tree().file_totals(), [("jul/1.gz", *EXPECTED_TOTALS)])


@pytest.mark.parametrize("failing_store", "as")
def test_partial_append_is_completed_on_retry(
    tree, add, scorer, monkeypatch, failing_store
):
    original_append = DocumentStore.append

    def append_one_then_fail(store, documents):
        if not store.location.endswith(failing_store):
            return original_append(store, documents)
        original_append(store, documents.limit(1))
        raise ConnectionError

    add("jul", {"1.gz": GZIPPED_NEWS})
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DocumentStore, "append", append_one_then_fail)
        tree().load_new_files(scorer)
    assert tree().load_new_files(scorer).n_files == 1
    assert_rows_equal(tree().file_totals(), [("jul/1.gz", *EXPECTED_TOTALS)])


def test_load_command_prints_output_locations(spark, tmp_path, capsys):
    root = write_folder(tmp_path / "tree", samples.FILES)
    output = f"{tmp_path}/out"
    lists_dir = write_folder(tmp_path / "lists", samples.WORD_LISTS)
    scores_dir = f"{tmp_path}/scores"
    word_list_args = (
        "--positive",
        f"{lists_dir}/positive.txt",
        "--negative",
        f"{lists_dir}/negative.txt",
    )
    store_args = "--sentiment-format", "json", "--sentiment-option", "path", scores_dir
    main(["load", root, "--output", output, *word_list_args, *store_args], spark)

    locations = dict(
        line.split(": ") for line in capsys.readouterr().out.splitlines()[1:]
    )
    assert (
        locations["Sentiment"] == scores_dir
        and locations["Corrupt files"] == f"{output}/corrupt"
    )
    assert_rows_equal(
        read_articles(spark, DocumentStore(locations["Articles"])), samples.ARTICLES
    )
    assert_rows_equal(
        read_sentiment(spark, DocumentStore(scores_dir, "json")), samples.SENTIMENT
    )
    assert_rows_equal(
        spark.read.parquet(locations["Titles without a body"] + "/*"),
        samples.MISSING_BODY,
    )


def test_store_location_omits_credentials():
    # Dummy password, used only in this test.
    options = {"password": "sesame", "database": "news", "collection": "articles"}
    assert DocumentStore(None, "connector", options).location == "news.articles"
