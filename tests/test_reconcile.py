"""Tests for auditing an article store against its source files and repairing drift append-only."""

import gzip

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.samples import story, write_folder
from wiretone.cli import main
from wiretone.operators import copies, joins
from wiretone.plans.reconcile import ArchiveAuditor, reconcile
from wiretone.sinks import documents
from wiretone.sinks.documents import (
    ARTICLE_SCHEMA,
    DocumentStore,
    read_articles,
    write_articles,
)
from wiretone.sources import streamed

# The corrupt files are synthetic test data.
FILES = {
    "right": story("a") * 2,
    "short.gz": gzip.compress(
        ("notes " * 50 + story("a") * 3 + story("ab", "c")).encode()
    ),
    "twice": story("a") + story("", ""),
    "replaced": story("new"),
    "emptied.gz": b"",
    "cut.gz": gzip.compress(story("a").encode() * 9)[:-9],
    "failed.gz": b"transfer failed",
    "_arriving": story("b"),
}
SOURCE_ROWS = [
    *[("right", "a", "text")] * 2,
    *[("short.gz", "a", "text")] * 3,
    ("short.gz", "ab", "c"),
    ("twice", "a", "text"),
    ("twice", "", ""),
    ("replaced", "new", "text"),
]
UNAUDITED_ROWS = [
    *[("cut.gz", "a", "text")] * 2,
    ("_arriving", "x", "y"),
    (None, "x", "y"),
]
STORED_ROWS = [
    *UNAUDITED_ROWS,
    *[("right", "a", "text")] * 2,
    ("short.gz", "a", "text"),
    ("short.gz", "a", "bc"),
    *[("twice", "a", "text"), ("twice", "", "")] * 2,
    ("replaced", "old", "text"),
    ("emptied.gz", "a", "text"),
    ("gone", "a", "text"),
]
CORRUPT_FINDINGS = [
    ("cut.gz", None, None, "corrupt", None, 2),
    ("failed.gz", None, None, "corrupt", None, 0),
]
EXPECTED_FINDINGS = [
    *CORRUPT_FINDINGS,
    ("short.gz", "a", "text", "missing", 3, 1),
    ("short.gz", "ab", "c", "missing", 1, 0),
    ("short.gz", "a", "bc", "stale", 0, 1),
    ("twice", "a", "text", "doubled", 1, 2),
    ("twice", "", "", "doubled", 1, 2),
    ("replaced", "new", "text", "missing", 1, 0),
    ("replaced", "old", "text", "stale", 0, 1),
    ("emptied.gz", "a", "text", "stale", 0, 1),
    ("gone", "a", "text", "stale", 0, 1),
]


@pytest.fixture
def root(tmp_path, monkeypatch):
    monkeypatch.setattr(streamed, "LONG_PREAMBLE", 200)
    return write_folder(tmp_path / "tree", FILES)


@pytest.fixture
def store(table, tmp_path):
    drifted_store = DocumentStore(None, "json", {"path": str(tmp_path / "store")})
    write_articles(table(ARTICLE_SCHEMA, *STORED_ROWS), drifted_store)
    return drifted_store


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_detects_and_repairs_all_drift_types(
    spark, root, store, tmp_path, monkeypatch, can_broadcast
):
    monkeypatch.setattr(joins, "_fits", lambda *_: can_broadcast)
    original_contents = {
        file: file.read_bytes() for file in (tmp_path / "store").iterdir()
    }
    findings, remaining = reconcile(
        spark, root, store, str(tmp_path / "out"), max_files=4
    )

    assert_rows_equal(findings, EXPECTED_FINDINGS)
    assert_rows_equal(remaining, CORRUPT_FINDINGS)
    assert_rows_equal(read_articles(spark, store), SOURCE_ROWS + UNAUDITED_ROWS)
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/files").select("file_name"), zip(FILES)
    )
    errors = dict(spark.read.parquet(f"{tmp_path}/out/corrupt").collect())
    assert errors.keys() == {"cut.gz", "failed.gz"} and all(errors.values())


def test_findings_are_written_before_repair_and_failed_repair_can_be_retried(
    spark, root, store, tmp_path, monkeypatch, capsys
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(documents, "retract_articles", lambda *_: 1 / 0)
        reconcile(spark, root, store, str(tmp_path / "first"))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/first/findings"), EXPECTED_FINDINGS
    )

    store_args = "--format", "json", "--option", "path", store.location
    main(["reconcile", root, *store_args, "--output", str(tmp_path / "second")], spark)
    assert "Found: 0 missing, 2 doubled, 4 stale, 2 corrupt" in capsys.readouterr().out
    assert_rows_equal(read_articles(spark, store), SOURCE_ROWS + UNAUDITED_ROWS)


def test_audit_only_does_not_write_to_store(spark, tmp_path, capsys):
    root = write_folder(tmp_path / "tree", {"a": story("a")})
    store_path = tmp_path / "store"
    output_args = "--output", str(tmp_path / "out")
    main(
        ["reconcile", root, "--store", str(store_path), *output_args, "--audit-only"],
        spark,
    )
    assert "Found: 1 missing, 0 doubled, 0 stale, 0 corrupt" in capsys.readouterr().out
    assert not store_path.exists()


def test_audit_fails_if_source_file_changes(spark, tmp_path):
    root = write_folder(tmp_path / "tree", {"a": story("a")})
    auditor = ArchiveAuditor(spark, root, str(tmp_path / "out"))
    (tmp_path / "tree" / "a").write_text(story("b"))
    with pytest.raises(RuntimeError, match="changed"):
        auditor.compare(DocumentStore(str(tmp_path / "store")), "findings")


def test_duplicate_retraction_is_applied_once(spark, table, tmp_path):
    store = DocumentStore(str(tmp_path / "store"))
    article = ("a", "title", "text")
    write_articles(table(ARTICLE_SCHEMA, *[article] * 5), store)
    for n_remaining in (3, 1):
        documents.retract_articles(
            table(f"{ARTICLE_SCHEMA}, copies bigint", (*article, 2)), store
        )
        store.append(
            spark.read.option("mergeSchema", True)
            .parquet(store.path)
            .filter("copies > 0")
        )
        assert_rows_equal(read_articles(spark, store), [article] * n_remaining)
    write_articles(table(ARTICLE_SCHEMA, article), store)
    assert_rows_equal(read_articles(spark, store), [article] * 2)


def test_rows_are_repeated_in_bounded_batches(table, monkeypatch):
    monkeypatch.setattr(copies, "_COPIES_AT_ONCE", 3)
    counts = [-1, 0, 1, 3, 4, 9, 10]
    repeated_df = copies.repeat_rows(
        table("n bigint", *zip(counts), (None,)), F.col("n")
    )
    assert_rows_equal(repeated_df, [(n,) for n in counts for _ in range(n)])
