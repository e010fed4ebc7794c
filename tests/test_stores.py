"""Tests for stored tables and their update jobs under late, duplicate and interrupted runs."""

import bz2
import gzip
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import story, write_folder
from wiretone import folders
from wiretone.operators.scoring import Scorer
from wiretone.operators.words import count_words
from wiretone.plans import archive as archive_jobs
from wiretone.plans.deliveries import DeliveryStore, route_deliveries
from wiretone.plans.ingest import ResumableLoader
from wiretone.plans.revisions import ArticleStore
from wiretone.plans.sentiment import SentimentStore, score_articles
from wiretone.plans.words import WordCountStore
from wiretone.sinks.tables import AppendTable, KeyedTable, PeriodTable
from wiretone.sources.archive import FileArchive
from wiretone.sources.listing import list_tree
from wiretone.sources.tables import SCHEMAS

KEY_VALUE_SCHEMA = "key string, value int"
ARTICLES_SCHEMA = "article_id bigint, feed string, title string, body string"


def day(day_of_month):
    return datetime(2024, 4, day_of_month, tzinfo=timezone.utc)


def make_message(message_id, article_id, revision, kind, markup=None):
    return message_id, article_id, revision, kind, None, None, day(1), markup


def test_append_table_is_idempotent_per_version(spark, table, tmp_path):
    append_table = AppendTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    assert_rows_equal(append_table.read(), [])
    for version, value in ((0, 1), (0, 2), (1, 3)):
        append_table.append(table(KEY_VALUE_SCHEMA, ("a", value)), version)
    assert_rows_equal(append_table.read(), [("a", 1), ("a", 3)])


def test_period_table_is_idempotent_per_version(spark, table, tmp_path, monkeypatch):
    def open_table():
        return PeriodTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)

    assert_rows_equal(open_table().read(), [])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders, "touch", lambda *_: 1 / 0)
        open_table().append(
            table(KEY_VALUE_SCHEMA, ("unfinished", 1)), F.col("value"), 0
        )
    for version, key in ((0, "a"), (0, "repeated"), (1, "b")):
        open_table().append(
            table(KEY_VALUE_SCHEMA, (key, 1), (key, -version)), F.col("value"), version
        )
    assert_rows_equal(open_table().read(), [("a", 1), ("a", 0), ("b", 1), ("b", -1)])
    assert_rows_equal(open_table().read([-1, 0, 7]), [("a", 0), ("b", -1)])
    assert_rows_equal(open_table().read([1], versions={1}), [("b", 1)])


@pytest.mark.parametrize("compact_after", [2, 24])
def test_keyed_table_upserts_deletes_and_compacts(
    spark, table, tmp_path, compact_after
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after
    )
    keyed_table.create(table(KEY_VALUE_SCHEMA, ("a", 1), ("b", 1), (None, 1)))
    is_deleted = F.col("value") == 0
    keyed_table.merge(
        table(KEY_VALUE_SCHEMA, ("a", 0), (None, 2), ("c", 2)), is_deleted
    )
    keyed_table.merge(table(KEY_VALUE_SCHEMA, ("c", 0), ("d", None)), is_deleted)
    keyed_table.merge(table(KEY_VALUE_SCHEMA, ("a", 4)))
    keyed_table.merge(table(KEY_VALUE_SCHEMA, ("a", 9)), version=3)

    assert_rows_equal(keyed_table.read(), [("a", 4), ("b", 1), (None, 2), ("d", None)])
    assert_rows_equal(keyed_table.read(1), [("b", 1), (None, 2), ("c", 2)])
    assert_rows_equal(keyed_table.changed_keys(1, 3), [("a",), ("c",), ("d",)])
    assert len(list(tmp_path.glob("*snapshot*"))) == 1 + 3 // compact_after
    with pytest.raises(FileExistsError):
        keyed_table.create(table(KEY_VALUE_SCHEMA))


def test_interrupted_load_ignores_uncommitted_batch_and_resumes(spark, tmp_path):
    listing = list_tree(spark, write_folder(tmp_path / "in", samples.FILES))
    store_path = tmp_path / "store"
    assert ResumableLoader(spark, str(store_path)).load_all(listing, max_files=1) == 2
    max(store_path.glob("finished/*/_SUCCESS")).unlink()

    restarted_loader = ResumableLoader(spark, str(store_path))
    assert_rows_equal(restarted_loader.finished_files(), [(samples.A,)])
    assert_rows_equal(restarted_loader.articles().drop("news_no"), samples.ARTICLES[:3])
    assert restarted_loader.load_all(listing) == 1
    assert_rows_equal(restarted_loader.articles().drop("news_no"), samples.ARTICLES)


def test_batch_with_many_unreadable_files_loads_in_one_attempt(
    spark, tmp_path, monkeypatch
):
    scanned_names = []
    original_records = FileArchive.records

    def records_spy(archive, **columns):
        scanned_names.append(archive.names)
        return original_records(archive, **columns)

    monkeypatch.setattr(FileArchive, "records", records_spy)
    content = story("a").encode()
    valid_files = {
        "1.gz": gzip.compress(content),
        "3": content,
        "5.bz2": bz2.compress(content),
    }
    # The corrupt files are synthetic test data.
    corrupt_files = {
        "0.gz": b"text",
        "2.gz": valid_files["1.gz"][:-9],
        "4.bz2": b"BZh9",
        "6.zst": b"text",
    }
    listing = list_tree(
        spark,
        write_folder(tmp_path / "in", valid_files | corrupt_files | {"gone": content}),
    )
    (tmp_path / "in" / "gone").unlink()

    loader = ResumableLoader(spark, str(tmp_path / "store"))
    assert loader.load_all(listing) == len(valid_files)
    assert scanned_names == [list(valid_files)]
    assert_rows_equal(
        loader.articles(), [(name, 1, "a", "text") for name in valid_files]
    )
    skip_reasons = dict(loader.skipped_files().collect())
    assert skip_reasons.keys() == {*corrupt_files, "gone"} and all(
        skip_reasons.values()
    )


def test_row_count_mismatch_raises_and_writes_no_report(
    spark, lexicon, tmp_path, monkeypatch
):
    original_write = archive_jobs.write_sentiment
    monkeypatch.setattr(
        archive_jobs,
        "write_sentiment",
        lambda df, path: original_write(df.limit(1), path),
    )
    archive = FileArchive(spark, write_folder(tmp_path / "in", samples.FILES))
    with pytest.raises(archive_jobs.RowCountMismatchError):
        archive_jobs.run_all_jobs(spark, archive, lexicon, str(tmp_path / "out"))
    assert not (tmp_path / "out" / "report").exists()


def test_catalog_is_partitioned_by_month(spark, tmp_path):
    text = "<STORY><DATE>31-JUL-2023 23:59:59.99</DATE></STORY><STORY></STORY>"
    archive = FileArchive(spark, write_folder(tmp_path / "in", {"a": text}))
    catalog_df = archive_jobs.write_catalog(archive, str(tmp_path / "out"))
    assert_rows_equal(
        catalog_df.select("news_no", "month"), [(1, "2023-07"), (2, "undated")]
    )
    assert (tmp_path / "out" / "month=2023-07").is_dir()


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_delivery_store_is_independent_of_load_order(spark, table, tmp_path, order):
    old_bytes = (story("old") * 2).encode()
    new_bytes = story("new").encode()
    batches = (
        [
            (5, "a", day(1), old_bytes),
            (1, "emptied", day(1), old_bytes),
            (2, "kept", day(1), new_bytes),
        ],
        [
            (3, "a", day(2), new_bytes),
            (4, "emptied", day(1), b""),
            (6, "kept", day(2), None),
        ],
    )
    store = DeliveryStore(spark, str(tmp_path))
    for index in order:
        store.load(table(SCHEMAS["landed_files"], *batches[index]))
    assert_rows_equal(
        store.articles(), [("a", 1, 3, "new", "text"), ("kept", 1, 2, "new", "text")]
    )
    assert_rows_equal(store.unreadable(), [("kept", day(2), 6)])


def test_failed_deliveries_are_quarantined_unchanged(spark, table, tmp_path):
    # The corrupt file is synthetic test data.
    valid = story("a").encode()
    corrupt = b"<STORY>caf\xe9</STORY>"
    deliveries_df = table(
        SCHEMAS["landed_files"], (1, "a", day(1), corrupt), (2, "a", day(1), valid)
    )
    route_deliveries(deliveries_df, str(tmp_path / "out"))
    for partition, expected in (
        ("quarantine", ("bad_encoding", corrupt)),
        ("accepted", ("ok", valid)),
    ):
        partition_df = spark.read.parquet(f"{tmp_path}/out/shelf={partition}")
        assert_rows_equal(partition_df.select("verdict", "raw_bytes"), [expected])


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_articles_and_word_counts_are_independent_of_message_order(
    spark, table, tmp_path, order
):
    batches = (
        [
            make_message(1, 1, 0, "fix", story("a", "gas")),
            make_message(2, 2, 2, "fix", story("b", "tin")),
        ],
        [
            make_message(3, 2, 3, "kill"),
            make_message(4, 1, 9, "fix", story("no body", None)),
            make_message(5, 4, 1, "new", story("first", "zinc")),
            make_message(6, 4, 1, "new", story("", "oil oil")),
        ],
    )
    article_store = ArticleStore(spark, str(tmp_path / "articles"))
    initial_rows = [(1, "x", "t", "oil"), (2, "x", "t", "coal"), (3, "x", " ", None)]
    article_store.create(table(ARTICLES_SCHEMA, *initial_rows))
    count_store = WordCountStore(spark, str(tmp_path / "counts"), article_store)
    with pytest.raises(FileNotFoundError):
        count_store.refresh()
    count_store.create()
    for index in order:
        article_store.merge(table(SCHEMAS["wire_messages"], *batches[index]))
        count_store.refresh()
        assert_rows_equal(
            count_store.read(),
            collect_sorted_rows(count_words(article_store.read(), "body")),
        )

    expected = [
        (1, 0, None, "a", "gas"),
        (3, 1, "x", " ", None),
        (4, 1, None, "", "oil oil"),
    ]
    assert_rows_equal(article_store.read(), expected)
    assert_rows_equal(article_store.quarantined(), [batches[1][1]])
    assert_rows_equal(count_store.refresh(), [])
    assert_rows_equal(count_store.read(), [("gas", 1), ("oil", 2)])


def test_incremental_rescore_matches_full_recompute(spark, table, lexicon, tmp_path):
    titles = ("good loss", "good", "gain fresh", "fresh fresh", "nothing", None)
    articles_df = table("article_id bigint, title string", *enumerate(titles))
    new_lexicon_df = table(
        "word string, weight int", ("good", 1), ("loss", 1), ("fresh", 1)
    )
    store = SentimentStore(spark, str(tmp_path))
    store.create(articles_df, lexicon)

    changes_df = store.rescore(articles_df, new_lexicon_df).select(
        "article_id", "old_score", "new_score"
    )
    assert_rows_equal(changes_df, [(0, 0, 2), (2, 1, 1), (3, 0, 2)])
    assert_rows_equal(
        store.results(),
        collect_sorted_rows(score_articles(articles_df, Scorer(new_lexicon_df))),
    )
    assert_rows_equal(store.lexicon(), collect_sorted_rows(new_lexicon_df))
    assert_rows_equal(store.rescore(articles_df, new_lexicon_df), [])
