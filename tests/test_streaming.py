"""Tests for streaming jobs under duplicate messages, late data and mid-batch failures."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import story
from wiretone.sources.tables import SCHEMAS
from wiretone.streaming.articles import ArticleIngest, QuickCorrections
from wiretone.streaming.job import deduplicate_within_batches
from wiretone.streaming.replay import read_inbox_stream
from wiretone.streaming.sentiment import CompanyBursts, CurrentHeadlines, HourlyPolarity
from wiretone.streaming.words import RunningWordCounts, TopHeadlineWords

MESSAGES_SCHEMA = SCHEMAS["wire_messages"]


def hour(offset):
    return datetime(2024, 4, 1, tzinfo=timezone.utc) + timedelta(hours=offset)


def make_message(message_id, markup, sent=0, article_id=1, revision=1, kind="new"):
    return (
        message_id,
        article_id,
        revision,
        kind,
        None,
        hour(sent),
        hour(message_id),
        markup,
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Return a function that appends messages to the inbox, runs a job and returns its results."""
    inbox_path = str(tmp_path / "inbox")

    def run(job, *messages):
        table(MESSAGES_SCHEMA, *messages).write.mode("append").parquet(inbox_path)
        job.catch_up(
            read_inbox_stream(spark, inbox_path, MESSAGES_SCHEMA), state_partitions=2
        )
        return job.results()

    return run


def inject_batch_failure(job, after_storing):
    """Make a job fail in its next micro-batch, before or after it has stored the results."""
    original_store = job.store

    def failing_store(batch_df, batch_id):
        if after_storing:
            original_store(batch_df, batch_id)
        raise RuntimeError("stopped")

    job.store = failing_store
    return job


@pytest.mark.parametrize("after_storing", [False, True])
def test_mid_batch_failure_preserves_exactly_once_results(
    spark, folder, deliver, scorer, after_storing
):
    first = make_message(1, story("good"))
    second = make_message(2, story("good gain"))
    deliver(HourlyPolarity(spark, folder, scorer), first)
    with pytest.raises(StreamingQueryException, match="stopped"):
        deliver(
            inject_batch_failure(HourlyPolarity(spark, folder, scorer), after_storing),
            first,
            second,
        )
    late_message = make_message(3, story("loss"), sent=-1000.5)
    result_df = deliver(HourlyPolarity(spark, folder, scorer), second, late_message)
    assert_rows_equal(
        result_df, [(None, hour(0), 2, 0, 0, 3), (None, hour(-1001), 0, 1, 0, -1)]
    )


def test_skewed_message_id_is_deduplicated_before_shuffle(spark):
    messages_df = spark.range(30_000, numPartitions=4).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 > 0 THEN id END AS message_id",
        "CASE WHEN id % 3 = 1 THEN timestamp_seconds(id) END AS received_at",
    )
    deduplicated_df = deduplicate_within_batches(messages_df)
    assert deduplicated_df.filter("message_id = -1").count() == 4
    assert_rows_equal(
        deduplicated_df.distinct(), collect_sorted_rows(messages_df.distinct())
    )
    assert deduplicate_within_batches(messages_df.filter("message_id < -1")).isEmpty()


def test_ingest_handles_out_of_order_messages(spark, folder, deliver):
    job = ArticleIngest(spark, folder)
    no_body_message = make_message(9001, story("b", None))
    deliver(
        job,
        make_message(9000, story("a")),
        no_body_message,
        make_message(9002, story("c"), kind="kill"),
    )
    result_df = deliver(
        job, no_body_message, make_message(1, story("", "")), make_message(2, None)
    )
    assert_rows_equal(result_df, [(9000, 1, "a", "text"), (1, 1, "", "")])
    assert_rows_equal(job.missing_body_report(), [(9001, 1, "b")])


def test_redelivery_horizon_drops_old_duplicates_and_keeps_late_messages(
    spark, folder, deliver
):
    job = RunningWordCounts(spark, folder, redelivery_horizon="1 day")
    first = make_message(1, story("t", "oil oil"))
    deliver(job, first, make_message(500, story("t", "oil"), sent=500))
    result_df = deliver(job, first, make_message(501, story("t", "oil"), sent=-500))
    assert_rows_equal(result_df, [("oil", 4, 3, hour(-500))])


def test_stale_revision_does_not_overwrite_or_undelete_article(
    spark, folder, deliver, scorer
):
    job = CurrentHeadlines(spark, folder, scorer)
    deliver(
        job,
        make_message(1, story("good")),
        make_message(2, story("loss"), article_id=2, revision=2),
    )
    deliver(job, make_message(3, None, revision=3, kind="kill"))
    stale_messages = make_message(4, story("gain"), revision=2), make_message(
        5, story("gain"), article_id=2
    )
    assert_rows_equal(
        deliver(job, *stale_messages), [(2, 2, 2, "loss", -1, "Negative")]
    )


def test_late_message_merges_two_bursts(spark, folder, deliver, scorer):
    job = CompanyBursts(spark, folder, scorer)
    markup = story("good &lt;A>")
    initial_df = deliver(
        job,
        make_message(1, markup, 0),
        make_message(2, markup, 4),
        make_message(3, markup, 6.001),
    )
    assert initial_df.count() == 3
    merged_df = deliver(job, make_message(4, markup, 2), make_message(5, markup, -1))
    assert_rows_equal(
        merged_df,
        [("A", hour(-1), hour(4), 4, 4), ("A", hour(6.001), hour(6.001), 1, 1)],
    )


def test_word_entering_top_n_includes_its_earlier_count(spark, folder, deliver):
    job = TopHeadlineWords(spark, folder)
    job.n_words = 1
    deliver(job, make_message(1, story("oil oil oil tin tin")))
    result_df = deliver(job, make_message(2, story("tin tin"), sent=-7))
    expected = {-30: ("tin", 2), -24: ("tin", 2), -18: ("tin", 4), -12: ("tin", 4)}
    expected |= {-6: ("oil", 3), 0: ("oil", 3)}
    assert_rows_equal(
        result_df, [(hour(start), 1, *top_word) for start, top_word in expected.items()]
    )


def test_corrections_may_arrive_before_their_story(spark, folder, deliver):
    job = QuickCorrections(spark, folder)
    fixes = [
        make_message(10 + n, story("b"), sent, kind="fix")
        for n, sent in enumerate((4, 11, 11.01))
    ]
    deliver(job, *fixes, make_message(2, None, sent=5, kind="kill"))
    result_df = deliver(job, make_message(1, story("a"), sent=5), fixes[1])
    assert_rows_equal(
        result_df, [(1, 2, 1, "kill", 0, None), (1, 11, 1, "fix", 21600, True)]
    )
    assert_rows_equal(
        job.messages.read().select("message_id"), [(n,) for n in (1, 2, 10, 11, 12)]
    )


def test_corrections_recover_from_failure_between_table_writes(
    spark, folder, deliver, monkeypatch
):
    deliver(QuickCorrections(spark, folder), make_message(1, story("a")))
    failing_job = QuickCorrections(spark, folder)
    monkeypatch.setattr(failing_job.table, "append", lambda *_: 1 / 0)
    with pytest.raises(StreamingQueryException):
        deliver(failing_job, make_message(2, story("a"), kind="fix"))
    deliver(QuickCorrections(spark, folder))
    result_df = deliver(
        QuickCorrections(spark, folder), make_message(3, story(None), kind="fix")
    )
    assert_rows_equal(
        result_df, [(1, 2, 1, "fix", 0, False), (1, 3, 1, "fix", 0, True)]
    )


def test_corrections_prune_partitions_outside_join_window(spark, folder, deliver):
    job = QuickCorrections(spark, folder)
    for sent_hours in ((-6000, 5), (17, 18, 500)):
        deliver(
            job, *(make_message(10_000 + sent, story("a"), sent) for sent in sent_hours)
        )
    required_periods = {int(hour(start).timestamp()) * 10**6 for start in (-6000, 0)}
    unrelated_periods = set(job.messages.periods()) - required_periods
    assert len(unrelated_periods) == 3
    for period in unrelated_periods:
        for file in Path(folder).glob(f"messages/rows/period={period}/*/*.parquet"):
            # Deliberately corrupt the file so that reading it would fail the batch.
            file.write_bytes(b"damaged")

    late_messages = make_message(1, None, sent=-5999, kind="kill"), make_message(
        2, story("a"), sent=11, kind="fix"
    )
    result_df = deliver(QuickCorrections(spark, folder), *late_messages)
    assert_rows_equal(
        result_df,
        [(4000, 1, 1, "kill", 3600, None), (10_005, 2, 1, "fix", 21600, False)],
    )
