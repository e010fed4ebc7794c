"""Tests for how streaming task counts scale with state, since every task adds driver overhead."""

import pytest

from tests.costs import get_job_group_metrics
from tests.samples import story
from tests.test_streaming import MESSAGES_SCHEMA, make_message
from wiretone.queries import streams
from wiretone.session import temporary_settings
from wiretone.streaming import sentiment, words
from wiretone.streaming.replay import read_inbox_stream

STATE_PARTITIONS = 24


@pytest.fixture
def tasks_per_state_partition(spark, table, tmp_path):
    def run(job_class, *job_args):
        # The headlines are synthetic test data.
        messages = (
            make_message(n, story(f"good news &lt;T{n}>"), sent=n) for n in range(100)
        )
        table(MESSAGES_SCHEMA, *messages).coalesce(1).write.parquet(
            inbox_path := str(tmp_path / "inbox")
        )
        job = job_class(spark, str(tmp_path / "job"), *job_args)
        query = job.start(
            read_inbox_stream(spark, inbox_path, MESSAGES_SCHEMA),
            STATE_PARTITIONS,
            availableNow=True,
        )
        query.awaitTermination()
        return (
            get_job_group_metrics(spark, str(query.runId))["tasks"] / STATE_PARTITIONS
        )

    return run


def test_state_partition_count_grows_only_past_target_size(spark):
    cores = spark.sparkContext.defaultParallelism
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "100000"}):
        partition_counts = [
            streams._choose_state_partitions(spark, cores * mb << 20)
            for mb in (1, 10, 320)
        ]
    assert partition_counts == [cores, cores, 10 * cores]


def test_burst_merge_does_not_scale_with_state_partitions(
    tasks_per_state_partition, scorer
):
    assert 3 <= tasks_per_state_partition(sentiment.CompanyBursts, scorer) < 4


def test_top_words_merge_does_not_scale_with_state_partitions(
    tasks_per_state_partition,
):
    assert 3 <= tasks_per_state_partition(words.TopHeadlineWords) < 4


def test_hourly_aggregation_does_not_scale_with_state_partitions(
    tasks_per_state_partition, scorer
):
    assert 2 <= tasks_per_state_partition(sentiment.HourlyPolarity, scorer) < 3
