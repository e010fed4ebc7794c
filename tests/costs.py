"""Helpers for collecting Spark job metrics and generating synthetic articles to measure them on."""

import random
import uuid
from collections import Counter
from itertools import product

_WORDS = ["".join(letters) for letters in product("bdgklmprsv", "aeiou", "bdgklmprsv")]


def generate_articles(table, n_articles, n_words):
    """Generate articles of random words from a 500-word vocabulary."""
    rng = random.Random(1)
    rows = (
        (i, None, " ".join(rng.choices(_WORDS, k=n_words))) for i in range(n_articles)
    )
    return table("article_id bigint, title string, body string", *rows)


def measure_cost(spark, action):
    """Run `action` in a new job group and return the metrics from `get_job_group_metrics`."""
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return get_job_group_metrics(spark, group_id)


def get_job_group_metrics(spark, group_id):
    """Return a job group's `tasks`, `rows_read`, and shuffled or written `rows` and `bytes`."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    metrics = Counter()
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            tasks=stage.numCompleteTasks(),
            rows_read=stage.inputRecords(),
            rows=stage.shuffleWriteRecords() + stage.outputRecords(),
            bytes=stage.shuffleWriteBytes() + stage.outputBytes(),
        )
    return metrics
