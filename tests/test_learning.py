"""Tests for the ML jobs, evaluated on held-out labels and synthetic data with known structure."""

import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from tests import brute_force as plain
from tests.compare import assert_rows_equal, collect_sorted_rows
from wiretone.learning import classifiers
from wiretone.queries import inputs
from wiretone.sources.tables import SCHEMAS, read_table

ARTICLES_SCHEMA = "article_id bigint, title string, body string"
DIGITS_AS_LETTERS = str.maketrans("0123456789", "abcdefghij")


def load_labels_by_article(data_dir, table_name, label_col):
    article_ids = {
        article["article_id"] for article in plain.read(data_dir, "news_articles")
    }
    labels = defaultdict(set)
    for row in plain.read(data_dir, table_name):
        if row[label_col] is not None and row["article_id"] in article_ids:
            labels[row["article_id"]].add(row[label_col])
    return labels


def accuracy_and_baseline(predictions, labels):
    labelled = [
        (held_out, pred, labels[key])
        for key, held_out, pred in predictions
        if labels[key]
    ]
    train_counts = Counter(
        label for held_out, _, actual in labelled if not held_out for label in actual
    )
    [(majority_label, _)] = train_counts.most_common(1)
    outcomes = [
        (pred in actual, majority_label in actual)
        for held_out, pred, actual in labelled
        if held_out
    ]
    return tuple(map(fmean, zip(*outcomes)))


def purity_gain(assignments, labels):
    counts = defaultdict(Counter)
    for article_id, cluster in assignments:
        counts[cluster].update(labels[article_id])
    majority_total = sum(max(topics.values(), default=0) for topics in counts.values())
    baseline_total = max(sum(counts.values(), Counter()).values())
    return (majority_total - baseline_total) / sum(
        bool(labels[article_id]) for article_id, _ in assignments
    )


def test_topic_classifier_beats_majority_baseline_and_reports_accuracy(
    spark, sample_dir, tmp_path
):
    topics_df = read_table(spark, sample_dir, "article_topics")
    result_df = classifiers.classify_topics(
        inputs.articles(spark, sample_dir), topics_df, str(tmp_path)
    )
    predictions = collect_sorted_rows(result_df)
    assert len(predictions) == len(plain.read(sample_dir, "news_articles"))
    labels = load_labels_by_article(sample_dir, "article_topics", "topic")
    accuracy, baseline = accuracy_and_baseline(predictions, labels)
    assert accuracy >= baseline + 0.4
    report = spark.read.parquet(str(tmp_path / "accuracy")).first()
    assert (report.accuracy, report.baseline_accuracy) == pytest.approx(
        (accuracy, baseline)
    )


def test_held_out_labels_do_not_leak_into_training(table, tmp_path):
    texts = {1: "oil", 2: "wheat", 3: None, 5: "oil", 10: "oil", 15: "oil"}
    articles_df = table(
        ARTICLES_SCHEMA, *((key, None, text) for key, text in texts.items())
    )
    held_out_labels = [(key, "leak") for key in (5, 10, 15)]
    topics_df = table(
        SCHEMAS["article_topics"], (1, "fuel"), (2, "grain"), *held_out_labels
    )
    result_df = classifiers.classify_topics(articles_df, topics_df, str(tmp_path))
    predicted = {key: pred for key, _, pred in collect_sorted_rows(result_df)}
    assert predicted.pop(3) in ("fuel", "grain")
    assert predicted == {1: "fuel", 2: "grain", 5: "fuel", 10: "fuel", 15: "fuel"}


@pytest.mark.parametrize(("rated_id", "expected"), [(5, "Neutral"), (1, "Negative")])
def test_polarity_with_fewer_than_two_training_classes(
    table, scorer, tmp_path, rated_id, expected
):
    articles_df = table(
        ARTICLES_SCHEMA, (1, "good", None), (2, " ", None), (5, "1987", None)
    )
    ratings_df = table(
        SCHEMAS["headline_ratings"], (rated_id, "Negative"), (2, "Positive")
    )
    result_df = classifiers.classify_polarity(
        articles_df, ratings_df, scorer, str(tmp_path)
    )
    assert_rows_equal(result_df, [(1, False, expected), (5, True, expected)])
    predictions_df = classifiers.predict(
        table("terms array<string>", ([],)), str(tmp_path / "model")
    )
    assert predictions_df.first().predicted == expected
