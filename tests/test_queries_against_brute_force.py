"""Tests that check jobs with no SQL equivalent against Python reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from statistics import fmean

import numpy as np
import pytest

from tests import brute_force as plain
from tests.compare import assert_rows_equal, collect_sorted_rows
from wiretone.queries import estimates, feeds, lexicon, streams, terms


@pytest.fixture(scope="module")
def deliveries(data_dir):
    return plain.read(data_dir, "landed_files")


@pytest.fixture(scope="module")
def articles(data_dir):
    return plain.read(data_dir, "news_articles")


@pytest.fixture(scope="module")
def weights(data_dir):
    return plain.lexicon(data_dir)


@pytest.fixture(scope="module")
def body_counts(articles):
    return Counter(
        word for article in articles for word in plain.extract_words(article["body"])
    )


def test_scan_corpus(spark, data_dir, deliveries):
    def decode_file(raw):
        if raw is None:
            return None, None
        text = plain.normalize_line_endings(raw.decode("utf-8", "replace"))
        text += "\n" if text and not text.endswith("\n") else ""
        return text, text.count("\n")

    expected = [
        (d["delivery_id"], d["file_name"], *decode_file(d["raw_bytes"]))
        for d in deliveries
    ]
    assert_rows_equal(feeds.scan_corpus(spark, data_dir), expected)


def test_validate_landed_files(spark, data_dir, deliveries):
    def validate_file(raw):
        if raw is None:
            return "unreadable", None, None
        error_flags = {
            "empty": not raw,
            "bad_encoding": raw.decode("utf-8", "ignore").encode() != raw,
            "no_records": b"<STORY" not in raw,
            "truncated": raw.rfind(b"</STORY>") < raw.rfind(b"<STORY"),
        }
        return (
            next(filter(error_flags.get, error_flags), "ok"),
            len(raw),
            raw.count(b"<STORY"),
        )

    expected = [
        (d["delivery_id"], d["file_name"], *validate_file(d["raw_bytes"]))
        for d in deliveries
    ]
    assert len({row[2] for row in expected}) == 6
    assert_rows_equal(feeds.validate_landed_files(spark, data_dir), expected)


def test_reload_delivered_files(spark, data_dir, deliveries):
    sorted_deliveries = sorted(
        deliveries, key=lambda d: (d["landed_at"], d["delivery_id"])
    )
    latest_by_file = {
        d["file_name"]: d for d in sorted_deliveries if d["raw_bytes"] is not None
    }
    expected = [
        (name, news_no, delivery["delivery_id"], title, body)
        for name, delivery in latest_by_file.items()
        for news_no, title, body in plain.articles(delivery["raw_bytes"])
    ]
    assert_rows_equal(feeds.reload_delivered_files(spark, data_dir), expected)


def test_stream_file_sentiment(spark, data_dir, deliveries, weights):
    expected = [
        (delivery["delivery_id"], news_no, title, *plain.explain(title, weights))
        for delivery in deliveries
        for news_no, title in plain.headlines(delivery["raw_bytes"] or b"")
    ]
    assert_rows_equal(streams.stream_file_sentiment(spark, data_dir), expected)


def test_word_centrality(spark, data_dir, articles):
    edge_counts = Counter()
    for article in articles:
        for left, right in pairwise(plain.extract_words(article["body"])):
            if left != right:
                edge_counts.update([(left, right), (right, left)])
    degrees = Counter(word for word, _ in edge_counts)
    index = {word: position for position, word in enumerate(degrees)}
    source, target = np.array(
        [(index[left], index[right]) for left, right in edge_counts]
    ).T
    weight = np.array(list(edge_counts.values()))
    transition_prob = weight / np.bincount(source, weight)[source]
    expected = np.ones(len(index))
    for _ in range(250):
        expected = 0.15 + 0.85 * np.bincount(target, expected[source] * transition_prob)

    result = collect_sorted_rows(terms.word_centrality(spark, data_dir))
    assert {word: count for word, count, _ in result} == degrees
    actual = [centrality for _, _, centrality in result]
    np.testing.assert_allclose(
        actual, expected[[index[row[0]] for row in result]], rtol=1e-7
    )


def test_propagate_polarity(spark, data_dir, articles, weights):
    titles = [
        words
        for article in articles
        if (words := set(plain.extract_tone_tokens(article["title"])))
    ]
    polarity = {
        word: (weights.get(word, 0) + 1) / 2 for title in titles for word in title
    }
    for _ in range(10):
        title_means = defaultdict(list)
        for title in titles:
            mean = fmean(polarity[word] for word in title)
            for word in title - weights.keys():
                title_means[word].append(mean)
        polarity.update((word, fmean(means)) for word, means in title_means.items())

    expected = [
        (word, len(means), polarity[word]) for word, means in title_means.items()
    ]
    assert_rows_equal(lexicon.propagate_polarity(spark, data_dir), expected)


def test_approx_word_statistics(spark, data_dir):
    files = defaultdict(list)
    for line in sorted(
        plain.read(data_dir, "archive_lines"), key=lambda line: line["line_no"]
    ):
        files[line["file_name"]].append(line["line_text"])
    counts = Counter(
        word
        for lines in files.values()
        for word in plain.extract_words("\n".join(lines))
    )

    [(total, vocab_size, hapax_count)] = collect_sorted_rows(
        estimates.approx_word_statistics(spark, data_dir)
    )
    assert total == counts.total()
    assert vocab_size == pytest.approx(len(counts), rel=0.05)
    assert hapax_count == pytest.approx(
        list(counts.values()).count(1), abs=0.05 * len(counts)
    )


def test_approx_rolling_vocabulary(spark, data_dir, articles):
    texts = defaultdict(list)
    for article in articles:
        if article["published_at"]:
            texts[article["feed"], article["published_at"].date()].append(
                article["body"] or ""
            )
    daily_words = {
        key: set(plain.extract_words(" ".join(bodies))) for key, bodies in texts.items()
    }

    result = collect_sorted_rows(estimates.approx_rolling_vocabulary(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(texts[key]) for key in texts
    }
    for feed, day, _, day_estimate, rolling_estimate in result:
        window_words = set().union(
            *(daily_words.get((feed, day - timedelta(n)), ()) for n in range(28))
        )
        assert day_estimate == pytest.approx(
            len(daily_words[feed, day]), rel=0.05, abs=2
        )
        assert rolling_estimate == pytest.approx(len(window_words), rel=0.05, abs=2)


def test_approx_frequent_words(spark, data_dir, body_counts):
    total = body_counts.total()
    result = collect_sorted_rows(estimates.approx_frequent_words(spark, data_dir))
    frequent_words = {
        word for word, count in body_counts.items() if count >= 0.001 * total
    }
    assert frequent_words and frequent_words <= {row[0] for row in result}
    for word, estimate, word_total in result:
        assert word_total == total
        assert body_counts[word] >= 0.0008 * total
        assert estimate == pytest.approx(body_counts[word], abs=0.0002 * total)


def test_approx_lexicon_frequencies(spark, data_dir, body_counts, weights):
    total = body_counts.total()
    result = collect_sorted_rows(estimates.approx_lexicon_frequencies(spark, data_dir))
    assert [(row[0], row[2]) for row in result] == [
        (word, total) for word in sorted(weights)
    ]
    overcounts = np.array(
        [estimate - body_counts[word] for word, estimate, _ in result]
    )
    assert overcounts.min() >= 0
    assert (overcounts <= 0.0001 * total).mean() >= 0.99


def test_approx_tone_quantiles(spark, data_dir, articles, weights):
    tones = defaultdict(list)
    for article in articles:
        if tokens := plain.extract_tone_tokens(article["body"]):
            tones[article["feed"]].append(
                plain.explain(article["body"], weights)[1] / len(tokens)
            )

    result = collect_sorted_rows(estimates.approx_tone_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in result} == {
        feed: len(tones[feed]) for feed in tones
    }
    for feed, _, *quantiles in result:
        values = np.array(tones[feed])
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            assert quantile in values
            assert (
                (values < quantile).mean() - 0.01
                <= probability
                <= (values <= quantile).mean() + 0.01
            )
