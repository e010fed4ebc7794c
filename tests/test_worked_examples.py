"""Edge-case tests that run named jobs on small tables and check hand-computed results."""

from datetime import date, datetime, timedelta, timezone
from itertools import product
from math import log

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import assert_rows_equal
from tests.samples import story
from wiretone.cli import get_named_jobs
from wiretone.sources.tables import SCHEMAS, table_path


def timestamp_at(days):
    """Return the timestamp `days` days after 00:00 UTC on Monday, 1 January 2024."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=days)


def date_at(days):
    return timestamp_at(days).date()


def make_word_lists(positive, negative):
    word_lists = {"positive": positive, "negative": negative}
    return [
        (name, *line)
        for name in word_lists
        for line in enumerate(["oil"] * 35 + word_lists[name], 1)
    ]


def article(title=None, body=None, time=None, feed=None):
    return feed, None if time is None else timestamp_at(time), title, body


def articles_from_bodies(*bodies):
    return [article(body=body) for body in bodies]


def make_message(message_id, revision, title, kind="fix", body="text"):
    return (
        message_id,
        1,
        revision,
        kind,
        None,
        timestamp_at(0),
        timestamp_at(message_id),
        story(title, body),
    )


@pytest.fixture
def job(spark, tmp_path):
    """Return a function that runs a named job on articles (IDs from 1) and other input tables."""

    def run(job_name, articles=(), **tables):
        tables = {
            "news_articles": [
                (article_id, *row) for article_id, row in enumerate(articles, 1)
            ],
            "lexicon_lines": make_word_lists(["good", "gain"], ["loss", "weak"]),
        } | tables
        input_dir = tmp_path / job_name
        input_dir.mkdir()
        for table_name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
            records = [dict(zip(schema.names, row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), table_path(input_dir, table_name)
            )
        return get_named_jobs()[job_name](spark, str(input_dir))

    return run


class TestKeywords:
    def test_article_counts_once_per_topic_and_ties_break_alphabetically(self, job):
        topics = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (1, None), (9, "c")]
        result = job(
            "top_words_by_topic",
            articles_from_bodies("tin oil zinc", "zinc"),
            article_topics=topics,
        )
        topic_a_rows = [
            ("a", 1, "zinc", 2, 0.5),
            ("a", 2, "oil", 1, 0.25),
            ("a", 3, "tin", 1, 0.25),
        ]
        assert_rows_equal(result, [*topic_a_rows, ("b", 1, "zinc", 1, 1.0)])

    def test_tf_idf_keeps_zero_weights_and_excludes_articles_without_words(self, job):
        result = job(
            "article_keywords",
            articles_from_bodies("oil tin tin", "oil", "the 1", None),
        )
        assert_rows_equal(
            result, [(1, 1, "tin", 2 * log(2)), (1, 2, "oil", 0.0), (2, 1, "oil", 0.0)]
        )

    def test_word_with_equal_rate_across_feeds_is_not_distinctive(self, job):
        texts = {
            "a": "oil oil oil tin tin tin",
            "b": "tin tin gas gas",
            None: "oil oil oil",
        }
        rows = [article(body=text, feed=feed) for feed, text in texts.items()]
        assert_rows_equal(
            job("distinctive_feed_words", rows), [("a", 1, "oil", 3, 6 * log(3 / 1.8))]
        )

    def test_trend_threshold_is_inclusive_with_seven_day_lookback(self, job):
        history = [(0.5, "oil"), (1, "tin"), (7.9, None)]
        rows = [
            article(body=text, time=time)
            for time, text in [*history, *[(8, "oil tin")] * 3]
        ]
        assert_rows_equal(job("trending_words", rows), [(date_at(8), "oil", 3, 0, 3.0)])

    def test_collocation_lift_threshold_is_inclusive(self, job):
        # There are 50 bigrams in total, so "red tin" has a lift of 5 * 50 / (6 * 5).
        texts = (
            ["crude of oil", "red tin"] * 5
            + ["red gas"]
            + ["so rare"] * 4
            + ["la " * 36]
        )
        assert_rows_equal(
            job("collocations", articles_from_bodies(*texts)),
            [("crude", "oil", 5, 10.0)],
        )

    def test_associations_require_at_least_three_headlines(self, job):
        titles = ["oil tin gas oil"] * 3 + ["oil zinc"] * 2
        assert_rows_equal(
            job("associated_words", map(article, titles)).where(
                "word in ('oil', 'tin', 'zinc')"
            ),
            [
                ("oil", 1, "gas", 3, 0.6),
                ("oil", 2, "tin", 3, 0.6),
                ("tin", 1, "gas", 3, 1.0),
                ("tin", 2, "oil", 3, 0.6),
            ],
        )


class TestSentimentShifts:
    def test_words_with_unchanged_rate_are_excluded_and_ties_break_alphabetically(
        self, job
    ):
        prior_week = [
            article(title, time=6.99) for title in ("good loss", "oil", "weak", " ")
        ]
        current_week = [
            article(title, time=7)
            for title in ("GOOD gain,", "gain weak weak", "oil") * 2
        ]
        assert_rows_equal(
            job("explain_tone_shifts", [*prior_week, *current_week, article("gain")]),
            [
                (None, date_at(7), "gain", 4, 0, 2 / 3, 1),
                (None, date_at(7), "loss", 0, 1, 1 / 3, 2),
                (None, date_at(7), "weak", 4, 1, -1 / 3, 3),
            ],
        )

    def test_compares_only_consecutive_weeks_within_a_feed(self, job):
        titles = [
            ("oil", 0, "a"),
            ("loss", 7, "a"),
            ("gain", 21, "a"),
            ("good", 14, "b"),
        ]
        rows = [article(title, time=time, feed=feed) for title, time, feed in titles]
        assert_rows_equal(
            job("explain_tone_shifts", rows), [("a", date_at(7), "loss", 1, 0, -1.0, 1)]
        )


class TestVocabulary:
    def test_frequency_spectrum_and_tied_ranks(self, job):
        rows = articles_from_bodies("tin zinc oil", "zinc zinc")
        assert_rows_equal(
            job("frequency_spectrum", rows), [(1, 2, 2 / 3, 0.4), (3, 1, 1 / 3, 0.6)]
        )
        expected_ranks = [("zinc", 3, 1, 0.6), ("oil", 1, 2, 0.8), ("tin", 1, 3, 1.0)]
        assert_rows_equal(job("word_rank_coverage", rows), expected_ranks)

    def test_hapax_count_can_decrease(self, job):
        texts = [(0, "oil tin gas gas"), (1, None), (3, "oil tin zinc"), (None, "lead")]
        result = job(
            "vocabulary_growth", [article(body=text, time=time) for time, text in texts]
        )
        assert_rows_equal(
            result,
            [
                (date_at(0), 4, 3, 3, 2),
                (date_at(1), 0, 0, 3, 2),
                (date_at(3), 3, 1, 4, 1),
            ],
        )

    def test_stop_word_document_frequency_threshold_is_inclusive(self, job):
        texts = ["oil tin tin the", "oil tin the", "oil the", *[None] * 7]
        result = job(
            "stop_word_candidates", documents=[(*row, None) for row in enumerate(texts)]
        )
        assert_rows_equal(result, [(None, "oil", 3, 0.3)])

    def test_zipf_fit_is_exact_for_zipfian_data_and_null_for_degenerate_groups(
        self, job
    ):
        zipfian_text = "oil " * 6 + "tin " * 3 + "gas " * 2
        documents = [(1, zipfian_text, "en"), (2, "oil tin", "de"), (3, "", None)]
        unfitted_rows = [("de", 2, None, None, None), (None, 0, None, None, None)]
        assert_rows_equal(
            job("fit_zipf_law", documents=documents),
            [("en", 3, -1.0, log(6), 1.0), *unfitted_rows],
        )

    def test_words_concatenate_across_lines_and_markup_but_not_across_files(self, job):
        lines = [
            ("a", 1, "<STORY <TITLE> oil </TITLE> <BODY> tin"),
            ("a", 5, "gas oil </BODY> </STORY>"),
            ("b", 1, "lead"),
        ]
        assert_rows_equal(
            job("hapax_words", archive_lines=lines), [("tingas", "a"), ("lead", "b")]
        )
        markup_rows = [(word, 2, 0) for word in ("story", "title", "body")]
        text_rows = [("tingas", 1, 0), ("lead", 1, 0), ("tin", 0, 1), ("gas", 0, 1)]
        assert_rows_equal(
            job("markup_word_distortion", archive_lines=lines), markup_rows + text_rows
        )


class TestSentiment:
    def test_negation_applies_once_within_two_token_window(self, job):
        titles = ["not no good", "no 5% big loss", "not a very good", "1987", " "]
        assert_rows_equal(
            job("negated_sentiment", map(article, titles)),
            [
                (1, 1, -1, "Negative"),
                (2, -1, 1, "Positive"),
                (3, 1, 1, "Positive"),
                (4, 0, 0, "Neutral"),
            ],
        )

    def test_classifies_headline_body_agreement(self, job):
        pairs = [("oil", ""), ("good", "loss\nweak"), ("oil", "gain"), ("good", None)]
        result = job("headline_body_agreement", [article(*pair) for pair in pairs])
        assert_rows_equal(
            result, [(1, 0, 0, "agree"), (2, 1, -2, "conflict"), (3, 0, 1, "one_sided")]
        )

    def test_daily_index_uses_rolling_window_of_seven_calendar_days(self, job):
        titles = [
            (0, "good gain"),
            (6.99, "oil"),
            (7, "loss"),
            (7, " "),
            (None, "loss"),
        ]
        assert_rows_equal(
            job(
                "daily_sentiment_index",
                [article(title, time=time) for time, title in titles],
            ),
            [
                (None, date_at(0), 1, 1, 0, 1.0),
                (None, date_at(6), 1, 0, 0, 0.5),
                (None, date_at(7), 1, 0, 1, -0.5),
            ],
        )

    def test_cube_distinguishes_null_feed_from_rollup_total(self, job):
        rows = [article("good", time=31, feed="a"), article("loss weak")]
        cube_df = job(
            "sentiment_cube", rows, article_topics=[(1, "x"), (1, "y"), (1, "y")]
        )
        assert_rows_equal(
            cube_df.where("rolled_up in (3, 5, 6, 7)").drop("n_positive", "n_negative"),
            [
                (3, "a", None, None, 1, 1),
                (3, None, None, None, 1, -2),
                (5, None, "x", None, 1, 1),
                (5, None, "y", None, 1, 1),
                (5, None, None, None, 1, -2),
                (6, None, None, date(2024, 2, 1), 1, 1),
                (6, None, None, None, 1, -2),
                (7, None, None, None, 2, -1),
            ],
        )

    def test_extreme_headline_ties_break_by_time_then_id(self, job):
        titles = zip(
            [2, 1, 1, 6.9, 7, 0], ["good", "good", "gain", "good gain", "loss", "oil"]
        )
        result = job(
            "extreme_headlines", [article(title, time=time) for time, title in titles]
        )
        top_positive = [
            (date_at(0), "Positive", *rank_and_id)
            for rank_and_id in enumerate([4, 2, 3, 1], 1)
        ]
        assert_rows_equal(
            result.drop("title", "score"),
            [*top_positive, (date_at(7), "Negative", 1, 5)],
        )

    def test_record_counts_once_per_place(self, job):
        places = "<PLACES><D>uk</D><D>uk</D><D></D><D>usa</D></PLACES>"
        lines = [("a", 1, story("good") + places), ("b", 1, story("gain") + places)]
        lines.append(("b", 2, story("loss")))
        expected = [
            ("uk", 2, 2, 0, 2, 2),
            ("usa", 2, 2, 0, 2, 2),
            (None, 1, 0, 1, -1, 1),
        ]
        assert_rows_equal(job("place_sentiment", archive_lines=lines), expected)

    def test_polarity_flips_use_revision_order_not_arrival_order(self, job):
        late_message = make_message(4, 1, "good", "new")
        earlier_messages = [
            make_message(1, 3, "loss weak"),
            make_message(2, 2, "oil", "kill"),
            make_message(3, 3, "loss"),
        ]
        messages = [*earlier_messages, late_message, late_message]
        result = job("revision_polarity_flips", wire_messages=messages)
        assert_rows_equal(result, [(1, 1, 4, "Positive", "Negative", -3)])


class TestCompanies:
    def test_prior_mean_is_null_after_missing_week(self, job):
        titles = [(0, "good &lt;A>"), (6, "oil"), (7, "loss"), (21, "gain")]
        assert_rows_equal(
            job(
                "company_sentiment",
                [article(f"{text} &lt;A>", time=time) for time, text in titles],
            ),
            [
                ("A", date_at(0), 2, 0.5, None),
                ("A", date_at(7), 1, -1.0, 0.5),
                ("A", date_at(21), 1, 1.0, None),
            ],
        )

    def test_streak_ends_on_neutral_headline_but_not_on_time_gap(self, job):
        titles = [
            (0, "loss"),
            (1, "loss"),
            (1, "oil"),
            (1, "weak"),
            (2, "loss weak"),
            (90, "loss"),
        ]
        rows = [article(f"{title} &lt;A>", time=time) for time, title in titles]
        assert_rows_equal(
            job("negative_streaks", rows),
            [("A", 4, timestamp_at(1), timestamp_at(90), 3, -4)],
        )

    def test_groups_are_connected_components_and_count_each_headline_once(self, job):
        titles = ["good &lt;C> &lt;B>", "gain &lt;C> &lt;A>", "loss &lt;D>"]
        result = job("company_group_sentiment", map(article, titles))
        assert_rows_equal(
            result,
            [*((ticker, "A", 3, 2, 2) for ticker in "ABC"), ("D", "D", 1, 1, -1)],
        )


class TestLexicon:
    EDITS = [
        (2, timestamp_at(1), "negative", "add", "oil"),
        (1, timestamp_at(1), "negative", "remove", "oil"),
        (3, timestamp_at(2), "positive", "add", "loss"),
        (4, timestamp_at(0), "positive", "rename", "good"),
    ]

    def test_edit_effective_time_is_inclusive(self, job):
        rows = [article("oil loss good", time=time) for time in (0.999, 1, 2, None)]
        rows.append(article("oil", time=0))
        result = job("sentiment_as_of_lexicon", rows, lexicon_edits=self.EDITS)
        assert_rows_equal(result.drop("polarity"), [(1, 0), (2, -1), (3, 1), (5, 0)])

    def test_only_changed_headlines_are_reported_after_edits(self, job):
        rows = map(article, ["good", "oil", "loss"])
        result = job("rescore_after_lexicon_edits", rows, lexicon_edits=self.EDITS)
        assert_rows_equal(
            result.select("article_id", "old_score", "new_score"),
            [(2, 0, -1), (3, -1, 1)],
        )

    def test_audit_reports_multiple_issues_per_entry(self, job):
        result = job(
            "audit_lexicon",
            lexicon_lines=make_word_lists(["oil", "", "a+"], ["a+", "a+"]),
        )
        assert_rows_equal(
            result.drop("entry"),
            [
                ("positive", 37, "empty"),
                ("positive", 38, "unmatchable"),
                ("negative", 37, "repeated"),
                *product(["negative"], [36, 37], ["unmatchable", "overridden"]),
            ],
        )

    def test_word_is_decisive_if_removing_it_changes_polarity(self, job):
        assert_rows_equal(
            job(
                "lexicon_usage",
                map(article, ["good good gain", "good loss", "good good loss"]),
            ),
            [
                ("good", 1, 5, 3, 2),
                ("gain", 1, 1, 1, 0),
                ("loss", -1, 2, 2, 1),
                ("weak", -1, 0, 0, 0),
            ],
        )

    def test_confusion_matrix_has_all_nine_cells(self, job):
        ratings = [
            (1, "Positive"),
            (2, "Positive"),
            (3, "Negative"),
            (4, None),
            (9, "Neutral"),
        ]
        rows = map(article, ["good", "oil", "gain", "loss"])
        result = job("lexicon_accuracy", rows, headline_ratings=ratings)
        cells = {row[:2]: row[2:] for row in result.collect()}
        assert len(cells) == 9
        assert cells["Positive", "Positive"] == (1, 0.5, 0.5)
        assert cells["Negative", "Positive"] == (1, 1.0, 0.5)
        assert cells["Neutral", "Negative"] == (0, None, None)

    def test_suggestion_ratio_threshold_is_inclusive(self, job):
        # Each polarity has five bodies, so the ratios are 6 / 2 (oil), 2 / 6 (tin) and 6 / 3 (gas).
        texts = ["good oil gas"] * 4 + [
            "good oil gas tin",
            "loss tin oil gas",
            "loss tin gas",
        ]
        result = job(
            "suggest_lexicon_words",
            articles_from_bodies(*texts, *["loss tin"] * 3, "oil tin"),
        )
        assert_rows_equal(
            result, [("oil", 5, 1, 3.0, "positive"), ("tin", 1, 5, 1 / 3, "negative")]
        )


class TestSearch:
    PHRASES = [(1, "Oil oil"), (2, "the tin"), (3, None), (4, "tin, oil")]

    def test_negative_story_raises_one_alert_per_phrase(self, job):
        negative_message = make_message(1, 1, "loss", body="oil oil oil, the tin")
        ignored_messages = [
            make_message(2, 2, "good", body="oil oil"),
            make_message(3, 3, "loss", "kill", "oil oil"),
        ]
        alerts_df = job(
            "stream_watch_alerts",
            wire_messages=[negative_message] * 2 + ignored_messages,
            watch_phrases=self.PHRASES,
        )
        assert_rows_equal(alerts_df.select("message_id", "phrase_id"), [(1, 1), (1, 2)])


def test_markup_audit_reports_each_error_with_its_location(job):
    records_by_error = {
        None: story("sound"),
        "unclosed": story("a").removesuffix("</STORY>"),
        "stray_close": story("a") + "</STORY>",
        "no_title": story(None),
        "broken_title": story(None) + "</TITLE><TITLE>",
        "blank_title": story(" \t"),
        "split_title": story("a\u2028b"),
        "no_body": story("a", None),
        "broken_body": story("a", None) + "<BODY>",
    }
    lines = [("a", *line) for line in enumerate(records_by_error.values())]
    expected = [
        ("a", news_no, error)
        for news_no, error in enumerate(records_by_error, 1)
        if error
    ]
    assert_rows_equal(job("audit_record_markup", archive_lines=lines), expected)


class TestTokens:
    def test_token_positions_are_assigned_after_cleaning(self, job):
        text = "The U.S. &lt;ACM> rose 5 pct\nin a B-2 café"
        tokens = ["the", "us", "acm", "rose", "pctin", "caf"]
        result = job("tokenize", articles_from_bodies(text, None, "1 x"))
        assert_rows_equal(
            result, [(1, position, token) for position, token in enumerate(tokens, 1)]
        )

    def test_stop_word_removal_preserves_token_positions(self, job):
        result = job(
            "tokenize_articles",
            articles_from_bodies("THE price of a oil &amp; Their gas", "it is"),
        )
        assert_rows_equal(
            result, [(1, 2, "price"), (1, 4, "oil"), (1, 5, "amp"), (1, 7, "gas")]
        )

    def test_stop_word_removal_is_case_insensitive_and_keeps_duplicates(self, job):
        titles = ["OIL AND oil: It's NOT From Them", "No", None]
        result = job("remove_stop_words", [article(title) for title in titles])
        assert_rows_equal(
            result, [(1, word) for word in ("oil", "oil", "its", "from", "them")]
        )

    def test_headline_tokenizer_keeps_single_letters_and_numeric_token_positions(
        self, job
    ):
        titles = [" A &lt;ACM>\t1987\n well-known\u00a0one ", " ", None]
        result = job("tokenize_headlines", [article(title) for title in titles])
        assert_rows_equal(
            result, [(1, 1, "a"), (1, 2, "ltacm"), (1, 3, ""), (1, 4, "wellknownone")]
        )

    def test_least_frequent_word_ties_break_alphabetically(self, job):
        result = job(
            "least_frequent_word",
            articles_from_bodies("zinc tin coal coal the", "tin zinc coal"),
        )
        assert_rows_equal(result, [("tin", 2)])

    def test_word_statistics_include_feeds_without_words(self, job):
        texts = [
            ("a", "oil tin oil"),
            ("a", "tin zinc gas"),
            (None, "oil"),
            ("b", "the 1"),
        ]
        result = job(
            "word_statistics_by_feed",
            [article(body=body, feed=feed) for feed, body in texts],
        )
        feed_a_row = ("a", 6, 4, 2, "oil", 2, "gas", 1)
        null_feed_row = (None, 1, 1, 1, "oil", 1, "oil", 1)
        assert_rows_equal(
            result, [feed_a_row, null_feed_row, ("b", 0, 0, 0, None, None, None, None)]
        )
