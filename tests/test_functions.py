"""Tests for column expressions, covering edge cases where subtle bugs would go unnoticed."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from wiretone.functions import dates, markup, text
from wiretone.functions.columns import decimal_product


@pytest.fixture
def check(table):
    def assert_cases(column_fn, cases, data_type="string"):
        input_df = table(f"value {data_type}", *((value,) for value in cases))
        assert_rows_equal(
            input_df.select("value", column_fn("value").alias("result")), cases.items()
        )

    return assert_cases


def test_field(check):
    cases = {
        "<T>a</T><T>b</T>": "a",
        "<T>\t a\n\x03</T>": "a",
        "<T></T>": "",
        "<T><T>a</T>": "<T>a",
        "<T>a": None,
        "a</T>": None,
        "</T><T>a</T>": None,
        '<T x="1">a</T>': None,
        "<t>a</t>": None,
        "<T>a<I>b</I>&amp;</T>": "a<I>b</I>&amp;",
        "<T>\xa0a</T>": "\xa0a",
        "": None,
        None: None,
    }
    check(lambda value: markup.field(value, "T"), cases)


def test_tags_are_matched_literally(check):
    check(
        lambda value: markup.field(value, "a.b"),
        {"<a.b>1</a.b>": "1", "<axb>1</axb>": None},
    )


def test_wire_time(check):
    cases = {
        "7-AUG-2023 09:05:31.25": datetime(2023, 8, 7, 9, 5, 31, 250000, timezone.utc),
        "29-FEB-2024 23:59:59.999 junk": datetime(
            2024, 2, 29, 23, 59, 59, 990000, timezone.utc
        ),
        "29-FEB-2023 09:05:31.25": None,
        "7-Aug-2023 09:05:31.25": None,
        "7-AUG-2023 24:00:00.00": None,
        "7-AUG-2023 09:05:60.00": None,
        "7-AUG-0000 09:05:31.25": None,
        "on 7-AUG-2023 09:05:31.25": None,
        None: None,
    }
    check(markup.wire_time, cases)


def test_codes(check):
    check(
        markup.codes,
        {"<D>b</D><D></D><D>a</D><D>b</D><D>c<I></D>": ["a", "b"], None: []},
    )


def test_clean_text_normalizes_and_is_idempotent(check):
    cases = {
        "U.S. &lt;XON> rose 5 pct\nin a B-2 war &amp; café": "us xon rose pctin war amp caf",
        "&LT;x &l&lt;t;": "ltx lt",
        " 1 2 3 ": "",
        None: None,
    }
    check(text.clean_text, cases)
    check(lambda value: text.clean_text(text.clean_text(value)), cases)


def test_extract_words_with_custom_stop_words(check):
    check(
        lambda value: text.extract_words(value, ["OIL"]),
        {"The oil, a gas": ["the", "gas"]},
    )
    check(lambda value: text.extract_words(value, []), {"The oil": ["the", "oil"]})


def test_headline_tokens(check):
    cases = {
        "\x01 ACME &lt;ACM> 1987 12\tLOSS \n": ["acme", "ltacm", "", "", "loss"],
        "a\xa0b \x0b well-known": ["ab", "wellknown"],
        "1987": [""],
    }
    check(text.headline_tokens, cases)
    check(
        text.tone_tokens,
        {title: list(filter(None, tokens)) for title, tokens in cases.items()},
    )


def test_tickers(check):
    check(text.tickers, {"&lt;A.1> &lt;b> &lt;> <C> &lt;D> &lt;A.1>": ["A.1", "D"]})


def test_date_truncation_uses_utc(check):
    late_sunday = datetime(2024, 3, 31, 23, 59, 59, 999999, timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc)
    days = {late_sunday: date(2024, 3, 31), before_epoch: date(1969, 12, 31)}
    check(dates.utc_day, days, "timestamp")
    check(dates.utc_week, {late_sunday: date(2024, 3, 25)}, "timestamp")
    check(dates.utc_month, {late_sunday: date(2024, 3, 1)}, "timestamp")


def test_decimal_product_is_exact_beyond_64_bits(check):
    large_int = 10**15 + 1
    check(
        lambda value: decimal_product(F.col(value), large_int, 10),
        {large_int: 10 * large_int**2},
        "bigint",
    )
