"""Pure-Python reference implementations of the text rules, used to validate the Spark jobs."""

import re

import pyarrow.parquet as pq

from wiretone.functions.text import STOP_WORDS
from wiretone.sources.tables import table_path

BLANK_CHARS = "".join(map(chr, range(33)))


def read(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def field(markup, tag):
    start = markup.find(f"<{tag}>")
    end = markup.find(f"</{tag}>")
    return (
        markup[start + len(tag) + 2 : end].strip(BLANK_CHARS)
        if 0 <= start < end
        else None
    )


def normalize_line_endings(text):
    return re.sub("\r\n?", "\n", text)


def enumerate_records(raw):
    return enumerate(raw.decode("utf-8", "replace").split("<STORY")[1:], 1)


def articles(raw):
    for news_no, record in enumerate_records(raw):
        content, closing_tag, _ = normalize_line_endings(record).partition("</STORY>")
        fields = field(content, "TITLE"), field(content, "BODY")
        if closing_tag and None not in fields:
            yield news_no, *fields


def headlines(raw):
    for news_no, record in enumerate_records(raw):
        if title := field(re.sub("[\r\n\x85\u2028\u2029]", "", record), "TITLE"):
            yield news_no, title


def extract_words(text):
    cleaned = re.sub("[^a-zA-Z ]", "", (text or "").replace("&lt;", "")).lower()
    return [
        word for word in cleaned.split() if len(word) > 1 and word not in STOP_WORDS
    ]


def extract_tone_tokens(text):
    raw_tokens = re.split(r"\s", (text or "").lower(), flags=re.ASCII)
    return [
        token for raw_token in raw_tokens if (token := re.sub("[^a-z]", "", raw_token))
    ]


def lexicon(data_dir):
    lines = sorted(read(data_dir, "lexicon_lines"), key=lambda line: line["line_no"])
    weights = {}
    for list_name, weight in (("negative", -1), ("positive", 1)):
        entries = [
            line["line_text"] for line in lines if line["list_name"] == list_name
        ][35:]
        weights.update((entry, weight) for entry in entries if entry)
    return weights


def explain(text, weights):
    matches = [token for token in extract_tone_tokens(text) if token in weights]
    score = sum(weights[token] for token in matches)
    polarity = "Positive" if score > 0 else "Negative" if score < 0 else "Neutral"
    return ", ".join(sorted(set(matches))), score, polarity
