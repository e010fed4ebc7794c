"""Shared DuckDB SQL fragments for the reference queries defined alongside the named jobs.

They implement each rule as simply as possible, for example by treating a whole file as one string,
and share no code with the Spark implementation apart from the stop word list.
"""

from wiretone.functions.text import STOP_WORDS

LINE_BREAK = r"[\r\n\x{85}\x{2028}\x{2029}]"

SENTIMENT_AGGREGATES = """count(*) AS n_headlines, count(*) FILTER (score > 0) AS n_positive,
    count(*) FILTER (score < 0) AS n_negative, sum(score)::BIGINT AS score_sum"""


def trim_text(text: str) -> str:
    """Return SQL that trims leading and trailing characters up to U+0020."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def normalize_newlines(text: str) -> str:
    """Return SQL that normalizes line endings to LF."""
    return rf"regexp_replace({text}, '\r\n?', chr(10), 'g')"


def field(markup: str, tag: str) -> str:
    """Return SQL that extracts the trimmed text between the first opening and first closing tag."""
    open_pos = f"strpos({markup}, '<{tag}>')"
    close_pos = f"strpos({markup}, '</{tag}>')"
    content = f"{markup}[{open_pos} + {len(tag) + 2} : {close_pos} - 1]"
    return (
        f"CASE WHEN {open_pos} BETWEEN 1 AND {close_pos} THEN {trim_text(content)} END"
    )


def parse_codes(markup: str) -> str:
    """Return SQL that parses `<D>` elements into a sorted list of distinct codes."""
    codes = f"regexp_extract_all(coalesce({markup}, ''), '<D>([^<]+)</D>', 1)"
    return f"list_sort(list_distinct({codes}))"


def tokens(text: str) -> str:
    """Return SQL that splits text into lowercase tokens of two or more letters."""
    cleaned = f"regexp_replace(replace({text}, '&lt;', ''), '[^a-zA-Z ]', '', 'g')"
    return f"regexp_extract_all(lower({cleaned}), '[a-z][a-z]+')"


def words(text: str) -> str:
    """Return SQL that tokenizes text and removes stop words."""
    return f"list_filter({tokens(text)}, lambda t: t NOT IN {STOP_WORDS})"


def headline_tokens(text: str) -> str:
    """Return SQL that lowercases text, splits on whitespace and strips non-letters from tokens."""
    raw_tokens = rf"string_split_regex(lower({trim_text(text)}), '[ \t\n\x0b\f\r]+')"
    return (
        f"list_transform({raw_tokens}, lambda t: regexp_replace(t, '[^a-z]', '', 'g'))"
    )


def sentiment_tokens(text: str) -> str:
    """Return SQL that lists the non-empty headline tokens."""
    return f"list_filter({headline_tokens(text)}, lambda t: t <> '')"


def tickers(title: str) -> str:
    """Return SQL that extracts the distinct ticker symbols from a title."""
    return f"list_distinct(regexp_extract_all({title}, '&lt;([A-Z0-9.]+)>', 1))"


def polarity(score: str) -> str:
    """Return SQL that maps the sign of a score to its polarity label."""
    return f"CASE sign({score}) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' ELSE 'Neutral' END"


def period_start(unit: str, timestamp: str = "published_at") -> str:
    """Return SQL that truncates a timestamp to the start date of its UTC day, week or month."""
    return f"date_trunc('{unit}', make_timestamp(epoch_us({timestamp})))::DATE"


def with_scores(
    relation: str, text_col: str = "title", lexicon: str | None = None
) -> str:
    """Return a subquery that scores `text_col`, adding `matched`, `score` and `polarity`."""
    return f"""(
    WITH to_score AS (SELECT * FROM {relation}),
    hits AS (
        SELECT scored_text, sum(weight) AS total,
            string_agg(DISTINCT word, ', ' ORDER BY word) AS hit_words
        FROM (
            SELECT scored_text, unnest({sentiment_tokens("scored_text")}) AS word
            FROM (SELECT DISTINCT {text_col} AS scored_text FROM to_score)
        ) JOIN {lexicon or LEXICON} USING (word)
        GROUP BY scored_text
    )
    SELECT to_score.*, coalesce(hit_words, '') AS matched, coalesce(total, 0)::BIGINT AS score,
        {polarity("total")} AS polarity
    FROM to_score LEFT JOIN hits ON {text_col} = scored_text
)"""


ENTRIES = """(
    SELECT list_name, line_no, line_text AS entry FROM lexicon_lines
    WHERE list_name IN ('positive', 'negative')
    QUALIFY row_number() OVER (PARTITION BY list_name ORDER BY line_no) > 35
)"""

LEXICON = f"""(
    SELECT entry AS word, if(bool_or(list_name = 'positive'), 1, -1) AS weight
    FROM {ENTRIES} WHERE entry <> '' GROUP BY entry
)"""

FILES = """(
    SELECT file_name, string_agg(line_text || chr(10), '' ORDER BY line_no) AS text
    FROM archive_lines GROUP BY file_name
)"""

FILE_WORDS = f"(SELECT file_name, unnest({words('text')}) AS word FROM {FILES})"

RAW_RECORDS = f"""(
    SELECT file_name, generate_subscripts(parts, 1) AS news_no, '<STORY' || unnest(parts) AS record
    FROM (SELECT file_name, string_split(text, '<STORY')[2:] AS parts FROM {FILES})
)"""

ONE_LINE_RECORDS = f"""(
    SELECT file_name, news_no, regexp_replace(record, '{LINE_BREAK}', '', 'g') AS record
    FROM {RAW_RECORDS}
)"""

CLOSED_RECORDS = f"""(
    SELECT file_name, news_no, {normalize_newlines("record[:strpos(record, '</STORY>') + 7]")} AS record
    FROM {RAW_RECORDS} WHERE contains(record, '</STORY>')
)"""

CLOSED_FIELDS = f"""(
    SELECT file_name, news_no, {field("record", "TITLE")} AS title,
        {field("record", "BODY")} AS body
    FROM {CLOSED_RECORDS}
)"""

ARCHIVE_ARTICLES = (
    f"(FROM {CLOSED_FIELDS} WHERE title IS NOT NULL AND body IS NOT NULL)"
)

ARCHIVE_HEADLINES = f"""(
    SELECT *, {field("record", "TITLE")} AS title FROM {ONE_LINE_RECORDS} WHERE title <> ''
)"""

HEADLINES = f"(FROM news_articles WHERE {trim_text('title')} <> '')"

DATED_HEADLINES = f"(FROM {HEADLINES} WHERE published_at IS NOT NULL)"

BODY_WORDS = f"""(
    SELECT article_id, feed, published_at, unnest({words("body")}) AS word FROM news_articles
)"""

BODY_COUNTS = f"(SELECT word, count(*) AS freq FROM {BODY_WORDS} GROUP BY word)"

MESSAGES = f"""(
    SELECT *, {field("markup", "TITLE")} AS title, {field("markup", "BODY")} AS body
    FROM (SELECT DISTINCT * FROM wire_messages)
)"""

STORY_MESSAGES = f"(FROM {MESSAGES} WHERE kind <> 'kill')"

MERGED_ARTICLES = f"""(
    WITH winners AS (
        FROM {MESSAGES} WHERE kind = 'kill' OR (title IS NOT NULL AND body IS NOT NULL)
        QUALIFY row_number() OVER (
            PARTITION BY article_id ORDER BY revision DESC, message_id DESC) = 1
    )
    SELECT article_id, revision, feed, title, body FROM winners WHERE kind <> 'kill'
    UNION ALL
    SELECT article_id, 1, feed, title, body FROM news_articles ANTI JOIN winners USING (article_id)
)"""


def mentions(relation: str) -> str:
    """Return a subquery that joins each row to the `phrase_id` of each watch phrase in its body."""
    return f"""(
    SELECT texts.*, phrase_id
    FROM (SELECT *, array_to_string({tokens("body")}, ' ') AS cleaned FROM {relation}) AS texts
    JOIN (SELECT phrase_id, array_to_string({tokens("phrase")}, ' ') AS wanted FROM watch_phrases)
        ON wanted <> '' AND contains(' ' || cleaned || ' ', ' ' || wanted || ' ')
)"""
