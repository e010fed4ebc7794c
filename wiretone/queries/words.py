"""Named jobs for text normalization, word counts and vocabulary statistics."""

from pyspark.sql import DataFrame, SparkSession

from wiretone.operators import vocabulary, words
from wiretone.queries import inputs, sql
from wiretone.sources.tables import read_text_table
from wiretone.workspace import output_path, write_and_read


def _count_body_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.count_words(inputs.articles(spark, data_dir), "body")


NORMALIZE_TEXT_SQL = f"""
SELECT article_id,
    if(body IS NULL, NULL, coalesce(array_to_string({sql.tokens("body")}, ' '), '')) AS clean_text
FROM news_articles
"""


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each article body to lowercase ASCII words of two or more letters."""
    return words.normalize_text(
        inputs.articles(spark, data_dir), "body", ["article_id"]
    )


TOKENIZE_SQL = f"""
SELECT article_id, generate_subscripts(tokens, 1) AS token_no, unnest(tokens) AS word
FROM (SELECT article_id, {sql.tokens("body")} AS tokens FROM news_articles)
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each normalized body into tokens with their positions, including stop words."""
    return words.tokenize(inputs.articles(spark, data_dir), "body", ["article_id"])


TOKENIZE_ARTICLES_SQL = (
    f"SELECT * FROM ({TOKENIZE_SQL}) WHERE word NOT IN {sql.STOP_WORDS}"
)


def tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each normalized body and remove stop words, keeping the original token positions."""
    return words.remove_stop_words(tokenize(spark, data_dir))


REMOVE_STOP_WORDS_SQL = f"""
SELECT article_id, unnest({sql.words("title")}) AS word FROM news_articles
"""


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words of each normalized title, excluding stop words."""
    tokens_df = words.tokenize(
        inputs.read_headlines(spark, data_dir), "title", ["article_id"]
    )
    return words.remove_stop_words(tokens_df).drop("token_no")


WORD_COUNTS_SQL = f"SELECT * FROM {sql.BODY_COUNTS}"


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word counts of the article bodies and return the stored result."""
    return write_and_read(
        _count_body_words(spark, data_dir), output_path(spark, "word-counts")
    )


VOCABULARY_SIZE_SQL = f"SELECT count(*) AS vocabulary_size FROM {sql.BODY_COUNTS}"


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words in the article bodies."""
    return vocabulary.vocabulary_size(_count_body_words(spark, data_dir))


HAPAX_COUNT_SQL = (
    f"SELECT count(*) AS hapax_count FROM {sql.BODY_COUNTS} WHERE freq = 1"
)


def hapax_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that occur exactly once across all article bodies."""
    return vocabulary.hapax_count(_count_body_words(spark, data_dir))


MOST_FREQUENT_WORD_SQL = (
    f"SELECT * FROM {sql.BODY_COUNTS} ORDER BY freq DESC, word LIMIT 1"
)


def most_frequent_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent word in the article bodies."""
    return vocabulary.most_frequent_word(_count_body_words(spark, data_dir))


LEAST_FREQUENT_WORD_SQL = f"SELECT * FROM {sql.BODY_COUNTS} ORDER BY freq, word LIMIT 1"


def least_frequent_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least frequent word in the article bodies."""
    return vocabulary.least_frequent_word(_count_body_words(spark, data_dir))


HAPAX_WORDS_SQL = f"""
SELECT word, min(file_name) AS file_name FROM {sql.FILE_WORDS} GROUP BY word HAVING count(*) = 1
"""


def hapax_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that occur exactly once in the raw archive, with their source files."""
    return vocabulary.locate_hapax_words(inputs.archive(spark, data_dir))


_SPACED_ARTICLE = "translate(title || ' ' || body, chr(10) || chr(9), '  ')"
MARKUP_WORD_DISTORTION_SQL = f"""
SELECT word, count(*) FILTER (is_raw) AS raw_freq, count(*) FILTER (NOT is_raw) AS clean_freq
FROM (
    SELECT word, true AS is_raw FROM {sql.FILE_WORDS}
    UNION ALL
    SELECT unnest({sql.words(_SPACED_ARTICLE)}), false FROM {sql.ARCHIVE_ARTICLES}
)
GROUP BY word HAVING raw_freq <> clean_freq
"""


def markup_word_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words whose raw and clean counts differ due to markup or concatenated lines."""
    return vocabulary.compare_raw_and_clean_counts(inputs.archive(spark, data_dir))


WORD_STATISTICS_BY_FEED_SQL = f"""
SELECT feeds.feed, coalesce(sum(freq), 0)::BIGINT AS word_total, count(word) AS vocabulary_size,
    count(*) FILTER (freq = 1) AS hapax_count,
    first(word ORDER BY freq DESC, word) AS top_word, max(freq) AS top_freq,
    first(word ORDER BY freq, word) AS bottom_word, min(freq) AS bottom_freq
FROM (SELECT DISTINCT feed FROM news_articles) AS feeds
LEFT JOIN (SELECT feed, word, count(*) AS freq FROM {sql.BODY_WORDS} GROUP BY ALL) AS counts
    ON feeds.feed IS NOT DISTINCT FROM counts.feed
GROUP BY feeds.feed
"""


def word_statistics_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary statistics for each feed."""
    counts_df = vocabulary.count_by_group(
        inputs.articles(spark, data_dir), "body", "feed"
    )
    return vocabulary.summarize_word_counts(counts_df, ["feed"])


FREQUENCY_SPECTRUM_SQL = f"""
SELECT freq, n_words, n_words / sum(n_words) OVER () AS vocabulary_share,
    freq * n_words / sum(freq * n_words) OVER () AS token_share
FROM (SELECT freq, count(*) AS n_words FROM {sql.BODY_COUNTS} GROUP BY freq)
"""


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words at each frequency."""
    return vocabulary.frequency_spectrum(_count_body_words(spark, data_dir))


WORD_RANK_COVERAGE_SQL = f"""
SELECT word, freq, row_number() OVER ranking AS word_rank,
    sum(freq) OVER ranking / sum(freq) OVER () AS coverage
FROM {sql.BODY_COUNTS} WINDOW ranking AS (ORDER BY freq DESC, word)
"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by frequency and compute the cumulative token coverage at each rank."""
    return vocabulary.rank_coverage(_count_body_words(spark, data_dir))


VOCABULARY_GROWTH_SQL = f"""
WITH days AS (
    SELECT DISTINCT {sql.period_start("day")} AS news_day FROM news_articles
    WHERE published_at IS NOT NULL
),
so_far AS (
    SELECT news_day, word, sum(n) AS total, sum(n) FILTER (used_on = news_day) AS today
    FROM days JOIN (
        SELECT {sql.period_start("day")} AS used_on, word, count(*) AS n
        FROM {sql.BODY_WORDS} GROUP BY ALL
    ) ON used_on <= news_day
    GROUP BY ALL
)
SELECT news_day, coalesce(sum(today), 0)::BIGINT AS word_total,
    count(*) FILTER (total = today) AS new_words, count(word) AS vocabulary_size,
    count(*) FILTER (total = 1) AS hapax_count
FROM days LEFT JOIN so_far USING (news_day) GROUP BY news_day
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative vocabulary size and hapax count for each day."""
    return vocabulary.vocabulary_growth(inputs.articles(spark, data_dir))


STOP_WORD_CANDIDATES_SQL = f"""
SELECT lang, word, count(*) AS n_docs, count(*) / group_size AS doc_share
FROM (
    SELECT lang, group_size, unnest(list_distinct({sql.words("text")})) AS word
    FROM (SELECT *, count(*) OVER (PARTITION BY lang) AS group_size FROM documents)
)
GROUP BY lang, word, group_size HAVING 10 * n_docs >= 3 * group_size
"""


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: words that appear in at least 30% of a language's documents."""
    return vocabulary.high_doc_frequency_words(
        read_text_table(spark, data_dir, "documents"), "text", "lang"
    )


FIT_ZIPF_LAW_SQL = f"""
WITH points AS (
    SELECT lang, ln(count(*)) AS y,
        ln(row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC)) AS x
    FROM (SELECT lang, unnest({sql.words("text")}) AS word FROM documents) GROUP BY lang, word
)
SELECT langs.lang, count(x) AS vocabulary_size,
    if(min(y) < max(y), regr_slope(y, x), NULL) AS slope,
    if(min(y) < max(y), regr_intercept(y, x), NULL) AS intercept,
    if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (SELECT DISTINCT lang FROM documents) AS langs
LEFT JOIN points ON langs.lang IS NOT DISTINCT FROM points.lang
GROUP BY langs.lang
"""


def fit_zipf_law(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law to the word frequencies of each language."""
    return vocabulary.fit_zipf_law(
        read_text_table(spark, data_dir, "documents"), "text", "lang"
    )
