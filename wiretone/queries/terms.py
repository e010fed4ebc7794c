"""Named jobs for keyword extraction and word co-occurrence analysis."""

from pyspark.sql import DataFrame, SparkSession

from wiretone.operators import cooccurrence, salience, word_graphs
from wiretone.queries import inputs, sql
from wiretone.sources.tables import read_table

TOP_WORDS_BY_TOPIC_SQL = f"""
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY freq DESC, word))::INT AS word_rank,
    word, freq, freq / sum(freq) OVER (PARTITION BY topic) AS share
FROM (
    SELECT topic, word, count(*) AS freq
    FROM {sql.BODY_WORDS} JOIN (SELECT DISTINCT * FROM article_topics) USING (article_id)
    WHERE topic IS NOT NULL GROUP BY ALL
)
QUALIFY word_rank <= 20
"""


def top_words_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty most frequent words for each topic."""
    topics = read_table(spark, data_dir, "article_topics")
    return salience.top_words_by_topic(inputs.articles(spark, data_dir), topics)


ARTICLE_KEYWORDS_SQL = f"""
WITH counts AS (SELECT article_id, word, count(*) AS freq FROM {sql.BODY_WORDS} GROUP BY ALL),
weighted AS (
    SELECT article_id, word, freq * ln(
        (SELECT count(DISTINCT article_id) FROM counts) / count(*) OVER (PARTITION BY word)
    ) AS weight
    FROM counts
)
SELECT article_id,
    (row_number() OVER (PARTITION BY article_id ORDER BY round(weight, 9) DESC, word))::INT
        AS word_rank,
    word, weight
FROM weighted QUALIFY word_rank <= 5
"""


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's top five keywords by TF-IDF."""
    return salience.extract_keywords(inputs.articles(spark, data_dir))


DISTINCTIVE_FEED_WORDS_SQL = f"""
WITH sides AS (
    SELECT feed, word, a, sum(a) OVER (PARTITION BY word) - a AS b,
        sum(a) OVER (PARTITION BY feed) AS c, sum(a) OVER () - c AS d, (a + b) / (c + d) AS p
    FROM (
        SELECT feed, word, count(*) AS a FROM {sql.BODY_WORDS} WHERE feed IS NOT NULL GROUP BY ALL
    )
),
scored AS (
    SELECT feed, word, a AS freq,
        2 * (a * ln(a / (c * p)) + CASE WHEN b > 0 THEN b * ln(b / (d * p)) ELSE 0 END) AS keyness
    FROM sides WHERE a >= 3 AND a * d > b * c
)
SELECT feed,
    (row_number() OVER (PARTITION BY feed ORDER BY round(keyness, 6) DESC, word))::INT AS word_rank,
    word, freq, keyness
FROM scored QUALIFY word_rank <= 10
"""


def distinctive_feed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's top ten words by log-likelihood keyness against all other feeds."""
    return salience.distinctive_words(inputs.articles(spark, data_dir), "body", "feed")


TRENDING_WORDS_SQL = f"""
WITH dated AS (
    SELECT {sql.period_start("day")} AS news_day, body FROM news_articles WHERE published_at IS NOT NULL
),
volumes AS (
    SELECT news_day, count(*) AS a, coalesce(sum(count(*)) OVER (ORDER BY news_day
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS b
    FROM dated GROUP BY news_day
),
counts AS (
    SELECT news_day, word, count(*) AS n_articles,
        coalesce(sum(count(*)) OVER (PARTITION BY word ORDER BY news_day
            RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS n_before
    FROM (SELECT news_day, unnest(list_distinct({sql.words("body")})) AS word FROM dated)
    GROUP BY news_day, word
)
SELECT news_day, word, n_articles, n_before::BIGINT AS n_before,
    (n_articles * (b + 1)) / (a * (n_before + 1)) AS lift
FROM counts JOIN volumes USING (news_day)
WHERE n_articles >= 3 AND n_articles * (b + 1) >= 3 * a * (n_before + 1)
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose daily share of articles is at least triple that of the prior seven days."""
    return salience.trending_words(inputs.articles(spark, data_dir))


COLLOCATIONS_SQL = f"""
WITH pairs AS (
    SELECT first_word, second_word, count(*) AS freq
    FROM (
        SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
        FROM (SELECT {sql.words("body")} AS words FROM news_articles) WHERE len(words) > 1
    )
    GROUP BY ALL
),
odds AS (
    SELECT *, freq * sum(freq) OVER () AS observed,
        sum(freq) OVER (PARTITION BY first_word) * sum(freq) OVER (PARTITION BY second_word)
            AS expected
    FROM pairs
)
SELECT first_word, second_word, freq, observed / expected AS lift
FROM odds WHERE freq >= 5 AND observed >= 10 * expected
"""


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams that occur at least ten times as often as expected by chance."""
    return cooccurrence.collocations(inputs.articles(spark, data_dir), "body")


ASSOCIATED_WORDS_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_titles
    FROM (SELECT article_id, unnest(list_distinct({sql.words("title")})) AS word FROM news_articles)
),
pairs AS (
    SELECT a.word, b.word AS other_word, count(*) AS n_together,
        count(*) / (a.n_titles + b.n_titles - count(*)) AS overlap
    FROM members AS a JOIN members AS b ON a.article_id = b.article_id AND a.word <> b.word
    GROUP BY a.word, b.word, a.n_titles, b.n_titles HAVING count(*) >= 3
)
SELECT word,
    (row_number() OVER (PARTITION BY word ORDER BY overlap DESC, other_word))::INT AS word_rank,
    other_word, n_together, overlap
FROM pairs QUALIFY word_rank <= 5
"""


def associated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each headline word, find the top five co-occurring words by Jaccard similarity."""
    return cooccurrence.associated_words(
        inputs.read_headlines(spark, data_dir), "title"
    )


def word_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank in the word adjacency graph of the article bodies."""
    return word_graphs.word_centrality(inputs.articles(spark, data_dir), "body")
