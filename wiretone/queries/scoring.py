"""Named jobs that score the stored headlines, both end to end and step by step."""

from pyspark.sql import DataFrame, SparkSession

from wiretone.operators import scoring, tone_reports
from wiretone.plans.sentiment import score_articles
from wiretone.queries import inputs, sql
from wiretone.workspace import output_path, write_and_read

SCORE_STORED_HEADLINES_SQL = f"""
SELECT article_id, matched, score, polarity FROM {sql.with_scores(sql.HEADLINES)}
"""


def score_stored_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the headline of each stored article and write the results."""
    results = score_articles(
        inputs.read_headlines(spark, data_dir), inputs.build_scorer(spark, data_dir)
    )
    return write_and_read(results, output_path(spark, "scores"))


TOKENIZE_HEADLINES_SQL = f"""
SELECT article_id, generate_subscripts(tokens, 1) AS token_no, unnest(tokens) AS word
FROM (SELECT article_id, {sql.headline_tokens("title")} AS tokens FROM {sql.HEADLINES})
"""


def tokenize_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each headline into the tokens used for scoring, with their positions."""
    return scoring.tokenize_headlines(
        inputs.read_headlines(spark, data_dir), "title", ["article_id"]
    )


BAG_OF_WORDS_SQL = f"""
SELECT article_id, word, count(*) AS freq FROM ({TOKENIZE_HEADLINES_SQL}) GROUP BY ALL
"""


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word per headline."""
    return scoring.bag_of_words(
        inputs.read_headlines(spark, data_dir), "title", ["article_id"]
    )


MATCH_LEXICON_SQL = f"""
SELECT article_id, word, freq, weight FROM ({BAG_OF_WORDS_SQL}) LEFT JOIN {sql.LEXICON} USING (word)
"""


def match_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each headline word's lexicon weight, which is null for unmatched words."""
    return scoring.match_lexicon(
        bag_of_words(spark, data_dir), inputs.lexicon(spark, data_dir)
    )


SENTIMENT_SCORE_SQL = f"SELECT article_id, score FROM ({SCORE_STORED_HEADLINES_SQL})"


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the weights of each headline's matched words into a sentiment score."""
    return scoring.sentiment_score(match_lexicon(spark, data_dir), ["article_id"])


MATCHED_WORDS_SQL = f"SELECT article_id, matched FROM ({SCORE_STORED_HEADLINES_SQL})"


def matched_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lexicon words matched in each headline."""
    return scoring.matched_words(match_lexicon(spark, data_dir), ["article_id"])


LABEL_POLARITY_SQL = (
    f"SELECT article_id, score, polarity FROM ({SCORE_STORED_HEADLINES_SQL})"
)


def label_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each headline Positive, Negative or Neutral by its score."""
    return scoring.label_polarity(sentiment_score(spark, data_dir))


NEGATED_SENTIMENT_SQL = f"""
WITH tokens AS (
    SELECT article_id, word, coalesce(bool_or(word IN ('not', 'no')) OVER (
        PARTITION BY article_id ORDER BY token_no ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING
    ), false) AS negated
    FROM ({TOKENIZE_HEADLINES_SQL}) WHERE word <> ''
)
SELECT article_id, coalesce(sum(weight), 0)::BIGINT AS plain_score,
    coalesce(sum(if(negated, -weight, weight)), 0)::BIGINT AS negated_score,
    {sql.polarity("negated_score")} AS polarity
FROM {sql.HEADLINES} LEFT JOIN tokens USING (article_id) LEFT JOIN {sql.LEXICON} USING (word)
GROUP BY article_id
"""


def negated_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each headline with and without negation ("not" and "no" negate the next two tokens)."""
    headlines = inputs.read_headlines(spark, data_dir)
    return tone_reports.negation_aware_scores(
        headlines, inputs.build_scorer(spark, data_dir)
    )


HEADLINE_BODY_AGREEMENT_SQL = f"""
SELECT article_id, titles.score AS title_score, bodies.score AS body_score,
    CASE WHEN sign(title_score) = sign(body_score) THEN 'agree'
        WHEN title_score * body_score < 0 THEN 'conflict' ELSE 'one_sided' END AS verdict
FROM {sql.with_scores(sql.HEADLINES)} AS titles
JOIN {sql.with_scores("news_articles", "body")} AS bodies USING (article_id)
WHERE bodies.body IS NOT NULL
"""


def headline_body_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each article's headline and body, and report whether their polarities agree."""
    articles = inputs.articles(spark, data_dir)
    return tone_reports.headline_body_agreement(
        articles, inputs.build_scorer(spark, data_dir)
    )
