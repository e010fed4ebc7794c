"""Named jobs that report headline sentiment by time, feed, topic, place and company."""

from pyspark.sql import DataFrame, SparkSession

from wiretone.operators import companies, tone_reports
from wiretone.queries import inputs, sql
from wiretone.sources.tables import read_table

DAILY_SENTIMENT_INDEX_SQL = f"""
SELECT * EXCLUDE (score_sum),
    sum(n_positive - n_negative) OVER week / sum(n_headlines) OVER week AS index_7d
FROM (
    SELECT feed, {sql.period_start("day")} AS news_day, {sql.SENTIMENT_AGGREGATES}
    FROM {sql.with_scores(sql.DATED_HEADLINES)} GROUP BY ALL
)
WINDOW week AS (PARTITION BY feed ORDER BY news_day RANGE INTERVAL 6 DAYS PRECEDING)
"""


def daily_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's daily polarity counts and rolling seven-day sentiment index."""
    headlines = inputs.read_headlines(spark, data_dir)
    return tone_reports.daily_index(headlines, inputs.build_scorer(spark, data_dir))


EXPLAIN_TONE_SHIFTS_SQL = f"""
WITH headlines AS (SELECT feed, {sql.period_start("week")} AS week, title FROM {sql.DATED_HEADLINES}),
weeks AS (SELECT feed, week, count(*)::HUGEINT AS n FROM headlines GROUP BY ALL),
hits AS (
    FROM (SELECT feed, week, unnest({sql.sentiment_tokens("title")}) AS word FROM headlines)
    JOIN {sql.LEXICON} USING (word)
),
compared AS (
    SELECT later.feed, later.week AS week_start, word, weight, later.n, earlier.n AS prior_n,
        count(*) FILTER (hits.week = later.week) AS n_hits,
        count(*) FILTER (hits.week = earlier.week) AS prior_hits
    FROM weeks AS later
    JOIN weeks AS earlier
        ON earlier.feed IS NOT DISTINCT FROM later.feed AND earlier.week = later.week - 7
    JOIN hits
        ON hits.feed IS NOT DISTINCT FROM later.feed AND hits.week IN (earlier.week, later.week)
    GROUP BY ALL
)
SELECT feed, week_start, word, n_hits, prior_hits,
    weight * (n_hits / n - prior_hits / prior_n) AS contribution,
    (row_number() OVER (
        PARTITION BY feed, week_start ORDER BY abs(n_hits * prior_n - prior_hits * n) DESC, word
    ))::INT AS word_rank
FROM compared WHERE n_hits * prior_n <> prior_hits * n
"""


def explain_tone_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each feed's week-over-week change in mean headline score to individual words."""
    headlines = inputs.read_headlines(spark, data_dir)
    return tone_reports.sentiment_shifts(
        headlines, inputs.build_scorer(spark, data_dir)
    )


SENTIMENT_CUBE_SQL = f"""
WITH labelled AS (
    SELECT article_id, score, feed, topic, {sql.period_start("month")} AS news_month
    FROM {sql.with_scores(sql.HEADLINES)}
    LEFT JOIN (FROM article_topics WHERE topic IS NOT NULL) USING (article_id)
),
memberships AS (
    SELECT grouping(feed, topic, news_month)::INT AS rolled_up, feed, topic, news_month, score
    FROM labelled GROUP BY article_id, score, CUBE (feed, topic, news_month)
)
SELECT rolled_up, feed, topic, news_month, {sql.SENTIMENT_AGGREGATES} FROM memberships GROUP BY ALL
"""


def sentiment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headline sentiment over a cube of feed, topic and month."""
    return tone_reports.tone_cube(
        inputs.read_headlines(spark, data_dir),
        read_table(spark, data_dir, "article_topics"),
        inputs.build_scorer(spark, data_dir),
    )


EXTREME_HEADLINES_SQL = f"""
SELECT {sql.period_start("week")} AS week_start, polarity,
    (row_number() OVER (
        PARTITION BY week_start, polarity ORDER BY abs(score) DESC, published_at, article_id
    ))::INT AS headline_rank,
    article_id, title, score
FROM {sql.with_scores(sql.DATED_HEADLINES)} WHERE score <> 0 QUALIFY headline_rank <= 10
"""


def extreme_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each week's ten most positive and ten most negative headlines."""
    headlines = inputs.read_headlines(spark, data_dir)
    return tone_reports.extreme_headlines(
        headlines, inputs.build_scorer(spark, data_dir)
    )


PLACE_SENTIMENT_SQL = f"""
SELECT place, {sql.SENTIMENT_AGGREGATES}, count(DISTINCT file_name) AS n_files
FROM (
    SELECT file_name, score, unnest(if(len(places) = 0, [NULL], places)) AS place
    FROM (
        SELECT *, {sql.parse_codes(sql.field("record", "PLACES"))} AS places
        FROM {sql.with_scores(sql.ARCHIVE_HEADLINES)}
    )
)
GROUP BY place
"""


def place_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of the archive's headlines by place."""
    archive = inputs.archive(spark, data_dir)
    return tone_reports.sentiment_by_place(
        archive, inputs.build_scorer(spark, data_dir)
    )


_MENTIONS = f"""(
    SELECT article_id, published_at, score, unnest({sql.tickers("title")}) AS ticker
    FROM {sql.with_scores("news_articles")}
)"""

COMPANY_SENTIMENT_SQL = f"""
WITH weekly AS (
    SELECT ticker, {sql.period_start("week")} AS week_start, count(*) AS n_headlines,
        avg(score) AS mean_score
    FROM {_MENTIONS} WHERE published_at IS NOT NULL GROUP BY ALL
)
SELECT weekly.*, earlier.mean_score AS prior_mean_score
FROM weekly LEFT JOIN weekly AS earlier
    ON earlier.ticker = weekly.ticker AND earlier.week_start = weekly.week_start - 7
"""


def company_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's weekly mean headline score alongside the previous week's."""
    return companies.weekly_sentiment(
        inputs.read_headlines(spark, data_dir), inputs.build_scorer(spark, data_dir)
    )


NEGATIVE_STREAKS_SQL = f"""
SELECT ticker, first(article_id ORDER BY published_at, article_id) AS first_article_id,
    min(published_at) AS started_at, max(published_at) AS ended_at, count(*) AS n_headlines,
    sum(score)::BIGINT AS score_sum
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY published_at, article_id)
        - row_number() OVER (PARTITION BY ticker, score < 0 ORDER BY published_at, article_id)
        AS run
    FROM {_MENTIONS} WHERE published_at IS NOT NULL
)
WHERE score < 0 GROUP BY ticker, run HAVING n_headlines >= 3
"""


def negative_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive negative headlines per company."""
    headlines = inputs.read_headlines(spark, data_dir)
    return companies.negative_streaks(headlines, inputs.build_scorer(spark, data_dir))


COMPANY_GROUP_SENTIMENT_SQL = f"""
WITH RECURSIVE mentions AS {_MENTIONS},
links AS (
    SELECT DISTINCT a.ticker, b.ticker AS other FROM mentions AS a JOIN mentions AS b
    USING (article_id)
),
reach (ticker, source) AS (
    SELECT ticker, ticker FROM links GROUP BY ticker HAVING min(other) = ticker
    UNION
    SELECT other, source FROM reach JOIN links USING (ticker) WHERE source < other
),
members AS (SELECT ticker, min(source) AS group_ticker FROM reach GROUP BY ticker),
totals AS (
    SELECT group_ticker, count(*) AS group_headlines, sum(score)::BIGINT AS group_score
    FROM (SELECT DISTINCT group_ticker, article_id, score FROM mentions JOIN members USING (ticker))
    GROUP BY group_ticker
)
SELECT ticker, group_ticker, count(*) OVER (PARTITION BY group_ticker) AS group_size,
    group_headlines, group_score
FROM members JOIN totals USING (group_ticker)
"""


def company_group_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment for each connected component of companies linked by shared headlines."""
    return companies.group_tone(
        inputs.read_headlines(spark, data_dir), inputs.build_scorer(spark, data_dir)
    )
