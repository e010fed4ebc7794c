"""Named jobs that load, validate, edit and extend the word lists."""

from pyspark.sql import DataFrame, SparkSession

from wiretone.operators import lexicon, lexicon_quality, word_graphs
from wiretone.operators.scoring import label_polarity, score_as_of
from wiretone.operators.tone_reports import filter_dated_headlines
from wiretone.plans.sentiment import SentimentStore
from wiretone.queries import inputs, sql
from wiretone.sources.tables import read_table
from wiretone.sources.word_lists import read_lexicon
from wiretone.workspace import output_path

LOAD_LEXICON_SQL = f"SELECT * FROM {sql.LEXICON}"


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the two word list files into one weighted lexicon."""
    return read_lexicon(spark, *inputs.restore_word_list_files(spark, data_dir))


AUDIT_LEXICON_SQL = f"""
WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY list_name, entry ORDER BY line_no) AS nth,
        bool_or(list_name = 'positive') OVER (PARTITION BY entry) AS is_positive
    FROM {sql.ENTRIES}
),
problems AS (
    SELECT list_name, line_no, unnest(if(entry = '', ['empty'], [
        if(regexp_matches(entry, '[^a-z]'), 'unmatchable', NULL),
        if(nth > 1, 'repeated', NULL),
        if(list_name = 'negative' AND is_positive, 'overridden', NULL)
    ])) AS problem, entry
    FROM entries
)
SELECT * FROM problems WHERE problem IS NOT NULL
"""


def audit_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the word list entries that can never affect a score."""
    return lexicon.audit_entries(inputs.read_lexicon_entries(spark, data_dir))


LEXICON_USAGE_SQL = f"""
SELECT word, weight, coalesce(sum(freq), 0)::BIGINT AS n_hits, count(freq) AS n_headlines,
    count(*) FILTER (sign(score) <> sign(score - freq * weight)) AS n_decisive
FROM {sql.LEXICON} LEFT JOIN (
    SELECT article_id, score, word, count(*) AS freq
    FROM (
        SELECT article_id, score, unnest({sql.sentiment_tokens("title")}) AS word
        FROM {sql.with_scores("news_articles")}
    )
    GROUP BY ALL
) USING (word)
GROUP BY word, weight
"""


def lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lexicon word's matches and the headlines that would change polarity without it."""
    headlines = inputs.read_headlines(spark, data_dir)
    return lexicon_quality.lexicon_usage(
        headlines, inputs.build_scorer(spark, data_dir)
    )


LEXICON_ACCURACY_SQL = f"""
WITH cells AS (
    SELECT rating, unnest(['Positive', 'Negative', 'Neutral']) AS polarity
    FROM (SELECT unnest(['Positive', 'Negative', 'Neutral']) AS rating)
),
rated AS (FROM {sql.with_scores(sql.HEADLINES)} JOIN headline_ratings USING (article_id))
SELECT rating, polarity, count(article_id) AS n_headlines,
    n_headlines / nullif(sum(n_headlines) OVER (PARTITION BY rating), 0) AS share_of_rating,
    n_headlines / nullif(sum(n_headlines) OVER (PARTITION BY polarity), 0) AS share_of_polarity
FROM cells LEFT JOIN rated USING (rating, polarity) GROUP BY rating, polarity
"""


def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of predicted polarity against reader ratings."""
    return lexicon_quality.confusion_matrix(
        inputs.read_headlines(spark, data_dir),
        read_table(spark, data_dir, "headline_ratings"),
        inputs.build_scorer(spark, data_dir),
    )


SUGGEST_LEXICON_WORDS_SQL = f"""
WITH bodies AS (
    SELECT body, score, count(*) FILTER (score > 0) OVER () AS p,
        count(*) FILTER (score < 0) OVER () AS n
    FROM {sql.with_scores("news_articles", "body")}
),
counts AS (
    SELECT word, count(*) FILTER (score > 0) AS n_positive,
        count(*) FILTER (score < 0) AS n_negative,
        (n_positive + 1) * (n + 2) AS pro, (n_negative + 1) * (p + 2) AS contra
    FROM (SELECT score, p, n, unnest(list_distinct({sql.sentiment_tokens("body")})) AS word FROM bodies)
    ANTI JOIN {sql.LEXICON} USING (word)
    GROUP BY word, p, n
)
SELECT word, n_positive, n_negative, pro / contra AS ratio,
    if(pro > contra, 'positive', 'negative') AS suggested_list
FROM counts WHERE n_positive + n_negative >= 5 AND (pro >= 3 * contra OR contra >= 3 * pro)
"""


def suggest_lexicon_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest out-of-lexicon words strongly associated with positive or negative articles."""
    articles = inputs.articles(spark, data_dir)
    return lexicon_quality.suggest_words(articles, inputs.build_scorer(spark, data_dir))


_LISTINGS = f"""(
    SELECT list_name, entry AS word, kind = 'add' AS listed, edited_at, edit_id FROM lexicon_edits
    WHERE list_name IN ('positive', 'negative') AND kind IN ('add', 'remove')
    UNION ALL
    SELECT list_name, entry, true, NULL, NULL FROM {sql.ENTRIES}
)"""
_LAST_LISTED = "first(listed ORDER BY edited_at DESC NULLS LAST, edit_id DESC)"

SENTIMENT_AS_OF_LEXICON_SQL = f"""
WITH bag AS (
    SELECT article_id, published_at, word, count(*) AS freq
    FROM (SELECT *, unnest({sql.sentiment_tokens("title")}) AS word FROM {sql.DATED_HEADLINES})
    GROUP BY ALL
),
listed_then AS (
    SELECT article_id, word, freq, list_name FROM bag JOIN {_LISTINGS} USING (word)
    WHERE edited_at IS NULL OR edited_at <= published_at
    GROUP BY ALL HAVING {_LAST_LISTED}
),
hits AS (
    SELECT article_id, freq * if(bool_or(list_name = 'positive'), 1, -1) AS points
    FROM listed_then GROUP BY article_id, word, freq
)
SELECT article_id, coalesce(sum(points), 0)::BIGINT AS score, {sql.polarity("score")} AS polarity
FROM {sql.DATED_HEADLINES} LEFT JOIN hits USING (article_id) GROUP BY article_id
"""


def sentiment_as_of_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each headline using the lexicon as of its publication time."""
    edits = read_table(spark, data_dir, "lexicon_edits")
    history = lexicon.weight_history(
        inputs.read_lexicon_entries(spark, data_dir), edits
    )
    headlines = filter_dated_headlines(inputs.read_headlines(spark, data_dir))
    return label_polarity(score_as_of(headlines, history, ["article_id"]))


_EDITED_LEXICON = f"""(
    SELECT word, if(bool_or(list_name = 'positive'), 1, -1) AS weight
    FROM (SELECT list_name, word FROM {_LISTINGS} GROUP BY ALL HAVING {_LAST_LISTED})
    GROUP BY word
)"""

RESCORE_AFTER_LEXICON_EDITS_SQL = f"""
SELECT article_id, was.score AS old_score, now.score AS new_score, was.polarity AS old_polarity,
    now.polarity AS new_polarity, now.matched AS new_matched
FROM {sql.with_scores(sql.HEADLINES)} AS was
JOIN {sql.with_scores(sql.HEADLINES, lexicon=_EDITED_LEXICON)} AS now USING (article_id)
WHERE was.score <> now.score OR was.matched <> now.matched
"""


def rescore_after_lexicon_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the word list edits, update the stored scores and return the changed rows."""
    headlines = inputs.read_headlines(spark, data_dir)
    entries = inputs.read_lexicon_entries(spark, data_dir)
    store = SentimentStore(spark, output_path(spark, "scores"))
    if not store.exists():
        store.create(headlines, lexicon.build_lexicon(entries))
    edited_entries = lexicon.apply_edits(
        entries, read_table(spark, data_dir, "lexicon_edits")
    )
    return store.rescore(headlines, lexicon.build_lexicon(edited_entries)).select(
        "article_id",
        "old_score",
        "new_score",
        "old_polarity",
        "new_polarity",
        "new_matched",
    )


def propagate_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate polarity to out-of-lexicon words through headline co-occurrence."""
    headlines = inputs.read_headlines(spark, data_dir)
    return word_graphs.propagate_polarity(
        headlines, inputs.build_scorer(spark, data_dir)
    )
