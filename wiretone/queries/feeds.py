"""Named jobs that process delivered files, stored feed messages and other markup."""

from pyspark.sql import DataFrame, SparkSession

from wiretone.operators import records, revisions
from wiretone.operators.deliveries import decode_files
from wiretone.plans.deliveries import DeliveryStore, route_deliveries
from wiretone.plans.revisions import ArticleStore
from wiretone.plans.words import WordCountStore
from wiretone.queries import inputs, sql
from wiretone.sinks.files import export_deliveries
from wiretone.sinks.tables import NO_VERSION
from wiretone.sources.landing import read_landing_folder
from wiretone.sources.tables import read_table, read_text_table
from wiretone.streaming.replay import split_by_arrival_time
from wiretone.workspace import output_path, scratch_path


def scan_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of delivered files as UTF-8 text with LF line endings."""
    landing_dir = scratch_path(spark, "landing")
    export_deliveries(read_table(spark, data_dir, "landed_files"), landing_dir)
    return decode_files(read_landing_folder(spark, landing_dir))


def validate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery and store accepted and rejected files separately."""
    deliveries = read_table(spark, data_dir, "landed_files")
    routed = route_deliveries(deliveries, output_path(spark, "shelves"))
    return routed.select("delivery_id", "file_name", "verdict", "n_bytes", "n_records")


def reload_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries in two batches; a redelivered file replaces its earlier articles."""
    store = DeliveryStore(spark, output_path(spark, "delivered"))
    for batch in split_by_arrival_time(
        read_table(spark, data_dir, "landed_files"), "landed_at", 2
    ):
        store.load(batch)
    return store.articles()


EXTRACT_FIELDS_SQL = f"""
SELECT message_id, title, {sql.field("markup", "DATELINE")} AS dateline, body FROM {sql.MESSAGES}
"""


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, dateline and body from each distinct message."""
    tags = {"title": "TITLE", "dateline": "DATELINE", "body": "BODY"}
    messages = read_text_table(spark, data_dir, "wire_messages")
    return records.extract_fields(messages, "markup", ["message_id"], tags).distinct()


EXTRACT_HEADLINES_SQL = (
    f"SELECT message_id, title FROM {sql.MESSAGES} WHERE title <> ''"
)


def extract_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the headline from each distinct message that has one."""
    messages = read_table(spark, data_dir, "wire_messages")
    return records.extract_headlines(messages, "markup", ["message_id"]).distinct()


COMPLETE_ARTICLES_SQL = f"""
SELECT page_id, {sql.field("html", "title")} AS title, {sql.field("html", "body")} AS body
FROM pages WHERE title IS NOT NULL AND body IS NOT NULL
"""


def complete_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract articles with both a title and a body from web pages, which use lowercase tags."""
    tags = {"title": "title", "body": "body"}
    pages = read_table(spark, data_dir, "pages")
    return records.filter_complete_articles(
        records.extract_fields(pages, "html", ["page_id"], tags)
    )


MERGE_WIRE_REVISIONS_SQL = f"SELECT * FROM {sql.MERGED_ARTICLES}"


def merge_wire_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's new stories, corrections and withdrawals into the article store."""
    store = ArticleStore(spark, output_path(spark, "articles"))
    if store.version() == NO_VERSION:
        store.create(read_table(spark, data_dir, "news_articles"))
    store.merge(read_table(spark, data_dir, "wire_messages"))
    return store.read()


UPDATE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) FILTER (is_old) AS old_freq, count(*) FILTER (NOT is_old) AS new_freq
FROM (
    SELECT word, true AS is_old FROM {sql.BODY_WORDS}
    UNION ALL
    SELECT unnest({sql.words("body")}), false FROM {sql.MERGED_ARTICLES}
)
GROUP BY word HAVING old_freq <> new_freq
"""


def update_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the article store, refresh the word counts and return the changes."""
    article_store = ArticleStore(spark, output_path(spark, "articles"))
    if article_store.version() == NO_VERSION:
        article_store.create(inputs.articles(spark, data_dir))
    count_store = WordCountStore(spark, output_path(spark, "counts"), article_store)
    if not count_store.exists():
        count_store.create()
    article_store.merge(read_table(spark, data_dir, "wire_messages"))
    return count_store.refresh()


REVISION_POLARITY_FLIPS_SQL = f"""
SELECT message_id, article_id, lag(message_id) OVER story AS previous_message_id,
    lag(polarity) OVER story AS old_polarity, polarity AS new_polarity,
    score - lag(score) OVER story AS score_change
FROM {sql.with_scores(sql.STORY_MESSAGES)} WHERE title <> ''
WINDOW story AS (PARTITION BY article_id ORDER BY revision, message_id)
QUALIFY old_polarity <> new_polarity
"""


def revision_polarity_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the corrections that changed the polarity of a story's headline."""
    messages = read_table(spark, data_dir, "wire_messages")
    return revisions.polarity_flips(messages, inputs.build_scorer(spark, data_dir))
