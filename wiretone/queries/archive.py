"""Named jobs that process the archive of newswire files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone.operators import records
from wiretone.plans.archive import run_all_jobs, write_catalog
from wiretone.plans.ingest import ResumableLoader, ingest_files
from wiretone.plans.sentiment import score_files
from wiretone.plans.words import analyze_files
from wiretone.queries import inputs, sql
from wiretone.sinks import documents
from wiretone.sinks.documents import DocumentStore
from wiretone.sources.archive import FileArchive
from wiretone.sources.listing import list_tree
from wiretone.sources.tables import read_table
from wiretone.sources.word_lists import read_lexicon
from wiretone.workspace import output_path

INGEST_ARTICLES_SQL = f"SELECT file_name, title, body FROM {sql.ARCHIVE_ARTICLES}"


def ingest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive's complete articles into a new store, reporting titles without a body."""
    output_dir = output_path(spark, "ingest")
    store = DocumentStore(f"{output_dir}/articles")
    report = DocumentStore(f"{output_dir}/missing_body")
    ingest_files(spark, inputs.restore_archive_files(spark, data_dir), store, report)
    return documents.read_articles(spark, store)


WORD_STATISTICS_SQL = f"""
SELECT count(*) AS vocabulary_size, count(*) FILTER (freq = 1) AS hapax_count,
    first(word ORDER BY freq DESC, word) AS top_word, max(freq) AS top_freq,
    first(word ORDER BY freq, word) AS bottom_word, min(freq) AS bottom_freq
FROM (SELECT word, count(*) AS freq FROM {sql.FILE_WORDS} GROUP BY word)
"""


def word_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the vocabulary of the raw archive files, including markup."""
    archive = FileArchive(spark, inputs.restore_archive_files(spark, data_dir))
    return analyze_files(archive, output_path(spark, "words")).drop("word_total")


HEADLINE_SENTIMENT_SQL = (
    f"SELECT * EXCLUDE (record) FROM {sql.with_scores(sql.ARCHIVE_HEADLINES)}"
)


def headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every headline in the archive files against the word lists and store the results."""
    store = DocumentStore(output_path(spark, "sentiment"), "json")
    positive_path, negative_path = inputs.restore_word_list_files(spark, data_dir)
    score_files(
        spark,
        inputs.restore_archive_files(spark, data_dir),
        positive_path,
        negative_path,
        store,
    )
    return documents.read_sentiment(spark, store)


RUN_ARCHIVE_JOBS_SQL = f"""
WITH opened AS (SELECT file_name, count(*) AS n_opened FROM {sql.RAW_RECORDS} GROUP BY ALL),
closed AS (
    SELECT file_name, count(*) AS n_closed, count(title) AS n_titled,
        count(title || body) AS n_articles
    FROM {sql.CLOSED_FIELDS} GROUP BY ALL
),
tone AS (
    SELECT file_name, count(*) AS n_scored, sum(score) AS total
    FROM ({HEADLINE_SENTIMENT_SQL}) GROUP BY ALL
),
words AS (SELECT file_name, count(*) AS n_words FROM {sql.FILE_WORDS} GROUP BY ALL)
SELECT file_name, coalesce(n_opened, 0) AS opened,
    coalesce(n_opened, 0) - coalesce(n_closed, 0) AS unclosed,
    coalesce(n_articles, 0) AS articles, coalesce(n_titled - n_articles, 0) AS missing_body,
    coalesce(n_closed - n_titled, 0) AS untitled, coalesce(n_scored, 0) AS headlines,
    coalesce(total, 0)::BIGINT AS score_sum, coalesce(n_words, 0) AS word_total
FROM (SELECT DISTINCT file_name FROM archive_lines)
LEFT JOIN opened USING (file_name) LEFT JOIN closed USING (file_name)
LEFT JOIN tone USING (file_name) LEFT JOIN words USING (file_name)
"""


def run_archive_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest, word statistics and sentiment jobs together and return per-file totals."""
    archive = FileArchive(spark, inputs.restore_archive_files(spark, data_dir))
    lexicon = read_lexicon(spark, *inputs.restore_word_list_files(spark, data_dir))
    return run_all_jobs(spark, archive, lexicon, output_path(spark, "run"))


RESUME_INGEST_SQL = f"SELECT * FROM {sql.ARCHIVE_ARTICLES}"


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive in three runs that share state only through the store.

    The first run stops halfway, the second completes the load, and the third is a no-op.
    """
    listing = list_tree(spark, inputs.restore_archive_files(spark, data_dir))
    n_files = listing.files.select("file_name").distinct().count()
    store_path = output_path(spark, "resumable")
    ResumableLoader(spark, store_path).load_all(listing, stop_after=n_files // 2)
    ResumableLoader(spark, store_path).load_all(listing)
    final_loader = ResumableLoader(spark, store_path)
    final_loader.load_all(listing)
    return final_loader.articles()


APPEND_ARTICLES_SQL = f"""
SELECT title, body, sum(n)::BIGINT AS copies
FROM (
    SELECT title, body, 1 AS n FROM news_articles WHERE title IS NOT NULL AND body IS NOT NULL
    UNION ALL
    SELECT title, body, 2 FROM {sql.ARCHIVE_ARTICLES}
)
GROUP BY title, body
"""


def append_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archive twice to a JSON store of existing articles and count each one's copies."""
    store = DocumentStore(output_path(spark, "documents"), "json")
    existing_articles = records.filter_complete_articles(
        read_table(spark, data_dir, "news_articles")
    )
    documents.write_articles(existing_articles, store)
    fields = records.archive_fields(inputs.archive(spark, data_dir), stored=True)
    archive_articles = records.filter_complete_articles(fields).select("title", "body")
    documents.write_articles(archive_articles, store)
    documents.write_articles(archive_articles, store)
    return (
        documents.read_articles(spark, store)
        .groupBy("title", "body")
        .agg(F.count("*").alias("copies"))
    )


WRITE_ARTICLES_SQL = INGEST_ARTICLES_SQL


def write_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the articles from the `archive_lines` table as JSON documents."""
    store = DocumentStore(output_path(spark, "documents"), "json")
    fields = records.archive_fields(inputs.archive(spark, data_dir))
    documents.write_articles(records.filter_complete_articles(fields), store)
    return documents.read_articles(spark, store)


WRITE_SENTIMENT_SQL = f"""
SELECT file_name, news_no AS "News#", title AS "Title", matched AS "Match", score AS "Score",
    polarity AS "Polarity"
FROM ({HEADLINE_SENTIMENT_SQL})
"""


def write_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored headlines from the `archive_lines` table and return the stored documents."""
    store = DocumentStore(output_path(spark, "sentiment"))
    headlines = records.archive_headlines(inputs.archive(spark, data_dir))
    documents.write_sentiment(
        inputs.build_scorer(spark, data_dir).explain(headlines, "title"), store
    )
    return store.read(spark, documents.SENTIMENT_SCHEMA)


SCAN_RECORDS_SQL = f"SELECT file_name, record FROM {sql.CLOSED_RECORDS}"


def scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive files into records and return those with a closing tag."""
    return records.closed_records(
        FileArchive(spark, inputs.restore_archive_files(spark, data_dir))
    )


SCAN_NUMBERED_RECORDS_SQL = f"SELECT * FROM {sql.ONE_LINE_RECORDS}"


def scan_numbered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number every archive record, including unclosed ones, by its position in its file."""
    return records.numbered_records(
        FileArchive(spark, inputs.restore_archive_files(spark, data_dir))
    )


MISSING_BODY_REPORT_SQL = f"""
SELECT file_name, news_no, title FROM {sql.CLOSED_FIELDS} WHERE title IS NOT NULL AND body IS NULL
"""


def missing_body_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the closed records excluded from the load because they have a title but no body."""
    return records.missing_bodies(
        records.archive_fields(inputs.archive(spark, data_dir))
    )


AUDIT_RECORD_MARKUP_SQL = f"""
WITH parsed AS (
    SELECT *, len(string_split(record, '</STORY>')) - 1 AS n_closes,
        {sql.field("record", "TITLE")} AS title, {sql.field("record", "BODY")} AS body
    FROM {sql.RAW_RECORDS}
),
faults AS (
    SELECT file_name, news_no, unnest([
        CASE WHEN n_closes = 0 THEN 'unclosed' WHEN n_closes > 1 THEN 'stray_close' END,
        CASE WHEN NOT regexp_matches(record, '</?TITLE>') THEN 'no_title'
            WHEN title IS NULL THEN 'broken_title' WHEN title = '' THEN 'blank_title'
            WHEN regexp_matches(title, '{sql.LINE_BREAK}') THEN 'split_title' END,
        CASE WHEN NOT regexp_matches(record, '</?BODY>') THEN 'no_body'
            WHEN body IS NULL THEN 'broken_body' END
    ]) AS fault
    FROM parsed
)
SELECT * FROM faults WHERE fault IS NOT NULL
"""


def audit_record_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every markup error that causes a job to drop or misparse a record."""
    return records.find_markup_errors(inputs.archive(spark, data_dir))


CATALOG_RECORDS_SQL = rf"""
SELECT file_name, news_no,
    timezone('UTC', try_strptime(
        regexp_extract(
            {sql.field("record", "DATE")}, '^\d\d?-[A-Z]{{3}}-\d{{4}} \d\d:\d\d:\d\d\.\d\d'),
        '%-d-%b-%Y %H:%M:%S.%f')) AS published_at,
    {sql.field("record", "TITLE")} AS title,
    {sql.parse_codes(sql.field("record", "TOPICS"))} AS topics,
    {sql.parse_codes(sql.field("record", "PLACES"))} AS places
FROM {sql.CLOSED_RECORDS}
"""


def catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a catalogue of closed records with timestamp, topics and places, partitioned by month."""
    archive = inputs.archive(spark, data_dir)
    return write_catalog(archive, output_path(spark, "catalog")).drop("month")
