"""Append-only stores for articles and scored headlines, in any format Spark can write.

An article is deleted by appending a retraction (a tombstone). It holds the article's `file_name`,
the digest of its title and body in `retracts`, and the cumulative number of retracted `copies`.
Readers use only the highest total, so storing the same retraction twice is harmless.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone.operators.copies import repeat_rows
from wiretone.operators.joins import is_broadcastable
from wiretone.sources.tables import create_table_from_rows
from wiretone.workspace import checkpoint_to_parquet

ARTICLE_SCHEMA = "file_name string, title string, body string"
ARTICLE_KEY = ("file_name", "digest")

_WITH_RETRACTIONS = f"{ARTICLE_SCHEMA}, retracts string, copies bigint"

# Maps each result column to its field name in a stored sentiment document.
SENTIMENT_FIELDS = {
    "news_no": "News#",
    "title": "Title",
    "matched": "Match",
    "score": "Score",
    "polarity": "Polarity",
}
SENTIMENT_SCHEMA = "file_name string, `News#` bigint, Title string, Match string, Score bigint, Polarity string"

# Options that identify a store's location. Others are never displayed, as they may hold secrets.
_PLACE_OPTIONS = ("path", "database", "collection", "dbtable", "table")


@dataclass(frozen=True)
class DocumentStore:
    """A document store defined by a path and file format, or by a connector's format and options.

    Writes are append-only, so writing the same documents twice creates duplicates.
    """

    path: str | None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def location(self) -> str:
        """The store's path, falling back to its location options and then to its format."""
        location_parts = [
            self.options[key] for key in _PLACE_OPTIONS if key in self.options
        ]
        return self.path or ".".join(location_parts) or self.format

    def append(self, documents: DataFrame) -> None:
        """Append documents without modifying existing ones."""
        documents.write.format(self.format).options(**self.options).mode("append").save(
            self.path
        )

    def read(
        self, spark: SparkSession, schema: str, missing_ok: bool = False
    ) -> DataFrame:
        """Read all documents using `schema`. With `missing_ok`, a missing path reads as empty."""
        reader = spark.read.format(self.format).options(**self.options).schema(schema)
        try:
            return reader.load(self.path)
        except AnalysisException as error:
            if missing_ok and error.getCondition() == "PATH_NOT_FOUND":
                return create_table_from_rows(spark, schema, [])
            raise


def write_articles(articles: DataFrame, store: DocumentStore) -> None:
    """Append each article's `title` and `body`, plus `file_name` if that column is present."""
    source_cols = [name for name in articles.columns if name == "file_name"]
    store.append(articles.select(*source_cols, "title", "body"))


def retract_articles(articles: DataFrame, store: DocumentStore) -> None:
    """Retract the given number of `copies` of each distinct `file_name`, `title` and `body`."""
    prior_counts_df = _read_retraction_counts(articles.sparkSession, store)
    total_retracted = F.col("copies") + F.coalesce("n_retracted", F.lit(0))
    retractions_df = (
        with_digest(articles)
        .join(prior_counts_df, list(ARTICLE_KEY), "left")
        .withColumns(dict.fromkeys(("title", "body"), F.lit(None).cast("string")))
        .withColumns({"retracts": F.col("digest"), "copies": total_retracted})
        .select("file_name", "title", "body", "retracts", "copies")
    )
    # Materialize the totals first so that a retried task cannot double-count its own output.
    store.append(checkpoint_to_parquet(retractions_df, "retractions"))


def read_articles(
    spark: SparkSession, store: DocumentStore, missing_ok: bool = False
) -> DataFrame:
    """Read the stored articles, excluding retracted copies."""
    articles_df, retractions_df = read_all_articles(
        spark, store, missing_ok
    ), _read_retraction_counts(spark, store)
    if retractions_df.isEmpty():
        return articles_df
    join_keys, retractions_df = list(ARTICLE_KEY), checkpoint_to_parquet(
        retractions_df, "retractions"
    )
    affected_df = with_digest(articles_df)
    unaffected_df = affected_df.limit(0)
    if is_broadcastable(retractions_df):
        retractions_df = F.broadcast(retractions_df)
        affected_df, unaffected_df = (
            affected_df.join(retractions_df, join_keys, how) for how in ("semi", "anti")
        )
    counts_df = (
        affected_df.groupBy(*affected_df.columns)
        .count()
        .join(retractions_df, join_keys, "left")
    )
    remaining_df = repeat_rows(
        counts_df, F.col("count") - F.coalesce("n_retracted", F.lit(0))
    )
    return unaffected_df.select(*articles_df.columns).union(
        remaining_df.select(*articles_df.columns)
    )


def read_all_articles(
    spark: SparkSession, store: DocumentStore, missing_ok: bool = True
) -> DataFrame:
    """Read every article ever appended, including retracted ones."""
    return store.read(spark, ARTICLE_SCHEMA, missing_ok).dropna(
        "all", subset=["title", "body"]
    )


def count_copies(spark: SparkSession, store: DocumentStore) -> DataFrame:
    """Count the unretracted `copies` of each `ARTICLE_KEY` without shuffling the article text."""
    appended_counts_df = (
        with_digest(read_all_articles(spark, store)).groupBy(*ARTICLE_KEY).count()
    )
    net_copies = F.col("count") - F.coalesce("n_retracted", F.lit(0))
    joined_df = appended_counts_df.join(
        _read_retraction_counts(spark, store), list(ARTICLE_KEY), "left"
    )
    return joined_df.filter(net_copies > 0).select(
        *ARTICLE_KEY, net_copies.alias("copies")
    )


def with_digest(articles: DataFrame) -> DataFrame:
    """Add a `digest` column with the SHA-256 hash of each article's `title` and `body`."""
    content = F.concat_ws(" ", F.octet_length("title"), "title", "body")
    return articles.withColumn("digest", F.sha2(content, 256))


def _read_retraction_counts(spark: SparkSession, store: DocumentStore) -> DataFrame:
    """Return `n_retracted` for each `ARTICLE_KEY` that has a retraction."""
    try:
        documents_df = store.read(spark, _WITH_RETRACTIONS)
    except AnalysisException:
        # The store does not exist yet, or it has a fixed schema without the retraction columns.
        documents_df = create_table_from_rows(spark, _WITH_RETRACTIONS, [])
    retractions_df = documents_df.select(
        "file_name", F.col("retracts").alias("digest"), "copies"
    ).dropna()
    return retractions_df.groupBy(*ARTICLE_KEY).agg(
        F.max("copies").alias("n_retracted")
    )


def write_sentiment(scored: DataFrame, store: DocumentStore) -> None:
    """Append scored headlines as documents with `file_name` and the `SENTIMENT_FIELDS`."""
    results_df = scored.select("file_name", *SENTIMENT_FIELDS)
    store.append(results_df.toDF("file_name", *SENTIMENT_FIELDS.values()))


def read_sentiment(
    spark: SparkSession, store: DocumentStore, missing_ok: bool = False
) -> DataFrame:
    """Read the stored sentiment documents and rename their fields to the result column names."""
    return store.read(spark, SENTIMENT_SCHEMA, missing_ok).toDF(
        "file_name", *SENTIMENT_FIELDS
    )
