"""Score headlines from files or stored articles, and keep the results up to date."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone.functions.markup import DEFAULT_TAGS, Tags
from wiretone.operators.lexicon import HEADER_LINES, diff_lexicons
from wiretone.operators.records import stored_headlines
from wiretone.operators.scoring import Scorer, filter_nonblank_headlines
from wiretone.sinks.documents import DocumentStore, write_sentiment
from wiretone.sinks.tables import NO_VERSION, KeyedTable
from wiretone.sources.listing import FILES_PER_INSTALMENT
from wiretone.sources.manifest import Skipped
from wiretone.sources.trees import open_files
from wiretone.sources.word_lists import read_lexicon
from wiretone.workspace import checkpoint

_RESULT_COLUMNS = ("matched", "score", "polarity")
_RESULT_SCHEMA = "article_id bigint, matched string, score bigint, polarity string"


def score_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    positive_path: str,
    negative_path: str,
    store: DocumentStore,
    header_lines: int = HEADER_LINES,
    tags: Tags = DEFAULT_TAGS,
    max_files: int = FILES_PER_INSTALMENT,
) -> Iterable[Skipped]:
    """Score every headline in newswire files against two word list files and append the results.

    Returns the skipped files. Each scan reads at most `max_files` files, and all files are read
    before anything is written.
    """
    scorer = Scorer(read_lexicon(spark, positive_path, negative_path, header_lines))
    archive = open_files(spark, paths, tags, max_files)
    write_sentiment(scorer.explain(archive.gather(stored_headlines), "title"), store)
    return archive.skipped


def score_articles(articles: DataFrame, scorer: Scorer) -> DataFrame:
    """Return `article_id`, `matched`, `score` and `polarity` for each article with a headline."""
    headlines = filter_nonblank_headlines(articles).select("article_id", "title")
    return scorer.explain(headlines, "title").drop("title")


class SentimentStore:
    """Stores article headline scores along with the lexicon used to compute them."""

    def __init__(self, spark: SparkSession, path: str):
        self._results = KeyedTable(
            spark, f"{path}/results", _RESULT_SCHEMA, ["article_id"]
        )
        self._lexicon = KeyedTable(
            spark, f"{path}/lexicon", "word string, weight int", ["word"]
        )

    def exists(self) -> bool:
        """Return whether the results table has been created."""
        return self._results.version() != NO_VERSION

    def create(self, articles: DataFrame, lexicon: DataFrame) -> None:
        """Initialise the store by scoring all articles."""
        self._lexicon.create(lexicon)
        self._results.create(score_articles(articles, Scorer(self.lexicon())))

    def results(self) -> DataFrame:
        """Return the stored result for each article."""
        return self._results.read()

    def lexicon(self) -> DataFrame:
        """Return the lexicon used to compute the stored results."""
        return self._lexicon.read()

    def rescore(self, articles: DataFrame, lexicon: DataFrame) -> DataFrame:
        """Apply a new lexicon and return the old and new values of each changed result.

        Only headlines containing a changed word are rescored, and only changed results are
        written. The lexicon is written last, so an interrupted run is safe to retry.
        """
        lexicon = checkpoint(lexicon)
        changed_words = checkpoint(diff_lexicons(self.lexicon(), lexicon))
        change_detector = Scorer(changed_words.withColumn("weight", F.lit(1)))
        affected_df = change_detector.score(articles, "title", "n_changed").filter(
            F.col("n_changed") > 0
        )

        old_df = self.results().toDF(
            "article_id", *(f"old_{name}" for name in _RESULT_COLUMNS)
        )
        is_unchanged = (F.col("score") == old_df["old_score"]) & (
            F.col("matched") == old_df["old_matched"]
        )
        changes = checkpoint(
            score_articles(affected_df, Scorer(lexicon))
            .join(old_df, "article_id")
            .filter(~is_unchanged)
        )
        self._results.merge(changes)
        self._lexicon.merge(changed_words, delete_if=F.col("weight").isNull())
        return changes.withColumnsRenamed(
            {name: f"new_{name}" for name in _RESULT_COLUMNS}
        )
