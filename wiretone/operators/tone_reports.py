"""Headline sentiment reports by article, time, feed, topic, place and saved phrase."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretone.functions import markup
from wiretone.functions.dates import day_range_window, utc_day, utc_month, utc_week
from wiretone.functions.tone import tone_aggregates
from wiretone.operators.labels import topic_labels
from wiretone.operators.ordered import top_k
from wiretone.operators.records import archive_headlines
from wiretone.operators.scoring import (
    Scorer,
    net_hit_score,
    label_polarity,
    negation_aware_score,
    filter_nonblank_headlines,
)
from wiretone.operators.search import PhraseFinder
from wiretone.sources.archive import Archive


def filter_dated_headlines(articles: DataFrame) -> DataFrame:
    """Keep articles with a publication time and a non-blank title."""
    return filter_nonblank_headlines(articles.dropna(subset="published_at"))


def negation_aware_scores(articles: DataFrame, scorer: Scorer) -> DataFrame:
    """Return each headline's `plain_score`, `negated_score` and the polarity of the latter."""
    scores = scorer.with_hits(filter_nonblank_headlines(articles), "title").select(
        "article_id",
        net_hit_score().alias("plain_score"),
        negation_aware_score().alias("negated_score"),
    )
    return label_polarity(scores, "negated_score")


def headline_body_agreement(articles: DataFrame, scorer: Scorer) -> DataFrame:
    """Classify each article's title and body scores as `agree`, `conflict` or `one_sided`."""
    complete_articles = filter_nonblank_headlines(articles.dropna(subset="body"))
    scored = scorer.score(
        scorer.score(complete_articles, "title", "title_score"), "body", "body_score"
    )
    title_sign = F.sign("title_score")
    body_sign = F.sign("body_score")
    agreement = (
        F.when(title_sign == body_sign, "agree")
        .when(title_sign == -body_sign, "conflict")
        .otherwise("one_sided")
    )
    return scored.select(
        "article_id", "title_score", "body_score", agreement.alias("verdict")
    )


def daily_index(articles: DataFrame, scorer: Scorer, days: int = 7) -> DataFrame:
    """Compute each feed's daily polarity counts and rolling `days`-day net positive share."""
    scored = scorer.score(filter_dated_headlines(articles), "title")
    daily = scored.groupBy("feed", utc_day("published_at").alias("news_day")).agg(
        *tone_aggregates()
    )
    rolling_window = day_range_window("feed", 1 - days, 0)
    net_positive = F.sum(F.col("n_positive") - F.col("n_negative")).over(rolling_window)
    index = net_positive / F.sum("n_headlines").over(rolling_window)
    return daily.drop("score_sum").withColumn(f"index_{days}d", index)


def sentiment_shifts(articles: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute each word's `contribution` to the week-over-week change in a feed's mean score.

    A contribution is the word's weight times the change in its hits per headline, so a week's
    contributions sum to its total change. Words with an unchanged rate are excluded, as are weeks
    whose previous week has no headlines. `word_rank` orders by magnitude, then alphabetically;
    rates are compared as exact fractions. The lexicon size bounds the rows per feed and week.
    """

    def with_weight(hits_col: str, weight: int) -> Column:
        weight_col = F.lit(weight).alias("weight")
        return F.transform(
            hits_col, lambda word: F.struct(word.alias("word"), weight_col)
        )

    # Append a null sentinel per headline so that one pass counts both hits and headlines.
    entries = F.array_append(
        F.concat(with_weight("positive", 1), with_weight("negative", -1)), None
    )
    week = utc_week("published_at").alias("week_start")
    counts = (
        scorer.with_hits(filter_dated_headlines(articles), "title")
        .select("feed", week, F.inline(entries).alias("word", "weight"))
        .groupBy("feed", "week_start", "word", "weight")
        .count()
    )

    # Emit each count twice: for its own week, and as the prior value for the following week.
    group_cols = ["feed", "week_start"]
    is_total = F.isnull("word")
    week_window = Window.partitionBy(*group_cols)
    offset_counts = counts.select("*", F.explode(F.lit([0, 7])).alias("days"))
    week_over_week = (
        offset_counts.withColumn("week_start", F.date_add("week_start", "days"))
        .repartition(*group_cols)
        .groupBy(*group_cols, "word", "weight")
        .agg(
            F.sum(F.when(F.col("days") == 0, F.col("count")).otherwise(0)).alias(
                "n_hits"
            ),
            F.sum(F.when(F.col("days") == 7, F.col("count")).otherwise(0)).alias(
                "prior_hits"
            ),
        )
        .withColumn("n", F.max(F.when(is_total, F.col("n_hits"))).over(week_window))
        .withColumn(
            "prior_n", F.max(F.when(is_total, F.col("prior_hits"))).over(week_window)
        )
    )
    n, prior_n = (F.col(name).cast("decimal(17,0)") for name in ("n", "prior_n"))
    change = F.col("n_hits") * prior_n - F.col("prior_hits") * n
    contribution = (
        F.col("weight") * change.cast("double") / (n * prior_n).cast("double")
    )
    rank = F.row_number().over(week_window.orderBy(F.abs(change).desc(), "word"))
    return week_over_week.filter(~is_total & (change != 0)).select(
        *group_cols,
        "word",
        "n_hits",
        "prior_hits",
        contribution.alias("contribution"),
        rank.alias("word_rank"),
    )


def tone_cube(
    articles: DataFrame, article_topics: DataFrame, scorer: Scorer
) -> DataFrame:
    """Aggregate sentiment over all eight grouping sets of feed, topic and month.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for feed, 2 for topic and 1 for month.
    Totals across topics are computed without the topic join, so an article with multiple topics
    is counted once in them.
    """
    scored = scorer.score(filter_nonblank_headlines(articles), "title").select(
        "article_id", "feed", utc_month("published_at").alias("news_month"), "score"
    )
    by_topic = scored.join(topic_labels(article_topics), "article_id", "left")
    combined = by_topic.withColumn("all_topics", F.lit(0)).unionByName(
        scored.withColumn("all_topics", F.lit(1)), allowMissingColumns=True
    )
    topic_dims = ["all_topics", "topic"]
    other_dims = ["feed", "news_month"]
    base_aggregates = combined.groupBy(*topic_dims, *other_dims).agg(*tone_aggregates())

    measures = [
        name for name in base_aggregates.columns if name not in topic_dims + other_dims
    ]
    grouping_sets = [
        topic_dims + dims for dims in (other_dims, ["feed"], ["news_month"], [])
    ]
    rolled_up = (
        4 * F.grouping("feed") + 2 * F.col("all_topics") + F.grouping("news_month")
    )
    return (
        base_aggregates.groupingSets(grouping_sets, *topic_dims, *other_dims)
        .agg(
            rolled_up.alias("rolled_up"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("rolled_up", "feed", "topic", "news_month", *measures)
    )


def extreme_headlines(articles: DataFrame, scorer: Scorer, k: int = 10) -> DataFrame:
    """Return the `k` most positive and `k` most negative headlines of each week."""
    scored = scorer.score(filter_dated_headlines(articles), "title").filter(
        F.col("score") != 0
    )
    group_cols = ["week_start", "polarity"]
    weekly = label_polarity(scored).withColumn("week_start", utc_week("published_at"))
    order_by = [F.abs("score").desc(), "published_at", "article_id"]
    ranked = top_k(weekly, group_cols, order_by, k, "headline_rank")
    return ranked.select(*group_cols, "headline_rank", "article_id", "title", "score")


def sentiment_by_place(archive: Archive, scorer: Scorer) -> DataFrame:
    """Aggregate sentiment and `n_files` by place code; records without one group under null."""
    places = markup.codes(markup.extract_single_line_field("record", "PLACES"))
    return (
        scorer.score(archive_headlines(archive, places=places), "title")
        .select("file_name", "score", F.explode_outer("places").alias("place"))
        .groupBy("place")
        .agg(*tone_aggregates(), F.count_distinct("file_name").alias("n_files"))
    )


def sentiment_by_phrase(
    articles: DataFrame, finder: PhraseFinder, scorer: Scorer
) -> DataFrame:
    """Aggregate weekly headline sentiment for articles whose body mentions each saved phrase."""
    scored = scorer.score(filter_dated_headlines(articles), "title")
    return (
        finder.mentions(scored, "body", ["article_id", "published_at", "score"])
        .groupBy("phrase_id", utc_week("published_at").alias("week_start"))
        .agg(*tone_aggregates())
        .withColumnRenamed("n_headlines", "n_articles")
    )
