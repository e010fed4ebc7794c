"""Text classifiers that predict reader polarity ratings and editorial topic codes."""

from collections.abc import Callable

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    IndexToString,
    SQLTransformer,
    StringIndexer,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.functions import text
from wiretone.functions.tone import NEUTRAL
from wiretone.operators.labels import topic_labels, valid_ratings
from wiretone.operators.scoring import (
    Scorer,
    net_hit_score,
    negation_aware_score,
    filter_nonblank_headlines,
)
from wiretone.workspace import checkpoint_to_parquet, write_and_read

# One in every N articles is held out from training to evaluate accuracy.
HOLD_OUT_EVERY = 5

# Number of feature hashing buckets, which bounds the model size.
N_FEATURES = 1 << 18


def is_held_out() -> Column:
    """Check whether an article is in the holdout set, whose labels are used only for evaluation."""
    return F.col("article_id") % HOLD_OUT_EVERY == 0


def build_polarity_terms(articles: DataFrame, scorer: Scorer) -> DataFrame:
    """Build each headline's `terms` from its tokens and two clipped lexicon score features."""

    def encode_score(name: str, score: Column) -> Column:
        return F.format_string(
            f"{name}:%d", F.greatest(F.least(score, F.lit(2)), F.lit(-2))
        )

    score_terms = F.array(
        encode_score("plain", net_hit_score()),
        encode_score("negated", negation_aware_score()),
    )
    hits_df = scorer.with_hits(filter_nonblank_headlines(articles), "title")
    return hits_df.select("article_id", F.concat("tokens", score_terms).alias("terms"))


def build_topic_terms(articles: DataFrame) -> DataFrame:
    """Build each article's `terms` from its title and body words, plus a constant term."""
    words = text.extract_words(
        F.regexp_replace(F.concat_ws(" ", "title", "body"), "[\r\n\t]", " ")
    )
    return articles.select("article_id", F.array_append(words, "").alias("terms"))


def classify_polarity(
    articles: DataFrame,
    ratings: DataFrame,
    scorer: Scorer,
    output_dir: str,
    penalty: float = 3.0,
) -> DataFrame:
    """Classify headlines with logistic regression trained on ratings. See `train_and_predict`."""

    def build_estimator(n_examples: int) -> Estimator:
        return LogisticRegression(
            family="multinomial",
            regParam=penalty / n_examples,
            standardization=False,
            tol=1e-4,
        )

    labels = valid_ratings(ratings).select(
        "article_id", F.col("rating").alias("answer")
    )
    return train_and_predict(
        build_polarity_terms(articles, scorer),
        labels,
        build_estimator,
        output_dir,
        NEUTRAL,
    )


def classify_topics(
    articles: DataFrame, article_topics: DataFrame, output_dir: str
) -> DataFrame:
    """Classify articles with naive Bayes trained on topic codes. See `train_and_predict`."""
    labels = topic_labels(article_topics).withColumnRenamed("topic", "answer")
    return train_and_predict(
        build_topic_terms(articles),
        labels,
        lambda _: NaiveBayes(smoothing=0.3),
        output_dir,
    )


def train_and_predict(
    examples: DataFrame,
    labels: DataFrame,
    estimator_factory: Callable[[int], Estimator],
    output_dir: str,
    default_label: str | None = None,
) -> DataFrame:
    """Train a model to predict `answer` from `terms`; return `held_out` and `predicted` per row.

    Writes the `model`, the saved model's `predictions` and their holdout `accuracy` under
    `output_dir`. If the training set is empty, the model always predicts `default_label`.
    """
    examples = checkpoint_to_parquet(examples, "examples")
    train_df = checkpoint_to_parquet(
        examples.join(labels.filter(~is_held_out()), "article_id"), "training"
    )
    n_examples, n_classes, majority_label = train_df.agg(
        F.count("*"), F.count_distinct("answer"), F.mode("answer", deterministic=True)
    ).first()

    if n_classes > 1:
        model = _fit(estimator_factory(n_examples), train_df)
    else:
        model = _constant_model(
            default_label if majority_label is None else majority_label
        )
    model.save(f"{output_dir}/model")

    scored_df = predict(examples, f"{output_dir}/model")
    predictions = write_and_read(
        scored_df.select("article_id", is_held_out().alias("held_out"), "predicted"),
        f"{output_dir}/predictions",
    )
    held_out_accuracy(predictions, labels, majority_label).write.parquet(
        f"{output_dir}/accuracy"
    )
    return predictions


def predict(examples: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model to each row's `terms`, adding a `predicted` column."""
    return (
        PipelineModel.load(model_path)
        .transform(examples)
        .select(*examples.columns, "predicted")
    )


def held_out_accuracy(
    predictions: DataFrame, labels: DataFrame, baseline_label: str | None
) -> DataFrame:
    """Compute the accuracy of the model and a constant baseline on labelled holdout articles."""
    label = F.col("answer")
    return (
        predictions.filter("held_out")
        .join(labels, "article_id")
        .groupBy("article_id")
        .agg(
            F.bool_or(label.eqNullSafe(F.col("predicted"))).alias("right"),
            F.bool_or(label.eqNullSafe(baseline_label)).alias("baseline_right"),
        )
        .agg(
            F.count("*").alias("n_articles"),
            F.avg(F.col("right").cast("double")).alias("accuracy"),
            F.avg(F.col("baseline_right").cast("double")).alias("baseline_accuracy"),
        )
    )


def _fit(estimator: Estimator, train_df: DataFrame) -> PipelineModel:
    indexer = StringIndexer(
        inputCol="answer", outputCol="label", stringOrderType="alphabetAsc"
    )
    hash_expr = f"transform(terms, term -> string(pmod(xxhash64(term), {N_FEATURES})))"
    hasher = SQLTransformer(statement=f"SELECT *, {hash_expr} AS hashed FROM __THIS__")
    # CountVectorizer's default vocabulary size fits every hash bucket. It indexes only the buckets
    # seen in training, so smoothing assigns no probability mass to unused ones.
    vectorizer = CountVectorizer(inputCol="hashed", outputCol="features")
    indexer_model, *stages = (
        Pipeline(stages=[indexer, hasher, vectorizer, estimator]).fit(train_df).stages
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer_model.labels
    )
    return PipelineModel([*stages, label_decoder])


def _constant_model(label: str | None) -> PipelineModel:
    literal = "NULL" if label is None else f"X'{label.encode().hex()}'"
    statement = f"SELECT *, CAST({literal} AS STRING) AS predicted FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])
