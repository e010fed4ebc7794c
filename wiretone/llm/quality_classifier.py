"""Document quality classifier: a support vector machine over naive Bayes features (NBSVM).

Following Wang and Manning (2012), each n-gram indicator is scaled by its log-count ratio between
good and bad documents. A linear model with hinge loss is fitted to these vectors by dual coordinate
descent (Hsieh et al., 2008). A sigmoid fitted to cross-validated margins (Platt, 1999) converts
margins to probabilities.

Feature hashing gives the model a fixed size with no out-of-vocabulary words. It is trained on a
bounded sample of the labelled rows and then broadcast to score every row without a shuffle.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wiretone.llm.arrays import (
    from_values,
    offsets_to_segment_ids,
    sliced_udf,
    sorted_unique,
    to_values,
)
from wiretone.llm.labels import join_quality_labels
from wiretone.llm.rows import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    text_or_empty,
    join_on_doc_key,
)
from wiretone.llm.words import (
    PRESERVE_CASE_TABLE,
    ngram_hashes,
    ngram_starts,
    tokenize_and_hash,
)
from wiretone.sources.tables import create_table_from_rows
from wiretone.workspace import checkpoint_to_parquet

FEATURE_BITS = 20
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 32 << 20

_N_FEATURES = 1 << FEATURE_BITS
_MODEL_SCHEMA = "ratios binary, weights binary, intercept double"
_FOLDS = 3
_MAX_EPOCHS = 50
_TOLERANCE = 0.1

# Translation table that maps a word to its shape: uppercase, other letters, digits, punctuation.
_SHAPES = re.sub(
    rb"[a-z\x80-\xFF]",
    b"a",
    re.sub(rb"[A-Z]", b"A", re.sub(rb"[0-9]", b"0", PRESERVE_CASE_TABLE)),
)


class QualityModel(NamedTuple):
    """The log-count ratio and weight of each hashed n-gram, plus the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        """Return the decision value for each row of feature indices."""
        dot_products = [
            self.weights[row] @ _l2_normalize_row(self.ratios, row) for row in rows
        ]
        return np.array(dot_products, np.float64) + self.intercept

    def scores(self, indicators: pa.Array) -> np.ndarray:
        """Return the probability of the good class for each list from `ngram_indicators`."""
        return _sigmoid(self.margins(_split_feature_rows(indicators)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    cost: float = 1.0,
) -> QualityModel:
    """Train a model on the full texts of a random sample of the labelled documents.

    The sample has at most `max_rows` documents and `max_bytes` of text, and is deterministic given
    their ids and texts. Duplicate rows count once. If either class has too few examples, the model
    predicts a constant: the smoothed fraction of good documents, or 0.5 if there are no labels.
    """
    n_bytes = F.octet_length(text_or_empty()).alias("n_bytes")
    labelled = join_quality_labels(
        docs.select(*doc_key_columns(), n_bytes), labels
    ).distinct()
    sort_keys = [F.xxhash64(*DOC_KEY_COLUMNS), *DOC_KEY_COLUMNS]
    candidates = (
        labelled.filter(F.col("n_bytes") <= max_bytes)
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    # An unpartitioned window is safe here: it processes at most `max_rows` narrow rows.
    cumulative_window = Window.orderBy(*sort_keys)
    numbered = candidates.withColumns(
        {
            "draw": F.row_number().over(cumulative_window),
            "n_bytes": F.sum("n_bytes").over(cumulative_window),
        }
    )
    sample = checkpoint_to_parquet(
        numbered.filter(F.col("n_bytes") <= max_bytes), "training-sample"
    )

    indicators = sliced_udf(ngram_indicators, "array<int>")(text_or_empty("row.text"))
    examples = join_on_doc_key(
        docs.select("doc_id", "text"), sample, "inner"
    ).dropDuplicates(["draw"])
    table = examples.select("draw", "is_good", indicators.alias("ngrams")).toArrow()
    # The rows are zero-copy views, so the table itself is never sorted or copied.
    rows = [
        row for chunk in table["ngrams"].chunks for row in _split_feature_rows(chunk)
    ]
    sample_order = np.argsort(table["draw"].to_numpy())
    return fit(
        [rows[i] for i in sample_order], table["is_good"].to_numpy()[sample_order], cost
    )


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its full text is good.

    The score depends only on the text. A null or empty text has no n-grams and is scored by the
    intercept alone. Every row is scored, regardless of its id. Other columns are ignored; empty
    input gives empty output.
    Long texts are never truncated; each must fit in one task's memory with its working arrays.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            QualityModel(*broadcast_model.value).scores(ngram_indicators(texts))
        )

    return docs.select(
        "doc_id", sliced_udf(score_texts, "double")(text_or_empty()).alias("score")
    )


def save_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write a model to a new single-row Parquet table, with its vectors packed as float32."""
    packed_vectors = (
        vector.astype("<f4").tobytes() for vector in (model.ratios, model.weights)
    )
    create_table_from_rows(
        spark, _MODEL_SCHEMA, [(*packed_vectors, model.intercept)]
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a saved model for scoring. Raise `ValueError` if its feature count does not match."""
    *packed_vectors, intercept = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    ratios, weights = (np.frombuffer(vector, "<f4") for vector in packed_vectors)
    if not len(ratios) == len(weights) == _N_FEATURES:
        raise ValueError(f"{path} holds no model of {_N_FEATURES} features.")
    return QualityModel(ratios, weights, intercept)


def ngram_indicators(texts: pa.Array) -> pa.Array:
    """Return the sorted, distinct feature indices of each text's hashed n-grams.

    Features are case-sensitive word unigrams and bigrams, plus word-shape n-grams up to trigrams.
    A word that repeats the previous word gets a special shape.
    """
    words = tokenize_and_hash(texts, PRESERVE_CASE_TABLE)
    shapes = tokenize_and_hash(texts, _SHAPES)
    doc_indices = offsets_to_segment_ids(words.offsets)
    shape_hashes = ~shapes.hashes
    shape_hashes[1:][
        (words.hashes[1:] == words.hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ] = (1 << 62)

    keys = []
    for hashes, max_n in ((words.hashes, 2), (shape_hashes, 3)):
        for n in range(1, max_n + 1):
            starts = ngram_starts(doc_indices, n)
            feature_indices = (
                ngram_hashes(hashes, n)[starts] >> (64 - FEATURE_BITS)
            ).view(np.int64)
            keys.append(doc_indices[starts] << FEATURE_BITS | feature_indices)
    keys = sorted_unique(np.concatenate(keys))
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return from_values((keys & (_N_FEATURES - 1)).astype(np.int32), offsets)


def fit(rows: list[np.ndarray], is_good: np.ndarray, cost: float = 1.0) -> QualityModel:
    """Fit a model to rows of `ngram_indicators`. A higher `cost` (SVM C) penalizes errors more."""
    n_good = int(is_good.sum())
    n_bad = int((~is_good).sum())
    if min(n_good, n_bad) < _FOLDS:
        zeros = np.zeros(_N_FEATURES, np.float32)
        return QualityModel(zeros, zeros, float(np.log((n_good + 1) / (n_bad + 1))))

    margins = np.zeros(len(rows))
    indices_by_class = np.argsort(is_good, kind="stable")
    for fold in range(_FOLDS):
        holdout_indices = indices_by_class[fold::_FOLDS]
        train_indices = np.setdiff1d(indices_by_class, holdout_indices)
        fold_model = _fit_linear_svm(
            [rows[i] for i in train_indices], is_good[train_indices], cost
        )
        margins[holdout_indices] = fold_model.margins(
            [rows[i] for i in holdout_indices]
        )
    slope, bias = _fit_sigmoid(margins, is_good)
    ratios, weights, intercept = _fit_linear_svm(rows, is_good, cost)
    return QualityModel(ratios, weights * slope, intercept * slope + bias)


def log_count_ratios(rows: list[np.ndarray], is_good: np.ndarray) -> np.ndarray:
    """Return the log ratio of each n-gram's relative frequency in good rows to that in bad rows.

    Both frequencies get the same additive smoothing, equal to one count in the minority class, so
    unseen n-grams get zero and rare ones are not biased towards the minority class.
    """
    counts = np.zeros((2, _N_FEATURES), np.float32)
    for row, label in zip(rows, is_good):
        counts[int(label), row] += 1
    class_sizes = np.bincount(is_good, minlength=2).astype(np.float32)[:, None]
    bad_freqs, good_freqs = counts / class_sizes + 1 / class_sizes.min()
    return np.log(good_freqs / bad_freqs)


def _fit_linear_svm(
    rows: list[np.ndarray], is_good: np.ndarray, cost: float
) -> QualityModel:
    """Fit a linear SVM by dual coordinate descent, with a constant feature for the intercept."""
    ratios = log_count_ratios(rows, is_good)
    signs = np.where(is_good, 1.0, -1.0).tolist()
    duals = [0.0] * len(rows)
    weights = np.zeros(_N_FEATURES, np.float32)
    intercept = 0.0
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            row = rows[i]
            vector = _l2_normalize_row(ratios, rows[i])
            sign = signs[i]
            gradient = sign * (float(weights.take(row) @ vector) + intercept) - 1
            dual = min(
                max(duals[i] - gradient / (float(vector @ vector) + 1), 0.0), cost
            )
            if step := (dual - duals[i]) * sign:
                weights[row] += step * vector
                intercept, duals[i] = intercept + step, dual
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return QualityModel(ratios, weights, intercept)


def _fit_sigmoid(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias that map margins to log odds (Platt scaling) by Newton's method."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(design_matrix @ params)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + 1e-3 * np.eye(2)
        params -= np.linalg.solve(hessian, design_matrix.T @ (probs - targets))
    return float(params[0]), float(params[1])


def _split_feature_rows(indicators: pa.Array) -> list[np.ndarray]:
    feature_indices, offsets = to_values(indicators)
    return np.split(feature_indices, offsets[1:])[:-1]


def _l2_normalize_row(ratios: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Return a row's feature vector at unit norm, so that text length does not bias the margin."""
    values = ratios.take(row)
    return values / (np.sqrt(values @ values) or 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
