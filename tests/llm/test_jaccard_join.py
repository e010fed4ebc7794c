import random

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import random_text
from wiretone.llm import incidence, jaccard_join, queries
from wiretone.llm.arrays import lengths_to_offsets
from wiretone.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    count_overlaps,
)
from wiretone.sources.tables import table_path


def generate_near_duplicates(seed, n_clusters, vocabulary):
    """Generate clusters of texts by repeatedly applying a small edit to an earlier member."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(n_clusters):
        members = [
            random_text(seed + cluster_id, rng.randrange(1, 150), vocabulary).split()
        ]
        for _ in range(rng.choice([0, 1, 3, 10, 60])):
            words = list(rng.choice(members))
            pos = rng.randrange(len(words) + 1)
            inserted = [f"w{rng.randrange(vocabulary)}"] * rng.randrange(3)
            words[pos : pos + rng.randrange(3)] = inserted
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return list(enumerate(texts, 1000))


def test_threshold_is_inclusive_and_components_are_transitive(docs):
    words = [f"w{n}" for n in range(12)]
    rows = [(n, " ".join(words[:n])) for n in (11, 10, 9, 8)] + [
        (20, " ".join(words[:8]).upper())
    ]
    assert_rows_equal(
        jaccard_components(docs(rows), 1, 0.9),
        [(11, 11, 9, 1), (10, 10, 9, 2), (9, 9, 9, 1), (8, 8, 8, 1), (20, 8, 8, 1)],
    )


def test_edge_cases_match_brute_force(docs, odd_rows):
    rows = (
        odd_rows
        + generate_near_duplicates(0, 20, 5000)
        + [(None, "no ids"), (None, "No  IDS")]
    )
    assert_rows_equal(
        jaccard_components(docs(rows)), brute_force.jaccard_components(rows, 5, 0.8)
    )


@pytest.mark.parametrize("size, threshold, vocabulary", [(3, 0.9, 8), (1, 0.5, 200)])
def test_small_blocks_and_common_shingles(
    docs, monkeypatch, size, threshold, vocabulary
):
    monkeypatch.setattr(incidence, "ROW_BLOCK_BYTES", 4000)
    monkeypatch.setattr(incidence, "TEXT_BYTES_PER_COLUMN_BLOCK", 5000)
    monkeypatch.setattr(jaccard_join, "BAND_ROWS", 24)
    rows = generate_near_duplicates(1, 40, vocabulary)
    expected = brute_force.jaccard_components(rows, size, threshold)
    assert_rows_equal(jaccard_components(docs(rows), size, threshold), expected)
    deduped_df = drop_near_duplicates(docs(rows), size, threshold)
    assert_rows_equal(
        deduped_df.select("doc_id"), {(component,) for _, _, component, _ in expected}
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Reduce the band size and record the input row count of each tiled matrix multiplication."""
    monkeypatch.setattr(jaccard_join, "BAND_ROWS", 32)
    original_multiply = jaccard_join._multiply
    row_counts = []

    def multiply_spy(df, *args):
        row_counts.append(df.count())
        return original_multiply(df, *args)

    monkeypatch.setattr(jaccard_join, "_multiply", multiply_spy)
    return row_counts


def test_job_scales_linearly_for_near_duplicate_cluster(
    spark, docs, tmp_path, tile_rows
):
    rows = [(n, f"{random_text(0, 100)} {random_text(n, 2)}") for n in range(1, 2000)]
    docs(rows).write.parquet(table_path(tmp_path, "documents"))
    assert_rows_equal(
        queries.similar_documents(spark, str(tmp_path)), [(n, 100, 1) for n, _ in rows]
    )
    assert sum(tile_rows) < 2 * len(rows)


def test_components_scale_linearly_for_large_cluster(docs, tile_rows):
    # Each variant matches only the original, and the last two rows match only each other.
    original = random_text(0, 104)
    outlier = f"{random_text(0, 104)} {random_text(1, 30)}"
    variants = [(n, f"{original} {random_text(n, 20)}") for n in range(2, 1000)]
    rows = [*variants, (1000, original), (1001, outlier), (1002, f"{outlier} more")]
    components_df = jaccard_components(docs(rows), count_links=False).drop("n_shingles")
    assert_rows_equal(components_df, [(n, 2 if n <= 1000 else 1001) for n, _ in rows])
    assert sum(tile_rows) < 3 * len(rows)


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    matrix = rng.random((90, 6000)) < rng.choice([0.02, 0.6], 6000)
    is_left = np.arange(90) % 3 == 0
    shingles = np.nonzero(matrix)[1]
    offsets = lengths_to_offsets(matrix.sum(axis=1))
    expected = matrix[is_left].astype(int) @ matrix[~is_left].T
    assert (count_overlaps(shingles, offsets, is_left, ~is_left) == expected).all()


def test_deduplication_keeps_one_row_per_cluster(docs):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    expected = [(3, text), (4, other_text), (7, ""), (8, None), (8, None)]
    docs_df = docs([*expected, (5, f"{text} more"), (None, text), (4, other_text)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_empty_table(docs):
    assert jaccard_components(docs([])).isEmpty()


def test_job_and_link_counts_match_brute_force(spark, docs, sample_dir, sample_rows):
    rows = sample_rows("documents", "doc_id", "text")
    expected = brute_force.jaccard_components(rows, 3, 0.9)
    assert_rows_equal(
        queries.similar_documents(spark, sample_dir), [row[:3] for row in expected]
    )
    assert_rows_equal(jaccard_components(docs(rows), 3, 0.9), expected)
