"""Tests for word centrality when the graph's edges span multiple shards."""

from itertools import pairwise

import numpy as np

from tests.compare import collect_sorted_rows
from tests.costs import measure_cost, generate_articles
from wiretone.operators import link_tiles, word_graphs
from wiretone.operators.word_graphs import word_centrality


def test_centrality_is_exact_without_reading_one_row_per_edge_per_iteration(
    spark, table, monkeypatch
):
    monkeypatch.setattr(link_tiles, "_LINKS_PER_SHARD", 60_000)
    original_solver = word_graphs.conjugate_gradient
    term_counts = []

    def spy_solver(system, multiply, tolerance):
        term_counts.append(multiply(system.selectExpr("*", "1D AS value")).count())
        return original_solver(system, multiply, tolerance)

    monkeypatch.setattr(word_graphs, "conjugate_gradient", spy_solver)
    articles_df = generate_articles(table, 1000, 150)
    actual = []
    cost = measure_cost(
        spark,
        lambda: actual.extend(
            collect_sorted_rows(word_centrality(articles_df, "body"))
        ),
    )

    word_index = {row[0]: n for n, row in enumerate(actual)}
    weights = np.zeros((500, 500))
    for _, _, body in collect_sorted_rows(articles_df):
        for src, dst in pairwise(map(word_index.get, body.split())):
            weights[[src, dst], [dst, src]] += src != dst
    expected = np.linalg.solve(
        np.eye(500) - 0.85 * weights / weights.sum(axis=0), [0.15] * 500
    )
    assert [row[1] for row in actual] == list(np.count_nonzero(weights, axis=0))
    np.testing.assert_allclose([row[2] for row in actual], expected, rtol=1e-6)
    assert term_counts == [2 * len(actual)]
    assert 0 < cost["rows_read"] < 3 * np.count_nonzero(weights)
