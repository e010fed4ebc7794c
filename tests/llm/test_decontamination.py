import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import random_text
from wiretone.llm import decontamination, queries
from wiretone.llm.decontamination import drop_contaminated, find_contamination, winnow

ITEMS_SCHEMA = "item_id long, text string"


def test_matches_full_windows_and_short_items(docs, cluttered):
    items_df = cluttered(
        ITEMS_SCHEMA, [(10, "a b c d e f g h i j k l"), (9, "Short, item!")]
    )
    texts = ["x A-B c d e f g h i j k y short item", "a b c d e f g h i x k l", "short"]
    rows = list(enumerate(texts, 1))
    assert collect_sorted_rows(find_contamination(docs(rows), items_df)) == [
        (1, 15, 13, [9, 10], [{"start": 1, "end": 12}, {"start": 13, "end": 15}]),
        (2, 12, 0, [], []),
        (3, 1, 0, [], []),
    ]
    clean_df = drop_contaminated(
        docs([*rows, (4, None), (None, "short item")]), items_df
    )
    assert clean_df.dtypes == docs([]).dtypes
    assert_rows_equal(clean_df.select("doc_id"), [(2,), (3,), (4,)])


@pytest.mark.parametrize("window, gram", [(10, 5), (6, 1)])
def test_contamination_matches_brute_force(docs, cluttered, odd_rows, window, gram):
    # A tiny vocabulary produces many n-gram hash ties and partial matches.
    rows = odd_rows + [
        (200 + n, random_text(n, 3 * n, vocabulary=3)) for n in range(80)
    ]
    items = [(n, random_text(500 + n, 6 + n, vocabulary=3)) for n in range(25)]
    items += [items[3], (None, "spam " * 12), (30, None), (31, "?!")]
    items += [(32, "東京"), (32, random_text(5, 30))]
    result_df = find_contamination(
        docs(rows), cluttered(ITEMS_SCHEMA, items), window, gram
    )
    positions = F.flatten(
        F.transform("spans", lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    expected = brute_force.contamination(rows, items, window)
    assert_rows_equal(
        result_df.select("doc_id", "n_words", positions, "item_ids"), expected
    )


@pytest.mark.parametrize("n_shared", [8, 10])
def test_common_phrase_does_not_cause_join_explosion(
    docs, table, monkeypatch, n_shared
):
    original_join = decontamination.broadcast_or_salted_join
    row_counts = []

    def join_spy(*args):
        row_counts.append((joined_df := original_join(*args)).count())
        return joined_df

    monkeypatch.setattr(decontamination, "broadcast_or_salted_join", join_spy)
    phrase = " ".join(
        "which of the following is the most likely cause here".split()[:n_shared]
    )
    rows, items = (
        [(n, f"{f'{side}{n} ' * 6}{phrase}{f' {n}{side}' * 6}") for n in range(4000)]
        for side in ("doc", "item")
    )
    result_df = find_contamination(
        docs([*rows, (-1, items[7][1])]), table(ITEMS_SCHEMA, *items)
    )
    hit_counts = (10, len(items)) if n_shared == 10 else (0, 0)
    expected = [
        *((n, *hit_counts) for n, _ in rows),
        (-1, n_shared + 12, hit_counts[1] or 1),
    ]
    assert_rows_equal(result_df.select("doc_id", "n_hit", F.size("item_ids")), expected)
    assert max(row_counts) <= 3 * (len(rows) + len(items))


def test_winnowing_covers_every_window_at_expected_density():
    hashes = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    positions, _ = winnow(hashes, np.zeros(len(hashes), int), 10, 5)
    assert np.diff(positions).max() == 6
    assert len(positions) / len(hashes) == pytest.approx(2 / 7, abs=0.01)


def test_empty_tables(docs, table):
    assert find_contamination(docs([]), table(ITEMS_SCHEMA, (1, "a"))).isEmpty()
    assert collect_sorted_rows(
        find_contamination(docs([(1, "a b")]), table(ITEMS_SCHEMA))
    ) == [(1, 2, 0, [], [])]


def test_job_matches_brute_force(spark, sample_dir, sample_rows):
    rows = sample_rows("documents", "doc_id", "text")
    items = sample_rows("benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, positions, item_ids in brute_force.contamination(rows, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, n_words, len(positions), len(item_ids), digest, bool(positions))
        )
    assert any(contaminated for *_, contaminated in expected)
    assert_rows_equal(queries.benchmark_overlap(spark, sample_dir), expected)
