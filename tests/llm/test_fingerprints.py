import re

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import random_text
from wiretone.llm.fingerprints import MinHash, to_hex


def estimate_similarities(table, minhash, pairs):
    df = table(
        "n int, one string, other string", *((n, *pair) for n, pair in enumerate(pairs))
    )
    hashed_df = minhash.with_fingerprint(
        minhash.with_fingerprint(df, "one", "a"), "other", "b"
    )
    estimates = dict(
        collect_sorted_rows(hashed_df.select("n", minhash.likeness("a", "b")))
    )
    return np.array([estimates[n] for n in range(len(pairs))])


@pytest.mark.parametrize("settings", [(5, 256, 4), (2, 64, 1), (1, 128, 16)])
def test_edge_cases_match_brute_force(docs, odd_rows, settings):
    rows = odd_rows + [(200 + n, random_text(n, n * n)) for n in range(2, 20)]
    docs_df = docs(rows)
    result_df = MinHash(*settings).with_fingerprint(docs_df)
    assert result_df.dtypes == [*docs_df.dtypes, ("fingerprint", "array<bigint>")]
    expected = [
        (doc_id, brute_force.compute_fingerprint(text, *settings))
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", to_hex("fingerprint")), expected)


@pytest.mark.parametrize("bits", [1, 4])
def test_similarity_estimate_is_unbiased_for_short_and_long_texts(table, bits):
    cases = [(n, overlap) for n in (12, 40, 1000) for overlap in (0.6, 0.9)]
    pairs = []
    for n_words, overlap in cases:
        for seed in range(1, 151):
            words = random_text(seed, n_words).split()
            edited = (
                words[: int(overlap * n_words)]
                + random_text(seed + 500, n_words).split()
            )
            pairs.append((" ".join(words), " ".join(edited[:n_words])))
    shingle_sets = [[brute_force.get_shingles(text) for text in pair] for pair in pairs]
    exact_jaccard = np.array([len(a & b) / len(a | b) for a, b in shingle_sets])
    errors = (
        estimate_similarities(table, MinHash(bits=bits), pairs) - exact_jaccard
    ).reshape(len(cases), -1)
    assert np.abs(errors.mean(axis=1)).max() < 0.015
    # Standard error assuming independent bins. Bin collisions increase it for small shingle sets.
    binomial_std = 0.5 / 256**0.5 / (1 - 0.5**bits)
    assert errors[-2:].std(axis=1).max() < 1.1 * binomial_std
    assert errors.std(axis=1).max() < 1.4 * binomial_std


def test_similarity_is_one_for_equal_texts_and_near_zero_for_unrelated(table):
    equal = [
        (None, ""),
        (" \n", ""),
        ("One  TWO\tÉ", "one two é"),
        (random_text(1, 500),) * 2,
    ]
    unrelated = [(f"w{n}", f"x{n}") for n in range(200)] + [("", "a"), ("a b", "b a")]
    estimates = estimate_similarities(table, MinHash(), equal + unrelated)
    assert (estimates[: len(equal)] == 1).all()
    assert 0 == estimates[len(equal) :].min() < estimates[len(equal) :].max() < 0.07


def test_avoids_python_udfs_and_shuffles_and_handles_empty_and_null_input(
    docs, table, capsys
):
    result_df = MinHash().with_fingerprint(docs([(1, "a")]), name="score")
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    assert result_df.columns == docs([]).columns and len(result_df.first().score) == 16
    assert MinHash().with_fingerprint(docs([])).isEmpty()
    null_df = table("a array<long>, b array<long>", (None, [0] * 16))
    assert_rows_equal(null_df.select(MinHash().likeness("a", "b")), [(None,)])


@pytest.mark.parametrize(
    "settings", [(0, 256, 4), (5, 100, 4), (5, 32, 4), (5, 256, 3)]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(*settings)
