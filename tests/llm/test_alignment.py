import hashlib
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from wiretone.llm import alignment, queries
from wiretone.llm.alignment import (
    align_tokens,
    count_links,
    galloping_searchsorted,
    compute_link_support,
)
from wiretone.llm.spelling import split_at_spaces
from wiretone.llm.tokenizing import tokenizer_path
from wiretone.sources.tables import table_path

# Synthetic fragments that exercise edge cases at word boundaries.
TEXT_FRAGMENTS = [
    *"    \n\r\t;)}aé東🙂 ",
    "\r\n",
    "the",
    "'s",
    "12",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def files():
    return tokenizer_path(queries.TOKENIZER), tokenizer_path(queries.PIECES)


@pytest.fixture(scope="module")
def tokens(files):
    return brute_force.make_dual_tokenizer(
        files[0], tokenizer_path(queries.RANKS), files[1]
    )


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def expected_alignment(a, b):
    groups, overlaps = brute_force.align_token_groups(a, b)
    return (
        *map(len, (a, b, groups)),
        *([token_id for token_id, _ in side] for side in (a, b)),
        *(list(accumulate(len(group[side]) for group in groups)) for side in (0, 1)),
        *([span[bound] for span in overlaps] for bound in (0, 1)),
        format_groups(groups),
        [a_ids[-1] * 2**32 + b_ids[-1] for a_ids, b_ids in groups],
    )


@pytest.mark.parametrize(
    "n_needles, n_places", [(0, 0), (1, 1), (5, 9000), (33, 40), (900, 1000)]
)
def test_galloping_search_matches_binary_search(n_needles, n_places):
    rng = np.random.default_rng(n_needles)
    haystack = np.cumsum(rng.integers(1, 5, n_places))
    needles = np.sort(rng.permutation(haystack.max(initial=0))[:n_needles]) + 1
    assert np.array_equal(
        galloping_searchsorted(needles, haystack), np.searchsorted(haystack, needles)
    )


@pytest.mark.parametrize("order", [1, -1])
def test_edge_cases_match_reference_tokenizers_in_both_orders(
    docs, odd_rows, files, tokens, order
):
    rng = random.Random(order)
    rows = [
        (200 + n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 25))) for n in range(600)
    ]
    rows += [(900, "mark ▁of a space"), (901, "▁")]
    # The long text exceeds the slice size, but uses words that encode to few tokens.
    long_text = " ".join(
        rng.choices(["responsibility", "telecommunications"], k=70_000)
    )
    rows += [
        (doc_id, long_text if doc_id == 100 else text) for doc_id, text in odd_rows
    ]
    expected = [
        (doc_id, *expected_alignment(*tokens(text)[::order])) for doc_id, text in rows
    ]
    assert {np.sign(n_a - n_b) for _, n_a, n_b, *_ in expected} == {-1, 0, 1}
    assert_rows_equal(align_tokens(docs(rows), *files[::order]), expected)


@pytest.mark.parametrize(
    "text, pieces",
    [
        ("one two three four", ["one two", " three", " four"]),
        ("unbreakable  word\n x ", ["unbreakable", "  word\n x "]),
        ("東東東 éé é", ["東東東", " éé", " é"]),
    ],
)
def test_splits_at_first_space_after_word(text, pieces):
    assert split_at_spaces(pa.array(["before", text])[1:], 4).to_pylist() == pieces


@pytest.mark.parametrize("order, size", [(1, 7), (-1, 64)])
def test_chunked_texts_match_reference_tokenizers(
    docs, files, tokens, monkeypatch, order, size
):
    monkeypatch.setattr(alignment, "_SLICE_BYTES", size)
    rng = random.Random(size)
    rows = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=n * n % 200))) for n in range(60)]
    rows += [
        (None, "word " * 40),
        (61, "x" * 300),
        (62, "sound words " * 20 + "▁ at the end"),
    ]
    expected = [
        (doc_id, *expected_alignment(*tokens(text)[::order])) for doc_id, text in rows
    ]
    assert expected[-1][1:4] == (0, 0, 0)
    assert_rows_equal(align_tokens(docs(rows), *files[::order]), expected)


def test_counts_links_and_marks_all_ties_as_best(table):
    def pack_link(a_id, b_id):
        return a_id * 2**32 + b_id

    rows = [
        (1, [pack_link(1, 7), pack_link(1, 7), pack_link(2, 7)]),
        (2, [pack_link(2, 7), pack_link(3, 7), pack_link(3, 8)]),
    ]
    aligned_df = table("doc_id long, links array<long>", *rows, (3, []))
    counts_df = count_links(aligned_df)
    assert collect_sorted_rows(counts_df) == [
        (1, 7, 2, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
        (3, 8, 1, True),
    ]
    with_unseen_df = aligned_df.union(
        table("doc_id long, links array<long>", (4, [pack_link(9, 9)]))
    )
    support_df = with_unseen_df.select(
        "doc_id", compute_link_support("links", counts_df).alias("support")
    )
    expected = [(1, 3, 6), (2, 2, 4), (3, 0, 0), (4, 0, 0)]
    assert collect_sorted_rows(support_df.select("doc_id", "support.*")) == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (None, ""), (2, "▁")]])
def test_job_handles_input_without_tokens(spark, docs, tmp_path, rows):
    docs(rows).write.parquet(table_path(tmp_path, "documents"))
    expected = [(doc_id, *[0] * 6, "") for doc_id, _ in rows]
    assert_rows_equal(queries.token_alignment(spark, str(tmp_path)), expected)


def test_job_matches_brute_force(spark, sample_dir, sample_rows, tokens):
    groups_by_doc = {
        doc_id: brute_force.align_token_groups(*tokens(text))[0]
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    counts = Counter(
        (a[-1], b[-1]) for groups in groups_by_doc.values() for a, b in groups
    )
    max_counts = {b_id: n for (_, b_id), n in reversed(counts.most_common())}
    expected = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            *[len(groups)] * 2,
            sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(counts[a[-1], b[-1]] for a, b in groups),
            (
                hashlib.sha256(format_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for doc_id, groups in groups_by_doc.items()
    ]
    result_df = queries.token_alignment(spark, sample_dir)
    assert (
        result_df.columns[1:]
        == "n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert_rows_equal(result_df, expected)
