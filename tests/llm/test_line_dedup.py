import random

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from wiretone.llm import queries
from wiretone.llm.line_dedup import dedup_lines, drop_repeated_lines


def test_overlapping_windows_merge_into_spans(docs):
    rows = [
        (2, "x\na\n b \n\nc\r\nd\ny\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb"),
        (4, "r\nr\nr\nr\nr"),
    ]
    assert collect_sorted_rows(dedup_lines(docs(rows))) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny", 10, 8, [{"start": 1, "end": 6}, {"start": 7, "end": 10}]),
        (3, "a\nb", 2, 0, []),
        (4, "r", 5, 4, [{"start": 1, "end": 5}]),
    ]


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force(docs, odd_rows, window):
    rng = random.Random(0)
    lines = ["", " ", "a", "a ", "b", "c", "d", "e", "f", "g"]
    random_rows = [
        (200 + n, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for n in range(200)
    ]
    rows = odd_rows + random_rows
    result = dedup_lines(docs(rows), window).drop("removed")
    assert_rows_equal(result, brute_force.dedup_lines(rows, window))


def test_filter_preserves_schema_and_drops_emptied_documents(cluttered):
    rows = [(1, "a\nb\nc", 5), (2, "a\nb\nc\n", 6), (3, "a\nb\nc\nnew", 9)]
    rows += [(4, None, 7), (5, "", 0)]
    documents = cluttered("doc_id long, text string, n_chars long", rows)
    deduplicated_df = drop_repeated_lines(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "n_chars"),
        [(1, "a\nb\nc", 5), (3, "new", 3), (4, None, 7), (5, "", 0)],
    )


def test_empty_table(docs):
    assert dedup_lines(docs([])).isEmpty()


def test_job_matches_brute_force_without_python_udfs(
    spark, sample_dir, sample_rows, capsys
):
    result = queries.deduplicated_lines(spark, sample_dir)
    expected = brute_force.dedup_lines(sample_rows("documents", "doc_id", "text"))
    assert any(n_removed for *_, n_removed in expected)
    assert_rows_equal(result.drop("removed"), expected)
    result.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
