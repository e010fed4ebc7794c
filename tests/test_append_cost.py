"""Tests for how often a load scans the archive lines table, using synthetic data."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.costs import measure_cost
from tests.samples import story
from wiretone.operators.records import archive_fields, filter_complete_articles
from wiretone.queries.archive import append_articles
from wiretone.sources.archive import LineArchive
from wiretone.sources.tables import SCHEMAS, table_path

LINES_SCHEMA = SCHEMAS["archive_lines"]


def test_two_appends_scan_lines_once(spark, table, tmp_path):
    body = "oil\n" * 199 + "end"
    folder = str(tmp_path)
    lines = [("a", *line) for line in enumerate((story("up", body) * 50).split("\n"))]
    table(LINES_SCHEMA, *lines).write.parquet(table_path(folder, "archive_lines"))
    existing_df = table(SCHEMAS["news_articles"], (1, None, None, "up", body))
    existing_df.write.parquet(table_path(folder, "news_articles"))

    cost = measure_cost(
        spark,
        lambda: assert_rows_equal(append_articles(spark, folder), [("up", body, 101)]),
    )
    assert 1 <= cost["rows_read"] / len(lines) < 1.2


def test_materialized_articles_are_read_without_shuffle(table, capsys):
    archive = LineArchive(
        table(LINES_SCHEMA, *(("a", n, story("up")) for n in range(3)))
    )
    filter_complete_articles(archive_fields(archive, stored=True)).select(
        "title", "body"
    ).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan


@pytest.mark.parametrize("block_bits", [1, 12])
def test_materialized_records_match_lazy_records_on_edge_cases(table, block_bits):
    texts = [
        "preamble",
        story("a") + story("b"),
        None,
        None,
        "",
        "<STORY",
        "é\r",
        "x<STORY",
    ]
    lines_df = table(
        LINES_SCHEMA,
        *(("odd", n, text) for n, text in enumerate(texts, -2)),
        *[("repeated", 5, story("c"))] * 2,
        ("no record", 1, "litter"),
        ("unnumbered", None, story("d") * 2),
        ("unnumbered", 2**40, "before" + story("e")),
        (None, 1, story("f") * 2),
    )
    archive = LineArchive(lines_df, block_bits=block_bits)
    record_col = F.col("record")
    expected = collect_sorted_rows(archive.records(text=record_col))
    assert {name for name, *_ in expected} == {"odd", "repeated", "unnumbered"}
    assert_rows_equal(archive.stored_records(text=record_col), expected)


def test_empty_archive_materializes_no_records(table):
    assert_rows_equal(archive_fields(LineArchive(table(LINES_SCHEMA)), stored=True), [])
