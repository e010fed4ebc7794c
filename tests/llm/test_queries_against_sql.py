"""Check that each corpus job with a reference SQL query returns the same rows as that query."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, connect
from tests.llm.samples import EDGE_CASE_TEXTS
from wiretone.llm import queries

# These URLs are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "https://example.com",
    "https://notexample.com/en/a",
    "HTTPS://WWW.Example.COM/en/a?b#c",
    "https://deep.www.example.com/EN/",
    "ftp://a.net/es/?next=https://example.com/en/",
    "https://a.net:8080/fr/",
]
EDGE_CASE_VALUES = {
    "documents": ("doc_id", "text", EDGE_CASE_TEXTS * 2),
    "benchmark": ("item_id", "text", EDGE_CASE_TEXTS),
    "pages": ("page_id", "url", EDGE_CASE_URLS),
}
SQL_STATEMENT_NAMES = [name for name in vars(queries) if name.endswith("_SQL")]


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    """Return a directory of the sample tables with edge-case rows appended under new IDs."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, (key, column, values) in EDGE_CASE_VALUES.items():
        sample_table = pq.read_table(Path(sample_dir) / f"{name}.parquet")
        ids = pa.array(range(-len(values), 0)).cast(sample_table[key].type)
        edge_case_table = pa.table(
            {key: ids, column: pa.array(values, sample_table[column].type)}
        )
        combined_table = pa.concat_tables(
            [sample_table, edge_case_table], promote_options="default"
        )
        pq.write_table(combined_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", SQL_STATEMENT_NAMES)
def test_job_matches_reference_sql(spark, corpus_dir, name):
    job = getattr(queries, name.removesuffix("_SQL").lower())
    with connect(corpus_dir, EDGE_CASE_VALUES) as connection:
        assert_matches_sql(job(spark, corpus_dir), connection, getattr(queries, name))
