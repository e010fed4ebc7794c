from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import CLASHING_COLUMNS, edge_case_documents


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads the given columns of a sample table as tuples."""

    def read_rows(name, *columns):
        arrow_table = pq.read_table(
            Path(sample_dir) / f"{name}.parquet", columns=list(columns)
        )
        return [tuple(row.values()) for row in arrow_table.to_pylist()]

    return read_rows


@pytest.fixture(scope="session")
def cluttered(table):
    """Like `table`, but add extra columns whose names collide with those the operators create."""

    def create_df(schema, rows):
        existing = {field.split()[0] for field in schema.split(",")}
        extra_fields = [
            f"`{name}` string" for name in CLASHING_COLUMNS if name not in existing
        ]
        padded_rows = [(*row, *["extra"] * len(extra_fields)) for row in rows]
        return table(", ".join([schema, *extra_fields]), *padded_rows)

    return create_df


@pytest.fixture(scope="session")
def docs(cluttered):
    """Return a factory that creates a documents DataFrame from (doc_id, text) pairs."""
    return lambda rows: cluttered("doc_id long, text string", rows)


@pytest.fixture(scope="session")
def odd_rows():
    return edge_case_documents()
