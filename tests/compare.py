"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import math
from pathlib import Path

import duckdb

from wiretone.sources.tables import SCHEMAS, table_path


def connect(data_dir, tables=SCHEMAS):
    """Return a DuckDB connection with a view for each of the given tables in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted_rows(df):
    """Collect a Spark DataFrame as a sorted list of tuples, with timestamps in UTC."""
    return _sort_rows(_to_tuples(df.toArrow()))


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has exactly the expected rows, within floating-point tolerance."""
    _assert_equal(collect_sorted_rows(df), _sort_rows(map(tuple, expected)))


def assert_matches_sql(df, connection, query):
    """Assert that the DataFrame has the same columns, types and rows as a SQL query's result."""
    actual = df.toArrow()
    expected = connection.sql(query).to_arrow_table()
    assert len(
        expected
    ), "The statement returns no rows, so the comparison would prove nothing."
    assert _schema_signature(actual) == _schema_signature(expected)
    _assert_equal(_sort_rows(_to_tuples(actual)), _sort_rows(_to_tuples(expected)))


def _schema_signature(table):
    def normalize_type(dtype):
        return (
            [normalize_type(dtype.value_type)]
            if hasattr(dtype, "value_type")
            else str(dtype)
        )

    return [(column.name, normalize_type(column.type)) for column in table.schema]


def _to_tuples(table):
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_rows(rows):
    def sort_key(row):
        return [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _assert_equal(actual, expected):
    for row, expected_row in zip(actual, expected):
        is_match = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert is_match, f"got {row!r:.500}, expected {expected_row!r:.500}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
