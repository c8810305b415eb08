"""Helpers for comparing results regardless of row order."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from chattermill.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only the given columns."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query, comparing floats approximately."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected), data_dir
    actual_rows = _sort_rows(actual.to_pylist())
    expected_rows = _sort_rows(expected.to_pylist())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == {
            name: _approx_if_float(value) for name, value in expected_row.items()
        }, data_dir
    assert len(actual_rows) == len(expected_rows), data_dir


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    relation = duckdb.from_arrow(table)
    return list(zip(relation.columns, map(str, relation.types)))


def _sort_rows(rows: list[dict]) -> list[dict]:
    return sorted(
        rows,
        key=lambda row: [
            repr(value) for value in row.values() if not isinstance(value, float)
        ],
    )


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9, abs=0) if isinstance(value, float) else value
