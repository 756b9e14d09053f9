"""Helpers for comparing a job's output with its reference DuckDB query."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import Row

from tillbook.schemas import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
    return connection


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sorted_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        # Fitted values are rounded to six or more decimal places, and ties may round either way.
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1.01e-6)
    return actual == expected


def assert_matches_sql(
    columns: list[str], rows: list[Row], sql: str, data_dir: str
) -> None:
    """Assert that the column names and rows match the query result, ignoring row order."""
    with connect(data_dir) as connection:
        reference = connection.sql(sql)
        assert columns == reference.columns
        expected = _sorted_rows(reference.fetchall())
    for actual_row, expected_row in zip(_sorted_rows(rows), expected, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(rows) == len(expected)
