"""Helpers for order-insensitive row comparisons and for running reference SQL against a data directory."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from campusworks.sources.schemas import SCHEMAS


def _table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order, with timestamps in UTC."""
    return _table_to_rows(df.toArrow())


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a DataFrame has exactly the expected rows, in any order. Doubles are compared with a tolerance."""
    is_double = [dtype == "double" for _, dtype in df.dtypes]

    def sort_key(row: tuple) -> list:
        cells = sorted(zip(is_double, range(len(row)), row))
        return [
            (value is None, str(value) if isinstance(value, (dict, list)) else value)
            for _, _, value in cells
        ]

    actual = sorted(rows(df), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the data directory's tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(statement))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a result has the columns and the rows of a DuckDB statement."""
    expected = run_sql(statement, data_dir)
    assert df.columns == expected.column_names
    assert_rows(df, _table_to_rows(expected))
