"""Helpers for comparing Spark results with each other and with DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a register folder."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql_spec(result: DataFrame, statement: str, folder: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring surrogate keys it omits."""
    expected = connect_duckdb(folder).sql(statement)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(data_type), str(data_type).lower()))
        for name, data_type in zip(expected.columns, expected.types, strict=True)
    ]
    ignored_keys = [
        c for c in result.columns if c.endswith("_key") and c not in expected.columns
    ]
    assert [
        column for column in result.dtypes if column[0] not in ignored_keys
    ] == expected_dtypes
    rows = ([row[name] for name in expected.columns] for row in result.collect())
    assert_same_rows(rows, expected.fetchall())


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.collect(), expected.collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating float differences from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        matches = len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        )
        assert matches, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
