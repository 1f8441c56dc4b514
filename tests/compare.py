"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Maps DuckDB type names to their Spark equivalents, for the types that appear in results.
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps converted to naive UTC."""
    columns = [column.to_pylist() for column in result.toArrow().columns]
    return sort_rows(tuple(map(_normalize_value, row)) for row in zip(*columns))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values and then by their floats, with nulls first."""

    def sort_key(row: tuple) -> tuple:
        exact = [
            (
                (False, 0)
                if value is None
                else (True, 0 if isinstance(value, float) else value)
            )
            for value in row
        ]
        return exact, [
            (math.isnan(value), value) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(result: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that both inputs contain the same rows, allowing for floating-point rounding."""
    actual = collect_sorted_rows(result)
    expected = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else sort_rows(expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that `result` has the same columns, types and rows as the SQL query."""
    expected = connection.sql(sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    # The queries return instants as naive UTC, so both Spark timestamp types map to one DuckDB type.
    actual_schema = [
        (name, dtype.removesuffix("_ntz")) for name, dtype in result.dtypes
    ]
    assert actual_schema == list(
        zip(expected.columns, expected_types)
    ), f"got {result.dtypes}"
    assert_same_rows(result, expected.fetchall())


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
