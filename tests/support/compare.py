"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shopwright.sources.shop import SCHEMAS


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection in UTC and register each Parquet table in `source_dir` by name."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(source_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE {'TABLE' if path.stem in SCHEMAS else 'VIEW'} {path.stem} AS FROM '{path}'"
        )
    return connection


def assert_matches_sql(actual: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order and floating-point error."""
    with connect(source_dir) as connection:
        assert_same_table(actual.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_indices = sorted(
        range(len(columns)), key=lambda index: pa.types.is_floating(columns[index].type)
    )
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in sort_indices]
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
