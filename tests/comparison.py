"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from riskloom.schemas import TABLES


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as Python dicts. Timestamps are timezone-aware regardless of the system time zone."""
    return df.toArrow().to_pylist()


def run_sql(sql: str, folder: object):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            if (path := Path(folder, f"{name}.parquet")).exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and same_value(
            list(actual.values()), list(expected.values())
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(same_value, actual, expected))
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: dict) -> list[str]:
    exact_values = (
        value for value in row.values() if not isinstance(value, float | list | dict)
    )
    return [
        str(value.timestamp() if hasattr(value, "timestamp") else value)
        for value in exact_values
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that values, types and column order match, ignoring row order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert same_value(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, folder: object) -> None:
    expected = run_sql(sql, folder)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())
