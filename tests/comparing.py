"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from datetime import datetime, timezone
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from riskframe.schemas import TABLES


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> list:
    non_float_key = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [
        repr(non_float_key),
        [round(value, 6) for value in row if isinstance(value, float)],
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps converted to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_dicts(df: DataFrame) -> list[dict]:
    """Return the rows from :func:`collect_rows` as dicts keyed by column name."""
    return [dict(zip(df.columns, row)) for row in collect_rows(df)]


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows in any order, comparing floats with a tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(collect_rows(df), expected)
