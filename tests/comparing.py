"""Helpers for comparing Spark results with DuckDB reference results, value by value."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wagemill.queries.sql import build_expected_sql


def records(rows: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return rows.toArrow().to_pylist()


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def run_reference_sql(input_dir: Path, query_name: str) -> list[dict]:
    """Run the named reference query in DuckDB against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in input_dir.glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return (
            connection.sql(build_expected_sql(query_name)).to_arrow_table().to_pylist()
        )


def _sort_key(row: Sequence) -> list:
    return [(value is not None, 0 if value is None else value) for value in row]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: list[dict], expected: list[dict], ordered: bool = False
) -> None:
    """Assert that columns, types and values match, allowing a small tolerance for doubles only."""
    if not ordered:
        actual, expected = (
            sorted(rows, key=lambda row: _sort_key(row.values()))
            for rows in (actual, expected)
        )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
