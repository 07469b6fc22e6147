"""Assertion helpers that compare a DataFrame with expected rows or a SQL query result."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelftalk.sources.schemas import TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows as plain Python dicts and lists."""
    return df.toArrow().to_pylist()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> list[dict]:
    """Assert that column names, column types and rows match the query result, and return the DataFrame's rows."""
    expected = run_sql(query, data_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    rows = collect_rows(df)
    assert_same_rows(rows, expected.to_pylist())
    return rows


def assert_same_rows(actual: list, expected: list, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} where {expected_row} was expected"


def _flatten_values(value) -> list:
    if isinstance(value, dict | list | tuple):
        return [
            leaf
            for item in (value.values() if isinstance(value, dict) else value)
            for leaf in _flatten_values(item)
        ]
    return [value]


def _sort_key(row) -> tuple:
    leaves = _flatten_values(row)
    non_float_key = repr([0.0 if isinstance(leaf, float) else leaf for leaf in leaves])
    return non_float_key, [
        leaf for leaf in leaves if isinstance(leaf, float) and not math.isnan(leaf)
    ]


def _close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and _close(
            list(a.values()), list(b.values()), tolerance
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(
            _close(x, y, tolerance) for x, y in zip(a, b, strict=True)
        )
    return a == b
