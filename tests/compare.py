"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.definitions import expand_sql_template

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in an export."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Expand any library definitions in a SQL template and run it against an export."""
    with connect(data_dir) as connection:
        return connection.sql(expand_sql_template(sql)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and returning timestamps as naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*columns)
    ]


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    left, right = [
        sorted(
            collect_rows(side) if isinstance(side, DataFrame) else side, key=_sort_key
        )
        for side in (actual, expected)
    ]
    for got, wanted in zip(left, right):
        is_match = got == wanted or (
            len(got) == len(wanted) and all(map(_close, got, wanted))
        )
        assert is_match, f"{got} != {wanted} ({len(left)} and {len(right)} rows)"
    assert len(left) == len(right), (left[len(right) :][:3], right[len(left) :][:3])


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of a DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types)), (
            df.dtypes,
            expected.columns,
            types,
        )
        assert_same_rows(df, expected.fetchall())


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (v is not None, float(f"{v:.7g}") if isinstance(v, float) else v) for v in row
    )
