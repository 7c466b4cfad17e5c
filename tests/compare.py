"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, Row

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


class Result(NamedTuple):
    """The schema and rows of a collected DataFrame."""

    dtypes: list[tuple[str, str]]
    rows: list[Row]

    @classmethod
    def of(cls, df: DataFrame) -> Result:
        return cls(df.dtypes, df.collect())

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.dtypes]


def get_reference_sql(query: Callable) -> str | None:
    """Return the SQL statement named after the query from its sibling ``_sql`` module, if any."""
    module_name = f"{query.__module__}_sql"
    return (
        vars(import_module(module_name)).get(query.__name__.upper())
        if find_spec(module_name)
        else None
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_same, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def assert_matches_sql(actual: Result, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected_rows = connection.execute(sql).fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_rows(actual.rows, expected_rows)
