"""Helpers for building small test tables from dictionaries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lotwatch.sources.tables import Table


def june(day: int) -> date:
    return date(2025, 5, 31) + timedelta(days=day)


def arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, *rows: dict) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(arrow(table, rows), table.schema)


def load(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def as_tuples(rows: Iterable[dict], columns: list[str]) -> list[tuple]:
    return [tuple(row.get(name) for name in columns) for row in rows]
