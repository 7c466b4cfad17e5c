"""Grouped aggregation helper shared by most operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], **measures: str
) -> DataFrame:
    """Aggregate by ``keys``, excluding rows with a null key. Measures are SQL expressions."""
    non_null_rows = rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return non_null_rows.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in measures.items())
    )
