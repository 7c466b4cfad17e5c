"""Helpers for date columns, whose number of distinct values is naturally small."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_days(df: DataFrame, date_col: str) -> Column:
    """Return the distinct values of a date column as an array-valued scalar subquery."""
    return df.select(F.collect_set(date_col)).scalar()


def filter_to_batch_days(df: DataFrame, batch: DataFrame, date_col: str) -> DataFrame:
    """Filter ``df`` to the dates present in ``batch``.

    Spark evaluates the dates before scanning ``df``, which enables partition pruning if the table
    is partitioned by ``date_col``.
    """
    return df.filter(F.array_contains(distinct_days(batch, date_col), F.col(date_col)))


def count_rows_per_day(df: DataFrame, date_col: str) -> dict[date, int]:
    """Return the row count for each date, in ascending date order."""
    return dict(sorted(df.groupBy(date_col).count().collect()))


def rebalance_by_day(df: DataFrame, date_col: str) -> DataFrame:
    """Rebalance by date before a write, to avoid every task writing a small file for every day.

    Unlike a repartition, this lets Spark split a large day across as many tasks as it needs.
    """
    return df.hint("rebalance", date_col)
