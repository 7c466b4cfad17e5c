"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators.cleaning import classify_titles, clean_listings
from lotwatch.plans.market_store import attach_store
from lotwatch.scaling.workspace import new_scratch_dir
from lotwatch.sources.store import Store
from lotwatch.sources.tables import LISTINGS, PRICE_HISTORY, Table, read_table


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTINGS)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRICE_HISTORY)


def load_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings with title classification only, for queries that can skip MSRP imputation."""
    return classify_titles(listings(spark, data_dir))


def load_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listings(listings(spark, data_dir))


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a scratch store initialised with the given tables from ``data_dir``."""
    return attach_store(spark, new_scratch_dir(spark, "store"), data_dir, tables)
