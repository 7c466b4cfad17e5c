"""Queries for finding good offers and comparing dealers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators import dealers, shopping
from lotwatch.queries import inputs


def landed_cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cheapest vehicles per year, model and trim, including shipping."""
    return shopping.rank_by_landed_cost(inputs.load_classified(spark, data_dir))


def local_vs_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare local prices with national prices plus shipping for each peer group."""
    return shopping.compare_local_vs_national(inputs.load_classified(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose asking price is an outlier within their peer group."""
    return shopping.find_price_outliers(inputs.load_classified(spark, data_dir))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each active listing's five closest peers, using MSRP as a proxy for equipment."""
    return shopping.find_comparable_listings(inputs.load_classified(spark, data_dir))


def dealer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's inventory, median discount rate, days on lot, deals and price cuts."""
    cleaned_df = inputs.load_cleaned(spark, data_dir)
    return dealers.build_dealer_scorecard(cleaned_df, inputs.history(spark, data_dir))


def dealer_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dealer's price level, controlling for inventory mix."""
    return dealers.estimate_dealer_price_effects(
        inputs.load_classified(spark, data_dir)
    )
