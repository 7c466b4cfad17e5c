"""ML prediction queries. There is no exact expected output, so tests check held-out accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.models import prices, sales, segments, titles
from lotwatch.queries import inputs
from lotwatch.sources.tables import VERIFICATIONS, read_table


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's fair price, a more accurate benchmark than the peer group average."""
    return prices.fair_price_model(inputs.listings(spark, data_dir))


def msrp_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's MSRP from its title."""
    return prices.msrp_model(inputs.listings(spark, data_dir))


def sale_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each active vehicle will be delisted soon."""
    return sales.sale_likelihood(
        inputs.listings(spark, data_dir),
        inputs.history(spark, data_dir),
        read_table(spark, data_dir, VERIFICATIONS),
    )


def title_model_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the vehicle model for every title, including titles that match no rule."""
    return titles.title_model_suggestions(inputs.listings(spark, data_dir))


def dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dealers into five segments by price level, discounting and time to sell."""
    return segments.dealer_segments(inputs.load_cleaned(spark, data_dir))
