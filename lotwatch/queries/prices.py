"""Time series queries for prices and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators import history, merge, sketches, trends
from lotwatch.queries import inputs
from lotwatch.sources.tables import OBSERVATIONS, VERIFICATIONS, read_table


def _load_history_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.history(spark, data_dir), inputs.load_classified(spark, data_dir)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest recorded price for each vehicle."""
    return history.get_latest_prices(inputs.history(spark, data_dir))


def price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles whose latest recorded price is below the previous one."""
    return history.price_drops(inputs.history(spark, data_dir))


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's constant-price periods and the price changes between them."""
    return history.build_price_periods(inputs.history(spark, data_dir))


def last_asking_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asking price as of each confirmed delisting, including unsaved observations."""
    observations_df = merge.filter_valid_observations(
        read_table(spark, data_dir, OBSERVATIONS)
    )
    history_df = history.append_price_history(
        inputs.history(spark, data_dir), observations_df
    )
    return history.get_last_asking_prices(
        read_table(spark, data_dir, VERIFICATIONS), history_df
    )


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average recorded price by day, model and trim."""
    return trends.price_trend(*_load_history_and_labels(spark, data_dir))


def price_trend_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily price trend, forward-filling prices for days the crawl missed."""
    return trends.compute_forward_filled_price_trend(
        *_load_history_and_labels(spark, data_dir)
    )


def price_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the average price per model and trim for the next seven days."""
    return trends.forecast_price_trend(*_load_history_and_labels(spark, data_dir))


def same_vehicle_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per model that controls for changes in inventory mix."""
    return trends.compute_same_vehicle_price_index(
        *_load_history_and_labels(spark, data_dir)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly price quantiles per model and trim."""
    return sketches.estimate_price_quantiles(*_load_history_and_labels(spark, data_dir))


def price_drop_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price-drop alerts that would have fired and those followed by a removal."""
    cleaned_df = inputs.load_cleaned(spark, data_dir)
    return trends.backtest_price_drop_alerts(
        inputs.history(spark, data_dir), cleaned_df
    )


def daily_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical daily inventory, arrivals, departures and days of supply per model."""
    return trends.compute_daily_inventory(inputs.load_classified(spark, data_dir))


def time_on_market_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's survival curve: the fraction still unsold by days on market."""
    return trends.compute_time_on_market_curve(inputs.load_classified(spark, data_dir))
