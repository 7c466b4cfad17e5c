"""Queries for cleaning listings and building market reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators import alerts, cleaning, history, reports, selection
from lotwatch.operators.cleaning import PEER_GROUP_COLS
from lotwatch.queries import inputs
from lotwatch.queries.defaults import REPORT_DAY


def classify_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the model year from each listing's title."""
    return cleaning.classify_year(inputs.listings(spark, data_dir)).select(
        "vin", "year"
    )


def classify_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the make and model from each listing's title."""
    classified_df = cleaning.classify_make_model(inputs.listings(spark, data_dir))
    return classified_df.select("vin", "make", "model")


def classify_year_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's year, make and model, and whether a rule matched its title."""
    return inputs.load_classified(spark, data_dir).select(
        "vin", "year", "make", "model", "matched"
    )


def classify_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing's trim using the ordered rules for its model."""
    return cleaning.classify_trim(inputs.listings(spark, data_dir)).select(
        "vin", "model", "trim"
    )


def days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's site-reported days on market, falling back to the observed duration."""
    listing_age_df = cleaning.days_on_market(inputs.listings(spark, data_dir))
    return listing_age_df.select(
        "vin", "implied_days_on_market", "calculated_days_on_market"
    )


def impute_msrp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's MSRP, imputing missing values from the peer group average."""
    imputed_df = cleaning.impute_msrp(inputs.load_classified(spark, data_dir))
    return imputed_df.select("vin", "msrp", "avg_msrp", "implied_msrp")


def discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's discount from MSRP, in dollars and as a rate."""
    cleaned_df = inputs.load_cleaned(spark, data_dir)
    return cleaned_df.select(
        "vin", "implied_msrp", "implied_price", "discount", "discount_rate"
    )


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available model and year filter values, with the defaults flagged."""
    return selection.get_facet_values(inputs.load_classified(spark, data_dir))


def filter_market(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = ("CRV", "Escape", "Rav4", "Tucson"),
    scope: str = "local",
    years: Sequence[str] = ("2024", "2025"),
) -> DataFrame:
    """Filter cleaned listings by model, scope and year, keeping whole-market valuations."""
    return selection.filter_market(
        inputs.load_cleaned(spark, data_dir), models, scope, years
    )


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price, discount and days on market by year, model and trim."""
    return reports.market_summary(inputs.load_cleaned(spark, data_dir))


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the market summary's prices and discounts as whole dollars and whole percentages."""
    return reports.format_report(
        market_summary(spark, data_dir).drop("avg_days_on_lot")
    )


def model_year_summary(
    spark: SparkSession, data_dir: str, year: str = reports.CURRENT_MODEL_YEAR
) -> DataFrame:
    """Aggregate price, discount and days on market by model and trim for one model year."""
    return reports.model_year_summary(inputs.load_cleaned(spark, data_dir), year)


def sold_yesterday(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Aggregate vehicles presumed sold the day before ``day`` by model and trim."""
    return reports.sold_yesterday(inputs.load_cleaned(spark, data_dir), day)


def added_today(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Aggregate vehicles first seen on ``day`` by model and trim."""
    return reports.added_today(inputs.load_cleaned(spark, data_dir), day)


def vehicle_recency(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the number of days since each vehicle was last seen."""
    recency_df = reports.vehicle_recency(inputs.listings(spark, data_dir), day)
    return recency_df.select("vin", "last_seen", "days_since_seen")


def removal_status(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Classify each vehicle as active or removed based on its last-seen date."""
    return reports.compute_removal_status(inputs.listings(spark, data_dir), day)


def removal_ratios(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compute inventory turnover by year, model and trim."""
    return reports.removal_ratios(inputs.load_classified(spark, data_dir), day)


def market_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market totals for every combination of the model, scope and year filters."""
    return reports.compute_market_filter_totals(inputs.load_cleaned(spark, data_dir))


def peer_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average discount for each peer group (year, model and trim)."""
    return alerts.peer_discounts(inputs.load_cleaned(spark, data_dir))


def _load_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_drops(inputs.history(spark, data_dir))


def deal_alerts(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return new listings and price drops with a discount well above the peer group average."""
    return alerts.deal_alerts(
        inputs.load_cleaned(spark, data_dir), _load_price_drops(spark, data_dir), day
    )


def flag_true_values(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return deal alerts where neither the price nor the MSRP is imputed."""
    cleaned_df = inputs.load_cleaned(spark, data_dir)
    return alerts.deal_alerts(
        cleaned_df, _load_price_drops(spark, data_dir), day, only_true=True
    )


def new_listing_alerts(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return listings first seen on ``day`` with a discount well above the peer group average."""
    cleaned_df = inputs.load_cleaned(spark, data_dir)
    alerts_df = alerts.new_listing_alerts(
        cleaned_df, alerts.peer_discounts(cleaned_df), day
    )
    return alerts_df.selectExpr(*alerts.ALERT_COLUMNS)


def price_drop_alerts(
    spark: SparkSession, data_dir: str, scope: str = "local"
) -> DataFrame:
    """Return price drops in any scope whose non-imputed discount beats peers in ``scope``."""
    cleaned_df = inputs.load_cleaned(spark, data_dir)
    alerts_df = alerts.price_drop_alerts(
        alerts.flag_true_values(cleaned_df, only_true=True),
        alerts.peer_discounts(selection.filter_market(cleaned_df, scope=scope)),
        _load_price_drops(spark, data_dir),
    )
    return alerts_df.select(
        "vin",
        *PEER_GROUP_COLS,
        "search_scope",
        "price",
        "drop_amount",
        "discount",
        "avg_discount",
    )
