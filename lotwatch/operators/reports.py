"""Market reports over all cleaned listings or a filtered subset.

Listings with a null grouping key are excluded from that report's groups. Averages ignore nulls,
and ``avg_price`` always uses actual prices. The stored status is ignored: a vehicle counts as
removed when the crawler stops seeing it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.formats import FORMATS
from lotwatch.operators.cleaning import PEER_GROUP_COLS
from lotwatch.operators.grouping import aggregate_by_keys

MODEL_TRIM_COLS = ["model", "trim"]
CURRENT_MODEL_YEAR = "2025"

# A vehicle may go unseen for this many days before it counts as removed.
GRACE_DAYS = 1


def market_summary(cleaned: DataFrame) -> DataFrame:
    """Summarise vehicle count, price, discount and days on lot by year, make, model and trim."""
    return aggregate_by_keys(
        cleaned,
        ["year", "make", *MODEL_TRIM_COLS],
        # Listings are unique by VIN, so no distinct count is needed.
        vehicles_seen="count(vin)",
        avg_days_on_lot="avg(calculated_days_on_market)",
        avg_price="avg(price)",
        avg_discount="avg(discount)",
        avg_discount_rate="avg(discount_rate)",
    )


def model_year_summary(cleaned: DataFrame, year: str = CURRENT_MODEL_YEAR) -> DataFrame:
    """Summarise price, discount and days on market by model and trim for one model year."""
    return aggregate_by_keys(
        cleaned.filter(F.col("year") == year),
        MODEL_TRIM_COLS,
        avg_price="avg(price)",
        avg_discount="avg(discount)",
        avg_implied_days="avg(implied_days_on_market)",
        avg_actual_days="avg(days_on_market)",
    )


def sold_yesterday(cleaned: DataFrame, as_of: date) -> DataFrame:
    """Summarise presumed sales (last seen the day before ``as_of``) by model and trim."""
    return aggregate_by_keys(
        cleaned.filter(f"last_seen = DATE '{as_of - timedelta(days=1)}'"),
        MODEL_TRIM_COLS,
        vehicles_sold="count(*)",
        avg_discount="avg(discount)",
        avg_price="avg(price)",
    )


def added_today(cleaned: DataFrame, as_of: date) -> DataFrame:
    """Summarise the vehicles first seen on ``as_of`` by model and trim."""
    return aggregate_by_keys(
        cleaned.filter(f"first_seen = DATE '{as_of}'"),
        MODEL_TRIM_COLS,
        vehicles_added="count(*)",
        avg_discount="avg(discount)",
        avg_price="avg(price)",
    )


def vehicle_recency(listings: DataFrame, as_of: date) -> DataFrame:
    """Add ``days_since_seen``, the number of days from ``last_seen`` to ``as_of``."""
    days = F.expr(f"CAST(datediff(DATE '{as_of}', last_seen) AS BIGINT)")
    return listings.withColumn("days_since_seen", days)


def max_last_seen(listings: DataFrame) -> Column:
    """Return the latest ``last_seen`` date across all listings as a scalar subquery."""
    return listings.select(F.max("last_seen")).scalar()


def flag_removed(listings: DataFrame) -> DataFrame:
    """Add ``is_removed``, true if unseen beyond the grace period as of the latest crawl."""
    unseen_days = F.datediff(max_last_seen(listings), "last_seen")
    return listings.withColumn(
        "is_removed", F.coalesce(unseen_days > GRACE_DAYS, F.lit(False))
    )


def compute_removal_status(listings: DataFrame, as_of: date) -> DataFrame:
    """Return each vehicle's days since last seen, market status and ``added_today`` flag."""
    return flag_removed(vehicle_recency(listings, as_of)).selectExpr(
        "vin",
        "last_seen",
        "days_since_seen",
        "if(is_removed, 'removed', 'active') AS market_status",
        f"first_seen <=> DATE '{as_of}' AS added_today",
    )


def removal_ratios(classified: DataFrame, as_of: date) -> DataFrame:
    """Compute turnover ratios per peer group, treating a zero denominator as 1."""
    counts = aggregate_by_keys(
        flag_removed(classified),
        PEER_GROUP_COLS,
        active="count_if(NOT is_removed)",
        removed="count_if(is_removed)",
        added_today=f"count_if(first_seen = DATE '{as_of}')",
    )
    return counts.selectExpr(
        "*",
        "removed / greatest(active, 1) AS removed_ratio",
        "added_today / greatest(removed, 1) AS net_ratio",
    )


def compute_market_filter_totals(cleaned: DataFrame) -> DataFrame:
    """Compute totals for every model, scope and year filter combination; ``*`` means unfiltered."""
    dimensions = ["model", "search_scope", "year"]
    # The cube expands its input eightfold, so pre-aggregate the listings by dealer.
    per_dealer = cleaned.groupBy(*dimensions, "dealer").agg(
        F.expr("count(*) AS listings"),
        F.expr("sum(CAST(price AS DOUBLE)) AS price_sum"),
        F.expr("count(price) AS prices"),
        F.expr("sum(discount) AS discount_sum"),
        F.expr("count(discount) AS discounts"),
    )
    totals = per_dealer.cube(*dimensions).agg(
        *(F.expr(f"grouping({name}) = 0 AS by_{name}") for name in dimensions),
        F.expr("sum(listings) AS vehicles"),
        F.expr("count(DISTINCT dealer) AS dealers"),
        F.expr("try_divide(sum(price_sum), sum(prices)) AS avg_price"),
        F.expr("try_divide(sum(discount_sum), sum(discounts)) AS avg_discount"),
    )
    active_filters = ", ".join(f"if(by_{name}, '{name}', NULL)" for name in dimensions)
    return totals.selectExpr(
        f"coalesce(nullif(concat_ws('+', {active_filters}), ''), 'none') AS filters",
        *(f"if(by_{name}, {name}, '*') AS {name}" for name in dimensions),
        "vehicles",
        "dealers",
        "avg_price",
        "avg_discount",
    ).dropna(subset=dimensions)


# Default display format for each report column.
DISPLAY_FORMATS = {
    "price": "dollars",
    "implied_msrp": "dollars",
    "discount": "dollars",
    "avg_price": "dollars",
    "avg_discount": "dollars",
    "discount_rate": "percent",
    "avg_discount_rate": "percent",
    "removed_ratio": "percent",
    "net_ratio": "ratio",
}


def format_report(
    report: DataFrame, formats: Mapping[str, str] | None = None
) -> DataFrame:
    """Format columns as ``dollars``, ``percent`` or ``ratio`` strings.

    By default, formats the report's numeric columns that are listed in ``DISPLAY_FORMATS``.
    """
    if formats is None:
        numeric_cols = (name for name, dtype in report.dtypes if dtype != "string")
        formats = {
            name: DISPLAY_FORMATS[name]
            for name in numeric_cols
            if name in DISPLAY_FORMATS
        }
    if unknown := set(formats.values()) - set(FORMATS):
        raise ValueError(
            f"unknown formats {sorted(unknown)}; choose from {sorted(FORMATS)}"
        )
    return report.withColumns(
        {name: FORMATS[fmt](F.col(name)) for name, fmt in formats.items()}
    )
