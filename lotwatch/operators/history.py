"""Maintain the daily price history and derive each vehicle's price changes from it.

Windows partitioned by VIN run only on deduplicated daily prices, which have at most one row per
VIN and calendar day, however often the VIN was logged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotwatch.scaling.days import filter_to_batch_days
from lotwatch.scaling.sizes import build_hot_key_condition
from lotwatch.sources.tables import PRICE_HISTORY

VIN_DATE_KEY = ["vin", "date"]

# Selects the latest day's price in one aggregation. The bitwise NOT breaks ties by lowest ID.
LATEST_PRICE_EXPR = "max(struct(date, ~id, price))"


def vin_date_window() -> WindowSpec:
    return Window.partitionBy("vin").orderBy("date")


def deduplicate_daily_prices(history: DataFrame, by_vin: bool = False) -> DataFrame:
    """Deduplicate the history by VIN and date, keeping the row with the lowest ID.

    With ``by_vin``, the shuffle is by VIN alone, so later windows and joins on VIN can reuse the
    partitioning. That shuffle has no map-side aggregation, so hot VINs are deduplicated first.
    """
    if by_vin:
        prices = history.select(PRICE_HISTORY.columns)
        is_hot_key = build_hot_key_condition(history, "vin")
        partitioned = (
            prices.filter(~is_hot_key)
            .union(deduplicate_daily_prices(prices.filter(is_hot_key)))
            .repartition("vin")
        )
        # min over a struct uses a sort aggregate, and windows by VIN need the same sort order.
        min_id_row = F.expr("min(if(id IS NULL, NULL, struct(id, price))) AS lowest")
        return (
            partitioned.groupBy(VIN_DATE_KEY)
            .agg(min_id_row)
            .select("lowest.id", *VIN_DATE_KEY, "lowest.price")
        )
    first_prices = history.groupBy(VIN_DATE_KEY).agg(
        F.expr("min(id) AS id"), F.expr("min_by(price, id) AS price")
    )
    return first_prices.selectExpr(*PRICE_HISTORY.columns)


def compact_price_history(history: DataFrame) -> DataFrame:
    """Deduplicate daily prices, reporting the number of rows removed and any price conflict."""
    return history.groupBy(VIN_DATE_KEY).agg(
        F.expr("min(id) AS id"),
        F.expr("min_by(price, id) AS price"),
        F.expr("count(*) - 1 AS rows_removed"),
        F.expr("min(price) <> max(price) AS conflicting"),
    )


def extract_observed_prices(
    observations: DataFrame, order_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Convert valid observations to history rows: first price per VIN and day, with seq as ID."""
    priced = observations.filter("price IS NOT NULL")
    sort_key = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    first_prices = priced.groupBy("vin", F.col("obs_date").alias("date")).agg(
        F.min(order_cols[0]).alias("id"), F.min_by("price", sort_key).alias("price")
    )
    return first_prices.selectExpr(*PRICE_HISTORY.columns)


def exclude_logged_days(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Return the daily prices whose VIN and date are not already in the history."""
    new_prices = prices.join(
        history.select(VIN_DATE_KEY).distinct(), VIN_DATE_KEY, "left_anti"
    )
    return new_prices.selectExpr(*PRICE_HISTORY.columns)


def get_unlogged_prices(
    history: DataFrame, observations: DataFrame, order_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the history rows to append for valid observations. Stored prices are never updated."""
    batch_history = filter_to_batch_days(
        history, observations.selectExpr("obs_date AS date"), "date"
    )
    return exclude_logged_days(
        extract_observed_prices(observations, order_cols), batch_history
    )


def append_price_history(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the daily prices merged with valid observations, flagging new rows as ``added``."""
    incoming = observations.filter("price IS NOT NULL")
    combined = history.selectExpr("id", "vin", "date", "price", "false AS added").union(
        incoming.selectExpr("seq", "vin", "obs_date", "price", "true")
    )
    return combined.groupBy(VIN_DATE_KEY).agg(
        F.expr(
            "coalesce(min_by(price, id) FILTER (WHERE NOT added), min_by(price, id)) AS price"
        ),
        F.expr("bool_and(added) AS added"),
    )


def get_latest_prices(history: DataFrame) -> DataFrame:
    """Return the latest date and its price for each VIN."""
    latest = history.groupBy("vin").agg(F.expr(f"{LATEST_PRICE_EXPR} AS newest"))
    return latest.select("vin", "newest.date", "newest.price")


def with_history_totals(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``history_days`` and ``last_logged_price`` to each listing."""
    totals = (
        deduplicate_daily_prices(history)
        .groupBy("vin")
        .agg(
            F.expr("count(*) AS history_days"),
            F.expr("max_by(price, date) AS last_logged_price"),
        )
    )
    return listings.join(totals, "vin", "left").fillna({"history_days": 0})


def get_last_two_prices(daily_prices: DataFrame) -> DataFrame:
    """Return each VIN's latest and previous ID, date and price from deduplicated daily prices."""
    latest_first = Window.partitionBy("vin").orderBy(F.desc("date"))
    value_cols = ("id", "date", "price")
    ranked = daily_prices.select(
        "vin",
        *(F.col(name).alias(f"{name}_latest") for name in value_cols),
        *(F.lead(name).over(latest_first).alias(f"{name}_prev") for name in value_cols),
        F.row_number().over(latest_first).alias("age"),
    )
    return ranked.filter("age = 1").drop("age")


def filter_price_drops(last_two_prices: DataFrame) -> DataFrame:
    """Filter the output of ``get_last_two_prices`` to rows where the price decreased."""
    return last_two_prices.filter("price_latest < price_prev").selectExpr(
        "vin",
        "date_latest",
        "price_latest",
        "date_prev",
        "price_prev",
        "try_subtract(price_prev, price_latest) AS drop_amount",
    )


def price_drops(history: DataFrame) -> DataFrame:
    """Return VINs whose latest price is below the previous one, regardless of either's age."""
    return filter_price_drops(get_last_two_prices(deduplicate_daily_prices(history)))


def with_previous_price(daily_prices: DataFrame) -> DataFrame:
    """Add each VIN's ``previous_date`` and ``previous_price`` to the daily prices."""
    window = vin_date_window()
    return daily_prices.withColumns(
        {
            "previous_date": F.lag("date").over(window),
            "previous_price": F.lag("price").over(window),
        }
    )


def build_price_periods(history: DataFrame) -> DataFrame:
    """Build constant-price periods per VIN. ``valid_to`` is exclusive, and null for the last."""
    window = vin_date_window()
    numbered = with_previous_price(deduplicate_daily_prices(history)).withColumns(
        {
            "day_number": F.row_number().over(window),
            "past_the_end": F.count("*").over(Window.partitionBy("vin")) + 1,
        }
    )
    next_start = F.coalesce(F.lead("day_number").over(window), "past_the_end")
    return numbered.filter("price IS DISTINCT FROM previous_price").select(
        "vin",
        F.col("date").alias("valid_from"),
        F.lead("date").over(window).alias("valid_to"),
        "price",
        (next_start - F.col("day_number")).alias("days_logged"),
        F.try_subtract("price", "previous_price").alias("price_change"),
    )


def get_last_asking_prices(
    verifications: DataFrame, daily_prices: DataFrame
) -> DataFrame:
    """Return each unlisted vehicle's first and last price up to the day it was confirmed unlisted.

    The last asking price is the best proxy for the sale price available to a crawler.
    """
    unlisted = (
        verifications.filter("outcome = 'unlisted'")
        .groupBy("vin")
        .agg(F.expr("min(obs_date) AS unlisted_on"))
    )
    listed_filter = "FILTER (WHERE date <= unlisted_on)"
    price_summary = (
        unlisted.join(daily_prices, "vin", "left")
        .groupBy("vin", "unlisted_on")
        .agg(
            F.expr(f"max(date) {listed_filter} AS last_price_date"),
            F.expr(f"max_by(price, date) {listed_filter} AS last_price"),
            F.expr(f"min_by(price, date) {listed_filter} AS first_price"),
        )
    )
    return price_summary.withColumn(
        "total_cut", F.try_subtract("first_price", "last_price")
    )
