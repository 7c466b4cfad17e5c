"""Price and inventory trends over time.

Windows partitioned by model run on rows that are already aggregated per day or per duration, so
their size is bounded by the number of days, not by the number of vehicles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.operators.alerts import DEAL_FACTOR, is_deal
from lotwatch.operators.cleaning import PEER_GROUP_COLS
from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.operators.history import (
    vin_date_window,
    deduplicate_daily_prices,
    with_previous_price,
)
from lotwatch.operators.reports import MODEL_TRIM_COLS, flag_removed, max_last_seen
from lotwatch.scaling.joins import lookup_join
from lotwatch.scaling.workspace import checkpoint

_IS_VALID_INVENTORY = "matched AND first_seen <= last_seen"


def with_model_and_trim(prices: DataFrame, classified: DataFrame) -> DataFrame:
    """Add model and trim to daily prices, dropping rows where either is unknown."""
    return prices.join(classified.select("vin", *MODEL_TRIM_COLS).dropna(), "vin")


def price_trend(history: DataFrame, classified: DataFrame) -> DataFrame:
    """Return the mean logged price per day, model and trim. Days without a price are omitted."""
    return trend_of(deduplicate_daily_prices(history), classified)


def trend_of(daily: DataFrame, classified: DataFrame) -> DataFrame:
    """Compute ``price_trend`` from the output of ``deduplicate_daily_prices``."""
    labelled = with_model_and_trim(daily, classified)
    return aggregate_by_keys(
        labelled,
        ["date", *MODEL_TRIM_COLS],
        avg_price="avg(price)",
        vehicles="count(*)",
    )


def compute_forward_filled_price_trend(
    history: DataFrame, classified: DataFrame
) -> DataFrame:
    """Compute the price trend, forward-filling each vehicle's price over days the crawl missed."""
    valid_until = F.coalesce(
        F.date_sub(F.lead("date").over(vin_date_window()), 1), "date"
    )
    intervals = deduplicate_daily_prices(history).withColumn("holds_until", valid_until)
    # Most vehicles miss the same days, so aggregate identical intervals before exploding them.
    interval_totals = aggregate_by_keys(
        with_model_and_trim(intervals, classified).withColumnRenamed(
            "date", "logged_on"
        ),
        [*MODEL_TRIM_COLS, "logged_on", "holds_until"],
        prices="count(*)",
        total="sum(CAST(price AS DOUBLE))",
    )
    return aggregate_by_keys(
        interval_totals.withColumn(
            "date", F.explode(F.sequence("logged_on", "holds_until"))
        ),
        ["date", *MODEL_TRIM_COLS],
        vehicles="sum(prices)",
        carried="sum(if(date > logged_on, prices, 0))",
        avg_price="sum(total) / sum(prices)",
    )


def forecast_price_trend(
    history: DataFrame, classified: DataFrame, days_ahead: int = 7, min_dates: int = 3
) -> DataFrame:
    """Extrapolate a least-squares price fit per model and trim past the end of the history."""
    trend = price_trend(history, classified).withColumn(
        "last_date", history.select(F.max("date")).scalar()
    )
    regressions = aggregate_by_keys(
        trend.withColumn("day", F.datediff("date", "last_date")),
        [*MODEL_TRIM_COLS, "last_date"],
        slope="regr_slope(avg_price, day)",
        level="regr_intercept(avg_price, day)",
        dates_used="count(*)",
    ).filter(f"dates_used >= {min_dates:d}")
    return regressions.selectExpr(
        "*", f"explode(sequence(1, {days_ahead:d})) AS ahead"
    ).selectExpr(
        *MODEL_TRIM_COLS,
        "date_add(last_date, ahead) AS forecast_date",
        "level + slope * ahead AS forecast_price",
        "dates_used",
    )


def compute_same_vehicle_price_index(
    history: DataFrame, classified: DataFrame
) -> DataFrame:
    """Compute a chained price index per model from vehicles priced on both dates of each link."""
    price_pairs = with_previous_price(
        deduplicate_daily_prices(history).filter("price > 0")
    )
    pair_totals = (
        price_pairs.join(classified.filter("matched").select("vin", "model"), "vin")
        .groupBy("model", "date", "previous_date")
        .agg(
            F.expr("count(*) AS vehicles"),
            F.expr("sum(CAST(price AS DOUBLE)) AS total"),
            F.expr("sum(CAST(previous_price AS DOUBLE)) AS previous_total"),
        )
    )
    date_window = Window.partitionBy("model").orderBy(F.unix_date("date"))
    model_previous_date = F.max("date").over(
        date_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    daily_ratios = aggregate_by_keys(
        pair_totals.withColumn(
            "is_pair", F.col("previous_date") == model_previous_date
        ),
        ["model", "date"],
        paired="sum(if(is_pair, vehicles, 0))",
        day_ratio="coalesce(max(total / previous_total) FILTER (WHERE is_pair), 1D)",
    )
    return daily_ratios.withColumn(
        "price_index", 100 * F.product("day_ratio").over(date_window)
    )


def compute_daily_inventory(classified: DataFrame, supply_days: int = 7) -> DataFrame:
    """Compute stock, arrivals, departures and days of supply per model for each day with stock.

    Stock is the running sum of arrivals minus exits, which avoids exploding each vehicle into
    daily rows. An exit on the latest crawl day is not a departure, since the vehicle may still
    be listed the next day.
    """
    events = classified.filter(_IS_VALID_INVENTORY).selectExpr(
        "model", "stack(2, first_seen, 1, 0, last_seen, 0, 1) AS (moved_on, came, went)"
    )
    daily_events = aggregate_by_keys(
        events, ["model", "moved_on"], came="sum(came)", went="sum(went)"
    )
    event_window = Window.partitionBy("model").orderBy("moved_on")
    valid_until = F.coalesce(
        F.date_sub(F.lead("moved_on").over(event_window), 1), "moved_on"
    )
    calendar = daily_events.withColumns(
        {
            "overnight": F.sum(F.col("came") - F.col("went")).over(event_window),
            "dates": F.sequence("moved_on", valid_until),
            "newest": max_last_seen(classified),
        }
    ).withColumn("date", F.explode("dates"))
    stock = calendar.selectExpr(
        "model",
        "date",
        "overnight + if(date = moved_on, went, 0) AS on_lot",
        "if(date = moved_on, came, 0) AS arrivals",
        "if(date = moved_on AND date < newest, went, 0) AS departures",
    ).filter("on_lot > 0")
    date_window = Window.partitionBy("model").orderBy(F.unix_date("date"))
    rolling_departures = F.sum("departures").over(
        date_window.rangeBetween(1 - supply_days, 0)
    )
    return stock.withColumn(
        "days_supply", F.try_divide(F.col("on_lot") * supply_days, rolling_departures)
    )


def compute_time_on_market_curve(classified: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of each model's unsold share by days listed.

    Vehicles still on sale are right-censored: they count for as long as they have been observed,
    whereas a simple mean over removed listings would ignore them.
    """
    observed = flag_removed(classified).filter(_IS_VALID_INVENTORY)
    days_listed = F.datediff("last_seen", "first_seen").cast("bigint")
    durations = aggregate_by_keys(
        observed.withColumn("days_listed", days_listed),
        ["model", "days_listed"],
        vehicles="count(*)",
        removed="count_if(is_removed)",
    )
    model_window = Window.partitionBy("model")
    at_risk = F.sum("vehicles").over(model_window.orderBy(F.desc("days_listed")))
    share_unsold = F.product(F.expr("1 - removed / at_risk")).over(
        model_window.orderBy("days_listed")
    )
    return (
        durations.select("model", "days_listed", at_risk.alias("at_risk"), "removed")
        .filter("removed > 0")
        .withColumn("share_unsold", share_unsold)
    )


def backtest_price_drop_alerts(
    history: DataFrame,
    cleaned: DataFrame,
    factor: float = DEAL_FACTOR,
    removed_within_days: int = 7,
) -> DataFrame:
    """Backtest the price-drop alert on every past day, using that day's peer discounts.

    Returns, per date and model, the number of price drops, the number that would have triggered
    an alert, and how many of each were removed from the market within ``removed_within_days``.
    """
    vehicles = (
        flag_removed(cleaned)
        .dropna(subset=[*PEER_GROUP_COLS, "implied_msrp"])
        .select("vin", *PEER_GROUP_COLS, "implied_msrp", "is_removed", "last_seen")
    )
    peer_day_cols = ["date", *PEER_GROUP_COLS]
    daily_discounts = checkpoint(
        with_previous_price(deduplicate_daily_prices(history))
        .join(vehicles, "vin")
        .selectExpr(
            "vin",
            *peer_day_cols,
            "implied_msrp - price AS discount",
            "price < previous_price AS is_drop",
            f"is_removed AND datediff(last_seen, date) <= {removed_within_days:d} AS is_gone",
        )
    )
    peer_averages = aggregate_by_keys(
        daily_discounts, peer_day_cols, avg_discount="avg(discount)"
    )
    drops = lookup_join(
        daily_discounts.filter("is_drop"), peer_averages, peer_day_cols, "inner"
    )
    return aggregate_by_keys(
        drops.withColumn("is_alert", is_deal(factor)),
        ["date", "model"],
        drops="count(*)",
        alerts="count_if(is_alert)",
        drops_gone="count_if(is_gone)",
        alerts_gone="count_if(is_alert AND is_gone)",
    )
