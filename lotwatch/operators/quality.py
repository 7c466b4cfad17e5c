"""Data quality checks and repairs for the assumptions that the reports rely on."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.cards import card_prices, distance_and_shipping
from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.operators.reports import vehicle_recency
from lotwatch.scaling.joins import salted_join

CARD_FIELDS = (
    "title",
    "dealer",
    "location",
    "url",
    "image_url",
    "price",
    "msrp",
    "distance",
)
DETAIL_FIELDS = ("vin", "mileage", "price", "days_on_market")

# Expressions for a VIN's first and last logged date, and for backfilling null seen dates from them.
LOGGED_DATE_RANGE_AGGS = dict(first_logged="min(date)", last_logged="max(date)")
SEEN_DATE_FILL_EXPRS = dict(
    first_seen="coalesce(first_seen, least(first_logged, last_seen))",
    last_seen="coalesce(last_seen, greatest(last_logged, first_seen))",
)


def _compute_fill_rates(df: DataFrame, source: str, fields: Sequence[str]) -> DataFrame:
    fill_count_exprs = {
        name: f"count_if(CAST({name} AS STRING) <> '')" for name in fields
    }
    counts = aggregate_by_keys(df, ["obs_date"], records="count(*)", **fill_count_exprs)
    return counts.unpivot(
        ["obs_date", "records"], list(fields), "field", "filled"
    ).selectExpr(
        "obs_date",
        f"'{source}' AS source",
        "field",
        "records",
        "filled",
        "filled / records AS fill_rate",
    )


def compute_extraction_health(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Compute the daily fill rate of each extracted field. A drop indicates a markup change."""
    typed_cards = distance_and_shipping(card_prices(cards))
    return _compute_fill_rates(typed_cards, "card", CARD_FIELDS).unionByName(
        _compute_fill_rates(details, "detail", DETAIL_FIELDS)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, null count and exact non-null distinct count of each column."""
    # Adding zero normalises -0.0 to 0.0, which would otherwise cast to a different string.
    stack_args = ", ".join(
        f"'{name}', CAST(`{name}`{' + 0D' if dtype == 'double' else ''} AS STRING)"
        for name, dtype in df.dtypes
    )
    unpivoted = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, value)"
    )
    # A zero-count row per column keeps it in the profile even when the table is empty.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    value_counts = unpivoted.groupBy("column_name", "value").count()
    return aggregate_by_keys(
        value_counts.unionByName(zero_counts, allowMissingColumns=True),
        ["column_name"],
        row_count="sum(count)",
        null_count="sum(if(value IS NULL, count, 0))",
        distinct_count="count(value)",
    )


def audit_store(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per VIN and violated integrity rule, with the violation count."""
    history_stats = aggregate_by_keys(
        history.groupBy("vin", "date").count(),
        ["vin"],
        history_rows="sum(count)",
        repeated_days="count_if(count > 1)",
    )
    violation_counts = (
        listings.withColumn("is_stored", F.lit(True))
        .join(history_stats, "vin", "full")
        .selectExpr(
            "vin",
            "if(is_stored, 0, history_rows) AS orphan_history",
            "repeated_days AS repeated_day",
            "if(is_stored, int(first_seen IS NULL) + int(last_seen IS NULL), 0) AS missing_dates",
            "int(price IS NOT NULL AND history_rows IS NULL) AS price_not_logged",
        )
    )
    duplicate_ids = aggregate_by_keys(
        listings, ["listing_id"], amount="count(*) - 1"
    ).filter("amount > 0")
    listing_keys = listings.select("vin", "listing_id").dropna()
    duplicates = salted_join(
        listing_keys, duplicate_ids, ["listing_id"], "inner", ["vin"]
    )
    return (
        violation_counts.unpivot("vin", None, "problem", "amount")
        .filter("amount > 0")
        .unionByName(
            duplicates.selectExpr("vin", "'shared_listing_id' AS problem", "amount")
        )
    )


def backfill_seen_dates(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Backfill null ``first_seen`` and ``last_seen`` values, returning only the repaired listings.

    Values are derived from the price history dates and the listing's other seen date.
    """
    date_ranges = aggregate_by_keys(history, ["vin"], **LOGGED_DATE_RANGE_AGGS)
    return (
        listings.filter("first_seen IS NULL OR last_seen IS NULL")
        .join(date_ranges, "vin", "left")
        .filter("coalesce(first_seen, last_seen, first_logged) IS NOT NULL")
        .withColumns(
            {name: F.expr(expr) for name, expr in SEEN_DATE_FILL_EXPRS.items()}
        )
        .drop("first_logged", "last_logged")
    )


def evaluate_sold_signal(
    listings: DataFrame, observations: DataFrame, verifications: DataFrame, as_of: date
) -> DataFrame:
    """Compute the rate at which vehicles reappear after ``as_of``, by days unseen on that date."""
    observed = observations.selectExpr("vin", "obs_date", "'listed' AS outcome")
    verified = verifications.select("vin", "obs_date", "outcome")
    outcomes = aggregate_by_keys(
        observed.unionByName(verified).filter(f"obs_date > DATE '{as_of}'"),
        ["vin"],
        is_back="bool_or(outcome = 'listed')",
        was_unlisted="bool_or(outcome = 'unlisted')",
    )
    vehicles = vehicle_recency(listings, as_of).selectExpr(
        "vin", "days_since_seen AS days_unseen"
    )
    counts = aggregate_by_keys(
        vehicles.join(outcomes, "vin", "left"),
        ["days_unseen"],
        vehicles="count(*)",
        came_back="count_if(is_back)",
        confirmed_gone="count_if(was_unlisted AND NOT is_back)",
    )
    return counts.selectExpr(
        "*",
        "vehicles - came_back - confirmed_gone AS no_evidence",
        "came_back / vehicles AS return_rate",
    )
