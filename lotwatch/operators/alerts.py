"""Deal alerts for vehicles discounted well above their peer group's average."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.cleaning import PEER_GROUP_COLS
from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.scaling.joins import lookup_join
from lotwatch.scaling.sizes import SizedFrame

DEAL_FACTOR = 1.1

# Prevents floating-point error in the mean from being flagged as a deal.
_TOLERANCE = 1e-6

ALERT_COLUMNS = [
    "vin",
    "year",
    "make",
    "model",
    "trim",
    "price",
    "implied_msrp",
    "discount",
    "discount_rate",
    "avg_discount",
    "dealer",
    "location",
    "alert_type",
]


def is_deal(factor: float = DEAL_FACTOR) -> Column:
    """Check whether ``discount`` exceeds ``factor`` times ``avg_discount`` (possibly negative)."""
    return F.expr(f"discount - {float(factor)}D * avg_discount > {_TOLERANCE}D")


def peer_discounts(cleaned: DataFrame) -> DataFrame:
    """Compute the mean and count of non-null discounts for each peer group."""
    return aggregate_by_keys(
        cleaned,
        PEER_GROUP_COLS,
        avg_discount="avg(discount)",
        discounts_used="count(discount)",
    )


def deals(
    candidates: DataFrame,
    peers: DataFrame | SizedFrame,
    factor: float = DEAL_FACTOR,
    id_col: str = "vin",
) -> DataFrame:
    """Return candidates that are deals relative to ``peer_discounts``, with their peer mean."""
    joined = lookup_join(candidates, peers, PEER_GROUP_COLS, "inner", [id_col])
    return joined.filter(is_deal(factor)).drop("discounts_used")


def new_listing_alerts(
    cleaned: DataFrame,
    peers: DataFrame | SizedFrame,
    as_of: date,
    factor: float = DEAL_FACTOR,
) -> DataFrame:
    """Return deals among the listings first seen on ``as_of``."""
    new_listings = cleaned.filter(f"first_seen = DATE '{as_of}'")
    return deals(new_listings, peers, factor).withColumn(
        "alert_type", F.lit("new listing")
    )


def price_drop_alerts(
    cleaned: DataFrame,
    peers: DataFrame | SizedFrame,
    drops: DataFrame,
    factor: float = DEAL_FACTOR,
) -> DataFrame:
    """Return deals among the listings in ``price_drops``, each with its ``drop_amount``."""
    reduced = deals(cleaned, peers, factor).join(
        drops.select("vin", "drop_amount"), "vin"
    )
    return reduced.withColumn("alert_type", F.lit("price drop"))


def flag_true_values(alerts: DataFrame, only_true: bool = False) -> DataFrame:
    """Add ``has_true_values`` (neither price nor MSRP is imputed) and optionally filter on it."""
    flagged = alerts.withColumn(
        "has_true_values", F.expr("price IS NOT NULL AND msrp IS NOT NULL")
    )
    return flagged.filter("has_true_values") if only_true else flagged


def deal_alerts(
    selected: DataFrame,
    drops: DataFrame,
    as_of: date,
    market: DataFrame | None = None,
    factor: float = DEAL_FACTOR,
    only_true: bool = False,
) -> DataFrame:
    """Report new or just-reduced vehicles that are deals relative to their peers in ``selected``.

    ``drops`` is the output of ``price_drops``. If the full ``market`` is given, reduced vehicles
    outside the selection are also compared with the peers inside it, since a distant deal is
    still relevant to a local buyer. "new listing" takes precedence over "price drop".
    """
    is_new = F.col("first_seen") == as_of
    candidates = selected
    if market is not None and market is not selected:
        new_listings = selected.filter(is_new).selectExpr("vin", "true AS is_arrival")
        candidates = market.join(new_listings, "vin", "left")
        is_new = F.col("is_arrival")
    deal_listings = deals(candidates, peer_discounts(selected), factor)
    flagged = deal_listings.join(
        drops.selectExpr("vin", "true AS is_reduced"), "vin", "left"
    )
    alert_type = F.when(is_new, "new listing").when(F.col("is_reduced"), "price drop")
    alerts = flagged.withColumn("alert_type", alert_type).filter(
        "alert_type IS NOT NULL"
    )
    return flag_true_values(alerts.select(*ALERT_COLUMNS, "msrp"), only_true).drop(
        "msrp"
    )
