"""Upsert observations into the current listings.

Observations are first reduced to one row per VIN with min and max. These aggregate map-side, so
skew from a placeholder VIN on a third of the records adds no cost, and the result is unaffected
by duplicates or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.sources.tables import AD_FIELDS, LISTINGS, OBSERVATIONS

HAS_VIN = "vin <> ''"

# Set by a vehicle's first record. Later records only update its price and dates.
DESCRIPTION_COLS = [name for name in AD_FIELDS if name not in ("vin", "price")]

# A price-only record for a known ad populates these two description columns and no others.
_BASIC_COLS = ["listing_id", "search_scope"]
_DETAIL_COLS = [name for name in DESCRIPTION_COLS if name not in _BASIC_COLS]

# Columns that describe the ad rather than the vehicle, and so change when the vehicle is relisted.
_AD_LEVEL_COLS = "listing_id url image_url dealer location distance shipping_cost search_scope".split()

# Merge expression for each listing column, based on the stored row and the VIN's oldest and newest
# observation. Either side may be missing. The newest price applies even when it is null.
_MERGE_EXPRS = {
    "vin": "vin",
    **{name: f"if(is_stored, {name}, oldest.{name})" for name in DESCRIPTION_COLS},
    "price": "if(newest IS NULL OR newest.obs_date < last_seen, price, newest.price)",
    "first_seen": "if(is_stored AND first_seen IS NULL, NULL, least(first_seen, oldest.obs_date))",
    "last_seen": "greatest(last_seen, newest.obs_date)",
    "status": "if(is_stored, status, 'active')",
}


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Return the observations that have a VIN, filling missing optional columns with nulls."""
    return OBSERVATIONS.conform(observations).filter(HAS_VIN)


def sightings(
    observations: DataFrame, order_cols: Sequence[str] = ("seq",), slim: bool = False
) -> DataFrame:
    """Return each VIN's ``oldest`` and ``newest`` observation, by date and then ``order_cols``.

    Each task sorts all its records to aggregate them. With ``slim``, the sorted rows store each
    field once, and a single null for a price-only record's missing details. The result is the same.
    """
    sort_key = ", ".join(["obs_date", *order_cols])
    if slim:
        is_price_only = " AND ".join(f"{name} IS NULL" for name in _DETAIL_COLS)
        details_expr = (
            f"if({is_price_only}, NULL, struct({', '.join(_DETAIL_COLS)})) AS details"
        )
        records = observations.filter(HAS_VIN).selectExpr(
            "vin", "obs_date", *order_cols, "price", *_BASIC_COLS, details_expr
        )
        description = ", ".join(
            f"details.{n} AS {n}" if n in _DETAIL_COLS else n for n in DESCRIPTION_COLS
        )
        return combine_sightings(
            records, f"struct({sort_key}, {description})", f"struct({sort_key}, price)"
        )
    row_sightings = observations.filter(HAS_VIN).selectExpr(
        "vin",
        f"struct({sort_key}, {', '.join(DESCRIPTION_COLS)}) AS oldest",
        f"struct({sort_key}, price) AS newest",
    )
    return combine_sightings(row_sightings)


def combine_sightings(
    parts: DataFrame, oldest: str = "oldest", newest: str = "newest"
) -> DataFrame:
    """Merge the partial ``sightings`` aggregates of several batches into one row per VIN.

    ``oldest`` and ``newest`` are the SQL expressions for each input row's two observations.
    """
    return parts.groupBy("vin").agg(
        F.min(F.expr(oldest)).alias("oldest"), F.max(F.expr(newest)).alias("newest")
    )


def _join_stored_listings(
    listings: DataFrame, updates: DataFrame, how: str
) -> DataFrame:
    return listings.withColumn("is_stored", F.lit(True)).join(updates, "vin", how)


def _apply_merge_exprs(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(
        *(f"{_MERGE_EXPRS[name]} AS {name}" for name in LISTINGS.columns)
    )


def upsert_listings(
    listings: DataFrame, observations: DataFrame, order_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Upsert the observations by VIN and return all listings.

    A new VIN takes its description from its first observation and its price from its last. For an
    existing VIN, only the price and seen dates are updated; an observation older than its
    ``last_seen`` never changes the price.
    """
    return _apply_merge_exprs(
        _join_stored_listings(listings, sightings(observations, order_cols), "full")
    )


def upsert_sightings(
    listings: DataFrame, updates: DataFrame, how: str = "right"
) -> DataFrame:
    """Upsert precomputed ``sightings``, returning only the observed VINs by default."""
    return _apply_merge_exprs(_join_stored_listings(listings, updates, how))


def upsert_with_relistings(listings: DataFrame, observations: DataFrame) -> DataFrame:
    """Apply ``upsert_listings``, then update each relisted vehicle to its current ad.

    The current ad comes from the VIN's latest observation, unless the vehicle has been seen since.
    ``moved`` is true if that ad differs from the stored one and at least one record has its URL.
    The latest such record supplies the ad-level columns, and the status is set to active;
    ``reactivated`` flags vehicles that were not active before.
    """
    ad_struct = (
        f"if(url IS NULL, NULL, struct(obs_date, seq, {', '.join(_AD_LEVEL_COLS)}))"
    )
    current_ads = (
        observations.filter(HAS_VIN)
        .groupBy("vin", "listing_id")
        .agg(
            F.expr("max(struct(obs_date, seq)) AS seen"),
            F.expr(f"max({ad_struct}) AS ad"),
        )
        .groupBy("vin")
        .agg(F.expr("max(seen.obs_date) AS ad_seen"), F.expr("max_by(ad, seen) AS ad"))
    )
    is_relisted = "ad.listing_id <> '' AND NOT ad.listing_id <=> listing_id AND ad_seen >= last_seen"
    overrides = {name: f"ad.{name}" for name in _AD_LEVEL_COLS} | {"status": "'active'"}
    return (
        upsert_listings(listings, observations)
        .join(current_ads, "vin", "left")
        .selectExpr("*", f"({is_relisted}) IS TRUE AS moved")
        .selectExpr(
            *(
                f"if(moved, {overrides.get(name, name)}, {name}) {name}"
                for name in LISTINGS.types
            ),
            "moved",
            "moved AND NOT status <=> 'active' AS reactivated",
        )
    )


def build_listing_change_feed(
    listings: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return ``upsert_listings`` inserts and updates, with old and new price and ``last_seen``."""
    compared = _join_stored_listings(
        listings, sightings(observations), "right"
    ).selectExpr(
        "vin",
        "is_stored",
        "price AS old_price",
        f"{_MERGE_EXPRS['price']} AS new_price",
        "last_seen AS old_last_seen",
        f"{_MERGE_EXPRS['last_seen']} AS new_last_seen",
        f"first_seen IS DISTINCT FROM {_MERGE_EXPRS['first_seen']} AS seen_earlier",
    )
    change_type = """CASE
        WHEN is_stored IS NULL THEN 'inserted'
        WHEN old_price IS NOT NULL AND new_price IS NULL THEN 'price_cleared'
        WHEN old_price IS NULL AND new_price IS NOT NULL THEN 'price_set'
        WHEN new_price < old_price THEN 'price_down'
        WHEN new_price > old_price THEN 'price_up'
        WHEN seen_earlier OR new_last_seen IS DISTINCT FROM old_last_seen THEN 'seen_again'
    END AS change_type"""
    return compared.selectExpr(
        "vin", change_type, "old_price", "new_price", "old_last_seen", "new_last_seen"
    ).filter("change_type IS NOT NULL")
