"""Convert search cards to listing records: price-only for known ads, full for new ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions import fields
from lotwatch.operators.merge import HAS_VIN
from lotwatch.operators.pages import FETCH
from lotwatch.scaling.joins import salted_join
from lotwatch.scaling.workspace import checkpoint
from lotwatch.sources.tables import AD_FIELDS, DATE, INT, LONG, STRING, Table

# Columns that identify a card and define its arrival order, for feeds and pages respectively.
FEED_ORDER = ("seq",)
PAGE_ORDER = ("page_seq", "position")

AD_DAY_KEY = ["listing_id", "obs_date"]

LISTING_RECORDS = Table(
    "listing_records",
    dict(obs_date=DATE, page_seq=LONG, position=INT, route=STRING, **AD_FIELDS),
    partition_by=("obs_date",),
)

_DETAIL_PAGE_COLUMNS = ["vin", "price", "mileage", "days_on_market", "date_added"]


def card_prices(cards: DataFrame) -> DataFrame:
    """Add ``price`` and ``msrp``, parsed from ``price_text`` and ``msrp_text``."""
    return cards.withColumns(
        {
            "price": fields.asking_price(F.col("price_text")),
            "msrp": fields.sticker_price(F.col("msrp_text")),
        }
    )


def distance_and_shipping(
    cards: DataFrame, rate: float = fields.SHIPPING_DOLLARS_PER_MILE
) -> DataFrame:
    """Add ``distance``, parsed from ``location``, and ``shipping_cost`` at ``rate`` per mile."""
    with_distance = cards.withColumn(
        "distance", fields.distance_miles(F.col("location"))
    )
    return with_distance.withColumn(
        "shipping_cost", fields.shipping_cost(F.col("distance"), rate)
    )


def dedupe_local_first(
    cards: DataFrame, order_cols: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Deduplicate to one card per ad and day, preferring local cards, then the earliest."""
    values = F.struct(*(name for name in cards.columns if name not in AD_DAY_KEY))
    sort_key = F.struct(F.expr("search_scope IS DISTINCT FROM 'local'"), *order_cols)
    deduped = cards.groupBy(AD_DAY_KEY).agg(F.min_by(values, sort_key).alias("card"))
    return deduped.select(*AD_DAY_KEY, "card.*").selectExpr(*cards.columns)


def known_ads(listings: DataFrame) -> DataFrame:
    """Map each listing ID to its stored VIN, taking the maximum if several VINs share an ID."""
    with_id = listings.filter("listing_id IS NOT NULL")
    return with_id.groupBy("listing_id").agg(F.max("vin").alias("vin"))


def route_cards(
    cards: DataFrame, listings: DataFrame, order_cols: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Add ``route`` ("known" or "new") and the ``vin`` of known ads."""
    joined = salted_join(cards, known_ads(listings), ["listing_id"], "left", order_cols)
    return joined.withColumn("route", F.expr("if(vin IS NULL, 'new', 'known')"))


def resolve_known_cards(
    cards: DataFrame, listings: DataFrame, order_cols: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return a price-only record for each card of a stored ad. No detail page is needed."""
    price = fields.asking_price(F.col("price_text")).alias("price")
    priced = cards.select(*order_cols, "listing_id", "obs_date", "search_scope", price)
    known = salted_join(
        priced, known_ads(listings), ["listing_id"], "inner", order_cols
    )
    return known.select(
        *order_cols, "listing_id", "vin", "obs_date", "search_scope", "price"
    )


def filter_unknown_cards(
    cards: DataFrame, listings: DataFrame, order_cols: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return the cards of ads that are not stored. Resolving their VIN requires a detail page."""
    stored_ids = listings.select("listing_id").distinct()
    unknown = salted_join(cards, stored_ids, ["listing_id"], "left_anti", order_cols)
    return unknown.selectExpr(*cards.columns)


def assemble_new_listings(
    cards: DataFrame, details: DataFrame, rate: float = fields.SHIPPING_DOLLARS_PER_MILE
) -> DataFrame:
    """Build a full record for each page card that has a detail page from the same day.

    ``details`` has one row per URL and day and supplies the vehicle data, listing age and price.
    The card's own price is ignored.
    """
    specs = details.select(*FETCH, *_DETAIL_PAGE_COLUMNS)
    joined = salted_join(
        cards.filter("url IS NOT NULL"), specs, FETCH, "inner", PAGE_ORDER
    )
    with_msrp = joined.withColumn("msrp", fields.sticker_price(F.col("msrp_text")))
    return distance_and_shipping(with_msrp, rate).selectExpr(
        *PAGE_ORDER, "obs_date", *AD_FIELDS
    )


def get_daily_ads(cards: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one page card per ad and day, with the ``vin`` if the ad is stored.

    Deduplicating first avoids hot keys in the join. The result is checkpointed so that the
    known-ad and new-ad branches do not each parse the pages again.
    """
    deduped = dedupe_local_first(cards, PAGE_ORDER)
    return checkpoint(deduped.join(known_ads(listings), "listing_id", "left"))


def listing_records(
    ads: DataFrame, details: DataFrame, rate: float = fields.SHIPPING_DOLLARS_PER_MILE
) -> DataFrame:
    """Build one record for each ``get_daily_ads`` row whose VIN can be resolved."""
    known = ads.filter("vin IS NOT NULL").select(
        "obs_date",
        *PAGE_ORDER,
        F.lit("known").alias("route"),
        "vin",
        "listing_id",
        fields.asking_price(F.col("price_text")).alias("price"),
        "search_scope",
    )
    new = assemble_new_listings(ads.filter("vin IS NULL").drop("vin"), details, rate)
    records = known.unionByName(
        new.withColumn("route", F.lit("new")), allowMissingColumns=True
    )
    return LISTING_RECORDS.conform(records.filter(HAS_VIN))
