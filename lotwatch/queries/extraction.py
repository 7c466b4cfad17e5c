"""Queries that extract listing records from pages and cards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators import cards, pages, quality, verification
from lotwatch.plans import ingest
from lotwatch.queries import inputs
from lotwatch.queries.defaults import CRAWL_DAY, SITE_ROOT
from lotwatch.scaling.workspace import checkpoint, new_scratch_dir
from lotwatch.sources.tables import (
    CARDS,
    DETAIL_PAGES,
    FETCH_LOG,
    RESULT_PAGES,
    read_table,
)


def _load_page_cards(spark: SparkSession, data_dir: str, site_root: str) -> DataFrame:
    return pages.extract_card_attributes(
        read_table(spark, data_dir, RESULT_PAGES), site_root
    )


def _load_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.detail_specs(read_table(spark, data_dir, DETAIL_PAGES))


def explode_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vehicle card in the stored search pages."""
    return pages.explode_cards(read_table(spark, data_dir, RESULT_PAGES))


def card_attributes(
    spark: SparkSession, data_dir: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Extract raw text fields and links from each card in the stored search pages."""
    return _load_page_cards(spark, data_dir, site_root).drop("search_scope", "obs_date")


def detail_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract VIN, mileage, price and listing age from each stored detail page."""
    return _load_details(spark, data_dir).drop("unlisted")


def detail_listing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's site-reported days on market and the listing date derived from it."""
    return _load_details(spark, data_dir).select(
        "seq", *pages.FETCH, "days_on_market", "date_added"
    )


def extraction_health(
    spark: SparkSession, data_dir: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Compute daily extraction success rates per field to detect markup changes."""
    page_cards = _load_page_cards(spark, data_dir, site_root)
    return quality.compute_extraction_health(page_cards, _load_details(spark, data_dir))


def card_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the asking price and MSRP of each feed card."""
    cards_with_prices = cards.card_prices(read_table(spark, data_dir, CARDS))
    return cards_with_prices.select("seq", "listing_id", "price", "msrp").distinct()


def distance_and_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and estimated shipping cost for each feed card."""
    cards_with_distance = cards.distance_and_shipping(
        read_table(spark, data_dir, CARDS)
    )
    return cards_with_distance.select(
        "seq", "listing_id", "distance", "shipping_cost"
    ).distinct()


def dedupe_local_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed cards by listing ID and day, preferring local over national results."""
    return cards.dedupe_local_first(read_table(spark, data_dir, CARDS))


def resolve_known_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price-only records for feed cards that match a stored listing."""
    required_columns = ["seq", "listing_id", "obs_date", "search_scope", "price_text"]
    feed = read_table(spark, data_dir, CARDS).select(required_columns).distinct()
    return cards.resolve_known_cards(feed, inputs.listings(spark, data_dir))


def unknown_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed cards that match no stored listing and therefore need a detail page."""
    feed = read_table(spark, data_dir, CARDS).distinct()
    return cards.filter_unknown_cards(feed, inputs.listings(spark, data_dir))


def assemble_new_listings(
    spark: SparkSession, data_dir: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Build full records for new ads by joining each unmatched card to its detail page."""
    page_cards = checkpoint(_load_page_cards(spark, data_dir, site_root))
    unmatched_cards = cards.filter_unknown_cards(
        page_cards, inputs.listings(spark, data_dir), cards.PAGE_ORDER
    )
    detail_pages = read_table(spark, data_dir, DETAIL_PAGES)
    details = pages.parse_required_details(
        detail_pages, unmatched_cards.select(pages.FETCH)
    )
    return cards.assemble_new_listings(unmatched_cards, details)


def ingest_pages(
    spark: SparkSession, data_dir: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Extract listing records from stored pages: price-only for known ads, full for new ones."""
    return ingest.ingest_pages(
        new_scratch_dir(spark, "records"),
        read_table(spark, data_dir, RESULT_PAGES),
        read_table(spark, data_dir, DETAIL_PAGES),
        inputs.listings(spark, data_dir),
        site_root,
    )


def ingest_fetch_log(
    spark: SparkSession, data_dir: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Extract listing records from the raw fetch log."""
    return ingest.ingest_fetch_log(
        new_scratch_dir(spark, "records"),
        read_table(spark, data_dir, FETCH_LOG),
        inputs.listings(spark, data_dir),
        site_root,
    )


def stale_listings(
    spark: SparkSession, data_dir: str, day: date = CRAWL_DAY
) -> DataFrame:
    """Return the VIN and URL of each active listing last seen before ``day``."""
    return verification.find_stale_listings(inputs.listings(spark, data_dir), day)


def verification_outcomes(
    spark: SparkSession, data_dir: str, day: date = CRAWL_DAY
) -> DataFrame:
    """Check whether each stale listing is still for sale, using its detail page from ``day``."""
    detail_pages = read_table(spark, data_dir, DETAIL_PAGES)
    verifications = verification.check_stale_listings(
        inputs.listings(spark, data_dir), detail_pages, day
    )
    return verifications.select("vin", "url", "outcome", "price")
