"""Build the crawl frontier and measure how much of it was fetched."""

from __future__ import annotations

from urllib.parse import quote_plus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.text import form_encode
from lotwatch.operators.cards import known_ads, filter_unknown_cards
from lotwatch.operators.pages import keep_first_fetches, extract_page_listing_ids
from lotwatch.scaling.days import distinct_days

SEARCH_KEY_COLS = ["make", "model", "zip", "search_scope"]

_SEARCH_PATH = "/search/?"
NATIONAL_URL_SUFFIX = "maximum_distance=all"


def build_search_url_prefix(site_root: str) -> str:
    return site_root + _SEARCH_PATH


def build_search_frontier(targets: DataFrame, site_root: str) -> DataFrame:
    """Expand the targets into distinct local and national result page requests."""
    scoped_targets = targets.selectExpr(
        "*",
        "stack(2, 'local', CAST(radius AS STRING), 'national', 'all') AS (search_scope, reach)",
    )
    # Merge overlapping targets before exploding their pages, so the URLs need no deduplication.
    searches = scoped_targets.groupBy(*SEARCH_KEY_COLS, "page_size", "reach").agg(
        F.expr("max(pages) AS pages")
    )
    requests = searches.filter("pages >= 1").selectExpr(
        "*", "explode(sequence(1, pages)) AS page"
    )
    # The site expects the query parameters in this order.
    query_params = {
        "makes[]": form_encode("make"),
        "models[]": form_encode("model"),
        "stock_type": F.lit("new"),
        "zip": form_encode("zip"),
        "page": "page",
        "page_size": "page_size",
        "maximum_distance": "reach",
    }
    query_parts = (
        F.concat(F.lit(f"{quote_plus(name)}="), value)
        for name, value in query_params.items()
    )
    url = F.concat(
        F.lit(build_search_url_prefix(site_root)), F.concat_ws("&", *query_parts)
    )
    return requests.select(
        url.alias("url"), "make", "model", "zip", "page", "search_scope"
    )


def compute_crawl_coverage(
    targets: DataFrame, result_pages: DataFrame, site_root: str
) -> DataFrame:
    """Count planned, fetched and empty pages and distinct ads per crawl day and search.

    This exposes coverage gaps, where an unfetched search makes its vehicles appear sold.
    """
    planned = build_search_frontier(targets, site_root)
    search_day_key = ["obs_date", *SEARCH_KEY_COLS]
    planned_counts = (
        planned.groupBy(SEARCH_KEY_COLS)
        .agg(F.expr("count(*) AS pages_planned"))
        .withColumn("days", distinct_days(result_pages, "obs_date"))
        .withColumn("obs_date", F.explode("days"))
    )
    pages = keep_first_fetches(
        extract_page_listing_ids(result_pages.select("seq", "url", "obs_date", "html"))
    )
    fetched_counts = (
        pages.join(planned, "url")
        .selectExpr(
            *search_day_key, "posexplode_outer(listing_ids) AS (place, listing_id)"
        )
        .groupBy(search_day_key)
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS pages_fetched"),
            F.expr("count_if(place IS NULL) AS pages_empty"),
            F.expr("count(DISTINCT listing_id) AS ads_found"),
        )
    )
    return (
        planned_counts.drop("days")
        .join(fetched_counts, search_day_key, "left")
        .fillna(0)
    )


def plan_detail_fetches(
    cards: DataFrame, listings: DataFrame, site_root: str
) -> DataFrame:
    """Return the detail pages to fetch for each day in ``cards``, marked ``new`` or ``verify``.

    New ads are fetched to identify the vehicle. Active listings with no matching card that day
    are fetched to verify their status. Each day is planned against the same ``listings`` snapshot.
    """
    links = (
        cards.filter("href IS NOT NULL")
        .select("listing_id", "obs_date", "href")
        .distinct()
    )
    new_fetches = filter_unknown_cards(links, listings, ["href"]).select(
        "obs_date",
        F.concat(F.lit(site_root), "href").alias("url"),
        F.lit(True).alias("is_new"),
    )
    # The collected set is bounded by the number of days, however many cards an ad has.
    days_shown = (
        cards.groupBy("listing_id")
        .agg(F.expr("collect_set(obs_date) AS shown"))
        .join(known_ads(listings), "listing_id")
        .select("vin", "shown")
    )
    verify_fetches = (
        listings.filter(
            "status = 'active' AND url IS NOT NULL AND last_seen IS NOT NULL"
        )
        .join(days_shown, "vin", "left")
        .withColumn("days", distinct_days(cards, "obs_date"))
        .withColumn(
            "obs_date", F.expr("explode(array_except(days, coalesce(shown, array())))")
        )
        .filter("last_seen < obs_date")
        .selectExpr("obs_date", "url", "false AS is_new")
    )
    reason = F.expr("if(bool_or(is_new), 'new', 'verify') AS reason")
    return (
        new_fetches.unionByName(verify_fetches).groupBy("obs_date", "url").agg(reason)
    )
