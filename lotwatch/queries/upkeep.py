"""Maintenance jobs that modify the market store, each run against a fresh store."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.titles import TitleRules
from lotwatch.operators import crawl_day, history, merge, quality
from lotwatch.operators.selection import Selection
from lotwatch.plans import daily, market_store, publish
from lotwatch.queries import inputs
from lotwatch.queries.defaults import CRAWL_DAY, REFINED_RULES, REPORT_DAY, SITE_ROOT
from lotwatch.scaling.workspace import new_scratch_dir
from lotwatch.sources.tables import (
    CLEANED_LISTINGS,
    DETAIL_PAGES,
    FETCH_LOG,
    LISTINGS,
    OBSERVATIONS,
    PRICE_HISTORY,
    RESULT_PAGES,
    VERIFICATIONS,
    read_table,
)

# The column summed to produce each published report's control total.
CONTROL_COLUMNS = {
    "deal_alerts": "discount",
    "sold_yesterday": "vehicles_sold",
    "added_today": "vehicles_added",
    "model_year_summary": "avg_price",
    "market_summary": "vehicles_seen",
    "removal_ratios": "removed",
    "price_trend": "avg_price",
}


def _read_page_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, RESULT_PAGES), read_table(
        spark, data_dir, DETAIL_PAGES
    )


def open_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, load the tables into it, reopen it, and profile every column."""
    store_dir = new_scratch_dir(spark, "store")
    market_store.load_store(
        store_dir, inputs.listings(spark, data_dir), inputs.history(spark, data_dir)
    )
    reopened = market_store.open_store(spark, store_dir)
    profiles = (
        quality.profile_columns(reopened.read(table)).selectExpr(
            f"'{table.name}' table_name", "*"
        )
        for table in market_store.BASE_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


def valid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated pending observations that have a VIN."""
    return merge.filter_valid_observations(
        read_table(spark, data_dir, OBSERVATIONS)
    ).distinct()


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending observations and return the stored listings."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS)
    return market_store.save_listings(
        store.root, read_table(spark, data_dir, OBSERVATIONS)
    )


def listing_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values for the listings that pending observations insert or update."""
    observations = read_table(spark, data_dir, OBSERVATIONS)
    return merge.build_listing_change_feed(
        inputs.listings(spark, data_dir), observations
    )


def append_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append prices from pending observations and return daily prices with new rows flagged."""
    store = inputs.create_scratch_store(spark, data_dir, PRICE_HISTORY)
    existing = history.deduplicate_daily_prices(store.read(PRICE_HISTORY)).selectExpr(
        "*", "false AS added"
    )
    appended = market_store.save_prices(
        store.root, read_table(spark, data_dir, OBSERVATIONS)
    )
    return existing.unionByName(appended.selectExpr("*", "true AS added")).drop("id")


def apply_verifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending verification results and return the stored listings."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS)
    return market_store.save_verifications(
        store.root, read_table(spark, data_dir, VERIFICATIONS)
    )


def save_verified_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the pending verification results and return daily prices with new rows flagged."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS, PRICE_HISTORY)
    existing = history.deduplicate_daily_prices(store.read(PRICE_HISTORY)).selectExpr(
        "*", "false AS added"
    )
    verifications = read_table(spark, data_dir, VERIFICATIONS)
    appended = market_store.save_verified_prices(store.root, verifications)
    return existing.unionByName(appended.selectExpr("*", "true AS added")).drop("id")


def follow_relisted_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each relisted vehicle to its current ad and return the stored listings."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS)
    return market_store.save_with_relistings(
        store.root, read_table(spark, data_dir, OBSERVATIONS)
    )


def apply_title_rules(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    rules: TitleRules = REFINED_RULES,
) -> DataFrame:
    """Apply new title rules and return each listing's labels, discount and published alert."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS, PRICE_HISTORY)
    before = market_store.get_current_cleaned_table(spark, store.root)
    after = market_store.get_current_cleaned_table(spark, store.root, rules)
    output_dir = new_scratch_dir(spark, "reports")
    selections = {"whole": Selection()}
    published = publish.publish_market_reports(
        spark, store.root, output_dir, day, selections
    )
    label_cols = "year, make, model, trim"
    return (
        after.join(
            before.selectExpr("vin", f"struct({label_cols}) AS old_labels"), "vin"
        )
        .join(
            published["whole", "deal_alerts"].select("vin", "alert_type"), "vin", "left"
        )
        .selectExpr(
            *(
                "vin",
                "year",
                "make",
                "model",
                "trim",
                "implied_msrp",
                "discount",
                "alert_type",
            ),
            f"old_labels <> struct({label_cols}) AS relabelled",
        )
    )


def refresh_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned table and return the stored result."""
    return market_store.refresh_cleaned(
        spark, inputs.create_scratch_store(spark, data_dir, LISTINGS).root
    )


def compact_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history to one price per vehicle and day, reporting duplicates and conflicts."""
    store = inputs.create_scratch_store(spark, data_dir, PRICE_HISTORY)
    return market_store.compact_history(spark, store.root)


def backfill_seen_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null ``first_seen`` and ``last_seen`` values and return every listing's dates."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS, PRICE_HISTORY)
    repaired = market_store.repair_seen_dates(spark, store.root).selectExpr(
        "vin", "true repaired"
    )
    dates = store.read(LISTINGS).select("vin", "first_seen", "last_seen")
    return dates.join(repaired, "vin", "left").fillna({"repaired": False})


def verify_stale_listings(
    spark: SparkSession, data_dir: str, day: date = CRAWL_DAY
) -> DataFrame:
    """Run one day's verification and return the listings with outcomes and logged prices."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS, PRICE_HISTORY)
    results = daily.verify_stale_listings(
        store.root, day, read_table(spark, data_dir, DETAIL_PAGES)
    )
    return store.read(LISTINGS).join(results, "vin", "left")


def daily_run(
    spark: SparkSession,
    data_dir: str,
    day: date = CRAWL_DAY,
    site_root: str = SITE_ROOT,
) -> DataFrame:
    """Process one crawl day and return the cleaned table with the prices logged that day."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS, PRICE_HISTORY)
    cleaned = daily.daily_run(
        store.root, day, *_read_page_tables(spark, data_dir), site_root
    )
    prices = history.deduplicate_daily_prices(
        store.read(PRICE_HISTORY).filter(f"date = DATE '{day}'")
    )
    return cleaned.join(prices.selectExpr("vin", "price AS day_price"), "vin", "left")


def crawl_backfill(
    spark: SparkSession, data_dir: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Backfill all crawl days and return the stored listings with their history totals."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS, PRICE_HISTORY)
    daily.crawl_backfill(store.root, *_read_page_tables(spark, data_dir), site_root)
    return history.with_history_totals(store.read(LISTINGS), store.read(PRICE_HISTORY))


def unresolved_cards(
    spark: SparkSession, data_dir: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Return cards not matched to a vehicle, with the reason and when their ad was identified."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS, PRICE_HISTORY)
    return daily.unresolved_cards(
        store.root, *_read_page_tables(spark, data_dir), site_root
    )


def missing_pages(
    spark: SparkSession, data_dir: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Return the detail pages missing from the crawl and how many cards each would resolve."""
    return crawl_day.find_missing_pages(unresolved_cards(spark, data_dir, site_root))


def listings_as_of(
    spark: SparkSession,
    data_dir: str,
    day: date = CRAWL_DAY,
    site_root: str = SITE_ROOT,
) -> DataFrame:
    """Backfill all crawl days and return the listings as of the end of ``day``."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS, PRICE_HISTORY)
    daily.crawl_backfill(store.root, *_read_page_tables(spark, data_dir), site_root)
    return daily.read_listings_as_of(spark, store.root, day)


def crawl_from_fetch_log(
    spark: SparkSession, data_dir: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Replay the fetch log and return the cleaned table with history totals and retirements."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS, PRICE_HISTORY)
    daily.crawl_from_fetch_log(
        store.root, read_table(spark, data_dir, FETCH_LOG), site_root
    )
    snapshot = store.snapshot()
    totals = history.with_history_totals(
        snapshot.read(CLEANED_LISTINGS), snapshot.read(PRICE_HISTORY)
    )
    return totals.join(snapshot.read(daily.RETIREMENTS), "vin", "left")


def publish_market_reports(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Publish all reports for the whole market and default selection; return control totals."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS, PRICE_HISTORY)
    output_dir = new_scratch_dir(spark, "reports")
    published = publish.publish_market_reports(spark, store.root, output_dir, day)
    totals = (
        report_df.selectExpr(
            f"'{selection}' AS selection",
            f"'{report}' AS report",
            "count(*) AS row_count",
            f"coalesce(sum(double({CONTROL_COLUMNS[report]})), 0D) AS total",
        )
        for (selection, report), report_df in published.items()
    )
    return reduce(DataFrame.unionByName, totals)
