"""Process one crawl day: upsert its cards, then verify the listings that were not seen.

The same step handles both an initial run over all vehicles and a replay over those affected by a
late-arriving page. It returns only the rows affected by that day.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions import fields
from lotwatch.operators import history, journal, merge, verification
from lotwatch.operators.cards import (
    AD_DAY_KEY,
    PAGE_ORDER,
    get_daily_ads,
    listing_records,
)
from lotwatch.operators.pages import FETCH
from lotwatch.scaling.bloom import prefilter_by_keys
from lotwatch.scaling.concurrency import run_concurrently
from lotwatch.scaling.joins import salted_join
from lotwatch.scaling.workspace import checkpoint
from lotwatch.sources.tables import DATE, INT, LONG, STRING, Table

_CARD = dict(
    listing_id=STRING,
    obs_date=DATE,
    page_seq=LONG,
    position=INT,
    url=STRING,
    price=LONG,
)

# One card per ad and day, with either its VIN or the reason it is unresolved.
CARD_OUTCOMES = Table(
    "card_outcomes", dict(_CARD, vin=STRING, reason=STRING), partition_by=("obs_date",)
)

UNRESOLVED_CARDS = Table(
    "unresolved_cards",
    dict(_CARD, reason=STRING, identified_on=DATE, later_vin=STRING),
    partition_by=("obs_date",),
)

# The crawl day on which verification found each vehicle withdrawn.
RETIREMENTS = Table(
    "retirements", dict(vin=STRING, retired_on=DATE), partition_by=("retired_on",)
)


class CrawlDayResult(NamedTuple):
    """The end-of-day state of the affected listings, and the day's new rows for other tables."""

    listings: DataFrame
    prices: DataFrame
    retirements: DataFrame
    outcomes: DataFrame
    journal: DataFrame


def crawl_day(
    listings: DataFrame,
    logged: DataFrame,
    cards: DataFrame,
    details: DataFrame,
    day: date,
    shipping_rate: float = fields.SHIPPING_DOLLARS_PER_MILE,
) -> CrawlDayResult:
    """Apply a day's ``cards`` and ``details`` (one row per URL) to the previous day's listings.

    ``logged`` holds the prices already in the history for that day; they are not overwritten.
    """
    spark = listings.sparkSession
    stale = verification.find_stale_listings(listings, day)
    verified = verification.classify_verification_outcomes(stale, details, day)
    ads, fetched = run_concurrently(
        spark,
        lambda: get_daily_ads(cards, listings),
        lambda: checkpoint(verified.filter("outcome <> 'fetch_failed'")),
    )
    records = checkpoint(listing_records(ads, details, shipping_rate))
    checks = fetched.join(records.select("vin").distinct(), "vin", "left_anti")
    affected_vins = records.select("vin").union(fetched.select("vin")).distinct()

    # Observed and verified VINs are disjoint, so the two price sources never conflict.
    observed_prices = history.extract_observed_prices(records, PAGE_ORDER)
    candidate_prices = observed_prices.unionByName(verification.verified_prices(checks))
    before_images, prices = run_concurrently(
        spark,
        lambda: checkpoint(journal.attach_before_images(listings, affected_vins)),
        lambda: checkpoint(history.exclude_logged_days(candidate_prices, logged)),
    )
    existing = before_images.filter("before IS NOT NULL").select("vin", "before.*")
    upserted = merge.upsert_sightings(
        existing, merge.sightings(records, PAGE_ORDER), "full"
    )
    withdrawn = checks.filter("outcome = 'unlisted'")
    return CrawlDayResult(
        listings=verification.apply_verdicts(
            upserted, verification.verdicts(checks), "left"
        ),
        prices=prices,
        retirements=withdrawn.selectExpr("vin", "obs_date AS retired_on"),
        outcomes=card_outcomes(ads, details),
        journal=journal.build_crawl_entries(before_images, prices, day),
    )


def card_outcomes(ads: DataFrame, details: DataFrame) -> DataFrame:
    """Return each ``get_daily_ads`` row with its resolved VIN or the reason it is unresolved.

    The reason is ``no_link`` if the card has no URL, ``no_page`` if the URL was not fetched that
    day, and ``no_vin`` otherwise.
    """
    detail_vins = details.selectExpr(*FETCH, "nvl(vin, '') AS shown_vin")
    reason = """CASE WHEN vin IS NOT NULL THEN NULL
                     WHEN url IS NULL THEN 'no_link'
                     WHEN shown_vin IS NULL THEN 'no_page'
                     ELSE 'no_vin' END"""
    return (
        salted_join(ads, detail_vins, FETCH, "left", PAGE_ORDER)
        .withColumn("price", fields.asking_price(F.col("price_text")))
        .withColumn("vin", F.expr("nullif(coalesce(vin, shown_vin), '')"))
        .withColumn("reason", F.expr(reason))
        .select(CARD_OUTCOMES.columns)
    )


def unresolved_cards(outcomes: DataFrame) -> DataFrame:
    """Return the ``card_outcomes`` rows without a VIN, each with its ad's next resolved record.

    Only ads with an unresolved card are shuffled, and each has at most one row per day.
    """
    unresolved_ids = outcomes.filter("vin IS NULL").select("listing_id")
    id_col, date_col = AD_DAY_KEY
    newest_first = Window.partitionBy(id_col).orderBy(F.desc(date_col))
    resolved_record = F.when(F.col("vin").isNotNull(), F.struct(date_col, "vin"))
    return (
        prefilter_by_keys(outcomes, unresolved_ids, [id_col])
        .withColumn("next_record", F.min(resolved_record).over(newest_first))
        .filter("vin IS NULL")
        .selectExpr(
            *_CARD,
            "reason",
            f"next_record.{date_col} AS identified_on",
            "next_record.vin AS later_vin",
        )
    )


def find_missing_pages(unresolved: DataFrame) -> DataFrame:
    """List the missing detail pages in ``unresolved_cards`` and how many cards each would resolve.

    A page with a VIN resolves the cards of its ``ads`` on that day, plus their unresolved cards
    on all later days through ``last_card_on``. Each page is counted independently of the others.
    """
    id_col, date_col = AD_DAY_KEY
    newest_first = Window.partitionBy(id_col).orderBy(F.desc(date_col))
    window_cols = {
        "cards": F.count("*").over(newest_first),
        "last": F.max(date_col).over(newest_first),
    }
    return (
        unresolved.withColumns(window_cols)
        .filter("reason = 'no_page'")
        .groupBy(FETCH)
        .agg(F.count("*"), F.sum("cards"), F.max("last"))
        .toDF(*FETCH, "ads", "cards_released", "last_card_on")
    )
