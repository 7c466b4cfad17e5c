"""The daily crawl job: ingest a day's pages, save records, verify stale listings, and clean.

Late data is accepted for any day. A run first stores its newly parsed pages. Pages for finished
days, however old, are replayed for the affected vehicles. Each pending day is then applied in its
own transaction. Batches can therefore arrive in any order and give the same result as a single
batch, and writes made by other jobs in between are preserved.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.fields import SHIPPING_DOLLARS_PER_MILE
from lotwatch.functions.titles import TitleRules
from lotwatch.operators import (
    crawl_day,
    history,
    journal,
    pages,
    revisions,
    verification,
)
from lotwatch.operators.crawl_day import CARD_OUTCOMES, RETIREMENTS, UNRESOLVED_CARDS
from lotwatch.operators.crawls import Crawl, FetchLog, StoredPages
from lotwatch.operators.journal import JOURNAL
from lotwatch.plans import between_crawls, late_pages, parsed_pages
from lotwatch.plans.between_crawls import CHECKED_PAGES, FINISHED_DAYS_KEY
from lotwatch.plans.market_store import (
    get_current_cleaned_table,
    open_store,
    write_listings,
)
from lotwatch.plans.parsed_pages import ParsedPages
from lotwatch.scaling.concurrency import run_concurrently
from lotwatch.scaling.days import rebalance_by_day
from lotwatch.scaling.workspace import checkpoint
from lotwatch.sources.store import Store
from lotwatch.sources.tables import LISTINGS, PRICE_HISTORY

# Metadata key for pending days and their shipping rates. All are later than the finished days.
_PENDING_DAYS_KEY = "due crawl days"


def _ingest_batch(
    store: Store, crawl: Crawl, shipping_rate: float, only_day: date | None
) -> list[str]:
    """Store a batch, mark its new days as pending and replay late pages; return the replayed days.

    A skipped day is treated as having run with no pages, so all of its pages are late.
    """
    deliveries = parsed_pages.deliveries(crawl, only_day)
    with store.commit() as txn:
        finished = txn.notes.get(FINISHED_DAYS_KEY, {})
        pending = txn.notes.get(_PENDING_DAYS_KEY, {})
        latest_day = max(finished, default="")
        new_days = {
            day for day in deliveries if only_day or deliveries[day].opens_day
        } - set(finished)
        skipped = {day: shipping_rate for day in sorted(new_days) if day < latest_day}
        txn.notes[FINISHED_DAYS_KEY] = rates = finished | skipped
        txn.notes[_PENDING_DAYS_KEY] = pending | {
            day: shipping_rate for day in sorted(new_days) if day > latest_day
        }

        changed_days = finished.keys() & parsed_pages.ingest_new_pages(
            txn, crawl, deliveries
        )
        if not changed_days and not skipped:
            return []
        late = ParsedPages.stored(txn, skipped)
        if changed_days:
            late = late.union(
                parsed_pages.get_newly_ingested_pages(txn).on(changed_days)
            )
        replay_start = min(late.days(), default=str(date.max))
        if replay_rates := {
            day: rate for day, rate in rates.items() if day >= replay_start
        }:
            between_crawls.record_external_edits(txn)
            late_pages.replay(txn, late, replay_rates)
    return sorted(replay_rates)


def _apply_pending_day(store: Store, day: str) -> None:
    with store.commit() as txn:
        finished = txn.notes[FINISHED_DAYS_KEY]
        between_crawls.record_external_edits(txn)
        finished[day] = txn.notes[_PENDING_DAYS_KEY].pop(day)
        parsed = ParsedPages.stored(txn, [day])
        result = crawl_day.crawl_day(
            txn.read(LISTINGS),
            txn.read(PRICE_HISTORY, [day]),
            parsed.cards(),
            parsed.first_details(),
            date.fromisoformat(day),
            finished[day],
        )
        run_concurrently(
            store.spark,
            lambda: write_listings(txn, result.listings),
            lambda: txn.append(PRICE_HISTORY, result.prices),
            lambda: txn.append(RETIREMENTS, result.retirements),
            lambda: txn.append(CARD_OUTCOMES, result.outcomes),
            lambda: txn.append(JOURNAL, result.journal),
        )


def run_days(
    store: Store, crawl: Crawl, shipping_rate: float, only_day: date | None = None
) -> list[date]:
    """Ingest a batch and return the days run or replayed. Does not refresh the cleaned table."""
    replayed = _ingest_batch(store, crawl, shipping_rate, only_day)
    pending = sorted(
        day
        for day in store.snapshot().notes[_PENDING_DAYS_KEY]
        if day <= str(only_day or date.max)
    )
    for day in pending:
        _apply_pending_day(store, day)
    return list(map(date.fromisoformat, replayed + pending))


def daily_run(
    store_dir: str,
    day: date,
    result_pages: DataFrame,
    detail_pages: DataFrame,
    site_root: str,
    shipping_rate: float = SHIPPING_DOLLARS_PER_MILE,
    rules: TitleRules | None = None,
) -> DataFrame:
    """Apply one day's unprocessed pages and return the cleaned table.

    Any later days that have already run are replayed from their stored data.
    """
    store = open_store(result_pages.sparkSession, store_dir)
    run_days(
        store, StoredPages(result_pages, detail_pages, site_root), shipping_rate, day
    )
    return get_current_cleaned_table(store.spark, store_dir, rules)


def crawl_backfill(
    store_dir: str,
    result_pages: DataFrame,
    detail_pages: DataFrame,
    site_root: str,
    shipping_rate: float = SHIPPING_DOLLARS_PER_MILE,
    rules: TitleRules | None = None,
) -> list[date]:
    """Apply all unprocessed pages and return the days run or replayed, oldest first.

    A day runs once it has a search page, starting from the previous day's state. No day reads the
    cleaned table, so it is rebuilt only once, at the end.
    """
    store = open_store(result_pages.sparkSession, store_dir)
    applied_days = run_days(
        store, StoredPages(result_pages, detail_pages, site_root), shipping_rate
    )
    get_current_cleaned_table(store.spark, store_dir, rules)
    return applied_days


def crawl_from_fetch_log(
    store_dir: str,
    fetch_log: DataFrame,
    site_root: str,
    shipping_rate: float = SHIPPING_DOLLARS_PER_MILE,
    rules: TitleRules | None = None,
) -> list[date]:
    """Like ``crawl_backfill`` for every day in the fetch log, even days without search pages."""
    store = open_store(fetch_log.sparkSession, store_dir)
    applied_days = run_days(store, FetchLog(fetch_log, site_root), shipping_rate)
    get_current_cleaned_table(store.spark, store_dir, rules)
    return applied_days


def unresolved_cards(
    store_dir: str,
    result_pages: DataFrame,
    detail_pages: DataFrame,
    site_root: str,
    shipping_rate: float = SHIPPING_DOLLARS_PER_MILE,
) -> DataFrame:
    """Run ``crawl_backfill``, then store and return the cards still not matched to a vehicle."""
    crawl_backfill(store_dir, result_pages, detail_pages, site_root, shipping_rate)
    return get_current_unresolved_cards(result_pages.sparkSession, store_dir)


def get_current_unresolved_cards(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the cards not matched to a vehicle, rebuilding the table first if it is out of date.

    Each row has the reason, plus the first later day on which its ad yielded a record and the vin.
    """
    with Store(spark, store_dir).commit() as txn:
        if txn.changed_at(UNRESOLVED_CARDS) <= txn.changed_at(CARD_OUTCOMES):
            cards = crawl_day.unresolved_cards(txn.read(CARD_OUTCOMES))
            txn.replace(UNRESOLVED_CARDS, rebalance_by_day(cards, "obs_date"))
    return txn.read(UNRESOLVED_CARDS)


def read_listings_as_of(spark: SparkSession, store_dir: str, day: date) -> DataFrame:
    """Return the listings as they were before any crawl day later than ``day`` ran.

    Late pages apply on their observation date, so the result can differ from what was stored at
    the time. It is reconstructed from the later days' journal and needs no old store directories.
    """
    store = Store(spark, store_dir)
    snapshot = store.snapshot()
    later_days = [
        run_day
        for run_day in snapshot.notes.get(FINISHED_DAYS_KEY, ())
        if run_day > str(day)
    ]
    if not later_days:
        return snapshot.read(LISTINGS)
    journalled = store.snapshot(between_crawls.get_journalled_version(snapshot))
    return journal.roll_back_listings(
        journalled.read(LISTINGS), journalled.read(JOURNAL, later_days)
    )


def price_revisions(
    spark: SparkSession, store_dir: str, since_version: int = 0
) -> DataFrame:
    """Return the daily prices added, corrected or removed by late pages after ``since_version``.

    Consumers pass the highest ``version`` they have processed to receive each revision once.
    """
    revision_log = Store(spark, store_dir).read(revisions.PRICE_REVISIONS)
    return revisions.compute_net_revisions(
        revision_log.filter(revision_log["version"] > since_version)
    )


def verify_stale_listings(
    store_dir: str, day: date, detail_pages: DataFrame
) -> DataFrame:
    """Run only a day's verification step and return each stale vin's outcome and logged price.

    A verified listing is no longer stale, so rerunning the day only resolves listings whose page
    was missing the first time. Once a crawl has run on the store, parsed results are persisted
    for all of the day's pages, since a late page may still add vehicles they apply to.
    """
    with open_store(detail_pages.sparkSession, store_dir).commit() as txn:
        listings = txn.read(LISTINGS)
        stale = verification.find_stale_listings(listings, day)
        day_pages = detail_pages.filter(f"obs_date = DATE '{day}'")
        if between_crawls.get_latest_crawl_day(txn):
            details = checkpoint(
                pages.keep_first_fetches(pages.detail_specs(day_pages))
            )
        else:
            details = pages.parse_required_details(day_pages, stale.select("url"))
        checks = checkpoint(
            verification.classify_verification_outcomes(stale, details, day)
        )
        verdicts = verification.verdicts(checks)
        job_input = between_crawls.checked_pages(details)
        between_crawls.record_job_input(txn, CHECKED_PAGES, job_input, verdicts)
        updated_listings = verification.apply_verdicts(listings, verdicts)
        prices = verification.verified_prices(checks)
        logged_prices = txn.read(PRICE_HISTORY, [day])
        run_concurrently(
            txn.spark,
            lambda: write_listings(txn, updated_listings),
            lambda: txn.append(
                PRICE_HISTORY, history.exclude_logged_days(prices, logged_prices)
            ),
        )
    appended_prices = txn.last_written(PRICE_HISTORY).selectExpr(
        "vin", "price AS logged_price"
    )
    return checks.select("vin", "outcome").join(appended_prices, "vin", "left")
