"""Record listing changes made by other jobs between crawl runs so they can be replayed.

A late page changes the state such a job would have seen: for example, it may add a vehicle that a
check reported as sold. Jobs that save records or verify listings therefore persist their input,
reduced to one row per vin or url, and are rerun during a replay. For any other job, only the edits
are captured, by diffing the listings before and after. Streams also persist checks that matched no
vehicle.

All records are partitioned under the latest crawl day, with the store version as their step.
Nothing is recorded until a crawl has run on the store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators import history, journal, merge, verification
from lotwatch.operators.journal import JOURNAL, EXTERNAL_EDITS
from lotwatch.sources.store import PINNED_VERSIONS_KEY, Transaction, Snapshot, Store
from lotwatch.sources.tables import LISTINGS, PRICE_HISTORY, Table

# Metadata key for the finished crawl days and their shipping rates.
FINISHED_DAYS_KEY = "finished crawl days"

_CRAWL_PIN = "crawl"


class JobResult(NamedTuple):
    """The updated state of the listings a job affects, and the prices it needs to log."""

    listings: DataFrame
    offers: DataFrame


class ReplayableJob(NamedTuple):
    """A job type: its input table, key column, and function that applies an input to listings."""

    table: str
    key: str
    run: Callable[[DataFrame, DataFrame], JobResult]


def _apply_sightings(seen: DataFrame, listings: DataFrame) -> JobResult:
    # A record's price is logged regardless of listing state, so the original run already logged it.
    empty_prices = PRICE_HISTORY.empty(seen.sparkSession)
    return JobResult(merge.upsert_sightings(listings, seen), empty_prices)


def _apply_verdicts(judged: DataFrame, listings: DataFrame) -> JobResult:
    matched_prices = judged.join(listings, "vin", "left_semi").selectExpr(
        "vin", "inline(waiting)"
    )
    return JobResult(verification.apply_verdicts(listings, judged), matched_prices)


def _apply_page_checks(pages: DataFrame, listings: DataFrame) -> JobResult:
    day = pages.first()["fetched_on"]
    details = pages.withColumnRenamed("fetched_on", "obs_date")
    stale = verification.find_stale_listings(listings, day)
    checks = verification.classify_verification_outcomes(stale, details, day)
    updated_listings = verification.apply_verdicts(
        listings, verification.verdicts(checks)
    )
    return JobResult(updated_listings, verification.verified_prices(checks))


FEED_SIGHTINGS = ReplayableJob("saved_feed_sightings", "vin", _apply_sightings)
PAGE_SIGHTINGS = ReplayableJob("saved_page_sightings", "vin", _apply_sightings)
VERDICTS = ReplayableJob("saved_verdicts", "vin", _apply_verdicts)
CHECKED_PAGES = ReplayableJob("checked_pages", "url", _apply_page_checks)


def with_pending_prices(verdicts: DataFrame, pending_prices: DataFrame) -> DataFrame:
    """Build the ``VERDICTS`` input: each verdict with the prices to log once its vehicle exists."""
    prices_by_vin = pending_prices.groupBy("vin").agg(
        F.expr("collect_list(struct(id, date, price)) waiting")
    )
    return verdicts.join(prices_by_vin, "vin", "left")


def checked_pages(details: DataFrame) -> DataFrame:
    """Build the ``CHECKED_PAGES`` input from one day's parsed detail pages, one per url."""
    return details.selectExpr(
        "url", "seq", "unlisted", "price", "obs_date AS fetched_on"
    )


def get_latest_crawl_day(market: Snapshot) -> date | None:
    return max(
        map(date.fromisoformat, market.notes.get(FINISHED_DAYS_KEY, ())), default=None
    )


def get_journalled_version(market: Snapshot) -> int:
    """Return the latest version whose listings the journal covers. Requires a prior crawl."""
    return market.notes[PINNED_VERSIONS_KEY][_CRAWL_PIN]


def record_external_edits(txn: Transaction) -> None:
    """Record listing changes that are not yet in the journal.

    Must be called first in every transaction that writes to the journal.
    """
    pinned_versions = txn.notes.setdefault(PINNED_VERSIONS_KEY, {})
    step = txn.changed_at(LISTINGS)
    journalled_version, pinned_versions[_CRAWL_PIN] = (
        pinned_versions.get(_CRAWL_PIN),
        txn.version,
    )
    if not get_latest_crawl_day(txn) or step <= journalled_version:
        return
    before = Store(txn.spark, txn.root).snapshot(journalled_version).read(LISTINGS)
    edits = journal.diff_listings(before, txn.read(LISTINGS))
    txn.append(EXTERNAL_EDITS, _with_journal_position(edits, txn, step))
    txn.append(JOURNAL, JOURNAL.conform(txn.last_written(EXTERNAL_EDITS)))


def record_job_input(
    txn: Transaction, job: ReplayableJob, job_input: DataFrame, vins: DataFrame
) -> None:
    """Persist ``job_input`` before the job writes the listings for the distinct ``vins``."""
    if not get_latest_crawl_day(txn):
        return
    record_external_edits(txn)
    _append_input(txn, job, job_input)
    before_images = journal.attach_before_images(txn.read(LISTINGS), vins.select("vin"))
    txn.append(
        JOURNAL,
        JOURNAL.conform(_with_journal_position(before_images, txn, txn.version)),
    )


def record_unmatched_checks(
    txn: Transaction, checks: DataFrame, matched: DataFrame, logs_prices: bool
) -> None:
    """Persist a stream's ``checks`` for vins not in ``matched``, since they produce no edit."""
    if get_latest_crawl_day(txn):
        unmatched = verification.verdicts(checks).join(matched, "vin", "left_anti")
        prices = verification.verified_prices(checks.filter(F.lit(logs_prices)))
        _append_input(
            txn,
            VERDICTS,
            with_pending_prices(unmatched, history.deduplicate_daily_prices(prices)),
        )


def read_job_inputs(
    market: Snapshot, days: Iterable[str]
) -> dict[ReplayableJob, DataFrame]:
    """Read each job type's inputs saved under crawl ``days``, with ``obs_date`` and ``step``."""
    return {
        job: market.read(market.table(job.table), days)
        for job in (FEED_SIGHTINGS, PAGE_SIGHTINGS, VERDICTS, CHECKED_PAGES)
        if job.table in market.tables
    }


def _append_input(txn: Transaction, job: ReplayableJob, job_input: DataFrame) -> None:
    records = _with_journal_position(job_input, txn, txn.version)
    txn.append(
        Table.like(job.table, records.schema, partition_by=["obs_date"]), records
    )


def _with_journal_position(df: DataFrame, market: Snapshot, step: int) -> DataFrame:
    day = get_latest_crawl_day(market)
    return df.selectExpr("*", f"{step}L AS step", f"DATE '{day}' AS obs_date")
