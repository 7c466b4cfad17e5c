"""Batch jobs that create the market store and load records into it.

Each job is a single commit and is safe to interrupt and retry. Jobs that save records or
verifications shuffle and write only the affected listings, and persist their input so it can be
replayed when pages arrive late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.titles import DEFAULT_RULES, TitleRules
from lotwatch.operators import cleaning, history, merge, quality, verification
from lotwatch.operators.cards import FEED_ORDER, PAGE_ORDER
from lotwatch.plans import between_crawls
from lotwatch.plans.between_crawls import FEED_SIGHTINGS, PAGE_SIGHTINGS, VERDICTS
from lotwatch.scaling.bloom import prefilter_by_keys
from lotwatch.scaling.concurrency import run_concurrently
from lotwatch.scaling.days import rebalance_by_day, count_rows_per_day
from lotwatch.scaling.workspace import checkpoint
from lotwatch.sources import files
from lotwatch.sources.store import Transaction, Snapshot, Store
from lotwatch.sources.tables import (
    CLEANED_LISTINGS,
    LISTINGS,
    PRICE_HISTORY,
    Table,
    table_path,
)

BASE_TABLES = (LISTINGS, PRICE_HISTORY)

_OWN_RULES = "own title rules"
_CHEAP_UPDATE_BYTES = 64 << 20


def open_store(spark: SparkSession, store_dir: str) -> Store:
    """Open a store, creating empty listings and price history tables if they do not exist."""
    store = Store(spark, store_dir)
    with store.commit() as txn:
        for table in BASE_TABLES:
            txn.create(table)
    return store


def attach_store(
    spark: SparkSession,
    store_dir: str,
    data_dir: str,
    tables: Sequence[Table] = BASE_TABLES,
) -> Store:
    """Create a store backed by the tables in ``data_dir``, without copying or modifying them."""
    store = Store(spark, store_dir)
    with store.commit() as txn:
        for table in tables:
            txn.attach(table, table_path(data_dir, table))
    return store


def load_store(store_dir: str, listings: DataFrame, price_history: DataFrame) -> Store:
    """Copy existing tables into a store. The store must be empty to prevent data loss."""
    store = open_store(listings.sparkSession, store_dir)
    with store.commit() as txn:
        if not all(txn.read(table).isEmpty() for table in BASE_TABLES):
            raise ValueError(f"the store {store_dir} already holds data")
        run_concurrently(
            store.spark,
            lambda: txn.replace(LISTINGS, listings),
            lambda: txn.replace(PRICE_HISTORY, rebalance_by_day(price_history, "date")),
        )
    return store


def write_listings(txn: Transaction, updates: DataFrame) -> None:
    """Upsert new and changed listings, leaving the rest in place.

    Updates are merged on every read, so the table is compacted first once its update segments
    exceed both the size of the base segment and ``_CHEAP_UPDATE_BYTES``.
    """
    table_dir = files.join(txn.root, LISTINGS.name)
    segment_sizes = [
        files.size(txn.spark, table_dir, segment) for segment in txn.segments(LISTINGS)
    ]
    if sum(segment_sizes[1:]) > max([_CHEAP_UPDATE_BYTES, *segment_sizes[:1]]):
        txn.merge_segments(LISTINGS)
    txn.upsert(LISTINGS, updates)


def _merge_listings(
    txn: Transaction, records: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> None:
    sightings = checkpoint(merge.sightings(records, order_by))
    job = FEED_SIGHTINGS if order_by == FEED_ORDER else PAGE_SIGHTINGS
    between_crawls.record_job_input(txn, job, sightings, sightings)
    existing_listings = prefilter_by_keys(txn.read(LISTINGS), sightings, ["vin"])
    write_listings(txn, merge.upsert_sightings(existing_listings, sightings))


def _log_prices(
    txn: Transaction, records: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> None:
    new_prices = history.get_unlogged_prices(txn.read(PRICE_HISTORY), records, order_by)
    txn.append(PRICE_HISTORY, rebalance_by_day(new_prices, "date"))


def _save_listings_and_prices(
    store_dir: str, records: DataFrame, order_by: Sequence[str]
) -> None:
    with open_store(records.sparkSession, store_dir).commit() as txn:
        run_concurrently(
            txn.spark,
            lambda: _merge_listings(txn, records, order_by),
            lambda: _log_prices(txn, records, order_by),
        )


def save_listings(store_dir: str, observations: DataFrame) -> DataFrame:
    """Merge observations into the listings table and return the updated table."""
    with open_store(observations.sparkSession, store_dir).commit() as txn:
        _merge_listings(txn, merge.filter_valid_observations(observations))
    return txn.read(LISTINGS)


def save_prices(store_dir: str, observations: DataFrame) -> DataFrame:
    """Append daily prices missing from the price history and return the appended rows."""
    with open_store(observations.sparkSession, store_dir).commit() as txn:
        _log_prices(txn, merge.filter_valid_observations(observations))
    return txn.last_written(PRICE_HISTORY)


def save_observations(store_dir: str, observations: DataFrame) -> None:
    """Perform ``save_listings`` and ``save_prices`` in a single commit."""
    _save_listings_and_prices(
        store_dir, merge.filter_valid_observations(observations), FEED_ORDER
    )


def save_records(store_dir: str, listing_records: DataFrame) -> None:
    """Like ``save_observations``, for records that the ingest jobs extract from pages."""
    _save_listings_and_prices(store_dir, listing_records, PAGE_ORDER)


def _verify_listings(
    txn: Transaction, verifications: DataFrame, pending_prices: DataFrame
) -> None:
    verdicts = checkpoint(verification.verdicts(verifications))
    job_input = between_crawls.with_pending_prices(verdicts, pending_prices)
    between_crawls.record_job_input(txn, VERDICTS, job_input, verdicts)
    existing_listings = prefilter_by_keys(txn.read(LISTINGS), verdicts, ["vin"])
    write_listings(txn, verification.apply_verdicts(existing_listings, verdicts))


def save_verifications(store_dir: str, verifications: DataFrame) -> DataFrame:
    """Apply verification results to the listings table and return the updated table."""
    with open_store(verifications.sparkSession, store_dir).commit() as txn:
        _verify_listings(txn, verifications, PRICE_HISTORY.empty(txn.spark))
    return txn.read(LISTINGS)


def save_verified_prices(store_dir: str, verifications: DataFrame) -> DataFrame:
    """Perform ``save_verifications`` and append the verified prices in the same commit.

    For each stored vehicle, the first verified price of each day is appended unless the history
    already has a row for that VIN and day. Returns the appended rows.
    """
    with open_store(verifications.sparkSession, store_dir).commit() as txn:
        verified_prices = verification.verified_prices(verifications)
        matched_prices, pending_prices = (
            history.deduplicate_daily_prices(verified_prices).join(
                txn.read(LISTINGS), "vin", join_type
            )
            for join_type in ("left_semi", "left_anti")
        )
        existing_prices = txn.read(
            PRICE_HISTORY, count_rows_per_day(verified_prices, "date")
        )
        new_prices = rebalance_by_day(
            history.exclude_logged_days(matched_prices, existing_prices), "date"
        )
        run_concurrently(
            txn.spark,
            lambda: _verify_listings(txn, verifications, pending_prices),
            lambda: txn.append(PRICE_HISTORY, new_prices),
        )
    return txn.last_written(PRICE_HISTORY)


def save_with_relistings(store_dir: str, observations: DataFrame) -> DataFrame:
    """Merge observations into the listings table, updating relisted vehicles to their current ads.

    Returns the updated listings with ``moved`` and ``reactivated`` flags.
    """
    with open_store(observations.sparkSession, store_dir).commit() as txn:
        records = merge.filter_valid_observations(observations)
        merged_listings = checkpoint(
            merge.upsert_with_relistings(txn.read(LISTINGS), records)
        )
        txn.replace(LISTINGS, merged_listings)
    return merged_listings


def get_title_rules(market: Snapshot) -> TitleRules:
    """Return the store's most recently configured title rules, falling back to the defaults."""
    rules_json = market.notes.get(_OWN_RULES)
    return TitleRules.from_json(rules_json) if rules_json else DEFAULT_RULES


def is_cleaned_table_current(market: Snapshot, rules: TitleRules | None = None) -> bool:
    """Return whether the cleaned table reflects the current listings and, if given, ``rules``."""
    is_newer = market.changed_at(CLEANED_LISTINGS) > market.changed_at(LISTINGS)
    return is_newer and rules in (None, get_title_rules(market))


def refresh_cleaned(
    spark: SparkSession, store_dir: str, rules: TitleRules | None = None
) -> DataFrame:
    """Rebuild the cleaned table from the stored listings and return it.

    If given, ``rules`` are persisted and used by later jobs that do not specify their own.
    """
    with open_store(spark, store_dir).commit() as txn:
        if rules:
            txn.notes[_OWN_RULES] = None if rules == DEFAULT_RULES else rules.to_json()
        cleaned = cleaning.clean_listings(txn.read(LISTINGS), get_title_rules(txn))
        txn.replace(CLEANED_LISTINGS, cleaned)
    return txn.read(CLEANED_LISTINGS)


def get_current_cleaned_table(
    spark: SparkSession, store_dir: str, rules: TitleRules | None = None
) -> DataFrame:
    """Return the cleaned table, rebuilding it first if the listings or rules have changed."""
    market = Store(spark, store_dir).snapshot()
    if is_cleaned_table_current(market, rules):
        return market.read(CLEANED_LISTINGS)
    return refresh_cleaned(spark, store_dir, rules)


def compact_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compact the price history into a single segment, deduplicated by VIN and day.

    Returns the retained rows with information about the duplicates each one replaced.
    """
    with open_store(spark, store_dir).commit() as txn:
        compacted = checkpoint(history.compact_price_history(txn.read(PRICE_HISTORY)))
        txn.replace(PRICE_HISTORY, rebalance_by_day(compacted, "date"))
    return compacted


def merge_segments(spark: SparkSession, store_dir: str) -> list[str]:
    """Compact all multi-segment tables in any store and return their names.

    This is only a read optimisation; batch and streaming jobs already limit the segment count.
    """
    with Store(spark, store_dir).commit() as txn:
        tables = [txn.table(name) for name in txn.tables]
        fragmented_tables = [table for table in tables if len(txn.segments(table)) > 1]
        for table in fragmented_tables:
            txn.merge_segments(table)
    return [table.name for table in fragmented_tables]


def repair_seen_dates(spark: SparkSession, store_dir: str) -> DataFrame:
    """Backfill missing ``first_seen`` and ``last_seen`` dates and return the repaired listings."""
    with open_store(spark, store_dir).commit() as txn:
        repaired = quality.backfill_seen_dates(
            txn.read(LISTINGS), txn.read(PRICE_HISTORY)
        )
        txn.upsert(LISTINGS, repaired)
    return txn.last_written(LISTINGS)
