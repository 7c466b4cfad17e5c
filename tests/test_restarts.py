"""Interrupted or rerun batch jobs produce the same tables as a single successful run."""

import pytest

from lotwatch.functions.titles import DEFAULT_RULES
from lotwatch.operators.cleaning import clean_listings
from lotwatch.operators.selection import Selection
from lotwatch.operators.verification import apply_verifications
from lotwatch.plans import daily, ingest, market_store, publish
from lotwatch.queries.defaults import REFINED_RULES, SITE_ROOT
from lotwatch.sources.store import Transaction, Store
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
from tests import plain_crawl
from tests.compare import assert_rows
from tests.failures import stopped_after
from tests.rows import as_tuples, june, load


@pytest.fixture
def store(spark, tmp_path, small_dir):
    return market_store.attach_store(spark, str(tmp_path / "store"), small_dir)


def assert_store_equals(store, market, data_dir):
    assert_rows(
        store.read(LISTINGS), as_tuples(market.listings.values(), LISTINGS.columns)
    )
    initial_rows = as_tuples(load(data_dir, PRICE_HISTORY), ["vin", "date", "price"])
    new_keys = market.prices.keys() - {row[:2] for row in initial_rows}
    new_rows = [(*key, market.prices[key]) for key in new_keys]
    assert new_rows
    assert_rows(store.read(PRICE_HISTORY).drop("id"), initial_rows + new_rows)


def test_backfill_resumes_from_failed_day(spark, store, small_dir):
    pages = [
        read_table(spark, small_dir, table) for table in (RESULT_PAGES, DETAIL_PAGES)
    ]
    second_day = str(june(9))
    with stopped_after(
        Transaction, "append", lambda txn, *_: second_day in txn.days(PRICE_HISTORY)
    ):
        daily.crawl_backfill(store.root, *pages, SITE_ROOT)
    assert daily.crawl_backfill(store.root, *pages, SITE_ROOT) == [june(9), june(10)]

    version = store.snapshot().version
    daily.daily_run(store.root, june(8), *pages, SITE_ROOT)
    assert store.snapshot().version == version

    market = plain_crawl.ReferenceMarket(
        load(small_dir, LISTINGS), load(small_dir, PRICE_HISTORY)
    )
    for day in (8, 9, 10):
        market.run_day(
            june(day), load(small_dir, RESULT_PAGES), load(small_dir, DETAIL_PAGES)
        )
    assert_store_equals(store, market, small_dir)
    assert_rows(store.read(CLEANED_LISTINGS), clean_listings(store.read(LISTINGS)))


def test_daily_run_completes_after_empty_run_and_failed_run(spark, tmp_path, small_dir):
    pages = [
        read_table(spark, small_dir, table) for table in (RESULT_PAGES, DETAIL_PAGES)
    ]
    empty_pages = RESULT_PAGES.empty(spark), DETAIL_PAGES.empty(spark)
    assert daily.daily_run(str(tmp_path), june(8), *empty_pages, SITE_ROOT).isEmpty()
    with stopped_after(
        Transaction, "replace", lambda _, table, df: table is CLEANED_LISTINGS
    ):
        daily.daily_run(str(tmp_path), june(8), *pages, SITE_ROOT)
    cleaned = daily.daily_run(str(tmp_path), june(8), *pages, SITE_ROOT)

    market = plain_crawl.ReferenceMarket([], [])
    market.run_day(
        june(8), load(small_dir, RESULT_PAGES), load(small_dir, DETAIL_PAGES)
    )
    assert market.listings
    assert_rows(
        cleaned.select(LISTINGS.columns),
        as_tuples(market.listings.values(), LISTINGS.columns),
    )


def test_verify_stale_listings_is_idempotent(spark, store, small_dir):
    detail_pages = read_table(spark, small_dir, DETAIL_PAGES)
    with stopped_after(Transaction, "upsert", lambda *_: True):
        daily.verify_stale_listings(store.root, june(8), detail_pages)
    for _ in range(2):
        daily.verify_stale_listings(store.root, june(8), detail_pages)
    market = plain_crawl.ReferenceMarket(
        load(small_dir, LISTINGS), load(small_dir, PRICE_HISTORY)
    )
    market.verify(june(8), load(small_dir, DETAIL_PAGES))
    assert_store_equals(store, market, small_dir)


def test_update_segments_are_compacted_once_larger_than_base(spark, store, monkeypatch):
    monkeypatch.setattr(market_store, "_CHEAP_UPDATE_BYTES", 0)
    listings = store.read(LISTINGS)
    segment_counts = []
    for updates in (listings.limit(1), listings, listings, listings):
        with store.commit() as txn:
            market_store.write_listings(txn, updates)
        segment_counts.append(len(txn.segments(LISTINGS)))
    assert segment_counts[:2] == [2, 3] and 2 in segment_counts[2:]
    assert_rows(store.read(LISTINGS), listings)


def test_prices_are_appended_once(spark, store, small_dir):
    observations = read_table(spark, small_dir, OBSERVATIONS)
    before = store.read(PRICE_HISTORY)
    with stopped_after(Transaction, "append", lambda *_: True):
        market_store.save_prices(store.root, observations)
    added = market_store.save_prices(store.root, observations)
    assert not added.isEmpty()
    assert market_store.save_prices(store.root, observations).isEmpty()
    assert_rows(store.read(PRICE_HISTORY), before.union(added))


def test_save_verified_prices_is_atomic_and_idempotent(spark, store, small_dir):
    checks = read_table(spark, small_dir, VERIFICATIONS)
    before = store.snapshot()
    with stopped_after(Transaction, "append", lambda *_: True):
        market_store.save_verified_prices(store.root, checks)
    assert store.snapshot().version == before.version
    added = market_store.save_verified_prices(store.root, checks)
    assert (
        not added.isEmpty()
        and market_store.save_verified_prices(store.root, checks).isEmpty()
    )
    assert_rows(store.read(PRICE_HISTORY), before.read(PRICE_HISTORY).union(added))
    assert_rows(
        store.read(LISTINGS), apply_verifications(before.read(LISTINGS), checks)
    )


def test_save_with_relistings_is_idempotent(spark, store, small_dir):
    observations = read_table(spark, small_dir, OBSERVATIONS)
    first, second = (
        market_store.save_with_relistings(store.root, observations) for _ in range(2)
    )
    assert not first.filter("moved").isEmpty() and second.filter("moved").isEmpty()
    assert_rows(store.read(LISTINGS), first.select(LISTINGS.columns))


def test_changed_title_rules_rebuild_cleaned_table_and_persist(spark, store):
    versions = []
    for rules in (None, DEFAULT_RULES, REFINED_RULES, REFINED_RULES, None):
        cleaned = market_store.get_current_cleaned_table(spark, store.root, rules)
        versions.append(store.snapshot().version)
    assert versions == [2, 2, 3, 3, 3]
    assert_rows(cleaned, clean_listings(store.read(LISTINGS), REFINED_RULES))


def test_date_repair_and_history_compaction_are_idempotent(spark, store):
    expected = store.read(LISTINGS).drop("first_seen", "last_seen")
    for expect_empty in (False, True):
        assert (
            market_store.repair_seen_dates(spark, store.root).isEmpty() is expect_empty
        )
        compacted = market_store.compact_history(spark, store.root)
        assert compacted.filter("rows_removed > 0").isEmpty() is expect_empty
    assert_rows(store.read(LISTINGS).drop("first_seen", "last_seen"), expected)


def test_accepted_pages_keep_their_bodies_and_are_stored_once(
    spark, tmp_path, small_dir
):
    fetch_log = read_table(spark, small_dir, FETCH_LOG)
    cutoff_seq = sorted(row["seq"] for row in load(small_dir, FETCH_LOG))[100]
    for attempts in (fetch_log.filter(f"seq < {cutoff_seq}"), fetch_log, fetch_log):
        stored = ingest.store_accepted_pages(str(tmp_path), attempts)
    result_pages, detail_pages = plain_crawl.accepted(load(small_dir, FETCH_LOG))
    assert_rows(stored, as_tuples(result_pages + detail_pages, stored.columns))


def test_ingest_pages_is_idempotent_and_records_can_be_saved(
    spark, store, tmp_path, small_dir
):
    input_tables = RESULT_PAGES, DETAIL_PAGES, LISTINGS
    inputs = [read_table(spark, small_dir, table) for table in input_tables]
    first, second = (
        ingest.ingest_pages(str(tmp_path), *inputs, SITE_ROOT) for _ in range(2)
    )
    assert_rows(second, first)

    market_store.save_records(store.root, second)
    market = plain_crawl.ReferenceMarket(
        load(small_dir, LISTINGS), load(small_dir, PRICE_HISTORY)
    )
    records = plain_crawl.records(*(load(small_dir, table) for table in input_tables))
    for record in sorted(records, key=lambda record: record["obs_date"]):
        market.save(record)
    assert_store_equals(store, market, small_dir)


def test_republishing_replaces_all_reports_without_modifying_market_store(
    spark, store, tmp_path
):
    output = Store(spark, str(tmp_path / "reports"))
    version = store.snapshot().version
    first, second = (
        publish.publish_market_reports(
            spark, store.root, output.root, june(7), selections, unselected_drops=False
        )
        for selections in (
            {"near": Selection(scope="local")},
            {"none": Selection(["no such model"])},
        )
    )
    alerted = first["near", "deal_alerts"].join(store.read(LISTINGS), "vin")
    assert_rows(alerted.select("search_scope").distinct(), [("local",)])
    assert (
        len(second)
        == len(output.snapshot().tables)
        == len(output.unused_folders(1))
        == 7
    )
    for _, report in second:
        stored = output.read(output.snapshot().table(f"none/{report}"))
        assert stored.dtypes == first["near", report].dtypes and stored.isEmpty()
    assert store.snapshot().version == version
