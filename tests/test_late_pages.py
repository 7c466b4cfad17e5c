"""Tests that ingesting a day's pages in several batches gives the same result as a single batch."""

import pytest

from lotwatch.plans import daily, ingest, market_store
from lotwatch.plans.parsed_pages import PARSED_DETAILS
from lotwatch.queries.defaults import SITE_ROOT
from lotwatch.sources.store import Transaction
from lotwatch.sources.tables import (
    DETAIL_PAGES,
    FETCH_LOG,
    LISTINGS,
    OBSERVATIONS,
    PRICE_HISTORY,
    RESULT_PAGES,
    read_table,
)
from tests import plain_crawl
from tests.compare import assert_rows
from tests.failures import stopped_after
from tests.rows import make_df, june, load
from tests.test_restarts import assert_store_equals


@pytest.fixture
def store(spark, tmp_path, small_dir):
    return market_store.attach_store(spark, str(tmp_path / "store"), small_dir)


@pytest.fixture
def market(small_dir):
    return plain_crawl.ReferenceMarket(
        load(small_dir, LISTINGS), load(small_dir, PRICE_HISTORY)
    )


def make_search_page(seq, scope, price):
    # The page content is synthetic.
    card = f'<div class="vehicle-card" data-listing-id="ad"><span class="primary-price">${price}'
    url = f"{SITE_ROOT}/search/?maximum_distance={'all' if scope == 'national' else 50}"
    response = dict(method="requests", status_code=200, html=card + "</span></div>")
    return dict(response, seq=seq, url=url, search_scope=scope, obs_date=june(1))


@pytest.mark.parametrize(
    "source", [RESULT_PAGES, FETCH_LOG], ids=lambda table: table.name
)
def test_late_local_card_replaces_national_card(spark, tmp_path, source):
    listings = make_df(spark, LISTINGS, dict(vin="a", listing_id="ad"))
    pages = [make_search_page(1, "national", 200), make_search_page(2, "local", 100)]
    for batch_df in (
        make_df(spark, source, *pages[:1]),
        make_df(spark, source, *pages),
    ):
        if source is FETCH_LOG:
            records = ingest.ingest_fetch_log(
                str(tmp_path), batch_df, listings, SITE_ROOT
            )
        else:
            details = DETAIL_PAGES.empty(spark)
            records = ingest.ingest_pages(
                str(tmp_path), batch_df, details, listings, SITE_ROOT
            )
    assert_rows(records.select("search_scope", "price"), [("local", 100)])


def test_daily_run_ingests_late_search_pages(spark, store, market, small_dir):
    searches, details = (
        read_table(spark, small_dir, t) for t in (RESULT_PAGES, DETAIL_PAGES)
    )
    for batch_df in (RESULT_PAGES.empty(spark), searches):
        daily.daily_run(store.root, june(8), batch_df, details, SITE_ROOT)
    market.run_day(
        june(8), load(small_dir, RESULT_PAGES), load(small_dir, DETAIL_PAGES)
    )
    assert_store_equals(store, market, small_dir)


def test_late_detail_pages_trigger_reprocessing_of_later_days(
    spark, store, market, small_dir
):
    searches = read_table(spark, small_dir, RESULT_PAGES).filter(
        f"obs_date < '{june(10)}'"
    )
    details = read_table(spark, small_dir, DETAIL_PAGES)
    on_time = details.filter(f"obs_date > '{june(8)}'")
    assert daily.crawl_backfill(store.root, searches, on_time, SITE_ROOT) == [
        june(8),
        june(9),
    ]
    with stopped_after(
        Transaction, "append", lambda _, table, df: table is PARSED_DETAILS
    ):
        daily.crawl_backfill(store.root, searches, details, SITE_ROOT)
    assert daily.crawl_backfill(store.root, searches, details, SITE_ROOT) == [
        june(8),
        june(9),
    ]
    for day in (8, 9):
        market.run_day(
            june(day), load(small_dir, RESULT_PAGES), load(small_dir, DETAIL_PAGES)
        )
    assert_store_equals(store, market, small_dir)


def test_fetch_log_in_two_batches_matches_reference(spark, store, market, small_dir):
    attempts = load(small_dir, FETCH_LOG)
    log = read_table(spark, small_dir, FETCH_LOG)
    days = sorted({attempt["obs_date"] for attempt in attempts})
    partial_log = log.filter(f"obs_date < '{days[-1]}' OR hash(seq) > 0")
    assert daily.crawl_from_fetch_log(store.root, partial_log, SITE_ROOT) == days
    assert daily.crawl_from_fetch_log(store.root, log, SITE_ROOT) == days[-1:]
    assert daily.crawl_from_fetch_log(store.root, log, SITE_ROOT) == []

    def get_inactive_vins():
        return {
            vin
            for vin, listing in market.listings.items()
            if listing["status"] != "active"
        }

    retired = []
    for day in days:
        already_inactive = get_inactive_vins()
        market.run_day(day, *plain_crawl.accepted(attempts))
        retired += [(vin, day) for vin in get_inactive_vins() - already_inactive]
    assert retired
    assert_store_equals(store, market, small_dir)
    assert_rows(store.read(daily.RETIREMENTS), retired)


def test_late_pages_preserve_writes_from_other_jobs(spark, tmp_path):
    def run_daily(*pages):
        page_dfs = make_df(spark, RESULT_PAGES, *pages), DETAIL_PAGES.empty(spark)
        return daily.daily_run(str(tmp_path), june(1), *page_dfs, SITE_ROOT)

    def save_listing(vin, listing_id):
        record = dict(
            seq=1, obs_date=june(0), vin=vin, listing_id=listing_id, price=300
        )
        market_store.save_listings(str(tmp_path), make_df(spark, OBSERVATIONS, record))

    save_listing("a", "ad")
    run_daily(make_search_page(1, "national", 200))
    save_listing("b", "other ad")
    cleaned = run_daily(
        make_search_page(1, "national", 200), make_search_page(2, "local", 100)
    )
    assert_rows(cleaned.select("vin", "price"), [("a", 100), ("b", 300)])


def test_reprocessing_preserves_late_pages_merged_into_earlier_day(spark, tmp_path):
    def run_daily(day, *pages):
        batch_df = make_df(
            spark, RESULT_PAGES, *(dict(page, obs_date=june(day)) for page in pages)
        )
        daily.daily_run(
            str(tmp_path), june(day), batch_df, DETAIL_PAGES.empty(spark), SITE_ROOT
        )

    record = dict(seq=1, obs_date=june(0), vin="a", listing_id="ad")
    market_store.save_listings(str(tmp_path), make_df(spark, OBSERVATIONS, record))
    unpriced = make_search_page(1, "national", "")
    run_daily(1, unpriced)
    run_daily(2, unpriced)
    run_daily(1, unpriced, make_search_page(2, "local", 100))
    run_daily(2, unpriced, make_search_page(3, "local", 90))
    history_df = market_store.open_store(spark, str(tmp_path)).read(PRICE_HISTORY)
    assert_rows(history_df.select("date", "price"), [(june(1), 100), (june(2), 90)])
