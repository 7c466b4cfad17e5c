"""Tests for out-of-order and arbitrarily late pages, interleaved with writes from other jobs.

All pages, ads and VINs are synthetic. Each scenario triggers many small Spark jobs, so the
scenarios run concurrently.
"""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotwatch.operators.crawl_day import RETIREMENTS
from lotwatch.plans import daily, market_store
from lotwatch.queries.defaults import SITE_ROOT
from lotwatch.sources.store import Store
from lotwatch.sources.tables import (
    CLEANED_LISTINGS,
    DETAIL_PAGES,
    FETCH_LOG,
    LISTINGS,
    OBSERVATIONS,
    PRICE_HISTORY,
    RESULT_PAGES,
    VERIFICATIONS,
    stream_table,
)
from lotwatch.streaming.listings import stream_market_store, stream_verifications
from tests import odd_market, plain_crawl
from tests.compare import assert_rows
from tests.rows import as_tuples, make_df, june

_SUCCESSFUL_FETCH = dict(method="requests", status_code=200, search_scope="local")


def search(seq, day, page=1, **prices):
    cards = "".join(
        f'<div class="vehicle-card" data-listing-id="{ad}"><span class="primary-price">${price}'
        f'</span><a class="image-gallery-link" href="/{ad}"></a></div>'
        for ad, price in prices.items()
    )
    url = f"{SITE_ROOT}/search/?page={page}"
    return dict(_SUCCESSFUL_FETCH, seq=seq, url=url, obs_date=june(day), html=cards)


def detail(seq, day, ad, vin, price=None, unlisted=False):
    html = f'<span class="primary-price">${price}</span><dl><dt>VIN</dt><dd>{vin}</dd></dl>'
    html += '<spark-notification class="unlisted-notification" open>' * unlisted
    return dict(
        _SUCCESSFUL_FETCH,
        seq=seq,
        url=f"{SITE_ROOT}/{ad}",
        obs_date=june(day),
        html=html,
    )


def listing(vin, ad, price=500):
    defaults = dict(first_seen=june(0), last_seen=june(0), status="active")
    return dict(defaults, vin=vin, listing_id=ad, url=f"{SITE_ROOT}/{ad}", price=price)


def split_by_page_type(pages):
    return [
        [p for p in pages if ("/search/" in p["url"]) == is_search]
        for is_search in (True, False)
    ]


class Lot:
    """Test harness: a store, its ingestion job and a reference model with the same initial state."""

    def __init__(self, spark, folder, job="backfill"):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.store = Store(spark, str(folder / "store"))
        self.plain = plain_crawl.ReferenceMarket([], [])
        self.history = []

    def start_with(self, listings, history=()):
        data_dir = odd_market.write(
            self.folder, dict(listings=listings, price_history=history)
        )
        market_store.attach_store(self.spark, self.store.root, data_dir)
        self.plain, self.history = (
            plain_crawl.ReferenceMarket(listings, history),
            history,
        )

    def deliver(self, *pages):
        root, (searches, details) = self.store.root, split_by_page_type(pages)
        if self.job == "fetch log":
            return daily.crawl_from_fetch_log(
                root, self.rows(FETCH_LOG, *pages), SITE_ROOT
            )
        page_dfs = self.rows(RESULT_PAGES, *searches), self.rows(DETAIL_PAGES, *details)
        if self.job == "backfill":
            return daily.crawl_backfill(root, *page_dfs, SITE_ROOT)
        for day in sorted({page["obs_date"] for page in pages}):
            daily.daily_run(root, day, *page_dfs, SITE_ROOT)

    def rows(self, table, *rows):
        return make_df(self.spark, table, *rows).coalesce(2)

    def expect(self, *pages):
        """Apply the pages to the reference model as a single batch, in date order."""
        by_type = (
            plain_crawl.accepted(pages)
            if self.job == "fetch log"
            else split_by_page_type(pages)
        )
        for day in sorted({page["obs_date"] for page in pages}):
            self.plain.run_day(day, *by_type)

    def check(self):
        snapshot = self.store.snapshot()
        reference = self.plain
        listings = as_tuples(reference.listings.values(), LISTINGS.columns)
        assert_rows(snapshot.read(LISTINGS), listings)
        assert_rows(snapshot.read(CLEANED_LISTINGS).select(LISTINGS.columns), listings)
        initial_prices = as_tuples(self.history, ["vin", "date", "price"])
        new_keys = reference.prices.keys() - {row[:2] for row in initial_prices}
        new_prices = [(*vin_day, reference.prices[vin_day]) for vin_day in new_keys]
        assert_rows(
            snapshot.read(PRICE_HISTORY).drop("id"), initial_prices + new_prices
        )
        assert_rows(snapshot.read(RETIREMENTS), reference.retired)
        unresolved_df = daily.get_current_unresolved_cards(self.spark, self.store.root)
        assert_rows(
            unresolved_df, as_tuples(reference.unresolved, unresolved_df.columns)
        )


def a_page_more_than_a_week_late_releases_every_price_of_its_ad(lot):
    on_time = [search(day, day, ad=1000 - day) for day in range(1, 9)]
    late = detail(20, 1, "ad", "V1", 999)
    lot.deliver(*on_time)
    assert daily.get_current_unresolved_cards(lot.spark, lot.store.root).count() == 8
    daily.verify_stale_listings(lot.store.root, june(8), DETAIL_PAGES.empty(lot.spark))
    lot.deliver(*on_time, late)
    lot.expect(*on_time, late)
    assert len(lot.plain.prices) == 8 and lot.plain.listings["V1"]["price"] == 992
    lot.check()


def three_random_deliveries_end_as_one(lot, seed, growing):
    market = odd_market.generate_market_data(seed)
    rng = random.Random(seed)
    lot.start_with(market["listings"], market["price_history"])
    tables = (
        ["fetch_log"] if lot.job == "fetch log" else ["result_pages", "detail_pages"]
    )
    pages = [
        (rng.choice([0, 0, 0, 1, 2]), page) for name in tables for page in market[name]
    ]
    for batch in range(3):
        lot.deliver(
            *(
                page
                for arrival, page in pages
                if arrival == batch or growing and arrival < batch
            )
        )
    lot.expect(*(page for _, page in pages))
    assert lot.plain.retired and any(card["later_vin"] for card in lot.plain.unresolved)
    lot.check()


def a_skipped_day_takes_its_place_and_its_early_detail_pages_count(lot):
    skipped = search(1, 1, old=900)
    others = [
        detail(2, 1, "old", "V1", 900),
        search(3, 2, new=800),
        detail(4, 2, "new", "V1", 800),
    ]
    others += [search(5, 3, new=700), detail(6, 3, "old", "V1", unlisted=True)]
    assert lot.deliver(*others) == [june(2), june(3)]
    assert lot.deliver(skipped) == [june(1), june(2), june(3)]
    assert lot.deliver(skipped, *others) == []
    lot.expect(skipped, *others)
    assert lot.plain.retired == [("V1", june(3))] and len(lot.plain.unresolved) == 1
    lot.check()


def an_earlier_attempt_that_comes_late_takes_back_what_a_later_one_gave(lot):
    lot.start_with([listing("S1", "stored")])
    first = [
        search(5, 1, ad=900, stored=400),
        detail(6, 1, "ad", "WRONG", 900),
        search(7, 2, ad=8),
    ]
    late = [search(1, 1, ad=910), detail(2, 1, "ad", "RIGHT", 910)]
    lot.deliver(*first)
    lot.deliver(*late)
    lot.expect(*first, *late)
    assert lot.plain.prices == {("RIGHT", june(1)): 910, ("RIGHT", june(2)): 8}
    lot.check()


def records_saved_between_deliveries_stay_and_keep_their_turn(lot):
    def make_record(seq, day, vin, ad, price):
        return dict(seq=seq, obs_date=june(day), vin=vin, listing_id=ad, price=price)

    lot.start_with([listing("S1", "stored")])
    first = [search(1, 1, a=101, b=201, c=301), search(2, 3, a=103, b=203, c=303)]
    late = [detail(3, 1, "a", "A1", 101), detail(4, 1, "b", "B1", 201)]
    late.append(detail(5, 3, "stored", "S1", 403))
    records = [make_record(1, 2, "A1", "x", 102), make_record(2, 4, "B1", "y", 204)]
    records += [
        make_record(3, 4, "C1", "c", 304),
        make_record(4, 2, "S1", "stored", 402),
    ]
    last = search(6, 5, a=105, c=305, x=1)

    lot.deliver(*first)
    market_store.save_observations(lot.store.root, lot.rows(OBSERVATIONS, *records))
    lot.deliver(last)
    lot.deliver(late[0], search(7, 1, page=2, c=301))
    lot.deliver(*late, search(8, 3, page=2, a=1))

    lot.expect(*first, *late)
    for record in records:
        lot.plain.save(record)
    lot.expect(last)
    prices = {vin: row["price"] for vin, row in lot.plain.listings.items()}
    assert prices == dict(A1=105, B1=204, C1=305, S1=403)
    lot.check()


def a_relisting_and_a_retirement_by_other_jobs_survive_a_replay(lot):
    root = lot.store.root
    lot.start_with([listing("M1", "old"), listing("R1", "sold")])
    lot.deliver(search(1, 1, sold=490), search(2, 2, old=480))
    relisted = dict(listing("M1", "new", 470), seq=1, obs_date=june(2))
    market_store.save_with_relistings(root, lot.rows(OBSERVATIONS, relisted))
    unlisted_check = dict(seq=1, vin="R1", obs_date=june(2), outcome="unlisted")
    market_store.save_verifications(root, lot.rows(VERIFICATIONS, unlisted_check))
    lot.deliver(search(3, 3, new=460, old=1))
    lot.deliver(search(4, 1, page=2, old=495), search(5, 2, page=2, sold=485))
    assert_rows(
        lot.store.read(LISTINGS).select(
            "vin", "listing_id", "price", "last_seen", "status"
        ),
        [
            ("M1", "new", 460, june(3), "active"),
            ("R1", "sold", 485, june(2), "inactive"),
        ],
    )
    history_df = lot.store.read(PRICE_HISTORY).selectExpr("vin", "day(date)", "price")
    expected = [
        ("M1", 1, 495),
        ("M1", 2, 480),
        ("M1", 3, 460),
        ("R1", 1, 490),
        ("R1", 2, 485),
    ]
    assert_rows(history_df, expected)


def saved_checks_reach_the_vehicles_that_late_pages_bring(lot, log_prices):
    def make_check(seq, day, vin, price=None, outcome="listed"):
        return dict(seq=seq, obs_date=june(day), vin=vin, outcome=outcome, price=price)

    lot.start_with([listing("S1", "stored"), listing("S2", "sold")])
    first = [search(1, 1, a=101, b=201), detail(2, 1, "sold", "S2", unlisted=True)]
    late = [detail(3, 1, "a", "A1", 101), detail(4, 1, "b", "B1", 201)]
    late.append(search(5, 1, page=2, stored=450, sold=460, b=1))
    last = [search(6, 3, b=203, c=303), detail(7, 3, "c", "C1", 303)]
    checks = [
        make_check(1, 2, "A1", outcome="unlisted"),
        make_check(2, 2, "S2", outcome="unlisted"),
    ]
    checks += [
        make_check(3, 1, "B1", 191),
        make_check(4, 2, "B1", 192),
        make_check(5, 2, "B1", 182),
    ]
    checks += [
        make_check(6, 3, "B1", 193),
        make_check(7, 2, "S1"),
        make_check(8, 2, "C1", 292),
    ]
    save = (
        market_store.save_verified_prices
        if log_prices
        else market_store.save_verifications
    )

    lot.deliver(*first)
    save(lot.store.root, lot.rows(VERIFICATIONS, *checks, *checks))
    lot.deliver(*last)
    lot.deliver(*late[:2])
    lot.deliver(*late)

    lot.expect(*first, *late)
    lot.plain.save_checks(checks, log_prices)
    as_of_df = daily.read_listings_as_of(lot.spark, lot.store.root, june(2))
    assert_rows(as_of_df, as_tuples(lot.plain.listings.values(), LISTINGS.columns))
    lot.expect(*last)
    retired = [
        vin for vin, row in lot.plain.listings.items() if row["status"] == "inactive"
    ]
    assert sorted(retired) == ["A1", "S2"] and lot.plain.listings["S1"]["price"] == 450
    assert lot.plain.prices["B1", june(3)] == (193 if log_prices else 203)
    lot.check()


def streamed_checks_reach_the_vehicles_that_late_pages_bring(lot, start, feeds):
    lot.start_with([listing("S1", "stored")])
    first = search(1, 1, a=101, b=201)
    late = [detail(2, 1, "a", "A1", 101), detail(3, 1, "b", "B1", 201)]
    late.append(search(4, 1, page=2, stored=450))
    checks = [
        dict(seq=1, obs_date=june(2), vin="A1", outcome="unlisted", price=None),
        dict(seq=2, obs_date=june(2), vin="S1", outcome="unlisted", price=None),
        dict(seq=3, obs_date=june(2), vin="B1", outcome="listed", price=192),
    ]
    (lot.folder / "feeds").mkdir()
    folder = odd_market.write(lot.folder / "feeds", dict(verifications=checks))

    lot.deliver(first)
    input_streams = (stream_table(lot.spark, folder, feed) for feed in feeds)
    start(*input_streams, lot.store.root).awaitTermination()
    lot.deliver(*late)

    lot.expect(first, *late)
    lot.plain.save_checks(checks, log_prices=start is stream_market_store)
    lot.check()


def a_verification_on_its_own_reaches_the_vehicles_that_late_pages_bring(lot):
    lot.start_with([listing("S1", "stored")])
    first = search(1, 1, a=101, b=201)
    late = [detail(2, 1, "a", "A1", 101), detail(3, 1, "b", "B1", 201)]
    late.append(search(4, 1, page=2, stored=450))
    verification_pages = [
        detail(5, 2, "a", "A1", unlisted=True),
        detail(6, 2, "stored", "S1"),
    ]
    verification_pages += [detail(7, 2, "b", "B1", 192), detail(8, 2, "b", "B1", 182)]

    lot.deliver(first)
    daily.verify_stale_listings(
        lot.store.root, june(2), lot.rows(DETAIL_PAGES, *verification_pages)
    )
    lot.deliver(*late)

    lot.expect(first, *late)
    lot.plain.verify(june(2), verification_pages)
    # Only the daily crawl writes to the retirements table; standalone verification does not.
    assert (
        lot.plain.retired.pop() == ("A1", june(2))
        and lot.plain.prices["B1", june(2)] == 192
    )
    lot.check()


def a_record_that_changed_nothing_at_the_time_still_has_the_last_word(lot):
    lot.start_with([listing("S1", "stored")])
    first = search(1, 1, stored=490, twin=480)
    late = detail(2, 1, "twin", "S1", 480)
    record = dict(seq=1, obs_date=june(1), vin="S1", listing_id="stored", price=490)
    lot.deliver(first)
    market_store.save_listings(lot.store.root, lot.rows(OBSERVATIONS, record))
    lot.deliver(late)
    lot.expect(first, late)
    lot.plain.save(record)
    lot.check()


def revisions_tell_each_reader_what_changed_since_its_version(lot):
    def get_revisions(since_version):
        return daily.price_revisions(lot.spark, lot.store.root, since_version).drop(
            "version"
        )

    lot.start_with([listing(vin, vin.lower()) for vin in "ABCD"])
    lot.deliver(search(30, 1, a=10, b=20, d=40), search(31, 2, a=9))
    assert_rows(get_revisions(0), [])
    lot.deliver(search(20, 1, a=11, c=30, d=40))
    added = ("C", june(1), "added", None, 30)
    removed = ("B", june(1), "removed", 20, None)
    assert_rows(get_revisions(0), [("A", june(1), "corrected", 10, 11), added, removed])
    last_read_version = daily.price_revisions(lot.spark, lot.store.root).first().version
    lot.deliver(search(10, 1, a=10, b=21, c=30, d=40))
    new_revisions = [
        ("A", june(1), "corrected", 11, 10),
        ("B", june(1), "added", None, 21),
    ]
    assert_rows(get_revisions(last_read_version), new_revisions)
    assert_rows(get_revisions(0), [("B", june(1), "corrected", 20, 21), added])


def only_the_vehicles_concerned_are_written(lot):
    def capture_written_vins(table, job, *args):
        folder = Path(lot.store.root, table.name)
        existing_files = set(folder.rglob("*.parquet"))
        job(*args)
        new_files = set(folder.rglob("*.parquet")) - existing_files
        return sorted(
            vin for file in new_files for vin in pq.read_table(file)["vin"].to_pylist()
        )

    lot.start_with([listing(f"V{n}", f"ad{n}") for n in range(50)])
    pages = [search(1, 1, ad1=1, ad2=2, new=3), search(2, 2, ad2=2, new=3)]
    late = [detail(3, 1, "new", "N1", 3), detail(4, 1, "ad7", "V7", 7)]
    assert capture_written_vins(LISTINGS, lot.deliver, *pages) == ["V1", "V2", "V2"]
    assert capture_written_vins(PRICE_HISTORY, lot.deliver, late[0]) == ["N1", "N1"]
    assert capture_written_vins(LISTINGS, lot.deliver, late[1]) == ["V7"]
    lot.expect(*pages, *late)
    lot.check()
    row = dict(seq=1, obs_date=june(3), vin="V9", listing_id="ad9", outcome="unlisted")
    for save, feed in (
        (market_store.save_observations, OBSERVATIONS),
        (market_store.save_verifications, VERIFICATIONS),
    ):
        assert capture_written_vins(
            LISTINGS, save, lot.store.root, lot.rows(feed, row)
        ) == ["V9"]


def scenario_param(scenario, job="backfill", **kwargs):
    return pytest.param(
        partial(scenario, **kwargs), job, id=f"{scenario.__name__}-{job}"
    )


SCENARIOS = [
    scenario_param(a_page_more_than_a_week_late_releases_every_price_of_its_ad),
    scenario_param(
        a_page_more_than_a_week_late_releases_every_price_of_its_ad, "fetch log"
    ),
    scenario_param(
        a_page_more_than_a_week_late_releases_every_price_of_its_ad, "daily run"
    ),
    scenario_param(three_random_deliveries_end_as_one, seed=1, growing=False),
    scenario_param(
        three_random_deliveries_end_as_one, "fetch log", seed=2, growing=True
    ),
    scenario_param(records_saved_between_deliveries_stay_and_keep_their_turn),
    scenario_param(a_skipped_day_takes_its_place_and_its_early_detail_pages_count),
    scenario_param(
        an_earlier_attempt_that_comes_late_takes_back_what_a_later_one_gave, "fetch log"
    ),
    scenario_param(a_relisting_and_a_retirement_by_other_jobs_survive_a_replay),
    scenario_param(
        saved_checks_reach_the_vehicles_that_late_pages_bring, log_prices=True
    ),
    scenario_param(
        saved_checks_reach_the_vehicles_that_late_pages_bring,
        "fetch log",
        log_prices=False,
    ),
    scenario_param(
        streamed_checks_reach_the_vehicles_that_late_pages_bring,
        start=stream_verifications,
        feeds=[VERIFICATIONS],
    ),
    scenario_param(
        streamed_checks_reach_the_vehicles_that_late_pages_bring,
        "daily run",
        start=stream_market_store,
        feeds=[OBSERVATIONS, VERIFICATIONS],
    ),
    scenario_param(
        a_verification_on_its_own_reaches_the_vehicles_that_late_pages_bring,
        "daily run",
    ),
    scenario_param(a_record_that_changed_nothing_at_the_time_still_has_the_last_word),
    scenario_param(
        revisions_tell_each_reader_what_changed_since_its_version, "fetch log"
    ),
    scenario_param(only_the_vehicles_concerned_are_written),
]


@pytest.fixture(scope="module")
def running(request, spark, tmp_path_factory):
    selected = [
        t.callspec.params for t in request.session.items if t.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (scenario, job): pool.submit(
                scenario, Lot(spark, tmp_path_factory.mktemp("lot"), job)
            )
            for scenario, job in (
                (params["story"], params["job"]) for params in selected
            )
        }


@pytest.mark.parametrize("story, job", SCENARIOS)
def test_delivery_order_scenario(running, story, job):
    running[story, job].result()
