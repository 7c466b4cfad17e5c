"""Tests that a streaming crawl matches a batch run over the pages received so far.

All pages, ads and VINs are synthetic.
"""

import shutil
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotwatch import cli
from lotwatch.plans import daily, market_store
from lotwatch.sources.tables import DETAIL_PAGES, FETCH_LOG, LISTINGS, RESULT_PAGES
from tests import odd_market
from tests.rows import arrow, june
from tests.test_delivery_order import Lot, split_by_page_type, detail, listing, search


class StreamedLot(Lot):
    """Test harness that writes pages as Parquet files and streams them in through the CLI."""

    def arrive(self, table, pages):
        folder = self.folder / "feeds" / f"{table.name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow(table, pages), folder / f"{len(list(folder.iterdir()))}.parquet"
        )

    def work_off(self, *options):
        stream_name = "crawl-from-log" if self.job == "fetch log" else "crawl"
        path_args = "--store", self.store.root, "--data", str(self.folder / "feeds")
        cli.main(["stream", stream_name, *path_args, *options], self.spark)

    def stream(self, pages, *options):
        for table, table_pages in zip(
            (RESULT_PAGES, DETAIL_PAGES), split_by_page_type(pages)
        ):
            self.arrive(table, table_pages)
        self.work_off(*options)

    def check(self):
        market_store.get_current_cleaned_table(self.spark, self.store.root)
        super().check()


def attempts_of_all_days_arrive_mixed_up(lot):
    lot.job, market = "fetch log", odd_market.generate_market_data(seed=3)
    lot.start_with(market["listings"], market["price_history"])
    for offset in range(2):
        lot.arrive(FETCH_LOG, market["fetch_log"][offset::2])
        lot.work_off()
    lot.expect(*market["fetch_log"])
    assert lot.plain.retired and lot.plain.unresolved
    lot.check()


def a_card_that_comes_after_its_check_takes_back_the_retirement(lot):
    lot.start_with([listing("S1", "stored")])
    details = [
        detail(1, 1, "stored", "S1", unlisted=True),
        detail(2, 1, "new", "N1", 900),
    ]
    initial = [search(3, 1, new=910)]
    late = [search(4, 1, page=2, stored=450), search(5, 2, new=8)]
    lot.stream(details)
    assert [row.status for row in lot.store.read(LISTINGS).collect()] == ["active"]
    lot.stream(initial)
    assert lot.store.read(LISTINGS).filter("status = 'inactive'").first().vin == "S1"
    lot.stream(late)
    lot.expect(*details, *initial, *late)
    assert not lot.plain.retired
    lot.check()


def pages_that_the_store_has_change_nothing_even_under_a_new_checkpoint(lot):
    pages = [search(1, 1, ad=900), detail(2, 1, "ad", "V1", 900), search(3, 2, ad=800)]
    lot.deliver(*pages[:2])
    lot.stream(pages)
    shutil.rmtree(lot.folder / "store" / "_streams")
    lot.stream(pages)
    lot.expect(*pages)
    lot.check()


def the_site_and_the_shipping_rate_are_the_given_ones(lot):
    page = search(1, 1, ad=900)
    page["html"] = page["html"].replace(
        "<a ", '<div class="miles-from">Town (10 mi.)</div><a '
    )
    detail_page = dict(detail(2, 1, "ad", "V1", 900), url="https://other.example/ad")
    lot.stream(
        [page, detail_page],
        "--site-root",
        "https://other.example",
        "--shipping-rate",
        "2",
    )
    assert lot.store.read(LISTINGS).select("vin", "shipping_cost").collect() == [
        ("V1", 20)
    ]


SCENARIOS = [
    attempts_of_all_days_arrive_mixed_up,
    a_card_that_comes_after_its_check_takes_back_the_retirement,
    pages_that_the_store_has_change_nothing_even_under_a_new_checkpoint,
    the_site_and_the_shipping_rate_are_the_given_ones,
]


def test_batch_interrupted_between_days_completes_on_restart(spark, tmp_path):
    lot = StreamedLot(spark, tmp_path)
    original_crawl_day = daily.crawl_day.crawl_day
    pages = [search(1, 1, ad=900), detail(2, 1, "ad", "V1", 900), search(3, 2, ad=800)]

    def fail_on_second_day(*args):
        if june(2) in args:
            raise OSError("stopped on purpose")
        return original_crawl_day(*args)

    with patch.object(daily.crawl_day, "crawl_day", fail_on_second_day):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            lot.stream(pages)
    assert lot.store.read(LISTINGS).first().last_seen == june(1)
    lot.work_off()
    lot.expect(*pages)
    lot.check()


@pytest.fixture(scope="module")
def running(spark, tmp_path_factory):
    with ThreadPoolExecutor(len(SCENARIOS)) as pool:
        lots = (StreamedLot(spark, tmp_path_factory.mktemp("lot")) for _ in SCENARIOS)
        yield {
            scenario: pool.submit(scenario, lot)
            for scenario, lot in zip(SCENARIOS, lots)
        }


@pytest.mark.parametrize("story", SCENARIOS)
def test_streaming_scenario(running, story):
    running[story].result()
