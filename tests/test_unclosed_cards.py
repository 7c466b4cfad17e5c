"""Jobs that parse search pages must not leak field values between cards with unclosed tags.

The pages and VINs are synthetic, and the HTML is intentionally malformed.
"""

import pytest

from lotwatch.queries import extraction, live, upkeep
from lotwatch.queries.defaults import CRAWL_DAY, SITE_ROOT
from tests import odd_market

SEARCH_PAGE = """
<div class="vehicle-card" data-listing-id="known"><span class="primary-price">$100
<div class="vehicle-card" data-listing-id="kia"><a class="image-gallery-link" href="/kia"></a>
    <span class="primary-price">$200</span><h2 class="title">Kia LX
<div class="vehicle-card" data-listing-id="honda"><a class="image-gallery-link" href="/honda"></a>
    <h2 class="title">Honda Sport</h2><span class="primary-price">$9</span>
    <span class="secondary-price">MSRP $30
<div class="vehicle-card" data-listing-id="bare">7"""

EXPECTED = {
    "known": dict(title=None, price=100, price_text="$100", msrp=None),
    "kia": dict(title="Kia LX", price=200, price_text="$200", msrp=None),
    "honda": dict(title="Honda Sport", price=9, price_text="$9", msrp=30),
    "bare": dict(title=None, price=None, price_text=None, msrp=None),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def make_fetch_record(seq, path, html):
        response = dict(method="requests", status_code=200, html=html)
        return dict(
            response,
            seq=seq,
            url=SITE_ROOT + path,
            search_scope="local",
            obs_date=CRAWL_DAY,
        )

    searches = [make_fetch_record(1, "/search/?page=1", SEARCH_PAGE)]
    details = [
        make_fetch_record(
            2, "/kia", '<span class="primary-price">$200</span><dt>VIN</dt><dd>K1</dd>'
        ),
        make_fetch_record(
            3, "/honda", '<span class="primary-price">$9</span><dt>VIN</dt><dd>H1</dd>'
        ),
    ]
    rows_by_table = dict(
        result_pages=searches, detail_pages=details, fetch_log=searches + details
    )
    rows_by_table["listings"] = [dict(vin="S1", listing_id="known", status="active")]
    return odd_market.write(tmp_path_factory.mktemp("unclosed"), rows_by_table)


@pytest.mark.parametrize(
    "query, ads",
    [
        (extraction.card_attributes, "known kia honda bare"),
        (live.stream_page_cards, "known kia honda bare"),
        (extraction.assemble_new_listings, "kia honda"),
        (extraction.ingest_pages, "known kia honda"),
        (extraction.ingest_fetch_log, "known kia honda"),
        (upkeep.daily_run, "known kia honda"),
        (upkeep.crawl_backfill, "known kia honda"),
        (upkeep.crawl_from_fetch_log, "known kia honda"),
    ],
)
def test_fields_do_not_leak_between_unclosed_cards(result, ads):
    common_cols = [name for name in EXPECTED["kia"] if name in result.columns]
    actual = {
        row.listing_id: [row[name] for name in common_cols] for row in result.rows
    }
    assert actual == {
        ad: [EXPECTED[ad][name] for name in common_cols] for ad in ads.split()
    }
