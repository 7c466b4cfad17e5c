"""Test the HTML-parsing queries against a pure-Python, DOM-based reference crawler."""

from collections import defaultdict

import pytest

from lotwatch.operators.quality import CARD_FIELDS, DETAIL_FIELDS
from lotwatch.queries import crawl, crawl_sql, extraction, inputs_sql, live, upkeep
from lotwatch.queries.defaults import CRAWL_DAY
from lotwatch.sources.tables import (
    CLEANED_LISTINGS,
    DETAIL_PAGES,
    FETCH_LOG,
    LISTINGS,
    PRICE_HISTORY,
    RESULT_PAGES,
)
from tests import odd_market, plain_crawl
from tests.compare import assert_rows, connect_duckdb
from tests.rows import as_tuples, load


def assert_result_matches(result, expected):
    expected = list(expected)
    assert expected
    assert_rows(result.rows, as_tuples(expected, result.columns))


def load_reference_market(data_dir):
    return plain_crawl.ReferenceMarket(
        load(data_dir, LISTINGS), load(data_dir, PRICE_HISTORY)
    )


def pages(data_dir):
    return load(data_dir, RESULT_PAGES), load(data_dir, DETAIL_PAGES)


@pytest.mark.parametrize(
    "query",
    [extraction.explode_cards, extraction.card_attributes, live.stream_page_cards],
)
def test_card_extraction(result, data_dir):
    assert_result_matches(result, plain_crawl.cards(load(data_dir, RESULT_PAGES)))


@pytest.mark.parametrize(
    "query", [extraction.detail_specs, extraction.detail_listing_age]
)
def test_detail_extraction(result, data_dir):
    assert_result_matches(result, map(plain_crawl.detail, load(data_dir, DETAIL_PAGES)))


@pytest.mark.parametrize("query", [extraction.assemble_new_listings])
def test_assemble_new_listings(result, data_dir):
    result_pages, detail_pages = pages(data_dir)
    stored_ids = {row["listing_id"] for row in load(data_dir, LISTINGS)}
    new_cards = [
        card
        for card in plain_crawl.cards(result_pages)
        if card["listing_id"] not in stored_ids
    ]
    detail_lookup = plain_crawl.deduplicate_pages(detail_pages)
    expected = filter(
        None, (plain_crawl.build_full_record(card, detail_lookup) for card in new_cards)
    )
    assert_result_matches(result, expected)


@pytest.mark.parametrize("query", [extraction.ingest_pages])
def test_ingest_pages(result, data_dir):
    expected = plain_crawl.records(*pages(data_dir), load(data_dir, LISTINGS))
    assert {record["route"] for record in expected} == {"known", "new"}
    assert_result_matches(result, expected)


@pytest.mark.parametrize("query", [extraction.ingest_fetch_log])
def test_ingest_fetch_log(result, data_dir):
    accepted_pages = plain_crawl.accepted(load(data_dir, FETCH_LOG))
    expected = plain_crawl.records(*accepted_pages, load(data_dir, LISTINGS))
    assert_result_matches(result, expected)


@pytest.mark.parametrize("query", [extraction.verification_outcomes])
def test_verification_outcomes(result, data_dir):
    expected = (
        load_reference_market(data_dir)
        .verify(CRAWL_DAY, load(data_dir, DETAIL_PAGES))
        .values()
    )
    assert {record["outcome"] for record in expected} == {
        "listed",
        "unlisted",
        "fetch_failed",
    }
    assert_result_matches(result, expected)


@pytest.mark.parametrize("query", [upkeep.verify_stale_listings])
def test_verify_stale_listings(result, data_dir):
    market = load_reference_market(data_dir)
    verifications = market.verify(CRAWL_DAY, load(data_dir, DETAIL_PAGES))
    expected = (
        verifications.get(vin, {}) | row for vin, row in market.listings.items()
    )
    assert_result_matches(result, expected)


@pytest.mark.parametrize("query", [upkeep.daily_run])
def test_daily_run(result, data_dir, tmp_path):
    market = load_reference_market(data_dir)
    market.run_day(CRAWL_DAY, *pages(data_dir))
    snapshot_dir = odd_market.write(
        tmp_path, {"listings": list(market.listings.values())}
    )
    cleaned_rows = connect_duckdb(snapshot_dir).execute(inputs_sql.CLEANED).fetchall()
    expected = [(*row, market.prices.get((row[0], CRAWL_DAY))) for row in cleaned_rows]
    assert_rows(result.rows, expected)


@pytest.mark.parametrize("query", [upkeep.crawl_backfill, live.stream_crawl])
def test_crawl_backfill(result, data_dir):
    market, (result_pages, detail_pages) = load_reference_market(data_dir), pages(
        data_dir
    )
    for day in sorted({page["obs_date"] for page in result_pages}):
        market.run_day(day, result_pages, detail_pages)
    assert_result_matches(result, market.with_history_totals())


@pytest.mark.parametrize("query", [upkeep.listings_as_of])
def test_listings_as_of(result, data_dir):
    market, (result_pages, detail_pages) = load_reference_market(data_dir), pages(
        data_dir
    )
    days = sorted({page["obs_date"] for page in result_pages})
    assert days[-1] > CRAWL_DAY
    for day in days[: days.index(CRAWL_DAY) + 1]:
        market.run_day(day, result_pages, detail_pages)
    assert_result_matches(result, market.listings.values())


@pytest.mark.parametrize("query", [upkeep.missing_pages])
def test_missing_pages(result, data_dir):
    market, (result_pages, detail_pages) = load_reference_market(data_dir), pages(
        data_dir
    )
    for day in sorted({page["obs_date"] for page in result_pages}):
        market.run_day(day, result_pages, detail_pages)
    ids_by_page, expected = defaultdict(set), []
    for card in market.unresolved:
        if card["reason"] == "no_page":
            ids_by_page[card["url"], card["obs_date"]].add(card["listing_id"])
    for (url, day), pending_ids in ids_by_page.items():
        days = [
            card["obs_date"]
            for card in market.unresolved
            if card["listing_id"] in pending_ids
        ]
        expected.append(
            (url, day, len(pending_ids), sum(date >= day for date in days), max(days))
        )
    assert expected
    assert_rows(result.rows, expected)


@pytest.mark.parametrize("query", [upkeep.unresolved_cards])
def test_unresolved_cards(result, data_dir):
    market, (result_pages, detail_pages) = load_reference_market(data_dir), pages(
        data_dir
    )
    for day in sorted({page["obs_date"] for page in result_pages}):
        market.run_day(day, result_pages, detail_pages)
    assert {card["reason"] for card in market.unresolved} == {
        "no_link",
        "no_page",
        "no_vin",
    }
    assert result.columns[-3:] == ["reason", "identified_on", "later_vin"]
    assert_result_matches(result, market.unresolved)


@pytest.mark.parametrize("query", [upkeep.crawl_from_fetch_log])
def test_crawl_from_fetch_log(result, data_dir):
    market = load_reference_market(data_dir)
    attempts = load(data_dir, FETCH_LOG)
    for day in sorted({attempt["obs_date"] for attempt in attempts}):
        market.run_day(day, *plain_crawl.accepted(attempts))
    columns = [*LISTINGS.columns, "history_days", "last_logged_price"]
    assert result.columns == [*CLEANED_LISTINGS.columns, *columns[-2:], "retired_on"]
    actual = as_tuples((row.asDict() for row in result.rows), columns)
    assert_rows(actual, as_tuples(market.with_history_totals(), columns))


@pytest.mark.parametrize("query", [extraction.extraction_health])
def test_extraction_health(result, data_dir):
    result_pages, detail_pages = pages(data_dir)
    populated = defaultdict(list)
    for source, fields, records in (
        ("card", CARD_FIELDS, plain_crawl.cards(result_pages)),
        ("detail", DETAIL_FIELDS, map(plain_crawl.detail, detail_pages)),
    ):
        for record in records:
            for field in fields:
                populated[record["obs_date"], source, field].append(
                    record[field] not in (None, "")
                )
    expected = [
        (*key, len(flags), sum(flags), sum(flags) / len(flags))
        for key, flags in populated.items()
    ]
    assert_rows(result.rows, expected)


@pytest.mark.parametrize("query", [crawl.crawl_coverage])
def test_crawl_coverage(result, data_dir):
    fetched_pages = plain_crawl.deduplicate_pages(load(data_dir, RESULT_PAGES))
    frontier = connect_duckdb(data_dir).execute(crawl_sql.SEARCH_FRONTIER).fetchall()
    pages_by_search = defaultdict(list)
    for day in {day for _, day in fetched_pages}:
        for url, make, model, zip_code, _, scope in frontier:
            pages_by_search[day, make, model, zip_code, scope].append(
                fetched_pages.get((url, day))
            )
    expected = []
    for search_key, planned_pages in pages_by_search.items():
        cards = [plain_crawl.cards([page]) for page in planned_pages if page]
        ad_ids = {card["listing_id"] for page_cards in cards for card in page_cards}
        expected.append(
            (*search_key, len(planned_pages), len(cards), cards.count([]), len(ad_ids))
        )
    assert_rows(result.rows, expected)
