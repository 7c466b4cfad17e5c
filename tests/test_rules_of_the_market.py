"""Edge cases in the merge, alert and report rules, each tested on a few hand-written rows."""

from datetime import UTC, datetime, timedelta

import pytest

from lotwatch.operators import (
    alerts,
    history,
    jobs,
    merge,
    reports,
    selection,
    verification,
)
from lotwatch.operators.cleaning import clean_listings
from lotwatch.sources.tables import (
    JOB_EVENTS,
    LISTINGS,
    OBSERVATIONS,
    PRICE_HISTORY,
    VERIFICATIONS,
)
from tests.compare import assert_rows
from tests.rows import make_df, june


def make_sequenced_df(spark, table, *rows):
    """Build a DataFrame, numbering the rows in arrival order in the table's first column."""
    return make_df(
        spark, table, *({table.columns[0]: n, **row} for n, row in enumerate(rows))
    )


def seen(vin, day, price, **fields):
    return dict(vin=vin, obs_date=june(day), price=price, **fields)


def logged(vin, *prices):
    return [
        dict(vin=vin, date=june(day), price=price)
        for day, price in enumerate(prices, 1)
    ]


def offer(vin, discount, **fields):
    return (
        dict(vin=vin, title="2025 Kia LX", msrp=30_000, price=30_000 - discount)
        | fields
    )


def test_listings_keep_last_daily_price_and_history_keeps_first(spark):
    records = make_sequenced_df(
        spark,
        OBSERVATIONS,
        seen("a", 7, 300, title="first"),
        seen("a", 7, 200),
        seen("a", 7, None),
    )
    merged = merge.upsert_listings(LISTINGS.empty(spark), records)
    assert_rows(merged.select("title", "price", "status"), [("first", None, "active")])
    new_prices = history.get_unlogged_prices(PRICE_HISTORY.empty(spark), records)
    assert_rows(new_prices.drop("id"), [("a", june(7), 300)])


def test_upsert_updates_only_price_and_dates_of_existing_listing(spark):
    stored_fields = dict(
        listing_id="old",
        price=1,
        first_seen=june(3),
        last_seen=june(5),
        status="inactive",
    )
    listings = make_df(
        spark,
        LISTINGS,
        dict(stored_fields, vin="later"),
        dict(stored_fields, vin="late record"),
        dict(stored_fields, vin="undated", first_seen=None, last_seen=None),
    )
    records = make_sequenced_df(
        spark,
        OBSERVATIONS,
        seen("later", 6, 2, listing_id="new"),
        seen("late record", 1, 2),
        seen("undated", 1, 2),
        seen("", 6, 2),
    )
    merged = merge.upsert_listings(listings, records)
    assert_rows(
        merged.select("vin", *stored_fields),
        [
            ("later", "old", 2, june(3), june(6), "inactive"),
            ("late record", "old", 1, june(1), june(5), "inactive"),
            ("undated", "old", 2, None, june(1), "inactive"),
        ],
    )
    assert_rows(merge.upsert_listings(merged, records), merged)


def test_missing_columns_are_added_to_price_only_records(spark):
    records = make_sequenced_df(spark, OBSERVATIONS, seen("a", 7, 5), seen(None, 7, 5))
    valid = merge.filter_valid_observations(
        records.select("vin", "price", "seq", "obs_date")
    )
    assert valid.dtypes == records.dtypes
    assert_rows(valid, records.filter("vin = 'a'"))


def test_apply_verifications_updates_listings_by_outcome_and_date(spark):
    stored_fields = dict(price=1, last_seen=june(5), status="active")
    listings = make_df(
        spark, LISTINGS, *(dict(stored_fields, vin=vin) for vin in "abcd")
    )
    checks = make_sequenced_df(
        spark,
        VERIFICATIONS,
        seen("a", 7, 0, outcome="listed"),
        seen("b", 6, None, outcome="unlisted"),
        seen("b", 7, 2, outcome="listed"),
        seen("c", 7, 2, outcome="fetch_failed"),
        seen("d", 4, 2, outcome="listed"),
        seen("unknown", 7, 2, outcome="listed"),
    )
    assert_rows(
        verification.apply_verifications(listings, checks).select(
            "vin", *stored_fields
        ),
        [
            ("a", 1, june(7), "active"),
            ("b", 2, june(7), "inactive"),
            ("c", 1, june(5), "active"),
            ("d", 1, june(5), "active"),
        ],
    )


def test_price_drops_compares_only_latest_two_prices(spark):
    prices = [
        *logged("fell", 300, 200),
        *logged("flat since", 300, 200, 200),
        *logged("once", 300),
    ]
    drops = history.price_drops(
        make_sequenced_df(spark, PRICE_HISTORY, *reversed(prices))
    )
    assert_rows(drops, [("fell", june(2), 200, june(1), 300, 100)])


def test_deal_alerts_flag_new_or_reduced_listings_above_discount_threshold(spark):
    new_today = dict(first_seen=june(7))
    market = clean_listings(
        make_df(
            spark,
            LISTINGS,
            offer("new and reduced", 3_000, **new_today),
            offer("reduced", 3_000),
            offer("neither", 3_000),
            offer("exactly on the line", 2_200, **new_today),
            offer("dear", -1_200, **new_today),
            offer("alone", 1_000, title="2025 Kia EX", **new_today),
            offer("alone and marked up", -1_000, title="2025 Kia SX", **new_today),
        )
    )
    prices = logged("reduced", 2, 1) + logged("new and reduced", 2, 1)
    history_df = make_sequenced_df(spark, PRICE_HISTORY, *prices)
    assert_rows(
        alerts.deal_alerts(market, history.price_drops(history_df), june(7)).select(
            "vin", "alert_type"
        ),
        [
            ("new and reduced", "new listing"),
            ("reduced", "price drop"),
            ("alone and marked up", "new listing"),
        ],
    )


def test_national_price_drop_alert_uses_local_peer_average(spark):
    national_fields = dict(search_scope="national", first_seen=june(7))
    market = clean_listings(
        make_df(
            spark,
            LISTINGS,
            offer("near", 1_000, search_scope="local"),
            offer("reduced", 2_000, **national_fields),
            offer("only new", 9_000, **national_fields),
        )
    )
    local = selection.filter_market(market, scope="local")
    history_df = make_sequenced_df(spark, PRICE_HISTORY, *logged("reduced", 2, 1))
    deals = alerts.deal_alerts(
        local, history.price_drops(history_df), june(7), market=market
    )
    assert_rows(
        deals.select("vin", "avg_discount", "alert_type"),
        [("reduced", 1e3, "price drop")],
    )


def test_turnover_without_active_or_removed_vehicles(spark):
    removed = [offer(vin, 0, last_seen=june(5)) for vin in "abc"]
    added = offer("d", 0, title="2025 Kia EX", first_seen=june(7), last_seen=june(7))
    ratios = reports.removal_ratios(
        clean_listings(make_df(spark, LISTINGS, *removed, added)), june(7)
    )
    assert_rows(
        reports.format_report(ratios).drop("year", "model"),
        [("LX", 0, 3, 0, "300%", "0.00"), ("EX", 1, 0, 1, "0%", "1.00")],
    )
    with pytest.raises(ValueError, match="euros"):
        reports.format_report(ratios, {"active": "euros"})


def test_unmatched_completion_is_not_paired_with_later_start(spark):
    def make_event(kind, second):
        ts = datetime(2025, 6, 8, tzinfo=UTC) + timedelta(seconds=second)
        return dict(run_id=1, job_type="save", kind=kind, ts=ts)

    starts = [make_event("start", second) for second in (1, 2, 3, 4)]
    events = make_sequenced_df(
        spark, JOB_EVENTS, make_event("complete", 0), *starts, make_event("complete", 7)
    )
    assert_rows(jobs.compute_job_durations(events), [(5, 1, 1, "save", 6.0)])
    assert_rows(jobs.job_progress(events), [(1, "save", 4, 2, 3.0, 6.0, "0m 6s")])
