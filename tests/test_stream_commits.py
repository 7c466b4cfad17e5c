"""Tests for streams that fail midway through a micro-batch or share a store with other jobs."""

import shutil
import uuid
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from lotwatch.operators.merge import DESCRIPTION_COLS, sightings
from lotwatch.plans.market_store import (
    save_with_relistings,
    merge_segments,
    save_listings,
)
from lotwatch.sources.store import Transaction, Store
from lotwatch.sources.tables import (
    CARDS,
    JOB_EVENTS,
    LISTINGS,
    OBSERVATIONS,
    PRICE_HISTORY,
    VERIFICATIONS,
    stream_table,
)
from lotwatch.streaming.cards import SEEN_LISTINGS, stream_seen_listings
from lotwatch.streaming.listings import (
    read_market_store,
    stream_market_store,
    stream_upsert,
    stream_verifications,
)
from lotwatch.streaming.progress import read_job_progress, stream_job_progress
from tests.compare import assert_rows
from tests.failures import stopped_after
from tests.rows import arrow, make_df, june


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver(spark, store, tmp_path):
    def run_stream(job, feed, *rows):
        source_dir = tmp_path / f"{feed.name}.parquet"
        source_dir.mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                arrow(feed, rows), source_dir / f"{uuid.uuid4().hex}.parquet"
            )
        job(stream_table(spark, str(tmp_path), feed), store.root).awaitTermination()

    return run_stream


def record(day, price, **fields):
    return dict(
        seq=day, obs_date=june(day), vin="a", listing_id="ad", price=price, **fields
    )


def test_failure_between_table_writes_commits_neither_table(store, deliver):
    with stopped_after(Transaction, "upsert", lambda _, table, df: table is LISTINGS):
        deliver(stream_upsert, OBSERVATIONS, record(1, 100))
    assert store.read(LISTINGS).isEmpty() and store.read(PRICE_HISTORY).isEmpty()
    deliver(stream_upsert, OBSERVATIONS)
    assert_rows(store.read(LISTINGS).select("vin", "price"), [("a", 100)])
    assert_rows(store.read(PRICE_HISTORY), [(1, "a", june(1), 100)])


def test_interleaved_streams_do_not_lose_updates(store, deliver):
    deliver(stream_upsert, OBSERVATIONS, record(1, 100))
    checks = record(2, 90, outcome="listed"), record(3, None, outcome="unlisted")
    deliver(stream_verifications, VERIFICATIONS, *checks)
    deliver(stream_upsert, OBSERVATIONS, record(4, 80))
    deliver(stream_verifications, VERIFICATIONS, record(5, None, outcome="listed"))
    state = store.read(LISTINGS).select("price", "first_seen", "last_seen", "status")
    assert_rows(state, [(80, june(1), june(5), "inactive")])


def test_late_record_does_not_overwrite_verified_price(store, deliver):
    deliver(stream_upsert, OBSERVATIONS, record(5, 100))
    deliver(stream_verifications, VERIFICATIONS, record(5, 90, outcome="listed"))
    deliver(stream_upsert, OBSERVATIONS, record(1, 110), record(5, 100))
    assert_rows(store.read(LISTINGS).select("price", "first_seen"), [(90, june(1))])


def test_late_verification_does_not_overwrite_saved_price_or_relisting(
    spark, store, deliver
):
    save_listings(store.root, make_df(spark, OBSERVATIONS, record(1, 100)))
    checks = record(4, None, outcome="unlisted"), record(5, 90, outcome="listed")
    deliver(stream_verifications, VERIFICATIONS, *checks)
    relisted = record(5, 80, url="new page") | dict(listing_id="new ad")
    save_with_relistings(store.root, make_df(spark, OBSERVATIONS, relisted))
    deliver(stream_verifications, VERIFICATIONS, record(2, 95, outcome="listed"))
    assert_rows(store.read(LISTINGS).select("price", "status"), [(80, "active")])


def test_out_of_order_record_is_applied_after_segment_compaction(spark, store, deliver):
    deliver(stream_upsert, OBSERVATIONS, record(2, 90, title="second"))
    deliver(stream_upsert, OBSERVATIONS, record(3, 80))
    assert "listings" in merge_segments(spark, store.root)
    deliver(stream_upsert, OBSERVATIONS, record(2, 100, title="first") | dict(seq=1))
    assert_rows(store.read(LISTINGS).select("title", "price"), [("first", 80)])
    assert_rows(
        store.read(PRICE_HISTORY), [(1, "a", june(2), 100), (3, "a", june(3), 80)]
    )


def test_both_feeds_handle_nulls_duplicates_and_empty_batches(spark, store, tmp_path):
    def run_both_feeds(records, checks):
        feeds = OBSERVATIONS, VERIFICATIONS
        for feed, rows in zip(feeds, (records, checks)):
            source_dir = tmp_path / f"{feed.name}.parquet"
            source_dir.mkdir(exist_ok=True)
            pq.write_table(
                arrow(feed, rows), source_dir / f"{uuid.uuid4().hex}.parquet"
            )
        streams = (stream_table(spark, str(tmp_path), feed) for feed in feeds)
        stream_market_store(*streams, store.root).awaitTermination()
        result_cols = (
            "vin",
            "price",
            "history_days",
            "last_logged_price",
            "verified_days",
        )
        return read_market_store(spark, store.root).select(*result_cols)

    records = [record(1, 100) | dict(vin=vin) for vin in ("a", "a", "", None)]
    checks = [
        record(2, 90, outcome="listed") | dict(vin=vin)
        for vin in ("a", "a", "b", "", None)
    ]
    assert_rows(run_both_feeds(records, checks), [("a", 90, 2, 90, 1)])
    assert_rows(run_both_feeds([], []), [("a", 90, 2, 90, 1)])
    late_records = [record(2, 95), record(1, None) | dict(seq=7, vin="b")]
    assert_rows(
        run_both_feeds(late_records, []), [("a", 90, 2, 95, 0), ("b", 90, 1, 90, 1)]
    )


def test_slim_sightings_match_full_for_price_only_partial_and_duplicate_records(spark):
    samples = dict(string="text", bigint=0, double=0.0, date=june(1))
    single_field_rows = [
        record(1, None)
        | {"vin": name, name: samples[OBSERVATIONS.types[name].simpleString()]}
        for name in DESCRIPTION_COLS
    ]
    late_title_rows = [record(1, 100), record(1, 100), record(2, None, title="later")]
    conflicting_rows = [
        record(1, 90, title=title) | dict(vin="b") for title in ("x", None, "")
    ]
    incomplete_rows = [record(1, 80) | dict(vin=vin) for vin in ("", None)] + [
        dict(vin="c")
    ]
    for rows in (
        [],
        single_field_rows + late_title_rows + conflicting_rows + incomplete_rows,
    ):
        records = make_df(spark, OBSERVATIONS, *rows)
        slim = sightings(records, slim=True)
        full = sightings(records)
        assert slim.schema == full.schema
        assert set(slim.collect()) == set(full.collect())


def test_missing_checkpoint_raises_instead_of_skipping_batches(deliver, tmp_path):
    deliver(stream_seen_listings, CARDS, record(1, None))
    shutil.rmtree(tmp_path / "store" / "_streams")
    with pytest.raises(Exception, match="does not belong to"):
        deliver(stream_seen_listings, CARDS, record(2, None))


def test_finalized_job_events_are_not_reread(spark, store, deliver, tmp_path):
    def make_event(day, kind):
        second = 6 * (kind == "complete")
        ts = datetime(2025, 6, day, second=second, tzinfo=UTC)
        return dict(seq=10 * day + second, run_id=1, job_type="save", kind=kind, ts=ts)

    events = [
        make_event(day, kind) for day in (1, 2, 3) for kind in ("start", "complete")
    ]
    deliver(stream_job_progress, JOB_EVENTS, *events[:-1])
    min(tmp_path.glob("store/job_log/*/*/part-*")).write_text(
        "deliberately corrupted for the test"
    )
    deliver(stream_job_progress, JOB_EVENTS, events[-1])
    assert_rows(
        read_job_progress(spark, store.root), [(1, "save", 3, 3, 6.0, 0.0, "--")]
    )


def test_stream_with_trigger_interval_keeps_running(spark, store, tmp_path):
    source_dir = tmp_path / "cards.parquet"
    source_dir.mkdir()
    stream = stream_seen_listings(
        stream_table(spark, str(tmp_path), CARDS), store.root, "1 second"
    )
    try:
        for day in (1, 2):
            pq.write_table(
                arrow(CARDS, [record(1, None), record(day, None)]), tmp_path / "next"
            )
            (tmp_path / "next").rename(source_dir / f"{day}.parquet")
            # The first call may return on a trigger that listed files before the new one arrived.
            stream.processAllAvailable()
            stream.processAllAvailable()
            assert store.read(SEEN_LISTINGS).count() == day
    finally:
        stream.stop()
