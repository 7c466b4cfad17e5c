"""Streams end with the batch result, however their feed is cut up, repeated or interrupted."""

import shutil
import tempfile
from datetime import timedelta
from functools import partial, update_wrapper
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotwatch.operators.history import with_history_totals
from lotwatch.plans.market_store import attach_store
from lotwatch.queries import live_sql
from lotwatch.sources import tables
from lotwatch.sources.tables import LISTINGS, PRICE_HISTORY, stream_table
from lotwatch.streaming import alerts, cards, crawler, listings, progress
from tests import plain_crawl
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import arrow, as_tuples, load


@pytest.fixture(scope="module")
def data_dir(odd_dir, tmp_path_factory):
    return str(shutil.copytree(odd_dir, tmp_path_factory.mktemp("streams") / "data"))


def arbitrary_thirds(rows):
    return [rows[start::3] for start in range(3)]


def make_arrival_time_splitter(late_by):
    """Cuts events in order of arrival, where each arrives up to some seconds after it happened."""

    def cut(events):
        arrived = sorted(
            events, key=lambda event: event["ts"].timestamp() + event["seq"] % late_by
        )
        size = len(arrived) // 3 + 1
        return [arrived[start : start + size] for start in range(0, len(arrived), size)]

    return cut


def make_batched_stream_query(job, feed, read, against=None, cut=arbitrary_thirds):
    """A query that runs ``job`` over its feed in three batches.

    The stream stops after two batches. It then loses Spark's record of the second, as it would
    by stopping just after its own commit, so that batch comes again before the third.
    """

    def query(spark, data_dir):
        folder = Path(tempfile.mkdtemp(dir=Path(data_dir).parent))
        arrivals = folder / f"{feed.name}.parquet"
        arrivals.mkdir()
        store = attach_store(spark, str(folder / "store"), data_dir)
        fixed = [store.read(against)] if against else []
        pieces = cut(load(data_dir, feed))

        def deliver(*thirds):
            for third in thirds:
                pq.write_table(
                    arrow(feed, pieces[third]), arrivals / f"{third}.parquet"
                )
            stream = job(stream_table(spark, str(folder), feed, 1), *fixed, store.root)
            stream.awaitTermination()
            return [report.batchId for report in stream.recentProgress]

        assert deliver(0, 1) == [0, 1]
        for record in folder.glob("store/_streams/*/commits/*1*"):
            record.unlink()
        assert deliver(2) == [1, 2]
        return read(store)

    query.__name__ = job.__name__
    return query


def table(name):
    return lambda store: store.read(name)


def stream_market_store(spark, data_dir):
    """Runs both feeds in thirds, with verifications coming before, between and after records."""
    folder = Path(tempfile.mkdtemp(dir=Path(data_dir).parent))
    store = attach_store(spark, str(folder / "store"), data_dir)
    records, checks = feeds = tables.OBSERVATIONS, tables.VERIFICATIONS
    for feed in feeds:
        (folder / f"{feed.name}.parquet").mkdir()
    last = [(records, 1), (records, 2), (checks, 2)]
    for delivery in ([(checks, 0)], [(records, 0), (checks, 1)], last):
        for feed, third in delivery:
            piece = arbitrary_thirds(load(data_dir, feed))[third]
            pq.write_table(
                arrow(feed, piece), folder / f"{feed.name}.parquet" / f"{third}.parquet"
            )
        streams = (stream_table(spark, str(folder), feed) for feed in feeds)
        listings.stream_market_store(*streams, store.root).awaitTermination()
    added = store.read(PRICE_HISTORY).exceptAll(store.snapshot(1).read(PRICE_HISTORY))
    assert added.groupBy("vin", "date").count().filter("count > 1").isEmpty()
    return listings.read_market_store(spark, store.root)


STREAMS = [
    stream_market_store,
    make_batched_stream_query(
        listings.stream_upsert,
        tables.OBSERVATIONS,
        lambda store: with_history_totals(
            store.read(LISTINGS), store.read(PRICE_HISTORY)
        ),
    ),
    make_batched_stream_query(
        listings.stream_verifications, tables.VERIFICATIONS, table(LISTINGS)
    ),
    make_batched_stream_query(
        alerts.stream_deal_alerts,
        tables.OBSERVATIONS,
        table(alerts.LIVE_DEALS),
        LISTINGS,
    ),
    make_batched_stream_query(
        alerts.stream_price_drops,
        tables.OBSERVATIONS,
        lambda store: alerts.read_price_drops(store.spark, store.root),
        PRICE_HISTORY,
    ),
    *(
        make_batched_stream_query(
            update_wrapper(
                partial(progress.stream_job_progress, patience=timedelta(seconds=20)),
                progress.stream_job_progress,
            ),
            tables.JOB_EVENTS,
            lambda store: progress.read_job_progress(store.spark, store.root),
            cut=cut,
        )
        for cut in (
            arbitrary_thirds,
            make_arrival_time_splitter(late_by=15),
            make_arrival_time_splitter(late_by=45),
        )
    ),
    make_batched_stream_query(
        crawler.stream_job_counts, tables.JOB_EVENTS, table(crawler.JOB_COUNTS)
    ),
    make_batched_stream_query(
        crawler.stream_agent_outcomes, tables.FETCH_LOG, table(crawler.AGENT_OUTCOMES)
    ),
    make_batched_stream_query(
        cards.stream_route_cards, tables.CARDS, table(cards.ROUTED_CARDS), LISTINGS
    ),
    make_batched_stream_query(
        cards.stream_seen_listings, tables.CARDS, table(cards.SEEN_LISTINGS)
    ),
]

PAGE_STREAM = make_batched_stream_query(
    cards.stream_page_cards,
    tables.RESULT_PAGES,
    lambda store: cards.read_typed_cards(store.spark, store.root),
)


@pytest.mark.parametrize("query", STREAMS)
def test_stream_ends_with_the_batch_result(result, query, data_dir):
    assert result.rows
    assert_matches_sql(result, getattr(live_sql, query.__name__.upper()), data_dir)


@pytest.mark.parametrize("query", [PAGE_STREAM])
def test_every_page_is_parsed_into_the_table_once(result, data_dir):
    expected = plain_crawl.cards(load(data_dir, tables.RESULT_PAGES))
    assert_rows(result.rows, as_tuples(expected, result.columns))
