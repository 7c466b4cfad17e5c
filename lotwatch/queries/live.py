"""Streaming queries, each run against a fresh store until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators.history import with_history_totals
from lotwatch.queries import inputs
from lotwatch.queries.defaults import SITE_ROOT
from lotwatch.scaling.workspace import new_scratch_dir
from lotwatch.sources.store import Store
from lotwatch.sources.tables import (
    CARDS,
    DETAIL_PAGES,
    FETCH_LOG,
    JOB_EVENTS,
    LISTINGS,
    OBSERVATIONS,
    PRICE_HISTORY,
    RESULT_PAGES,
    VERIFICATIONS,
    stream_table,
)
from lotwatch.streaming import alerts, cards, crawl, crawler, listings, progress


def stream_crawl(
    spark: SparkSession, data_dir: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Ingest the search and detail page streams and return listings with history totals."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS, PRICE_HISTORY)
    stream_dfs = (
        stream_table(spark, data_dir, table) for table in (RESULT_PAGES, DETAIL_PAGES)
    )
    crawl.stream_crawl(*stream_dfs, store.root, site_root=site_root).awaitTermination()
    return with_history_totals(store.read(LISTINGS), store.read(PRICE_HISTORY))


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed observations and return listings with history totals."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS, PRICE_HISTORY)
    stream_df = stream_table(spark, data_dir, OBSERVATIONS)
    listings.stream_upsert(stream_df, store.root).awaitTermination()
    return with_history_totals(store.read(LISTINGS), store.read(PRICE_HISTORY))


def stream_verifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed verification results and return the updated listings."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS)
    stream_df = stream_table(spark, data_dir, VERIFICATIONS)
    listings.stream_verifications(stream_df, store.root).awaitTermination()
    return store.read(LISTINGS)


def stream_market_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both streams and return listings with history totals and verified day counts."""
    store = inputs.create_scratch_store(spark, data_dir, LISTINGS, PRICE_HISTORY)
    stream_dfs = (
        stream_table(spark, data_dir, table) for table in (OBSERVATIONS, VERIFICATIONS)
    )
    listings.stream_market_store(*stream_dfs, store.root).awaitTermination()
    return listings.read_market_store(spark, store.root)


def stream_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse streamed search pages into typed listing cards."""
    output_dir = new_scratch_dir(spark, "cards")
    cards.stream_page_cards(
        stream_table(spark, data_dir, RESULT_PAGES), output_dir
    ).awaitTermination()
    return cards.read_typed_cards(spark, output_dir)


def stream_route_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed cards to the save step for known listings or a detail fetch for new ones."""
    output_dir = new_scratch_dir(spark, "routes")
    stream_df = stream_table(spark, data_dir, CARDS)
    cards.stream_route_cards(
        stream_df, inputs.listings(spark, data_dir), output_dir
    ).awaitTermination()
    return Store(spark, output_dir).read(cards.ROUTED_CARDS)


def stream_seen_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed cards to one row per listing and crawl date."""
    output_dir = new_scratch_dir(spark, "seen")
    cards.stream_seen_listings(
        stream_table(spark, data_dir, CARDS), output_dir
    ).awaitTermination()
    return Store(spark, output_dir).read(cards.SEEN_LISTINGS)


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream observations and return vehicles whose latest price is below the previous one."""
    output_dir = new_scratch_dir(spark, "drops")
    stream_df = stream_table(spark, data_dir, OBSERVATIONS)
    alerts.stream_price_drops(
        stream_df, inputs.history(spark, data_dir), output_dir
    ).awaitTermination()
    return alerts.read_price_drops(spark, output_dir)


def stream_deal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's first streamed price that is a deal relative to stored listings."""
    output_dir = new_scratch_dir(spark, "deals")
    stream_df = stream_table(spark, data_dir, OBSERVATIONS)
    alerts.stream_deal_alerts(
        stream_df, inputs.listings(spark, data_dir), output_dir
    ).awaitTermination()
    return Store(spark, output_dir).read(alerts.LIVE_DEALS)


def stream_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job events and count started, completed and remaining jobs per job type."""
    output_dir = new_scratch_dir(spark, "counts")
    crawler.stream_job_counts(
        stream_table(spark, data_dir, JOB_EVENTS), output_dir
    ).awaitTermination()
    return Store(spark, output_dir).read(crawler.JOB_COUNTS)


def stream_job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job events and return mean duration and time remaining per crawl run and job type."""
    output_dir = new_scratch_dir(spark, "progress")
    stream_df = stream_table(spark, data_dir, JOB_EVENTS)
    progress.stream_job_progress(stream_df, output_dir).awaitTermination()
    return progress.read_job_progress(spark, output_dir)


def stream_agent_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log and return the latest outcome for each user agent."""
    output_dir = new_scratch_dir(spark, "agents")
    stream_df = stream_table(spark, data_dir, FETCH_LOG)
    crawler.stream_agent_outcomes(stream_df, output_dir).awaitTermination()
    return Store(spark, output_dir).read(crawler.AGENT_OUTCOMES)
