"""Queries for planning and auditing crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators import fetches, frontier, jobs
from lotwatch.plans import ingest
from lotwatch.queries import inputs
from lotwatch.queries.defaults import SITE_ROOT
from lotwatch.scaling.workspace import new_scratch_dir
from lotwatch.sources.tables import (
    CARDS,
    FETCH_LOG,
    JOB_EVENTS,
    RESULT_PAGES,
    TARGETS,
    read_table,
)


def search_frontier(
    spark: SparkSession, data_dir: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Build all local and national search page requests for the crawl targets."""
    return frontier.build_search_frontier(
        read_table(spark, data_dir, TARGETS), site_root
    )


def crawl_coverage(
    spark: SparkSession, data_dir: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Compare planned and fetched search pages, so coverage gaps are not mistaken for sales."""
    targets = read_table(spark, data_dir, TARGETS)
    return frontier.compute_crawl_coverage(
        targets, read_table(spark, data_dir, RESULT_PAGES), site_root
    )


def detail_fetch_plan(
    spark: SparkSession, data_dir: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Return the detail pages that must be fetched on each crawl day."""
    cards = read_table(spark, data_dir, CARDS)
    return frontier.plan_detail_fetches(
        cards, inputs.listings(spark, data_dir), site_root
    )


def accepted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first usable page per URL and day, and return its metadata and body size."""
    fetch_log = read_table(spark, data_dir, FETCH_LOG)
    stored_pages = ingest.store_accepted_pages(
        new_scratch_dir(spark, "pages"), fetch_log
    )
    return stored_pages.selectExpr(
        "*", "bigint(octet_length(html)) AS html_bytes"
    ).drop("html")


def fetch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses received and bytes downloaded per crawl day."""
    return fetches.compute_fetch_totals(read_table(spark, data_dir, FETCH_LOG))


def fetch_retry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise attempts per page, browser fallbacks, failed fetches and wasted bytes."""
    return fetches.profile_fetch_retries(read_table(spark, data_dir, FETCH_LOG))


def agent_latest_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of the latest fetch attempt for each user agent label."""
    return fetches.get_latest_agent_outcomes(read_table(spark, data_dir, FETCH_LOG))


def agents_never_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user agent labels with at least one successful attempt and no failures."""
    return fetches.find_agents_without_failures(read_table(spark, data_dir, FETCH_LOG))


def job_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crawl job durations by matching completion events to start events in FIFO order."""
    return jobs.compute_job_durations(read_table(spark, data_dir, JOB_EVENTS))


def job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return started and completed counts, mean duration and ETA per crawl run and job type."""
    return jobs.job_progress(read_table(spark, data_dir, JOB_EVENTS))
