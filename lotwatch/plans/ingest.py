"""Convert crawled pages into listing records, staged by day for a later save.

Each output table tracks its processed input row count per day. A run reads only the days whose
count has increased and overwrites those partitions. Reruns are therefore idempotent, and a day
that arrives in several batches gives the same result as a single batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.fields import SHIPPING_DOLLARS_PER_MILE
from lotwatch.operators import fetches
from lotwatch.operators.cards import LISTING_RECORDS, get_daily_ads, listing_records
from lotwatch.operators.crawls import Crawl, FetchLog, StoredPages
from lotwatch.operators.pages import FETCH
from lotwatch.scaling.days import count_rows_per_day
from lotwatch.sources.store import Store
from lotwatch.sources.tables import DATE, LONG, STRING, Table

ACCEPTED_PAGES = Table(
    "accepted_pages",
    dict(url=STRING, obs_date=DATE, seq=LONG, method=STRING, agent=STRING, html=STRING),
    partition_by=("obs_date",),
)


def _overwrite_changed_partitions(
    output_dir: str,
    table: Table,
    input_df: DataFrame,
    build_rows: Callable[[Column], DataFrame],
) -> DataFrame:
    """Overwrite the days that have new rows in ``input_df`` with ``build_rows(day_filter)``."""
    with Store(input_df.sparkSession, output_dir).commit() as txn:
        metadata_key = f"input rows of {table.name}"
        previous_counts = txn.notes.get(metadata_key, {})
        row_counts = count_rows_per_day(input_df, "obs_date")
        changed_days = {
            day: count
            for day, count in row_counts.items()
            if count > previous_counts.get(str(day), 0)
        }
        if changed_days:
            txn.replace_days(
                table,
                changed_days,
                build_rows(F.col("obs_date").isin(list(changed_days))),
            )
            txn.notes[metadata_key] = previous_counts | {
                str(day): count for day, count in changed_days.items()
            }
    return txn.read(table)


def _ingest(
    output_dir: str, crawl: Crawl, listings: DataFrame, shipping_rate: float
) -> DataFrame:
    def build_records(day_filter: Column) -> DataFrame:
        ads = get_daily_ads(crawl.cards(day_filter), listings)
        details = crawl.details(day_filter, ads.filter("vin IS NULL").select(FETCH))
        return listing_records(ads, details, shipping_rate)

    return _overwrite_changed_partitions(
        output_dir, LISTING_RECORDS, crawl.deliveries(), build_records
    )


def store_accepted_pages(output_dir: str, fetch_log: DataFrame) -> DataFrame:
    """Store one usable page per url and day, including its body. Returns the whole table."""

    def select_accepted_pages(day_filter: Column) -> DataFrame:
        return fetches.accepted_pages(fetch_log.filter(day_filter))

    return _overwrite_changed_partitions(
        output_dir, ACCEPTED_PAGES, fetch_log, select_accepted_pages
    )


def ingest_pages(
    output_dir: str,
    result_pages: DataFrame,
    detail_pages: DataFrame,
    listings: DataFrame,
    site_root: str,
    shipping_rate: float = SHIPPING_DOLLARS_PER_MILE,
) -> DataFrame:
    """Store listing records parsed from search and detail pages. Returns the whole table."""
    crawl = StoredPages(result_pages, detail_pages, site_root)
    return _ingest(output_dir, crawl, listings, shipping_rate)


def ingest_fetch_log(
    output_dir: str,
    fetch_log: DataFrame,
    listings: DataFrame,
    site_root: str,
    shipping_rate: float = SHIPPING_DOLLARS_PER_MILE,
) -> DataFrame:
    """Like ``ingest_pages``, but from the raw fetch log, which includes retries and failures."""
    return _ingest(output_dir, FetchLog(fetch_log, site_root), listings, shipping_rate)
