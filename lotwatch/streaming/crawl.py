"""Process crawl days incrementally while their pages are still being fetched.

Processing of a day starts with its first pages, and later pages trigger a replay for the affected
vehicles. The store therefore always matches a batch run over all pages received so far, with no
watermark to close a day. Spark keeps no state: the store tracks each page by date and ``seq``, so
retrying a batch is idempotent and only completes any interrupted work.

Batches do not refresh the cleaned table, because that requires rewriting all listings.
``get_current_cleaned_table`` refreshes it; until then, reports clean the listings on read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotwatch.functions.fields import SHIPPING_DOLLARS_PER_MILE
from lotwatch.operators.crawls import Crawl, FetchLog, StoredPages
from lotwatch.plans import daily
from lotwatch.plans.market_store import open_store
from lotwatch.sources import files
from lotwatch.sources.tables import DETAIL_PAGES, RESULT_PAGES
from lotwatch.streaming.sink import resumable


def stream_crawl(
    result_pages: DataFrame,
    detail_pages: DataFrame,
    store_dir: str,
    every: str | None = None,
    *,
    site_root: str,
    shipping_rate: float = SHIPPING_DOLLARS_PER_MILE,
) -> StreamingQuery:
    """Incrementally update listings, prices and retirements to match ``crawl_backfill``.

    Either feed may run ahead of the other by any number of days.
    """

    def split_pages(pages_df: DataFrame) -> StoredPages:
        return StoredPages(
            pages_df.filter("is_search"), pages_df.filter("NOT is_search"), site_root
        )

    search_df = result_pages.selectExpr(*RESULT_PAGES.columns, "true AS is_search")
    detail_df = detail_pages.selectExpr(*DETAIL_PAGES.columns, "false AS is_search")
    combined_df = search_df.unionByName(detail_df, allowMissingColumns=True)
    return _start_crawl_stream(
        combined_df, split_pages, "crawl", store_dir, every, shipping_rate
    )


def stream_fetch_log(
    fetch_log: DataFrame,
    store_dir: str,
    every: str | None = None,
    *,
    site_root: str,
    shipping_rate: float = SHIPPING_DOLLARS_PER_MILE,
) -> StreamingQuery:
    """Incrementally update listings, prices and retirements to match ``crawl_from_fetch_log``."""
    crawl_factory = partial(FetchLog, site_root=site_root)
    return _start_crawl_stream(
        fetch_log, crawl_factory, "fetch_log", store_dir, every, shipping_rate
    )


def _start_crawl_stream(
    stream_df: DataFrame,
    crawl_factory: Callable[[DataFrame], Crawl],
    stream_name: str,
    store_dir: str,
    every: str | None,
    shipping_rate: float,
) -> StreamingQuery:
    store = open_store(stream_df.sparkSession, store_dir)

    def process_batch(pages_df: DataFrame, _batch_id: int) -> None:
        # Persist to enable column pruning, which Spark does not apply to a micro-batch's file scan.
        try:
            daily.run_days(store, crawl_factory(pages_df.persist()), shipping_rate)
        finally:
            pages_df.unpersist()

    writer = resumable(
        stream_df, files.join(store.root, "_streams", stream_name), every
    )
    return writer.foreachBatch(process_batch).start()
