"""Incremental ingestion and storage of parsed pages, partitioned by crawl day.

Each page is parsed once, on first delivery, and is then identified by its day and ``seq``.
A batch may therefore repeat earlier pages or contain only new ones, and any day can be
reprocessed after its raw HTML has expired.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators import pages
from lotwatch.operators.crawls import Crawl
from lotwatch.scaling.bloom import prefilter_by_keys
from lotwatch.scaling.concurrency import run_concurrently
from lotwatch.scaling.days import rebalance_by_day, count_rows_per_day
from lotwatch.sources.store import Transaction, Snapshot
from lotwatch.sources.tables import BOOLEAN, DATE, LONG, STRING, Table

# The fetch log and page tables assign ``seq`` independently, so ``is_attempt`` is part of the key.
_PAGE_COLUMN_TYPES = dict(obs_date=DATE, seq=LONG, is_attempt=BOOLEAN)

# Each card's ``href`` is stored as an absolute URL.
PARSED_SEARCHES = Table(
    "parsed_searches",
    dict(
        _PAGE_COLUMN_TYPES,
        url=STRING,
        search_scope=STRING,
        cards=pages.PARSED_CARDS.dataType,
    ),
    partition_by=("obs_date",),
)

PARSED_DETAILS = Table(
    "parsed_details",
    dict(
        _PAGE_COLUMN_TYPES,
        url=STRING,
        vin=STRING,
        mileage=LONG,
        price=LONG,
        days_on_market=LONG,
        date_added=DATE,
        unlisted=BOOLEAN,
    ),
    partition_by=("obs_date",),
)

_LAST_BATCH_KEY = "last delivery of each day"


class ParsedPages(NamedTuple):
    """Rows from ``PARSED_SEARCHES`` and ``PARSED_DETAILS``."""

    searches: DataFrame
    details: DataFrame

    @classmethod
    def stored(cls, market: Snapshot, days: Iterable[str]) -> ParsedPages:
        days = list(days)
        return cls(
            market.read(PARSED_SEARCHES, days), market.read(PARSED_DETAILS, days)
        )

    def on(self, days: Iterable[str]) -> ParsedPages:
        date_filter = F.col("obs_date").isin(list(days))
        return ParsedPages(
            self.searches.filter(date_filter), self.details.filter(date_filter)
        )

    def union(self, other: ParsedPages) -> ParsedPages:
        return ParsedPages(*map(DataFrame.unionByName, self, other))

    def days(self) -> list[str]:
        obs_dates = self.searches.select("obs_date").union(
            self.details.select("obs_date")
        )
        return list(map(str, count_rows_per_day(obs_dates, "obs_date")))

    def cards(self) -> DataFrame:
        """Return flattened cards, deduplicating fetch attempts to the first per URL and day."""
        first_attempts = pages.keep_first_fetches(self.searches.filter("is_attempt"))
        return pages.flatten_parsed_cards(
            self.searches.filter("NOT is_attempt").unionByName(first_attempts), ""
        )

    def first_details(self) -> DataFrame:
        return pages.keep_first_fetches(self.details)


class Delivery(NamedTuple):
    """Digest of one day's batch of pages, and whether any page marks the day as a crawl day."""

    digest: str
    opens_day: bool


def deliveries(crawl: Crawl, day: date | None = None) -> dict[str, Delivery]:
    """Summarise the delivered pages per day, or for ``day`` only, without reading page bodies."""
    page_metadata = crawl.deliveries().filter(
        F.col("obs_date") == day if day else "true"
    )
    digest = F.expr("concat_ws(' ', count(*), hex(bit_xor(page)))")
    daily_summaries = (
        page_metadata.groupBy("obs_date").agg(digest, F.bool_or("opens_day")).collect()
    )
    return {
        str(obs_date): Delivery(*summary)
        for obs_date, *summary in sorted(daily_summaries)
    }


def ingest_new_pages(
    txn: Transaction, crawl: Crawl, batches: Mapping[str, Delivery]
) -> list[str]:
    """Parse and store new pages, and return the days that may have received any.

    Days whose digest matches their previous batch are skipped.
    """
    previous_digests = txn.notes.get(_LAST_BATCH_KEY, {})
    changed_days = [
        day
        for day, batch in batches.items()
        if batch.digest != previous_digests.get(day)
    ]
    if not changed_days:
        return changed_days
    join_keys = list(_PAGE_COLUMN_TYPES)
    is_attempt = F.lit(crawl.holds_attempts)

    def append_new_pages(
        table: Table, bodies: DataFrame, parse: Callable[..., DataFrame]
    ) -> None:
        bodies = bodies.filter(F.col("obs_date").isin(changed_days)).withColumn(
            "is_attempt", is_attempt
        )
        existing_keys = txn.read(table, changed_days).select(join_keys)
        if previous_digests.keys() & changed_days:
            bodies = prefilter_by_keys(
                bodies,
                bodies.select(join_keys).join(existing_keys, join_keys, "left_anti"),
                join_keys,
            )
        parsed = (
            parse(bodies)
            .withColumn("is_attempt", is_attempt)
            .join(existing_keys, join_keys, "left_anti")
        )
        txn.append(
            table,
            rebalance_by_day(parsed, "obs_date") if len(changed_days) > 1 else parsed,
        )

    def parse_searches(bodies: DataFrame) -> DataFrame:
        return pages.with_absolute_urls(
            pages.parse_result_pages(bodies), crawl.site_root
        )

    run_concurrently(
        txn.spark,
        lambda: append_new_pages(
            PARSED_SEARCHES, crawl.search_bodies(), parse_searches
        ),
        lambda: append_new_pages(
            PARSED_DETAILS, crawl.detail_bodies(), pages.detail_specs
        ),
    )
    txn.notes[_LAST_BATCH_KEY] = previous_digests | {
        day: batches[day].digest for day in changed_days
    }
    return changed_days


def get_newly_ingested_pages(txn: Transaction) -> ParsedPages:
    """Return the pages that ``ingest_new_pages`` appended in this transaction."""
    return ParsedPages(
        txn.last_written(PARSED_SEARCHES), txn.last_written(PARSED_DETAILS)
    )
