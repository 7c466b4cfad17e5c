"""A common interface over the two crawler output formats: stored pages and fetch logs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame

from lotwatch.operators import fetches, pages
from lotwatch.sources.tables import RESULT_PAGES


def _listed(df: DataFrame, kind: str, opens_day: bool) -> DataFrame:
    return df.selectExpr(
        "obs_date", f"xxhash64('{kind}', seq) page", f"{opens_day} opens_day"
    )


@dataclass(frozen=True)
class StoredPages:
    """Crawler output stored as separate search page and detail page tables."""

    result_pages: DataFrame
    detail_pages: DataFrame
    site_root: str
    holds_attempts: ClassVar[bool] = False

    def deliveries(self) -> DataFrame:
        """Return each page's ``obs_date``, hashed ID, and whether it marks a crawl day."""
        searches = _listed(self.result_pages, "search", opens_day=True)
        return searches.union(_listed(self.detail_pages, "detail", opens_day=False))

    def search_bodies(self) -> DataFrame:
        return self.result_pages.select(RESULT_PAGES.columns)

    def detail_bodies(self) -> DataFrame:
        return self.detail_pages

    def cards(self, date_filter: Column) -> DataFrame:
        return pages.extract_card_attributes(
            self.result_pages.filter(date_filter), self.site_root
        )

    def details(self, date_filter: Column, required_keys: DataFrame) -> DataFrame:
        return pages.parse_required_details(
            self.detail_pages.filter(date_filter), required_keys
        )


@dataclass(frozen=True)
class FetchLog:
    """The raw log of search and detail page fetch attempts, including retries and failures."""

    attempts: DataFrame
    site_root: str
    holds_attempts: ClassVar[bool] = True

    def deliveries(self) -> DataFrame:
        return _listed(self.attempts, "attempt", opens_day=True)

    def search_bodies(self) -> DataFrame:
        return fetches.filter_usable_search_pages(self.attempts, self.site_root)

    def detail_bodies(self) -> DataFrame:
        return fetches.filter_usable_detail_pages(self.attempts, self.site_root)

    def cards(self, date_filter: Column) -> DataFrame:
        return fetches.extract_fetched_cards(
            self.attempts.filter(date_filter), self.site_root
        )

    def details(self, date_filter: Column, required_keys: DataFrame) -> DataFrame:
        return pages.parse_required_details(
            self.detail_bodies().filter(date_filter), required_keys
        )


Crawl = StoredPages | FetchLog
