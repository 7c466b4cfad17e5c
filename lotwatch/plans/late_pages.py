"""Replay late-arriving pages so the result is the same as if they had arrived on time.

A crawl day looks up vehicles only by listing id or url, so a late page can affect only vehicles
connected to it through those keys, directly or transitively. Only those vehicles are rolled back
to the day before the page's date and replayed through all subsequent days, with other jobs
reapplied in their original order. Rows that differ are then replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.operators import journal
from lotwatch.operators.cards import AD_DAY_KEY
from lotwatch.operators.crawl_day import (
    CARD_OUTCOMES,
    RETIREMENTS,
    CrawlDayResult,
    crawl_day,
)
from lotwatch.operators.history import VIN_DATE_KEY, exclude_logged_days
from lotwatch.operators.journal import CRAWL_STEP, JOURNAL, EXTERNAL_EDITS
from lotwatch.operators.pages import FETCH
from lotwatch.operators.revisions import PRICE_REVISIONS, build_price_revisions
from lotwatch.plans import between_crawls
from lotwatch.plans.between_crawls import FEED_SIGHTINGS, PAGE_SIGHTINGS, JobResult
from lotwatch.plans.parsed_pages import ParsedPages
from lotwatch.scaling.components import find_reachable_nodes
from lotwatch.scaling.concurrency import run_concurrently
from lotwatch.scaling.days import rebalance_by_day, count_rows_per_day
from lotwatch.scaling.workspace import checkpoint, written_table
from lotwatch.sources.store import Transaction
from lotwatch.sources.tables import LISTINGS, PRICE_HISTORY, Table

_STEP_KEY_COLS = ["obs_date", "step"]


def replay(draft: Transaction, late: ParsedPages, rates: Mapping[str, float]) -> None:
    """Replay each day in ``rates`` at its shipping rate, for the rows affected by ``late`` pages.

    ``rates`` must cover every crawl day from the date of the oldest late page onwards.
    """
    days = sorted(rates)
    scope = _ReplayScope.by(late, draft, days)
    entries = checkpoint(scope.vehicles(draft.read(JOURNAL, days)))
    prices = scope.vehicles(draft.read(PRICE_HISTORY, days))
    crawl_price_keys = entries.filter("logged").selectExpr("vin", "obs_date AS date")
    old = CrawlDayResult(
        listings=checkpoint(scope.vehicles(draft.read(LISTINGS))),
        prices=prices.join(crawl_price_keys, VIN_DATE_KEY, "left_semi"),
        retirements=scope.vehicles(draft.read(RETIREMENTS, days)),
        outcomes=scope.ads(draft.read(CARD_OUTCOMES, days)),
        journal=entries,
    )
    external_prices = checkpoint(
        prices.join(crawl_price_keys, VIN_DATE_KEY, "left_anti")
    )
    initial_listings = written_table(journal.roll_back_listings(old.listings, entries))
    new = _replay_days(draft, scope, initial_listings, external_prices, rates)
    retirement_key = ["vin", "retired_on"]
    journal_key = ["vin", "obs_date", "step"]
    run_concurrently(
        draft.spark,
        partial(_replace_listings, draft, old.listings, new.listings),
        partial(_replace_prices, draft, old.prices, new.prices, days[-1]),
        partial(
            _replace_rows,
            draft,
            RETIREMENTS,
            retirement_key,
            old.retirements,
            new.retirements,
        ),
        partial(
            _replace_rows, draft, CARD_OUTCOMES, AD_DAY_KEY, old.outcomes, new.outcomes
        ),
        partial(_replace_rows, draft, JOURNAL, journal_key, old.journal, new.journal),
    )


def _hash_node_id(col_name: str) -> Column:
    """Hash a listing id, url or vin to a node id. Collisions only widen the replay scope."""
    return F.when(F.col(col_name).isNotNull(), F.xxhash64(F.lit(col_name), col_name))


def _build_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return df.select(
        _hash_node_id(src_col).alias("a"), _hash_node_id(dst_col).alias("b")
    )


def _extract_ad_urls(searches: DataFrame) -> DataFrame:
    return searches.selectExpr("inline(cards)").selectExpr("listing_id", "href AS url")


@dataclass(frozen=True)
class _ReplayScope:
    """Connected components of ads, urls and vehicles that can be replayed in isolation."""

    nodes: DataFrame

    @classmethod
    def by(
        cls, late: ParsedPages, draft: Transaction, days: Sequence[str]
    ) -> _ReplayScope:
        parsed = ParsedPages.stored(draft, days)
        edits = draft.read(EXTERNAL_EDITS, days)
        edit_entries = draft.read(JOURNAL, days).filter(f"step > {CRAWL_STEP}")
        listing_keys = (
            draft.read(LISTINGS)
            .select("vin", "listing_id", "url")
            .union(edit_entries.select("vin", "before.listing_id", "before.url"))
            .union(edits.select("vin", "after.listing_id", "after.url"))
        )
        for job, inputs in between_crawls.read_job_inputs(draft, days).items():
            if job in (FEED_SIGHTINGS, PAGE_SIGHTINGS):
                listing_keys = listing_keys.union(
                    inputs.select("vin", "oldest.listing_id", "oldest.url")
                )
        edges = (
            _build_edges(listing_keys, "vin", "listing_id")
            .union(_build_edges(listing_keys, "vin", "url"))
            .union(_build_edges(_extract_ad_urls(parsed.searches), "listing_id", "url"))
            .union(_build_edges(parsed.details.filter("vin <> ''"), "url", "vin"))
        )
        # A late-arriving attempt may predate, and so supersede, the currently accepted page.
        superseded = parsed.searches.filter("is_attempt").join(
            late.searches, FETCH, "left_semi"
        )
        ad_nodes = _extract_ad_urls(late.searches.unionByName(superseded)).select(
            _hash_node_id("listing_id")
        )
        return cls(
            find_reachable_nodes(
                edges,
                ad_nodes.union(late.details.select(_hash_node_id("url"))).toDF("node"),
            )
        )

    def ads(self, df: DataFrame) -> DataFrame:
        return self.having("listing_id", df)

    def pages(self, df: DataFrame) -> DataFrame:
        return self.having("url", df)

    def vehicles(self, df: DataFrame) -> DataFrame:
        return self.having("vin", df)

    def having(self, col_name: str, df: DataFrame) -> DataFrame:
        return df.join(
            self.nodes, _hash_node_id(col_name) == F.col("node"), "left_semi"
        )


def _replay_days(
    draft: Transaction,
    scope: _ReplayScope,
    listings: DataFrame,
    logged_prices: DataFrame,
    rates: Mapping[str, float],
) -> CrawlDayResult:
    """Replay the days and intervening jobs; return all in-scope listings and all added rows."""
    parsed = ParsedPages.stored(draft, rates)
    card_days = scope.ads(parsed.cards()).select("obs_date")
    detail_days = scope.pages(parsed.details).select("obs_date")
    edits = checkpoint(scope.vehicles(draft.read(EXTERNAL_EDITS, rates)))
    steps = card_days.union(detail_days).withColumn("step", F.lit(CRAWL_STEP))
    steps = steps.union(edits.select(_STEP_KEY_COLS)).distinct()
    steps = [(*step, None) for step in steps.collect()] + _load_replay_jobs(
        draft, scope, list(rates)
    )

    tables = PRICE_HISTORY, RETIREMENTS, CARD_OUTCOMES, JOURNAL
    outputs = prices, retirements, outcomes, entries = [
        [t.empty(draft.spark)] for t in tables
    ]
    for day, step, job in sorted(steps, key=itemgetter(0, 1)):
        if step == CRAWL_STEP:
            result = _replay_day(
                draft, scope, listings, logged_prices, day, rates[str(day)]
            )
            prices.append(result.prices)
            retirements.append(result.retirements)
            outcomes.append(result.outcomes)
            entries.append(result.journal)
            unchanged = listings.join(result.journal, "vin", "left_anti")
            listings = written_table(unchanged.unionByName(result.listings))
        elif job:
            updated, job_prices = map(written_table, job(listings))
            if dates := list(map(str, count_rows_per_day(job_prices, "date"))):
                non_replayed_prices = scope.vehicles(
                    draft.read(PRICE_HISTORY, set(dates) - set(rates))
                )
                existing_prices = reduce(
                    DataFrame.unionByName, [non_replayed_prices, logged_prices, *prices]
                )
                prices.append(
                    written_table(exclude_logged_days(job_prices, existing_prices))
                )
                logged_prices = logged_prices.unionByName(prices[-1])
            step_edits = updated.selectExpr(
                "vin", f"{step} AS step", f"DATE '{day}' AS obs_date"
            )
            entries.append(journal.build_edit_entries(listings, step_edits))
            unchanged = listings.join(updated, "vin", "left_anti")
            listings = written_table(unchanged.unionByName(updated))
        else:
            step_edits = edits.filter(F.col("step") == step)
            entries.append(journal.build_edit_entries(listings, step_edits))
            listings = written_table(journal.reapply_edits(listings, step_edits))
    return CrawlDayResult(
        listings, *(reduce(DataFrame.unionByName, dfs) for dfs in outputs)
    )


def _load_replay_jobs(
    draft: Transaction, scope: _ReplayScope, days: Sequence[str]
) -> list[tuple[date, int, Callable[[DataFrame], JobResult]]]:
    """Return the day, step and listings transform of each job run with input in ``scope``."""
    steps = []
    for job, inputs in between_crawls.read_job_inputs(draft, days).items():
        inputs = written_table(scope.having(job.key, inputs))
        for day, step in inputs.select(_STEP_KEY_COLS).distinct().collect():
            job_input = inputs.filter(F.col("step") == step).drop(*_STEP_KEY_COLS)
            steps.append((day, step, partial(job.run, job_input)))
    return steps


def _replay_day(
    draft: Transaction,
    scope: _ReplayScope,
    listings: DataFrame,
    logged_prices: DataFrame,
    day: date,
    shipping_rate: float,
) -> CrawlDayResult:
    parsed = ParsedPages.stored(draft, [str(day)])
    cards = scope.ads(parsed.cards())
    details = scope.pages(parsed.first_details())
    day_prices = logged_prices.filter(F.col("date") == day)
    return crawl_day(
        listings, day_prices, cards, checkpoint(details), day, shipping_rate
    )


def _replace_rows(
    draft: Transaction, table: Table, key: Sequence[str], old: DataFrame, new: DataFrame
) -> DataFrame:
    """Replace ``old`` rows with ``new`` rows and return the changes from ``_diff_rows``.

    Only day partitions with deleted rows are rewritten.
    """
    (partition_col,), changes = table.partition_by, _diff_rows(table, old, new)
    deleted = changes.filter("is_gone")
    if days := list(count_rows_per_day(deleted, partition_col)):
        draft.replace_days(
            table, days, draft.read(table, days).join(deleted, list(key), "left_anti")
        )
    draft.append(table, rebalance_by_day(changes.filter("NOT is_gone"), partition_col))
    return changes


def _replace_prices(
    draft: Transaction, old: DataFrame, new: DataFrame, newest_day: str
) -> None:
    revisions = build_price_revisions(
        _replace_rows(draft, PRICE_HISTORY, VIN_DATE_KEY, old, new)
    )
    metadata_exprs = f"{draft.version}L AS version", f"DATE '{newest_day}' AS obs_date"
    draft.append(PRICE_REVISIONS, revisions.selectExpr("*", *metadata_exprs))


def _replace_listings(draft: Transaction, old: DataFrame, new: DataFrame) -> None:
    # A listing is deleted only when the page that introduced its vehicle is superseded.
    deleted_vins = old.join(new, "vin", "left_anti").select("vin")
    if not deleted_vins.isEmpty():
        draft.replace(
            LISTINGS, draft.read(LISTINGS).join(deleted_vins, "vin", "left_anti")
        )
    draft.upsert(LISTINGS, _diff_rows(LISTINGS, old, new).filter("NOT is_gone"))


def _diff_rows(table: Table, old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference of the inputs; ``is_gone`` marks rows only in ``old``."""
    combined = table.conform(old).withColumn("is_gone", F.lit(True))
    combined = combined.union(table.conform(new).withColumn("is_gone", F.lit(False)))
    row_counts = combined.groupBy(table.columns).agg(F.count("*"), F.bool_or("is_gone"))
    return written_table(
        row_counts.toDF(*table.columns, "sides", "is_gone").filter("sides = 1")
    )
