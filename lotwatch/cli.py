"""Command-line interface with one subcommand per job. See ``python -m lotwatch --help``."""

from __future__ import annotations

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.fields import SHIPPING_DOLLARS_PER_MILE
from lotwatch.functions.titles import TitleRules
from lotwatch.operators import crawl_day, link_audit, linkage
from lotwatch.operators.cards import LISTING_RECORDS
from lotwatch.operators.legacy import LEGACY_LISTINGS
from lotwatch.operators.reports import format_report
from lotwatch.operators.selection import Selection
from lotwatch.plans import agents, daily, ingest, legacy_import, market_store, publish
from lotwatch.queries.catalog import discover_queries
from lotwatch.queries.defaults import SITE_ROOT
from lotwatch.session import build_session
from lotwatch.sources import tables
from lotwatch.sources.store import Store
from lotwatch.sources.tables import read_table, stream_table
from lotwatch.streaming import alerts, cards, crawl, crawler, listings, progress

# Stream name -> (job function, input feeds, optional stored reference table).
STREAMS = {
    "crawl": (crawl.stream_crawl, [tables.RESULT_PAGES, tables.DETAIL_PAGES], None),
    "crawl-from-log": (crawl.stream_fetch_log, [tables.FETCH_LOG], None),
    "market": (
        listings.stream_market_store,
        [tables.OBSERVATIONS, tables.VERIFICATIONS],
        None,
    ),
    "upsert": (listings.stream_upsert, [tables.OBSERVATIONS], None),
    "verifications": (listings.stream_verifications, [tables.VERIFICATIONS], None),
    "page-cards": (cards.stream_page_cards, [tables.RESULT_PAGES], None),
    "route-cards": (cards.stream_route_cards, [tables.CARDS], tables.LISTINGS),
    "seen-listings": (cards.stream_seen_listings, [tables.CARDS], None),
    "price-drops": (
        alerts.stream_price_drops,
        [tables.OBSERVATIONS],
        tables.PRICE_HISTORY,
    ),
    "deal-alerts": (alerts.stream_deal_alerts, [tables.OBSERVATIONS], tables.LISTINGS),
    "job-counts": (crawler.stream_job_counts, [tables.JOB_EVENTS], None),
    "job-progress": (progress.stream_job_progress, [tables.JOB_EVENTS], None),
    "agent-outcomes": (crawler.stream_agent_outcomes, [tables.FETCH_LOG], None),
}


def rules_file(path: str) -> TitleRules:
    return TitleRules.from_json(Path(path).read_text("utf-8"))


OPTIONS = {
    "--data": dict(
        required=True, help="folder with the crawler's tables as <name>.parquet"
    ),
    "--store": dict(required=True, help="folder of the store"),
    "--output": dict(
        required=True, help="folder of the store that receives the results"
    ),
    "--records": dict(required=True, help="the --output folder of an ingest command"),
    "--day": dict(
        required=True, type=date.fromisoformat, help="crawl day, as YYYY-MM-DD"
    ),
    "--as-of": dict(
        type=date.fromisoformat, help="the day, for queries that depend on one"
    ),
    "--site-root": dict(default=SITE_ROOT, help="scheme and host of the marketplace"),
    "--shipping-rate": dict(
        type=float, default=SHIPPING_DOLLARS_PER_MILE, help="dollars per mile"
    ),
    "--models": dict(nargs="+", default=(), help="report on these models only"),
    "--scope": dict(
        choices=["all", "local", "national"], default="all", help="search scope"
    ),
    "--years": dict(nargs="+", default=(), help="report on these model years only"),
    "--true-values": dict(
        action="store_true", help="alert only on real prices and MSRPs"
    ),
    "--in-place": dict(
        action="store_true", help="use the tables where they are; do not copy"
    ),
    "--successful": dict(
        required=True, help="text file or folder of labels that succeeded"
    ),
    "--failed": dict(required=True, help="text file or folder of labels that failed"),
    "--valid": dict(
        required=True, help="text file or folder of labels that may be used"
    ),
    "--rules": dict(
        type=rules_file, help="JSON file with title rules, as show-rules prints them"
    ),
    "--selected-only": dict(
        action="store_true", help="never alert on an unselected vehicle"
    ),
    "--log-prices": dict(
        action="store_true", help="also log the prices found in the history"
    ),
    "--market": dict(
        help="store with the listings or history to judge by; default: --store"
    ),
    "--every": dict(
        help="keep running, with a batch every so often, such as '5 minutes'"
    ),
    "--since": dict(
        type=int, default=0, help="the last version whose revisions you have"
    ),
    "--max-gap": dict(
        type=int, default=linkage.MAX_GAP, help="crawl days between two linked ads"
    ),
    "--confidence": dict(
        type=float, default=linkage.MIN_CONFIDENCE, help="the least for a link"
    ),
    "--keep": dict(
        type=int, default=2, help="number of newest versions to keep readable"
    ),
    "--to": dict(
        help="new folder to write all rows to, instead of printing the first ones"
    ),
    "--format": dict(
        choices=["parquet", "csv", "json"], default="parquet", help="for --to"
    ),
    "--readable": dict(
        action="store_true", help="show money as dollars and rates as percents"
    ),
    "table": dict(nargs="?", help="table to show; without it, the tables are listed"),
    "stream": dict(choices=list(STREAMS)),
    "query": dict(
        choices=list(discover_queries()), metavar="query", help="one of: %(choices)s"
    ),
}

Handler = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(*options: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def register(handler: Handler) -> Handler:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


def _read_page_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    page_tables = tables.RESULT_PAGES, tables.DETAIL_PAGES
    return [read_table(spark, data_dir, table) for table in page_tables]


def _read_required_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """Read a table, failing if it is missing so a mistyped path is not treated as empty data."""
    snapshot = Store(spark, store_dir).snapshot()
    return snapshot.read(snapshot.table(name))


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    rows = format_report(rows) if args.readable else rows
    if args.to:
        rows.write.format(args.format).option("header", True).save(args.to)
    else:
        rows.show(truncate=40)


@command("--store", "--data", "--in-place")
def load(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store from existing listings and price history."""
    if args.in_place:
        market_store.attach_store(spark, args.store, args.data)
    else:
        base_dfs = (
            read_table(spark, args.data, table) for table in market_store.BASE_TABLES
        )
        market_store.load_store(args.store, *base_dfs)


@command("--store", "--data", "--rules")
def import_legacy(spark: SparkSession, args: Namespace) -> None:
    """Repair and import legacy_listings and price_history, using cards as reference data."""
    input_tables = LEGACY_LISTINGS, tables.PRICE_HISTORY, tables.CARDS
    input_dfs = (read_table(spark, args.data, table) for table in input_tables)
    imported_df = legacy_import.import_legacy_store(args.store, *input_dfs, args.rules)
    imported_df.groupBy("swapped").count().show()


@command("--store", "--data", "--day", "--site-root", "--shipping-rate", "--rules")
def daily_run(spark: SparkSession, args: Namespace) -> None:
    """Ingest, save, verify and clean one crawl day."""
    pages = _read_page_tables(spark, args.data)
    daily.daily_run(
        args.store, args.day, *pages, args.site_root, args.shipping_rate, args.rules
    )


@command("--store", "--data", "--site-root", "--shipping-rate", "--rules")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill every crawl day with pages not yet ingested, oldest first."""
    pages = _read_page_tables(spark, args.data)
    days = daily.crawl_backfill(
        args.store, *pages, args.site_root, args.shipping_rate, args.rules
    )
    print("Days applied:", ", ".join(map(str, days)) or "none")


@command("--store", "--data", "--site-root", "--shipping-rate", "--rules")
def crawl_from_log(spark: SparkSession, args: Namespace) -> None:
    """Backfill using only the raw fetch log."""
    fetch_log_df = read_table(spark, args.data, tables.FETCH_LOG)
    settings = args.site_root, args.shipping_rate, args.rules
    days = daily.crawl_from_fetch_log(args.store, fetch_log_df, *settings)
    print("Days applied:", ", ".join(map(str, days)) or "none")


@command("--store", "--readable", "--to", "--format")
def unresolved_cards(spark: SparkSession, args: Namespace) -> None:
    """Store and show the cards not yet matched to a vehicle."""
    _read_required_table(spark, args.store, tables.LISTINGS.name)
    _write_or_show(daily.get_current_unresolved_cards(spark, args.store), args)


@command("--store", "--readable", "--to", "--format")
def missing_pages(spark: SparkSession, args: Namespace) -> None:
    """Show missing detail pages, starting with those that would resolve the most cards."""
    _read_required_table(spark, args.store, tables.LISTINGS.name)
    missing_df = crawl_day.find_missing_pages(
        daily.get_current_unresolved_cards(spark, args.store)
    )
    _write_or_show(
        missing_df.orderBy(missing_df.cards_released.desc(), "obs_date", "url"), args
    )


@command("--store", "--day", "--readable", "--to", "--format")
def listings_as_of(spark: SparkSession, args: Namespace) -> None:
    """Show the listings as of the end of a past day, including late-arriving pages."""
    _read_required_table(spark, args.store, tables.LISTINGS.name)
    _write_or_show(daily.read_listings_as_of(spark, args.store, args.day), args)


@command("--store", "--since", "--readable", "--to", "--format")
def price_revisions(spark: SparkSession, args: Namespace) -> None:
    """Show the daily prices inserted, updated or deleted by late-arriving pages."""
    _read_required_table(spark, args.store, tables.LISTINGS.name)
    _write_or_show(daily.price_revisions(spark, args.store, args.since), args)


@command("--store", "--data", "--day")
def verify(spark: SparkSession, args: Namespace) -> None:
    """Verify listings not seen on the given day against their detail pages."""
    pages_df = read_table(spark, args.data, tables.DETAIL_PAGES)
    daily.verify_stale_listings(args.store, args.day, pages_df).groupBy(
        "outcome"
    ).count().show()


@command("--store", "--data")
def save_observations(spark: SparkSession, args: Namespace) -> None:
    """Merge a backlog of observations into the listings and the price history."""
    market_store.save_observations(
        args.store, read_table(spark, args.data, tables.OBSERVATIONS)
    )


@command("--store", "--records", "--day")
def save_records(spark: SparkSession, args: Namespace) -> None:
    """Merge one day of ingested listing records into the listings and the price history."""
    records_df = _read_required_table(spark, args.records, LISTING_RECORDS.name)
    market_store.save_records(
        args.store, records_df.filter(f"obs_date = DATE '{args.day}'")
    )


@command("--store", "--data", "--log-prices")
def save_verifications(spark: SparkSession, args: Namespace) -> None:
    """Apply a backlog of verification results to the listings."""
    save = (
        market_store.save_verified_prices
        if args.log_prices
        else market_store.save_verifications
    )
    save(args.store, read_table(spark, args.data, tables.VERIFICATIONS))


@command("--store", "--data")
def follow_relisted(spark: SparkSession, args: Namespace) -> None:
    """Merge observations and relink relisted vehicles to their current ads."""
    observations_df = read_table(spark, args.data, tables.OBSERVATIONS)
    relistings_df = market_store.save_with_relistings(args.store, observations_df)
    print("Vehicles moved:", relistings_df.filter("moved").count())


@command("--store", "--data", "--max-gap", "--confidence")
def audit_links(spark: SparkSession, args: Namespace) -> None:
    """Hold out a tenth of the real VINs, link their ads, and count hits and misses by cause."""
    listings_df = _read_required_table(spark, args.store, tables.LISTINGS.name)
    observations_df = read_table(spark, args.data, tables.OBSERVATIONS)
    audit_df = link_audit.audit_links(
        listings_df, observations_df, args.max_gap, args.confidence
    )
    audit_df.groupBy("outcome").count().orderBy("outcome").show()


@command("--store", "--rules")
def refresh_cleaned(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the cleaned table used by the reports. Supplied rules persist for later runs."""
    market_store.refresh_cleaned(spark, args.store, args.rules)


@command("--store")
def show_rules(spark: SparkSession, args: Namespace) -> None:
    """Print the active title rules in the JSON format accepted by --rules."""
    print(market_store.get_title_rules(Store(spark, args.store).snapshot()).to_json())


@command("--store")
def compact_history(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the price history with one row per vehicle and day."""
    market_store.compact_history(spark, args.store)


@command("--store")
def merge_segments(spark: SparkSession, args: Namespace) -> None:
    """Compact each multi-segment table into a single segment."""
    print(
        "Tables rewritten:",
        ", ".join(market_store.merge_segments(spark, args.store)) or "none",
    )


@command("--store", "--keep")
def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List folders used only by old versions or aborted jobs, without deleting them."""
    for folder in Store(spark, args.store).unused_folders(args.keep):
        print(folder)


@command("--store")
def repair_dates(spark: SparkSession, args: Namespace) -> None:
    """Fill in missing first-seen and last-seen dates."""
    print(
        "Listings repaired:", market_store.repair_seen_dates(spark, args.store).count()
    )


@command("--data", "--output")
def accept_pages(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the fetch log to one usable page per URL and day."""
    ingest.store_accepted_pages(
        args.output, read_table(spark, args.data, tables.FETCH_LOG)
    )


@command("--store", "--data", "--output", "--site-root", "--shipping-rate")
def ingest_pages(spark: SparkSession, args: Namespace) -> None:
    """Parse search and detail pages into listing records without merging them into the store."""
    listings_df = _read_required_table(spark, args.store, tables.LISTINGS.name)
    pages = _read_page_tables(spark, args.data)
    ingest.ingest_pages(
        args.output, *pages, listings_df, args.site_root, args.shipping_rate
    )


@command("--store", "--data", "--output", "--site-root", "--shipping-rate")
def ingest_fetch_log(spark: SparkSession, args: Namespace) -> None:
    """Parse the raw fetch log into listing records without merging them into the store."""
    listings_df = _read_required_table(spark, args.store, tables.LISTINGS.name)
    fetch_log_df = read_table(spark, args.data, tables.FETCH_LOG)
    ingest.ingest_fetch_log(
        args.output, fetch_log_df, listings_df, args.site_root, args.shipping_rate
    )


@command(
    *("--store", "--output", "--day", "--models", "--scope", "--years"),
    *("--true-values", "--selected-only", "--rules"),
)
def publish_reports(spark: SparkSession, args: Namespace) -> None:
    """Publish reports for the whole market and for the default or a custom selection."""
    selection = Selection(tuple(args.models), args.scope, tuple(args.years))
    selections = (
        None
        if selection == Selection()
        else {"whole": Selection(), "chosen": selection}
    )
    settings = args.true_values, args.rules, not args.selected_only
    publish.publish_market_reports(
        spark, args.store, args.output, args.day, selections, *settings
    )


@command("--successful", "--failed", "--valid")
def refresh_agents(spark: SparkSession, args: Namespace) -> None:
    """Publish the user agents that succeeded and never failed."""
    valid_df = agents.refresh_valid_agents(
        spark, args.successful, args.failed, args.valid
    )
    print("Valid labels:", valid_df.count())


@command("--data", "--successful", "--failed", "--valid")
def learn_agents(spark: SparkSession, args: Namespace) -> None:
    """Update the successful, failed and valid user agent lists from fetch log outcomes."""
    fetch_log_df = read_table(spark, args.data, tables.FETCH_LOG)
    agents_df = agents.maintain_agent_lists(
        fetch_log_df, args.successful, args.failed, args.valid
    )
    agents_df.groupBy("list_name").count().show()


@command(
    *("stream", "--store", "--data", "--market", "--every"),
    *("--rules", "--site-root", "--shipping-rate"),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Process a feed incrementally, resuming from the last checkpoint."""
    start_stream, feeds, reference_table = STREAMS[args.stream]
    market_dir = args.market or args.store
    params = inspect.signature(start_stream).parameters
    kwargs = {
        name: vars(args)[name]
        for name in ("site_root", "shipping_rate")
        if name in params
    }
    input_dfs = [stream_table(spark, args.data, feed) for feed in feeds]
    if reference_table:
        input_dfs.append(_read_required_table(spark, market_dir, reference_table.name))
    if "rules" in params:
        kwargs["rules"] = args.rules or market_store.get_title_rules(
            Store(spark, market_dir).snapshot()
        )
    start_stream(*input_dfs, args.store, args.every, **kwargs).awaitTermination()


@command("table", "--store", "--readable", "--to", "--format")
def show(spark: SparkSession, args: Namespace) -> None:
    """Print or export a stored table, such as listings or whole/deal_alerts."""
    if args.table:
        _write_or_show(_read_required_table(spark, args.store, args.table), args)
    else:
        print(*sorted(Store(spark, args.store).snapshot().tables), sep="\n")


@command(
    "query",
    "--data",
    "--as-of",
    "--site-root",
    "--rules",
    "--readable",
    "--to",
    "--format",
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a data folder."""
    query_fn = discover_queries()[args.query]
    options = {"day": args.as_of, "site_root": args.site_root, "rules": args.rules}
    params = inspect.signature(query_fn).parameters
    kwargs = {
        name: value for name, value in options.items() if value and name in params
    }
    _write_or_show(query_fn(spark, args.data, **kwargs), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lotwatch", description="Track a vehicle marketplace."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    handler, _ = COMMANDS[args.command]
    handler(spark or build_session(f"lotwatch {args.command}"), args)
