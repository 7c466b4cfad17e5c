"""Publish market reports as tables for dashboards and other downstream consumers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.titles import TitleRules
from lotwatch.operators import alerts, cleaning, history, reports, trends
from lotwatch.operators.selection import Selection, get_default_selection
from lotwatch.plans.market_store import is_cleaned_table_current, get_title_rules
from lotwatch.scaling.concurrency import run_concurrently
from lotwatch.scaling.workspace import written_table
from lotwatch.sources.store import Transaction, Snapshot, Store
from lotwatch.sources.tables import CLEANED_LISTINGS, LISTINGS, PRICE_HISTORY, Table


def _write(draft: Transaction, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    report = build()
    table = Table.like(name, report.schema)
    draft.replace(table, report)
    return draft.read(table)


def _materialise_cleaned_listings(
    market: Snapshot, rules: TitleRules | None
) -> DataFrame:
    if is_cleaned_table_current(market, rules):
        return market.read(CLEANED_LISTINGS)
    rules = rules or get_title_rules(market)
    return written_table(cleaning.clean_listings(market.read(LISTINGS), rules))


def _materialise_prices_and_drops(market: Snapshot) -> tuple[DataFrame, DataFrame]:
    daily_prices = written_table(
        history.deduplicate_daily_prices(market.read(PRICE_HISTORY))
    )
    return daily_prices, written_table(
        history.filter_price_drops(history.get_last_two_prices(daily_prices))
    )


def publish_market_reports(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    as_of: date,
    selections: Mapping[str, Selection] | None = None,
    only_true_values: bool = False,
    rules: TitleRules | None = None,
    unselected_drops: bool = True,
) -> dict[tuple[str, str], DataFrame]:
    """Write all reports for each selection and return them keyed by selection and report name.

    The default selections are ``whole`` (the entire market) and ``default`` (the initial view).
    Reports are written as ``<selection>/<report>`` tables in the store at ``output_dir``. They
    replace all previous reports atomically, so readers never see a mix of versions.

    The market store is read from a single snapshot and is not modified. If its cleaned table is
    stale or was built with different ``rules``, the listings are cleaned in scratch space. With
    ``unselected_drops``, a vehicle outside a selection also triggers an alert if its price
    dropped and it is a better deal than its peers within the selection.
    """
    market = Store(spark, store_dir).snapshot()
    if not market.has(LISTINGS):
        raise ValueError(f"{store_dir} holds no listings to report on")
    cleaned, (daily_prices, price_drops) = run_concurrently(
        spark,
        lambda: _materialise_cleaned_listings(market, rules),
        lambda: _materialise_prices_and_drops(market),
    )
    if selections is None:
        selections = {"whole": Selection(), "default": get_default_selection(cleaned)}
    report_fns = {
        "deal_alerts": partial(
            alerts.deal_alerts,
            drops=price_drops,
            as_of=as_of,
            market=cleaned if unselected_drops else None,
            only_true=only_true_values,
        ),
        "sold_yesterday": partial(reports.sold_yesterday, as_of=as_of),
        "added_today": partial(reports.added_today, as_of=as_of),
        "model_year_summary": reports.model_year_summary,
        "market_summary": reports.market_summary,
        "removal_ratios": partial(reports.removal_ratios, as_of=as_of),
        "price_trend": partial(trends.trend_of, daily_prices),
    }
    builders = {
        (selection_name, report_name): partial(report_fn, selection.apply(cleaned))
        for selection_name, selection in selections.items()
        for report_name, report_fn in report_fns.items()
    }
    with Store(spark, output_dir).commit() as txn:
        for name in [
            name for name in txn.tables if name.rpartition("/")[2] in report_fns
        ]:
            txn.drop(name)
        write_tasks = (
            partial(_write, txn, "/".join(key), build)
            for key, build in builders.items()
        )
        published_reports = run_concurrently(spark, *write_tasks)
        txn.notes["reports as of"] = str(as_of)
    return dict(zip(builders, published_reports))
