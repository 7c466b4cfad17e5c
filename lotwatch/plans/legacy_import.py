"""Migrate a legacy tracker's database into a store, repairing its records during import."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotwatch.functions.titles import TitleRules
from lotwatch.operators import history, legacy
from lotwatch.plans.market_store import get_current_cleaned_table, open_store
from lotwatch.scaling.concurrency import run_concurrently
from lotwatch.scaling.days import rebalance_by_day
from lotwatch.scaling.workspace import checkpoint
from lotwatch.sources.store import Transaction
from lotwatch.sources.tables import BOOLEAN, LISTINGS, PRICE_HISTORY, STRING, Table

# Tracks imported vehicles and whether the repair swapped their title and price.
IMPORTED_LISTINGS = Table(
    "imported_listings", dict(vin=STRING, swapped=BOOLEAN), key=("vin",)
)


def _add_listings(txn: Transaction, repaired_listings: DataFrame) -> None:
    new_listings = checkpoint(
        repaired_listings.join(txn.read(LISTINGS), "vin", "left_anti")
    )
    if not new_listings.isEmpty():
        txn.upsert(LISTINGS, new_listings)
        txn.upsert(IMPORTED_LISTINGS, new_listings)


def _add_prices(txn: Transaction, legacy_prices: DataFrame) -> None:
    new_prices = history.exclude_logged_days(
        history.deduplicate_daily_prices(legacy_prices), txn.read(PRICE_HISTORY)
    )
    if not (new_prices := checkpoint(new_prices)).isEmpty():
        txn.append(PRICE_HISTORY, rebalance_by_day(new_prices, "date"))


def import_legacy_store(
    store_dir: str,
    export: DataFrame,
    price_history: DataFrame,
    cards: DataFrame,
    rules: TitleRules | None = None,
) -> DataFrame:
    """Import repaired listings and one price per VIN and day, then refresh the cleaned table.

    Listings and prices are written in one commit. Existing vehicles and daily prices are skipped,
    so the import is idempotent, even after later crawls. Returns the current state of all
    imported listings with their ``swapped`` flag.
    """
    store = open_store(export.sparkSession, store_dir)
    with store.commit() as txn:
        run_concurrently(
            store.spark,
            lambda: _add_listings(
                txn, legacy.repair_listings(export, price_history, cards)
            ),
            lambda: _add_prices(txn, price_history),
        )
    get_current_cleaned_table(store.spark, store_dir, rules)
    return txn.read(LISTINGS).join(txn.read(IMPORTED_LISTINGS), "vin")
