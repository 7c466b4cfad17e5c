"""Catalog of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotwatch.queries import (
    crawl,
    extraction,
    integrity,
    live,
    market,
    predictions,
    prices,
    shopping,
    upkeep,
)

QUERY_MODULES = (
    upkeep,
    extraction,
    market,
    prices,
    shopping,
    crawl,
    integrity,
    predictions,
    live,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
