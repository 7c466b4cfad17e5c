"""Track revisions that late-arriving pages make to daily prices consumers may already have read.

The history is otherwise only appended to at its latest dates. These rows let downstream copies and
aggregates be corrected incrementally, without diffing the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.operators.history import VIN_DATE_KEY
from lotwatch.sources.tables import DATE, LONG, STRING, Table

# Rows record the store version that wrote them and are partitioned by its latest crawl date.
PRICE_REVISIONS = Table(
    "price_revisions",
    dict(
        vin=STRING,
        date=DATE,
        old_price=LONG,
        new_price=LONG,
        version=LONG,
        obs_date=DATE,
    ),
    partition_by=("obs_date",),
)

_PRICE_CHANGED = "old_price IS DISTINCT FROM new_price"


def build_price_revisions(changes: DataFrame) -> DataFrame:
    """Pair deleted (``is_gone``) and inserted history rows, ignoring id-only changes."""
    old, new = (
        f"max(price) FILTER (WHERE {condition})"
        for condition in ("is_gone", "NOT is_gone")
    )
    return aggregate_by_keys(
        changes, VIN_DATE_KEY, old_price=old, new_price=new
    ).filter(_PRICE_CHANGED)


def compute_net_revisions(revisions: DataFrame) -> DataFrame:
    """Return the price before the first and after the last of ``revisions``, per VIN and date.

    ``change`` is added, corrected or removed. Revisions that cancel out are omitted.
    """
    price_aggs = dict(
        old_price="min_by(old_price, version)", new_price="max_by(new_price, version)"
    )
    change_expr = """CASE WHEN old_price IS NULL THEN 'added'
                     WHEN new_price IS NULL THEN 'removed'
                     ELSE 'corrected' END AS change"""
    net = aggregate_by_keys(
        revisions, VIN_DATE_KEY, **price_aggs, version="max(version)"
    ).filter(_PRICE_CHANGED)
    return net.selectExpr(*VIN_DATE_KEY, change_expr, *price_aggs, "version")
