"""Many-to-one joins that handle skewed join keys.

Spark's adaptive skew join optimization only applies when both sides come directly from shuffles.
Here one side is nearly always an aggregate on the join key, so hot keys are salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import unique_column_name
from lotwatch.scaling.sizes import (
    SizedFrame,
    estimate_fits_broadcast,
    measure,
    get_rows_per_task,
)
from lotwatch.scaling.workspace import checkpoint

# Caps the broadcast list of hot keys. A key beyond the cap is joined unsalted, with the same
# result, and accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame | SizedFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table of any size with few rows per key, salting hot keys.

    Each hot key gets a number of salts proportional to its row count, assigned by hashing the
    ``spread_by`` columns. Only hot keys are replicated in ``lookup``. The salt is deterministic,
    so task retries partition rows the same way. ``df`` is scanned twice, the first time only for
    its join keys. ``how`` must be inner, left, left_semi or left_anti. A lookup table within the
    session's broadcast threshold is broadcast instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    lookup, fits_broadcast = (
        lookup
        if isinstance(lookup, SizedFrame)
        else (lookup, estimate_fits_broadcast(lookup))
    )
    if fits_broadcast:
        return df.join(F.broadcast(lookup), list(on), how)
    rows_per_task = get_rows_per_task(df.sparkSession)
    key_hash = F.xxhash64(*on)
    hash_col, num_salts_col, salt_col = (
        unique_column_name(df, name) for name in ("_key_hash", "_salts", "_salt")
    )
    hot_keys = checkpoint(
        df.groupBy(key_hash.alias(hash_col))
        .count()
        .filter(f"count > {rows_per_task}")
        .orderBy(F.desc("count"), hash_col)
        .limit(MAX_HOT_KEYS)
        .selectExpr(hash_col, f"ceil(count / {rows_per_task}) AS {num_salts_col}")
    )
    if hot_keys.isEmpty():
        return df.join(lookup, list(on), how)

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        joined = side.withColumn(hash_col, key_hash).join(
            F.broadcast(hot_keys), hash_col, "left"
        )
        return joined.withColumn(salt_col, F.expr(salt_expr)).drop(
            hash_col, num_salts_col
        )

    salted = add_salt(
        df, f"pmod(xxhash64({', '.join(spread_by)}), coalesce({num_salts_col}, 1))"
    )
    replicated = add_salt(
        lookup, f"explode(sequence(0L, coalesce({num_salts_col}, 1) - 1))"
    )
    return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = ("vin",),
) -> DataFrame:
    """Join ``df`` to a per-key lookup table that is usually, but not always, small.

    The lookup table is eagerly materialized once and measured. If small enough, it is broadcast
    and ``df`` is not shuffled; otherwise this falls back to ``salted_join`` with ``spread_by``.
    """
    sized_lookup = lookup if isinstance(lookup, SizedFrame) else measure(lookup)
    if sized_lookup.fits_broadcast:
        return df.join(F.broadcast(sized_lookup.rows), list(on), how)
    return salted_join(df, sized_lookup, on, how, spread_by)


def prune_to_batch_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter a large table so that joining it to a small batch avoids a full shuffle.

    If the batch's keys are small enough to broadcast, unmatched rows are dropped during the scan.
    Otherwise ``df`` is returned unchanged and the subsequent join drops them.
    """
    batch_keys = batch.select(key).distinct()
    if estimate_fits_broadcast(batch_keys):
        return df.join(F.broadcast(batch_keys), key, "left_semi")
    return df
