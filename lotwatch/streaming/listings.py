"""Incrementally update listings and price history from observations and verifications.

Each stream keeps per-VIN state with the few rows that determine a listing, and merges it into the
baseline: the store without the stream's own writes. Late rows are therefore never dropped, and
results do not depend on batch boundaries. State rows are tagged with their arrival version. After
another job modifies the tables, only later arrivals are applied, preserving that job's changes.

Each batch writes only the affected listings and reads only the history partitions for its dates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from lotwatch.operators import history, merge, verification
from lotwatch.operators.history import VIN_DATE_KEY
from lotwatch.plans.between_crawls import record_unmatched_checks
from lotwatch.plans.market_store import BASE_TABLES, open_store
from lotwatch.scaling.concurrency import run_concurrently
from lotwatch.scaling.days import rebalance_by_day, count_rows_per_day
from lotwatch.scaling.workspace import checkpoint
from lotwatch.sources.store import Store
from lotwatch.sources.tables import DATE, LISTINGS, LONG, PRICE_HISTORY, STRING, Table
from lotwatch.streaming.sink import Batch, commit_batches

# Per-VIN state: the dates whose history price came from a verification, and the verified prices
# pending the vehicle's first observation. Each array has at most one entry per date.
VERIFIED_PRICES = Table(
    "verified_prices",
    dict(
        vin=STRING,
        logged_days=ArrayType(DATE),
        waiting=ArrayType(
            StructType().add("id", LONG).add("date", DATE).add("price", LONG)
        ),
    ),
    key=("vin",),
)


def _merge_vin_state(
    batch: Batch,
    table_name: str,
    updates_df: DataFrame,
    state_cols: list[str],
    combine_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge a batch's updates into the stored per-VIN state and return the upserted rows."""
    # Negate the version so that max() keeps the first delivery of a duplicate row.
    negated_version = F.lit(-batch.draft.version).cast("long")
    updates_df = updates_df.withColumns(
        {c: F.col(c).withField("arrival", negated_version) for c in state_cols}
    )
    state_table = Table.like(table_name, updates_df.schema, key=["vin"])
    batch.draft.upsert(
        state_table, combine_fn(batch.touched(state_table).unionByName(updates_df))
    )
    return batch.draft.last_written(state_table)


def _null_if_in_baseline(batch: Batch, col_name: str) -> Column:
    return F.when(
        -F.col(f"{col_name}.arrival") > batch.baseline.version, F.col(col_name)
    )


def _update_observation_state(
    batch: Batch, table_name: str, observations: DataFrame
) -> DataFrame:
    updates_df = merge.sightings(observations, slim=True)
    state_df = _merge_vin_state(
        batch, table_name, updates_df, ["newest"], merge.combine_sightings
    )
    return state_df.withColumn("newest", _null_if_in_baseline(batch, "newest"))


def _update_verification_state(
    batch: Batch, table_name: str, verifications: DataFrame
) -> DataFrame:
    updates_df = verification.verdicts(verifications)
    combine_fn = verification.combine_verdicts
    return _merge_vin_state(
        batch, table_name, updates_df, ["withdrawn", "priced"], combine_fn
    )


def _deduplicate_daily_prices(prices_df: DataFrame) -> DataFrame:
    """Keep one price per VIN and date, preferring observed over verified, then the lowest id."""
    deduped_df = prices_df.groupBy(VIN_DATE_KEY).agg(
        F.expr("min(struct(verified, id, price, listed)) AS best")
    )
    return checkpoint(deduped_df.select(*VIN_DATE_KEY, "best.*"))


def _upsert_price_history(
    batch: Batch, prices_df: DataFrame, update_condition: str, read_again: bool = False
) -> DataFrame:
    """Upsert prices whose (vin, date) key is not in the baseline, and return the upserted rows.

    ``prices_df`` must be unique on that key. A price the stream wrote earlier is replaced if
    ``update_condition`` holds. This is rare, and rewrites the date partition to avoid duplicates.
    Set ``read_again`` to ensure the result is checkpointed, so reusing it does not repeat the join.
    """
    txn = batch.draft
    days = list(count_rows_per_day(prices_df, "date"))
    baseline_keys_df = (
        batch.baseline.read(PRICE_HISTORY, days).select(VIN_DATE_KEY).distinct()
    )
    upserts_df = prices_df.join(baseline_keys_df, VIN_DATE_KEY, "left_anti")
    if txn.changed_at(PRICE_HISTORY) <= batch.baseline.version:
        upserts_df = checkpoint(upserts_df) if read_again else upserts_df
        txn.append(PRICE_HISTORY, rebalance_by_day(upserts_df, "date"))
        return upserts_df

    existing_df = (
        txn.read(PRICE_HISTORY, days)
        .groupBy(VIN_DATE_KEY)
        .agg(F.expr("min(id) AS logged_id"))
    )
    joined_df = upserts_df.join(existing_df, VIN_DATE_KEY, "left")
    upserts_df = checkpoint(
        joined_df.filter(f"logged_id IS NULL OR {update_condition}")
    )
    days_to_rewrite = list(
        count_rows_per_day(upserts_df.filter("logged_id IS NOT NULL"), "date")
    )
    needs_rewrite = F.col("date").isin(days_to_rewrite)
    if days_to_rewrite:
        unchanged_df = txn.read(PRICE_HISTORY, days_to_rewrite).join(
            upserts_df, VIN_DATE_KEY, "left_anti"
        )
        rewritten_df = unchanged_df.unionByName(
            PRICE_HISTORY.conform(upserts_df.filter(needs_rewrite))
        )
        txn.replace_days(
            PRICE_HISTORY, days_to_rewrite, rebalance_by_day(rewritten_df, "date")
        )
    txn.append(
        PRICE_HISTORY, rebalance_by_day(upserts_df.filter(~needs_rewrite), "date")
    )
    return upserts_df


def stream_upsert(
    observations: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Atomically upsert each batch of observations into the listings and price history."""

    def upsert_listings(batch: Batch) -> None:
        state_df = _update_observation_state(batch, "sightings", batch.rows)
        baseline_df = batch.baseline.read_keys(LISTINGS, state_df)
        batch.draft.upsert(LISTINGS, merge.upsert_sightings(baseline_df, state_df))

    def upsert_prices(batch: Batch) -> None:
        _upsert_price_history(
            batch,
            checkpoint(history.extract_observed_prices(batch.rows)),
            "id < logged_id",
        )

    def process_batch(batch: Batch) -> None:
        run_concurrently(
            store.spark, lambda: upsert_listings(batch), lambda: upsert_prices(batch)
        )

    store = open_store(observations.sparkSession, store_dir)
    valid_df = merge.filter_valid_observations(observations)
    # Skip caching: cached rows take several times their file size, space the merge needs to sort.
    return commit_batches(
        valid_df,
        store,
        "observations",
        process_batch,
        every,
        "append",
        BASE_TABLES,
        cached=False,
    )


def stream_verifications(
    verifications: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Apply incoming verification results to the listings."""

    def process_batch(batch: Batch) -> None:
        unapplied_cols = {
            c: _null_if_in_baseline(batch, c) for c in ("withdrawn", "priced")
        }
        state_df = _update_verification_state(
            batch, "verdicts", batch.rows
        ).withColumns(unapplied_cols)
        baseline_df = batch.baseline.read_keys(LISTINGS, state_df)
        batch.draft.upsert(LISTINGS, verification.apply_verdicts(baseline_df, state_df))
        listings_df = batch.draft.last_written(LISTINGS)
        record_unmatched_checks(batch.draft, batch.rows, listings_df, logs_prices=False)

    store = open_store(verifications.sparkSession, store_dir)
    return commit_batches(
        verifications, store, "verdicts", process_batch, every, "append", [LISTINGS]
    )


def _merge_feeds_into_listings(
    batch: Batch, observations: DataFrame, verifications: DataFrame
) -> DataFrame:
    """Upsert the batch's listings by applying all observations so far, then all verifications."""
    # Run this first to populate the batch cache; otherwise concurrent jobs each read the sources.
    observation_state_df = _update_observation_state(
        batch, "market_sightings", observations
    )
    verification_state_df, baseline_df = run_concurrently(
        batch.draft.spark,
        lambda: _update_verification_state(batch, "market_verdicts", verifications),
        lambda: checkpoint(
            batch.baseline.read_keys(LISTINGS, batch.rows.select("vin").distinct())
        ),
    )
    # Verifications for VINs missing from the baseline were never applied, so keep them.
    unapplied_cols = {
        c: F.when(F.col("is_stored"), _null_if_in_baseline(batch, c)).otherwise(
            F.col(c)
        )
        for c in ("withdrawn", "priced")
    }
    verification_state_df = verification_state_df.join(
        baseline_df.selectExpr("vin", "true AS is_stored"), "vin", "left"
    )
    merged_df = merge.upsert_sightings(baseline_df, observation_state_df, "full")
    listings_df = verification.apply_verdicts(
        merged_df, verification_state_df.withColumns(unapplied_cols), "left"
    )
    batch.draft.upsert(LISTINGS, listings_df)
    return batch.draft.last_written(LISTINGS)


def _merge_feeds_into_price_history(
    batch: Batch, prices_df: DataFrame, state_df: DataFrame
) -> None:
    """Upsert prices flagged as ``listed`` into the history and update the verified price state."""
    verified_days_df = state_df.selectExpr(
        "vin", "explode(logged_days) AS date", "true AS was_verified"
    )
    eligible_df = prices_df.filter("listed").join(
        verified_days_df, VIN_DATE_KEY, "left"
    )
    update_condition = (
        "if(verified = (was_verified IS TRUE), id < logged_id, NOT verified)"
    )
    day_changes_df = (
        _upsert_price_history(batch, eligible_df, update_condition, read_again=True)
        .filter("verified OR was_verified")
        .groupBy("vin")
        .agg(
            F.expr("collect_list(date) FILTER (WHERE verified) AS gained"),
            F.expr("collect_list(date) FILTER (WHERE NOT verified) AS lost"),
        )
    )
    unmatched_df = prices_df.filter("NOT listed")
    pending_df = unmatched_df.groupBy("vin").agg(
        F.expr("collect_list(struct(id, date, price)) waiting")
    )
    logged_days_expr = """array_except(
        array_union(nvl(logged_days, array()), nvl(gained, array())), nvl(lost, array()))"""
    updated_df = (
        state_df.drop("waiting")
        .join(day_changes_df, "vin", "full")
        .join(pending_df, "vin", "full")
        .filter("logged_days IS NOT NULL OR size(gained) > 0 OR waiting IS NOT NULL")
    )
    batch.draft.upsert(
        VERIFIED_PRICES, updated_df.withColumn("logged_days", F.expr(logged_days_expr))
    )


def stream_market_store(
    observations: DataFrame,
    verifications: DataFrame,
    store_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update one store from both feeds using a single writer.

    Regardless of arrival order, the result equals applying all observations so far, then all
    verifications and their prices. A verification is buffered until its vehicle's first observation
    arrives, and an observed price replaces a verified price for the same date.
    """

    def build_candidate_prices(
        observations_df: DataFrame,
        verifications_df: DataFrame,
        state_df: DataFrame,
        listings_df: DataFrame,
    ) -> DataFrame:
        priced_df = observations_df.filter("price IS NOT NULL")
        observed_df = priced_df.selectExpr(
            "seq AS id", "vin", "obs_date AS date", "price"
        )
        pending_df = state_df.selectExpr("vin", "inline(waiting)")
        verified_df = verification.verified_prices(verifications_df).unionByName(
            pending_df
        )
        # Observed vehicles always have a listing, so only verified prices need the lookup.
        joined_df = verified_df.join(
            listings_df.selectExpr("vin", "true AS found"), "vin", "left"
        )
        return _deduplicate_daily_prices(
            observed_df.selectExpr("*", "false AS verified", "true AS listed").union(
                joined_df.selectExpr(*observed_df.columns, "true", "found IS NOT NULL")
            )
        )

    def process_batch(batch: Batch) -> None:
        observations_df = batch.rows.filter("is_record")
        verifications_df = batch.rows.filter("NOT is_record")
        state_df = checkpoint(batch.touched(VERIFIED_PRICES))
        listings_df = _merge_feeds_into_listings(
            batch, observations_df, verifications_df
        )
        _merge_feeds_into_price_history(
            batch,
            build_candidate_prices(
                observations_df, verifications_df, state_df, listings_df
            ),
            state_df,
        )
        record_unmatched_checks(
            batch.draft, verifications_df, listings_df, logs_prices=True
        )

    store = open_store(observations.sparkSession, store_dir)
    combined_df = (
        merge.filter_valid_observations(observations)
        .withColumn("is_record", F.lit(True))
        .unionByName(
            verifications.withColumn("is_record", F.lit(False)),
            allowMissingColumns=True,
        )
    )
    return commit_batches(
        combined_df, store, "market", process_batch, every, "append", BASE_TABLES
    )


def read_market_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return listings with history totals and ``verified_days``, the count of verified prices."""
    snapshot = Store(spark, store_dir).snapshot()
    totals_df = history.with_history_totals(
        snapshot.read(LISTINGS), snapshot.read(PRICE_HISTORY)
    )
    return totals_df.join(snapshot.read(VERIFIED_PRICES), "vin", "left").selectExpr(
        *totals_df.columns, "bigint(nvl(array_size(logged_days), 0)) AS verified_days"
    )
