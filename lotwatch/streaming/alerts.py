"""Streaming price drop and deal alerts. Each stores one row per VIN and upserts affected VINs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotwatch.functions.titles import DEFAULT_RULES, TitleRules
from lotwatch.operators import alerts, cleaning, history
from lotwatch.operators.merge import filter_valid_observations
from lotwatch.scaling.joins import prune_to_batch_keys, salted_join
from lotwatch.scaling.sizes import measure
from lotwatch.sources.store import Store
from lotwatch.sources.tables import DATE, DOUBLE, LONG, STRING, Table
from lotwatch.streaming.sink import Batch, commit_batches

RECENT_PRICES = Table(
    "recent_prices",
    dict(
        vin=STRING,
        id_latest=LONG,
        date_latest=DATE,
        price_latest=LONG,
        id_prev=LONG,
        date_prev=DATE,
        price_prev=LONG,
    ),
    key=("vin",),
)

LIVE_DEALS = Table(
    "live_deals",
    dict(
        vin=STRING,
        obs_date=DATE,
        seq=LONG,
        year=STRING,
        model=STRING,
        trim=STRING,
        price=LONG,
        discount=DOUBLE,
        avg_discount=DOUBLE,
    ),
    key=("vin",),
)

# Stored daily prices are immutable, so they get the minimum id to take precedence in deduplication.
_STORED_ID = -(2**63)


def _filter_priced_observations(observations: DataFrame) -> DataFrame:
    return filter_valid_observations(observations).filter("price IS NOT NULL")


def stream_price_drops(
    observations: DataFrame,
    price_history: DataFrame,
    store_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the two latest daily prices per VIN for ``read_price_drops``.

    ``price_history`` is read only on the first start, to seed the state. Older days can never
    become one of a VIN's latest two, so they are not retained.
    """
    store = Store(observations.sparkSession, store_dir)
    with store.commit() as txn:
        if not txn.has(RECENT_PRICES):
            sentinel_ids = dict.fromkeys(["id_latest", "id_prev"], F.lit(_STORED_ID))
            seed_df = history.get_last_two_prices(
                history.deduplicate_daily_prices(price_history)
            )
            txn.replace(RECENT_PRICES, seed_df.withColumns(sentinel_ids))

    def process_batch(batch: Batch) -> None:
        existing_df = batch.touched(RECENT_PRICES).selectExpr(
            "vin",
            "stack(2, id_latest, date_latest, price_latest, id_prev, date_prev, price_prev)"
            " AS (id, date, price)",
        )
        prices_df = existing_df.filter("date IS NOT NULL").unionByName(batch.rows)
        batch.draft.upsert(
            RECENT_PRICES,
            history.get_last_two_prices(history.deduplicate_daily_prices(prices_df)),
        )

    stream_df = _filter_priced_observations(observations).selectExpr(
        "seq AS id", "vin", "obs_date AS date", "price"
    )
    return commit_batches(stream_df, store, RECENT_PRICES.name, process_batch, every)


def read_price_drops(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return VINs whose latest price dropped, as of the last ``stream_price_drops`` batch."""
    return history.filter_price_drops(Store(spark, store_dir).read(RECENT_PRICES))


def stream_deal_alerts(
    observations: DataFrame,
    listings: DataFrame,
    store_dir: str,
    every: str | None = None,
    factor: float = alerts.DEAL_FACTOR,
    rules: TitleRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Record each VIN's earliest observation that qualifies as a deal relative to ``listings``.

    Known vehicles use their stored title and MSRP; others use the values in the observation.
    Market averages are computed once, when the stream starts.
    """
    classified_df = cleaning.classify_titles(listings, rules)
    peer_msrp = measure(cleaning.compute_peer_msrp(classified_df))
    market_df = cleaning.add_discounts(cleaning.impute_msrp(classified_df, peer_msrp))
    peer_discounts = measure(alerts.peer_discounts(market_df))
    lookup_df = listings.selectExpr("vin", "struct(title, msrp) AS stored")

    def process_batch(batch: Batch) -> None:
        pruned_lookup_df = prune_to_batch_keys(lookup_df, batch.rows, "vin")
        enriched_df = (
            salted_join(batch.rows, pruned_lookup_df, ["vin"], "left", ["seq"])
            .withColumn("vehicle", F.expr("coalesce(stored, struct(title, msrp))"))
            .select("vin", "obs_date", "seq", "price", "vehicle.*")
        )
        imputed_df = cleaning.impute_msrp(
            cleaning.classify_titles(enriched_df, rules), peer_msrp, "seq"
        )
        deals_df = LIVE_DEALS.conform(
            alerts.deals(
                cleaning.add_discounts(imputed_df), peer_discounts, factor, "seq"
            )
        )
        alert_struct = F.struct(*LIVE_DEALS.columns[1:])
        earliest_df = deals_df.groupBy("vin").agg(F.min(alert_struct).alias("alert"))
        existing_df = batch.touched(LIVE_DEALS).select(
            "vin", alert_struct.alias("announced")
        )
        updates_df = earliest_df.join(existing_df, "vin", "left").filter(
            "announced IS NULL OR (alert.obs_date, alert.seq) < (announced.obs_date, announced.seq)"
        )
        batch.draft.upsert(LIVE_DEALS, updates_df.select("vin", "alert.*"))

    stream_df = _filter_priced_observations(observations).select(
        "vin", "obs_date", "seq", "price", "title", "msrp"
    )
    store = Store(observations.sparkSession, store_dir)
    return commit_batches(stream_df, store, LIVE_DEALS.name, process_batch, every)
