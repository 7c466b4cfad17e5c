"""Streaming jobs for search pages and listing cards.

Cards must be processed no matter how late they arrive, so a watermark cannot bound Spark's
deduplication state. Instead, each batch is deduplicated against the output table, reading only the
date partitions present in the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotwatch.operators.cards import card_prices, distance_and_shipping, route_cards
from lotwatch.operators.pages import extract_card_attributes
from lotwatch.scaling.days import count_rows_per_day
from lotwatch.scaling.joins import prune_to_batch_keys
from lotwatch.sources import files
from lotwatch.sources.store import Store
from lotwatch.sources.tables import DATE, DOUBLE, INT, LONG, STRING, Table
from lotwatch.streaming.sink import Batch, commit_batches, resumable

TYPED_CARDS = Table(
    "typed_cards",
    dict(
        page_seq=LONG,
        position=INT,
        listing_id=STRING,
        search_scope=STRING,
        obs_date=DATE,
        title=STRING,
        dealer=STRING,
        price=LONG,
        msrp=LONG,
        distance=LONG,
        shipping_cost=DOUBLE,
    ),
    partition_by=("obs_date",),
)

ROUTED_CARDS = Table(
    "routed_cards",
    dict(seq=LONG, listing_id=STRING, obs_date=DATE, route=STRING, vin=STRING),
    partition_by=("route", "obs_date"),
)

SEEN_LISTINGS = Table(
    "seen_listings", dict(listing_id=STRING, obs_date=DATE), partition_by=("obs_date",)
)


def stream_page_cards(
    result_pages: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Parse search pages into a date-partitioned table of typed cards, without a shuffle."""
    cards = distance_and_shipping(
        card_prices(extract_card_attributes(result_pages, site_root=""))
    )
    checkpoint_dir = files.join(output_dir, "_streams", TYPED_CARDS.name)
    return (
        resumable(TYPED_CARDS.conform(cards), checkpoint_dir, every)
        .format("parquet")
        .partitionBy(*TYPED_CARDS.partition_by)
        .start(files.join(output_dir, TYPED_CARDS.name))
    )


def read_typed_cards(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cards from all batches committed by ``stream_page_cards``."""
    reader = spark.read.schema(TYPED_CARDS.schema)
    return TYPED_CARDS.conform(reader.parquet(files.join(output_dir, TYPED_CARDS.name)))


def _get_new_rows(table: Table, batch: Batch, key_cols: Sequence[str]) -> DataFrame:
    existing_df = batch.draft.read(table, count_rows_per_day(batch.rows, "obs_date"))
    return batch.rows.distinct().join(existing_df, list(key_cols), "left_anti")


def stream_route_cards(
    cards: DataFrame, listings: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate incoming cards and route each to the partition for known or new listings."""
    key_cols = ["seq", "listing_id", "obs_date"]

    def process_batch(batch: Batch) -> None:
        new_cards_df = _get_new_rows(ROUTED_CARDS, batch, key_cols)
        pruned_listings_df = prune_to_batch_keys(listings, batch.rows, "listing_id")
        batch.draft.append(ROUTED_CARDS, route_cards(new_cards_df, pruned_listings_df))

    store = Store(cards.sparkSession, store_dir)
    return commit_batches(
        cards.select(key_cols), store, ROUTED_CARDS.name, process_batch, every
    )


def stream_seen_listings(
    cards: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Emit each listing once per crawl date, in the first batch that contains it."""

    def process_batch(batch: Batch) -> None:
        batch.draft.append(
            SEEN_LISTINGS, _get_new_rows(SEEN_LISTINGS, batch, SEEN_LISTINGS.columns)
        )

    store = Store(cards.sparkSession, store_dir)
    return commit_batches(
        SEEN_LISTINGS.conform(cards), store, SEEN_LISTINGS.name, process_batch, every
    )
