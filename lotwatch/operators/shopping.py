"""Buyer-facing reports: cheapest offers, comparable listings and price outliers.

Peer groups are few and each grows with the data, so nothing here sorts or self-joins a whole
group in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.operators.cleaning import PEER_GROUP_COLS
from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.scaling.joins import lookup_join
from lotwatch.scaling.ordering import exact_medians, add_row_numbers


def filter_active_offers(classified: DataFrame) -> DataFrame:
    """Return the active listings with a positive price and non-null peer group keys."""
    return classified.filter("status = 'active' AND price > 0").dropna(
        subset=PEER_GROUP_COLS
    )


def rank_by_landed_cost(classified: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cheapest offers per peer group, including shipping."""
    offers = filter_active_offers(classified).selectExpr(
        "*", "price + coalesce(shipping_cost, 0D) AS landed_cost"
    )
    rank = F.row_number().over(
        Window.partitionBy(PEER_GROUP_COLS).orderBy("landed_cost", "vin")
    )
    # Spark also applies this limit before the shuffle, so each task emits only its local top N.
    top_offers = offers.withColumn("place", rank).filter(f"place <= {top_n:d}")
    return top_offers.selectExpr(
        *PEER_GROUP_COLS,
        "place",
        "vin",
        "dealer",
        "price",
        "landed_cost",
        "distance IS NOT NULL AS distance_known",
    )


def compare_local_vs_national(classified: DataFrame) -> DataFrame:
    """Compare median local price to median national landed cost, for peer groups with both."""
    offers = filter_active_offers(classified).selectExpr(
        "vin",
        *PEER_GROUP_COLS,
        "if(search_scope = 'local', price, NULL) AS local_cost",
        "if(search_scope = 'national', price + shipping_cost, NULL) AS national_cost",
    )
    medians = exact_medians(
        offers,
        PEER_GROUP_COLS,
        local_median="local_cost",
        national_median="national_cost",
    )
    return aggregate_by_keys(
        lookup_join(offers, medians.dropna(), PEER_GROUP_COLS, "inner"),
        PEER_GROUP_COLS,
        local_offers="count(local_cost)",
        national_offers="count(national_cost)",
        local_median="max(local_median)",
        national_median="max(national_median)",
        saving="max(local_median - national_median)",
        national_cheaper="count_if(national_cost < local_median)",
    )


def find_price_outliers(
    classified: DataFrame, mad_threshold: float = 5, min_peers: int = 5
) -> DataFrame:
    """Find prices more than ``mad_threshold`` median absolute deviations from the peer median."""
    prices = classified.select("vin", *PEER_GROUP_COLS, "price").dropna()
    large_groups = (
        prices.groupBy(PEER_GROUP_COLS).count().filter(f"count >= {min_peers:d}")
    )
    medians = exact_medians(prices, PEER_GROUP_COLS, median_price="price")
    with_median = lookup_join(
        prices,
        medians.join(large_groups, PEER_GROUP_COLS, "left_semi"),
        PEER_GROUP_COLS,
        "inner",
    )
    deviation = F.expr("abs(price - median_price)")
    group_mads = exact_medians(with_median, PEER_GROUP_COLS, spread=deviation).filter(
        "spread > 0"
    )
    return (
        lookup_join(with_median, group_mads, PEER_GROUP_COLS, "inner")
        .filter(deviation > F.col("spread") * mad_threshold)
        .selectExpr(
            "vin",
            *PEER_GROUP_COLS,
            "price",
            "median_price",
            "spread",
            "if(price < median_price, 'low', 'high') AS side",
        )
    )


def find_comparable_listings(classified: DataFrame, k: int = 5) -> DataFrame:
    """Find each offer's ``k`` nearest peers by MSRP, a proxy for equipment, breaking ties by VIN.

    The result is exact without a pairwise self-join. Peers with the same MSRP form a bucket and
    share one list of ``k + 1`` neighbours, so that each offer can exclude itself. Only a bucket's
    lowest VINs can appear in any list, and only in those of buckets at most ``k`` positions
    away.
    """
    offers = (
        filter_active_offers(classified)
        .filter("msrp > 0")
        .select("vin", *PEER_GROUP_COLS, "msrp", "price")
    )
    bucket_cols = [*PEER_GROUP_COLS, "msrp"]
    buckets = (
        offers.withColumn(
            "rank", F.row_number().over(Window.partitionBy(bucket_cols).orderBy("vin"))
        )
        .filter(f"rank <= {k + 1:d}")
        .groupBy(bucket_cols)
        .agg(F.expr("collect_list(struct(msrp, vin, price)) AS leaders"))
    )
    bucket_candidates = (
        add_row_numbers(buckets, PEER_GROUP_COLS, ["msrp"], "rung")
        .withColumn("near", F.expr(f"explode(sequence(rung - {k:d}, rung + {k:d}))"))
        .groupBy(*PEER_GROUP_COLS, "near")
        .agg(
            F.expr("max(msrp) FILTER (WHERE rung = near) AS msrp"),
            F.expr("flatten(collect_list(leaders)) AS candidates"),
        )
        .filter("msrp IS NOT NULL")
    )
    gaps_expr = (
        "transform(candidates, c -> struct(abs(c.msrp - msrp) AS gap, c.vin, c.price))"
    )
    nearest_neighbours = bucket_candidates.selectExpr(
        *bucket_cols, f"slice(sort_array({gaps_expr}), 1, {k + 1:d}) AS shortlist"
    )
    comparables_expr = f"slice(filter(shortlist, c -> c.vin <> vin), 1, {k:d})"
    return (
        lookup_join(offers, nearest_neighbours, bucket_cols, "inner")
        .selectExpr("vin", "price", f"posexplode({comparables_expr}) AS (place, rival)")
        .selectExpr(
            "vin",
            "place + 1 AS place",
            "rival.vin AS rival_vin",
            "rival.gap AS msrp_gap",
            "price - rival.price AS price_gap",
        )
    )
