"""Resolve relationships between ads and VINs that are lost by storing one listing ID per VIN."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.operators.merge import HAS_VIN
from lotwatch.scaling.components import connected_components
from lotwatch.scaling.joins import lookup_join
from lotwatch.scaling.ordering import add_row_numbers
from lotwatch.scaling.workspace import checkpoint

AD_KEY_COLS = ["vin", "listing_id"]


def find_relisted_vehicles(listings: DataFrame, observations: DataFrame) -> DataFrame:
    """Number the ads of each relisted VIN by date and add the days since the previous ad ended."""
    stored = listings.selectExpr(
        *AD_KEY_COLS, "explode(array(first_seen, last_seen)) AS obs_date"
    )
    all_observations = stored.unionByName(observations.select(*AD_KEY_COLS, "obs_date"))
    ads = checkpoint(
        aggregate_by_keys(
            all_observations.filter(
                f"{HAS_VIN} AND listing_id <> '' AND obs_date IS NOT NULL"
            ),
            AD_KEY_COLS,
            first_day="min(obs_date)",
            last_day="max(obs_date)",
        )
    )
    relisted = ads.groupBy("vin").count().filter("count > 1").select("vin")
    numbered = add_row_numbers(
        lookup_join(ads, relisted, ["vin"], "left_semi", ["listing_id"]),
        ["vin"],
        ["first_day", "listing_id"],
        "ad_number",
        previous=["last_day"],
    )
    gap_expr = "CAST(datediff(first_day, previous_last_day) AS BIGINT) AS gap_days"
    return numbered.selectExpr(
        *AD_KEY_COLS, "first_day", "last_day", "ad_number", gap_expr
    )


def build_vehicle_identity_groups(
    listings: DataFrame, observations: DataFrame
) -> DataFrame:
    """Group VINs into connected components based on shared listing IDs.

    A lookup by ID may have mixed up the prices within such a group. Each VIN is linked only to
    the minimum VIN of each of its IDs, so an ID shared by n VINs yields n - 1 edges rather than
    all pairs, and the many VINs with no shared ID never enter the graph.
    """
    combined = (
        listings.select(AD_KEY_COLS)
        .unionByName(observations.select(AD_KEY_COLS))
        .filter(HAS_VIN)
    )
    ads = checkpoint(
        combined.selectExpr("vin", "nullif(listing_id, '') AS listing_id").distinct()
    )
    id_stats = aggregate_by_keys(
        ads, ["listing_id"], anchor="min(vin)", vins="count(*)"
    )
    edges = lookup_join(ads, id_stats.filter("vins > 1"), ["listing_id"], "inner")
    components = connected_components(edges.selectExpr("vin AS a", "anchor AS b"))

    # Each ID belongs to one group, so attributing it to its minimum VIN counts it exactly once.
    id_counts = ads.selectExpr("vin", "0 AS ids").union(
        id_stats.selectExpr("anchor", "1")
    )
    vins = aggregate_by_keys(id_counts, ["vin"], ids="sum(ids)").join(
        components.withColumnRenamed("node", "vin"), "vin", "left"
    )
    groups = aggregate_by_keys(
        vins, ["component"], smallest="min(vin)", size="count(*)", ads="sum(ids)"
    )
    return lookup_join(vins, groups, ["component"]).selectExpr(
        "vin",
        "coalesce(smallest, vin) AS group_vin",
        "coalesce(size, 1) AS group_vins",
        "coalesce(ads, ids) AS group_ads",
    )
