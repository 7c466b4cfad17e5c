"""Evaluate record linkage quality on a holdout set of ads with known VINs.

A sample of the ads with a real VIN is held out: their VINs are masked, including from the model,
and linkage runs on all ads. Each miss is attributed to the first condition that none of the
vehicle's other ads meets, showing whether a larger gap or lower confidence threshold would help.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators import linkage
from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.operators.handovers import (
    SIGNATURES,
    build_ad_features,
    number,
    explode_time_gaps,
)
from lotwatch.scaling.joins import salted_join
from lotwatch.scaling.workspace import written_table

# Reasons an ad is unlinked, indexed by how many link conditions its vehicle's best candidate meets.
_UNLINKED_REASONS = ("no_other_ad", "no_ad_in_time", "no_ad_alike", "low_confidence")


def audit_links(
    listings: DataFrame,
    observations: DataFrame,
    max_gap: int = linkage.MAX_GAP,
    min_confidence: float = linkage.MIN_CONFIDENCE,
    held_out_percent: int = 10,
) -> DataFrame:
    """Run ``audit_ads`` on a holdout set sampled deterministically by listing ID and VIN."""
    if not 0 < held_out_percent < 100:
        raise ValueError("held_out_percent must lie between 0 and 100")
    is_held_out = F.expr(f"pmod(xxhash64(ad), 100) < {held_out_percent}")
    ads = linkage.summarise_ads(listings, observations).withColumn(
        "held_out", is_held_out
    )
    return audit_ads(ads, max_gap, min_confidence)


def audit_ads(ads: DataFrame, max_gap: int, min_confidence: float) -> DataFrame:
    """Return the ``outcome`` of each ``held_out`` row of ``summarise_ads`` that has a real VIN.

    Linked ads are ``right`` or ``wrong``. Unlinked ads are compared with unmasked ads of the same
    VIN: ``no_other_ad`` if there are none, ``no_ad_in_time`` if none ends just before or starts
    just after, ``no_ad_alike`` if none of those also shares a signature without a conflicting
    MSRP, and ``low_confidence`` otherwise.
    """
    ads = written_table(
        ads.withColumn("held_out", F.expr("held_out AND vin IS NOT NULL"))
    )
    holdout = ads.filter("held_out").select("ad", "listing_id", "shown_vin")
    masked = ads.withColumn("vin", F.expr("if(held_out, NULL, vin)"))
    links = linkage.link_ads(masked, max_gap, min_confidence)
    features = build_ad_features(ads).filter("vehicle IS NOT NULL")
    splits = (features.join(holdout, "ad", how) for how in ("left_semi", "left_anti"))
    outcome = f"""CASE WHEN linked_vin IS NULL THEN array{_UNLINKED_REASONS}[nvl(conditions, 0)]
                       WHEN upper(linked_vin) = upper(shown_vin) THEN 'right'
                       ELSE 'wrong' END AS outcome"""
    return (
        holdout.join(links, ["listing_id", "shown_vin"])
        .join(_count_conditions_met(*splits, max_gap), "ad", "left")
        .selectExpr(
            "listing_id", "shown_vin AS vin", "linked_vin", "confidence", outcome
        )
    )


def _count_conditions_met(
    holdout: DataFrame, candidates: DataFrame, max_gap: int
) -> DataFrame:
    """Count the ``conditions`` (vehicle, time, similarity) a candidate meets per holdout ``ad``.

    Each condition is checked with a semi join on a shared key, so no pairs are materialized.
    """

    def build_condition_keys(
        endpoints: DataFrame, time_key: tuple[str, str], msrp_expr: str
    ) -> DataFrame:
        signatures = ", ".join(number(f"'{name}'", name) for name in SIGNATURES)
        exploded = endpoints.withColumn(
            "lane", F.expr(f"explode({msrp_expr})")
        ).withColumn("signature", F.expr(f"explode(array({signatures}))"))
        condition_cols = [(), time_key, (*time_key, "signature", "lane")]
        key_exprs = ", ".join(number("vehicle", *cols) for cols in condition_cols)
        return exploded.selectExpr(
            "ad", f"posexplode(array({key_exprs})) AS (rung, key)"
        ).dropna()

    endpoint_exprs = (
        "*",
        "stack(2, true, last_turn, false, first_turn) AS (is_earlier, turn)",
    )
    holdout_keys = build_condition_keys(
        explode_time_gaps(holdout.selectExpr(*endpoint_exprs), max_gap),
        ("(NOT is_earlier)", "other_turn"),
        "if(msrp IS NULL, array('any'), array('none', string(msrp)))",
    )
    candidate_keys = build_condition_keys(
        candidates.selectExpr(*endpoint_exprs),
        ("is_earlier", "turn"),
        "array('any', nvl(string(msrp), 'none'))",
    )
    matched = salted_join(
        holdout_keys,
        candidate_keys.select("key").distinct(),
        ["key"],
        "left_semi",
        ["ad"],
    )
    return aggregate_by_keys(matched, ["ad"], conditions="max(rung) + 1")
