"""Record linkage that resolves the real VIN of ads with a missing or placeholder VIN.

A relisted vehicle produces a candidate pair: one ad ends, and a similar one starts soon afterwards.
A model trained on ads with real VINs scores the odds that each pair is the same vehicle. Each pair
is then normalised against the competing pairs of both its ads, and only a clear best match is
linked.

Most ads have no match, and few pairs could reach the threshold even without competition. Blocking
therefore generates only the pairs the model cannot rule out, followed by the competitors of the
high-scoring ones. The resulting links are the same as if every pair had been scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.models import handover_odds
from lotwatch.models.handover_odds import HandoverModel
from lotwatch.operators import history
from lotwatch.operators.cleaning import classify_titles
from lotwatch.operators.dealers import is_plausible
from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.operators.handovers import (
    TRAITS,
    explode_ad_endpoints,
    build_ad_features,
    find_candidate_pairs,
    number,
    explode_time_gaps,
)
from lotwatch.scaling.bloom import prefilter_by_keys
from lotwatch.scaling.joins import lookup_join
from lotwatch.scaling.workspace import checkpoint, written_table

MAX_GAP = 7
MIN_CONFIDENCE = 0.65
SAMPLED_BLOCK_SIZE = 8


def summarise_ads(listings: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the date range, attributes and first and last price per listing id and shown VIN.

    ``ad`` is a surrogate key, and ``vin`` is the shown VIN if it is real, otherwise null. A VIN
    is a placeholder if it has no serial number, or if it appears on ads with different MSRPs that
    either overlap in time or have different trims. Its frequency is not considered.
    """
    columns = [
        "listing_id",
        "coalesce(vin, '') AS shown_vin",
        "title",
        "msrp",
        "dealer",
        "price",
    ]
    stored = listings.selectExpr(
        *columns, "first_seen", "last_seen", "true AS is_stored"
    )
    observed = observations.selectExpr(*columns, "obs_date", "obs_date", "false")
    price_filter = f"FILTER (WHERE {is_plausible('price')})"
    summary = aggregate_by_keys(
        stored.union(observed),
        ["listing_id", "shown_vin"],
        is_stored="bool_or(is_stored)",
        first_day="min(first_seen)",
        last_day="max(last_seen)",
        title="max(title)",
        msrp="max(nullif(msrp, 0))",
        dealer="max(dealer)",
        first_price=f"(min(struct(first_seen, price)) {price_filter}).price",
        last_price=f"(max(struct(last_seen, price)) {price_filter}).price",
    )
    trim_expr = f"if(matched, {number('year', 'model', 'trim')}, NULL) AS trim"
    ads = checkpoint(classify_titles(summary).selectExpr(*summary.columns, trim_expr))
    overlaps = "sum(datediff(last_day, first_day) + 1) > datediff(max(last_day), min(first_day)) + 2"
    is_placeholder = f"min(msrp) < max(msrp) AND (min(trim) < max(trim) OR {overlaps})"
    placeholders = aggregate_by_keys(
        ads, ["shown_vin"], is_stand_in=is_placeholder
    ).filter("is_stand_in")
    return lookup_join(
        ads, placeholders, ["shown_vin"], spread_by=["listing_id"]
    ).selectExpr(
        *ads.columns,
        "if(is_stand_in IS NULL AND shown_vin RLIKE '[1-9]', shown_vin, NULL) AS vin",
        f"{number('listing_id', 'shown_vin')} AS ad",
    )


def find_likely_pairs(
    features: DataFrame, model: HandoverModel, max_gap: int, min_odds: float
) -> DataFrame:
    """Return candidate pairs with exactly one real VIN, including all that reach ``min_odds``."""
    endpoints = explode_ad_endpoints(features)
    vinless = explode_time_gaps(endpoints.filter("vehicle IS NULL"), max_gap)
    with_vin = endpoints.filter("vehicle IS NOT NULL").withColumn(
        "lanes", handover_odds.price_blocking_keys()
    )
    return find_candidate_pairs(
        features, model.with_promising_lanes(features, vinless, min_odds), with_vin
    )


def expand_to_competing_pairs(
    features: DataFrame, seed_pairs: DataFrame, max_gap: int
) -> DataFrame:
    """Return all pairs sharing their earlier or later ad with a seed pair, unless VINs conflict."""
    seed_keys = seed_pairs.selectExpr(
        "stack(2, earlier_ad, true, later_ad, false) (ad, is_earlier)"
    )
    endpoints = explode_ad_endpoints(features)
    vehicle_key = "nvl(string(vehicle), 'vinless')"
    probes = endpoints.join(
        written_table(seed_keys), ["ad", "is_earlier"], "left_semi"
    ).withColumn(
        "lanes",
        F.expr(f"if(vehicle IS NULL, array('any'), array('vinless', {vehicle_key}))"),
    )
    candidates = endpoints.withColumn("lanes", F.expr(f"array('any', {vehicle_key})"))
    return find_candidate_pairs(
        features, explode_time_gaps(probes, max_gap), candidates
    )


def with_confidence(pairs: DataFrame, model: HandoverModel) -> DataFrame:
    """Normalise each unresolved pair's odds against no match and both ads' competing pairs.

    Pairs with conflicting VINs are excluded, and a pair with matching VINs outweighs all its
    competitors. Returns the pairs in which exactly one ad has a real VIN.
    """
    matching_features = ", ".join(
        f"if(earlier.{t} = later.{t}, '{t}', NULL)" for t in TRAITS
    )
    same_vehicle = F.expr("earlier.vehicle = later.vehicle")
    scored = written_table(
        pairs.filter(same_vehicle.isNull() | same_vehicle).select(
            "earlier_ad",
            "later_ad",
            F.expr("isnull(earlier.vehicle) <> isnull(later.vehicle) AS tells_vin"),
            F.expr(f"concat_ws('+', {matching_features}) AS evidence"),
            F.when(same_vehicle, 1e20).otherwise(model.odds()).alias("odds"),
        )
    )
    linkable = scored.filter("tells_vin")
    for side, other_side in (("earlier", "later"), ("later", "earlier")):
        totals = aggregate_by_keys(
            scored, [f"{side}_ad"], **{f"{side}_odds": "sum(odds)"}
        )
        linkable = lookup_join(
            linkable, totals, [f"{side}_ad"], "inner", [f"{other_side}_ad"]
        )
    return linkable.withColumn(
        "confidence", F.expr("odds / (1 + earlier_odds + later_odds - odds)")
    )


def link_vinless_ads(
    listings: DataFrame,
    observations: DataFrame,
    max_gap: int = MAX_GAP,
    min_confidence: float = MIN_CONFIDENCE,
    sampled_block_size: int = SAMPLED_BLOCK_SIZE,
) -> DataFrame:
    """Return every ad without a real VIN, with its best vehicle match if there is a confident one.

    ``linked_vin`` and ``linked_listing_id`` identify the matched vehicle and ad. They are null,
    as are ``evidence`` and ``confidence``, when no link reaches ``min_confidence``. Paired ads may
    be up to ``max_gap`` crawl days apart. ``sampled_block_size`` limits the training data: it is
    the average number of same-signature ads from which each ad's negative examples are drawn.
    """
    return link_ads(
        summarise_ads(listings, observations),
        max_gap,
        min_confidence,
        sampled_block_size,
    )


def link_ads(
    ads: DataFrame,
    max_gap: int,
    min_confidence: float,
    sampled_block_size: int = SAMPLED_BLOCK_SIZE,
) -> DataFrame:
    """Link ads as ``link_vinless_ads`` does, given the output of ``summarise_ads``."""
    if not 0 < min_confidence < 1:
        raise ValueError("min_confidence must lie between 0 and 1")
    features = build_ad_features(ads)
    min_odds = min_confidence / (1 - min_confidence)
    model = handover_odds.fit(
        handover_odds.build_training_examples(features, max_gap, sampled_block_size)
    )
    seed_pairs = find_likely_pairs(features, model, max_gap, min_odds).filter(
        model.odds() >= min_odds
    )
    pairs = with_confidence(
        expand_to_competing_pairs(features, seed_pairs, max_gap), model
    )
    accepted = pairs.filter(F.col("confidence") >= min_confidence).selectExpr(
        "stack(2, earlier_ad, later_ad, later_ad, earlier_ad) AS (ad, other)",
        "evidence",
        "confidence",
    )
    vin_lookup = ads.select("ad", "vin", "listing_id").toDF(
        "other", "linked_vin", "linked_listing_id"
    )
    link_expr = "max(struct(confidence, linked_vin, linked_listing_id, evidence))"
    best_links = aggregate_by_keys(
        accepted.join(vin_lookup.dropna(), "other"), ["ad"], link=link_expr
    )
    return (
        ads.filter("vin IS NULL")
        .join(best_links.select("ad", "link.*"), "ad", "left")
        .select(
            *(
                "listing_id",
                "shown_vin",
                "title",
                "first_day",
                "last_day",
                "last_price",
            ),
            *("linked_vin", "linked_listing_id", "evidence", "confidence"),
        )
    )


def relink_observations(observations: DataFrame, links: DataFrame) -> DataFrame:
    """Return the observations of linked ads with their resolved VIN, ready to be saved."""
    resolved = links.select("listing_id", "shown_vin", "linked_vin").dropna()
    keyed = observations.withColumn("shown_vin", F.expr("coalesce(vin, '')"))
    matched = lookup_join(
        keyed, resolved, ["listing_id", "shown_vin"], "inner", ["seq"]
    )
    return matched.withColumn("vin", F.col("linked_vin")).selectExpr(
        *observations.columns
    )


def recover_prices(
    observations: DataFrame, price_history: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the daily prices of linked ads for dates on which the linked VIN has no price."""
    observed_keys = observations.filter("price IS NOT NULL").selectExpr(
        "vin", "obs_date AS date"
    )
    priced_keys = price_history.select(history.VIN_DATE_KEY).union(observed_keys)
    prices = written_table(
        history.extract_observed_prices(relink_observations(observations, links))
    )
    # File-based size estimates can make the market-wide key set look small enough to broadcast.
    existing_keys = prefilter_by_keys(
        priced_keys, prices, history.VIN_DATE_KEY
    ).distinct()
    return lookup_join(prices, existing_keys, history.VIN_DATE_KEY, "left_anti").select(
        prices.columns
    )
