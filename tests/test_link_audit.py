"""Tests that the audit reports the correct cause of each missed link. Inline cases are synthetic."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lotwatch.operators import handovers, link_audit, linkage
from lotwatch.sources.tables import LISTINGS, OBSERVATIONS, read_table
from tests.test_linkage import ad, make_observations_df


def test_classifies_each_missed_link_cause(spark, at_scale):
    relisted = [
        ad(f"{n} on {day}", f"TAUGHT-{n}", 40_000 + n, day, f"Van {n}")
        | dict(dealer=f"Lot {n}")
        for n in range(1, 20)
        for day in (n, n + 1)
    ]
    mismatched = dict(title="Other", dealer="Elsewhere")
    cases = [
        *(ad("shown 1", "VIN-1", 31_000, 1), ad("right", "VIN-1", 31_000, 2)),
        *(ad("shown 2", "VIN-2", 32_000, 1), ad("wrong", "VIN-22", 32_000, 2)),
        ad("no_other_ad", "VIN-3", 33_000, 2),
        *(ad("shown 4", "VIN-4", 34_000, 1), ad("no_ad_in_time", "VIN-4", 34_000, 9)),
        *(
            ad("shown 5", "VIN-5", 35_000, 19),
            ad("no_ad_alike", "VIN-5", None, 18) | mismatched,
        ),
        *(ad(f"twin {n}", f"VIN-{n}", 36_000, day) for n in (6, 7) for day in (1, 2)),
        *(
            ad("low_confidence", "VIN-6", 36_000, 3),
            ad("never_had_a_vin", None, 37_000, 2),
        ),
    ]
    ads = linkage.summarise_ads(
        LISTINGS.empty(spark), make_observations_df(spark, relisted + cases)
    )
    ads = ads.withColumn("held_out", ~F.col("listing_id").contains(" "))
    audited = link_audit.audit_ads(ads, max_gap=7, min_confidence=0.65).collect()
    assert len(audited) == 6
    assert [row.outcome for row in audited] == [row.listing_id for row in audited]


def reference_cause(target, candidates):
    def follows(earlier, later):
        return (
            0
            <= (later.first_turn or -99) - (earlier.last_turn or 999)
            <= linkage.MAX_GAP
        )

    def is_similar(other):
        shared = (
            name
            for name in handovers.SIGNATURES
            if target[name] == other[name] is not None
        )
        return any(shared) and len({target.msrp, other.msrp} - {None}) < 2

    within_gap = [
        other
        for other in candidates
        if follows(target, other) or follows(other, target)
    ]
    if not within_gap:
        return "no_ad_in_time" if candidates else "no_other_ad"
    return "low_confidence" if any(map(is_similar, within_gap)) else "no_ad_alike"


def test_missed_link_causes_match_brute_force_reference(spark, sample_dir):
    inputs = [
        read_table(spark, sample_dir, table) for table in (LISTINGS, OBSERVATIONS)
    ]
    audited = link_audit.audit_links(*inputs, held_out_percent=40).collect()
    outcomes = {(row.listing_id, row.vin): row.outcome for row in audited}
    ads = linkage.summarise_ads(*inputs)
    features = (
        handovers.build_ad_features(ads)
        .join(ads.select("ad", "listing_id", "vin"), "ad")
        .collect()
    )
    held_out, visible = {}, defaultdict(list)
    for row in features:
        if (row.listing_id, row.vin) in outcomes:
            held_out[row.listing_id, row.vin] = row
        else:
            visible[row.vehicle].append(row)
    assert len(audited) == pytest.approx(
        0.4 * sum(bool(row.vin) for row in features), rel=0.1
    )
    missed = {
        key: outcome
        for key, outcome in outcomes.items()
        if outcome not in ("right", "wrong")
    }
    assert missed == {
        key: reference_cause(held_out[key], visible[held_out[key].vehicle])
        for key in missed
    }
    counts = Counter(outcomes.values())
    assert counts["right"] > counts["wrong"] and len(set(missed.values())) > 2


def test_audit_returns_no_rows_for_empty_input(spark):
    assert link_audit.audit_links(
        LISTINGS.empty(spark), OBSERVATIONS.empty(spark)
    ).isEmpty()
