"""Tests for linking ads without a valid VIN to their vehicles. The small cases are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotwatch.models import handover_odds
from lotwatch.operators import handovers, linkage
from lotwatch.scaling.workspace import written_table
from lotwatch.sources.tables import LISTINGS, OBSERVATIONS, PRICE_HISTORY, read_table
from tests.compare import assert_rows, connect_duckdb
from tests.conftest import configured
from tests.rows import make_df, june

NEW_ADS_OF_REAL_VEHICLES = """
    SELECT listing_id, vin, count(*) OVER same_vin AS ads
    FROM (
        SELECT listing_id, upper(vin) AS vin FROM listings
        UNION SELECT listing_id, upper(vin) FROM observations
    )
    WINDOW same_vin AS (PARTITION BY vin)
    QUALIFY count(*) OVER same_vin < 10 AND count(*) OVER (PARTITION BY listing_id) = 1
        AND listing_id NOT IN (SELECT listing_id FROM listings WHERE listing_id IS NOT NULL)
    ORDER BY listing_id"""


def ad(listing_id, vin, msrp, day, title="2025 Kia LX"):
    attributes = dict(title=title, dealer="Corner Cars", msrp=msrp, price=30_000 - day)
    return dict(attributes, listing_id=listing_id, vin=vin, obs_date=june(day))


def make_observations_df(spark, rows):
    return make_df(
        spark, OBSERVATIONS, *(dict(row, seq=n) for n, row in enumerate(rows))
    )


def test_recovers_masked_vins_when_most_ads_have_no_match(spark, large_dir):
    sampled_ads = (
        connect_duckdb(large_dir).execute(NEW_ADS_OF_REAL_VEHICLES).fetchall()[::3]
    )
    masked_vins = {listing_id: vin for listing_id, vin, _ in sampled_ads}
    masked_counts = Counter(masked_vins.values())
    linkable_count = sum(
        ad_count > masked_counts[vin] for _, vin, ad_count in sampled_ads
    )
    assert linkable_count < len(masked_vins) / 5
    vin_col = F.expr(f"if(listing_id IN {tuple(masked_vins)}, 'hidden', vin)")
    observations_df = read_table(spark, large_dir, OBSERVATIONS).withColumn(
        "vin", vin_col
    )
    links_df = linkage.link_vinless_ads(
        read_table(spark, large_dir, LISTINGS), observations_df
    )
    links = links_df.filter("shown_vin = 'hidden' AND linked_vin IS NOT NULL").collect()
    true_positives = sum(
        link.linked_vin.upper() == masked_vins[link.listing_id] for link in links
    )
    assert true_positives / len(links) >= 0.9
    assert true_positives / linkable_count > 0.42
    assert (
        abs(sum(link.confidence for link in links) - true_positives) / len(links) < 0.1
    )


def load_ad_traits(spark, data_dir):
    input_dfs = (
        read_table(spark, data_dir, table) for table in (LISTINGS, OBSERVATIONS)
    )
    return handovers.build_ad_features(linkage.summarise_ads(*input_dfs))


@pytest.fixture(scope="module")
def half_vinless(spark, sample_dir):
    """Return ad features with half the vehicle IDs masked, a model and all candidate pairs."""
    features_df = load_ad_traits(spark, sample_dir)
    model = handover_odds.fit(handover_odds.build_training_examples(features_df, 7, 8))
    features_df = written_table(
        features_df.withColumn("vehicle", F.expr("if(ad > 0, vehicle, NULL)"))
    )
    join_condition = " OR ".join(
        f"earlier.{name} = later.{name}" for name in handovers.SIGNATURES
    )
    earlier_df = features_df.selectExpr("ad AS earlier_ad", "struct(*) AS earlier")
    later_df = features_df.selectExpr("ad AS later_ad", "struct(*) AS later")
    all_pairs_df = (
        earlier_df.join(later_df, F.expr(join_condition))
        .filter("later.first_turn - earlier.last_turn BETWEEN 0 AND 7")
        .filter(
            "earlier.first_turn IS DISTINCT FROM later.last_turn OR earlier_ad < later_ad"
        )
        .filter("(earlier.msrp = later.msrp) IS NOT FALSE")
    )
    return features_df, model, written_table(all_pairs_df)


@pytest.mark.parametrize(
    "seed", [None, 1, 2], ids=["fitted", "random weights", "other weights"]
)
def test_candidate_search_matches_exhaustive_scoring(half_vinless, seed):
    features_df, model, all_pairs_df = half_vinless
    if seed:
        rng = random.Random(seed)
        weights = {name: rng.gauss(0, 0.3) for name in model.weights}
        weights |= dict(
            price_step=[-9.0, 1.0][seed - 1], dealer_price_step=[2.0, -4.0][seed - 1]
        )
        model = handover_odds.HandoverModel(0.0, weights)
    min_odds = all_pairs_df.agg(F.percentile(model.odds(), 0.9)).first()[0] * 1.001
    likely_df = linkage.find_likely_pairs(features_df, model, 7, min_odds).filter(
        model.odds() >= min_odds
    )
    actual_df, expected_df = (
        linkage.with_confidence(df, model).filter(
            f"confidence >= {min_odds / (1 + min_odds)}D"
        )
        for df in (
            linkage.expand_to_competing_pairs(features_df, likely_df, 7),
            all_pairs_df,
        )
    )
    assert expected_df.count() > 10
    assert_rows(actual_df, expected_df)


def test_pair_count_grows_at_most_20x_for_10x_ads(
    spark, sample_dir, large_dir, monkeypatch
):
    build_pairs = handovers._pairs_in_blocks
    pair_counts = Counter()

    def build_and_count_pairs(*args):
        pairs_df = written_table(build_pairs(*args))
        pair_counts[data_dir] += pairs_df.count()
        return pairs_df

    monkeypatch.setattr(handovers, "_pairs_in_blocks", build_and_count_pairs)
    for data_dir in (sample_dir, large_dir):
        linkage.link_vinless_ads(
            *(read_table(spark, data_dir, t) for t in (LISTINGS, OBSERVATIONS))
        )
    assert 0 < pair_counts[large_dir] <= 20 * pair_counts[sample_dir]


def test_detects_placeholder_vins_by_conflicting_attributes_not_ad_count(spark):
    rows = [
        *(ad(f"again {n}", "OFTEN-1", 30_000, n) for n in range(12)),
        *(
            ad("before", "CORRECTED-2", 30_000, 1),
            ad("after", "CORRECTED-2", 30_500, 9),
        ),
        *(
            ad("one", "SHARED-3", 30_000, 1),
            ad("two", "SHARED-3", 40_000, 9, "2025 Kia SX"),
        ),
        *(
            ad(f"stock {n}", "STOCK-4", 30_000 + n, day)
            for n in range(2)
            for day in (1, 9)
        ),
        *(ad("zeros", "00000000000000000", 30_000, 1), ad("word", "TBD", 30_000, 1)),
    ]
    ads_df = linkage.summarise_ads(
        LISTINGS.empty(spark), make_observations_df(spark, rows)
    )
    assert {row.vin for row in ads_df.collect()} == {"OFTEN-1", "CORRECTED-2", None}


def test_links_only_unambiguous_relistings(spark, at_scale):
    relisted_ads = [
        ad(f"{n} on {day}", f"RELISTED-VIN-{n}", 20_000 + 100 * n, day)
        for n in range(1, 21)
        for day in (n, n + 2)
    ]
    cases = [
        *(ad("earlier", "REAL-VIN-0001", 30_000, 1), ad("follows", None, 30_000, 4)),
        *(
            ad("precedes", "00000000000000000", 31_000, 1),
            ad("later", "REAL-VIN-0002", 31_000, 4),
        ),
        *(
            ad("long gone", "REAL-VIN-0003", 32_000, 1),
            ad("too late", "TBD", 32_000, 25),
        ),
        *(
            ad("twin", "REAL-VIN-0004", 33_000, 1),
            ad("other twin", "REAL-VIN-0005", 33_000, 1),
        ),
        *(
            ad("twin", "REAL-VIN-0004", 33_000, 2),
            ad("other twin", "REAL-VIN-0005", 33_000, 2),
        ),
        ad("either twin", "", 33_000, 4),
        *(ad("original", "REAL-VIN-0006", 34_000, 30), ad("copy", "n/a", 34_000, 30)),
    ]
    links_df = linkage.link_vinless_ads(
        LISTINGS.empty(spark), make_observations_df(spark, relisted_ads + cases)
    )
    assert dict(links_df.select("listing_id", "linked_vin").collect()) == {
        "follows": "REAL-VIN-0001",
        "precedes": "REAL-VIN-0002",
        "copy": "REAL-VIN-0006",
        "too late": None,
        "either twin": None,
    }


def test_links_unambiguous_relistings_despite_dealer_and_title_skew(spark, at_scale):
    hot_key_ads = [
        ad(
            f"{n} on {day}",
            None if n % 7 == 0 and day == 3 else f"CROWD-VIN-{n}",
            None,
            day,
        )
        | dict(price=round(20_000 * 1.05**n))
        for n in range(1, 22)
        for day in (1, 3)
    ]
    other_ads = [
        ad(f"other {n}", f"OTHER-VIN-{n}", 40_000 + n, 1 + n % 3, f"Van {n}")
        | dict(dealer=f"Dealer {n}")
        for n in range(1, 2 * len(hot_key_ads) + 1)
    ]
    links_df = linkage.link_vinless_ads(
        LISTINGS.empty(spark), make_observations_df(spark, hot_key_ads + other_ads)
    )
    expected = {f"{n} on 3": f"CROWD-VIN-{n}" for n in (7, 14, 21)}
    assert dict(links_df.select("listing_id", "linked_vin").collect()) == expected


def test_recovers_prices_only_for_days_without_an_existing_price(spark):
    rows = [
        *(ad("vinless", None, 1, day) for day in (1, 2, 3, 4)),
        ad("own", "REAL-1", 1, 2),
    ]
    rows.append(ad("own", "REAL-1", 1, 3) | dict(price=None))
    history_df = make_df(
        spark, PRICE_HISTORY, dict(id=1, vin="REAL-1", date=june(1), price=5)
    )
    links_df = spark.sql(
        "SELECT 'vinless' AS listing_id, '' AS shown_vin, 'REAL-1' AS linked_vin"
    )
    recovered_df = linkage.recover_prices(
        make_observations_df(spark, rows), history_df, links_df
    )
    assert_rows(
        recovered_df.drop("id"),
        [("REAL-1", june(3), 29_997), ("REAL-1", june(4), 29_996)],
    )


def test_price_recovery_does_not_broadcast_full_price_history(spark, capsys):
    vin_dates_df = spark.range(20_000).selectExpr(
        "concat('REAL-', id div 100) AS vin",
        "date_sub(DATE '2025-06-01', int(id % 100)) AS date",
    )
    history_df = written_table(vin_dates_df.coalesce(1))
    observations_df = written_table(
        make_observations_df(spark, [ad("vinless", None, 1, day) for day in (1, 2)])
    )
    links_df = spark.sql(
        "SELECT 'vinless' AS listing_id, '' AS shown_vin, 'REAL-1' AS linked_vin"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        recovered_df = linkage.recover_prices(observations_df, history_df, links_df)
        assert [row[1:] for row in recovered_df.collect()] == [
            ("REAL-1", june(2), 29_998)
        ]
        recovered_df.explain("formatted")
    broadcast_counts = re.findall(
        r"BroadcastQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert max(map(float, broadcast_counts), default=0) <= 2
