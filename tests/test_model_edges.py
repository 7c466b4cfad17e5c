"""Model tests for edge cases, very small inputs and leakage of held-out labels."""

import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lotwatch.models import prices, sales, segments, titles
from lotwatch.models.features import HELD_OUT
from lotwatch.operators.cleaning import clean_listings
from lotwatch.scaling.concurrency import run_concurrently
from lotwatch.sources.tables import LISTINGS, PRICE_HISTORY, VERIFICATIONS, read_table
from tests.compare import assert_rows
from tests.rows import make_df


def assert_same_finite_estimates(spark, model, inputs, other_inputs):
    def predict(input_dfs):
        return [(row.vin, row[-1]) for row in model(*input_dfs).collect()]

    expected, actual = run_concurrently(
        spark, lambda: predict(inputs), lambda: predict(other_inputs)
    )
    assert expected and all(0 < prediction < math.inf for _, prediction in expected)
    assert dict(actual) == pytest.approx(dict(expected), rel=1e-6)


@pytest.mark.parametrize(
    "model, answer", [(prices.fair_price_model, "price"), (prices.msrp_model, "msrp")]
)
def test_held_out_prices_do_not_affect_predictions(spark, odd_dir, model, answer):
    listings_df = read_table(spark, odd_dir, LISTINGS)
    perturbed_df = listings_df.withColumn(
        answer, F.expr(f"if({HELD_OUT}, 2, 1) * {answer}")
    )
    assert_same_finite_estimates(spark, model, [listings_df], [perturbed_df])


def test_rare_term_affects_prediction_with_large_vocabulary(spark):
    common_rows = [
        dict(title=f"kia w{n} w{n + 1} w{n + 2}", msrp=30_000) for n in range(3000)
    ]
    rows = [
        *common_rows,
        dict(title="kia goldplated", msrp=90_000),
        dict(title="goldplated kia"),
    ]
    listings_df = make_df(
        spark, LISTINGS, *(dict(row, vin=f"{n}7") for n, row in enumerate(rows))
    )
    assert (
        prices.msrp_model(listings_df).filter("role = 'missing'").first().predicted_msrp
        > 36_000
    )


def test_held_out_withdrawals_do_not_affect_probabilities(spark, odd_dir):
    input_dfs = [
        read_table(spark, odd_dir, table) for table in (LISTINGS, PRICE_HISTORY)
    ]
    verifications_df = read_table(spark, odd_dir, VERIFICATIONS)
    train_df = verifications_df.filter(f"NOT {HELD_OUT}")
    assert_same_finite_estimates(
        spark,
        sales.sale_likelihood,
        [*input_dfs, verifications_df],
        [*input_dfs, train_df],
    )


def test_sale_likelihood_handles_perfect_separation(spark):
    # Once a session has used an Observation, it can no longer be serialised with a fitted model.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    rows = (
        dict(vin=f"{make} 7", title=make, status="active") for make in ("Kia", "Mazda")
    )
    verifications_df = make_df(
        spark, VERIFICATIONS, dict(vin="Kia 7", outcome="unlisted")
    )
    scored_df = sales.sale_likelihood(
        make_df(spark, LISTINGS, *rows), PRICE_HISTORY.empty(spark), verifications_df
    )
    probabilities = dict(scored_df.select("vin", "probability").collect())
    assert 0 <= probabilities["Mazda 7"] < 0.5 < probabilities["Kia 7"] <= 1


@pytest.mark.parametrize("vin, learns", [("trains 7", True), ("held out 0", False)])
def test_models_handle_single_listing(spark, vin, learns):
    row = dict(vin=vin, title="2025 Kia LX", price=20_000, msrp=20_000, status="active")
    listing_df = make_df(spark, LISTINGS, row)
    empty_dfs = PRICE_HISTORY.empty(spark), VERIFICATIONS.empty(spark)
    actual = run_concurrently(
        spark,
        lambda: prices.fair_price_model(listing_df).first().predicted_price,
        lambda: prices.msrp_model(listing_df).first().predicted_msrp,
        lambda: sales.sale_likelihood(listing_df, *empty_dfs).first().probability,
        lambda: titles.title_model_suggestions(listing_df).first().suggested_model,
    )
    assert actual == (
        pytest.approx([20_000, 20_000, 0, "Sportage"]) if learns else [None] * 4
    )


def test_misspelt_titles_get_suggestions_and_unrelated_titles_get_low_confidence(spark):
    known = ["Toyota RAV4 XLE", "Subaru Forester Sport", "Ford Escape Active"]
    unknown = ["Toyta RAV4", "TOYTA rav4", "Suburu Forrester", "Norvane Élan", "?!"]
    rows = (dict(vin=title + ".", title=title) for title in known + unknown)
    scored_df = titles.title_model_suggestions(make_df(spark, LISTINGS, *rows))
    actual = {
        row.vin[:-1]: (row.suggested_model, row.confidence)
        for row in scored_df.collect()
    }
    assert actual["Toyta RAV4"] == actual["TOYTA rav4"]
    assert (actual["Toyta RAV4"][0], actual["Suburu Forrester"][0]) == (
        "Rav4",
        "Forester",
    )
    assert actual["Norvane Élan"][1] < 0.2 < 0.5 < actual["Toyta RAV4"][1]


def test_fewer_dealers_than_segments(spark):
    base_row = dict(price=20_000, msrp=25_000, days_on_market=3)
    rows = (dict(base_row, vin=str(n), dealer="ab"[n % 2]) for n in range(9))
    segments_df = segments.dealer_segments(
        clean_listings(make_df(spark, LISTINGS, *rows))
    )
    assert_rows(segments_df, [("a", 20_000.0, 0.2, 3.0, 0)])
