"""Learned sticker prices and fair asking prices.

Both are ridge regressions on the logarithm of the price, solved by L-BFGS over sparse rows, so
every term of every title counts however many there are.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.models.features import HELD_OUT, fit, label_terms, with_title_terms
from lotwatch.operators.cleaning import PEER_GROUP_COLS, classify_titles, days_on_market
from lotwatch.operators.dealers import (
    DEALER_KEY,
    MAX_PLAUSIBLE_PRICE,
    MIN_PLAUSIBLE_PRICE,
    is_plausible,
)
from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.scaling.joins import lookup_join
from lotwatch.scaling.workspace import checkpoint

# Shrinkage prior: a dealer effect gets half its weight at this many vehicles.
_DEALER_PRIOR_VEHICLES = 2

# Centres the MSRP feature so that the 0 imputed for a missing MSRP is not an outlier.
_TYPICAL_MSRP = 35_000


def _ridge(**column_params: str) -> LinearRegression:
    return LinearRegression(
        solver="l-bfgs", regParam=1e-4, maxIter=60, tol=1e-5, **column_params
    )


def msrp_model(listings: DataFrame) -> DataFrame:
    """Predict every listing's MSRP from its title alone.

    ``role`` indicates whether the listing's own MSRP is missing, held out, or used for training.
    """
    role = f"""CASE WHEN msrp IS NULL OR msrp <= 0 THEN 'missing'
                    WHEN {HELD_OUT} THEN 'held_out' ELSE 'train' END AS role"""
    dataset = listings.selectExpr("vin", "title", "msrp", role)
    # Deduplicate titles and weight each by its listing count.
    titles = (
        dataset.filter("role = 'train'")
        .groupBy("title")
        .agg(F.expr("avg(ln(msrp)) AS label"), F.expr("double(count(*)) AS weight"))
    )

    def featurize(df: DataFrame) -> DataFrame:
        return with_title_terms(classify_titles(df)).withColumnRenamed(
            "title_terms", "terms"
        )

    training = checkpoint(featurize(titles).select("terms", "label", "weight"))
    if training.isEmpty():
        return dataset.selectExpr(
            "vin", "msrp", "role", "double(NULL) AS predicted_msrp"
        )
    scored = fit(_ridge(weightCol="weight"), training)(featurize(dataset))
    # Clip to the training range so a title naming many models cannot get an unrealistic price.
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    predicted = f"exp(least(greatest(prediction, {min_label}D), {max_label}D)) AS predicted_msrp"
    return scored.selectExpr("vin", "msrp", "role", predicted)


def fair_price_model(listings: DataFrame) -> DataFrame:
    """Predict a fair price for each plausibly priced listing.

    The regression uses the MSRP, falling back to the title, and controls for model, year, age and
    mileage. A dealer effect, estimated from the residuals of that dealer's training rows, is then
    added; dealer cardinality is too high to fit one coefficient each.
    """
    classified = classify_titles(days_on_market(listings.filter(is_plausible("price"))))
    has_msrp = is_plausible("msrp")
    # When the MSRP is known, labels explain only the discount, so they get separate coefficients.
    discount_terms = label_terms(["model"], ["year"], prefix="discount by ")
    dataset = with_title_terms(classified.dropna(subset=PEER_GROUP_COLS)).select(
        "vin",
        "price",
        F.expr(f"{HELD_OUT} AS held_out"),
        F.expr(f"{DEALER_KEY} AS seller"),
        F.when(F.expr(has_msrp), discount_terms)
        .otherwise(F.col("title_terms"))
        .alias("terms"),
        F.expr(f"if({has_msrp}, 1D, 0D) AS has_sticker"),
        F.expr(f"if({has_msrp}, ln(msrp / {_TYPICAL_MSRP}), 0D) AS sticker"),
        F.expr("ln(1D + greatest(calculated_days_on_market, 0)) AS age"),
        F.expr("ln(1D + greatest(mileage, 0)) AS wear"),
        F.expr("ln(price) AS label"),
    )
    training = checkpoint(dataset.filter("NOT held_out").drop("vin"))
    if training.isEmpty():
        return dataset.selectExpr(
            "vin", "price", "held_out", "double(NULL) AS predicted_price"
        )
    score = fit(_ridge(), training, ["has_sticker", "sticker", "age", "wear"])
    dealer_effects = aggregate_by_keys(
        score(training),
        ["seller"],
        level=f"sum(label - prediction) / (count(*) + {_DEALER_PRIOR_VEHICLES})",
    )
    estimate = "exp(prediction + coalesce(level, 0D))"
    return lookup_join(score(dataset), dealer_effects, ["seller"]).selectExpr(
        "vin",
        "price",
        "held_out",
        f"least(greatest({estimate}, {MIN_PLAUSIBLE_PRICE}), {MAX_PLAUSIBLE_PRICE})"
        " AS predicted_price",
    )
