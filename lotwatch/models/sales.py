"""Predict which vehicles will leave the market soon."""

from __future__ import annotations

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.models.features import HELD_OUT, fit, label_terms
from lotwatch.operators.cleaning import classify_titles, days_on_market
from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.operators.reports import max_last_seen
from lotwatch.scaling.workspace import checkpoint

# Features are clipped or log-scaled so that teaser prices and bad dates cannot dominate the fit.
_FEATURE_EXPRESSIONS = {
    "absence": "ln(1D + least(greatest(datediff(newest, last_seen), 0), 7))",
    "age": "ln(1D + greatest(calculated_days_on_market, 0))",
    "markdown": "least(greatest(coalesce(1 - try_divide(price, msrp), 0D), -0.2D), 0.2D)",
    "reduction": "least(greatest(coalesce(1 - try_divide(price, top_price), 0D), 0D), 0.2D)",
}


def sale_likelihood(
    listings: DataFrame, history: DataFrame, verifications: DataFrame
) -> DataFrame:
    """Predict each active listing's withdrawal probability with logistic regression.

    The features are vehicle model, days since last seen, listing age, discount and price
    reduction. ``verifications`` supplies only the label, ``withdrawn``.
    """
    unlisted = aggregate_by_keys(
        verifications.filter("outcome = 'unlisted'"), ["vin"], checks="count(*)"
    )
    max_prices = aggregate_by_keys(history, ["vin"], top_price="max(price)")
    dataset = checkpoint(
        classify_titles(days_on_market(listings.filter("status = 'active'")))
        .withColumns(
            {
                "newest": max_last_seen(listings),
                "family": F.expr("if(matched, model, NULL)"),
            }
        )
        .join(max_prices, "vin", "left")
        .join(unlisted, "vin", "left")
        .select(
            "vin",
            F.expr("checks IS NOT NULL AS withdrawn"),
            F.expr(f"{HELD_OUT} AS held_out"),
            label_terms(["family"]).alias("terms"),
            *(
                F.expr(f"{expr} AS {name}")
                for name, expr in _FEATURE_EXPRESSIONS.items()
            ),
        )
    )
    training = dataset.filter("NOT held_out").withColumn(
        "label", F.expr("double(withdrawn)")
    )
    base_rate = training.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        scored = dataset
        probability = F.lit(base_rate).cast("double")
    else:
        # With so few features, IRLS needs fewer passes over the data than gradient-based solvers.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3
        )
        scored = fit(regression, training, list(_FEATURE_EXPRESSIONS))(dataset)
        probability = F.col("prediction")
    return scored.select(
        "vin", "withdrawn", "held_out", probability.alias("probability")
    )
