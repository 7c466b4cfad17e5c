"""Turning stored listings into the cleaned table that the reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.text import fold_case
from lotwatch.functions.titles import DEFAULT_RULES, TitleRules
from lotwatch.scaling.joins import lookup_join
from lotwatch.scaling.sizes import SizedFrame
from lotwatch.sources.tables import CLEANED_LISTINGS

# Listings that agree in these labels are peers. A listing that lacks one has no peers.
PEER_GROUP_COLS = ["year", "model", "trim"]


def classify_year(listings: DataFrame, rules: TitleRules = DEFAULT_RULES) -> DataFrame:
    """Add ``year``: the first of the rules' years that the title contains."""
    return listings.withColumn("year", rules.year("title"))


def _with_labels(listings: DataFrame, rules: TitleRules, *labels: str) -> DataFrame:
    folded = listings.withColumn("_folded", fold_case("title"))
    # A one-element explode keeps later filters from each getting their own copy of all the rules.
    ruled = folded.withColumn(
        "_outcome", F.explode(F.array(rules.outcome_number("_folded")))
    )
    matched = F.isnotnull("_outcome")
    title = F.col("title")
    added = {
        label: F.when(matched, rules.label(label, "_outcome")).otherwise(title)
        for label in labels
    }
    return ruled.withColumns({**added, "matched": matched}).drop("_folded", "_outcome")


def classify_make_model(
    listings: DataFrame, rules: TitleRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``make``, ``model`` and ``matched``. Without a match, the title stands for both."""
    return _with_labels(listings, rules, "make", "model")


def classify_trim(listings: DataFrame, rules: TitleRules = DEFAULT_RULES) -> DataFrame:
    """Add ``model``, ``trim`` and ``matched``. Only the model's own trim rules are tried."""
    return _with_labels(listings, rules, "model", "trim")


def classify_titles(
    listings: DataFrame, rules: TitleRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``year``, ``make``, ``model``, ``trim`` and ``matched`` in one pass over the rules."""
    return _with_labels(classify_year(listings, rules), rules, "make", "model", "trim")


def days_on_market(listings: DataFrame) -> DataFrame:
    """Add the ad's age: as the site gave it, else as long as the crawler has seen it."""
    watched = "CAST(datediff(last_seen, first_seen) AS BIGINT)"
    return listings.selectExpr(
        "*",
        f"if(days_on_market IS NULL, {watched}, NULL) AS implied_days_on_market",
        f"coalesce(days_on_market, {watched}) AS calculated_days_on_market",
    )


def compute_peer_msrp(classified: DataFrame) -> DataFrame:
    """The mean known MSRP of each peer group."""
    known = classified.dropna(subset=[*PEER_GROUP_COLS, "msrp"])
    return known.groupBy(PEER_GROUP_COLS).agg(F.expr("avg(msrp) AS avg_msrp"))


def impute_msrp(
    classified: DataFrame,
    means: DataFrame | SizedFrame | None = None,
    row_id: str = "vin",
) -> DataFrame:
    """Add the peers' ``avg_msrp``, and ``implied_msrp``: the real MSRP, else that mean.

    The means are those of ``classified`` itself unless the ``peer_msrp`` of another market is
    given. ``row_id`` names a column that tells the rows apart.
    """
    means = compute_peer_msrp(classified) if means is None else means
    joined = lookup_join(classified, means, PEER_GROUP_COLS, spread_by=[row_id])
    return joined.withColumn("implied_msrp", F.coalesce("msrp", "avg_msrp"))


def add_discounts(imputed: DataFrame) -> DataFrame:
    """Add ``implied_price``, ``discount`` and ``discount_rate``.

    A vehicle without a price is taken to cost its MSRP, so its discount is 0 rather than null.
    """
    return (
        imputed.withColumn("implied_price", F.coalesce("price", "implied_msrp"))
        .withColumn("discount", F.expr("implied_msrp - implied_price"))
        .withColumn("discount_rate", F.try_divide("discount", "implied_msrp"))
    )


def clean_listings(listings: DataFrame, rules: TitleRules = DEFAULT_RULES) -> DataFrame:
    """The listings with labels, age, imputed MSRP and price, and discounts: one row for each."""
    imputed = impute_msrp(days_on_market(classify_titles(listings, rules)))
    return add_discounts(imputed).selectExpr(*CLEANED_LISTINGS.columns)
