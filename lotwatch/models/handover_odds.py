"""Record linkage model: match odds for candidate ad pairs, and per-ad upper bounds for pruning.

Pairs where both ads have a real VIN provide ground-truth labels. A logistic regression trained on
them weights each attribute agreement, adjusting for the frequency of the shared value. Because the
model is linear, it also bounds the odds that a single ad can reach with any candidate: as a market
grows and coincidental matches increase, its large blocks are pruned automatically.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Mapping
from itertools import combinations
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.handovers import (
    SIGNATURES,
    TRAITS,
    explode_ad_endpoints,
    find_pairs_in_small_blocks,
)
from lotwatch.scaling.workspace import checkpoint, written_table

# Log-price differences are capped at this value.
_MAX_LOG_PRICE_CHANGE = 0.1
# Fraction of that cap imputed when a same-dealer pair has a missing price.
_UNKNOWN_PRICE_STEP = 0.25
_BANDS_PER_STEP = 10
_TYPICAL_GAP = 4
_MAX_WORD_DIFFERENCE = 3
_MAX_LOG_ODDS = 30
_ROUNDING_TOLERANCE = 1e-6

_CONFLICTS = ("title", "trim", "dealer")


def _word_difference_sql(left: str, right: str) -> str:
    return f"least(nvl(size(array_except({left}.words, {right}.words)), 0), {_MAX_WORD_DIFFERENCE})"


_PRICE_MISSING_SQL = "later.first_price IS NULL OR earlier.last_price IS NULL"
_PRICE_STEP_SQL = f"least(abs(ln(later.first_price / earlier.last_price)) / {_MAX_LOG_PRICE_CHANGE}, 1)"
_FEATURES = {
    **{f"same_{t}": f"earlier.{t} = later.{t}" for t in TRAITS},
    **{f"other_{t}": f"earlier.{t} <> later.{t}" for t in _CONFLICTS},
    **{
        f"common_{t}": f"if(earlier.{t} = later.{t}, ln(later.{t}_ads), 0)"
        for t in TRAITS
    },
    "words_dropped": _word_difference_sql("earlier", "later"),
    "words_added": _word_difference_sql("later", "earlier"),
    "other_drive": "earlier.drive <> later.drive",
    "common_build": "if(earlier.build = later.build, ln(later.build_ads), 0)",
    "same_day": "later.first_turn = earlier.last_turn",
    "long_gap": f"greatest(later.first_turn - earlier.last_turn - {_TYPICAL_GAP}, 0)",
    "rivals_ending": "ln(earlier.last_turn_ads)",
    "rivals_starting": "ln(later.first_turn_ads)",
    "stored": "later.is_stored",
    "unpriced": _PRICE_MISSING_SQL,
    "price_step": f"if({_PRICE_MISSING_SQL}, 0, {_PRICE_STEP_SQL})",
    "dealer_price_step": (
        f"if(earlier.dealer = later.dealer, if({_PRICE_MISSING_SQL}, {_UNKNOWN_PRICE_STEP}, {_PRICE_STEP_SQL}), 0)"
    ),
}


class HandoverModel(NamedTuple):
    """Logistic regression intercept and feature weights, in log-odds."""

    intercept: float
    weights: dict[str, float]

    def odds(self) -> Column:
        """Return the match odds of a ``find_candidate_pairs`` row, ignoring competing pairs."""
        log_odds = self._sum(
            {name: f"nvl(double({v}), 0D)" for name, v in _FEATURES.items()}
        )
        return F.expr(f"exp(least({self.intercept!r}D + {log_odds}, {_MAX_LOG_ODDS}))")

    def _sum(self, values: Mapping[str, object]) -> str:
        return " + ".join(
            f"{self.weights[name]!r}D * ({value})" for name, value in values.items()
        )

    def _greatest_sum(self, ranges: Mapping[str, tuple[object, object]]) -> str:
        return self._sum(
            {name: bounds[self.weights[name] > 0] for name, bounds in ranges.items()}
        )

    def with_promising_lanes(
        self, traits: DataFrame, endpoints: DataFrame, min_odds: float
    ) -> DataFrame:
        """Add ``lanes``, the ``price_blocking_keys`` under which a pair can reach ``min_odds``.

        ``endpoints`` comes from ``explode_time_gaps``. No qualifying pair is missed under its
        first shared signature. Endpoints that cannot reach the threshold get no blocking key.
        """
        weights = self.weights
        dealer_weight = self.weights["dealer_price_step"]
        dealer_kinds = tuple(
            kind for kind, shared in SIGNATURES.items() if "dealer" in shared
        )
        dealer_slope = f"if(kind IN {dealer_kinds}, {dealer_weight!r}D, {max(dealer_weight, 0.0)!r}D)"
        slope = f"({weights['price_step']!r}D + {dealer_slope})"
        radius = f"slack / -{slope} * {_MAX_LOG_PRICE_CHANGE}"
        bands = f"sequence({_price_band_sql(f'ln(price) - {radius}')}, {_price_band_sql(f'ln(price) + {radius}')})"
        allows_null_price = f"slack + {weights['unpriced']!r}D + {dealer_slope} * {_UNKNOWN_PRICE_STEP} >= 0"
        blocking_keys = f"""CASE
            WHEN price IS NULL THEN array(if({allows_null_price}, 'any', NULL))
            WHEN slack + {slope} >= 0 THEN array('any')
            ELSE concat(
                array(if({allows_null_price}, 'none', NULL)),
                if(slack >= 0, CAST({bands} AS ARRAY<STRING>), array())) END"""
        endpoint_cols = "ad", "is_earlier", "kind", "signature", "other_turn", "price"
        # Checkpoint so that Spark does not inline this long expression at every reference.
        with_slack = checkpoint(
            endpoints.selectExpr(
                *endpoint_cols, f"{self._slack(traits, min_odds)} AS slack"
            )
        )
        return with_slack.withColumn("lanes", F.expr(blocking_keys))

    def _slack(self, traits: DataFrame, min_odds: float) -> str:
        """Build SQL for the best-case log-odds margin over ``min_odds``, assuming equal prices."""
        bound_cases = " ".join(
            f"WHEN '{kind}' THEN greatest(NULL, {', '.join(map(self._best_with, _agreement_patterns(kind)))})"
            for kind in SIGNATURES
        )
        threshold = math.log(min_odds) - self.intercept - _ROUNDING_TOLERANCE
        return f"{self._greatest_sum(_time_feature_bounds(traits))} + CASE kind {bound_cases} END - {threshold!r}D"

    def _best_with(self, shared: Collection[str]) -> str:
        """Build SQL for the maximum trait log-odds if only ``shared`` agree; null if infeasible."""
        exact = {f"same_{t}": 1 for t in shared} | {
            f"common_{t}": f"ln({t}_ads)" for t in shared
        }
        if set(SIGNATURES["build"]) <= set(shared):
            exact["common_build"] = "ln(build_ads)"
        ranges = {f"other_{t}": (0, 1) for t in _CONFLICTS if t not in shared}
        if "title" not in shared:
            ranges |= dict.fromkeys(
                ["words_dropped", "words_added"], (0, _MAX_WORD_DIFFERENCE)
            )
            ranges["other_drive"] = 0, 1
        upper_bound = self._greatest_sum(
            ranges | {name: (v, v) for name, v in exact.items()}
        )
        # Equal titles imply equal trims.
        requires_null_trim = "title" in shared and "trim" not in shared
        return (
            f"if(trim IS NULL, {upper_bound}, NULL)"
            if requires_null_trim
            else upper_bound
        )


def price_blocking_keys() -> Column:
    """Return the wildcard and price-band blocking keys for an ``explode_ad_endpoints`` row."""
    return F.expr(f"array('any', nvl(string({_price_band_sql('ln(price)')}), 'none'))")


def build_training_examples(
    traits: DataFrame, max_gap: int, bucket_size: int
) -> DataFrame:
    """Return candidate pairs with real VINs, a ``label`` and an inverse sampling ``weight``.

    All positive pairs are kept. Negatives are downsampled by randomly splitting each signature's
    ads into buckets of about ``bucket_size``, so the training set grows linearly with the ads.
    """

    def num_buckets_sql(block_size: str) -> str:
        return f"ceil({block_size} / {bucket_size})"

    endpoints = explode_ad_endpoints(traits.filter("vehicle IS NOT NULL"))
    endpoints = endpoints.withColumn(
        "lanes", F.expr(f"array(vehicle, pmod(ad, {num_buckets_sql('crowd')}))")
    )
    pairs = find_pairs_in_small_blocks(traits, endpoints, max_gap)
    size_cases = (
        f"WHEN earlier.{name} = later.{name} THEN later.{name}_ads"
        for name in SIGNATURES
    )
    num_buckets = num_buckets_sql(f"CASE {' '.join(size_cases)} END")
    labelled = pairs.withColumn(
        "label", F.expr("double(earlier.vehicle = later.vehicle)")
    )
    weighted = labelled.withColumn("weight", F.expr(f"if(label = 1, 1, {num_buckets})"))
    return weighted.filter("pmod(earlier_ad, weight) = pmod(later_ad, weight)")


def fit(examples: DataFrame) -> HandoverModel:
    """Fit on ``build_training_examples`` output. With one class, the odds are the match count."""
    feature_exprs = (
        f"nvl(double({value}), 0D) AS {name}" for name, value in _FEATURES.items()
    )
    training = written_table(examples.selectExpr("label", "weight", *feature_exprs))
    num_matches, num_examples = training.selectExpr(
        "count_if(label = 1)", "count(*)"
    ).first()
    if num_matches in (0, num_examples):
        log_odds = math.log(num_matches) if num_matches else -float(_MAX_LOG_ODDS)
        return HandoverModel(log_odds, dict.fromkeys(_FEATURES, 0.0))
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(training)
    params = dict(
        family="binomial", weightCol="weight", regParam=1e-4, tol=1e-2, maxIter=12
    )
    model = GeneralizedLinearRegression(**params).fit(assembled)
    return HandoverModel(
        model.intercept, dict(zip(_FEATURES, model.coefficients.tolist()))
    )


def _price_band_sql(log_price: str) -> str:
    return f"floor(({log_price}) * {_BANDS_PER_STEP / _MAX_LOG_PRICE_CHANGE}D)"


def _agreement_patterns(kind: str) -> Iterator[tuple[str, ...]]:
    """Yield each set of traits two ads can share when ``kind`` is their first shared signature."""
    for size in range(1, len(TRAITS) + 1):
        for shared in combinations(TRAITS, size):
            matched = (
                name
                for name, required in SIGNATURES.items()
                if set(required) <= set(shared)
            )
            if next(matched, None) == kind:
                yield shared


def _time_feature_bounds(traits: DataFrame) -> dict[str, tuple[object, object]]:
    """Return (min, max) SQL bounds of each time feature for an endpoint and its ``other_turn``."""
    unpivot_sql = "stack(2, 'last', last_turn, last_turn_ads, 'first', first_turn, first_turn_ads)"
    ad_counts = traits.selectExpr(unpivot_sql).dropna().distinct().collect()

    def ad_count_sql(endpoint: str) -> str:
        entries = "".join(
            f", {turn}L, {count}" for side, turn, count in ad_counts if side == endpoint
        )
        return f"map(0L, NULL{entries})[other_turn]"

    exact = {
        "same_day": "int(gap = 0)",
        "long_gap": f"greatest(gap - {_TYPICAL_GAP}, 0)",
        "rivals_ending": f"ln(if(is_earlier, last_turn_ads, {ad_count_sql('last')}))",
        "rivals_starting": f"ln(if(is_earlier, {ad_count_sql('first')}, first_turn_ads))",
    }
    stored_bounds = (
        "if(is_earlier, 0, int(is_stored))",
        "if(is_earlier, 1, int(is_stored))",
    )
    return {name: (value, value) for name, value in exact.items()} | {
        "stored": stored_bounds
    }
