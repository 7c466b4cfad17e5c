"""Dealer comparison metrics. Names are not normalized, and data may be heavily skewed by dealer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.alerts import DEAL_FACTOR, is_deal, peer_discounts
from lotwatch.operators.cleaning import PEER_GROUP_COLS
from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.operators.history import deduplicate_daily_prices, with_previous_price
from lotwatch.scaling.joins import lookup_join
from lotwatch.scaling.ordering import exact_medians
from lotwatch.scaling.sizes import SizedFrame, measure
from lotwatch.scaling.workspace import checkpoint

# Asking prices outside this range are teaser prices or typos.
MIN_PLAUSIBLE_PRICE = 5_000
MAX_PLAUSIBLE_PRICE = 150_000

# Dealer name normalized for case and whitespace, for estimates that should pool its variants.
DEALER_KEY = r"lower(regexp_replace(dealer, '[\\s\\xa0]', ''))"


def is_plausible(column: str) -> str:
    return f"{column} BETWEEN {MIN_PLAUSIBLE_PRICE} AND {MAX_PLAUSIBLE_PRICE}"


def build_dealer_scorecard(
    cleaned: DataFrame, history: DataFrame, factor: float = DEAL_FACTOR
) -> DataFrame:
    """Aggregate inventory, median discount, days on lot, deals and reduced vehicles per dealer."""
    lagged_prices = with_previous_price(deduplicate_daily_prices(history, by_vin=True))
    had_price_drop = F.col("vin").isin(
        lagged_prices.filter("price < previous_price").select("vin")
    )
    inventory = cleaned.filter("dealer IS NOT NULL")
    joined = lookup_join(inventory, peer_discounts(cleaned), PEER_GROUP_COLS)
    totals = aggregate_by_keys(
        joined.withColumns({"is_deal": is_deal(factor), "was_cut": had_price_drop}),
        ["dealer"],
        vehicles="count(*)",
        active_vehicles="count_if(status = 'active')",
        avg_days_on_lot="avg(calculated_days_on_market)",
        deals="count_if(is_deal)",
        vehicles_cut="count_if(was_cut)",
    )
    medians = exact_medians(inventory, ["dealer"], median_discount_rate="discount_rate")
    return totals.join(medians, "dealer", "left").select(
        "dealer",
        "vehicles",
        "active_vehicles",
        "median_discount_rate",
        "avg_days_on_lot",
        "deals",
        "vehicles_cut",
    )


def build_dealer_profiles(cleaned: DataFrame, min_vehicles: int = 5) -> DataFrame:
    """Compute the median price, discount rate and days on lot per dealer.

    Dealers with fewer than ``min_vehicles`` listings or any null median are excluded.
    """
    inventory = cleaned.filter("dealer IS NOT NULL")
    eligible_dealers = (
        inventory.groupBy("dealer").count().filter(f"count >= {min_vehicles:d}")
    )
    medians = exact_medians(
        inventory,
        ["dealer"],
        median_price="price",
        median_discount_rate="discount_rate",
        median_days="calculated_days_on_market",
    )
    return medians.dropna().join(eligible_dealers, "dealer", "left_semi")


def estimate_dealer_price_effects(
    classified: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate each dealer's price factor for comparable vehicles; under 1 is below market.

    Fits price = peer group effect x dealer effect by alternating between the two (iterative
    proportional fitting). The fit needs only the count and price sum per dealer and peer group,
    so the listings are scanned once.
    """
    if iterations < 1:
        raise ValueError("the fit needs at least one iteration")
    totals = checkpoint(
        aggregate_by_keys(
            classified.filter(is_plausible("price")),
            ["dealer", *PEER_GROUP_COLS],
            listings="count(*)",
            paid="sum(price)",
        )
    )

    effect_sql = "sum(paid) / sum(listings * effect)"
    fits_broadcast: dict[Sequence[str], bool] = {}

    def refit(
        weighted: DataFrame, keys: Sequence[str], other_keys: Sequence[str]
    ) -> DataFrame:
        """Fit effects for ``keys`` with those of ``other_keys`` fixed, and join them to totals."""
        effects = aggregate_by_keys(weighted, keys, effect=effect_sql)
        # The keys are the same in every iteration, so check the broadcast size only once.
        if keys in fits_broadcast:
            sized = SizedFrame(checkpoint(effects), fits_broadcast[keys])
        else:
            sized = measure(effects)
            fits_broadcast[keys] = sized.fits_broadcast
        return lookup_join(totals, sized, keys, "inner", other_keys)

    dealer_keys = ("dealer",)
    group_keys = tuple(PEER_GROUP_COLS)
    group_effects = refit(
        totals.withColumn("effect", F.lit(1.0)), group_keys, dealer_keys
    )
    for _ in range(iterations - 1):
        group_effects = refit(
            refit(group_effects, dealer_keys, group_keys), group_keys, dealer_keys
        )
    return aggregate_by_keys(
        group_effects, dealer_keys, vehicles="sum(listings)", price_factor=effect_sql
    )
