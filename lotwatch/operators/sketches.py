"""Approximate aggregates from mergeable sketches: one scan, no shuffle that grows with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.operators.history import deduplicate_daily_prices
from lotwatch.operators.merge import HAS_VIN
from lotwatch.operators.reports import MODEL_TRIM_COLS
from lotwatch.operators.trends import with_model_and_trim

# 2^14 HyperLogLog registers have a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_vehicles_seen(observations: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct vehicle counts.

    Builds one HyperLogLog sketch per day, so the windows process only one row per day.
    """
    daily_sketches = aggregate_by_keys(
        observations.filter(HAS_VIN),
        ["obs_date"],
        sketch=f"hll_sketch_agg(vin, {_REGISTER_BITS})",
    )
    date_window = Window.orderBy(F.unix_date("obs_date"))
    frame_starts = {"vehicles_week": -6, "vehicles_so_far": Window.unboundedPreceding}
    return daily_sketches.select(
        "obs_date",
        F.hll_sketch_estimate("sketch").alias("vehicles_day"),
        *(
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(date_window.rangeBetween(start, 0))
            ).alias(name)
            for name, start in frame_starts.items()
        ),
    )


def estimate_price_quantiles(
    history: DataFrame, classified: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of daily prices per week, model and trim."""
    prices = with_model_and_trim(deduplicate_daily_prices(history), classified)
    group_cols = ["week_start", *MODEL_TRIM_COLS]
    quantiles = aggregate_by_keys(
        prices.withColumn("week_start", F.trunc("date", "week")),
        group_cols,
        prices="count(*)",
        band=f"percentile_approx(price, array(0.1, 0.5, 0.9), {int(1 / rank_error)})",
    )
    return quantiles.selectExpr(
        *group_cols, "prices", "band[0] AS p10", "band[1] AS p50", "band[2] AS p90"
    )


def find_frequent_vins(
    observations: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find VINs on at least ``min_support`` of all records, too frequent to be real vehicles.

    A Misra-Gries summary yields at most ``2 / min_support`` candidates with no false negatives. A
    second scan counts only these, so the long tail of real VINs is never shuffled.
    """
    vins = observations.filter(HAS_VIN).select("vin")
    candidates = vins.freqItems(["vin"], min_support / 2).selectExpr(
        "explode(vin_freqItems) AS candidate"
    )
    counts = (
        vins.join(F.broadcast(candidates), F.expr("vin = candidate"), "left")
        .groupBy("candidate")
        .count()
        .agg(
            F.expr(
                "collect_list(struct(candidate AS vin, count AS estimated_rows)) AS counts"
            ),
            F.expr("sum(count) AS total_rows"),
        )
    )
    return counts.selectExpr("inline(counts)", "total_rows").filter(
        f"vin IS NOT NULL AND estimated_rows >= {min_support:f} * total_rows"
    )
