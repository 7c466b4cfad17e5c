"""Generate candidate pairs for record linkage: an ad ends and a similar one starts soon after.

Two ads form a *candidate pair* if they share a signature and the later one starts within a few
time steps of the earlier one's end. Common signatures grow with the market, so there are too many
pairs to enumerate. Each search therefore assigns extra blocking values (``lanes``) to every ad
endpoint, and only endpoints that also share one of these values are paired.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.dealers import DEALER_KEY
from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.scaling.bloom import BloomFilter
from lotwatch.scaling.concurrency import run_concurrently
from lotwatch.scaling.joins import lookup_join
from lotwatch.scaling.sizes import SizedFrame, measure, get_rows_per_task
from lotwatch.scaling.workspace import written_table

# Frequency-weighted features: a match on a rarer value is stronger evidence. Here trim covers year,
# model and trim. Listing IDs are excluded because the site reuses them.
TRAITS = ("title", "trim", "msrp", "dealer")

# Blocking rules: the features two ads must share to be compared, most discriminative first.
SIGNATURES = {
    "offer": ("dealer", "msrp"),
    "stock": ("dealer", "trim"),
    "build": ("trim", "msrp"),
    "title": ("title",),
}


def number(*values: str) -> str:
    """Return SQL for a 64-bit hash, null if any input is. Hashes shuffle and group much faster."""
    any_null = " OR ".join(f"{value} IS NULL" for value in values)
    return f"if({any_null}, NULL, xxhash64({', '.join(values)}))"


def build_ad_features(ads: DataFrame) -> DataFrame:
    """Build each ad's comparison features and the frequency of each feature value.

    Time is measured in steps (the ``*_turn`` columns), one per day on which any ad started or
    ended, so that crawler downtime does not look like a long gap.
    """
    days = ads.selectExpr("explode(array(first_day, last_day)) AS day")
    sorted_days = F.lit(
        days.selectExpr("sort_array(collect_set(day))").first()[0]
    ).cast("array<date>")
    features = ads.selectExpr(
        "ad",
        f"{number('upper(vin)')} AS vehicle",
        "if(title <> '', xxhash64(lower(title), trim), NULL) AS title",
        f"{number(DEALER_KEY)} AS dealer",
        "transform(regexp_extract_all(lower(title), '[a-z0-9]+', 0), word -> hash(word)) AS words",
        "regexp_extract(nullif(lower(title), ''), '[af4r]wd', 0) AS drive",
        *(
            "trim",
            "msrp",
            "is_stored",
            "first_day",
            "first_price",
            "last_day",
            "last_price",
        ),
    ).withColumns(
        {
            f"{end}_turn": F.array_position(sorted_days, F.col(f"{end}_day"))
            for end in ("first", "last")
        }
        | {
            name: F.expr(number(*cols))
            for name, cols in SIGNATURES.items()
            if name not in TRAITS
        }
    )
    frequency_cols = [*dict.fromkeys([*TRAITS, *SIGNATURES]), "first_turn", "last_turn"]
    counts = (
        aggregate_by_keys(features, [name], **{f"{name}_ads": "count(*)"})
        for name in frequency_cols
    )
    sized_counts = run_concurrently(
        ads.sparkSession, *(partial(measure, table) for table in counts)
    )
    for name, table in zip(frequency_cols, sized_counts):
        features = lookup_join(features, table, [name], "left", ["ad"])
    return written_table(features)


def explode_ad_endpoints(features: DataFrame) -> DataFrame:
    """Explode each ad into one row per signature and pair side (earlier or later).

    Adds ``is_earlier``, the ``turn`` and ``price`` at that endpoint, the ``signature`` and its
    ``kind``, and ``crowd``, the number of ads with that signature.
    """
    endpoint_args = "true, last_turn, last_price, false, first_turn, first_price"
    signature_args = ", ".join(f"'{name}', {name}, {name}_ads" for name in SIGNATURES)
    return (
        features.selectExpr(
            "*", f"stack(2, {endpoint_args}) AS (is_earlier, turn, price)"
        )
        .selectExpr(
            "*",
            f"stack({len(SIGNATURES)}, {signature_args}) AS (kind, signature, crowd)",
        )
        .filter("signature IS NOT NULL AND turn IS NOT NULL")
    )


def explode_time_gaps(endpoints: DataFrame, max_gap: int) -> DataFrame:
    """Explode endpoints into one row per ``gap``, with the time step to match as ``other_turn``."""
    gaps = endpoints.withColumn("gap", F.expr(f"explode(sequence(0, {max_gap}))"))
    return gaps.withColumn("other_turn", F.expr("turn + if(is_earlier, gap, -gap)"))


def find_candidate_pairs(
    features: DataFrame, queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return distinct candidate pairs as ``earlier`` and ``later`` structs of ad features.

    ``candidates`` holds rows from ``explode_ad_endpoints``, and ``queries`` holds such rows
    expanded by ``explode_time_gaps``. Both need a ``lanes`` array of blocking values.
    """
    keyed_queries = _assign_blocking_keys(
        queries, ["is_earlier", "other_turn"], "ad AS seeker", "is_earlier"
    )
    partners = _assign_blocking_keys(
        candidates, ["NOT is_earlier", "turn"], "ad AS partner"
    )
    sized_queries = measure(keyed_queries)
    block_key = F.col("block")
    if not sized_queries.fits_broadcast:
        _, partners = BloomFilter.of(sized_queries.rows, block_key).split(
            partners, block_key
        )
    pairs = _pairs_in_blocks(sized_queries, partners).selectExpr(
        "if(is_earlier, seeker, partner) AS earlier_ad",
        "if(is_earlier, partner, seeker) later_ad",
    )
    return _join_pair_features(features, pairs)


def find_pairs_in_small_blocks(
    features: DataFrame, endpoints: DataFrame, max_gap: int
) -> DataFrame:
    """Return all candidate pairs among endpoints whose ``lanes`` produce small blocks.

    The time gap is filtered after joining on the block, which avoids exploding endpoints per gap.
    """
    pairs = _pairs_in_blocks(
        measure(
            _assign_blocking_keys(
                endpoints.filter("is_earlier"), [], "ad AS seeker", "turn AS ended"
            )
        ),
        _assign_blocking_keys(
            endpoints.filter("NOT is_earlier"), [], "ad AS partner", "turn AS began"
        ),
    )
    within_gap = pairs.filter(f"began - ended BETWEEN 0 AND {max_gap}")
    return _join_pair_features(
        features, within_gap.selectExpr("seeker AS earlier_ad", "partner AS later_ad")
    )


def _assign_blocking_keys(
    endpoints: DataFrame, extra_keys: Sequence[str], *select_exprs: str
) -> DataFrame:
    """Explode ``lanes`` and hash the signature, lane and ``extra_keys`` into a ``block`` key."""
    exploded = endpoints.withColumn("lane", F.explode("lanes")).filter(
        "lane IS NOT NULL"
    )
    hash_args = ", ".join(["kind", "signature", "lane", *extra_keys])
    return exploded.selectExpr(f"xxhash64({hash_args}) AS block", *select_exprs)


def _join_pair_features(features: DataFrame, id_pairs: DataFrame) -> DataFrame:
    pairs = id_pairs.distinct()
    for side in ("earlier", "later"):
        # Force a sort-merge join: Spark's estimate misses that features are 10x larger in memory.
        side_features = features.selectExpr(f"ad {side}_ad", f"struct(*) {side}").hint(
            "merge"
        )
        pairs = pairs.join(side_features, f"{side}_ad")
    # Two ads seen only on the same day match in both directions, so keep just one ordering.
    is_canonical = (
        "earlier.first_turn IS DISTINCT FROM later.last_turn OR earlier_ad < later_ad"
    )
    return pairs.filter(is_canonical).filter("(earlier.msrp = later.msrp) IS NOT FALSE")


def _pairs_in_blocks(sought: SizedFrame, partners: DataFrame) -> DataFrame:
    """Join every query ad (``seeker``) to every candidate (``partner``) in the same ``block``.

    If the query side is too large to broadcast, skewed blocks are split by ad hash into tiles of
    about one task's worth of pairs. Each pair falls in exactly one tile.
    """
    spark, (queries, fits_broadcast) = partners.sparkSession, sought
    if fits_broadcast:
        return partners.join(F.broadcast(queries), "block")
    tile_size = isqrt(get_rows_per_task(spark))
    tile_counts = {
        f"{side}_tiles": f"ceil(count({side}) / {tile_size})"
        for side in ("seeker", "partner")
    }
    combined = queries.unionByName(partners, allowMissingColumns=True)
    is_skewed = "greatest(seeker_tiles, partner_tiles) > 1"
    skewed_blocks = measure(
        aggregate_by_keys(combined, ["block"], **tile_counts).filter(is_skewed)
    )
    tile_key = ["block", "seeker_tile", "partner_tile"]
    # Set the partition count explicitly, or Spark sizes tasks by input ads instead of output pairs.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_tile(ads: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = lookup_join(ads, skewed_blocks, ["block"], "left", [side]).fillna(
            1, list(tile_counts)
        )
        tiled = with_counts.filter(f"{other_side}_tiles > 0").selectExpr(
            *ads.columns,
            f"pmod({side}, {side}_tiles) AS {side}_tile",
            f"explode(sequence(0L, {other_side}_tiles - 1)) AS {other_side}_tile",
        )
        return tiled.repartition(num_partitions, *tile_key).hint("merge")

    return partition_by_tile(queries, "seeker", "partner").join(
        partition_by_tile(partners, "partner", "seeker"), tile_key
    )
