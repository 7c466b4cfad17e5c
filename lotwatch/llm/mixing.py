"""Mix sources to target weights by upsampling and downsampling their documents.

Word counts are aggregated per source to derive its sampling rate. Each document is emitted
floor(rate) times, plus once more if a hash of its id falls below the rate's fractional part. The
source table is never collected to the driver, so any number of sources is supported.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import column, unique_column_name
from lotwatch.scaling.joins import lookup_join
from lotwatch.scaling.ordering import add_row_numbers
from lotwatch.scaling.workspace import checkpoint

# Adds a non-negative ``weight`` to a table with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SOURCE_RATE_COLUMNS = ("source_size", "target", "rate")


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. The ``None`` key matches the null source."""
    _validate_weights([*weights.values(), default_weight])

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(sources.source.eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*cases, F.lit(float(default_weight)))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources in code point order, with null last."""
    _validate_weights(weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.isnull("source"))
        ranked = add_row_numbers(flagged, [], ["unnamed", "source"], "rank")
        weight_index = ((ranked["rank"] - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.get(F.lit(list(map(float, weights))), weight_index)
        )

    return add_weights


def source_rates(
    docs: DataFrame, weighting: Weighting, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Return each source's word count (``source_size``), ``target`` count and sampling ``rate``.

    ``budget`` times the total word count is allocated by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed until none exceeds its cap.
    If every weighted source is capped, the mix stays below budget. A source with no words has rate 0.
    """
    if budget < 0 or max_rate < 0:
        raise ValueError("budget and max_rate must not be negative")
    sizes = checkpoint(docs.groupBy("source").agg(F.sum(_words()).alias("source_size")))
    sources = checkpoint(weighting(sizes).select("source", "source_size", "weight"))
    cap = F.col("source_size") * float(max_rate)
    allocation = F.col("weight") * _solve_words_per_weight(sources, budget, cap)
    rate = F.when(cap == 0, 0.0).when(allocation >= cap, float(max_rate))
    return sources.select(
        "source",
        "source_size",
        F.least(allocation, cap).alias("target"),
        rate.otherwise(allocation / F.col("source_size")).alias("rate"),
    )


def plan_mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add each document's word count (``size``), the ``source_rates`` columns, and ``copies``.

    The copy count depends only on the seed, doc_id and rate, so it is stable across reruns and
    task retries. Null is a separate source. A null or empty text has no words but is sampled at
    its source's rate. Duplicate rows each count; rows with the same doc_id, including null, get the
    same random draw. Existing columns with these names are replaced. Empty input returns no rows.
    """
    join_key = unique_column_name(docs, "_source")
    rates_col = unique_column_name(docs, "_own")
    # Wrap the join key in a struct to make the join null-safe.
    lookup = rates.select(
        F.struct("source").alias(join_key),
        F.struct(*_SOURCE_RATE_COLUMNS).alias(rates_col),
    )
    joined = lookup_join(
        docs.withColumn(join_key, F.struct("source")),
        lookup,
        [join_key],
        "left",
        ["doc_id"],
    )
    rate = F.coalesce(F.col(rates_col)["rate"], F.lit(0.0))
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.lit(seed), "doc_id"), 11)
        / 2.0**53
    )
    new_columns = {
        "size": _words(),
        **{name: F.col(rates_col)[name] for name in _SOURCE_RATE_COLUMNS},
        "copies": F.floor(rate) + (uniform_draw < rate - F.floor(rate)).cast("long"),
    }
    return joined.withColumns(new_columns).drop(join_key, rates_col)


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row of ``docs``, unchanged, as many times as ``plan_mix`` specifies."""
    packed = docs.select(
        "doc_id", "source", "text", F.struct(*map(column, docs.columns))
    )
    planned = plan_mix(packed.toDF("doc_id", "source", "text", "row"), rates, seed)
    copies = planned.filter("copies > 0").select(
        "row", F.expr("explode(sequence(1L, copies))")
    )
    return copies.select("row.*")


def _words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("weights must be given, and none may be negative")


def _solve_words_per_weight(sources: DataFrame, budget: float, cap: Column) -> float:
    """Increase the words per unit weight until uncapped sources absorb the remaining budget."""
    estimate = 0.0
    while True:
        is_capped = F.col("weight") * estimate >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_estimate = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else estimate
        )
        if next_estimate <= estimate * (1 + 1e-12):
            return estimate
        estimate = next_estimate
