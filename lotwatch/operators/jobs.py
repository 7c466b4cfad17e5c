"""Compute crawler job timings from start and completion events that have no correlation ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.formats import minutes_and_seconds
from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.scaling.ordering import SortedBlocks

JOB_QUEUE_KEY = ["run_id", "job_type"]

# Per-queue aggregates over ``pair_events``. The sum of microseconds can overflow 64 bits.
PAIR_AGGREGATES = {
    "created": "count(start_seq)",
    "completed": "count(complete_seq)",
    "micros": "sum(CAST(coalesce(complete_at - start_at, 0) AS DECIMAL(28, 0)))",
}


def pair_events(job_events: DataFrame) -> DataFrame:
    """Pair starts and completions in FIFO order per run and job type, keeping unmatched events.

    Uses a running balance instead of simulating a queue: +1 for a start and -1 for a completion.
    A completion is unmatched exactly when it takes the balance to a new minimum below zero.
    Excluding those, the n-th completion matches the n-th start. Running sums and minima carry
    across blocks, so a large run is distributed over many tasks. Other event kinds produce a row
    with both seq columns null, which keeps their run in the progress report.
    """
    deltas = job_events.selectExpr(
        *JOB_QUEUE_KEY,
        "unix_micros(ts) AS micros",
        "seq",
        "CASE kind WHEN 'start' THEN 1 WHEN 'complete' THEN -1 ELSE 0 END AS step",
    )
    blocks = SortedBlocks(JOB_QUEUE_KEY, ["micros", "seq"])
    balance = F.sum("step").over(blocks.so_far)
    opening_balance = F.coalesce(F.sum("net").over(blocks.earlier), F.lit(0))
    preceding_rows = blocks.inside.rowsBetween(Window.unboundedPreceding, -1)
    start_count = F.count_if(F.expr("step = 1"))
    scanned = blocks.scan(
        deltas,
        local={
            "local_starts": start_count.over(blocks.so_far),
            "local_balance": balance,
            "local_low": F.min(balance).over(preceding_rows),
        },
        summary={
            "started": start_count,
            "net": F.sum("step"),
            "dip": F.min("local_balance"),
        },
        carried={
            "starts_before": F.sum("started").over(blocks.earlier),
            "opening": opening_balance,
            "low_before": F.min(opening_balance + F.col("dip")).over(blocks.earlier),
        },
    )
    running_totals = scanned.selectExpr(
        "*",
        "coalesce(starts_before, 0) + local_starts AS starts",
        "coalesce(opening, 0) + local_balance AS balance",
        "least(0, low_before, coalesce(opening, 0) + local_low) AS low",
    )
    # Each new minimum is reached only once, so it is a unique key for an unmatched completion.
    pair_key = F.expr("""CASE WHEN step = 1 THEN starts
                WHEN balance < low THEN balance
                WHEN step = -1 THEN starts - balance + low END AS ticket""")
    paired = running_totals.groupBy(*JOB_QUEUE_KEY, pair_key).agg(
        F.expr("max(seq) FILTER (WHERE step = -1) AS complete_seq"),
        F.expr("max(seq) FILTER (WHERE step = 1) AS start_seq"),
        F.expr("max(micros) FILTER (WHERE step = -1) AS complete_at"),
        F.expr("max(micros) FILTER (WHERE step = 1) AS start_at"),
    )
    return paired.drop("ticket")


def compute_job_durations(job_events: DataFrame) -> DataFrame:
    """Return one row per matched start and completion, with the duration in seconds."""
    duration_expr = "(complete_at - start_at) / 1e6 AS seconds"
    pairs = pair_events(job_events).selectExpr(
        "complete_seq", "start_seq", *JOB_QUEUE_KEY, duration_expr
    )
    return pairs.filter("seconds IS NOT NULL")


def job_progress(job_events: DataFrame) -> DataFrame:
    """Compute started and completed counts, mean duration and ETA per run and job type."""
    return compute_progress_from_totals(
        aggregate_by_keys(pair_events(job_events), JOB_QUEUE_KEY, **PAIR_AGGREGATES)
    )


def compute_progress_from_totals(totals: DataFrame) -> DataFrame:
    """Replace ``micros`` in the pair totals with ``avg_time``, ``eta`` and ``eta_label``."""
    # Adding zero normalizes -0.0 (a negative backlog with no timings) to 0.0.
    with_eta = totals.selectExpr(
        "*", "CAST(micros AS DOUBLE) / 1e6 / greatest(completed, 1) AS avg_time"
    ).selectExpr("*", "(created - completed) * avg_time + 0D AS eta")
    # Use integer arithmetic: in floating point an exact 6 seconds can come out as 5.999.
    eta_seconds = F.expr(
        "micros * (created - completed) DIV (greatest(completed, 1) * 1000000)"
    )
    label = F.when(F.col("eta") > 0, minutes_and_seconds(eta_seconds)).otherwise("--")
    return with_eta.withColumn("eta_label", label).drop("micros")


def job_counts(job_events: DataFrame) -> DataFrame:
    """Count started, completed and remaining jobs per job type across runs. Supports streaming."""
    counts = job_events.groupBy("job_type").agg(
        F.expr("count_if(kind = 'start') AS created"),
        F.expr("count_if(kind = 'complete') AS completed"),
    )
    return counts.selectExpr("*", "created - completed AS remaining")
