"""Streaming progress metrics for crawl runs.

One late event can shift every later start/complete pair in its queue, so tracking only unmatched
starts is not enough. All events are logged, and each queue stores totals for its *settled*
pairs: those completed before a cutoff that trails its latest event. Each batch recomputes only
the unsettled pairs. If an event older than the cutoff arrives, its queue is fully recomputed,
so late data adds processing time but never changes the result.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, StructType

from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.operators.jobs import (
    JOB_QUEUE_KEY,
    PAIR_AGGREGATES,
    pair_events,
    compute_progress_from_totals,
)
from lotwatch.scaling.concurrency import run_concurrently
from lotwatch.scaling.joins import lookup_join
from lotwatch.scaling.sizes import SizedFrame, measure
from lotwatch.sources.store import Snapshot, Store
from lotwatch.sources.tables import DOUBLE, JOB_EVENTS, LONG, STRING, Table
from lotwatch.streaming.sink import Batch, commit_batches

_MICROS_PER_DAY = 86_400_000_000
_TOTALS_SCHEMA = (
    StructType()
    .add("created", LONG)
    .add("completed", LONG)
    .add("micros", DecimalType(38))
)

PROGRESS_FIELDS = dict(
    run_id=LONG,
    job_type=STRING,
    created=LONG,
    completed=LONG,
    avg_time=DOUBLE,
    eta=DOUBLE,
    eta_label=STRING,
)

# Published metrics and the state used to compute them. Timestamps are epoch microseconds.
JOB_PROGRESS = Table(
    "job_progress",
    dict(
        PROGRESS_FIELDS,
        began=LONG,
        settled=_TOTALS_SCHEMA,
        settled_before=LONG,
        last_settled_start=StructType().add("at", LONG).add("seq", LONG),
    ),
    key=tuple(JOB_QUEUE_KEY),
)

JOB_LOG = Table(
    "job_log", dict(JOB_EVENTS.types, epoch_day=LONG), partition_by=("epoch_day",)
)


def _load_queue_state(batch: Batch, patience: timedelta) -> SizedFrame:
    """Load the state of each queue in the batch, nulling state invalidated by late events."""
    time_ranges = aggregate_by_keys(
        batch.rows,
        JOB_QUEUE_KEY,
        oldest="min(unix_micros(ts))",
        newest="max(unix_micros(ts))",
    )
    is_state_valid = "oldest >= settled_before"
    return measure(
        time_ranges.join(batch.touched(JOB_PROGRESS), JOB_QUEUE_KEY, "left").selectExpr(
            *JOB_QUEUE_KEY,
            "least(began, oldest) AS began",
            f"greatest(settled_before, newest - {patience // timedelta.resolution}) AS cut",
            *(
                f"if({is_state_valid}, {name}, NULL) AS {name}"
                for name in ("settled", "settled_before", "last_settled_start")
            ),
        )
    )


def _read_unsettled_events(snapshot: Snapshot, queues: SizedFrame) -> DataFrame:
    """Read the queues' logged events that are not in a settled pair, pruning older partitions."""
    min_day_expr = f"nvl(floor(min(coalesce(last_settled_start.at, began)) / {_MICROS_PER_DAY}), 1e9D)"
    min_day = queues.rows.selectExpr(min_day_expr).first()[0]
    recent_events = snapshot.read(
        JOB_LOG, [day for day in snapshot.days(JOB_LOG) if int(day) >= min_day]
    )
    is_settled = """if(kind = 'start',
        struct(unix_micros(ts) AS at, seq) <= last_settled_start,
        unix_micros(ts) < settled_before)"""
    queue_events = lookup_join(recent_events, queues, JOB_QUEUE_KEY, "inner", ["seq"])
    return JOB_EVENTS.conform(queue_events.filter(f"{is_settled} IS NOT TRUE"))


def _compute_queue_state(events: DataFrame, queues: SizedFrame) -> DataFrame:
    """Compute each queue's new state from its settled totals and its paired unsettled events."""
    settled_filter = "FILTER (WHERE complete_at < cut)"

    def build_totals_expr(filter_clause: str) -> str:
        sums = (
            f"coalesce({agg_expr} {filter_clause}, 0) + coalesce(max(settled.{name}), 0) AS {name}"
            for name, agg_expr in PAIR_AGGREGATES.items()
        )
        return f"struct({', '.join(sums)})"

    start_expr = "if(start_seq IS NULL, NULL, struct(start_at AS at, start_seq AS seq))"
    state = aggregate_by_keys(
        lookup_join(
            pair_events(events),
            queues,
            JOB_QUEUE_KEY,
            "inner",
            ["start_seq", "complete_seq"],
        ),
        JOB_QUEUE_KEY,
        totals=build_totals_expr(""),
        began="max(began)",
        settled=build_totals_expr(settled_filter),
        settled_before="max(cut)",
        last_settled_start=f"coalesce(max({start_expr}) {settled_filter}, max(last_settled_start))",
    )
    return compute_progress_from_totals(state.select("*", "totals.*"))


def stream_job_progress(
    job_events: DataFrame,
    store_dir: str,
    every: str | None = None,
    patience: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Start a stream that upserts progress per run and job type.

    ``patience`` is how far the cutoff for settled pairs trails each queue's latest event.
    """

    def process_batch(batch: Batch) -> None:
        txn, events, queues = (
            batch.draft,
            batch.rows,
            _load_queue_state(batch, patience),
        )
        if txn.has(JOB_LOG):
            events = events.unionByName(_read_unsettled_events(txn, queues))
        epoch_day = F.expr(f"floor(unix_micros(ts) / {_MICROS_PER_DAY})")
        run_concurrently(
            txn.spark,
            lambda: txn.upsert(JOB_PROGRESS, _compute_queue_state(events, queues)),
            lambda: txn.append(JOB_LOG, batch.rows.withColumn("epoch_day", epoch_day)),
        )

    store = Store(job_events.sparkSession, store_dir)
    return commit_batches(
        JOB_EVENTS.conform(job_events), store, JOB_PROGRESS.name, process_batch, every
    )


def read_job_progress(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read progress per run and job type as of the last ``stream_job_progress`` batch."""
    return Store(spark, store_dir).read(JOB_PROGRESS).select(*PROGRESS_FIELDS)
