"""Streaming aggregations of crawler job counts and fetch outcomes per agent (client label)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotwatch.operators.fetches import get_latest_agent_outcomes
from lotwatch.operators.jobs import job_counts
from lotwatch.sources.store import Store
from lotwatch.sources.tables import BOOLEAN, DATE, LONG, STRING, Table
from lotwatch.streaming.sink import Batch, commit_batches

JOB_COUNTS = Table(
    "job_counts", dict(job_type=STRING, created=LONG, completed=LONG, remaining=LONG)
)

AGENT_OUTCOMES = Table(
    "agent_outcomes",
    dict(agent=STRING, succeeded=BOOLEAN, obs_date=DATE, seq=LONG, attempts=LONG),
    key=("agent",),
)


def stream_job_counts(
    job_events: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Write the created, completed and remaining counts per job type after every batch."""

    def process_batch(batch: Batch) -> None:
        batch.draft.replace(JOB_COUNTS, batch.rows)

    store = Store(job_events.sparkSession, store_dir)
    return commit_batches(
        job_counts(job_events), store, JOB_COUNTS.name, process_batch, every, "complete"
    )


def stream_agent_outcomes(
    fetch_log: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each agent's latest outcome. Late-arriving attempts only increase the count."""

    def process_batch(batch: Batch) -> None:
        batch.draft.upsert(AGENT_OUTCOMES, batch.rows)

    store = Store(fetch_log.sparkSession, store_dir)
    outcomes_df = get_latest_agent_outcomes(fetch_log)
    return commit_batches(
        outcomes_df, store, AGENT_OUTCOMES.name, process_batch, every, "update"
    )
