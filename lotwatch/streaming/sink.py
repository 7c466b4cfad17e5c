"""Exactly-once sink that commits streaming micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotwatch.scaling.workspace import checkpoint
from lotwatch.sources import files
from lotwatch.sources.store import PINNED_VERSIONS_KEY, Transaction, Snapshot, Store
from lotwatch.sources.tables import Table


@dataclass(frozen=True)
class Batch:
    """A micro-batch, its transaction, and a snapshot of the store before the stream's writes.

    Merging all input seen so far into ``baseline`` gives the same result as the batch job,
    regardless of micro-batch boundaries. If another job modifies the tables between batches,
    its version becomes the new baseline so that its changes are preserved.
    """

    rows: DataFrame
    draft: Transaction
    baseline: Snapshot

    def touched(self, table: Table) -> DataFrame:
        """Return the current rows of a keyed table whose keys appear in the batch."""
        return self.draft.read_keys(table, self.rows.select(*table.key).distinct())


def resumable(
    stream: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer triggered every ``interval``, or by ``availableNow`` if unset."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def commit_batches(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    process_batch: Callable[[Batch], None],
    interval: str | None = None,
    output_mode: str = "append",
    baseline_tables: Sequence[Table] = (),
    cached: bool = True,
) -> StreamingQuery:
    """Start a stream that calls ``process_batch`` on each micro-batch and commits its writes.

    The batch ID is committed atomically with the data. If the job fails between that commit and
    Spark's own, the replayed batch is detected and skipped. The stream's checkpoint is kept
    inside the store so that both are moved or restored together.

    In append mode, ``cached`` persists each batch while it is processed. Jobs that scan a batch
    only a few times can disable it to leave more executor memory for sorting.
    """
    metadata_key = f"stream {stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark stores the query ID in the checkpoint; batch IDs restart when it changes.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with store.commit() as txn:
            last_commit = txn.notes.get(
                metadata_key, dict(query=query_id, batch=-1, version=0)
            )
            if query_id != last_commit["query"] or batch_id < last_commit["batch"]:
                raise RuntimeError(
                    f"the checkpoint of {stream_name} does not belong to {store.root}"
                )
            if batch_id == last_commit["batch"]:
                return
            baseline_versions = txn.notes.setdefault(PINNED_VERSIONS_KEY, {})
            if any(
                txn.changed_at(table) > last_commit["version"]
                for table in baseline_tables
            ):
                baseline_versions[stream_name] = txn.version - 1
            process_batch(
                Batch(
                    batch_df, txn, store.snapshot(baseline_versions.get(stream_name, 0))
                )
            )
            txn.notes[metadata_key] = dict(
                query=query_id, batch=batch_id, version=txn.version
            )

    def commit_rows(batch_df: DataFrame, batch_id: int) -> None:
        # Jobs scan the batch several times, so cache it to avoid rereading the source files.
        try:
            commit_batch(batch_df.persist() if cached else batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def commit_aggregates(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates Spark's state store, so do it exactly once, even on replay.
        commit_batch(checkpoint(batch_df), batch_id)

    writer = resumable(
        stream, files.join(store.root, "_streams", stream_name), interval
    )
    sink = commit_rows if output_mode == "append" else commit_aggregates
    return writer.outputMode(output_mode).foreachBatch(sink).start()
