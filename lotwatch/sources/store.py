"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new directory, called a segment. A commit is a small JSON manifest that lists
each table's segments and holds job progress metadata (``notes``)::

    <root>/_commits/0000000007.json
    <root>/listings/segment=0000000007-.../part-*.parquet
    <root>/price_history/segment=0000000007-.../date=2025-06-08/part-*.parquet

A partitioned table's last partition column is its date, and its segments are tracked per day.
Reading or rewriting specific days therefore never touches other partitions.

A job that fails before committing leaves only unreferenced directories, so readers still see the
previous version and the job is safe to retry. Nothing is overwritten or deleted. A store supports
only one writing job at a time.
"""

from __future__ import annotations

import copy
import itertools
import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwatch.sources import files
from lotwatch.sources.tables import STRING, Table

# A keyed table is fully compacted once it accumulates this many update segments.
MAX_UPDATE_SEGMENTS = 32

# Tiered compaction merges this many same-level segments of a day into one at the next level. After
# n appends, a day has about log n segments and each row has been rewritten about log n times.
SEGMENTS_PER_COMPACTION = 8

# Key in ``notes`` that maps a job name to an older version the job still needs to read.
PINNED_VERSIONS_KEY = "pinned versions"

_DROPPED_TABLES_KEY = "dropped tables"


def _get_latest_per_key(table: Table, df: DataFrame) -> DataFrame:
    window = Window.partitionBy(*table.key).orderBy(F.desc("segment"))
    ranked_df = df.withColumn("segment", F.row_number().over(window))
    return ranked_df.filter("segment = 1").drop("segment")


def _day_partition_glob(table: Table, day_pattern: str) -> str:
    """Build a segment-relative glob for the date partitions matching ``day_pattern``."""
    return "=*/".join(table.partition_by) + f"={day_pattern}"


class Snapshot:
    """A store's tables and job metadata as of one commit. Version 0 is the empty store."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, tables: dict, notes: dict
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = tables
        self.notes = notes

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    def table(self, name: str) -> Table:
        """Return the definition the named table was last written with."""
        if name not in self.tables:
            raise KeyError(
                f"{self.root} has no table {name}; it has {sorted(self.tables)}"
            )
        entry = self.tables[name]
        schema = StructType.fromDDL(entry["schema"])
        return Table.like(name, schema, entry["key"], entry["partition_by"])

    def changed_at(self, table: Table) -> int:
        """Return the version that last modified the table, or 0 if none did."""
        return self._entry(table)["version"]

    def days(self, table: Table) -> list[str]:
        """List the table's written date partitions, formatted as in their directory names."""
        return sorted(self._entry(table)["days"])

    def segments(self, table: Table) -> list[str]:
        """List the table's segments, oldest first. Attached data is listed by its full path."""
        return [
            *self._entry(table)["segments"],
            *self._days_by_segment(table, self.days(table)),
        ]

    def read(self, table: Table, days: Iterable | None = None) -> DataFrame:
        """Read the table, or only the given date partitions. A missing table reads as empty."""
        segments = self._entry(table)["segments"]
        key_cols = list(table.key)
        if table.partition_by:
            return self._read_days(
                table, None if days is None else list(map(str, days))
            )
        if not key_cols or len(segments) < 2:
            return self._scan(table, segments).drop("segment")
        updates_df = self._scan(table, segments[1:])
        unchanged_df = self._scan(table, segments[:1]).join(
            updates_df.select(key_cols), key_cols, "left_anti"
        )
        return table.conform(unchanged_df).unionByName(
            _get_latest_per_key(table, updates_df)
        )

    def read_keys(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the rows of a keyed table that match ``keys_df``, whose keys must be unique.

        If the keys can be broadcast, the table is filtered during the scan without being shuffled.
        """
        segments = self.segments(table)
        key_cols = list(table.key)
        matched_df = self._scan(table, segments).join(
            keys_df.select(key_cols), key_cols, "left_semi"
        )
        return table.conform(
            _get_latest_per_key(table, matched_df) if len(segments) > 1 else matched_df
        )

    def _entry(self, table: Table) -> dict:
        """Return the table's manifest entry, with defaults for missing fields.

        ``segments`` are read in full, except for ``replaced_days``. ``days`` maps each day to its
        segments and their compaction levels.
        """
        defaults = dict(version=0, segments=[], replaced_days=[], days={})
        return defaults | self.tables.get(table.name, {})

    def _days_by_segment(
        self, table: Table, days: Iterable[str]
    ) -> dict[str, list[str]]:
        segments_by_day = self._entry(table)["days"]
        days_by_segment = defaultdict(list)
        for day in sorted(set(days)):
            for segment, _ in segments_by_day.get(day, ()):
                days_by_segment[segment].append(day)
        return dict(sorted(days_by_segment.items()))

    def _read_days(self, table: Table, days: list[str] | None) -> DataFrame:
        entry = self._entry(table)
        day_col = F.col(table.partition_by[-1])
        segment_days = self._days_by_segment(
            table, entry["days"] if days is None else days
        )
        globs = [
            f"{name}/{_day_partition_glob(table, '{%s}' % ','.join(segment_days[name]))}"
            for name in segment_days
        ]
        df = self._scan(table, globs).drop("segment")
        if entry["segments"]:
            base_df = self._scan(table, entry["segments"]).drop("segment")
            base_df = base_df.filter(
                day_col.isNull() | ~day_col.isin(entry["replaced_days"])
            )
            df = df.unionByName(
                base_df if days is None else base_df.filter(day_col.isin(days))
            )
        return df

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        table_dir = files.join(self.root, table.name)
        schema = table.schema.add("segment", STRING)
        managed_paths = [
            files.join(table_dir, name) for name in paths if name.startswith("segment=")
        ]
        external_paths = [path for path in paths if not path.startswith("segment=")]
        scans = [
            self.spark.read.schema(schema).parquet(path) for path in external_paths
        ]
        if managed_paths:
            scans.append(
                self.spark.read.schema(schema)
                .option("basePath", table_dir)
                .parquet(*managed_paths)
            )
        if not scans:
            return table.empty(self.spark)
        return reduce(DataFrame.unionByName, scans).selectExpr(*schema.names)


class Transaction(Snapshot):
    """The uncommitted next version of a store, with read-your-writes semantics.

    Multiple threads may write concurrently, provided each writes to a different table.
    """

    def __init__(self, base: Snapshot):
        tables, notes = copy.deepcopy((base.tables, base.notes))
        super().__init__(base.spark, base.root, base.version + 1, tables, notes)
        self._write_numbers = itertools.count()
        self._last_segments: dict[str, str] = {}

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self._update(table)

    def drop(self, name: str) -> None:
        """Remove the named table from the manifest without deleting its files."""
        del self.tables[name]
        self.notes[_DROPPED_TABLES_KEY] = sorted(
            {*self.notes.get(_DROPPED_TABLES_KEY, ()), name}
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        segment = self._write(table, df)
        self._update(table, segments=[], replaced_days=[], days={})
        self._list(table, segment)

    def replace_days(self, table: Table, days: Iterable, df: DataFrame) -> None:
        """Overwrite the given date partitions with ``df``, which must contain only those days."""
        segment, entry, days = (
            self._write(table, df),
            self._entry(table),
            set(map(str, days)),
        )
        self._update(
            table,
            days={
                day: segments
                for day, segments in entry["days"].items()
                if day not in days
            },
            replaced_days=(
                sorted({*entry["replaced_days"], *days}) if entry["segments"] else []
            ),
        )
        self._list(table, segment)

    def append(self, table: Table, df: DataFrame) -> None:
        segment = self._write(table, df)
        for day in self._list(table, segment):
            self._fold(table, day)
        self._last_segments[table.name] = segment

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert or replace rows by key, writing only those rows. Keys in ``df`` must be unique."""
        if not table.key:
            raise ValueError(f"table {table.name} has no key")
        if len(self.segments(table)) > MAX_UPDATE_SEGMENTS:
            self.merge_segments(table)
        self.append(table, df)

    def merge_segments(self, table: Table) -> None:
        """Compact the table into one segment. The data is unchanged, so ``changed_at`` is kept."""
        changed_at = self.changed_at(table)
        self.replace(table, self.read(table).hint("rebalance", *table.partition_by))
        self.tables[table.name]["version"] = changed_at

    def attach(self, table: Table, path: str) -> None:
        """Register external Parquet data in place as a new table. The files must not change."""
        if self.segments(table):
            raise ValueError(f"table {table.name} already exists in {self.root}")
        if not files.exists(self.spark, path):
            raise FileNotFoundError(path)
        self._update(table, segments=[files.qualify_path(self.spark, path)])

    def last_written(self, table: Table) -> DataFrame:
        """Read back this transaction's latest write to the table to avoid recomputing it."""
        return self._scan(table, [self._last_segments[table.name]]).drop("segment")

    def _update(self, table: Table, **changes) -> None:
        metadata = dict(
            version=self.version,
            schema=table.schema.simpleString(),
            key=list(table.key),
            partition_by=list(table.partition_by),
        )
        self.tables[table.name] = self._entry(table) | changes | metadata

    def _list(self, table: Table, segment: str) -> list[str]:
        """Register a written segment in the manifest and return its date partitions."""
        self._update(table)
        entry = self.tables[table.name]
        if not table.partition_by:
            entry["segments"].append(segment)
            return []
        segment_dir = files.join(self.root, table.name, segment)
        partition_dirs = files.matches(
            self.spark, segment_dir, _day_partition_glob(table, "*")
        )
        days = sorted({path.rpartition("=")[2] for path in partition_dirs})
        for day in days:
            entry["days"].setdefault(day, []).append([segment, 0])
        return days

    def _fold(self, table: Table, day: str) -> None:
        segments = self.tables[table.name]["days"][day]
        day_glob = _day_partition_glob(table, day)
        while (
            len(segments) >= SEGMENTS_PER_COMPACTION
            and segments[-SEGMENTS_PER_COMPACTION][1] == segments[-1][1]
        ):
            input_paths = [
                f"{name}/{day_glob}" for name, _ in segments[-SEGMENTS_PER_COMPACTION:]
            ]
            compacted_segment = self._write(
                table, self._scan(table, input_paths).hint("rebalance")
            )
            segments[-SEGMENTS_PER_COMPACTION:] = [
                [compacted_segment, segments[-1][1] + 1]
            ]

    def _write(self, table: Table, df: DataFrame) -> str:
        # Names sort in write order; the random suffix avoids collisions with failed attempts.
        name = f"segment={self.version:010d}-{next(self._write_numbers):04d}-{uuid.uuid4().hex[:8]}"
        df = table.conform(df.selectExpr(*table.columns))
        df.write.partitionBy(*table.partition_by).parquet(
            files.join(self.root, table.name, name)
        )
        self._last_segments[table.name] = name
        return name


class Store:
    """Entry point for reading and writing a store. The first commit creates its directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._commits = files.join(root, "_commits")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        version = self._newest_version() if version is None else version
        if not version:
            return Snapshot(self.spark, self.root, 0, {}, {})
        manifest = files.read_text(
            self.spark, files.join(self._commits, _commit_filename(version))
        )
        return Snapshot(self.spark, self.root, **json.loads(manifest))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def unused_folders(self, versions_to_keep: int = 2) -> list[str]:
        """List segment directories that no recent version references and are safe to delete.

        Segments of pinned versions and of an open transaction are excluded.
        """
        latest = self.snapshot()
        recent_versions = range(
            max(1, latest.version - versions_to_keep + 1), latest.version
        )
        retained = [
            latest,
            *map(
                self.snapshot,
                {*recent_versions, *latest.notes.get(PINNED_VERSIONS_KEY, {}).values()},
            ),
        ]
        referenced = {
            s
            for snap in retained
            for name in snap.tables
            for s in snap.segments(snap.table(name))
        }
        unused_paths = []
        for name in sorted(
            {*latest.tables, *latest.notes.get(_DROPPED_TABLES_KEY, ())}
        ):
            for path in files.matches(
                self.spark, files.join(self.root, name), "segment=*"
            ):
                segment = path.rpartition("/")[2]
                if (
                    segment not in referenced
                    and segment < f"segment={latest.version + 1:010d}"
                ):
                    unused_paths.append(path)
        return unused_paths

    @contextmanager
    def commit(self) -> Iterator[Transaction]:
        """Yield a transaction and commit any changes unless the block raises."""
        base = self.snapshot()
        txn = Transaction(base)
        yield txn
        if (txn.tables, txn.notes) != (base.tables, base.notes):
            manifest = json.dumps(
                dict(version=txn.version, tables=txn.tables, notes=txn.notes)
            )
            files.write_text_atomically(
                self.spark, self._commits, _commit_filename(txn.version), manifest
            )

    def _newest_version(self) -> int:
        """Binary search the contiguous versions for the latest, avoiding a directory listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(
                self.spark, files.join(self._commits, _commit_filename(version))
            )

        upper_bound = next(
            filter(is_missing, (4**power for power in itertools.count()))
        )
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"
