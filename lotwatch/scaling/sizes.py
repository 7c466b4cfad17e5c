"""Size and skew checks used to choose an execution strategy."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from lotwatch.scaling.workspace import checkpoint

ROWS_PER_TASK_CONF = "spark.lotwatch.rowsPerTask"

# Use several buckets per task so that few other rows share a bucket with a hot key.
_BUCKETS_PER_TASK = 16


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task should process for one key."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "100000"))


def build_hot_key_condition(rows: DataFrame, key: str) -> Column:
    """Build a predicate matching keys too frequent for one task, with few false positives.

    Eagerly scans the key column. Rows are counted per hash bucket rather than per key, so the
    collected result does not grow with key cardinality.
    """
    spark = rows.sparkSession
    num_buckets = _BUCKETS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.xxhash64(key), F.lit(num_buckets))
    counts = dict(rows.groupBy(bucket).count().collect())
    threshold = sum(counts.values()) / num_buckets + get_rows_per_task(spark)
    return bucket.isin(
        [bucket_id for bucket_id, count in counts.items() if count > threshold]
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_fits_broadcast(df: DataFrame) -> bool:
    """Check Spark's size estimate, derived from input files, against the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _get_broadcast_threshold(df.sparkSession)


class SizedFrame(NamedTuple):
    """A checkpointed DataFrame and whether it is small enough to broadcast."""

    rows: DataFrame
    fits_broadcast: bool


def measure(rows: DataFrame) -> SizedFrame:
    """Eagerly checkpoint ``rows`` and check its size against the session's broadcast threshold.

    Bytes are counted because the planner assumes an aggregate or explode is about as large as its
    compressed input. If the planner would broadcast an oversized result, a merge hint is added.
    """
    df = checkpoint(rows)
    if fits_broadcast(df):
        return SizedFrame(df, True)
    return SizedFrame(df.hint("merge") if estimate_fits_broadcast(df) else df, False)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a materialized DataFrame to check that its size is within the broadcast threshold."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    return threshold >= 0 and _compute_size_bytes(df) <= threshold


def _compute_size_bytes(rows: DataFrame) -> int:
    fields = rows.schema.fields
    size_exprs = [f"{8 * (len(fields) + 1)}L"] + [
        f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)"
        for field in fields
        if not isinstance(field.dataType, (NumericType, BooleanType, DateType))
    ]
    return rows.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
