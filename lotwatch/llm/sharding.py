"""Uniform random shuffling into exact-size shards (Gustedt, J. Discrete Algorithms 2008).

Under a uniform permutation, the number of rows each partition sends to each shard is
hypergeometric. These counts, the communication matrix, are sampled first. Each partition then
permutes its rows locally and splits them according to its matrix row, the data is exchanged once,
and each shard permutes the rows it receives. Rows are processed entirely in Spark SQL; sampling
the matrix requires only the partition sizes.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.functions.columns import column, unique_column_name
from lotwatch.scaling.joins import salted_join
from lotwatch.scaling.workspace import new_scratch_dir, written_table
from lotwatch.sources import files

# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_INDEX_BITS = 33

# Slices are hash-partitioned, so many slices per task are needed to balance the load.
_SLICES_PER_TASK = 64

_MATRIX_CELLS_PER_FILE = 1 << 20

# With 16 shards, this fits the matrix for 1.6 million partitions (200 TB in 128 MB splits).
MAX_MATRIX_BYTES = 256 << 20
_BYTES_PER_MATRIX_ROW = 40


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int = 16,
    seed: int = 0,
    max_matrix_bytes: int = MAX_MATRIX_BYTES,
) -> DataFrame:
    """Assign each row a random ``shard`` and a ``slot``, numbered consecutively from 0 per shard.

    Shard sizes differ by at most one row, with the larger shards first, and every permutation is
    equally likely. The result is deterministic for a given seed, input partitioning and row order.
    The locally permuted rows are materialised to shared storage, so a retried task emits the same
    rows. Each shard is permuted in slices, never in a single task. The matrix takes 8 bytes per
    (partition, shard) pair and is broadcast if it fits in ``max_matrix_bytes``. Otherwise a salted
    join gives the same result at the cost of one extra exchange.

    Column values are never inspected: nulls, empty or long texts and duplicate rows get no special
    handling, and duplicates are assigned independently. Existing ``shard`` and ``slot`` columns are
    overwritten. With fewer rows than shards, the trailing shards are empty. Empty input produces
    empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    spark, df = df.sparkSession, df.drop("shard", "slot")
    row_id_col, partition_col, bounds_col, slice_col, offset_col = (
        unique_column_name(df, name)
        for name in ("_ticket", "_sender", "_cuts", "_slice", "_before")
    )
    permuted = written_table(
        df.sortWithinPartitions(
            F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
        ).withColumn(row_id_col, F.monotonically_increasing_id())
    ).withColumn(partition_col, F.shiftright(row_id_col, _ROW_INDEX_BITS))

    partition_sizes = dict(sorted(permuted.groupBy(partition_col).count().collect()))
    matrix = _matrix_table(spark, partition_sizes, num_shards, seed).toDF(
        partition_col, bounds_col
    )
    row_index = F.col(row_id_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    num_tasks = max(
        len(partition_sizes), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sort_key = F.xxhash64(F.lit("received"), F.lit(seed), row_id_col)
    if (
        len(partition_sizes) * (_BYTES_PER_MATRIX_ROW + 8 * num_shards)
        <= max_matrix_bytes
    ):
        with_bounds = permuted.join(F.broadcast(matrix), partition_col)
    else:
        with_bounds = salted_join(
            permuted, matrix, [partition_col], "inner", [row_id_col]
        )
    sliced = _with_shard(with_bounds, bounds_col, row_index, num_shards).withColumn(
        slice_col,
        F.pmod(sort_key, F.lit(math.ceil(_SLICES_PER_TASK * num_tasks / num_shards))),
    )

    cumsum = F.sum("count").over(Window.partitionBy("shard").orderBy(slice_col))
    counts = sliced.groupBy("shard", slice_col).count()
    offsets = written_table(
        counts.select("shard", slice_col, (cumsum - F.col("count")).alias(offset_col))
    )
    # The window reuses this exchange, as does the join if the offsets are too large to broadcast.
    shuffled = sliced.repartition(num_tasks, "shard", slice_col).join(
        offsets, ["shard", slice_col], "left"
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", slice_col).orderBy(sort_key, row_id_col)
    )
    return shuffled.select(
        *map(column, df.columns), "shard", (F.col(offset_col) + rank - 1).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``shuffle_into_shards`` as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def communication_matrix(
    sizes: Iterable[int], num_shards: int, seed: int
) -> Iterator[list[int]]:
    """Yield, for each input partition, the number of rows it sends to each shard."""
    sizes = list(sizes)
    rng = np.random.default_rng(seed % 2**64)
    base_size, remainder = divmod(sum(sizes), num_shards)
    capacity = [base_size + (shard < remainder) for shard in range(num_shards)]
    for unassigned in sizes:
        counts, later_capacity = [], sum(capacity)
        for shard in range(num_shards):
            later_capacity -= capacity[shard]
            counts.append(
                hypergeometric(rng, capacity[shard], later_capacity, unassigned)
            )
            capacity[shard] -= counts[-1]
            unassigned -= counts[-1]
        yield counts


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Sample the number of good items among ``draws`` items drawn without replacement.

    NumPy's sampler rejects counts of a billion or more. This uses inverse transform sampling over
    a range around the mean, outside which the probability mass is negligible in double precision.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    mean = draws * good / (good + bad)
    half_width = 10 * math.sqrt(mean) + 30
    low = max(low, int(mean - half_width))
    high = min(high, int(mean + half_width))
    k = np.arange(low, high, dtype=np.float64)
    log_ratios = np.log((good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1)))
    log_pmf = np.concatenate([[0.0], log_ratios.cumsum()])
    cdf = np.exp(log_pmf - log_pmf.max()).cumsum()
    return low + int(np.searchsorted(cdf, rng.random() * cdf[-1]))


def _with_shard(
    df: DataFrame, bounds_col: str, row_index: Column, num_shards: int
) -> DataFrame:
    """Add ``shard``, the number of sorted bounds <= ``row_index``, using binary search."""
    df = df.withColumn("shard", F.lit(0))
    shard = F.col("shard")
    for bit in reversed(range((num_shards - 1).bit_length())):
        reaches_bound = F.get(bounds_col, shard + (1 << bit) - 1) <= row_index
        df = df.withColumn(
            "shard", shard + F.when(reaches_bound, 1 << bit).otherwise(0)
        )
    return df


def _matrix_table(
    spark: SparkSession, sizes: dict[int, int], num_shards: int, seed: int
) -> DataFrame:
    """Return the matrix as row-wise cumulative sums, writing it in batches as it is sampled."""
    scratch_dir = new_scratch_dir(spark, "matrix")
    json_lines = (
        json.dumps({"sender": partition_id, "cuts": list(accumulate(row))})
        for partition_id, row in zip(
            sizes, communication_matrix(sizes.values(), num_shards, seed)
        )
    )
    rows_per_file = math.ceil(_MATRIX_CELLS_PER_FILE / num_shards)
    for file_index, batch in enumerate(
        batched(json_lines, rows_per_file) if sizes else [()]
    ):
        files.write_text_atomically(
            spark, scratch_dir, f"{file_index}.json", "\n".join(batch)
        )
    return spark.read.schema("sender long, cuts array<long>").json(scratch_dir)
