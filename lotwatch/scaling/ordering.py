"""Order-dependent computations that scale to groups of any size.

A window function processes a whole group in one task. Here the rows are instead range-partitioned
into blocks of similar size. Window functions run within each block, and their results are combined
with aggregates from the group's other blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.scaling.workspace import checkpoint

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing

# Blocks vary in size and are hash-partitioned, so use several per task to balance the load.
_BLOCKS_PER_TASK = 8


class SortedBlocks:
    """Block-wise windows grouped by ``keys`` and sorted by ``order`` (must be unique per group).

    Windows over rows: ``inside`` covers one group within one block, and ``so_far`` ends that frame
    at the current row. Windows over block summaries: ``earlier`` covers the group's preceding
    blocks, and ``every`` covers all of its blocks.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        self.inside = Window.partitionBy("_block", *keys).orderBy(*order)
        self.so_far = self.inside.rowsBetween(_FIRST, Window.currentRow)
        summary_window = Window.partitionBy("_group").orderBy("_block")
        self.earlier = summary_window.rowsBetween(_FIRST, -1)
        self.every = summary_window.rowsBetween(_FIRST, _LAST)

    def scan(
        self,
        df: DataFrame,
        local: Mapping[str, Column],
        summary: Mapping[str, Column],
        carried: Mapping[str, Column],
    ) -> DataFrame:
        """Add the ``local`` and ``carried`` columns to ``df``.

        ``local`` holds window expressions within a block. ``summary`` aggregates a group's rows
        within a block, and ``carried`` combines these summaries across the group's blocks. The
        carried columns are null for a group contained in a single block.
        """
        blocked = self._with_blocks(checkpoint(df)).withColumns(local)
        blocked = blocked.withColumn(
            "_group", F.struct(*self.keys or [F.isnull("_block")])
        )
        split_groups = (
            blocked.groupBy("_group", "_block")
            .agg(*(expr.alias(name) for name, expr in summary.items()))
            .withColumns({**carried, "_blocks": F.count("*").over(self.every)})
            .filter("_blocks > 1")
            .select("_group", "_block", *carried)
        )
        # Only a block's first and last groups can span blocks: at most two broadcast rows per block.
        joined = blocked.join(F.broadcast(split_groups), ["_group", "_block"], "left")
        return joined.drop("_group", "_block")

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        """Add ``_block``, the number of sampled range boundaries that sort at or before each row.

        It is computed before any exchange, so the only shuffle is the one the windows require.
        """
        num_blocks = _BLOCKS_PER_TASK * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sort_key = F.struct(*self.keys, *self.order)
        sample = df.filter(
            F.pmod(F.xxhash64(sort_key), F.lit(max(df.count(), 1))) < num_blocks
        )
        bounds_df = sample.limit(2 * num_blocks).select(
            F.sort_array(F.collect_list(sort_key)).alias("all")
        )
        bounds_json, num_bounds = bounds_df.select(
            F.to_json("all"), F.size("all")
        ).first()
        bounds = F.from_json(F.lit(bounds_json), bounds_df.schema["all"].dataType)

        def binary_search_step(index: Column, stride: Column) -> Column:
            is_at_or_past_bound = F.get(bounds, index + stride - 1) <= sort_key
            return F.when(is_at_or_past_bound, index + stride).otherwise(index)

        strides = [1 << power for power in range(num_bounds.bit_length(), -1, -1)]
        block_index = F.aggregate(F.lit(strides), F.lit(0), binary_search_step)
        return df.withColumn("_block", F.coalesce(block_index, F.lit(0)))


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint column ``output_col``.

    For each column in ``previous``, also add its one-row lag as ``previous_<column>``.
    """
    blocks = SortedBlocks(keys, order)
    local = {"_place": F.row_number().over(blocks.inside)}
    summary = {"_rows": F.count("*")}
    carried = {"_before": F.sum("_rows").over(blocks.earlier)}
    exprs = [f"coalesce(_before, 0L) + _place AS {output_col}"]
    for column in previous:
        local[f"_lag_{column}"] = F.lag(column).over(blocks.inside)
        summary[f"_last_{column}"] = F.max_by(column, F.struct(*order))
        carried[f"_entry_{column}"] = F.last(f"_last_{column}").over(blocks.earlier)
        exprs.append(
            f"if(_place = 1, _entry_{column}, _lag_{column}) AS previous_{column}"
        )
    return blocks.scan(df, local, summary, carried).selectExpr(*df.columns, *exprs)


def exact_medians(
    df: DataFrame, keys: Sequence[str], **measures: Column | str
) -> DataFrame:
    """Return the exact median of each named measure, one row per group with a non-null value.

    Nulls are ignored, and an even count gives the mean of the two middle values. Spark's built-in
    ``median`` keeps all distinct values of a group in one task's memory; this counts each value,
    sorts across tasks and selects the values where the cumulative count crosses half the total.
    """
    values = F.array(*measures.values()).cast("array<double>")
    value_counts = (
        df.select(*keys, F.posexplode(values).alias("_measure", "_value"))
        .filter("_value IS NOT NULL")
        .groupBy(*keys, "_measure", "_value")
        .agg(F.count("*").alias("_count"))
    )
    blocks = SortedBlocks([*keys, "_measure"], ["_value"])
    cumulative = blocks.scan(
        value_counts,
        local={
            "_running": F.sum("_count").over(blocks.so_far),
            "_in_block": F.sum("_count").over(blocks.inside.rowsBetween(_FIRST, _LAST)),
        },
        summary={"_rows": F.sum("_count")},
        carried={
            "_before": F.sum("_rows").over(blocks.earlier),
            "_in_group": F.sum("_rows").over(blocks.every),
        },
    ).selectExpr(
        "*",
        "coalesce(_before, 0) + _running AS _reached",
        "coalesce(_in_group, _in_block) AS _total",
    )
    middle_rows = cumulative.filter(
        "2 * _reached >= _total AND 2 * (_reached - _count) <= _total"
    )
    return middle_rows.groupBy(*keys).agg(
        *(
            F.expr(f"avg(_value) FILTER (WHERE _measure = {index}) AS {name}")
            for index, name in enumerate(measures)
        )
    )
