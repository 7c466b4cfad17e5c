"""Maintain the crawler's text files of successful, failed and valid user agents."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.operators.fetches import get_latest_agent_outcomes
from lotwatch.scaling.concurrency import run_concurrently
from lotwatch.scaling.ordering import add_row_numbers
from lotwatch.scaling.workspace import checkpoint
from lotwatch.sources.line_sets import read_line_set, write_line_set


def _read_lists(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Snapshot each entry's ``list_name`` and ``agent`` so later file changes have no effect."""
    entries = (
        read_line_set(spark, path)
        .select(F.lit(name), "value")
        .toDF("list_name", "agent")
        for name, path in paths.items()
    )
    return checkpoint(reduce(DataFrame.union, entries))


def _compare_lists(before: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Return the current entries with their ``position`` and whether each ``was_listed`` before."""
    previous = before.withColumn("was_listed", F.lit(True))
    after = _read_lists(before.sparkSession, paths).join(
        previous, ["list_name", "agent"], "left"
    )
    return add_row_numbers(after, ["list_name"], ["agent"], "position").selectExpr(
        "list_name", "agent", "position", "was_listed IS NOT NULL AS was_listed"
    )


def refresh_valid_agents(
    spark: SparkSession, successful_path: str, failed_path: str, valid_path: str
) -> DataFrame:
    """Overwrite the valid list with agents that succeeded and never failed, unless there are none.

    Returns the resulting list: each ``agent``, its ``position``, and whether it ``was_valid``
    before the refresh.
    """
    paths = {"valid": valid_path}
    before = _read_lists(spark, paths)
    failed = read_line_set(spark, failed_path)
    write_line_set(read_line_set(spark, successful_path).subtract(failed), valid_path)
    return _compare_lists(before, paths).selectExpr(
        "agent", "position", "was_listed AS was_valid"
    )


def maintain_agent_lists(
    fetch_log: DataFrame, successful_path: str, failed_path: str, valid_path: str
) -> DataFrame:
    """Update all three lists from a fetch log and return the resulting entries.

    An agent's latest attempt adds it to either the successful or the failed list and removes it
    from the other. Agents without attempts are unchanged, and those containing line breaks are
    ignored. The valid list is derived as in ``refresh_valid_agents``. The update is idempotent,
    even if a previous run was interrupted between file writes.
    """
    spark = fetch_log.sparkSession
    paths = dict(successful=successful_path, failed=failed_path, valid=valid_path)
    before = _read_lists(spark, paths)
    memberships = before.groupBy("agent").agg(F.collect_set("list_name").alias("lists"))
    outcomes = get_latest_agent_outcomes(fetch_log).filter(
        ~F.col("agent").rlike(r"[\r\n]")
    )
    agent_statuses = checkpoint(
        memberships.join(outcomes, "agent", "full").selectExpr(
            "agent",
            "coalesce(succeeded, array_contains(lists, 'successful')) AS successful",
            "coalesce(NOT succeeded, array_contains(lists, 'failed')) AS failed",
        )
    )

    def write_list(name: str, condition: str) -> None:
        agents = agent_statuses.filter(condition).select("agent")
        write_line_set(agents, paths[name], even_if_empty=name != "valid")

    run_concurrently(
        spark,
        lambda: write_list("successful", "successful"),
        lambda: write_list("failed", "failed"),
        lambda: write_list("valid", "successful AND NOT failed"),
    )
    return _compare_lists(before, paths)
