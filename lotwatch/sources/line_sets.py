"""Read and write sets of labels stored as UTF-8 text, one label per line."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.text import strip
from lotwatch.scaling.workspace import new_scratch_dir
from lotwatch.sources import files
from lotwatch.sources.tables import STRING, Table

LINES = Table("lines", dict(value=STRING))

# Fully written output is staged under this suffix until it is renamed to the target path.
_STAGING_SUFFIX = ".next"


def read_line_set(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct, stripped, non-blank lines at ``path`` into a ``value`` column.

    ``path`` is a text file or a directory of text files. If it is missing, fall back to any staged
    output left by an interrupted writer. If neither exists, return an empty DataFrame.
    """
    for candidate_path in (path, path.rstrip("/") + _STAGING_SUFFIX):
        if files.exists(spark, candidate_path):
            lines_df = spark.read.text(candidate_path).select(
                strip("value").alias("value")
            )
            return lines_df.filter("value <> ''").distinct()
    return LINES.empty(spark)


def write_line_set(df: DataFrame, path: str, even_if_empty: bool = False) -> bool:
    """Write a single column's distinct values in code point order; return True if written.

    Empty input is skipped unless ``even_if_empty`` is set. The output is a single file if ``path``
    is an existing file or a new path ending in ``.txt``. Otherwise it is a directory of part files
    that are globally sorted when read in filename order. Output is staged next to ``path`` and
    then renamed into place. Existing data is backed up as ``<path>.previous-<id>``.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    lines_df = df.toDF("value").dropna()
    if not even_if_empty and lines_df.isEmpty():
        return False
    existing_paths = [
        p for p in (path, path + _STAGING_SUFFIX) if files.exists(spark, p)
    ]
    is_single_file = (
        files.is_file(spark, existing_paths[0])
        if existing_paths
        else path.endswith(".txt")
    )
    pending_path = f"{path}.pending-{uuid.uuid4().hex}"
    parts_dir = new_scratch_dir(spark, "lines") if is_single_file else pending_path
    lines_df.distinct().orderBy("value").write.text(parts_dir)
    if is_single_file:
        files.concatenate(
            spark, files.matches(spark, parts_dir, "part-*"), pending_path
        )
    if files.exists(spark, path + _STAGING_SUFFIX):
        _promote_staged(spark, path)
    files.rename(spark, pending_path, path + _STAGING_SUFFIX)
    _promote_staged(spark, path)
    return True


def _promote_staged(spark: SparkSession, path: str) -> None:
    if files.exists(spark, path):
        files.rename(spark, path, f"{path}.previous-{uuid.uuid4().hex[:12]}")
    files.rename(spark, path + _STAGING_SUFFIX, path)
