"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lotwatch.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes
    when the program ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="lotwatch-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return files.join(get_shared_dir(spark), f"lotwatch-{purpose}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def written_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and read it back, so the planner sees its actual size.

    A checkpoint inherits the size estimate of its plan. In iterative joins these estimates
    multiply until they are large enough to stall the planner.
    """
    path = new_scratch_dir(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
