"""Shared working folder for checkpoints and intermediate tables.

Jobs cut lineage with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh scratch folder; on a cluster the setting is required, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="homesignal-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for one run's table."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_measurements(df: DataFrame, path: str) -> None:
    """Write a table of sensor values, which hardly repeat: looking for repeated ones takes longer than it saves."""
    df.write.option("parquet.enable.dictionary", "false").parquet(path)


def materialize(df: DataFrame, name: str, write: Callable[[DataFrame, str], None] = lambda df, path: df.write.parquet(path)) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, so that several steps can share it."""
    path = scratch_path(df.sparkSession, name)
    write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
