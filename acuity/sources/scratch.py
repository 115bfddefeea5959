"""Scratch folders shared by all executors, under the cluster's `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from acuity.sources.files import resolve_hadoop_path
from acuity.sources.tables import write_table


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="acuity-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is kept until the application exits, for results that are read lazily."""
    folder = f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back, to avoid recomputation when a plan reuses it."""
    return write_table(df, create_scratch_dir(df.sparkSession, purpose) + "/rows")


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new, empty folder for intermediate tables and delete it when the context exits."""
    folder = create_scratch_dir(spark, purpose)
    try:
        yield folder
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)
