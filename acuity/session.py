"""SparkSession factory for the CLI. The library itself works with any session it is given."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Return each shard's weights directly in the task result, bypassing the block manager.
    "spark.task.maxDirectResultSize": "4m",
}

LOCAL_DEFAULTS = {
    # Compressed text is expensive to process per byte, so files of a few megabytes are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Jobs run many short queries, so use small pages for faster task startup and reuse generated code across queries.
    "spark.buffer.pageSize": "4m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for the cluster configured by `spark-submit`, or in local mode if `local_cores` is set."""
    config = dict(DEFAULTS)
    if local_cores is not None:
        config |= LOCAL_DEFAULTS
        config |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    return (
        SparkSession.builder.appName("acuity")
        .config(map=config | dict(overrides or {}))
        .getOrCreate()
    )
