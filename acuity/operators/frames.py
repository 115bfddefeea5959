"""DataFrame utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from acuity.functions.sql import Scalar, literal
from acuity.sources.files import size_in_bytes

MAX_BROADCAST_FILES = 32
MAX_BROADCAST_BYTES = 16 * 1024**2

# Limit concurrency because each running job holds its own working set on the executors.
MAX_CONCURRENT_JOBS = 4


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Scalar]]
) -> DataFrame:
    """Create a small DataFrame of scalar literals, inlined in the query plan so that producing it needs no tasks."""
    columns = [column.split() for column in schema.split(",")]
    rows = list(rows)
    values_sql = ", ".join(
        f"({', '.join(map(literal, row))})" for row in rows or [[None] * len(columns)]
    )
    select_sql = ", ".join(
        f"CAST(col{i} AS {data_type}) AS {name}"
        for i, (name, data_type) in enumerate(columns, 1)
    )
    return spark.sql(f"SELECT {select_sql} FROM VALUES {values_sql} WHERE {bool(rows)}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned_df = union_all(single_row_dfs)
    return unioned_df.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned_df.columns)
    )


def fill_missing_groups(
    summary: DataFrame, key: str, groups: Iterable[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return one `summary` row for each of `groups`. Missing groups get 0 in `count_cols` and null elsewhere."""
    groups_df = create_literal_df(
        summary.sparkSession, f"{key} string", ((group,) for group in groups)
    )
    return groups_df.join(summary, key, "left").fillna(0, list(count_cols))


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Collect a small, fixed-size summary into a local DataFrame so that reusing it does not recompute it."""
    return summary.sparkSession.createDataFrame(summary.toArrow())


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed table if its input files are small.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    paths = table.inputFiles()
    if not 0 < len(paths) <= MAX_BROADCAST_FILES:
        return table
    total_bytes = sum(size_in_bytes(table.sparkSession, path) for path in paths)
    return broadcast(table) if total_bytes <= MAX_BROADCAST_BYTES else table


def join_results(rows: DataFrame, results_df: DataFrame, key: str) -> DataFrame:
    """Sort-merge join wide `rows` to results that were computed from their unique keys alone.

    If `rows` was just grouped by `key`, its partitioning is reused and only `results_df` is shuffled.
    """
    return rows.join(results_df.hint("merge"), key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the session is configured to use for a large shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently[Item, Result](
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `work` to `items` in a thread pool, so executors stay busy while one item runs driver-side code.

    Results are returned in input order. The Spark jobs inherit the caller's job group and are cancelled with it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each thread needs its own copy of the caller's local properties, where Spark tracks the running query.
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
