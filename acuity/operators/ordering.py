"""Distributed ranks and running totals that avoid sending a whole table or group through a single task.

A window partitioned by level would run on three tasks, and an unpartitioned window on just one. Instead, the
sort order is split into many consecutive ranges. Each range is sorted independently, and a small table of range
totals provides its starting offset.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from acuity.functions.sql import array, exprs, literal, is_in
from acuity.operators.frames import get_parallelism

# Several ranges per task balance task sizes, and many samples per range balance range sizes.
RANGES_PER_TASK = 8
MAX_RANGE_BITS = 16
SAMPLES_PER_RANGE = 64
MAX_SAMPLE_SIZE = 500_000

# Maximum number of keys in the `top_k_late_materialized` filter. Above this, it falls back to a single pass.
MAX_SHORTLIST = 10_000


def compute_range_bits(rows: DataFrame) -> int:
    """Return log2 of the number of ranges to split the sort order into."""
    return min(
        (RANGES_PER_TASK * get_parallelism(rows.sparkSession) - 1).bit_length(),
        MAX_RANGE_BITS,
    )


def hash_ranges(rows: DataFrame, hash_col: str) -> Column:
    """Derive a range ID from the leading bits of a uniform 64-bit hash."""
    return expr(f"shiftright({hash_col}, {64 - compute_range_bits(rows)})")


def sampled_ranges(rows: DataFrame, order_by: Sequence[str]) -> Column:
    """Assign IDs of roughly equal-sized ranges in ascending `order_by` order, using a sample of bounded size.

    The boundaries are embedded in the plan as literals, so a retried task assigns each row to the same range.
    They affect only load balancing, never the result.
    """
    bits = compute_range_bits(rows)
    sample_size = min(SAMPLES_PER_RANGE << bits, MAX_SAMPLE_SIZE)
    sort_key = f"struct({', '.join(order_by)})"
    keys = rows.selectExpr(f"{sort_key} AS key")
    sample = keys.sample(
        fraction=min(1.0, sample_size / max(keys.count(), 1)), seed=0
    ).limit(2 * sample_size)
    quantiles = f"transform(sequence(0L, {(1 << bits) - 1}), i -> get(keys, int(i * size(keys) div {1 << bits})))"
    boundaries_json = (
        sample.selectExpr("sort_array(collect_list(key)) AS keys")
        .selectExpr(f"to_json({quantiles})")
        .first()[0]
    )
    boundaries = f"from_json({literal(boundaries_json)}, 'array<{keys.dtypes[0][1]}>')"
    step_sizes = array(str(1 << bit) for bit in reversed(range(bits)))
    binary_search = f"(found, step) -> if(get({boundaries}, found + step) <= {sort_key}, found + step, found)"
    return expr(f"aggregate({step_sizes}, 0, {binary_search})")


def with_cumulative_weight(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    range_id: Column,
    weight: str = "1L",
    group_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add `before`, the total `weight` of the preceding rows in the group. By default, this is the 0-based position.

    `order_by` must have no ties within a group, and `range_id` must be non-decreasing in that order.
    Each entry in `group_sums` adds a column with the sum of an expression over the row's whole group.
    """
    group_sums = group_sums or {}
    sliced = rows.withColumn("slice", struct(*by, range_id.alias("range")))
    partition_by = (
        f"PARTITION BY {', '.join(f'slice.{column}' for column in by)}" if by else ""
    )
    offsets = (
        sliced.groupBy("slice")
        .agg(
            *exprs(
                f"sum({weight}) AS size",
                *(f"sum({term}) AS {name}" for name, term in group_sums.items()),
            )
        )
        .selectExpr(
            "slice",
            f"sum(size) OVER ({partition_by} ORDER BY slice.range) - size AS slice_start",
            *(f"sum({name}) OVER ({partition_by}) AS {name}" for name in group_sums),
        )
    )
    running_total = f"sum({weight}) OVER (PARTITION BY slice ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    # The window already requires a shuffle by slice, so the join reuses that shuffle instead of broadcasting.
    return sliced.join(offsets.hint("shuffle_hash"), "slice").selectExpr(
        "* EXCEPT (slice, slice_start)",
        f"slice_start + {running_total} - {weight} AS before",
    )


def top_k_per_group(
    rows: DataFrame, order_by: Sequence[str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows of each group in ascending `order_by` order, with a 1-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so a large group costs no more than a small one.
    """
    if not by:
        rows = rows.orderBy(*exprs(*order_by)).limit(k)
    partition_by = f"PARTITION BY {', '.join(by)}" if by else ""
    ranked = rows.selectExpr(
        f"row_number() OVER ({partition_by} ORDER BY {', '.join(order_by)}) AS place",
        "*",
    )
    return ranked.where(f"place <= {k}") if by else ranked


def top_k_late_materialized(
    rows: DataFrame, key: str, select_top_k: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a top-k selection in two passes to avoid sorting or shuffling the texts of unselected rows.

    The first pass finds each selected row's unique `key` from the ranking columns alone. The second repeats the
    selection on just those rows, using a filter that Spark pushes down to the scan.
    """
    top_keys = (
        select_top_k(rows)
        .select(key)
        .limit(MAX_SHORTLIST + 1)
        .toArrow()[key]
        .to_pylist()
    )
    return select_top_k(
        rows.where(is_in(key, top_keys)) if len(top_keys) <= MAX_SHORTLIST else rows
    )
