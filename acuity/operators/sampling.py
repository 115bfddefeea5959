"""Deterministic shuffling and sampling.

Each row's random value is a hash of its key and the seed. Unlike `rand`, it is stable across partitioning, input
order and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from acuity.operators.ordering import (
    top_k_per_group,
    hash_ranges,
    top_k_late_materialized,
    with_cumulative_weight,
)

# Spark pushes a window rank limit below the shuffle only up to this many rows per group.
MAX_TOP_K = 1000


def draw(key: str, seed: int) -> str:
    """Return a SQL expression for a uniform 64-bit hash that depends only on the key and the seed."""
    return f"xxhash64({seed}L, {key})"


def shuffle(df: DataFrame, key: str, seed: int, by: Sequence[str] = ()) -> DataFrame:
    """Add `row_no`, each row's 0-based position in a random order of its group. `key` must be unique per group."""
    hashed = df.selectExpr("*", f"{draw(key, seed)} AS draw")
    numbered = with_cumulative_weight(
        hashed, by, ["draw", key], hash_ranges(hashed, "draw")
    )
    return numbered.selectExpr("* EXCEPT (draw, before)", "before AS row_no")


def sample(
    df: DataFrame,
    key: str,
    size: int,
    seed: int,
    by: Sequence[str] = (),
    stored_key: bool = True,
) -> DataFrame:
    """Sample exactly `size` rows per group, or all if fewer. Returns the first rows of `shuffle`, with `row_no`.

    Late materialization is used only if `stored_key` is true, since a scan cannot skip data by a computed key.
    """
    if size > MAX_TOP_K:
        return shuffle(df, key, seed, by).where(f"row_no < {size}")

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_k_per_group(candidates, [draw(key, seed), key], size, by)

    sampled = (
        top_k_late_materialized(df, key, select_top_k)
        if stored_key
        else select_top_k(df)
    )
    return sampled.selectExpr("* EXCEPT (place)", "place - 1L AS row_no")
