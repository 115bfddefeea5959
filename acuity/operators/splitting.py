"""Clean a labelled table and divide it into exact-size splits stratified by triage level."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from acuity.errors import DataError
from acuity.functions.sql import exprs, is_valid_level
from acuity.levels import LEVELS
from acuity.operators.corpus import with_text_key
from acuity.operators.sampling import shuffle
from acuity.settings import SplitSettings

# Row count per level.
LevelCounts = dict[str, int]


def clean_and_deduplicate(
    labeled: DataFrame, order_col: str | None = "row_id"
) -> DataFrame:
    """Drop rows without a text or a valid level, then deduplicate by stripped text, adding `text_key`.

    The first row by `order_col` is kept. Without an order column, conflicting levels cannot be resolved, so the text
    gets a null level. Duplicates with the same level are tie-broken on their other columns for determinism.
    """
    tiebreak_cols = [
        f"`{column}`"
        for column in labeled.columns
        if column not in ("medical_abstract", "text_key")
    ]
    sort_key = order_col or f"struct({', '.join(tiebreak_cols)})"
    agg_exprs = {
        column: f"min_by(`{column}`, {sort_key})"
        for column in labeled.columns
        if column != "text_key"
    }
    if order_col is None:
        agg_exprs["triage_level"] = (
            "if(min(triage_level) = max(triage_level), min(triage_level), NULL)"
        )
    valid_df = with_text_key(labeled.where(is_valid_level("triage_level"))).where(
        "medical_abstract != ''"
    )
    return valid_df.groupBy("text_key").agg(
        *exprs(*(f"{expr} AS `{column}`" for column, expr in agg_exprs.items()))
    )


def count_levels(df: DataFrame) -> LevelCounts:
    counts = df.selectExpr(
        *(f"count_if(triage_level = '{level}')" for level in LEVELS)
    ).first()
    return dict(zip(LEVELS, counts))


def allocate_proportionally(n_rows: int, counts: LevelCounts) -> LevelCounts:
    """Allocate `n_rows` in proportion to `counts` by the largest remainder method, breaking ties by level name."""
    total = max(sum(counts.values()), 1)
    allocation = {level: n_rows * count // total for level, count in counts.items()}
    by_remainder = sorted(
        counts, key=lambda level: (-(n_rows * counts[level] % total), level)
    )
    for level in by_remainder[: n_rows - sum(allocation.values())]:
        allocation[level] += 1
    return allocation


def compute_holdout_counts(
    counts: LevelCounts, fraction: Fraction
) -> tuple[LevelCounts, LevelCounts]:
    """Return the retained and held-out counts per level when `fraction` of all rows (rounded up) is held out."""
    total = sum(counts.values())
    retained = allocate_proportionally(total - math.ceil(fraction * total), counts)
    return retained, {level: counts[level] - retained[level] for level in counts}


def compute_split_quotas(
    counts: LevelCounts, settings: SplitSettings
) -> dict[str, LevelCounts]:
    """Compute row counts per split and level. Fractions are exact decimals, so 30% of 10 rows is 3 and never 4."""
    validation_fraction = Fraction(str(settings.validation))
    test_fraction = Fraction(str(settings.test))
    train, holdout = compute_holdout_counts(counts, validation_fraction + test_fraction)
    singleton_levels = [
        level for level in counts if 1 in (counts[level], holdout[level])
    ]
    if singleton_levels:
        raise DataError(
            f"these levels have too few rows to be divided among the splits: {singleton_levels}"
        )
    validation, test = compute_holdout_counts(
        holdout, test_fraction / (validation_fraction + test_fraction)
    )
    return {"train": train, "validation": validation, "test": test}


def assign_splits(
    df: DataFrame, key: str, quotas: Mapping[str, LevelCounts], seed: int
) -> DataFrame:
    """Randomly assign each row a `split` according to the per-level quotas, and a 0-based `row_no` within it.

    Rows are shuffled once, within their level. `row_no` is derived arithmetically from that rank and interleaves
    the levels evenly, so any prefix of a split is a stratified random sample of it.
    """
    when_clauses = []
    for level in LEVELS:
        end_offsets = accumulate(quota[level] for quota in quotas.values())
        for (split, quota), end in zip(quotas.items(), end_offsets):
            if quota[level]:
                position = _interleaved_position_sql(
                    f"(row_no - {end - quota[level]}L)", level, quota
                )
                when_clauses.append(
                    f"WHEN triage_level = '{level}' AND row_no < {end}L THEN ('{split}', {position})"
                )
    if not when_clauses:
        raise DataError("there are no rows to divide")
    return (
        shuffle(df, key, seed, ["triage_level"])
        .selectExpr("* EXCEPT (row_no)", f"CASE {' '.join(when_clauses)} END AS seat")
        .selectExpr("* EXCEPT (seat)", "seat.col1 AS split", "seat.col2 AS row_no")
    )


def _interleaved_position_sql(index: str, level: str, quota: LevelCounts) -> str:
    """Build SQL for a row's position when the i-th of a level's n rows sorts at (2i + 1) / 2n, ties by level name.

    The position is the number of preceding rows, summed over all levels. The products use decimals because they
    overflow 64 bits on large tables.
    """
    preceding_counts = (
        f"((CAST(2 * {index} + 1 AS decimal(18)) * {n} - {int(other_level >= level)}) div {quota[level]} + 1) div 2"
        for other_level, n in quota.items()
        if n
    )
    return " + ".join(preceding_counts)
