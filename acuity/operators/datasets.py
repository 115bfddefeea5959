"""Data quality checks and profiling for the training and evaluation datasets."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from acuity.errors import DataError
from acuity.functions.sql import (
    array,
    exprs,
    inline_rows,
    is_valid_level,
    literal,
    is_in,
)
from acuity.functions.text import fingerprint, is_blank
from acuity.levels import LEVELS, SPLITS
from acuity.operators.corpus import union_tagged
from acuity.operators.frames import create_literal_df, union_all, fill_missing_groups
from acuity.operators.splitting import LevelCounts

REQUIRED_COLUMNS = ("medical_abstract", "triage_level")
CHECKS = ("columns_present", "not_empty", "no_nulls", "levels_valid")


def group_by_split(
    df: DataFrame, split_names: Sequence[str] = SPLITS
) -> dict[str, DataFrame]:
    """Return one DataFrame per split, keyed by split name."""
    return {name: filter_splits(df, [name]) for name in split_names}


def filter_splits(df: DataFrame, split_names: Sequence[str]) -> DataFrame:
    """Return the rows that belong to any of the given splits."""
    return df.where(is_in("split", split_names))


def check_datasets(
    datasets: Mapping[str, DataFrame], for_training: Collection[str] = ()
) -> DataFrame:
    """Return one row per dataset and check, with the violation count and a flag for the dataset's first failure.

    Datasets listed in `for_training` must contain every level. Evaluation datasets only need their levels to be valid.
    """
    return (
        _count_violations(datasets, for_training)
        .selectExpr(
            "dataset",
            "violations",
            "posexplode(violations) AS (position, n_violations)",
        )
        .selectExpr(
            "dataset",
            f"{array(map(literal, CHECKS))}[position] AS check_name",
            "n_violations",
            "n_violations = 0 AS passed",
            "n_violations > 0 AND forall(slice(violations, 1, position), n -> n = 0) AS first_failure",
        )
    )


def validate_datasets(
    datasets: Mapping[str, DataFrame], for_training: Collection[str] = ()
) -> dict[str, LevelCounts]:
    """Return each dataset's row counts per level, or raise `DataError` on the first `check_datasets` failure."""
    results = {
        row.dataset: row for row in _count_violations(datasets, for_training).collect()
    }
    for name in datasets:
        for check, n_violations in zip(CHECKS, results[name].violations):
            if n_violations:
                raise DataError(
                    f"the {name} dataset fails the check {check} with {n_violations} violation(s)"
                )
    return {name: dict(zip(LEVELS, results[name].level_counts)) for name in datasets}


def profile_datasets(df: DataFrame, dataset_names: Sequence[str]) -> DataFrame:
    """Count rows, blank texts, null levels, distinct texts and levels (as stored), and duplicates per `dataset`."""
    text_counts_df = df.groupBy(
        "dataset", fingerprint("medical_abstract").alias("text_key")
    ).agg(
        count_if(is_blank("medical_abstract")).alias("n_blank"), F.count("*").alias("n")
    )
    levels_df = df.groupBy("dataset", "triage_level").agg(
        *exprs("count_if(triage_level IS NULL) AS n_null")
    )
    agg_exprs = {
        "n_rows": "sum(n)",
        "n_blank_texts": "sum(n_blank)",
        "n_null_levels": "sum(n_null)",
        "n_distinct_texts": "count(text_key)",
        "n_distinct_levels": "count(triage_level)",
        "n_repeated_texts": "sum(n - 1)",
    }
    profile_df = (
        union_all([text_counts_df, levels_df])
        .groupBy("dataset")
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in agg_exprs.items())))
    )
    return fill_missing_groups(profile_df, "dataset", dataset_names, list(agg_exprs))


def count_levels_by_split(splits_df: DataFrame) -> DataFrame:
    """Return each level's row count in each split, and its share of that split."""

    def build_level_exprs(level: str) -> dict[str, str]:
        count_exprs = {
            split: f"count_if(split = '{split}' AND triage_level = '{level}')"
            for split in SPLITS
        }
        return {
            "triage_level": literal(level),
            **{f"n_{split}": expr for split, expr in count_exprs.items()},
            **{
                f"{split}_share": f"try_divide({expr}, count_if(split = '{split}'))"
                for split, expr in count_exprs.items()
            },
        }

    return splits_df.selectExpr(inline_rows(map(build_level_exprs, LEVELS)))


def count_split_overlap(splits_df: DataFrame) -> DataFrame:
    """Count the distinct texts shared by each pair of splits."""
    pair_exprs = (
        {
            "split_a": literal(a),
            "split_b": literal(b),
            "n_shared": f"count_if(in_{a} AND in_{b})",
        }
        for a, b in combinations(SPLITS, 2)
    )
    return (
        splits_df.groupBy(fingerprint("medical_abstract"))
        .agg(*exprs(*(f"bool_or(split = '{split}') AS in_{split}" for split in SPLITS)))
        .selectExpr(inline_rows(pair_exprs))
        .selectExpr("*", "n_shared = 0 AS passed")
    )


def require_no_leakage(splits_df: DataFrame) -> None:
    """Raise `DataError` if `count_split_overlap` finds a text in more than one split."""
    overlap = count_split_overlap(splits_df).where("NOT passed").first()
    if overlap:
        raise DataError(
            f"{overlap.n_shared} text(s) are in both {overlap.split_a} and {overlap.split_b}"
        )


def balanced_class_weight(level_counts: LevelCounts) -> Column:
    """Return a weight column that gives every observed level the same total weight and sums to the row count."""
    nonzero_counts = {level: count for level, count in level_counts.items() if count}
    total = sum(nonzero_counts.values())
    cases = (
        f"WHEN '{level}' THEN {literal(total / (len(nonzero_counts) * n))}"
        for level, n in nonzero_counts.items()
    )
    return F.expr(
        f"CASE triage_level {' '.join(cases)} END" if nonzero_counts else "double(NULL)"
    )


def _count_violations(
    datasets: Mapping[str, DataFrame], for_training: Collection[str]
) -> DataFrame:
    """Return one row per dataset, with its `violations` counts in `CHECKS` order and its `level_counts`."""
    per_level_df = (
        union_tagged(
            {name: _select_levels_and_null_flags(df) for name, df in datasets.items()},
            "dataset",
        )
        .groupBy("dataset", "level")
        .agg(*exprs("sum(n) AS n", "count_if(has_null) AS n_null"))
    )
    requirements_df = create_literal_df(
        per_level_df.sparkSession,
        "dataset string, n_absent int, needs_all_levels boolean",
        (
            (name, len({*REQUIRED_COLUMNS} - {*df.columns}), name in for_training)
            for name, df in datasets.items()
        ),
    )
    is_valid = is_valid_level("level")
    violation_exprs = (
        "max(n_absent)",
        "int(count(n) = 0)",
        "coalesce(sum(n_null), 0)",
        f"count_if(NOT {is_valid}) + if(bool_or(needs_all_levels), {len(LEVELS)} - count_if({is_valid}), 0)",
    )
    level_count_exprs = (f"sum(if(level = '{level}', n, 0))" for level in LEVELS)
    return (
        union_all([per_level_df, requirements_df])
        .groupBy("dataset")
        .agg(
            *exprs(
                f"{array(violation_exprs)} AS violations",
                f"{array(level_count_exprs)} AS level_counts",
            )
        )
    )


def _select_levels_and_null_flags(df: DataFrame) -> DataFrame:
    """Select each row's `level` and `has_null` flag, with a weight `n` so a row listed twice is counted once.

    Null texts are selected by a separate filter, which Parquet statistics can answer without reading the text column.
    """
    has_level = "triage_level" in df.columns
    level_expr, level_is_null = (
        ("string(triage_level)", "triage_level IS NULL")
        if has_level
        else ("string(NULL)", "false")
    )
    levels_df = df.selectExpr(
        f"{level_expr} AS level", "1 AS n", f"{level_is_null} AS has_null"
    )
    if "medical_abstract" not in df.columns:
        return levels_df
    return levels_df.union(
        df.where(f"medical_abstract IS NULL AND NOT {level_is_null}").selectExpr(
            level_expr, "0", "true"
        )
    )
