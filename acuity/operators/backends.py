"""Response validation, agreement metrics and latency statistics for scoring backends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from acuity.functions.sql import (
    array,
    exprs,
    is_valid_level,
    level_index,
    literal,
    is_in,
    struct,
)
from acuity.levels import LEVELS, PROBABILITY_COLUMNS, LEVEL_SUFFIXES
from acuity.operators.statistics import describe

SUM_TOLERANCE = 1e-6

_TOTAL_PROBABILITY = "aggregate(probabilities.probability, 0D, (total, p) -> total + p)"

# Conditions that a valid response must satisfy, keyed by violation name. Null and NaN fail every rule.
RESPONSE_RULES = {
    "bad_level": is_valid_level("predicted_level"),
    "bad_classes": " AND ".join(
        [
            f"size(probabilities) = {len(LEVELS)}",
            *(f"array_contains(probabilities.label, '{x}')" for x in LEVELS),
        ]
    ),
    "bad_sum": f"abs({_TOTAL_PROBABILITY} - 1) <= {literal(SUM_TOLERANCE)}",
}

# A model prediction is valid if its probabilities sum to 1, which also rules out null and non-finite values.
IS_VALID_PREDICTION = (
    f"(abs({' + '.join(PROBABILITY_COLUMNS)} - 1) <= {literal(SUM_TOLERANCE)}) IS TRUE"
)


def audit_predictions(
    scored_df: DataFrame, group_cols: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """For each group, count all predictions, valid ones and valid ones per level, and compute any `extra_aggs`."""
    level_counts = (
        f"count_if({IS_VALID_PREDICTION} AND predicted_level = '{level}') AS n_{suffix}"
        for level, suffix in LEVEL_SUFFIXES.items()
    )
    return scored_df.groupBy(*group_cols).agg(
        *exprs(
            "count(*) AS n_rows",
            f"count_if({IS_VALID_PREDICTION}) AS n_sound",
            *level_counts,
            *extra_aggs,
        )
    )


def audit_responses(log_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """For each group, count all responses, those that violate each rule, and those that are valid."""
    violations_df = log_df.selectExpr(
        *group_cols,
        *(f"({rule}) IS NOT TRUE AS {name}" for name, rule in RESPONSE_RULES.items()),
    )
    return violations_df.groupBy(*group_cols).agg(
        *exprs(
            "count(*) AS n_rows",
            *(f"count_if({name}) AS n_{name}" for name in RESPONSE_RULES),
            f"count_if(NOT ({' OR '.join(RESPONSE_RULES)})) AS n_sound",
        )
    )


def pair_backend_predictions(
    log_df: DataFrame, main_backend: str = "native", other_backend: str = "portable"
) -> DataFrame:
    """Pair the valid predictions of two backends by model and text, in the schema `summarize_agreement` expects."""
    valid_df = log_df.where(
        " AND ".join(
            [is_in("backend", [main_backend, other_backend]), *RESPONSE_RULES.values()]
        )
    )
    level_probs = [
        f"probabilities.probability[array_position(probabilities.label, '{level}') - 1]"
        for level in LEVELS
    ]

    def build_prediction_expr(backend: str) -> str:
        """Build the aggregate expression for a backend's prediction.

        A backend has at most one row per text. Aggregating only numeric values avoids a sort-based aggregation.
        """
        backend_filter = f"FILTER (WHERE backend = {literal(backend)})"
        level = f"max({level_index('predicted_level')}) {backend_filter}"
        return struct(
            {
                "level": level,
                "probabilities": array(
                    f"max({p}) {backend_filter}" for p in level_probs
                ),
            }
        )

    return (
        valid_df.groupBy("model", "text_id")
        .agg(
            *exprs(
                f"{build_prediction_expr(main_backend)} AS main",
                f"{build_prediction_expr(other_backend)} AS other",
            )
        )
        .where("main.level IS NOT NULL AND other.level IS NOT NULL")
    )


def summarize_agreement(
    pairs_df: DataFrame, group_cols: Sequence[str], overall: bool = False
) -> DataFrame:
    """Summarize how often paired predictions disagree, and the margins where they do.

    The `main` and `other` columns each hold a `level` and three `probabilities` in the same order. The margin is the
    difference between the two highest probabilities in `main`. `overall` adds the maximum probability difference
    across all rows, which reveals drift that has not yet changed a predicted level.
    """
    mismatch_filter = "FILTER (WHERE main.level != other.level)"
    margin = "array_max(main.probabilities) - sort_array(main.probabilities, false)[1]"
    deltas = ", ".join(
        f"abs(main.probabilities[{i}] - other.probabilities[{i}])"
        for i in range(len(LEVELS))
    )
    return pairs_df.groupBy(*group_cols).agg(
        *exprs(
            "count(*) AS n_pairs",
            f"count(*) {mismatch_filter} AS n_disagreements",
            f"1 - try_divide(count(*) {mismatch_filter}, count(*)) AS agreement",
            f"avg({margin}) {mismatch_filter} AS margin_mean",
            f"max({margin}) {mismatch_filter} AS margin_max",
            f"max(greatest({deltas})) {mismatch_filter} AS max_probability_delta",
            *([f"max(greatest({deltas})) AS max_delta_overall"] if overall else []),
        )
    )


def summarize_latency(log_df: DataFrame, baseline: str = "native") -> DataFrame:
    """Compute exact latency statistics per model and backend, with the speedup over the model's `baseline` backend."""
    baseline_mean = f"max(if(backend = {literal(baseline)}, mean_value, NULL)) OVER (PARTITION BY model)"
    return describe(
        log_df, ["model", "backend"], "latency_ms", {"median_ms": 0.5, "p95_ms": 0.95}
    ).selectExpr(
        "model",
        "backend",
        "n_rows AS n_calls",
        "mean_value AS mean_ms",
        "median_ms",
        "p95_ms",
        "min_value AS min_ms",
        "max_value AS max_ms",
        f"try_divide({baseline_mean}, mean_value) AS speedup",
    )
