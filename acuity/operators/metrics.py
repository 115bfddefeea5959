"""Classification metrics.

Predictions are aggregated once into a 3 x 3 confusion `matrix` per group. Every metric is derived from that matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from acuity.functions.sql import (
    LEVEL_ARRAY,
    array,
    exprs,
    inline_rows,
    is_valid_level,
    literal,
    ratio_or_zero,
    struct,
)
from acuity.levels import EVALUATION_SPLITS, LEVELS, NORMAL, URGENT
from acuity.operators.inspection import EXPLODE_CONDITION_NAMES

HEADLINE_METRICS = (
    "accuracy",
    "balanced_accuracy",
    "macro_precision",
    "macro_recall",
    "macro_f1",
)

# Reports round the headline metrics to this many decimal places, and the release gate uses the same precision.
HEADLINE_DECIMALS = 4

# Maps each per-class metric to its key in a JSON report.
REPORT_KEYS = {
    "precision_score": "precision",
    "recall_score": "recall",
    "f1_score": "f1-score",
}


def confusion_matrices(
    predictions: DataFrame, by: Sequence[str], truth: str = "true_level"
) -> DataFrame:
    """Compute `matrix[true level][predicted level]` per group, excluding rows where either level is invalid."""
    matrix = array(
        array(
            f"count_if({truth} = '{actual}' AND predicted_level = '{predicted}')"
            for predicted in LEVELS
        )
        for actual in LEVELS
    )
    return predictions.groupBy(*by).agg(*exprs(f"{matrix} AS matrix"))


def logged_confusion_matrices(
    log: DataFrame, by: Sequence[str], backend: str = "native"
) -> DataFrame:
    """Compute `confusion_matrices` for one backend of a prediction log, omitting groups with no valid rows."""
    predicate = f"backend = {literal(backend)} AND {is_valid_level('true_level')} AND {is_valid_level('predicted_level')}"
    return confusion_matrices(log.where(predicate), by)


def confusion_cells(matrices: DataFrame) -> DataFrame:
    """Explode each confusion matrix into nine rows, one per cell."""
    cells = (
        {
            "true_level": literal(actual),
            "predicted_level": literal(predicted),
            "n_rows": f"matrix[{i}][{j}]",
        }
        for (i, actual), (j, predicted) in product(enumerate(LEVELS), repeat=2)
    )
    return matrices.selectExpr("* EXCEPT (matrix)", inline_rows(cells))


def with_metrics(matrices: DataFrame) -> DataFrame:
    """Add `n_samples`, the headline metrics, `urgent_recall` and `per_class`. Division by zero gives 0.

    The averages cover different sets of levels. Balanced accuracy uses those in the ground truth, the headline macro
    metrics use those in the ground truth or predictions, and the `macro avg` entry of `per_class` uses all three.
    """
    is_observed = "int(item.support + item.predicted > 0)"
    class_entry = struct(
        {field: f"item.{field}" for field in ("class_name", *REPORT_KEYS, "support")}
    )
    averages = array(
        struct(
            {
                "class_name": literal(name),
                **{x: _weighted_mean_sql(x, weight) for x in REPORT_KEYS},
                "support": "n_samples",
            }
        )
        for name, weight in (("macro avg", "1"), ("weighted avg", "item.support"))
    )
    return _with_level_metrics(matrices).selectExpr(
        "* EXCEPT (levels)",
        f"{ratio_or_zero(_array_sum_sql('levels', 'item.hits'), 'n_samples')} AS accuracy",
        f"{_weighted_mean_sql('recall_score', 'int(item.support > 0)')} AS balanced_accuracy",
        f"{_weighted_mean_sql('precision_score', is_observed)} AS macro_precision",
        f"{_weighted_mean_sql('recall_score', is_observed)} AS macro_recall",
        f"{_weighted_mean_sql('f1_score', is_observed)} AS macro_f1",
        f"levels[{LEVELS.index(URGENT)}].recall_score AS urgent_recall",
        f"concat(transform(levels, item -> {class_entry}), {averages}) AS per_class",
    )


def pivot_metrics_by_split(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and headline metric, with a value column for each evaluation split."""
    split_values = (
        f"max(value) FILTER (WHERE split = '{split}') AS {split}_value"
        for split in EVALUATION_SPLITS
    )
    return (
        metrics.unpivot([*by, "split"], list(HEADLINE_METRICS), "metric", "value")
        .groupBy(*by, "metric")
        .agg(*exprs(*split_values))
    )


def agreement_by_condition(scored: DataFrame) -> DataFrame:
    """Compute agreement with the stored level, urgent recall and urgent-as-normal errors per original condition."""
    is_urgent = f"triage_level = '{URGENT}'"
    true_positives = f"count_if({is_urgent} AND predicted_level = '{URGENT}')"
    return (
        scored.selectExpr(EXPLODE_CONDITION_NAMES, "triage_level", "predicted_level")
        .groupBy("condition_name")
        .agg(
            *exprs(
                "count(*) AS n_texts",
                "count_if(predicted_level = triage_level) / count(*) AS agreement",
                f"count_if({is_urgent}) AS n_urgent",
                f"{ratio_or_zero(true_positives, f'count_if({is_urgent})')} AS urgent_recall",
                f"count_if({is_urgent} AND predicted_level = '{NORMAL}') AS n_urgent_as_normal",
            )
        )
    )


def _with_level_metrics(matrices: DataFrame) -> DataFrame:
    """Add `n_samples` and a `levels` array of per-level counts and metrics."""
    level_counts = struct(
        {
            "hits": "counts[i]",
            "support": _array_sum_sql("counts", "item"),
            "predicted": _array_sum_sql("matrix", "item[i]"),
        }
    )
    level_metrics = {
        "class_name": f"{LEVEL_ARRAY}[i]",
        "precision_score": ratio_or_zero("tally.hits", "tally.predicted"),
        "recall_score": ratio_or_zero("tally.hits", "tally.support"),
        "f1_score": ratio_or_zero("2 * tally.hits", "tally.support + tally.predicted"),
        **{field: f"tally.{field}" for field in ("hits", "support", "predicted")},
    }
    return matrices.selectExpr(
        "*",
        f"transform(transform(matrix, (counts, i) -> {level_counts}), (tally, i) -> {struct(level_metrics)}) AS levels",
        f"{_array_sum_sql('flatten(matrix)', 'item')} AS n_samples",
    )


def _array_sum_sql(array_expr: str, term: str, zero: str = "0L") -> str:
    """Build SQL that sums `term` over an array. `term` refers to the current element as `item`."""
    return f"aggregate({array_expr}, {zero}, (total, item) -> total + {term})"


def _weighted_mean_sql(metric: str, weight: str) -> str:
    return ratio_or_zero(
        _array_sum_sql("levels", f"item.{metric} * {weight}", "0D"),
        _array_sum_sql("levels", weight),
    )
