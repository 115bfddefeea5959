"""Evaluation, quality gating and scoring backend comparison for saved models. This module never fits a model."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import struct, to_json

from acuity.errors import DataError, ReleaseGateError
from acuity.levels import LEVELS, PROBABILITY_COLUMNS
from acuity.models.classifier import Classifier
from acuity.operators.backends import summarize_agreement
from acuity.operators.datasets import group_by_split, filter_splits, validate_datasets
from acuity.operators.frames import materialize_summary
from acuity.operators.gate import (
    apply_quality_gate,
    find_malformed_reports,
    extract_per_class_metrics,
)
from acuity.operators.metrics import (
    HEADLINE_METRICS,
    HEADLINE_DECIMALS,
    REPORT_KEYS,
    confusion_matrices,
    with_metrics,
)
from acuity.settings import GateSettings
from acuity.sources import files
from acuity.sources.scratch import materialize
from acuity.sources.tables import write_table

GATE_REPORT_KEYS = ("status", "passed", "split", "checks", "failures")


def measure(model: Classifier, df: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Validate the given splits of `df`, score them in one pass, and return one row of metrics per `split`."""
    validate_datasets(group_by_split(df, splits))
    return materialize_summary(
        with_metrics(
            confusion_matrices(
                model.predict(filter_splits(df, splits)),
                ["split"],
                truth="triage_level",
            )
        )
    )


def build_metric_report(model_name: str, metrics: Row) -> dict[str, Any]:
    """Convert one row from `measure` to the nested report that the quality gate reads."""
    per_class = {
        entry.class_name: {
            **{name: entry[metric] for metric, name in REPORT_KEYS.items()},
            "support": entry.support,
        }
        for entry in metrics.per_class
    }
    return {
        "model": model_name,
        "split": metrics.split,
        "n_samples": metrics.n_samples,
        **{name: round(metrics[name], HEADLINE_DECIMALS) for name in HEADLINE_METRICS},
        "per_class": {**per_class, "accuracy": metrics.accuracy},
        "confusion_matrix": metrics.matrix,
        "confusion_matrix_labels": LEVELS,
    }


def metric_report_path(report_dir: str, split: str) -> str:
    return f"{report_dir}/{split}_metrics.json"


def run_evaluation(
    model: Classifier, df: DataFrame, splits: Sequence[str], output_dir: str
) -> DataFrame:
    """Evaluate the model on each split, write a JSON report per split, and return the unrounded metrics."""
    metrics_df = measure(model, df, splits)
    for row in metrics_df.collect():
        files.write_json(
            metrics_df.sparkSession,
            metric_report_path(output_dir, row.split),
            build_metric_report(model.version, row),
        )
    return metrics_df


def write_gate_report(
    spark: SparkSession, metrics_path: str, output_path: str, settings: GateSettings
) -> dict[str, Any]:
    """Apply the quality gate to one metric report, then write and return the result. Raise if the report is invalid."""
    files.require_path(spark, metrics_path, "metric report")
    report_df = spark.read.text(metrics_path, wholetext=True).toDF("report")
    result = (
        apply_quality_gate(report_df, settings)
        .select("reason", to_json(struct(*GATE_REPORT_KEYS)))
        .first()
    )
    reason, gate_json = result or ("not_object", None)
    if reason:
        raise DataError(f"the gate cannot judge {metrics_path}: {reason}")
    gate_report = json.loads(gate_json)
    gate_report.setdefault("checks", {})
    files.write_json(spark, output_path, gate_report)
    return gate_report


def require_approval(gate_report: Mapping[str, Any]) -> None:
    """Raise if the quality gate failed. This is a separate step so that the gate report is always written first."""
    if not gate_report["passed"]:
        raise ReleaseGateError(
            f"the gate rejected the candidate on: {', '.join(gate_report['failures'])}"
        )


def write_gate_reports(
    reports_df: DataFrame, output_path: str, settings: GateSettings
) -> DataFrame:
    """Apply the quality gate to each report, write results for valid reports as JSON Lines, and return all results."""
    results_df = materialize(apply_quality_gate(reports_df, settings), "verdicts")
    results_df.where("reason IS NULL").drop("reason").write.json(output_path)
    return results_df


def load_metric_reports(reports_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Flatten metric reports into per-class metrics, and quarantine reports that are not JSON objects."""
    write_table(find_malformed_reports(reports_df), quarantine_path)
    return extract_per_class_metrics(reports_df)


def compare_backends(
    main_model: Classifier, other_model: Classifier, df: DataFrame, output_path: str
) -> DataFrame:
    """Score every row with both models, write a JSON report of their differences, and return the one-row summary."""
    prediction_expr = f"struct(predicted_level AS level, array({', '.join(PROBABILITY_COLUMNS)}) AS probabilities)"
    main_df = main_model.predict(df.select("medical_abstract")).selectExpr(
        "medical_abstract", f"{prediction_expr} AS main"
    )
    pairs_df = other_model.predict(main_df).selectExpr(
        "main", f"{prediction_expr} AS other"
    )
    comparison_df = materialize_summary(
        summarize_agreement(pairs_df, [], overall=True).withColumnRenamed(
            "n_pairs", "n_rows"
        )
    )
    report = {
        "main": main_model.version,
        "other": other_model.version,
        **comparison_df.first().asDict(),
    }
    files.write_json(df.sparkSession, output_path, report)
    return comparison_df
