"""The cross-validation job, which measures how much a model's quality gate metrics vary across splits.

Every training row gets an out-of-fold prediction from a model not trained on its text. Each fold's vocabulary, IDF
values and row weights come from the other folds only. The fits run concurrently on term counts that are cached once.
"""

from __future__ import annotations

import statistics
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from acuity.functions.vectors import count_stored_entries
from acuity.models.classifier import classify_vectors
from acuity.models.linear import fit_features
from acuity.operators.datasets import REQUIRED_COLUMNS, validate_datasets
from acuity.operators.features import FEATURES
from acuity.operators.folds import (
    assign_folds,
    require_disjoint_folds,
    fit_fold_vocabularies,
)
from acuity.operators.frames import map_concurrently, union_all
from acuity.operators.metrics import confusion_matrices, with_metrics
from acuity.operators.term_cache import cached_terms
from acuity.settings import Settings, require
from acuity.sources import files
from acuity.sources.scratch import scratch
from acuity.sources.tables import require_columns, write_table

N_FOLDS = 5
REPORT_FILE = "cross_validation.json"
GATE_METRICS = ("macro_f1", "urgent_recall")


@dataclass(frozen=True)
class CrossValidationReport:
    """Row counts and gate metrics per non-empty fold, with each metric's mean and sample standard deviation."""

    seed: int
    folds: list[dict[str, float]]
    mean: dict[str, float]
    deviation: dict[str, float]


def run_cross_validation(
    train_df: DataFrame,
    stop_words: tuple[str, ...],
    output_dir: str,
    n_folds: int = N_FOLDS,
    seed: int = 42,
    settings: Settings = Settings(),
) -> tuple[DataFrame, CrossValidationReport]:
    """Write out-of-fold predictions to `output_dir/predictions` and the report to `output_dir`, and return both."""
    require(n_folds >= 2, f"there must be at least two folds, got {n_folds}")
    require_columns(
        train_df.columns, ["row_id", *REQUIRED_COLUMNS], "the train dataset"
    )
    validate_datasets({"train": train_df}, for_training=["train"])
    with scratch(train_df.sparkSession, "folds") as scratch_dir:
        folds_df = write_table(
            assign_folds(train_df.select("row_id", *REQUIRED_COLUMNS), n_folds, seed),
            f"{scratch_dir}/rows",
        )
        require_disjoint_folds(folds_df)
        predictions_df = _predict_held_out(
            folds_df,
            range(1, n_folds + 1),
            stop_words,
            settings,
            f"{output_dir}/predictions",
        )

    metrics_df = with_metrics(
        confusion_matrices(predictions_df, ["fold"], truth="triage_level")
    )
    fold_metrics = [
        row.asDict()
        for row in sorted(
            metrics_df.select("fold", "n_samples", *GATE_METRICS).collect()
        )
    ]
    mean, stddev = (
        {name: agg_fn(fold[name] for fold in fold_metrics) for name in GATE_METRICS}
        for agg_fn in (statistics.fmean, statistics.stdev)
    )
    report = CrossValidationReport(seed, fold_metrics, mean, stddev)
    files.write_json(
        train_df.sparkSession, f"{output_dir}/{REPORT_FILE}", asdict(report)
    )
    return predictions_df, report


def _predict_held_out(
    folds_df: DataFrame,
    folds: range,
    stop_words: tuple[str, ...],
    settings: Settings,
    output_path: str,
) -> DataFrame:
    train_sets = {
        f"train without fold {fold}": folds_df.where(f"fold != {fold}")
        for fold in folds
    }
    level_counts = dict(
        zip(
            folds,
            validate_datasets(train_sets, for_training=train_sets).values(),
            strict=True,
        )
    )
    train_sizes = {fold: sum(counts.values()) for fold, counts in level_counts.items()}
    vocabularies = fit_fold_vocabularies(
        folds_df, train_sizes, stop_words, settings.features
    )

    with cached_terms(
        folds_df,
        sum(train_sizes.values()) // (len(folds) - 1),
        [*vocabularies.values()],
    ) as cache:

        def fit_and_predict(fold: int) -> DataFrame:
            train_df = cache.where(f"fold != {fold}").feature_vectors(
                vocabularies[fold]
            )
            held_out_df = cache.where(f"fold = {fold}").feature_vectors(
                vocabularies[fold]
            )
            prediction = classify_vectors(
                FEATURES,
                [fit_features(train_df, level_counts[fold], settings.linear).layer],
            )
            scored_df = held_out_df.withColumns(
                {"n_terms": count_stored_entries(FEATURES), "answer": prediction}
            )
            return scored_df.select(
                "row_id", "fold", "triage_level", "n_terms", "answer.*"
            )

        return write_table(
            union_all(map_concurrently(folds_df.sparkSession, fit_and_predict, folds)),
            output_path,
        )
