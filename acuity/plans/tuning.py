"""Tuning job: grid search vocabulary size and regularization, select on validation only, and test only the selected model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product

from pyspark.sql import DataFrame, Row

from acuity.functions.terms import Vocabulary
from acuity.models.classifier import TextClassifier
from acuity.models.linear import fit_features
from acuity.operators.datasets import (
    REQUIRED_COLUMNS,
    group_by_split,
    filter_splits,
    validate_datasets,
)
from acuity.operators.features import fit_vocabularies
from acuity.operators.frames import map_concurrently, materialize_summary, union_all
from acuity.operators.gate import choose_release
from acuity.operators.metrics import confusion_matrices, with_metrics
from acuity.operators.term_cache import cached_terms
from acuity.plans.evaluation import measure
from acuity.settings import MAX_TERMS_IN_MEMORY, Settings, require, require_positive
from acuity.sources import files

REPORT_FILE = "tuning.json"
CHOSEN_MODEL_FILE = "tuned_model.npz"


@dataclass(frozen=True)
class Trial:
    """Result for one hyperparameter combination. `objective` is the regularized loss per training row."""

    max_features: int
    c: float
    n_terms: int
    objective: float
    validation_macro_f1: float
    validation_urgent_recall: float
    status: str
    selected: bool
    test_macro_f1: float | None = None
    test_urgent_recall: float | None = None


def run_tuning(
    splits_df: DataFrame,
    stop_words: tuple[str, ...],
    folder: str,
    vocabulary_sizes: Sequence[int],
    c_values: Sequence[float],
    settings: Settings = Settings(),
) -> list[Trial]:
    """Grid search linear models and select one using the release gate, breaking final ties by smaller hyperparameters.

    Terms are ranked and counted once for the whole grid, and the models are fitted concurrently.

    A report of all trials is written to `folder`, along with the selected model if one was approved. Nothing is deployed.
    """
    require(
        bool(vocabulary_sizes and c_values),
        "there must be at least one vocabulary size and one value of c",
    )
    sizes = sorted(set(vocabulary_sizes))
    require_positive(c=min(c_values), max_features=sizes[0])
    require(
        sizes[-1] <= MAX_TERMS_IN_MEMORY,
        f"max_features is at most {MAX_TERMS_IN_MEMORY}",
    )
    train_df = filter_splits(splits_df, ["train"])
    counts = validate_datasets(
        group_by_split(splits_df, ["train", "validation"]), for_training=["train"]
    )["train"]
    n_rows = sum(counts.values())
    vocabularies = fit_vocabularies(
        train_df, n_rows, stop_words, settings.features, sizes
    )

    with cached_terms(
        train_df.select(*REQUIRED_COLUMNS), n_rows, vocabularies
    ) as cache:

        def run_trial(
            params: tuple[tuple[int, Vocabulary], float],
        ) -> tuple[tuple, TextClassifier]:
            (size, vocabulary), c = params
            fit_result = fit_features(
                cache.feature_vectors(vocabulary), counts, replace(settings.linear, c=c)
            )
            return (
                size,
                c,
                len(vocabulary),
                fit_result.objective,
            ), fit_result.with_vocabulary(vocabulary)

        param_grid = product(
            zip(sizes, vocabularies, strict=True), sorted({*map(float, c_values)})
        )
        summaries, models = zip(
            *map_concurrently(splits_df.sparkSession, run_trial, param_grid),
            strict=True,
        )

    trials = []
    for summary, model, gate_result in zip(
        summaries, models, _gate_candidates(models, splits_df, settings), strict=True
    ):
        trial = Trial(
            *summary,
            gate_result.macro_f1,
            gate_result.urgent_recall,
            gate_result.status,
            gate_result.selected,
        )
        if trial.selected:
            test_metrics = measure(model, splits_df, ["test"]).first()
            trial = replace(
                trial,
                test_macro_f1=test_metrics.macro_f1,
                test_urgent_recall=test_metrics.urgent_recall,
            )
            model.save(splits_df.sparkSession, f"{folder}/{CHOSEN_MODEL_FILE}")
        trials.append(trial)
    files.write_json(
        splits_df.sparkSession,
        f"{folder}/{REPORT_FILE}",
        [asdict(trial) for trial in trials],
    )
    return trials


def _gate_candidates(
    models: Sequence[TextClassifier], splits_df: DataFrame, settings: Settings
) -> list[Row]:
    validation_df = filter_splits(splits_df, ["validation"])
    predictions_df = union_all(
        model.predict(validation_df).selectExpr("*", f"{i} AS model")
        for i, model in enumerate(models)
    )
    metrics_df = materialize_summary(
        with_metrics(
            confusion_matrices(predictions_df, ["model"], truth="triage_level")
        )
    )
    return sorted(
        choose_release(metrics_df, settings.gate).collect(), key=lambda row: row.model
    )
