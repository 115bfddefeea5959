"""Training jobs. Features come only from the text of the train split, never from teacher scores."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from acuity.functions.terms import Vocabulary
from acuity.levels import EVALUATION_SPLITS
from acuity.models import portable
from acuity.models.classifier import DEFAULT_VERSION, TextClassifier
from acuity.models.linear import fit_features, fit_linear
from acuity.models.network import NetworkFitResult, fit_network, with_unique_key
from acuity.operators.datasets import group_by_split, filter_splits, validate_datasets
from acuity.operators.features import learn_vocabulary
from acuity.operators.frames import map_concurrently
from acuity.operators.splitting import LevelCounts
from acuity.operators.term_cache import cached_terms
from acuity.plans.evaluation import measure, build_metric_report
from acuity.settings import Settings
from acuity.sources import files
from acuity.sources.inputs import write_output

log = logging.getLogger(__name__)

LINEAR_NAME = "logreg_tfidf"
NETWORK_NAME = "mlp_tfidf"
MEGABYTE = 1024**2


@dataclass(frozen=True)
class TrainingReport:
    """Summary of a training run. `train_seconds` covers data validation and fitting the vocabulary and classifier."""

    n_rows: int
    n_features: int
    train_seconds: float
    model_size_mb: float


@dataclass(frozen=True)
class CandidateResult:
    """Validation metrics for one candidate in a model comparison."""

    model: str
    version: str
    n_train: int
    n_validation: int
    accuracy: float
    balanced_accuracy: float
    macro_f1: float
    urgent_recall: float
    train_seconds: float
    model_size_mb: float


@dataclass(frozen=True)
class ExportReport:
    model_bytes: int
    portable_bytes: int


def run_training(
    train_df: DataFrame,
    stop_words: tuple[str, ...],
    output_path: str,
    settings: Settings = Settings(),
    version: str = DEFAULT_VERSION,
) -> TrainingReport:
    """Validate the training data, fit the vocabulary and linear classifier, and save them as one artifact."""
    start_time = time.perf_counter()
    counts, vocabulary = _validate_and_fit_vocabulary(train_df, stop_words, settings)
    model = replace(
        fit_linear(train_df, counts, vocabulary, settings.linear), version=version
    )
    train_seconds = time.perf_counter() - start_time
    size_bytes = model.save(train_df.sparkSession, output_path)
    report = TrainingReport(
        sum(counts.values()), len(vocabulary), train_seconds, size_bytes / MEGABYTE
    )
    log.info("training finished: %s", report)
    return report


def run_network_training(
    splits_df: DataFrame,
    stop_words: tuple[str, ...],
    folder: str,
    settings: Settings = Settings(),
    measure_on: Sequence[str] = EVALUATION_SPLITS,
) -> NetworkFitResult:
    """Fit the neural network challenger model on the train split, and save it with a JSON report.

    The report includes the settings, per-epoch history, and evaluation metrics for the splits in `measure_on`.
    """
    spark = splits_df.sparkSession
    train_df = filter_splits(splits_df, ["train"])
    start_time = time.perf_counter()
    fit_result = fit_network(
        train_df,
        *_validate_and_fit_vocabulary(train_df, stop_words, settings),
        settings.network,
    )
    report = {
        "model": NETWORK_NAME,
        "train_seconds": time.perf_counter() - start_time,
        "n_features": len(fit_result.model.vocabulary),
        "n_shards": fit_result.n_shards,
        "n_passes": len(fit_result.passes),
        "best_pass": fit_result.best_pass,
        "passes": [epoch._asdict() for epoch in fit_result.passes],
        "settings": {
            "features": asdict(settings.features),
            "network": asdict(settings.network),
        },
    }
    fit_result.model.save(spark, f"{folder}/{NETWORK_NAME}.npz")
    if measure_on:
        split_metrics = measure(fit_result.model, splits_df, measure_on).collect()
        report.update(
            (row.split, build_metric_report(NETWORK_NAME, row)) for row in split_metrics
        )
    files.write_json(spark, f"{folder}/{NETWORK_NAME}.json", report)
    return fit_result


def compare_candidates(
    splits_df: DataFrame,
    stop_words: tuple[str, ...],
    folder: str,
    settings: Settings = Settings(),
    version: str = DEFAULT_VERSION,
) -> list[CandidateResult]:
    """Fit the linear and neural models on the train split, save each by name and version, and report validation metrics.

    The models are fitted concurrently on a shared feature cache, whose build time counts toward each model's training
    time. The test split is not used.
    """
    spark = splits_df.sparkSession
    train_df = filter_splits(splits_df, ["train"])
    validate_datasets(group_by_split(splits_df, ["validation"]))
    start_time = time.perf_counter()
    counts, vocabulary = _validate_and_fit_vocabulary(train_df, stop_words, settings)
    candidates, reports = [], {}
    for name, (fitted_model, end_time) in _fit_linear_and_network(
        train_df, counts, vocabulary, settings
    ).items():
        model = replace(fitted_model, version=version)
        train_seconds = end_time - start_time
        metrics = measure(model, splits_df, ["validation"]).first()
        candidate = CandidateResult(
            model=name,
            version=version,
            n_train=sum(counts.values()),
            n_validation=metrics.n_samples,
            accuracy=metrics.accuracy,
            balanced_accuracy=metrics.balanced_accuracy,
            macro_f1=metrics.macro_f1,
            urgent_recall=metrics.urgent_recall,
            train_seconds=train_seconds,
            model_size_mb=model.save(spark, f"{folder}/{name}_{version}.npz")
            / MEGABYTE,
        )
        candidates.append(candidate)
        reports[name] = asdict(candidate) | build_metric_report(name, metrics)
    files.write_json(spark, f"{folder}/comparison_{version}.json", reports)
    return candidates


def run_export(spark: SparkSession, model_path: str, output_path: str) -> ExportReport:
    """Export a saved linear model as a portable table and report its size in both formats."""
    write_output(
        portable.to_table(spark, TextClassifier.load(spark, model_path)).coalesce(1),
        output_path,
    )
    report = ExportReport(
        files.size_in_bytes(spark, model_path), files.size_in_bytes(spark, output_path)
    )
    log.info("export finished: %s", report)
    return report


def _fit_linear_and_network(
    train_df: DataFrame, counts: LevelCounts, vocabulary: Vocabulary, settings: Settings
) -> dict[str, tuple[TextClassifier, float]]:
    """Fit both models concurrently and return each with its `perf_counter` end time, keyed by model name."""
    with cached_terms(
        with_unique_key(train_df), sum(counts.values()), [vocabulary]
    ) as cache:

        def fit_model(name: str) -> tuple[TextClassifier, float]:
            features_df = cache.feature_vectors(vocabulary)
            if name == LINEAR_NAME:
                model = fit_features(
                    features_df, counts, settings.linear
                ).with_vocabulary(vocabulary)
            else:
                model = fit_network(
                    features_df, counts, vocabulary, settings.network, has_features=True
                ).model
            return model, time.perf_counter()

        names = LINEAR_NAME, NETWORK_NAME
        return dict(
            zip(
                names,
                map_concurrently(train_df.sparkSession, fit_model, names),
                strict=True,
            )
        )


def _validate_and_fit_vocabulary(
    train_df: DataFrame, stop_words: tuple[str, ...], settings: Settings
) -> tuple[LevelCounts, Vocabulary]:
    counts = validate_datasets({"train": train_df}, for_training=["train"])["train"]
    return counts, learn_vocabulary(
        train_df, sum(counts.values()), stop_words, settings.features
    )
