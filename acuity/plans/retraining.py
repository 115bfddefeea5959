"""Retraining pipeline: split, train, validate and run the quality gate. Only approved models are tested and published."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from acuity import __version__
from acuity.models.classifier import DEFAULT_VERSION, TextClassifier
from acuity.operators.datasets import filter_splits
from acuity.plans.deployment import Deployment, run_deployment
from acuity.plans.evaluation import (
    write_gate_report,
    metric_report_path,
    run_evaluation,
)
from acuity.plans.releases import MODEL_FILE, ReleaseRegistry
from acuity.plans.splitting import resolve_labeled_input, run_split
from acuity.plans.stages import StageOutput, StageStore
from acuity.plans.training import run_training
from acuity.settings import Settings, require
from acuity.sources.files import require_path
from acuity.sources.inputs import compute_listing_digest

STAGES = ("split", "train", "evaluate_validation", "quality_gate", "evaluate_test")
GATE_FILE = "quality_gate.json"


@dataclass(frozen=True)
class RetrainingResult:
    """Completed stages in execution order, the release containing the model (if any), and this run's deployment."""

    stages: dict[str, StageOutput]
    release: str | None = None
    deployment: Deployment | None = None

    def summary(self, stage: str) -> dict[str, Any]:
        """Return a stage's summary, or an empty dict if the stage was not reached."""
        return self.stages[stage].summary if stage in self.stages else {}


def run_retraining(
    spark: SparkSession,
    labeled_path: str,
    stop_words: tuple[str, ...],
    folder: str,
    settings: Settings = Settings(),
    *,
    version: str = DEFAULT_VERSION,
    release_folder: str | None = None,
    force: bool = False,
    stop_after: str | None = None,
    urgent_probe: str | None = None,
) -> RetrainingResult:
    """Run the stages whose inputs or parameters have changed, or all of them with `force`.

    Candidate artifacts (splits, model and validation report) are written to `folder`. The gate report, test report
    and releases go to `release_folder` (default: `folder`), so multiple quality gates can evaluate one candidate.

    An approved model is published subject to the deployment checks. A previously released model is only republished
    with `force`, so a rollback stays in effect until there is a new model.
    """
    require(
        stop_after is None or stop_after in STAGES,
        f"stop_after must be one of {STAGES}, got {stop_after!r}",
    )
    require_path(spark, labeled_path, "labelled table")
    release_folder = release_folder or folder
    run = _RetrainingRun(spark, labeled_path, stop_words, settings, version)

    stages = {}
    for output in run.stages(
        StageStore(spark, folder, force), StageStore(spark, release_folder, force)
    ):
        stages[output.stage] = output
        if output.stage == stop_after:
            return RetrainingResult(stages)
    if not stages["quality_gate"].summary["passed"]:
        return RetrainingResult(stages)

    model_path = f"{stages['train'].path}/{MODEL_FILE}"
    registry = ReleaseRegistry(spark, f"{release_folder}/releases")
    if not force and (release_path := registry.holding(model_path)):
        return RetrainingResult(stages, release_path)
    report_paths = [
        metric_report_path(stages["evaluate_validation"].path, "validation"),
        f"{stages['quality_gate'].path}/{GATE_FILE}",
        metric_report_path(stages["evaluate_test"].path, "test"),
    ]
    validation_df = filter_splits(run.rows(stages["split"]), ["validation"])
    deployment = run_deployment(
        model_path, validation_df, registry, urgent_probe, report_paths
    )
    return RetrainingResult(
        stages,
        deployment.in_service if deployment.outcome == "promoted" else None,
        deployment,
    )


@dataclass(frozen=True)
class _RetrainingRun:
    """Stage definitions. Each stage declares its inputs and a function that writes its output to a given folder."""

    spark: SparkSession
    labeled_path: str
    stop_words: tuple[str, ...]
    settings: Settings
    version: str

    def stages(
        self, candidate_store: StageStore, release_store: StageStore
    ) -> Iterator[StageOutput]:
        """Lazily yield stage outputs in order. A stage starts only after the previous output has been consumed."""
        split_output = self.split(candidate_store)
        yield split_output
        train_output = self.train(candidate_store, split_output)
        yield train_output
        validation_output = self.evaluate(
            candidate_store, "validation", split_output, train_output
        )
        yield validation_output
        gate_output = self.gate(release_store, validation_output)
        yield gate_output
        if gate_output.summary["passed"]:
            yield self.evaluate(
                release_store, "test", split_output, train_output, gate=gate_output.path
            )

    def split(self, store: StageStore) -> StageOutput:
        def run_stage(path: str) -> dict[str, Any]:
            counts = run_split(
                resolve_labeled_input(self.spark, self.labeled_path),
                f"{path}/rows",
                self.settings.split,
            ).counts
            sizes = {
                name: sum(level_counts.values())
                for name, level_counts in counts.items()
            }
            return {"n_rows": sum(sizes.values()), "sizes": sizes, "levels": counts}

        inputs = {
            "labeled": self.labeled_path,
            "files": compute_listing_digest(self.spark, self.labeled_path),
            "library": __version__,
            "settings": asdict(self.settings.split),
        }
        return store.run("split", inputs, run_stage)

    def train(self, store: StageStore, split_output: StageOutput) -> StageOutput:
        def run_stage(path: str) -> dict[str, Any]:
            train_df = filter_splits(self.rows(split_output), ["train"])
            return asdict(
                run_training(
                    train_df,
                    self.stop_words,
                    f"{path}/{MODEL_FILE}",
                    self.settings,
                    self.version,
                )
            )

        inputs = {
            "splits": split_output.path,
            "version": self.version,
            "stop_words": hashlib.sha256(
                "\n".join(sorted(self.stop_words)).encode()
            ).hexdigest(),
            "features": asdict(self.settings.features),
            "linear": asdict(self.settings.linear),
        }
        return store.run("train", inputs, run_stage)

    def evaluate(
        self,
        store: StageStore,
        split: str,
        split_output: StageOutput,
        train_output: StageOutput,
        **extra_inputs: str,
    ) -> StageOutput:
        def run_stage(path: str) -> dict[str, Any]:
            model = TextClassifier.load(self.spark, f"{train_output.path}/{MODEL_FILE}")
            metrics = run_evaluation(
                model, self.rows(split_output), [split], path
            ).first()
            return {
                "n_rows": metrics.n_samples,
                "macro_f1": metrics.macro_f1,
                "urgent_recall": metrics.urgent_recall,
            }

        return store.run(
            f"evaluate_{split}",
            {"splits": split_output.path, "model": train_output.path, **extra_inputs},
            run_stage,
        )

    def gate(self, store: StageStore, validation_output: StageOutput) -> StageOutput:
        def run_stage(path: str) -> dict[str, Any]:
            metrics_path = metric_report_path(validation_output.path, "validation")
            return write_gate_report(
                self.spark, metrics_path, f"{path}/{GATE_FILE}", self.settings.gate
            )

        return store.run(
            "quality_gate",
            {"metrics": validation_output.path, "settings": asdict(self.settings.gate)},
            run_stage,
        )

    def rows(self, split_output: StageOutput) -> DataFrame:
        reader = self.spark.read.schema(
            "medical_abstract string, triage_level string, split string"
        )
        return reader.parquet(f"{split_output.path}/rows")
