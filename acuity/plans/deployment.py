"""The deployment job, which promotes a saved model only if it passes validation before and after publishing."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from acuity.errors import DataError, ReleaseGateError
from acuity.models.classifier import TextClassifier
from acuity.operators.backends import IS_VALID_PREDICTION, audit_predictions
from acuity.operators.frames import create_literal_df
from acuity.plans.releases import MODEL_FILE, ReleaseRegistry, checksum
from acuity.sources import files

log = logging.getLogger(__name__)

MIN_PROBE_PROBABILITY = 0.5
INTENT_FILE = "intent.json"
REPORT_FILE = "report.json"


@dataclass(frozen=True)
class ModelCheckResult:
    """`problem` is the failure reason. `probe_urgent` is None if there was no probe or its prediction was invalid."""

    problem: str | None
    n_sound: int = 0
    n_urgent: int = 0
    probe_urgent: float | None = None


@dataclass(frozen=True)
class Deployment:
    """The final `outcome` is `promoted`, `rejected`, `rolled_back`, or `abandoned` after a crash before publishing."""

    model_sha256: str
    outcome: str
    served_before: str | None
    in_service: str | None
    first_check: ModelCheckResult
    second_check: ModelCheckResult | None = None

    def require_promotion(self) -> None:
        if self.outcome != "promoted":
            error = (self.second_check or self.first_check).problem
            raise ReleaseGateError(
                f"the model was {self.outcome.replace('_', ' ')}: {error}"
            )


def check_model(
    model_path: str, texts_df: DataFrame, urgent_probe: str | None = None
) -> ModelCheckResult:
    """Reload and smoke-test a model. All predictions must be valid, and the probe more likely urgent than not."""
    spark = texts_df.sparkSession
    try:
        model = TextClassifier.load(spark, model_path)
    except (FileNotFoundError, DataError) as error:
        return ModelCheckResult(str(error))
    probe_rows = [(urgent_probe, True)] if urgent_probe else []
    probes_df = create_literal_df(
        spark, "medical_abstract string, is_probe boolean", probe_rows
    )
    predictions_df = model.predict(
        texts_df.selectExpr("medical_abstract", "false AS is_probe").union(probes_df)
    )
    audit_df = audit_predictions(
        predictions_df,
        ["is_probe"],
        f"max(prob_urgente) FILTER (WHERE {IS_VALID_PREDICTION}) AS urgency",
    )
    groups = {row.is_probe: row.asDict() for row in audit_df.collect()}
    n_rows, n_valid, n_urgent = (
        groups.get(False, {}).get(name, 0)
        for name in ("n_rows", "n_sound", "n_urgente")
    )
    urgent_probability = groups.get(True, {}).get("urgency")
    error = None
    if n_valid < n_rows:
        error = f"{n_rows - n_valid} of {n_rows} answers are not sound"
    elif urgent_probe and (urgent_probability or 0) <= MIN_PROBE_PROBABILITY:
        error = "the probe was not found urgent"
    return ModelCheckResult(error, n_valid, n_urgent, urgent_probability)


def run_deployment(
    model_path: str,
    texts_df: DataFrame,
    registry: ReleaseRegistry,
    urgent_probe: str | None = None,
    reports: Iterable[str] = (),
) -> Deployment:
    """Validate a saved model, publish it with its `reports`, and validate the published copy before promoting it.

    Each attempt gets a directory under `attempts` in the registry. An intent file recording the current release is
    written there before any change, and a report is written on completion. If the previous attempt crashed, it is
    recovered first.
    """
    spark = registry.spark
    files.require_path(spark, model_path, "model")
    recover_crashed_deployment(texts_df, registry)
    attempt_dir = f"{_attempts_path(registry)}/{files.next_numbered_folder(spark, _attempts_path(registry))}"
    previous_release = registry.current()
    check = check_model(model_path, texts_df, urgent_probe)
    attempt = Deployment(
        checksum(files.read_bytes(spark, model_path)),
        "started",
        previous_release,
        previous_release,
        check,
    )
    if check.problem:
        return _write_deployment_report(
            replace(attempt, outcome="rejected"), registry, attempt_dir
        )
    intent = {
        "attempt": asdict(attempt),
        "release": registry.next_path(),
        "urgent_probe": urgent_probe,
    }
    files.write_json(spark, f"{attempt_dir}/{INTENT_FILE}", intent)
    release = registry.publish(model_path, reports)
    return _write_deployment_report(
        _confirm_or_roll_back(attempt, release, texts_df, registry, urgent_probe),
        registry,
        attempt_dir,
    )


def recover_crashed_deployment(
    texts_df: DataFrame, registry: ReleaseRegistry
) -> Deployment | None:
    """Complete the latest attempt if it has an intent file but no report. Safe to retry if recovery itself crashes."""
    spark = registry.spark
    for name in files.children(spark, _attempts_path(registry))[-1:]:
        attempt_dir = f"{_attempts_path(registry)}/{name}"
        intent = files.read_json_or_empty(spark, f"{attempt_dir}/{INTENT_FILE}")
        if intent and not files.read_json_or_empty(
            spark, f"{attempt_dir}/{REPORT_FILE}"
        ):
            attempt = Deployment(
                **intent["attempt"]
                | {"first_check": ModelCheckResult(**intent["attempt"]["first_check"])}
            )
            if registry.recorded_model(intent["release"]) == attempt.model_sha256:
                attempt = _confirm_or_roll_back(
                    attempt,
                    intent["release"],
                    texts_df,
                    registry,
                    intent["urgent_probe"],
                )
            else:
                attempt = replace(attempt, outcome="abandoned")
            return _write_deployment_report(attempt, registry, attempt_dir)
    return None


def _attempts_path(registry: ReleaseRegistry) -> str:
    return f"{registry.folder}/attempts"


def _confirm_or_roll_back(
    attempt: Deployment,
    release: str,
    texts_df: DataFrame,
    registry: ReleaseRegistry,
    urgent_probe: str | None,
) -> Deployment:
    """Confirm a published release if it passes the integrity and prediction checks; otherwise roll it back."""
    integrity_error = registry.damage(release)
    check = (
        ModelCheckResult(integrity_error)
        if integrity_error
        else check_model(f"{release}/{MODEL_FILE}", texts_df, urgent_probe)
    )
    if check.problem:
        registry.withdraw(release)
    else:
        registry.confirm(release)
    return replace(
        attempt,
        outcome="rolled_back" if check.problem else "promoted",
        second_check=check,
    )


def _write_deployment_report(
    attempt: Deployment, registry: ReleaseRegistry, attempt_dir: str
) -> Deployment:
    attempt = replace(attempt, in_service=registry.current())
    files.write_json(registry.spark, f"{attempt_dir}/{REPORT_FILE}", asdict(attempt))
    log.info("deployment finished: %s", attempt)
    return attempt
