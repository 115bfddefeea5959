"""Test model validation, promotion, rollback and selection by hyperparameter tuning."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from acuity.errors import DataError, ReleaseGateError
from acuity.levels import LEVELS
from acuity.models.classifier import Layer, TextClassifier, softmax
from acuity.plans.deployment import recover_crashed_deployment, run_deployment
from acuity.plans.releases import ReleaseRegistry
from acuity.plans.tuning import run_tuning
from acuity.queries import training
from acuity.queries.common import read_split, load_stored_model
from acuity.queries.evaluation import served_model_audit
from acuity.settings import GateSettings, Settings
from acuity.sources import files
from tests.support import make_df, records, collect_sorted_rows, run_sql

TERMS = [
    ("v2", "", 1.0, 0.0, 0.0, 0.0),
    ("v2", "mild", 1.0, 3.0, 0.0, 0.0),
    ("v2", "severe", 1.0, 0.0, 0.0, 3.0),
]
TEXTS = [
    (i, "validation", text, LEVELS[0])
    for i, text in enumerate(["mild", "mild", "severe"])
]


@pytest.fixture
def deploy(spark, tables_of, tmp_path):
    tables_dir = tables_of(model_terms=TERMS, split_abstracts=TEXTS)
    model = load_stored_model(spark, tables_dir)

    def deploy_version(version, probe="severe", mild_weight=3.0):
        (layer,) = model.layers
        weights = np.where(
            [[True, False, False], [False] * 3], mild_weight, layer.weights
        )
        replace(model, version=version, layers=(Layer(weights, layer.bias),)).save(
            spark, f"{tmp_path}/{version}.npz"
        )
        validation_df = read_split(spark, tables_dir, "validation")
        registry = ReleaseRegistry(spark, f"{tmp_path}/releases")
        return run_deployment(
            f"{tmp_path}/{version}.npz", validation_df, registry, probe
        )

    return deploy_version


@pytest.fixture
def crash_after(monkeypatch):
    """Provide a helper that runs a job and simulates a crash right after the named file is written."""
    original_write_bytes = files.write_bytes

    def run_until_crash(path_suffix, job):
        def write_and_crash(spark, path, content):
            original_write_bytes(spark, path, content)
            if path.endswith(path_suffix):
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "write_bytes", write_and_crash)
            job()

    return run_until_crash


def test_rejects_model_with_nan_weight_or_failed_probe(deploy, tmp_path):
    promoted = deploy("a")
    nan_weight = deploy("b", mild_weight=np.nan)
    failed_probe = deploy("c", probe="mild")
    assert [attempt.outcome for attempt in (promoted, nan_weight, failed_probe)] == [
        "promoted",
        "rejected",
        "rejected",
    ]
    assert (
        promoted.second_check.n_urgent,
        nan_weight.first_check.n_sound,
        failed_probe.first_check.n_sound,
    ) == (1, 1, 3)
    assert (
        promoted.in_service
        == nan_weight.in_service
        == failed_probe.in_service
        == f"{tmp_path}/releases/000001"
    )
    reports = [
        json.loads(path.read_text())
        for path in sorted(tmp_path.glob("releases/attempts/*/report.json"))
    ]
    assert [report["model_sha256"] for report in reports] == [
        attempt.model_sha256 for attempt in (promoted, nan_weight, failed_probe)
    ]
    with pytest.raises(ReleaseGateError, match="2 of 3 answers"):
        nan_weight.require_promotion()


def test_unreadable_release_is_rolled_back(spark, deploy, monkeypatch):
    original_publish = ReleaseRegistry.publish

    def publish_and_corrupt(*args):
        # Deliberately corrupt the stored copy.
        release = original_publish(*args)
        files.write_bytes(
            spark, f"{release}/model.npz", Path(release, "model.npz").read_bytes()[:100]
        )
        return release

    def deploy_corrupted(version):
        with monkeypatch.context() as patch:
            patch.setattr(ReleaseRegistry, "publish", publish_and_corrupt)
            return deploy(version)

    first_failure = deploy_corrupted("a")
    promoted = deploy("b")
    second_failure = deploy_corrupted("c")
    assert (first_failure.outcome, first_failure.in_service) == ("rolled_back", None)
    assert (second_failure.outcome, second_failure.in_service) == (
        "rolled_back",
        promoted.in_service,
    )
    assert (
        TextClassifier.load(spark, f"{second_failure.in_service}/model.npz").version
        == "b"
    )


@pytest.mark.parametrize("name", ["model.npz", "checksums.json"])
def test_corrupted_release_is_skipped_and_replaced_on_redeploy(
    spark, deploy, tmp_path, name
):
    registry = ReleaseRegistry(spark, f"{tmp_path}/releases")
    previous = deploy("a").in_service
    corrupted = deploy("b").in_service
    # Deliberately corrupt the stored copy.
    Path(corrupted, name).write_bytes(Path(corrupted, name).read_bytes()[::-1])
    assert (registry.current(), registry.holding(f"{tmp_path}/b.npz")) == (
        previous,
        None,
    )
    with pytest.raises(DataError, match="checksum"):
        registry.restore(2)
    redeployed = deploy("b")
    assert (redeployed.outcome, redeployed.in_service) == (
        "promoted",
        f"{tmp_path}/releases/000003",
    )
    assert (
        TextClassifier.load(spark, f"{redeployed.in_service}/model.npz").version == "b"
    )


@pytest.mark.parametrize(
    ("last_write", "serves", "outcome"),
    [
        ("intent.json", False, "abandoned"),
        ("000002/model.npz", False, "abandoned"),
        ("checksums.json", False, "promoted"),
        (files.COMMIT_MARKER, True, "promoted"),
    ],
)
def test_rerun_recovers_crashed_deployment(
    spark, deploy, tmp_path, crash_after, last_write, serves, outcome
):
    registry = ReleaseRegistry(spark, f"{tmp_path}/releases")
    previous = deploy("a").in_service
    crash_after(last_write, lambda: deploy("b"))
    assert (registry.current() != previous) == serves
    rerun = deploy("b")
    assert (
        json.loads((tmp_path / "releases/attempts/000002/report.json").read_text())[
            "outcome"
        ]
        == outcome
    )
    assert rerun.outcome == "promoted" and registry.history() == [
        previous,
        rerun.in_service,
    ]


def test_release_corrupted_after_crash_is_rolled_back(
    spark, deploy, tmp_path, crash_after
):
    registry = ReleaseRegistry(spark, f"{tmp_path}/releases")
    previous = deploy("a").in_service
    crash_after("checksums.json", lambda: deploy("b"))
    # Swap in another valid model, so only the checksum can detect the change.
    files.write_bytes(
        spark,
        f"{tmp_path}/releases/000002/model.npz",
        (tmp_path / "a.npz").read_bytes(),
    )
    validation_df = make_df(spark, "split_abstracts", TEXTS)
    recovered = recover_crashed_deployment(validation_df, registry)
    assert (recovered.outcome, recovered.in_service) == ("rolled_back", previous)
    assert recover_crashed_deployment(validation_df, registry) is None


def test_audit_flags_only_texts_with_nan_weight_terms(spark, tables_of):
    raw = [
        (i, "train", 1, text) for i, text in enumerate(["mild", "severe", "severe odd"])
    ]
    tables_dir = tables_of(
        model_terms=[*TERMS, ("v2", "odd", 1.0, np.nan, 0.0, 0.0)], raw_abstracts=raw
    )
    assert collect_sorted_rows(served_model_audit(spark, tables_dir)) == [
        ("train", 3, 2, 1, 0, 1)
    ]


def test_tuning_converges_and_evaluates_only_selected_trial_on_test_split(
    spark, tables
):
    trials = records(training.tune_classifier(spark, tables))
    approved = [trial for trial in trials if trial["status"] == "approved"]
    best = max(
        approved,
        key=lambda trial: (
            trial["validation_urgent_recall"],
            trial["validation_macro_f1"],
        ),
    )
    assert [
        trial for trial in trials if trial["selected"] or trial["test_macro_f1"]
    ] == [best]

    labels = dict(
        collect_sorted_rows(
            run_sql(
                tables,
                "SELECT row_id, triage_level FROM split_abstracts WHERE split = 'train'",
            )
        )
    )
    tfidf_entries = [
        entry
        for entry in collect_sorted_rows(run_sql(tables, training.TFIDF_WEIGHTS_SQL))
        if entry[0] in labels
    ]
    index_by_row_id = {row_id: index for index, row_id in enumerate(labels)}
    features = np.zeros((len(labels), 5000))
    row_ids, terms, weights = zip(*tfidf_entries)
    features[
        [*map(index_by_row_id.get, row_ids)], np.unique(terms, return_inverse=True)[1]
    ] = weights
    targets = np.eye(3)[[LEVELS.index(level) for level in labels.values()]]
    for trial in trials[3:]:
        assert trial["objective"] == pytest.approx(
            reference_min_objective(features @ features.T, targets, trial["c"]),
            rel=1e-3,
        )


def reference_min_objective(gram, targets, c):
    """Minimize the objective by gradient descent with momentum, with coefficients as a linear combination of the rows."""
    sample_weights = targets @ (1 / (3 * targets.sum(axis=0)))[:, None]
    params = velocity = np.zeros((len(targets) + 1, 3))
    for _ in range(1000):
        dual_coef = params[:-1]
        probabilities = softmax(gram @ params[:-1] + params[-1])
        error = sample_weights * (probabilities - targets)
        velocity = 0.95 * velocity - 3 * np.vstack(
            [error + dual_coef / (c * len(targets)), error.sum(axis=0)]
        )
        params = params + velocity
    return -(sample_weights * targets * np.log(probabilities)).sum() + (
        dual_coef * (gram @ dual_coef)
    ).sum() / (2 * c * len(targets))


def test_tuning_rejects_invalid_grid_and_saves_no_model_without_approval(
    spark, tmp_path
):
    rows = [
        (
            i,
            ("train", "validation", "test")[i // 9 % 3],
            f"word{i // 3 % 3}",
            LEVELS[i % 3],
        )
        for i in range(54)
    ]
    rows = make_df(spark, "split_abstracts", rows)
    for vocab_sizes, c_values in (([], [1]), ([0], [1]), ([10], [1, 0])):
        with pytest.raises(ValueError):
            run_tuning(rows, (), str(tmp_path), vocab_sizes, c_values)
    assert not any(
        trial.selected
        for trial in run_tuning(rows, (), f"{tmp_path}/strict", [10], [1])
    )
    ungated_trials = run_tuning(
        rows,
        (),
        f"{tmp_path}/lax",
        [20, 10],
        [1],
        Settings(gate=GateSettings(enabled=False)),
    )
    assert [(trial.max_features, trial.selected) for trial in ungated_trials] == [
        (10, True),
        (20, False),
    ]
    output_files = {
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/[a-z]*")
    }
    assert output_files == {
        "strict/tuning.json",
        "lax/tuning.json",
        "lax/tuned_model.npz",
    }
