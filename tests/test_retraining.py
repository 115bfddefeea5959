"""Tests for retraining stage reuse, quality gates, releases and the end-to-end offline pipeline."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from acuity.levels import LEVELS, LEVEL_SUFFIXES
from acuity.operators.splitting import compute_split_quotas
from acuity.plans.releases import ReleaseRegistry
from acuity.plans.retraining import STAGES, run_retraining
from acuity.plans.stages import StageStore
from acuity.queries import training as queries
from acuity.queries.datasets import CLEAN_LABELED_SQL
from acuity.queries.labeling import LABEL_CORPUS_SQL
from acuity.settings import LinearSettings, Settings, SplitSettings
from tests.support import make_arrow_table, records, run_sql, snapshot_mtimes

CUE_WORDS = ("routine checkup", "persistent cough", "cardiac arrest")


def write_labeled(path, learnable):
    rows = [
        (f"{CUE_WORDS[i % 3 if learnable else i // 3 % 3]} case c{i}", LEVELS[i % 3])
        for i in range(90)
    ]
    pq.write_table(
        make_arrow_table("medical_abstract string, triage_level string", rows), path
    )


def compute_quotas(folder, statement):
    return compute_split_quotas(
        Counter(run_sql(folder, statement)["triage_level"].to_pylist()), SplitSettings()
    )


def test_changes_rerun_only_downstream_stages_and_only_approved_models_are_published(
    spark, tmp_path
):
    labeled_path = tmp_path / "labeled.parquet"
    registry = ReleaseRegistry(spark, f"{tmp_path}/run/releases")

    def retrain(settings=Settings()):
        result = run_retraining(
            spark, str(labeled_path), (), f"{tmp_path}/run", settings
        )
        return [
            stage for stage, output in result.stages.items() if not output.reused
        ], result

    write_labeled(labeled_path, learnable=True)
    executed_stages, first = retrain()
    assert executed_stages == list(STAGES)
    assert {path.name for path in Path(first.release).glob("[a-z]*")} == {
        *(
            "model.npz",
            "validation_metrics.json",
            "quality_gate.json",
            "test_metrics.json",
            "checksums.json",
        )
    }

    mtimes_before = snapshot_mtimes(tmp_path)
    executed_stages, unchanged = retrain()
    assert (executed_stages, unchanged.release, snapshot_mtimes(tmp_path)) == (
        [],
        first.release,
        mtimes_before,
    )

    executed_stages, second = retrain(Settings(linear=LinearSettings(c=5)))
    assert (executed_stages, registry.history()) == (
        list(STAGES[1:]),
        [first.release, second.release],
    )

    restored = registry.restore(1)
    assert registry.history() == [first.release, second.release, restored]
    assert (
        Path(restored, "model.npz").read_bytes()
        == Path(first.release, "model.npz").read_bytes()
    )
    executed_stages, _ = retrain(Settings(linear=LinearSettings(c=5)))
    assert (executed_stages, registry.current()) == ([], restored)

    write_labeled(labeled_path, learnable=False)
    executed_stages, rejected = retrain()
    assert (executed_stages, rejected.release, registry.current()) == (
        list(STAGES[:4]),
        None,
        restored,
    )
    assert "evaluate_test" not in rejected.stages
    assert '"rejected"' in Path(
        rejected.stages["quality_gate"].path, "quality_gate.json"
    ).read_text("utf-8")


def test_approved_model_is_promoted_only_after_passing_probe(spark, tmp_path):
    write_labeled(tmp_path / "labeled.parquet", learnable=True)
    for probe, outcome in ((CUE_WORDS[0], "rejected"), (CUE_WORDS[2], "promoted")):
        result = run_retraining(
            spark,
            f"{tmp_path}/labeled.parquet",
            (),
            f"{tmp_path}/run",
            urgent_probe=probe,
        )
        assert (result.deployment.outcome, result.release is not None) == (
            outcome,
            outcome == "promoted",
        )
        assert (
            ReleaseRegistry(spark, f"{tmp_path}/run/releases").current()
            == result.release
        )


def test_partially_written_stage_is_not_reused(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))

    def write_then_interrupt(path):
        spark.range(1).write.parquet(path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        store.run("step", {"sizes": (1, 2)}, write_then_interrupt)
    rerun = store.run(
        "step", {"sizes": (1, 2)}, lambda path: {"empty": not Path(path).exists()}
    )
    assert (rerun.reused, rerun.summary) == (False, {"empty": True})
    assert store.run("step", {"sizes": (1, 2)}, write_then_interrupt).reused


def test_parameters_and_input_are_validated_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="stop_after"):
        run_retraining(
            spark, f"{tmp_path}/labeled", (), f"{tmp_path}/run", stop_after="lunch"
        )
    with pytest.raises(FileNotFoundError):
        run_retraining(spark, f"{tmp_path}/labeled", (), f"{tmp_path}/run")
    with pytest.raises(FileNotFoundError):
        ReleaseRegistry(spark, f"{tmp_path}/releases").restore(1)
    assert not list(tmp_path.iterdir())


def test_same_candidate_passes_default_gate_and_fails_strict_gate(spark, tables):
    default, strict = records(queries.retrain_and_publish(spark, tables))
    for split, quota in compute_quotas(tables, CLEAN_LABELED_SQL).items():
        assert default[f"n_{split}"] == strict[f"n_{split}"] == sum(quota.values())
    assert default["validation_macro_f1"] == strict["validation_macro_f1"] >= 0.7
    assert (default["status"], default["published"]) == ("approved", True) and default[
        "test_macro_f1"
    ] >= 0.7
    assert (strict["status"], strict["published"], strict["test_macro_f1"]) == (
        "rejected",
        False,
        None,
    )


def test_repeated_runs_in_same_folder_execute_only_required_stages(spark, small_tables):
    rows = records(queries.retrain_restart(spark, small_tables))
    train, validation, test = (
        sum(quota.values())
        for quota in compute_quotas(small_tables, CLEAN_LABELED_SQL).values()
    )
    assert [row["action"] for row in rows] == [
        *["ran"] * 2 + ["not_reached"] * 3,
        *["skipped"] * 2 + ["ran"] * 3,
        *["skipped"] * 5,
        *["skipped"] * 3 + ["ran"] * 2,
        *["ran"] * 5,
    ]
    assert [row["n_rows"] for row in rows[-5:]] == [
        train + validation + test,
        train,
        validation,
        None,
        test,
    ]
    assert all(row["n_rows"] is None for row in rows if row["action"] != "ran")


def test_student_agrees_with_teacher_on_unseen_texts(spark, tables):
    rows = records(queries.distill_teacher(spark, tables))
    counts = {
        row["split"]: {
            level: row[f"n_{suffix}"] for level, suffix in LEVEL_SUFFIXES.items()
        }
        for row in rows
    }
    assert counts == compute_quotas(
        tables, f"FROM ({LABEL_CORPUS_SQL}) WHERE medical_abstract <> ''"
    )
    assert min(row["accuracy"] for row in rows) >= 0.7
