"""Test evaluation metrics, metric reports and the release gate."""

import json

import pytest

from acuity.errors import DataError, ReleaseGateError
from acuity.levels import LEVELS, NORMAL, URGENT
from acuity.operators.metrics import HEADLINE_METRICS
from acuity.plans.evaluation import (
    write_gate_report,
    write_gate_reports,
    load_metric_reports,
    require_approval,
    run_evaluation,
)
from acuity.plans.labeling import load_teacher_responses
from acuity.settings import GateSettings
from acuity.sources.tables import read_table
from tests.awkward_rows import report
from tests.support import make_df

SCHEMA = "medical_abstract string, triage_level string, split string"
DISABLED_GATE = GateSettings(enabled=False, min_macro_f1=None, min_urgent_recall=None)


class EchoModel:
    """Stub model that returns the input text as its prediction."""

    version = "parrot"

    def predict(self, df):
        return df.selectExpr("*", "medical_abstract AS predicted_level")


def make_df_from_confusion_matrix(spark, matrix):
    cells = [
        ((LEVELS[j], LEVELS[i], "validation"), n)
        for i, row in enumerate(matrix)
        for j, n in enumerate(row)
    ]
    return make_df(spark, SCHEMA, [row for row, n in cells for _ in range(n)])


@pytest.mark.parametrize(
    ("matrix", "headline"),
    [
        (
            [[619, 127, 4], [129, 488, 114], [1, 52, 150]],
            [0.7464, 0.7439, 0.7059, 0.7439, 0.7203],
        ),
        (
            [[620, 126, 5], [117, 509, 105], [1, 37, 165]],
            [0.768, 0.7782, 0.7325, 0.7782, 0.7496],
        ),
        ([[1, 0, 0], [0, 1, 0], [2, 0, 0]], [0.5, 0.6667, 0.4444, 0.6667, 0.5]),
        ([[3, 1, 0], [0, 0, 0], [0, 0, 0]], [0.75, 0.75, 0.5, 0.375, 0.4286]),
    ],
)
def test_metric_report_matches_confusion_matrix(spark, tmp_path, matrix, headline):
    run_evaluation(
        EchoModel(),
        make_df_from_confusion_matrix(spark, matrix),
        ["validation"],
        str(tmp_path),
    )
    metrics = json.loads((tmp_path / "validation_metrics.json").read_text("utf-8"))
    recalls = [counts[i] / max(sum(counts), 1) for i, counts in enumerate(matrix)]
    assert [metrics[name] for name in HEADLINE_METRICS] == headline
    assert (metrics["confusion_matrix"], metrics["confusion_matrix_labels"]) == (
        matrix,
        list(LEVELS),
    )
    assert [metrics["per_class"][level]["recall"] for level in LEVELS] == recalls
    assert metrics["per_class"]["macro avg"]["recall"] == pytest.approx(
        sum(recalls) / 3
    )

    gate_report = write_gate_report(
        spark,
        f"{tmp_path}/validation_metrics.json",
        f"{tmp_path}/gate.json",
        GateSettings(),
    )
    assert gate_report["passed"] == (min(headline[-1], recalls[-1]) >= 0.7)


@pytest.mark.parametrize(
    "rows",
    [
        [(NORMAL, NORMAL, "train")],
        [(NORMAL, "unknown", "test")],
        [(None, NORMAL, "test")],
    ],
)
def test_invalid_split_raises_without_writing_report(spark, tmp_path, rows):
    with pytest.raises(DataError):
        run_evaluation(
            EchoModel(), make_df(spark, SCHEMA, rows), ["test"], str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


@pytest.fixture
def judge(spark, tmp_path):
    def run_gate(metrics_json, settings=GateSettings()):
        (tmp_path / "metrics.json").write_text(metrics_json)
        gate_report = write_gate_report(
            spark, f"{tmp_path}/metrics.json", f"{tmp_path}/gate.json", settings
        )
        assert gate_report == json.loads((tmp_path / "gate.json").read_text("utf-8"))
        return gate_report

    return run_gate


def test_gate_report_includes_value_minimum_and_outcome_per_check(judge):
    gate_report = judge(report(macro_f1=0.7, recall=0.69, levels=[URGENT, NORMAL]))
    assert gate_report == {
        "status": "rejected",
        "passed": False,
        "split": "validation",
        "checks": {
            "required_classes": {
                "expected": list(LEVELS),
                "observed": [NORMAL, URGENT],
                "passed": False,
            },
            "macro_f1": {"value": 0.7, "minimum": 0.7, "passed": True},
            "urgent_recall": {"value": 0.69, "minimum": 0.7, "passed": False},
        },
        "failures": ["required_classes", "urgent_recall"],
    }
    with pytest.raises(ReleaseGateError, match="urgent_recall"):
        require_approval(gate_report)


def test_disabled_gate_passes_any_json_object_without_checks(judge):
    gate_report = judge('{"split": "test"}', DISABLED_GATE)
    assert gate_report == {
        "status": "disabled",
        "passed": True,
        "split": "test",
        "checks": {},
        "failures": [],
    }


@pytest.mark.parametrize(
    ("document", "settings", "reason"),
    [
        (report(split="test"), GateSettings(), "wrong_split"),
        (report(macro_f1="soon"), GateSettings(), "bad_structure"),
        ("", GateSettings(), "not_object"),
        ("[]", DISABLED_GATE, "not_object"),
    ],
)
def test_invalid_metric_report_raises_data_error(judge, document, settings, reason):
    with pytest.raises(DataError, match=reason):
        judge(document, settings)


def test_writes_gate_reports_and_quarantines_malformed_metric_reports(spark, tmp_path):
    reports_df = make_df(
        spark,
        "metric_reports",
        enumerate([report(), report(0.1), report(split="test"), "[", None]),
    )
    write_gate_reports(reports_df, f"{tmp_path}/gate", GateSettings())
    load_metric_reports(reports_df, f"{tmp_path}/quarantine")
    gate_reports_df = spark.read.json(f"{tmp_path}/gate").select(
        "report_id", "status", "checks.macro_f1.value"
    )
    assert sorted(gate_reports_df.collect()) == [
        (0, "approved", 0.75),
        (1, "rejected", 0.1),
    ]
    assert sorted(spark.read.parquet(f"{tmp_path}/quarantine").collect()) == [
        (3, "["),
        (4, None),
    ]


def test_invalid_teacher_responses_are_quarantined_unchanged(
    spark, awkward_tables, tmp_path
):
    outputs_df = read_table(spark, awkward_tables, "teacher_outputs")
    load_teacher_responses(outputs_df, 0.7, f"{tmp_path}/quarantine")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert repr(sorted(quarantined_df.collect())) == repr(
        sorted(outputs_df.where("output_id >= 5").collect())
    )
