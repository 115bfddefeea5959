"""End-to-end tests of the CLI commands, from raw files to a served model."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from acuity import cli
from acuity.plans.ingest import export_corpus
from acuity.queries.common import read_raw_corpus
from acuity.sources.csv import write_csv
from acuity.streaming.monitoring import RequestRates
from tests.awkward_rows import report
from tests.support import snapshot_mtimes


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Provide a runner that executes a command in the test Spark session and returns stdout as parsed JSON or text."""
    monkeypatch.setattr(cli, "build_session", lambda local_cores: spark)
    (tmp_path / "settings.toml").write_text(
        "[linear]\nmax_iterations = 10\n[network]\nmax_passes = 2\n[gate]\nmin_macro_f1 = 0.2\nmin_urgent_recall = 0"
    )

    def run_command(command, expected_status=0):
        assert (
            cli.main(["--settings", f"{tmp_path}/settings.toml", *command.split()])
            == expected_status
        )
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith(("{", "[")) else stdout

    return run_command


def test_pipeline_from_raw_files_to_scored_texts(spark, run, small_tables, tmp_path):
    out = tmp_path
    lexicon_arg = f"--lexicon {small_tables}/lexicon.parquet"
    export_corpus(*read_raw_corpus(spark, small_tables), f"{out}/raw")
    ingested = run(
        f"ingest --train {out}/raw/train --test {out}/raw/test --labels {out}/raw/labels --output {out}/all"
    )
    assert ingested == {"n_rows": 240}

    assert "urgent_score" in run(
        f"pilot --corpus {out}/all --size 3 --output {out}/pilot {lexicon_arg}"
    )
    conditions_arg = f"--conditions {small_tables}/condition_names.parquet"
    labeled = run(
        f"label --corpus {out}/all {conditions_arg} --output {out}/labeling {lexicon_arg}"
    )
    relabeled = run(
        f"relabel --input {labeled['output']} --threshold 0.9 --output {out}/stricter"
    )
    assert relabeled["n_rows"] == labeled["n_done"] > relabeled["n_changed"] > 0

    splits = run(f"split --labeling {out}/labeling --output {out}/splits")
    report_paths = run(
        f"explore --corpus {out}/all {conditions_arg} --output {out}/corpus-reports"
    )
    assert read_first_csv_row(report_paths[0])["n_train"] == "192"
    run(f"convert --input {labeled['output']} --output {out}/labeled.csv")
    for expected_status in (0, cli.EXIT_BAD_INPUT):
        run(
            f"import-checkpoint --input {out}/labeled.csv --output {out}/elsewhere",
            expected_status,
        )
    resumed = run(
        f"label --resume --corpus {out}/all {conditions_arg} --output {out}/elsewhere {lexicon_arg}"
    )
    # CSV cannot distinguish an empty string from null, so only the empty text misses the checkpoint and is rescored.
    assert (
        resumed["n_scored"]
        == spark.read.parquet(labeled["output"]).where("medical_abstract = ''").count()
    )
    run(f"inspect labels --input {out}/labeled.csv --output {out}/label-reports")
    assert (
        read_first_csv_row(f"{out}/label-reports/borderline.csv")["triage_level"]
        == "atenção"
    )
    run(f"inspect splits --input {out}/splits --output {out}/split-reports")
    assert read_first_csv_row(f"{out}/split-reports/leakage.csv")["passed"] == "true"

    trained = run(f"train --input {out}/splits --output {out}/model.npz")
    assert trained["n_rows"] == sum(splits["train"].values())
    metrics = run(
        f"evaluate --split validation --model {out}/model.npz --input {out}/splits --output {out}"
    )
    assert metrics["n_samples"] == sum(splits["validation"].values())
    assert (
        run(f"gate --metrics {out}/validation_metrics.json --output {out}/gate.json")[
            "status"
        ]
        == "approved"
    )

    run(f"export --model {out}/model.npz --output {out}/portable")
    model_args = f"--model {out}/model.npz --other {out}/portable"
    assert (
        run(
            f"compare-backends {model_args} --input {out}/splits --output {out}/parity.json"
        )["agreement"]
        == 1
    )
    run(
        f"score --model {out}/portable --input {out}/pilot/pilot.csv --output {out}/scored.csv"
    )
    assert "prob_urgente" in read_first_csv_row(f"{out}/scored.csv")


def test_csv_only_pipeline_from_scores_to_deployed_model(
    spark, run, small_tables, tmp_path
):
    out = tmp_path
    write_csv(
        spark.read.parquet(f"{small_tables}/labeled_abstracts.parquet").drop("row_id"),
        f"{out}/scored.csv",
    )
    run(
        f"relabel --input {out}/scored.csv --threshold 0.7 --levels-only --output {out}/relabeled.csv"
    )
    before = read_first_csv_row(f"{out}/scored.csv")
    after = read_first_csv_row(f"{out}/relabeled.csv")
    assert after == before | {"triage_level": after["triage_level"]}
    splits = run(f"split --input {out}/relabeled.csv --output {out}/splits.csv")
    assert read_first_csv_row(f"{out}/splits.csv/split=test").keys() == {
        *before,
        "row_no",
    }
    assert run(f"train --input {out}/splits.csv --output {out}/m.npz")["n_rows"] == sum(
        splits["train"].values()
    )
    run(f"export --model {out}/m.npz --output {out}/m.csv")
    common_args = f"--model {out}/m.npz --input {out}/splits.csv"
    assert (
        run(
            f"compare-backends {common_args} --other {out}/m.csv --output {out}/parity.json"
        )["max_delta_overall"]
        == 0
    )
    assert (
        run(f"deploy {common_args} --releases {out}/releases")["outcome"] == "promoted"
    )
    recovered = run(f"recover --releases {out}/releases --input {out}/splits.csv")
    assert recovered == {
        "finished": None,
        "damaged": [],
        "in_service": f"{out}/releases/000001",
    }
    run(f"score {common_args} --probability-map --output {out}/answers")
    assert sum(
        spark.read.parquet(f"{out}/answers").first().probabilities.values()
    ) == pytest.approx(1)


def test_pipeline_from_labeled_table_to_served_requests(run, small_tables, tmp_path):
    out = tmp_path
    retrained = run(
        f"retrain --input {small_tables}/labeled_abstracts.parquet --output {out}/run"
    )
    assert run(f"restore --releases {out}/run/releases --number 1") == {
        "release": retrained["release"]
    }
    input_dir = make_input_dir(small_tables, "predict_requests", out)
    assert "prob_urgente" in run(
        f"serve --model {out}/run/releases --input {input_dir} --output {out}/service"
    )


def test_model_experiment_commands(run, small_tables, tmp_path):
    input_arg = f"--input {small_tables}/split_abstracts.parquet"
    assert (
        run(f"train-network {input_arg} --output {tmp_path}/network")["n_passes"] == 2
    )
    assert (
        len(
            run(
                f"tune {input_arg} --max-features 50 --c 1 10 --output {tmp_path}/tuning"
            )
        )
        == 2
    )
    assert (
        len(
            run(
                f"cross-validate {input_arg} --folds 2 --seed 1 --output {tmp_path}/folds"
            )["folds"]
        )
        == 2
    )
    assert (
        len(
            run(
                f"compare-models {input_arg} --version v3 --output {tmp_path}/candidates"
            )
        )
        == 2
    )
    output_files = {path.name for path in tmp_path.glob("candidates/[a-z]*")}
    assert output_files == {
        "logreg_tfidf_v3.npz",
        "mlp_tfidf_v3.npz",
        "comparison_v3.json",
    }


def test_streaming_and_query_commands(spark, run, small_tables, tmp_path):
    run(
        f"monitor rates --input {make_input_dir(small_tables, 'request_log', tmp_path)} --output {tmp_path}/rates"
    )
    run(f"query request_rate --tables {small_tables} --output {tmp_path}/backfill")
    assert (
        RequestRates(spark, f"{tmp_path}/rates").read().count()
        == spark.read.parquet(f"{tmp_path}/backfill").count()
    )

    run(
        f"inspect service --input {small_tables}/request_log.parquet --output {tmp_path}/reports"
    )
    assert (
        float(read_first_csv_row(f"{tmp_path}/reports/warm_latency.csv")["p95_ms"]) > 0
    )

    lookup_args = f"--conditions {small_tables}/condition_names.parquet --lexicon {small_tables}/lexicon.parquet"
    input_dir = make_input_dir(small_tables, "raw_abstracts", tmp_path)
    assert "teacher-v2" in run(
        f"label-stream --input {input_dir} {lookup_args} --output {tmp_path}/live"
    )


def test_exit_status_distinguishes_rejection_from_bad_input(run, tmp_path):
    command = f"gate --metrics {tmp_path}/metrics.json --output {tmp_path}/gate.json"
    run(command, cli.EXIT_BAD_INPUT)
    assert not (tmp_path / "gate.json").exists()
    (tmp_path / "metrics.json").write_text(report(macro_f1=0.1))
    run(
        f"gate --metrics {tmp_path}/metrics.json --output {tmp_path}/./metrics.json",
        cli.EXIT_BAD_INPUT,
    )
    run(command, cli.EXIT_REJECTED)
    assert json.loads((tmp_path / "gate.json").read_text("utf-8"))["failures"] == [
        "macro_f1"
    ]


def test_output_cannot_overwrite_input_table(spark, run, small_tables, tmp_path):
    spark.read.parquet(f"{small_tables}/split_abstracts.parquet").write.parquet(
        f"{tmp_path}/rows", partitionBy="split"
    )
    before = snapshot_mtimes(tmp_path)
    run(
        f"convert --input {tmp_path}/rows/split=test --output {tmp_path}/rows/",
        cli.EXIT_BAD_INPUT,
    )
    assert snapshot_mtimes(tmp_path) == before


def read_first_csv_row(dataset_dir):
    parts = (
        part.read_text("utf-8").splitlines(keepends=True)
        for part in sorted(Path(dataset_dir).glob("*.csv"))
    )
    return next(row for lines in parts for row in csv.DictReader(lines))


def make_input_dir(tables_dir, table_name, parent_dir):
    input_dir = parent_dir / f"{table_name}-inbox"
    input_dir.mkdir()
    pq.write_table(
        pq.read_table(f"{tables_dir}/{table_name}.parquet"),
        input_dir / "delivery.parquet",
    )
    return input_dir
