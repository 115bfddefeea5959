"""Tests for training, persistence and inference of the linear model and the neural network."""

import json
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from acuity.errors import DataError
from acuity.functions.terms import Analyzer
from acuity.levels import ATTENTION, LEVELS, NORMAL, PROBABILITY_COLUMNS
from acuity.models import network, portable
from acuity.models.classifier import Layer, TextClassifier, softmax
from acuity.models.descent import LocalTrainer, init_weights, unflatten_layers
from acuity.operators.features import learn_vocabulary
from acuity.operators.splitting import count_levels
from acuity.plans.evaluation import compare_backends
from acuity.plans.training import run_export, run_network_training, run_training
from acuity.queries import training as queries
from acuity.queries.common import stop_words, load_stored_model
from acuity.settings import FeatureSettings, NetworkSettings, Settings
from acuity.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    make_df,
    records,
    collect_sorted_rows,
    run_sql,
    work_done,
)

SCHEMA = "medical_abstract string, triage_level string"
CUE_WORDS = ("routine checkup", "persistent cough", "cardiac arrest")
FAST_NETWORK_SETTINGS = NetworkSettings(
    hidden_units=(16, 8), learning_rate=0.05, batch_size=10, min_shards=2, max_passes=4
)


@pytest.fixture(scope="module")
def separable(spark):
    return make_df(
        spark,
        SCHEMA,
        [
            (f"{CUE_WORDS[i % 3]} in ward w{i % 7} bed b{i}", LEVELS[i % 3])
            for i in range(120)
        ],
    )


def reference_probabilities(features, labels, is_train):
    """Return probabilities from a class-balanced logistic regression fitted to convergence by gradient descent."""
    x = features[is_train]
    y_onehot = np.eye(3)[labels[is_train]]
    sample_weights = (len(x) / (3 * y_onehot.sum(axis=0)))[labels[is_train], None]
    weights = np.zeros((x.shape[1], 3))
    intercepts = np.zeros(3)
    for _ in range(3000):
        error = sample_weights * (softmax(x @ weights + intercepts) - y_onehot)
        grad = x.T @ error + weights
        weights -= grad / len(x)
        intercepts -= error.sum(axis=0) / len(x)
    assert np.abs(grad).max() < 1e-6
    return softmax(features @ weights + intercepts)


@pytest.fixture
def scattered_tables(spark, small_tables, tmp_path, monkeypatch):
    """Provide the small tables with splits in four files and a minimal partition size, so each fit step runs four tasks."""
    monkeypatch.setattr("acuity.operators.features.MIN_PART_BYTES", 1)
    for table_path in Path(small_tables).glob("*.parquet"):
        if table_path.stem != "split_abstracts":
            (tmp_path / table_path.name).symlink_to(table_path)
    splits_df = read_table(spark, small_tables, "split_abstracts")
    splits_df.repartition(4).write.parquet(f"{tmp_path}/split_abstracts.parquet")
    assert (
        read_table(spark, str(tmp_path), "split_abstracts").rdd.getNumPartitions() == 4
    )
    return str(tmp_path)


@pytest.mark.parametrize("data", ["small_tables", "scattered_tables", "awkward_tables"])
def test_linear_model_converges_to_reference_optimum(request, spark, data):
    data_dir = request.getfixturevalue(data)
    predictions = records(queries.train_classifier(spark, data_dir))
    tfidf_entries = collect_sorted_rows(run_sql(data_dir, queries.TFIDF_WEIGHTS_SQL))
    row_index = {row["row_id"]: i for i, row in enumerate(predictions)}
    term_index = {
        term: j for j, term in enumerate({term for _, term, _ in tfidf_entries})
    }
    features = np.zeros((len(row_index), len(term_index)))
    for row_id, term, weight in tfidf_entries:
        features[row_index[row_id], term_index[term]] = weight

    labels = np.array([LEVELS.index(row["triage_level"]) for row in predictions])
    expected = reference_probabilities(
        features, labels, np.array([row["split"] == "train" for row in predictions])
    )
    actual = np.array(
        [[row[column] for column in PROBABILITY_COLUMNS] for row in predictions]
    )
    assert len(predictions) == len(run_sql(data_dir, "FROM split_abstracts"))
    assert np.abs(actual - expected).max() < 0.01
    assert [row["predicted_level"] for row in predictions] == [
        LEVELS[i] for i in actual.argmax(axis=1)
    ]


def test_saved_and_exported_model_predictions_match(spark, separable, tmp_path):
    report = run_training(separable, ("in",), f"{tmp_path}/model.npz", version="v9")
    sizes = run_export(spark, f"{tmp_path}/model.npz", f"{tmp_path}/table")
    saved_model = TextClassifier.load(spark, f"{tmp_path}/model.npz")
    exported_model = portable.from_table(
        spark.read.parquet(f"{tmp_path}/table"), "v9", Analyzer(("in",))
    )
    assert (
        report.n_rows == 120
        and min(report.train_seconds, sizes.model_bytes, sizes.portable_bytes) > 0
    )
    assert (
        saved_model.predict(separable)
        .where("predicted_level != triage_level")
        .isEmpty()
    )
    assert_tables_equal(
        exported_model.predict(separable), saved_model.predict(separable)
    )


def test_oversized_model_falls_back_to_join_with_same_predictions(
    spark, awkward_tables
):
    terms_df = read_table(spark, awkward_tables, "model_terms")
    raw_df = read_table(spark, awkward_tables, "raw_abstracts")
    analyzer = Analyzer(stop_words(spark, awkward_tables))
    in_memory_model, join_model = (
        portable.from_table(terms_df, "v2", analyzer, max_terms) for max_terms in (5, 4)
    )
    assert isinstance(in_memory_model, TextClassifier) and isinstance(
        join_model, portable.JoinedClassifier
    )
    assert_tables_equal(
        join_model.predict(raw_df.union(raw_df)),
        in_memory_model.predict(raw_df.union(raw_df)),
    )
    assert (
        in_memory_model.predict(raw_df.where("medical_abstract = '---'"))
        .first()
        .predicted_level
        == ATTENTION
    )


def test_export_contains_vocabulary_and_matches_saved_model(spark, awkward_tables):
    exported_df = queries.export_portable_model(spark, awkward_tables)
    expected_sql = (
        f"SELECT term, idf FROM ({queries.FIT_VOCABULARY_SQL}) UNION ALL SELECT '', 1"
    )
    assert_tables_equal(
        exported_df.select("term", "idf"), run_sql(awkward_tables, expected_sql)
    )
    parity = queries.portable_model_parity(spark, awkward_tables).first()
    assert parity.agreement == 1 and parity.max_delta_overall < 1e-6


def test_parity_check_detects_probability_drift_when_levels_agree(
    spark, awkward_tables, tmp_path
):
    model = load_stored_model(spark, awkward_tables)
    scaled_model = replace(
        model, layers=(Layer(*(1.01 * param for param in model.layers[0])),)
    )
    splits_df = read_table(spark, awkward_tables, "split_abstracts")
    comparison = compare_backends(
        model, scaled_model, splits_df, f"{tmp_path}/parity.json"
    ).first()
    assert comparison.n_disagreements == 0 and comparison.max_delta_overall > 1e-4


def test_missing_model_raises(spark, awkward_tables, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_export(spark, f"{tmp_path}/model.npz", f"{tmp_path}/table")
    with pytest.raises(DataError, match="v7"):
        portable.from_table(
            read_table(spark, awkward_tables, "model_terms"), "v7", Analyzer()
        )


def test_training_requires_all_levels_and_nonempty_vocabulary(
    spark, separable, tmp_path
):
    with pytest.raises(DataError, match="levels_valid"):
        run_training(
            separable.where(f"triage_level != '{NORMAL}'"), (), f"{tmp_path}/model.npz"
        )
    with pytest.raises(DataError, match="no term"):
        run_training(
            make_df(spark, SCHEMA, [("same text", level) for level in LEVELS]),
            (),
            f"{tmp_path}/model.npz",
        )
    assert not list(tmp_path.iterdir())


def test_network_gradient_matches_finite_differences():
    sizes = (6, 4, 3, 3)
    settings = NetworkSettings(l2_penalty=0.1)
    # Random biases keep pre-activations away from zero, where ReLU is not differentiable.
    weights = np.random.default_rng(0).normal(size=init_weights(sizes, 0).shape)
    batch = (
        np.random.default_rng(0).random((5, 4)),
        np.array([5, 0, 2, 3]),
        np.array([0, 1, 2, 2, 0]),
    )

    def objective(params):
        penalty = (
            sum((layer.weights**2).sum() for layer in unflatten_layers(params, sizes))
            * settings.l2_penalty
            / 2
        )
        return (LocalTrainer(params, sizes, settings).gradient(*batch)[0] + penalty) / 5

    numerical_grad = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert LocalTrainer(weights, sizes, settings).gradient(*batch)[1] == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_local_trainer_matches_reference_adam():
    sizes = (2, 3, 3)
    settings = NetworkSettings(batch_size=1, learning_rate=0.001)
    examples = pa.record_batch(
        {"features": [{"indices": [1], "values": [1.0]}] * 3, "label": [0, 2, 1]}
    )
    weights = init_weights(sizes, 0).astype(np.float64)
    trainer = LocalTrainer(weights, sizes, settings)
    trainer.learn(examples)

    moment1 = moment2 = 0
    for step, label in enumerate([0, 2, 1], 1):
        _, grad = LocalTrainer(weights, sizes, settings).gradient(
            np.ones((1, 1)), np.array([1]), np.array([label])
        )
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.999 * moment2 + 0.001 * grad**2
        weights = weights - 0.001 * moment1 / (1 - 0.9**step) / (
            np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8
        )
    assert trainer.weights == pytest.approx(weights, abs=1e-12)


@pytest.mark.parametrize(
    ("merits", "stalled"),
    [
        ([0.5], 0),
        ([0.5, 0.5, 0.4], 2),
        ([0.5, 0.4, 0.6], 0),
        ([0.5, 0.50006, 0.50012], 2),
    ],
)
def test_epoch_is_stalled_unless_it_beats_best_score_by_tolerance(merits, stalled):
    assert network.count_stalled_epochs(merits, NetworkSettings()) == stalled


@pytest.mark.parametrize("n_rows", [30, 1200])
def test_report_records_effective_learning_rate_and_shard_count(
    spark, tmp_path, n_rows
):
    df = make_df(
        spark,
        SCHEMA,
        [(f"{CUE_WORDS[i % 3]} w{i % 7}", LEVELS[min(i, 2)]) for i in range(n_rows)],
    )
    settings = Settings(
        network=NetworkSettings(
            early_stopping=False, max_passes=1, max_shard_rows=150, batch_size=999
        )
    )
    fit = run_network_training(
        df.selectExpr("*", "'train' AS split"),
        (),
        str(tmp_path),
        settings,
        measure_on=(),
    )
    report = json.loads((tmp_path / "mlp_tfidf.json").read_text("utf-8"))
    # The size of Adam's first update equals the learning rate, and every shard steps towards the majority class.
    assert fit.model.layers[-1].bias[2] == pytest.approx(
        report["settings"]["network"]["learning_rate"], rel=1e-3
    )
    assert report["n_shards"] == max(4, n_rows // 150)


def test_texts_are_shuffled_once_before_training(spark):
    text_expr = "concat_ws(' ', 'case', transform(sequence(1, 40), i -> md5(string(100 * id + i))))"
    level_expr = f"array{LEVELS}[id % 3]"
    df = spark.range(600).selectExpr(
        "id AS row_id",
        f"{text_expr} AS medical_abstract",
        f"{level_expr} AS triage_level",
    )
    vocabulary = learn_vocabulary(df, 600, (), FeatureSettings(max_df=1))
    with work_done(spark) as baseline_metrics:
        df.repartition(4).write.format("noop").mode("append").save()
    with work_done(spark) as training_metrics:
        fit = network.fit_network(
            df,
            dict.fromkeys(LEVELS, 200),
            vocabulary,
            replace(FAST_NETWORK_SETTINGS, max_passes=1),
        )
    assert (
        fit.n_holdout == 90
        and 1
        <= training_metrics["bytes_shuffled"] / baseline_metrics["bytes_shuffled"]
        < 1.2
    )


def test_duplicate_texts_without_ids_get_balanced_shards_and_exact_holdout(spark):
    df = make_df(
        spark,
        SCHEMA,
        [("hot text", LEVELS[0])] * 2400
        + [("other text", level) for level in LEVELS[1:]],
    )
    vocabulary = learn_vocabulary(df, 2402, (), FeatureSettings(max_df=1))
    shards_df = network._build_shards(
        df, dict(zip(LEVELS, (2000, 1, 0))), vocabulary, 4, seed=0
    ).select("shard", "held_out")
    shard_ids, held_out = np.array(collect_sorted_rows(shards_df)).T
    assert held_out.sum() == 401 and np.bincount(shard_ids).max() < 700


def test_network_training_is_independent_of_partitioning_and_merge_tree(
    separable, monkeypatch
):
    counts = count_levels(separable)
    vocabulary = learn_vocabulary(separable, 120, (), FeatureSettings())
    settings = replace(
        FAST_NETWORK_SETTINGS, early_stopping=False, max_passes=2, min_shards=5
    )
    flat_fit = network.fit_network(separable, counts, vocabulary, settings)
    monkeypatch.setattr(network, "MAX_MERGE_BYTES", 1)
    tree_fit = network.fit_network(
        separable.repartition(3), counts, vocabulary, settings
    )
    assert (flat_fit.n_fit, flat_fit.n_holdout, flat_fit.best_pass) == (120, 0, 2)
    assert tree_fit.model.layers[0].weights == pytest.approx(
        flat_fit.model.layers[0].weights, abs=1e-3
    )


def test_network_training_saves_model_and_report(spark, separable, tmp_path):
    splits_df = separable.selectExpr("*", "explode(array('train', 'test')) AS split")
    fit = run_network_training(
        splits_df,
        (),
        str(tmp_path),
        Settings(network=FAST_NETWORK_SETTINGS),
        measure_on=["test"],
    )
    report = json.loads((tmp_path / "mlp_tfidf.json").read_text("utf-8"))
    assert (
        report["n_passes"],
        report["test"]["accuracy"],
        report["settings"]["network"]["seed"],
    ) == (4, 1, 42)
    saved_model = TextClassifier.load(spark, f"{tmp_path}/mlp_tfidf.npz")
    assert_tables_equal(saved_model.predict(separable), fit.model.predict(separable))
    with pytest.raises(DataError, match="linear"):
        portable.to_table(spark, fit.model)


def test_training_restores_best_epoch_weights(separable):
    fit_args = (
        separable,
        count_levels(separable),
        learn_vocabulary(separable, 120, (), FeatureSettings()),
    )
    full_fit = network.fit_network(*fit_args, FAST_NETWORK_SETTINGS)
    best_epoch_fit = network.fit_network(
        *fit_args, replace(FAST_NETWORK_SETTINGS, max_passes=full_fit.best_pass)
    )
    assert full_fit.best_pass < len(full_fit.passes)
    assert (
        full_fit.model.layers[0].weights == best_epoch_fit.model.layers[0].weights
    ).all()


def test_early_stopping_triggers_when_patience_is_exhausted(spark, awkward_tables):
    history = records(queries.mlp_early_stopping(spark, awkward_tables))
    accuracies = [row["holdout_accuracy"] for row in history]
    best_epoch = accuracies.index(max(accuracies)) + 1
    n_train = len(run_sql(awkward_tables, "FROM split_abstracts WHERE split = 'train'"))
    assert [row["epoch"] for row in history] == list(range(1, best_epoch + 14))
    assert [row["epoch"] for row in history if row["is_best"]] == [best_epoch]
    assert (
        history[0]["n_holdout"]
        == n_train - history[0]["n_fit"]
        == math.ceil(0.15 * n_train)
    )
    assert 0 <= history[-1]["loss"] < history[0]["loss"]


def test_network_generalizes_to_unseen_rows(spark, tables):
    predictions = records(queries.train_mlp(spark, tables))
    assert len(predictions) == len(
        run_sql(tables, "FROM split_abstracts WHERE split <> 'train'")
    )
    assert all(
        sum(row[column] for column in PROBABILITY_COLUMNS) == pytest.approx(1)
        for row in predictions
    )
    assert (
        np.mean([row["predicted_level"] == row["triage_level"] for row in predictions])
        >= 0.75
    )


def test_both_models_are_evaluated_on_validation_split(spark, tables):
    metrics_by_model = {
        row["model"]: row for row in records(queries.compare_models(spark, tables))
    }
    split_sizes = dict(
        collect_sorted_rows(
            run_sql(
                tables, "SELECT split, count(*) FROM split_abstracts GROUP BY split"
            )
        )
    )
    assert (
        metrics_by_model["logreg_tfidf"]["accuracy"] >= 0.78
        and metrics_by_model["mlp_tfidf"]["accuracy"] >= 0.75
    )
    for row in metrics_by_model.values():
        assert (row["version"], row["n_train"], row["n_validation"]) == (
            "v2",
            split_sizes["train"],
            split_sizes["validation"],
        )
        assert row["train_seconds"] > 0 and row["model_size_mb"] > 0
