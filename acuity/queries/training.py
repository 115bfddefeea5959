"""Queries for text feature extraction and student model training."""

from __future__ import annotations

from dataclasses import asdict, astuple
from string import digits

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from acuity.functions.terms import Analyzer
from acuity.functions.vectors import count_stored_entries
from acuity.levels import EVALUATION_SPLITS, SPLITS, LEVEL_SUFFIXES
from acuity.models import portable
from acuity.models.classifier import TextClassifier
from acuity.models.stages import LevelClassifier, TermFeatures
from acuity.operators import features
from acuity.operators.datasets import filter_splits
from acuity.operators.frames import create_literal_df
from acuity.plans.chains import run_pipeline_scoring, run_pipeline_training
from acuity.plans.cross_validation import run_cross_validation
from acuity.plans.distillation import run_distillation
from acuity.plans.evaluation import compare_backends
from acuity.plans.releases import MODEL_FILE
from acuity.plans.retraining import STAGES, run_retraining
from acuity.plans.training import (
    compare_candidates,
    run_export,
    run_network_training,
    run_training,
)
from acuity.plans.tuning import run_tuning
from acuity.queries import sql_parts as sql
from acuity.queries.common import (
    default_teacher,
    read_raw_corpus,
    read_split,
    stop_words,
)
from acuity.settings import FeatureSettings, GateSettings, Settings
from acuity.sources.scratch import create_scratch_dir
from acuity.sources.tables import SCHEMAS, read_table, table_path


def analyze_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Count each text's unigrams and bigrams, from which the classifier's features are built."""
    texts_df = read_table(spark, tables, "split_abstracts").selectExpr(
        "row_id", "medical_abstract"
    )
    return features.term_counts(texts_df, Analyzer(stop_words(spark, tables)))


ANALYZE_TERMS_SQL = f"SELECT row_id, term, count(*) AS term_count FROM {sql.term_occurrences('split_abstracts')} GROUP BY ALL"


def fit_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a pruned vocabulary and its inverse document frequencies on the train split."""
    train_df = read_split(spark, tables, "train")
    analyzer = Analyzer(stop_words(spark, tables))
    return spark.createDataFrame(
        features.build_vocabulary_table(
            train_df, train_df.count(), analyzer, FeatureSettings()
        )
    )


FIT_VOCABULARY_SQL = f"""
WITH train AS (FROM split_abstracts WHERE split = 'train'),
kept AS (
    SELECT term, count(DISTINCT row_id) AS doc_count, count(*) AS total_count FROM {sql.term_occurrences("train")}
    GROUP BY term HAVING doc_count BETWEEN 2 AND 0.95 * (SELECT count(*) FROM train)
    ORDER BY total_count DESC, term LIMIT 5000)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, doc_count, total_count,
       ln((1 + (SELECT count(*) FROM train)) / (1 + doc_count)) + 1 AS idf
FROM kept"""


def tfidf_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Compute L2-normalized TF-IDF features for all splits using the train split's vocabulary."""
    train_df = read_split(spark, tables, "train")
    vocabulary = features.learn_vocabulary(
        train_df, train_df.count(), stop_words(spark, tables), FeatureSettings()
    )
    texts_df = read_table(spark, tables, "split_abstracts").selectExpr(
        "row_id", "medical_abstract"
    )
    return features.term_weights(texts_df, vocabulary)


TFIDF_WEIGHTS_SQL = f"""
SELECT row_id, term, x / sqrt(sum(x * x) OVER (PARTITION BY row_id)) AS weight
FROM (SELECT row_id, term, (1 + ln(term_count)) * idf AS x
      FROM ({ANALYZE_TERMS_SQL}) JOIN ({FIT_VOCABULARY_SQL}) USING (term))"""


def train_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the class-balanced linear model, then reload it and score every split."""
    model = TextClassifier.load(spark, _trained_model_path(spark, tables))
    return model.predict(read_table(spark, tables, "split_abstracts")).drop(
        "medical_abstract"
    )


def export_portable_model(spark: SparkSession, tables: str) -> DataFrame:
    """Export the trained linear model as a table of terms and weights."""
    output_path = f"{create_scratch_dir(spark, 'export')}/model_terms"
    run_export(spark, _trained_model_path(spark, tables), output_path)
    return (
        spark.read.schema(SCHEMAS["model_terms"])
        .parquet(output_path)
        .drop("model_version")
    )


def portable_model_parity(spark: SparkSession, tables: str) -> DataFrame:
    """Check prediction parity on the test split between the saved model and a new export scored only by SQL joins."""
    folder = create_scratch_dir(spark, "export")
    model_path = _trained_model_path(spark, tables)
    run_export(spark, model_path, f"{folder}/model_terms.parquet")
    model = TextClassifier.load(spark, model_path)
    model_terms_df = read_table(spark, folder, "model_terms")
    portable_model = portable.from_table(
        model_terms_df, model.version, model.vocabulary.analyzer, max_terms=0
    )
    return compare_backends(
        model,
        portable_model,
        read_split(spark, tables, "test"),
        f"{folder}/parity.json",
    )


def train_mlp(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the MLP challenger model, then score the validation and test splits."""
    splits_df = read_table(spark, tables, "split_abstracts")
    result = run_network_training(
        splits_df, stop_words(spark, tables), create_scratch_dir(spark, "network")
    )
    return result.model.predict(filter_splits(splits_df, EVALUATION_SPLITS)).drop(
        "medical_abstract"
    )


def mlp_early_stopping(spark: SparkSession, tables: str) -> DataFrame:
    """Return the MLP's loss and holdout accuracy per epoch, with early stopping on holdout accuracy."""
    splits_df = read_table(spark, tables, "split_abstracts")
    result = run_network_training(
        splits_df,
        stop_words(spark, tables),
        create_scratch_dir(spark, "network"),
        measure_on=(),
    )
    return create_literal_df(
        spark,
        "epoch int, n_fit bigint, n_holdout bigint, loss double, holdout_accuracy double, is_best boolean",
        (
            (epoch, result.n_fit, result.n_holdout, *metrics, epoch == result.best_pass)
            for epoch, metrics in enumerate(result.passes, 1)
        ),
    )


def compare_models(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the linear model and the MLP challenger on validation metrics, training time and model size."""
    splits_df = read_table(spark, tables, "split_abstracts")
    candidates = compare_candidates(
        splits_df, stop_words(spark, tables), create_scratch_dir(spark, "candidates")
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(candidate) for candidate in candidates])
    )


def tune_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Grid-search two vocabulary sizes and three C values on validation. Only the selected model is tested and saved."""
    splits_df = read_table(spark, tables, "split_abstracts")
    folder = create_scratch_dir(spark, "tuning")
    trials = run_tuning(
        splits_df,
        stop_words(spark, tables),
        folder,
        vocabulary_sizes=(1000, 5000),
        c_values=(0.1, 1, 10),
    )
    schema = (
        "max_features int, c double, n_terms int, objective double, validation_macro_f1 double, "
        "validation_urgent_recall double, status string, selected boolean, test_macro_f1 double, "
        "test_urgent_recall double"
    )
    return create_literal_df(spark, schema, map(astuple, trials))


def compose_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Fit, save and reload a pipeline that replaces digits with spaces, and return class probabilities per raw text."""
    folder = create_scratch_dir(spark, "chain")
    mask_digits_expr = f"translate(medical_abstract, '{digits}', '{' ' * len(digits)}')"
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {mask_digits_expr} AS without_digits FROM __THIS__"
        ),
        TermFeatures(inputCol="without_digits", stopWords=stop_words(spark, tables)),
        LevelClassifier(),
    ]
    run_pipeline_training(
        Pipeline(stages=stages), read_split(spark, tables, "train"), f"{folder}/model"
    )
    raw_df = read_table(spark, tables, "raw_abstracts")
    n_terms = count_stored_entries(features.FEATURES).alias("n_terms")
    return run_pipeline_scoring(
        f"{folder}/model", raw_df, f"{folder}/answers", n_terms
    ).selectExpr(
        "row_id",
        "source_file",
        "n_terms",
        "predicted_level",
        "explode(probabilities) AS (level, probability)",
    )


def cross_validate_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Return out-of-fold predictions for the train split from five-fold cross-validation grouped by text."""
    train_df = read_split(spark, tables, "train")
    folder = create_scratch_dir(spark, "cross-validation")
    predictions_df, _ = run_cross_validation(
        train_df, stop_words(spark, tables), folder
    )
    return predictions_df


def retrain_and_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Check one retrained candidate against default and strict quality gates. Test and publish it only if approved."""
    folder = create_scratch_dir(spark, "retraining")
    stopwords = stop_words(spark, tables)
    labeled_path = table_path(tables, "labeled_abstracts")
    candidate_path = f"{folder}/candidate"
    rows = []
    for gate, min_score in (("default", 0.7), ("strict", 1.0)):
        settings = Settings(
            gate=GateSettings(min_macro_f1=min_score, min_urgent_recall=min_score)
        )
        result = run_retraining(
            spark,
            labeled_path,
            stopwords,
            candidate_path,
            settings,
            release_folder=f"{folder}/{gate}",
        )
        split_sizes = [result.summary("split")["sizes"][split] for split in SPLITS]
        validation_metrics, test_metrics = (
            [
                result.summary(stage).get(metric)
                for metric in ("macro_f1", "urgent_recall")
            ]
            for stage in ("evaluate_validation", "evaluate_test")
        )
        status = result.summary("quality_gate")["status"]
        rows.append(
            (
                gate,
                min_score,
                *split_sizes,
                *validation_metrics,
                status,
                *test_metrics,
                result.release is not None,
            )
        )
    schema = (
        "gate string, minimum double, n_train bigint, n_validation bigint, n_test bigint, validation_macro_f1 double, "
        "validation_urgent_recall double, status string, test_macro_f1 double, test_urgent_recall double, "
        "published boolean"
    )
    return create_literal_df(spark, schema, rows)


def retrain_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Report each stage's status across five runs: stopped early, resumed, unchanged, gate disabled and forced."""
    folder = create_scratch_dir(spark, "retraining")
    stopwords = stop_words(spark, tables)
    lenient_settings = Settings(gate=GateSettings(min_macro_f1=0, min_urgent_recall=0))
    ungated_settings = Settings(gate=GateSettings(enabled=False))
    run_options = (
        {"settings": lenient_settings, "stop_after": "train"},
        {"settings": lenient_settings},
        {"settings": lenient_settings},
        {"settings": ungated_settings},
        {"settings": ungated_settings, "force": True},
    )
    rows = []
    for run_no, options in enumerate(run_options, 1):
        stage_results = run_retraining(
            spark, table_path(tables, "labeled_abstracts"), stopwords, folder, **options
        ).stages
        for stage in STAGES:
            if stage not in stage_results:
                rows.append((run_no, stage, "not_reached", None))
            elif stage_results[stage].reused:
                rows.append((run_no, stage, "skipped", None))
            else:
                rows.append(
                    (run_no, stage, "ran", stage_results[stage].summary.get("n_rows"))
                )
    return create_literal_df(
        spark, "run_no int, stage string, action string, n_rows bigint", rows
    )


def distill_teacher(spark: SparkSession, tables: str) -> DataFrame:
    """Distill the teacher into a student model on the raw corpus and return their agreement metrics per split."""
    teacher = default_teacher(spark, tables)
    stopwords = stop_words(spark, tables)
    metrics_df = run_distillation(
        *read_raw_corpus(spark, tables),
        teacher,
        stopwords,
        create_scratch_dir(spark, "distillation"),
    )
    support_exprs = (
        f"per_class[{i}].support AS n_{suffix}"
        for i, suffix in enumerate(LEVEL_SUFFIXES.values())
    )
    return metrics_df.selectExpr(
        "split",
        "n_samples AS n_rows",
        *support_exprs,
        "accuracy",
        "macro_f1",
        "urgent_recall",
    )


def _trained_model_path(spark: SparkSession, tables: str) -> str:
    path = f"{create_scratch_dir(spark, 'training')}/{MODEL_FILE}"
    run_training(read_split(spark, tables, "train"), stop_words(spark, tables), path)
    return path
