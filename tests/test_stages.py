"""Tests for the feature extraction and classifier MLlib pipeline stages."""

import re

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler

from acuity.errors import DataError
from acuity.levels import LEVELS
from acuity.models.classifier import TextClassifier, probability_map
from acuity.models.stages import (
    LevelClassifier,
    TermFeatures,
    to_text_classifier,
    to_pipeline_model,
)
from acuity.plans.training import run_training
from acuity.queries import training as queries
from acuity.queries.common import read_split, stop_words
from acuity.settings import FeatureSettings, LinearSettings
from tests.plain_model import reference_predictions
from tests.support import make_df, records, collect_sorted_rows, run_sql

SCHEMA = "medical_abstract string, triage_level string"


@pytest.fixture(scope="module")
def train(spark):
    return make_df(
        spark,
        SCHEMA,
        [
            (f"cue{i % 3} in ward w{i % 7} bed b{i % 11}", LEVELS[i % 3])
            for i in range(90)
        ],
    )


def test_reloaded_pipeline_predictions_match_single_file_model(spark, train, tmp_path):
    Pipeline(stages=[TermFeatures(stopWords=["in"]), LevelClassifier()]).fit(
        train
    ).save(f"{tmp_path}/chain")
    pipeline_model = PipelineModel.load(f"{tmp_path}/chain")
    to_text_classifier(pipeline_model).save(spark, f"{tmp_path}/chain.npz")
    run_training(train, ("in",), f"{tmp_path}/trained.npz")
    exported, trained = (
        TextClassifier.load(spark, f"{tmp_path}/{name}.npz")
        for name in ("chain", "trained")
    )
    assert exported.layers[0].weights == pytest.approx(
        trained.layers[0].weights, abs=1e-3
    )

    texts_df = train.union(
        make_df(spark, SCHEMA, [(None, None), ("", None), ("unknown words", None)])
    )
    scored_df = exported.predict(texts_df)
    expected = scored_df.select(
        *texts_df.columns, "predicted_level", probability_map(scored_df)
    ).collect()
    for model in (pipeline_model, to_pipeline_model(exported)):
        assert model.transform(texts_df).drop("features").collect() == expected
    assert expected[-3][2:] == (None, None) and expected[-1][-1].keys() == set(LEVELS)


def test_save_and_load_preserve_settings_and_user_stages(spark, train, tmp_path):
    df = train.selectExpr(
        "'same words' AS note", "triage_level AS truth", "ascii(triage_level) AS `a.b`"
    )
    features = TermFeatures(inputCol="note", outputCol="terms", maxDf=1).setParams(
        ngramRange=(1, 1)
    )
    classifier = LevelClassifier(
        labelCol="truth", predictionCol="guess", balanced=False
    )
    sql_stage = SQLTransformer(
        statement="SELECT *, (`a.b` - 108) / 5 AS measure FROM __THIS__"
    )
    stages = [
        sql_stage,
        features,
        VectorAssembler(inputCols=["terms", "measure"], outputCol="features"),
        classifier,
    ]
    Pipeline(stages=stages).fit(df, {classifier.c: 50, features.maxFeatures: 1}).save(
        f"{tmp_path}/chain"
    )

    pipeline_model = PipelineModel.load(f"{tmp_path}/chain")
    assert pipeline_model.stages[1].getSettings() == FeatureSettings(
        (1, 1), max_df=1, max_features=1
    )
    assert pipeline_model.stages[3].getSettings() == LinearSettings(
        c=50, balanced=False
    )
    predictions_df = pipeline_model.transform(df)
    assert predictions_df.columns[:3] == df.columns and all(
        row.guess == row.truth for row in predictions_df.collect()
    )
    with pytest.raises(DataError, match="already has"):
        pipeline_model.stages[3].transform(predictions_df)
    with pytest.raises(ValueError, match="other stages"):
        to_text_classifier(pipeline_model)


@pytest.mark.parametrize(
    ("columns", "condition", "complaint"),
    [
        (["triage_level"], "true", "lacks the columns"),
        (["medical_abstract"], "true", "lacks the columns"),
        (["*"], "false", "must have rows"),
        (
            [
                "nullif(medical_abstract, 'cue0 in ward w0 bed b0') AS medical_abstract",
                "triage_level",
            ],
            "true",
            "no null",
        ),
        (
            ["medical_abstract", "nullif(triage_level, 'normal') AS triage_level"],
            "true",
            "no_nulls",
        ),
        (["*"], "triage_level != 'normal'", "levels_valid"),
    ],
)
def test_rejects_invalid_training_data(train, columns, condition, complaint):
    with pytest.raises(DataError, match=complaint):
        Pipeline(stages=[TermFeatures(), LevelClassifier()]).fit(
            train.where(condition).selectExpr(*columns)
        )


def test_composed_classifier_matches_reference_on_texts_with_digits_removed(
    spark, small_tables
):
    train_rows = collect_sorted_rows(
        read_split(spark, small_tables, "train").select(
            "medical_abstract", "triage_level"
        )
    )
    raw_rows = collect_sorted_rows(
        run_sql(small_tables, "SELECT row_id, medical_abstract FROM raw_abstracts")
    )
    cleaned_texts = {
        row_id: re.sub("[0-9]", " ", text)
        for row_id, text in raw_rows
        if (text or "").strip()
    }
    train_rows = [(re.sub("[0-9]", " ", text), level) for text, level in train_rows]
    n_terms, expected_probs = reference_predictions(
        train_rows, cleaned_texts.values(), stop_words(spark, small_tables)
    )

    results = {
        (row["row_id"], row["level"]): row
        for row in records(queries.compose_classifier(spark, small_tables))
    }
    probs = np.array(
        [
            [results[row_id, level]["probability"] for level in LEVELS]
            for row_id in cleaned_texts
        ]
    )
    assert len(results) == probs.size and np.abs(probs - expected_probs).max() < 0.01
    first_level_rows = [results[row_id, LEVELS[0]] for row_id in cleaned_texts]
    assert [row["n_terms"] for row in first_level_rows] == n_terms
    assert [row["predicted_level"] for row in first_level_rows] == [
        LEVELS[i] for i in probs.argmax(axis=1)
    ]
