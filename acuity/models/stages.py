"""The featurizer and the linear classifier as MLlib `Pipeline` stages, which can be combined with custom stages.

Settings are MLlib params, so they can be passed to the constructor, tuned with a parameter grid, and read from a
fitted or reloaded stage. The two stages give exactly the same predictions as a `TextClassifier` with the same weights.
"""

from __future__ import annotations

from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCol,
    HasLabelCol,
    HasMaxIter,
    HasOutputCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasTol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count

from acuity.errors import DataError
from acuity.functions.terms import TOKEN_REGEX, Analyzer, Vocabulary
from acuity.functions.vectors import count_stored_entries, to_vectors
from acuity.models.classifier import (
    Layer,
    TextClassifier,
    classify_vectors,
    probability_map,
)
from acuity.models.linear import fit_features
from acuity.operators.datasets import validate_datasets
from acuity.operators.features import (
    FEATURES,
    TEXT,
    repartition_evenly,
    learn_vocabulary,
)
from acuity.operators.frames import cached
from acuity.settings import FeatureSettings, LinearSettings, require
from acuity.sources import files
from acuity.sources.tables import require_columns

FITTED_FILE = "fitted.json"


def _make_param(name: str, doc: str, converter: Any) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for pipeline stages. `DEFAULTS` holds the default value of each param."""

    DEFAULTS: dict[str, Any] = {}

    def __init__(self, **values: Any) -> None:
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self.setParams(**values)

    def setParams(self, **values: Any) -> Self:
        return self._set(**values)


class _FeatureStage(_Stage, HasInputCol, HasOutputCol):
    stopWords = _make_param(
        "stopWords",
        "words that are dropped before terms are formed",
        TypeConverters.toListString,
    )
    ngramRange = _make_param(
        "ngramRange",
        "the fewest and the most words of a term",
        TypeConverters.toListInt,
    )
    minDf = _make_param(
        "minDf", "the fewest rows that a term must be in", TypeConverters.toInt
    )
    maxDf = _make_param(
        "maxDf",
        "the largest share of the rows that a term may be in",
        TypeConverters.toFloat,
    )
    maxFeatures = _make_param(
        "maxFeatures",
        "how many of the most frequent terms are kept",
        TypeConverters.toInt,
    )
    sublinearTf = _make_param(
        "sublinearTf", "whether a count n weighs 1 + ln n", TypeConverters.toBoolean
    )

    DEFAULTS = {
        "inputCol": TEXT,
        "outputCol": FEATURES,
        "stopWords": [],
        "ngramRange": list(FeatureSettings.ngram_range),
        "minDf": FeatureSettings.min_df,
        "maxDf": FeatureSettings.max_df,
        "maxFeatures": FeatureSettings.max_features,
        "sublinearTf": FeatureSettings.sublinear_tf,
    }

    def getSettings(self) -> FeatureSettings:
        ngram_range, *others = map(
            self.getOrDefault,
            ("ngramRange", "minDf", "maxDf", "maxFeatures", "sublinearTf"),
        )
        return FeatureSettings(tuple(ngram_range), *others)

    def getStopWords(self) -> tuple[str, ...]:
        return tuple(self.getOrDefault("stopWords"))


class _ClassifierStage(
    _Stage,
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasMaxIter,
    HasTol,
):
    c = _make_param(
        "c", "the inverse strength of the L2 penalty", TypeConverters.toFloat
    )
    balanced = _make_param(
        "balanced", "whether every level weighs the same", TypeConverters.toBoolean
    )

    DEFAULTS = {
        "featuresCol": FEATURES,
        "labelCol": "triage_level",
        "predictionCol": "predicted_level",
        "probabilityCol": "probabilities",
        "c": LinearSettings.c,
        "balanced": LinearSettings.balanced,
        "maxIter": LinearSettings.max_iterations,
        "tol": LinearSettings.tolerance,
    }

    def getSettings(self) -> LinearSettings:
        return LinearSettings(
            *map(self.getOrDefault, ("c", "balanced", "maxIter", "tol"))
        )


class _FittedWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        files.write_json(
            self.sparkSession, f"{path}/{FITTED_FILE}", self.instance.fitted
        )


class _FittedReader(DefaultParamsReader):
    def load(self, path: str) -> Any:
        stage = super().load(path)
        stage.fitted = files.read_json(self.sparkSession, f"{path}/{FITTED_FILE}")
        return stage


class _FittedStage:
    """Mixin that holds learned state in `fitted` as plain lists, saved alongside the params as JSON, not as code."""

    fitted: dict[str, list] | None = None

    def write(self) -> _FittedWriter:
        return _FittedWriter(self)

    @classmethod
    def read(cls) -> _FittedReader:
        return _FittedReader(cls)


class TermFeatures(_FeatureStage, Estimator):
    """Learns a vocabulary from the texts in `inputCol`. Fails on a missing column, empty input or a null text."""

    def _fit(self, dataset: DataFrame) -> TermFeaturesModel:
        settings = self.getSettings()
        require_columns(dataset.columns, [self.getInputCol()], "the train dataset")
        texts_df = dataset.select(col(self.getInputCol()).alias(TEXT))
        n_rows, n_texts = texts_df.agg(count("*"), count(TEXT)).first()
        if not 0 < n_texts == n_rows:
            raise DataError(
                f"the train dataset must have rows and no null text, but has {n_texts} in {n_rows} rows"
            )
        return self._copyValues(
            TermFeaturesModel.of(
                learn_vocabulary(texts_df, n_rows, self.getStopWords(), settings)
            )
        )


class TermFeaturesModel(_FittedStage, _FeatureStage, Model):
    """Adds each text's TF-IDF weights as an L2-normalized sparse vector. A null text produces a null vector."""

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> TermFeaturesModel:
        analyzer = vocabulary.analyzer
        require(
            analyzer.pattern == TOKEN_REGEX,
            "a stage cannot have a token pattern of its own",
        )
        stage = cls(
            stopWords=analyzer.stop_words,
            ngramRange=analyzer.ngram_range,
            sublinearTf=vocabulary.sublinear_tf,
        )
        stage.fitted = {
            "terms": vocabulary.terms.to_pylist(),
            "idf": vocabulary.idf.tolist(),
        }
        return stage

    def getVocabulary(self) -> Vocabulary:
        settings = self.getSettings()
        terms = pa.array(self.fitted["terms"], pa.string())
        analyzer = Analyzer(self.getStopWords(), settings.ngram_range)
        return Vocabulary(
            analyzer, terms, np.array(self.fitted["idf"]), settings.sublinear_tf
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        _validate_stage_columns(dataset, self.getInputCol(), self.getOutputCol())
        vocabulary = self.getVocabulary()

        @arrow_udf(VectorUDT())
        def vectorize(texts: pa.Array) -> pa.Array:
            return to_vectors(vocabulary.weigh(texts), len(vocabulary), texts.is_null())

        # Built-in MLlib stages read the vector size from this metadata, which saves a job and lets them run on streams.
        metadata = {"ml_attr": {"num_attrs": len(vocabulary)}}
        return dataset.select(
            "*",
            vectorize(self.getInputCol()).alias(self.getOutputCol(), metadata=metadata),
        )


class LevelClassifier(_ClassifierStage, Estimator):
    """Fits the linear model on any vectors. Fails on missing columns, empty input, nulls or an invalid level set."""

    def _fit(self, dataset: DataFrame) -> LevelClassifierModel:
        settings = self.getSettings()
        columns = [self.getFeaturesCol(), self.getLabelCol()]
        require_columns(dataset.columns, columns, "the train dataset")
        with cached(
            dataset.select(columns).toDF(FEATURES, "triage_level")
        ) as examples_df:
            counts = validate_datasets(
                {"train": examples_df.withColumnRenamed(FEATURES, TEXT)}, ["train"]
            )["train"]
            (n_entries,) = examples_df.agg(
                F.sum(count_stored_entries(FEATURES))
            ).first()
            result = fit_features(
                repartition_evenly(examples_df, sum(counts.values()), n_entries),
                counts,
                settings,
            )
        return self._copyValues(LevelClassifierModel.of(result.layer))


class LevelClassifierModel(_FittedStage, _ClassifierStage, Model):
    """Adds the predicted level and a map from each level to its probability. A null vector produces nulls."""

    @classmethod
    def of(cls, *layers: Layer) -> LevelClassifierModel:
        stage = cls()
        stage.fitted = {
            "layers": [
                [layer.weights.tolist(), layer.bias.tolist()] for layer in layers
            ]
        }
        return stage

    def getLayers(self) -> tuple[Layer, ...]:
        return tuple(Layer(*map(np.array, layer)) for layer in self.fitted["layers"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction_col = self.getPredictionCol()
        probability_col = self.getProbabilityCol()
        _validate_stage_columns(
            dataset, self.getFeaturesCol(), prediction_col, probability_col
        )
        scored_df = dataset.withColumn(
            prediction_col, classify_vectors(self.getFeaturesCol(), self.getLayers())
        )
        prediction = col(prediction_col)
        return scored_df.withColumns(
            {
                prediction_col: prediction["predicted_level"],
                probability_col: probability_map(prediction),
            }
        )


def to_pipeline_model(model: TextClassifier) -> PipelineModel:
    """Convert a trained or released model to a two-stage `PipelineModel`."""
    return PipelineModel(
        [TermFeaturesModel.of(model.vocabulary), LevelClassifierModel.of(*model.layers)]
    )


def to_text_classifier(pipeline_model: PipelineModel) -> TextClassifier:
    """Convert a pipeline of exactly these two stages to a `TextClassifier` for quality gates, deployment and export."""
    stage_types = [type(stage) for stage in pipeline_model.stages]
    require(
        stage_types == [TermFeaturesModel, LevelClassifierModel],
        "a chain with other stages has no such form",
    )
    featurizer, classifier = pipeline_model.stages
    return TextClassifier(featurizer.getVocabulary(), classifier.getLayers())


def _validate_stage_columns(
    dataset: DataFrame, input_col: str, *output_cols: str
) -> None:
    require_columns(dataset.columns, [input_col], "the dataset")
    if conflicts := sorted({*output_cols} & {*dataset.columns}):
        raise DataError(
            f"the dataset already has the columns {conflicts}; give the stage other output names"
        )
