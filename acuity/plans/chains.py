"""Training and scoring with a user-defined MLlib pipeline, which can include stages from `acuity.models.stages`."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame

from acuity.functions.text import is_blank
from acuity.models.stages import LevelClassifierModel
from acuity.operators.datasets import validate_datasets
from acuity.settings import require
from acuity.sources import files
from acuity.sources.tables import require_columns, write_table


def run_pipeline_training(
    pipeline: Pipeline, train_df: DataFrame, output_path: str
) -> None:
    """Validate the training data, fit the pipeline, and save the model to `output_path`, which must not exist."""
    if files.exists(train_df.sparkSession, output_path):
        raise FileExistsError(f"{output_path} already exists")
    validate_datasets({"train": train_df}, for_training=["train"])
    pipeline.fit(train_df).save(output_path)


def run_pipeline_scoring(
    model_path: str, texts_df: DataFrame, output_path: str, *extra_cols: Column
) -> DataFrame:
    """Load a pipeline that ends in the classifier, score every non-blank text, and write the predictions.

    All input columns are kept. Intermediate columns are dropped, but `extra_cols` can be derived from them.
    """
    files.require_path(texts_df.sparkSession, model_path, "model")
    require_columns(texts_df.columns, ["medical_abstract"], "the table")
    model = PipelineModel.load(model_path)
    last_stage = model.stages[-1]
    require(
        isinstance(last_stage, LevelClassifierModel),
        f"{model_path} does not end in the level classifier",
    )
    predictions_df = model.transform(texts_df.where(~is_blank("medical_abstract")))
    intermediate_cols = {*predictions_df.columns} - {
        *texts_df.columns,
        last_stage.getPredictionCol(),
        last_stage.getProbabilityCol(),
    }
    return write_table(
        predictions_df.select("*", *extra_cols).drop(*intermediate_cols), output_path
    )
