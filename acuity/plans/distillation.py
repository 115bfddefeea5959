"""The end-to-end offline pipeline, from the raw corpus to a student model distilled from the teacher."""

from __future__ import annotations

from pyspark.sql import DataFrame

from acuity.levels import SPLITS
from acuity.models.classifier import TextClassifier
from acuity.models.teacher import Teacher
from acuity.operators.datasets import filter_splits
from acuity.plans.evaluation import run_evaluation
from acuity.plans.labeling import LabelingFolder, run_labeling
from acuity.plans.releases import MODEL_FILE
from acuity.plans.splitting import resolve_labeled_input, run_split
from acuity.plans.training import run_training
from acuity.settings import Settings


def run_distillation(
    raw_df: DataFrame,
    conditions_df: DataFrame,
    teacher: Teacher,
    stop_words: tuple[str, ...],
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Label, split and train, then return the student's per-split metrics against the teacher's labels."""
    spark = raw_df.sparkSession
    labeling_folder = LabelingFolder(output_dir)
    run_labeling(raw_df, conditions_df, teacher, labeling_folder, settings.labeling)
    splits_df = run_split(
        resolve_labeled_input(spark, folder=labeling_folder),
        f"{output_dir}/splits",
        settings.split,
    ).rows
    run_training(
        filter_splits(splits_df, ["train"]),
        stop_words,
        f"{output_dir}/{MODEL_FILE}",
        settings,
    )
    return run_evaluation(
        TextClassifier.load(spark, f"{output_dir}/{MODEL_FILE}"),
        splits_df,
        SPLITS,
        output_dir,
    )
