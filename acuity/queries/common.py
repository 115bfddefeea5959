"""Shared helpers for loading query inputs from the tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acuity.functions.terms import Analyzer
from acuity.models import portable
from acuity.models.classifier import DEFAULT_VERSION, Classifier
from acuity.models.teacher import Teacher, build_lexicon_teacher
from acuity.sources.lexicon import load_lexicon
from acuity.sources.tables import read_table


def stop_words(spark: SparkSession, tables_dir: str) -> tuple[str, ...]:
    return load_lexicon(read_table(spark, tables_dir, "lexicon")).stop_words


def default_teacher(spark: SparkSession, tables_dir: str) -> Teacher:
    return build_lexicon_teacher(
        load_lexicon(read_table(spark, tables_dir, "lexicon")).cues
    )


def load_stored_model(
    spark: SparkSession, tables_dir: str, version: str = DEFAULT_VERSION
) -> Classifier:
    return portable.from_table(
        read_table(spark, tables_dir, "model_terms"),
        version,
        Analyzer(stop_words(spark, tables_dir)),
    )


def read_raw_corpus(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw abstracts and the lookup table that maps their labels to condition names."""
    return read_table(spark, tables_dir, "raw_abstracts"), read_table(
        spark, tables_dir, "condition_names"
    )


def read_split(spark: SparkSession, tables_dir: str, split: str) -> DataFrame:
    return read_table(spark, tables_dir, "split_abstracts").where(f"split = '{split}'")
