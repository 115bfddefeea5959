"""CSV ingestion and export for the raw corpus."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from acuity.levels import SOURCE_FILES
from acuity.operators.corpus import with_condition_name, union_tagged
from acuity.sources.csv import read_csv, write_csv
from acuity.sources.inputs import write_output
from acuity.sources.tables import SCHEMAS

ABSTRACTS_SCHEMA = "row_id bigint, condition_label bigint, medical_abstract string"


@dataclass(frozen=True)
class CorpusFiles:
    """Paths to the CSV datasets: `abstracts`, keyed by source name, and the condition `labels`."""

    abstracts: Mapping[str, str]
    labels: str


def export_corpus(
    raw_df: DataFrame, conditions_df: DataFrame, output_dir: str
) -> CorpusFiles:
    """Write one CSV dataset per source file, and one for the conditions."""
    files = CorpusFiles(
        {name: f"{output_dir}/{name}" for name in SOURCE_FILES}, f"{output_dir}/labels"
    )
    for name, path in files.abstracts.items():
        write_csv(raw_df.where(f"source_file = '{name}'").drop("source_file"), path)
    write_csv(conditions_df, files.labels)
    return files


def ingest_corpus(
    spark: SparkSession, files: CorpusFiles, output_path: str
) -> DataFrame:
    """Load all source files into one table, tagging each row with its `original_split` and condition name.

    Multiline CSV is not splittable across tasks, so it is read once and all downstream jobs read the table.
    A `row_id` column is kept if the files have one.
    """
    datasets = {
        name: read_csv(
            spark,
            path,
            ABSTRACTS_SCHEMA,
            required=["condition_label", "medical_abstract"],
        )
        for name, path in files.abstracts.items()
    }
    conditions_df = read_csv(spark, files.labels, SCHEMAS["condition_names"])
    corpus_df = with_condition_name(
        union_tagged(datasets, "original_split"), conditions_df
    )
    columns = (
        "row_id",
        "original_split",
        "condition_label",
        "condition_name",
        "medical_abstract",
    )
    return write_output(
        corpus_df.selectExpr(
            *(column for column in columns if column in corpus_df.columns)
        ),
        output_path,
    )
