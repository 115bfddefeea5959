"""Declared schemas for all input tables, and readers for a folder of `NAME.parquet` tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from acuity.errors import DataError
from acuity.functions.sql import exprs
from acuity.sources.files import require_replaceable

LABELED_TYPES = {
    "medical_abstract": "string",
    "triage_level": "string",
    "urgent_score": "double",
    "nonurgent_score": "double",
    "confidence": "double",
    "binary_prediction": "string",
    "n_tokens": "int",
    "was_truncated": "boolean",
    "original_condition_labels": "string",
    "original_condition_names": "string",
    "original_splits": "string",
    "pseudolabel_model": "string",
    "pseudolabel_threshold": "double",
    "max_length": "int",
}
LABELED_COLUMNS = tuple(LABELED_TYPES)
LABELED_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LABELED_TYPES.items())

SCHEMAS = {
    "raw_abstracts": "row_id bigint, source_file string, condition_label bigint, medical_abstract string",
    "condition_names": "condition_label bigint, condition_name string",
    "lexicon": "word string, is_stop boolean, cue int",
    "teacher_files": "file_name string, content binary",
    "teacher_outputs": "output_id bigint, scores array<struct<label: string, score: double>>",
    "labeled_abstracts": f"row_id bigint, {LABELED_SCHEMA}",
    "split_abstracts": "row_id bigint, split string, medical_abstract string, triage_level string",
    "model_terms": (
        "model_version string, term string, idf double, w_normal double, w_atencao double, w_urgente double"
    ),
    "model_predictions": (
        "prediction_id bigint, model string, backend string, text_id bigint, split string, true_level string, "
        "predicted_level string, probabilities array<struct<label: string, probability: double>>, "
        "latency_ms double"
    ),
    "metric_reports": "report_id bigint, report string",
    "predict_requests": "request_id bigint, ts timestamp, body string",
    "request_log": (
        "ts timestamp, instance string, method string, endpoint string, status_code int, duration_s double, "
        "triage_level string"
    ),
    "counter_scrapes": (
        "ts timestamp, instance string, metric string, method string, endpoint string, status_code int, "
        "triage_level string, reading double"
    ),
}

# Maximum input per core in one micro-batch, so that a large backlog is processed in restartable steps.
MICRO_BATCH_BYTES_PER_CORE = 1024**3


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    missing_columns = sorted(set(required) - set(columns))
    if missing_columns:
        raise DataError(f"{source_name} lacks the columns {missing_columns}")


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so no file is opened for inference. Missing columns are read as null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_with_inferred_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that check for missing columns."""
    return spark.read.parquet(table_path(folder, name))


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: str, **options: str
) -> DataFrame:
    """Read multiple Parquet folders as one DataFrame. Return an empty DataFrame if `paths` is empty."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).options(**options).parquet(*paths)


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None, replace: bool = True
) -> DataFrame:
    """Write a Parquet table, overwriting by default, and return a DataFrame that reads it back."""
    require_replaceable(rows.sparkSession, path)
    rows.write.parquet(
        path, mode="overwrite" if replace else "errorifexists", partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame,
    columns: Sequence[str],
    path: str,
    *aggregates: str,
    replace: bool = True,
) -> dict[str, Any]:
    """Write the selected `columns` as a table, and return aggregate metrics observed during the same pass."""
    observation = Observation()
    write_table(
        rows.observe(observation, *exprs(*aggregates)).selectExpr(*columns),
        path,
        replace=replace,
    )
    return observation.get


def stream_files(
    spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive under `path`, using the declared schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger is None:
        bytes_per_trigger = (
            MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        return reader.option("maxBytesPerTrigger", bytes_per_trigger).parquet(path)
    return reader.option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read a stored table as a stream. The path is passed as a glob, so it may be a single file or a folder."""
    return stream_files(
        spark, table_path(folder, f"{{{name}}}"), name, files_per_trigger
    )


def replay_table(
    spark: SparkSession, folder: str, name: str, n_batches: int, staging_path: str
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches, as when backfilling a live table.

    A file is never split across micro-batches, so a table with too few files is first rewritten as smaller files
    under `staging_path`.
    """
    df = read_table(spark, folder, name)
    n_files = len(df.inputFiles())
    if n_files >= n_batches:
        return stream_table(spark, folder, name, n_files // n_batches)
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
        staging_path
    )
    n_files = len(spark.read.schema(SCHEMAS[name]).parquet(staging_path).inputFiles())
    return stream_files(spark, staging_path, name, max(1, n_files // n_batches))
