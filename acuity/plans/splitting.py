"""Split job: divide a labeled table into train, validation and test sets with no overlapping texts."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from acuity.errors import DataError
from acuity.operators.datasets import REQUIRED_COLUMNS, require_no_leakage
from acuity.operators.frames import cached, join_results
from acuity.operators.labeling import filter_by_run_metadata
from acuity.operators.splitting import (
    LevelCounts,
    clean_and_deduplicate,
    count_levels,
    assign_splits,
    compute_split_quotas,
)
from acuity.plans.labeling import LabelingFolder
from acuity.settings import SplitSettings
from acuity.sources import files
from acuity.sources.checkpoint import Checkpoint
from acuity.sources.csv import FILE_ORDER
from acuity.sources.inputs import read_labeled, write_output
from acuity.sources.tables import require_columns

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SplitResult:
    """The written rows, including `split` and `row_no`, and the row counts per split and level."""

    rows: DataFrame
    counts: dict[str, LevelCounts]


def resolve_labeled_input(
    spark: SparkSession,
    input_path: str | None = None,
    folder: LabelingFolder | None = None,
) -> DataFrame:
    """Read `input_path`, falling back to the final labeled table, then to checkpoint rows matching the latest run."""
    if input_path is None and folder is not None:
        if files.is_committed(spark, folder.final):
            input_path = folder.final
        elif (checkpoint := Checkpoint.open(spark, folder.checkpoint)).chunks():
            return filter_by_run_metadata(
                checkpoint.read(), checkpoint.newest_stamp()
            ).drop("run_no")
    if input_path is None:
        raise FileNotFoundError(
            "there is no labelled table; run the labelling job first"
        )
    return read_labeled(spark, input_path, REQUIRED_COLUMNS)


def run_split(
    labeled_df: DataFrame, output_path: str, settings: SplitSettings = SplitSettings()
) -> SplitResult:
    """Clean the table and write each split, with all input columns, to `output_path/split=NAME`.

    Deduplication keeps each text's row with the lowest `row_id`, falling back to file order. If neither is available,
    conflicting levels for a text raise an error. Splits are assigned by text key, so the full texts are read once
    and shuffled once, for deduplication.
    """
    require_columns(labeled_df.columns, REQUIRED_COLUMNS, "the labelled table")
    files.require_replaceable(labeled_df.sparkSession, output_path)
    order_col = next(
        (column for column in ("row_id", FILE_ORDER) if column in labeled_df.columns),
        None,
    )
    with cached(
        clean_and_deduplicate(labeled_df.drop("split", "row_no"), order_col).drop(
            FILE_ORDER
        )
    ) as clean_df:
        if order_col is None:
            _require_consistent_levels(clean_df)
        quotas = compute_split_quotas(count_levels(clean_df), settings)
        assignments_df = assign_splits(
            clean_df.select("text_key", "triage_level"),
            "text_key",
            quotas,
            settings.seed,
        ).drop("triage_level")
        output_df = write_output(
            join_results(clean_df, assignments_df, "text_key").drop("text_key"),
            output_path,
            partition_by="split",
        )
    require_no_leakage(output_df)
    log.info("rows per split and level: %s", quotas)
    return SplitResult(output_df, quotas)


def _require_consistent_levels(clean_df: DataFrame) -> None:
    conflicts_df = clean_df.where("triage_level IS NULL")
    n_texts, example = conflicts_df.selectExpr(
        "count(*)", "min(left(medical_abstract, 80))"
    ).first()
    if n_texts:
        raise DataError(
            f"{n_texts} texts, such as {example!r}, have conflicting levels and no row_id to decide by"
        )
