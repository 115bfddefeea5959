"""Labeling jobs: a pilot on a sample, a resumable run over the full corpus, and relabeling."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from acuity.functions.scores import urgency_level
from acuity.levels import LEVEL_SUFFIXES
from acuity.models.teacher import Teacher
from acuity.operators.corpus import consolidate, distinct_texts, find_unmatched_rows
from acuity.operators.frames import get_parallelism
from acuity.operators.labeling import (
    apply_threshold,
    label_texts,
    parse_teacher_responses,
    build_run_metadata,
    filter_by_run_metadata,
)
from acuity.operators.sampling import sample
from acuity.plans.backlog import Backlog
from acuity.settings import LabelingSettings, require, require_positive
from acuity.sources import files
from acuity.sources.checkpoint import Checkpoint
from acuity.sources.csv import FILE_ORDER, write_csv
from acuity.sources.inputs import is_csv, write_output
from acuity.sources.scratch import scratch
from acuity.sources.tables import (
    LABELED_COLUMNS,
    require_columns,
    write_with_metrics,
    write_table,
)

log = logging.getLogger(__name__)

# By default, the first chunk has at most INITIAL_TEXTS_PER_TASK texts per task. Later chunks are sized from the
# teacher's measured throughput to take about SECONDS_PER_CHUNK each.
INITIAL_TEXTS_PER_TASK = 500
SECONDS_PER_CHUNK = 300

# The time budget is only checked between chunks, so even a small corpus needs several of them.
MIN_CHUNKS_WITH_BUDGET = 4

PILOT_SIZE = 60
PILOT_MAX_LENGTH = 256
PILOT_COLUMNS = (
    "row_no",
    "medical_abstract",
    "n_tokens",
    "was_truncated",
    "binary_prediction",
    "urgent_score",
    "nonurgent_score",
    "confidence",
)


@dataclass(frozen=True)
class LabelingFolder:
    """Output paths of a labeling job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def final(self) -> str:
        return f"{self.root}/labeled"

    @property
    def trial(self) -> str:
        return f"{self.root}/trial"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


class LabelingProgress(NamedTuple):
    """Progress after a commit. Resumed rows count toward `n_done` but not toward throughput."""

    commit_no: int
    n_new: int
    n_done: int
    n_total: int
    elapsed_s: float
    texts_per_second: float
    minutes_left: float


@dataclass(frozen=True)
class LabelingReport:
    """Summary of a labeling run. `output` and later fields are set only if the run finished and wrote its table."""

    n_done: int
    n_remaining: int
    seconds: float
    output: str | None = None
    n_scored: int | None = None
    rows_per_level: dict[str, int] | None = None
    truncated_share: float | None = None


def log_progress(progress: LabelingProgress) -> None:
    message = "%(n_done)d of %(n_total)d texts done, %(texts_per_second).1f a second, %(minutes_left).1f minutes left"
    log.info(message, progress._asdict())


def run_labeling(
    raw_df: DataFrame,
    conditions: DataFrame,
    teacher: Teacher,
    folder: LabelingFolder,
    settings: LabelingSettings = LabelingSettings(),
    *,
    resume: bool = False,
    limit: int | None = None,
    checkpoint_every: int | None = None,
    budget_seconds: float | None = None,
    with_run_no: bool = False,
    on_commit: Callable[[LabelingProgress], None] = log_progress,
) -> LabelingReport:
    """Deduplicate the raw rows by text, score each text once with the teacher, and write the labeled table.

    Texts are checkpointed in random chunks of exactly `checkpoint_every`, or every few minutes by default, and
    `on_commit` is called after each commit. `resume` reuses checkpointed rows with the same teacher, threshold and
    length limit, and scores only the rest. After `budget_seconds`, the run finishes the current chunk and stops without
    writing the final table. `with_run_no` adds a column to that table identifying the run that scored each row.

    `limit` enables a trial run, which scores a random sample of that many pending texts and writes them to the trial
    output along with any resumed rows. Only the sampled rows have a `row_no`. No other output is modified.
    """
    for name, value in {"checkpoint_every": checkpoint_every, "limit": limit}.items():
        require(value is None or value > 0, f"{name} must be positive, got {value}")
    require(
        budget_seconds is None or budget_seconds >= 0,
        f"the time budget is negative: {budget_seconds}",
    )
    spark = raw_df.sparkSession
    start_time = time.monotonic()
    run_metadata = build_run_metadata(teacher.name, settings)
    deadline = start_time + (math.inf if budget_seconds is None else budget_seconds)
    checkpoint = Checkpoint.open(spark, folder.checkpoint, resume)

    def read_completed() -> DataFrame:
        return filter_by_run_metadata(checkpoint.read(), run_metadata)

    pending_df = consolidate(raw_df, conditions, read_completed() if resume else None)
    if limit is not None:
        trial_df = read_completed().unionByName(
            _label_sample(pending_df, limit, teacher, settings),
            allowMissingColumns=True,
        )
        return _finalize_labeling(
            trial_df,
            "row_no IS NOT NULL",
            [*LABELED_COLUMNS, "row_no"],
            folder.trial,
            start_time,
        )

    write_table(find_unmatched_rows(raw_df, conditions), folder.quarantine)
    n_resumed = read_completed().count() if resume else 0
    with scratch(spark, "pending") as scratch_dir:
        backlog = Backlog(pending_df, settings.seed, f"{scratch_dir}/texts")
        chunk_size = (
            checkpoint_every
            or INITIAL_TEXTS_PER_TASK * spark.sparkContext.defaultParallelism
        )
        if budget_seconds is not None and not checkpoint_every:
            chunk_size = min(chunk_size, backlog.n_texts // MIN_CHUNKS_WITH_BUDGET + 1)
        n_total, n_scored, scoring_start_time = (
            n_resumed + backlog.n_texts,
            0,
            time.monotonic(),
        )
        while backlog.n_texts:
            commit_no = checkpoint.next_chunk.chunk_no
            n_new = checkpoint.commit(
                label_texts(backlog.take(chunk_size), teacher, settings), run_metadata
            )
            n_scored, now = n_scored + n_new, time.monotonic()
            n_done, elapsed = n_resumed + n_scored, now - scoring_start_time
            throughput = n_scored / elapsed
            on_commit(
                LabelingProgress(
                    commit_no,
                    n_new,
                    n_done,
                    n_total,
                    elapsed,
                    throughput,
                    backlog.n_texts / throughput / 60,
                )
            )
            if backlog.n_texts and now >= deadline:
                return LabelingReport(n_done, backlog.n_texts, now - start_time)
            chunk_size = checkpoint_every or max(
                int(throughput * min(SECONDS_PER_CHUNK, deadline - now)),
                settings.batch_size,
            )
    columns = [*LABELED_COLUMNS, "run_no"] if with_run_no else LABELED_COLUMNS
    return _finalize_labeling(
        read_completed(),
        f"run_no = {checkpoint.next_chunk.run_no}",
        columns,
        folder.final,
        start_time,
    )


def import_checkpoint(labeled_df: DataFrame, folder: LabelingFolder) -> None:
    """Import externally labeled rows as the first run of a new checkpoint, so a later run can resume from them."""
    checkpoint = Checkpoint.open(labeled_df.sparkSession, folder.checkpoint)
    if checkpoint.chunks():
        raise FileExistsError(f"there already is a checkpoint in {folder.checkpoint}")
    checkpoint.commit(labeled_df)


def run_pilot(
    raw_df: DataFrame,
    teacher: Teacher,
    folder: str,
    settings: LabelingSettings = LabelingSettings(max_length=PILOT_MAX_LENGTH),
    sample_size: int = PILOT_SIZE,
) -> DataFrame:
    """Score a deterministic sample of the distinct texts, and write it as a table and as CSV for manual review."""
    require_positive(size=sample_size)
    sample_df = _label_sample(distinct_texts(raw_df), sample_size, teacher, settings)
    pilot_df = write_table(sample_df.selectExpr(*PILOT_COLUMNS), f"{folder}/pilot")
    write_csv(pilot_df, f"{folder}/pilot.csv")
    return pilot_df


def run_relabeling(
    scored_df: DataFrame, threshold: float, output_path: str, levels_only: bool = False
) -> DataFrame:
    """Apply a new threshold to stored scores. `output_path` must be a new path, so the input is never overwritten.

    The row order of CSV input is preserved, by sorting for CSV output and as a column otherwise. With `levels_only`,
    only `triage_level` is updated and no audit columns are added.
    """
    require_columns(
        scored_df.columns,
        ["medical_abstract", "urgent_score", "nonurgent_score", "confidence"],
        "the table",
    )
    if levels_only:
        relabeled_df = scored_df.withColumn(
            "triage_level", urgency_level("urgent_score", "nonurgent_score", threshold)
        )
    else:
        relabeled_df = apply_threshold(scored_df, threshold)
    if FILE_ORDER in scored_df.columns and is_csv(output_path):
        relabeled_df = relabeled_df.orderBy(FILE_ORDER).drop(FILE_ORDER)
    return write_output(relabeled_df, output_path, replace=False)


def load_teacher_responses(
    responses_df: DataFrame, threshold: float, quarantine_path: str
) -> DataFrame:
    """Parse logged teacher responses and quarantine the invalid ones with their raw score lists."""
    parsed_df = parse_teacher_responses(responses_df, threshold)
    write_table(
        parsed_df.where("NOT valid").select(*responses_df.columns), quarantine_path
    )
    return parsed_df.drop("scores")


def _label_sample(
    texts_df: DataFrame, sample_size: int, teacher: Teacher, settings: LabelingSettings
) -> DataFrame:
    sample_df = sample(
        texts_df, "text_key", sample_size, settings.seed, stored_key=False
    )
    n_partitions = min(
        math.ceil(sample_size / settings.batch_size),
        get_parallelism(texts_df.sparkSession),
    )
    return label_texts(
        sample_df.repartition(n_partitions, "text_key"), teacher, settings
    )


def _finalize_labeling(
    df: DataFrame,
    is_new_expr: str,
    columns: Sequence[str],
    output_path: str,
    start_time: float,
) -> LabelingReport:
    metrics = write_with_metrics(
        df,
        columns,
        output_path,
        "count(*) AS n_done",
        f"count_if({is_new_expr}) AS n_scored",
        "avg(int(was_truncated)) AS truncated_share",
        *(
            f"count_if(triage_level = '{level}') AS {suffix}"
            for level, suffix in LEVEL_SUFFIXES.items()
        ),
    )
    files.commit(df.sparkSession, output_path)
    report = LabelingReport(
        n_done=metrics["n_done"],
        n_remaining=0,
        seconds=time.monotonic() - start_time,
        output=output_path,
        n_scored=metrics["n_scored"],
        rows_per_level={
            level: metrics[suffix] for level, suffix in LEVEL_SUFFIXES.items()
        },
        truncated_share=metrics["truncated_share"],
    )
    log.info("labelling finished: %s", report)
    return report
