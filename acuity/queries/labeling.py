"""Queries for pseudo-labelling the corpus with a teacher model."""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from acuity.models.pretrained import load_broadcast_teacher
from acuity.models.teacher import LEXICON_TEACHER_NAME
from acuity.operators import corpus, labeling, lengths, sampling
from acuity.operators.frames import create_literal_df, join_results
from acuity.operators.teaching import teacher_answer
from acuity.plans.labeling import (
    LabelingFolder,
    LabelingProgress,
    import_checkpoint,
    log_progress,
    load_teacher_responses,
    run_labeling,
    run_pilot,
    run_relabeling,
)
from acuity.queries import sql_parts as sql
from acuity.queries.common import default_teacher, read_raw_corpus
from acuity.settings import LabelingSettings
from acuity.sources.csv import read_csv, write_csv
from acuity.sources.scratch import create_scratch_dir
from acuity.sources.tables import (
    LABELED_COLUMNS,
    LABELED_SCHEMA,
    SCHEMAS,
    read_with_inferred_schema,
    read_table,
    write_table,
)

SETTINGS = LabelingSettings()
N_COMMITS = 5
PRETRAINED_TEACHER_NAME = "teacher-v3"

_DISTINCT_TEXTS = f"""(
    SELECT DISTINCT {sql.strip("medical_abstract")} AS medical_abstract
    FROM raw_abstracts WHERE medical_abstract IS NOT NULL)"""

_KEPT_ROWS = """(
    FROM labeled_abstracts
    WHERE pseudolabel_model = 'teacher-v2' AND pseudolabel_threshold = 0.7 AND max_length = 512)"""


def _teacher_scores_sql(texts: str, max_length: int) -> str:
    """Build SQL that adds the lexicon teacher's token count and scores to `texts`."""
    return f"""(
        WITH texts AS (SELECT *, {sql.tokens("medical_abstract")} AS words FROM {texts}),
        pulls AS (
            SELECT medical_abstract, sum(cue) AS pull
            FROM (SELECT medical_abstract, unnest(words[:{max_length - 2}]) AS word FROM texts)
            JOIN lexicon USING (word) GROUP BY ALL)
        SELECT texts.*, (len(words) + 2)::INT AS n_tokens, coalesce(pull, 0) AS d,
               (abs(d) + d + 20) / (2 * abs(d) + 40) AS urgent_score,
               (abs(d) - d + 20) / (2 * abs(d) + 40) AS nonurgent_score
        FROM texts LEFT JOIN pulls USING (medical_abstract))"""


def consolidate_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate texts, aggregating their labels and source files. Rows without a known label are quarantined."""
    raw_df, conditions_df = read_raw_corpus(spark, tables)
    write_table(
        corpus.find_unmatched_rows(raw_df, conditions_df),
        f"{create_scratch_dir(spark, 'consolidation')}/quarantine",
    )
    return corpus.consolidate(raw_df, conditions_df).drop("text_key")


CONSOLIDATE_CORPUS_SQL = f"""
SELECT text AS medical_abstract,
       array_to_string([c.label FOR c IN conditions], '|') AS original_condition_labels,
       array_to_string([c.name FOR c IN conditions], '|') AS original_condition_names, original_splits
FROM (SELECT {sql.strip("medical_abstract")} AS text,
             list_sort(list(DISTINCT {{'label': condition_label, 'name': condition_name}})) AS conditions,
             string_agg(DISTINCT source_file, '|' ORDER BY source_file) AS original_splits
      FROM raw_abstracts JOIN condition_names USING (condition_label) WHERE medical_abstract <> '' GROUP BY text)"""


def pending_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the corpus texts that have no checkpointed label for the current settings."""
    labeled_df = labeling.filter_compatible_rows(
        read_table(spark, tables, "labeled_abstracts"), LEXICON_TEACHER_NAME, SETTINGS
    )
    return corpus.consolidate(*read_raw_corpus(spark, tables), labeled_df).select(
        "medical_abstract"
    )


PENDING_TEXTS_SQL = f"""
SELECT medical_abstract FROM ({CONSOLIDATE_CORPUS_SQL}) ANTI JOIN {_KEPT_ROWS} USING (medical_abstract)"""


def seeded_shuffle(spark: SparkSession, tables: str) -> DataFrame:
    """Assign the distinct texts a reproducible random order, so any prefix is an unbiased sample of the corpus."""
    texts_df = _read_distinct_texts(spark, tables)
    positions_df = sampling.shuffle(
        texts_df.select("text_key"), "text_key", SETTINGS.seed
    )
    return join_results(texts_df, positions_df, "text_key").drop("text_key")


def token_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return each distinct text's token count and whether the teacher will truncate it."""
    return labeling.with_token_stats(
        _read_distinct_texts(spark, tables), SETTINGS.max_length
    ).drop("text_key")


TOKEN_STATS_SQL = f"""
SELECT medical_abstract, (len({sql.tokens("medical_abstract")}) + 2)::INT AS n_tokens, n_tokens > 512 AS was_truncated
FROM {_DISTINCT_TEXTS}"""


def token_count_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 45-bin histogram of the distinct texts' token counts, for choosing the teacher's length limit."""
    return lengths.token_count_histogram(read_table(spark, tables, "raw_abstracts"))


TOKEN_COUNT_HISTOGRAM_SQL = sql.capped_histogram(
    f"SELECT n_tokens AS v FROM ({TOKEN_STATS_SQL})"
)


def truncation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number and fraction of texts truncated at length limits of 256 and 512 tokens."""
    return labeling.truncation_by_limit(read_table(spark, tables, "raw_abstracts"))


TRUNCATION_SUMMARY_SQL = f"""
WITH texts AS ({TOKEN_STATS_SQL})
SELECT *, n_truncated / nullif(n_texts, 0) AS truncated_share
FROM (SELECT max_length, (SELECT count(*) FROM texts) AS n_texts,
             (SELECT count(*) FROM texts WHERE n_tokens > max_length) AS n_truncated
      FROM (VALUES (256), (512)) limits(max_length))"""


def truncation_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-tabulate the triage levels that the teacher assigns at length limits of 256 and 512 tokens."""
    return labeling.compare_length_limits(
        _read_distinct_texts(spark, tables), default_teacher(spark, tables), SETTINGS
    )


TRUNCATION_EFFECT_SQL = f"""
WITH levels AS (
    FROM (SELECT medical_abstract, {sql.level_at_threshold("0.7")} AS level_256 FROM {_teacher_scores_sql(_DISTINCT_TEXTS, 256)})
    JOIN (SELECT medical_abstract, {sql.level_at_threshold("0.7")} AS level_512 FROM {_teacher_scores_sql(_DISTINCT_TEXTS, 512)})
    USING (medical_abstract))
SELECT level_256, level_512, count(medical_abstract) AS n_texts
FROM (SELECT *, unnest({sql.LEVEL_LIST}) AS level_512 FROM (SELECT unnest({sql.LEVEL_LIST}) AS level_256))
LEFT JOIN levels USING (level_256, level_512) GROUP BY ALL"""


def teacher_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return the teacher's score for each distinct text and class."""
    scores_col = teacher_answer(
        "medical_abstract", default_teacher(spark, tables), SETTINGS
    )
    return _read_distinct_texts(spark, tables).select(
        "medical_abstract", inline(scores_col)
    )


TEACHER_SCORES_SQL = f"""
SELECT medical_abstract, unnest(['LABEL_1', 'LABEL_0']) AS label, unnest([urgent_score, nonurgent_score]) AS score
FROM {_teacher_scores_sql(_DISTINCT_TEXTS, 512)}"""


def teacher_pilot(spark: SparkSession, tables: str) -> DataFrame:
    """Run the teacher on a random sample of 60 texts before labelling the full corpus."""
    raw_df = read_table(spark, tables, "raw_abstracts")
    return run_pilot(
        raw_df, default_teacher(spark, tables), create_scratch_dir(spark, "pilot")
    )


def label_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Run the labelling job end to end and return the full corpus labelled with three triage levels."""
    folder = LabelingFolder(create_scratch_dir(spark, "labeling"))
    run_labeling(
        *read_raw_corpus(spark, tables), default_teacher(spark, tables), folder
    )
    return spark.read.schema(LABELED_SCHEMA).parquet(folder.final)


LABEL_CORPUS_SQL = f"""
SELECT medical_abstract, {sql.level_at_threshold("0.7")} AS triage_level, urgent_score, nonurgent_score,
       greatest(urgent_score, nonurgent_score) AS confidence, if(d >= 0, 'urgent', 'non-urgent') AS binary_prediction,
       n_tokens, n_tokens > 512 AS was_truncated, original_condition_labels, original_condition_names, original_splits,
       'teacher-v2' AS pseudolabel_model, 0.7::DOUBLE AS pseudolabel_threshold, 512 AS max_length
FROM {_teacher_scores_sql(f"({CONSOLIDATE_CORPUS_SQL})", 512)}"""


def label_corpus_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Resume from the stored labelled table. Rows with matching settings are reused and flagged as `resumed`."""
    folder = _resume_in_chunks(spark, tables, with_run_no=True)
    return spark.read.parquet(folder.final).selectExpr(
        *LABELED_COLUMNS, "run_no = 1 AS resumed"
    )


LABEL_CORPUS_RESUME_SQL = f"""
SELECT * EXCLUDE (row_id) REPLACE (
           {sql.nan_to_null("urgent_score")} AS urgent_score, {sql.nan_to_null("nonurgent_score")} AS nonurgent_score,
           {sql.nan_to_null("confidence")} AS confidence),
       true AS resumed
FROM {_KEPT_ROWS}
UNION ALL SELECT *, false FROM ({LABEL_CORPUS_SQL}) ANTI JOIN {_KEPT_ROWS} USING (medical_abstract)"""


def label_corpus_trial(spark: SparkSession, tables: str) -> DataFrame:
    """Smoke-test a resumed run by labelling 100 random pending texts without modifying the main outputs."""
    folder = _create_folder_with_checkpoint(spark, tables)
    run_labeling(
        *read_raw_corpus(spark, tables),
        default_teacher(spark, tables),
        folder,
        resume=True,
        limit=100,
    )
    return (
        spark.read.schema(f"row_no bigint, {LABELED_SCHEMA}")
        .parquet(folder.trial)
        .where("row_no IS NOT NULL")
    )


def label_corpus_time_budget(spark: SparkSession, tables: str) -> DataFrame:
    """Exhaust the time budget after one chunk, then resume. `run_no` identifies the run that scored each text."""
    folder = LabelingFolder(create_scratch_dir(spark, "labeling"))
    inputs = (*read_raw_corpus(spark, tables), default_teacher(spark, tables))
    run_labeling(*inputs, folder, budget_seconds=0)
    run_labeling(*inputs, folder, resume=True, with_run_no=True)
    return spark.read.parquet(folder.final)


def label_corpus_pretrained(spark: SparkSession, tables: str) -> DataFrame:
    """Label the corpus with a pretrained neural teacher, using batched inputs truncated to 512 subword tokens."""
    teacher = load_broadcast_teacher(
        read_table(spark, tables, "teacher_files"), PRETRAINED_TEACHER_NAME
    )
    report = run_labeling(
        *read_raw_corpus(spark, tables),
        teacher,
        LabelingFolder(create_scratch_dir(spark, "labeling")),
    )
    return spark.read.schema(LABELED_SCHEMA).parquet(report.output)


def labeling_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Return the texts labelled, throughput and estimated time remaining at each commit of a resumed run."""
    commits = []

    def record_progress(progress: LabelingProgress) -> None:
        log_progress(progress)
        commits.append(progress)

    _resume_in_chunks(spark, tables, on_commit=record_progress)
    schema = (
        "commit_no int, n_new bigint, n_done bigint, n_total bigint, elapsed_s double, texts_per_second double, "
        "minutes_left double"
    )
    return create_literal_df(spark, schema, commits)


def parse_teacher_outputs(spark: SparkSession, tables: str) -> DataFrame:
    """Parse logged teacher responses into scores, predictions and triage levels, normalizing label variants."""
    quarantine_path = f"{create_scratch_dir(spark, 'answers')}/quarantine"
    return load_teacher_responses(
        read_table(spark, tables, "teacher_outputs"),
        SETTINGS.threshold,
        quarantine_path,
    )


PARSE_TEACHER_OUTPUTS_SQL = f"""
WITH picked AS (
    SELECT output_id,
           [s.score FOR s IN scores IF lower({sql.strip("s.label")}) IN ('label_1', '1', 'urgent')][-1] AS urgent_score,
           [s.score FOR s IN scores IF lower({sql.strip("s.label")})
               IN ('label_0', '0', 'non-urgent', 'non_urgent', 'nonurgent')][-1] AS nonurgent_score
    FROM teacher_outputs),
usable AS (
    SELECT *, greatest(urgent_score, nonurgent_score) AS confidence,
           if(urgent_score >= nonurgent_score, 'urgent', 'non-urgent') AS binary_prediction,
           {sql.level_at_threshold("0.7")} AS triage_level
    FROM picked WHERE {sql.is_not_null_or_nan("urgent_score")} AND {sql.is_not_null_or_nan("nonurgent_score")})
SELECT output_id, confidence IS NOT NULL AS valid, usable.* EXCLUDE (output_id)
FROM teacher_outputs LEFT JOIN usable USING (output_id)"""


def relabel_scored_file(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute each stored row's triage level at a threshold of 0.8 without rerunning the teacher."""
    output_path = f"{create_scratch_dir(spark, 'relabeling')}/labeled"
    relabeled_df = run_relabeling(
        read_with_inferred_schema(spark, tables, "labeled_abstracts"), 0.8, output_path
    )
    return relabeled_df.selectExpr("row_id", "stored_level", "triage_level", "changed")


RELABEL_SCORED_FILE_SQL = f"""
SELECT *, stored_level IS DISTINCT FROM triage_level AS changed
FROM (SELECT row_id, triage_level AS stored_level, {sql.level_at_threshold("0.8")} AS triage_level FROM labeled_abstracts)"""


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the triage level distribution at each threshold from 0.6 to 0.85."""
    return labeling.sweep_thresholds(read_table(spark, tables, "labeled_abstracts"))


THRESHOLD_SWEEP_SQL = f"""
WITH thresholds AS (SELECT unnest([0.6, 0.65, 0.7, 0.75, 0.8, 0.85])::DOUBLE AS threshold)
SELECT threshold,
       (SELECT count(*) FROM labeled_abstracts WHERE {sql.level_at_threshold("threshold")} = 'normal') AS n_normal,
       (SELECT count(*) FROM labeled_abstracts WHERE {sql.level_at_threshold("threshold")} = 'atenção') AS n_atencao,
       (SELECT count(*) FROM labeled_abstracts WHERE {sql.level_at_threshold("threshold")} = 'urgente') AS n_urgente
FROM thresholds"""


def export_labeled_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Export the labelled table to CSV and read it back."""
    path = f"{create_scratch_dir(spark, 'export')}/labeled.csv"
    write_csv(read_table(spark, tables, "labeled_abstracts"), path)
    return read_csv(spark, path, SCHEMAS["labeled_abstracts"])


EXPORT_LABELED_CSV_SQL = f"""
SELECT row_id, nullif(medical_abstract, '') AS medical_abstract, nullif(triage_level, '') AS triage_level,
       {sql.nan_to_null("urgent_score")} AS urgent_score, {sql.nan_to_null("nonurgent_score")} AS nonurgent_score,
       {sql.nan_to_null("confidence")} AS confidence, nullif(binary_prediction, '') AS binary_prediction, n_tokens,
       was_truncated, nullif(original_condition_labels, '') AS original_condition_labels,
       nullif(original_condition_names, '') AS original_condition_names, nullif(original_splits, '') AS original_splits,
       nullif(pseudolabel_model, '') AS pseudolabel_model,
       {sql.nan_to_null("pseudolabel_threshold")} AS pseudolabel_threshold, max_length
FROM labeled_abstracts"""


def _read_distinct_texts(spark: SparkSession, tables: str) -> DataFrame:
    return corpus.distinct_texts(read_table(spark, tables, "raw_abstracts"))


def _resume_in_chunks(
    spark: SparkSession, tables: str, **options: Any
) -> LabelingFolder:
    """Resume from the stored labelled table, committing each fifth of the pending texts, rounded up to full batches."""
    folder = _create_folder_with_checkpoint(spark, tables)
    teacher = default_teacher(spark, tables)
    batches_per_commit = math.ceil(
        pending_texts(spark, tables).count() / (N_COMMITS * SETTINGS.batch_size)
    )
    interval = max(batches_per_commit, 1) * SETTINGS.batch_size
    run_labeling(
        *read_raw_corpus(spark, tables),
        teacher,
        folder,
        resume=True,
        checkpoint_every=interval,
        **options,
    )
    return folder


def _create_folder_with_checkpoint(spark: SparkSession, tables: str) -> LabelingFolder:
    """Create a labelling folder and import the stored labelled table into its checkpoint as run 1."""
    folder = LabelingFolder(create_scratch_dir(spark, "labeling"))
    import_checkpoint(read_table(spark, tables, "labeled_abstracts"), folder)
    return folder
