"""Batch scoring, evaluation and release gate queries for stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acuity.functions.sql import literal
from acuity.functions.text import is_blank
from acuity.levels import EVALUATION_SPLITS, PROBABILITY_COLUMNS
from acuity.operators import backends, gate, metrics
from acuity.operators.corpus import union_tagged
from acuity.operators.splitting import clean_and_deduplicate
from acuity.plans.evaluation import (
    compare_backends,
    write_gate_reports,
    load_metric_reports,
    measure,
    run_evaluation,
)
from acuity.queries import sql_parts as sql
from acuity.queries.common import read_split, load_stored_model
from acuity.queries.datasets import CLEAN_LABELED_SQL
from acuity.settings import GateSettings
from acuity.sources.scratch import create_scratch_dir
from acuity.sources.tables import read_table

_USABLE_PREDICTIONS = f"""(
    FROM model_predictions
    WHERE backend = 'native' AND true_level IN {sql.LEVELS} AND predicted_level IN {sql.LEVELS})"""

_AUDITED_PREDICTIONS = f"""(
    SELECT *, coalesce(predicted_level NOT IN {sql.LEVELS}, true) AS bad_level,
           list_sort([p.label FOR p IN probabilities]) IS DISTINCT FROM list_sort({sql.LEVEL_LIST}) AS bad_classes,
           coalesce(abs(list_sum([coalesce(p.probability, 'NaN') FOR p IN probabilities]) - 1) > 1e-6, true) AS bad_sum
    FROM model_predictions)"""

_REPORT_OBJECTS = """(
    SELECT report_id, CASE WHEN json_type(try_cast(report AS JSON)) = 'OBJECT' THEN try_cast(report AS JSON) END AS doc
    FROM metric_reports)"""


def _json_text(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN {value} ->> '$' END"


def _json_number(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN ({value} ->> '$')::DOUBLE END"


def _json_decimal(value: str) -> str:
    pattern = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
    return f"CASE WHEN regexp_full_match({value} ->> '$', {pattern}) THEN ({value} ->> '$')::DOUBLE END"


def score_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Classify every non-blank raw abstract with the served model."""
    model = load_stored_model(spark, tables)
    texts = read_table(spark, tables, "raw_abstracts").where(
        ~is_blank("medical_abstract")
    )
    return model.predict(texts).selectExpr(
        "row_id",
        "predicted_level AS triage_level",
        *PROBABILITY_COLUMNS,
        f"{literal(model.version)} AS model_version",
    )


SCORE_CORPUS_SQL = f"""
WITH texts AS (FROM raw_abstracts WHERE {sql.strip("medical_abstract")} <> '')
SELECT row_id, predicted_level AS triage_level, prob_normal, prob_atencao, prob_urgente, 'v2' AS model_version
FROM {sql.model_predictions("v2", "texts")}"""


def evaluate_model(spark: SparkSession, tables: str) -> DataFrame:
    """Run the evaluation job and return the served model's metrics on the validation and test splits."""
    model = load_stored_model(spark, tables)
    splits = read_table(spark, tables, "split_abstracts")
    return run_evaluation(
        model, splits, EVALUATION_SPLITS, create_scratch_dir(spark, "evaluation")
    ).selectExpr(
        "split",
        "n_samples",
        *metrics.HEADLINE_METRICS,
        "urgent_recall",
        "to_json(matrix) AS confusion_matrix",
    )


EVALUATE_MODEL_SQL = f"""
WITH held_out AS (FROM split_abstracts WHERE split <> 'train'),
pairs AS (
    SELECT split, triage_level AS true_level, predicted_level
    FROM held_out JOIN {sql.model_predictions("v2", "held_out")} USING (row_id)),
matrices AS (
    SELECT split, to_json([[coalesce(cells[t || p], 0) FOR p IN {sql.LEVEL_LIST}] FOR t IN {sql.LEVEL_LIST}])::VARCHAR
           AS confusion_matrix
    FROM (SELECT split, histogram(true_level || predicted_level) AS cells FROM pairs GROUP BY split))
FROM {sql.headline_metrics("pairs", "split")} JOIN matrices USING (split)"""


def compare_scoring_backends(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the served and compact models on the test split, reporting agreement and margins on mismatches."""
    served = load_stored_model(spark, tables)
    compact = load_stored_model(spark, tables, "v2_compact")
    output_path = f"{create_scratch_dir(spark, 'backends')}/comparison.json"
    return compare_backends(
        served, compact, read_split(spark, tables, "test"), output_path
    ).drop("max_delta_overall")


COMPARE_SCORING_BACKENDS_SQL = f"""
WITH test AS (FROM split_abstracts WHERE split = 'test'),
pairs AS (
    SELECT a.predicted_level <> b.predicted_level AS differ,
           list_sort([a.prob_normal, a.prob_atencao, a.prob_urgente]) AS p,
           greatest(abs(a.prob_normal - b.prob_normal), abs(a.prob_atencao - b.prob_atencao),
                    abs(a.prob_urgente - b.prob_urgente)) AS delta
    FROM {sql.model_predictions("v2", "test")} a JOIN {sql.model_predictions("v2_compact", "test")} b USING (row_id))
SELECT count(*) AS n_rows, count(*) FILTER (differ) AS n_disagreements, 1 - avg(differ::INT) AS agreement,
       avg(p[3] - p[2]) FILTER (differ) AS margin_mean, max(p[3] - p[2]) FILTER (differ) AS margin_max,
       max(delta) FILTER (differ) AS max_probability_delta
FROM pairs"""


def compare_model_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the previous and current model versions on the same validation and test rows."""
    splits = read_table(spark, tables, "split_abstracts")
    models = (load_stored_model(spark, tables, version) for version in ("v1", "v2"))
    metrics_by_version = {
        model.version: measure(model, splits, EVALUATION_SPLITS) for model in models
    }
    return union_tagged(metrics_by_version, "model_version").selectExpr(
        "model_version",
        "split",
        "n_samples",
        *metrics.HEADLINE_METRICS,
        "urgent_recall",
    )


COMPARE_MODEL_VERSIONS_SQL = f"""
WITH held_out AS (FROM split_abstracts WHERE split <> 'train'),
pairs AS (
    SELECT model_version, split, triage_level AS true_level, predicted_level
    FROM held_out JOIN (SELECT 'v1' AS model_version, * FROM {sql.model_predictions("v1", "held_out")}
                        UNION ALL SELECT 'v2', * FROM {sql.model_predictions("v2", "held_out")}) USING (row_id))
FROM {sql.headline_metrics("pairs", "model_version, split")}"""


def served_model_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check before deployment that the served model returns a valid prediction for every non-blank raw text."""
    texts = read_table(spark, tables, "raw_abstracts").where(
        ~is_blank("medical_abstract")
    )
    return backends.audit_predictions(
        load_stored_model(spark, tables).predict(texts), ["source_file"]
    )


SERVED_MODEL_AUDIT_SQL = f"""
WITH texts AS (FROM raw_abstracts WHERE {sql.strip("medical_abstract")} <> '')
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (abs(prob_normal + prob_atencao + prob_urgente - 1) <= 1e-6) AS n_sound,
       count(*) FILTER (predicted_level = 'normal') AS n_normal,
       count(*) FILTER (predicted_level = 'atenção') AS n_atencao,
       count(*) FILTER (predicted_level = 'urgente') AS n_urgente
FROM texts JOIN {sql.model_predictions("v2", "texts")} USING (row_id) GROUP BY source_file"""


def student_agreement_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the served model's agreement with the teacher labels and its urgent recall, per condition."""
    # Score first so that deduplication shuffles the predictions rather than the texts.
    scored = load_stored_model(spark, tables).predict(
        read_table(spark, tables, "labeled_abstracts")
    )
    return metrics.agreement_by_condition(clean_and_deduplicate(scored))


STUDENT_AGREEMENT_BY_CATEGORY_SQL = f"""
WITH clean AS ({CLEAN_LABELED_SQL})
SELECT condition_name, count(*) AS n_texts, avg((predicted_level = triage_level)::INT) AS agreement,
       count(*) FILTER (triage_level = 'urgente') AS n_urgent,
       coalesce(avg((predicted_level = 'urgente')::INT) FILTER (triage_level = 'urgente'), 0) AS urgent_recall,
       count(*) FILTER (triage_level = 'urgente' AND predicted_level = 'normal') AS n_urgent_as_normal
FROM (SELECT unnest(string_split(original_condition_names, '|')) AS condition_name, triage_level, predicted_level
      FROM labeled_abstracts JOIN {sql.model_predictions("v2", "clean")} USING (row_id))
GROUP BY condition_name"""


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the full confusion matrix for each logged model and split."""
    return metrics.confusion_cells(_load_confusion_matrices(spark, tables))


CONFUSION_MATRIX_SQL = f"""
WITH usable AS {_USABLE_PREDICTIONS}
SELECT model, split, true_level, predicted_level, count(prediction_id) AS n_rows
FROM (SELECT *, unnest({sql.LEVEL_LIST}) AS predicted_level
      FROM (SELECT model, split, unnest({sql.LEVEL_LIST}) AS true_level FROM usable GROUP BY model, split))
LEFT JOIN usable USING (model, split, true_level, predicted_level) GROUP BY ALL"""


def class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus averages, for each logged model and split."""
    return metrics.with_metrics(_load_confusion_matrices(spark, tables)).selectExpr(
        "model", "split", "inline_outer(per_class)"
    )


CLASS_REPORT_SQL = f"""
WITH classes AS {sql.per_class_metrics(_USABLE_PREDICTIONS, "model, split")}
SELECT model, split, class_name, precision_score, recall_score, f1_score, support FROM classes
UNION ALL SELECT model, split, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
                 sum(support)::BIGINT FROM classes GROUP BY ALL
UNION ALL SELECT model, split, 'weighted avg', weighted_avg(precision_score, support),
                 weighted_avg(recall_score, support), weighted_avg(f1_score, support), sum(support)::BIGINT
          FROM classes GROUP BY model, split"""


def summary_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute accuracy, balanced accuracy and macro precision, recall and F1 for each logged model and split."""
    metrics_df = metrics.with_metrics(_load_confusion_matrices(spark, tables))
    return metrics_df.selectExpr(
        "model", "split", "n_samples", *metrics.HEADLINE_METRICS
    )


SUMMARY_METRICS_SQL = f"""
SELECT * EXCLUDE (urgent_recall) FROM {sql.headline_metrics(_USABLE_PREDICTIONS, "model, split")}"""


def compare_splits(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot each logged model's metrics into validation and test columns."""
    return metrics.pivot_metrics_by_split(
        metrics.with_metrics(_load_confusion_matrices(spark, tables)), ["model"]
    )


COMPARE_SPLITS_SQL = f"""
SELECT model, metric, max(v) FILTER (split = 'validation') AS validation_value,
       max(v) FILTER (split = 'test') AS test_value
FROM ({SUMMARY_METRICS_SQL})
UNPIVOT (v FOR metric IN (accuracy, balanced_accuracy, macro_precision, macro_recall, macro_f1))
GROUP BY ALL"""


def select_release_model(spark: SparkSession, tables: str) -> DataFrame:
    """Gate each logged model on validation metrics and select the approved model with the highest urgent recall."""
    candidates = metrics.with_metrics(
        _load_confusion_matrices(spark, tables).where("split = 'validation'")
    )
    return gate.choose_release(candidates, GateSettings())


SELECT_RELEASE_MODEL_SQL = f"""
SELECT *, status = 'approved' AND row_number() OVER (ORDER BY status, urgent_recall DESC, macro_f1 DESC, model) = 1
       AS selected
FROM (SELECT model, macro_f1, urgent_recall,
             if(printf('%.4f', macro_f1)::DOUBLE >= 0.7 AND urgent_recall >= 0.7, 'approved', 'rejected') AS status
      FROM {sql.headline_metrics(_USABLE_PREDICTIONS, "model, split")} WHERE split = 'validation')"""


def read_metric_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten nested JSON metric reports into a table of per-class metrics."""
    quarantine_path = f"{create_scratch_dir(spark, 'reports')}/quarantine"
    return load_metric_reports(
        read_table(spark, tables, "metric_reports"), quarantine_path
    )


READ_METRIC_REPORTS_SQL = f"""
WITH members AS (
    SELECT report_id, doc, unnest(json_keys(classes)) AS class_name, unnest(json_extract(classes, '$.*')) AS figures,
           generate_subscripts(json_keys(classes), 1) AS i
    FROM (SELECT *, {sql.last_json_member("doc", "per_class")} AS classes FROM {_REPORT_OBJECTS}))
SELECT report_id, class_name, {_json_text(sql.last_json_member("doc", "model"))} AS model,
       {_json_text(sql.last_json_member("doc", "split"))} AS split,
       {_json_number(sql.last_json_member("figures", "precision"))} AS precision_score,
       {_json_number(sql.last_json_member("figures", "recall"))} AS recall_score,
       {_json_number(sql.last_json_member("figures", "f1-score"))} AS f1_score,
       {_json_number(sql.last_json_member("figures", "support"))} AS support
FROM members QUALIFY i = max(i) OVER (PARTITION BY report_id, class_name) AND json_type(figures) = 'OBJECT'"""


def quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Run the release gate on each stored metric report and return its status and any failure reasons."""
    output_path = f"{create_scratch_dir(spark, 'gate')}/reports"
    return write_gate_reports(
        read_table(spark, tables, "metric_reports"), output_path, GateSettings()
    ).selectExpr(
        "report_id",
        "status",
        "passed",
        "reason",
        "checks.macro_f1.value AS macro_f1",
        "checks.urgent_recall.value AS urgent_recall",
        "array_join(failures, '|') AS failures",
    )


QUALITY_GATE_SQL = f"""
WITH parts AS (
    SELECT *, {sql.last_json_member("urgent", "recall")} AS recall
    FROM (SELECT *, {sql.last_json_member("classes", "urgente")} AS urgent
          FROM (SELECT *, {sql.last_json_member("doc", "split")} AS split, {sql.last_json_member("doc", "macro_f1")} AS f1,
                       {sql.last_json_member("doc", "per_class")} AS classes FROM {_REPORT_OBJECTS}))),
judged AS (
    SELECT report_id, {_json_decimal("f1")} AS f1_value, {_json_decimal("recall")} AS recall_value,
           CASE WHEN doc IS NULL THEN 'not_object'
                WHEN ({_json_text("split")}) IS DISTINCT FROM 'validation' THEN 'wrong_split'
                WHEN f1_value IS NULL OR recall_value IS NULL THEN 'bad_structure' END AS reason,
           concat_ws('|', if(list_has_all(json_keys(classes), {sql.LEVEL_LIST}), NULL, 'required_classes'),
                     if(f1_value >= 0.7, NULL, 'macro_f1'), if(recall_value >= 0.7, NULL, 'urgent_recall')) AS failed
    FROM parts)
SELECT report_id, CASE WHEN reason IS NOT NULL THEN 'invalid' WHEN failed = '' THEN 'approved' ELSE 'rejected' END
       AS status, status = 'approved' AS passed, reason, if(reason IS NULL, f1_value, NULL) AS macro_f1,
       if(reason IS NULL, recall_value, NULL) AS urgent_recall, if(reason IS NULL, failed, NULL) AS failures
FROM judged"""


def prediction_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check that logged predictions have a valid triage level and three class probabilities that sum to 1."""
    return backends.audit_responses(
        read_table(spark, tables, "model_predictions"), ["model", "backend"]
    )


PREDICTION_AUDIT_SQL = f"""
SELECT model, backend, count(*) AS n_rows, count(*) FILTER (bad_level) AS n_bad_level,
       count(*) FILTER (bad_classes) AS n_bad_classes, count(*) FILTER (bad_sum) AS n_bad_sum,
       count(*) FILTER (NOT (bad_level OR bad_classes OR bad_sum)) AS n_sound
FROM {_AUDITED_PREDICTIONS} GROUP BY ALL"""


def backend_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Compare logged predictions from each model's native and portable backends, joined on text ID."""
    pairs = backends.pair_backend_predictions(
        read_table(spark, tables, "model_predictions")
    )
    return backends.summarize_agreement(pairs, ["model"])


BACKEND_AGREEMENT_SQL = f"""
WITH sound AS (FROM {_AUDITED_PREDICTIONS} WHERE NOT (bad_level OR bad_classes OR bad_sum)),
pairs AS (
    SELECT model, a.predicted_level <> b.predicted_level AS differ,
           list_sort([x.probability FOR x IN a.probabilities]) AS p,
           list_max(flatten([[abs(x.probability - y.probability) FOR y IN b.probabilities IF y.label = x.label]
                             FOR x IN a.probabilities])) AS delta
    FROM sound a JOIN sound b USING (model, text_id) WHERE a.backend = 'native' AND b.backend = 'portable')
SELECT model, count(*) AS n_pairs, count(*) FILTER (differ) AS n_disagreements, 1 - avg(differ::INT) AS agreement,
       avg(p[3] - p[2]) FILTER (differ) AS margin_mean, max(p[3] - p[2]) FILTER (differ) AS margin_max,
       max(delta) FILTER (differ) AS max_probability_delta
FROM pairs GROUP BY model"""


def prediction_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize logged prediction latency per model and backend, including speedup over the native backend."""
    return backends.summarize_latency(read_table(spark, tables, "model_predictions"))


PREDICTION_LATENCY_SQL = f"""
SELECT *, max(mean_ms) FILTER (backend = 'native') OVER (PARTITION BY model) / nullif(mean_ms, 0) AS speedup
FROM (SELECT model, backend, count(*) AS n_calls, avg(latency_ms) AS mean_ms, median(latency_ms) AS median_ms,
             quantile_cont(latency_ms, 0.95) AS p95_ms, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms
      FROM model_predictions WHERE {sql.is_not_null_or_nan("latency_ms")} GROUP BY ALL)"""


def _load_confusion_matrices(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.logged_confusion_matrices(
        read_table(spark, tables, "model_predictions"), ["model", "split"]
    )
