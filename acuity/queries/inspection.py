"""Queries for inspecting the labeled table before downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acuity.operators import inspection
from acuity.queries import sql_parts as sql
from acuity.sources.tables import read_table


def label_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing scores, invalid triage levels and duplicate texts in the labeled table."""
    return inspection.audit_labels(_read_labeled(spark, tables))


LABEL_AUDIT_SQL = f"""
SELECT count(*) AS n_rows, count(*) - count(medical_abstract) AS n_null_texts,
       count(*) FILTER (NOT {sql.is_not_null_or_nan("urgent_score")}) AS n_missing_urgent,
       count(*) FILTER (NOT {sql.is_not_null_or_nan("nonurgent_score")}) AS n_missing_nonurgent,
       count(*) FILTER (NOT {sql.is_not_null_or_nan("confidence")}) AS n_missing_confidence,
       count(*) - count(triage_level) AS n_null_levels,
       count(*) - count(*) FILTER (triage_level IN {sql.LEVELS}) AS n_invalid_levels,
       count(*) - count(DISTINCT [medical_abstract]) AS n_repeated_texts
FROM labeled_abstracts"""


def level_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Return class counts and proportions for the triage levels and the teacher's binary predictions."""
    return inspection.class_shares(_read_labeled(spark, tables))


LEVEL_DISTRIBUTION_SQL = f"""
SELECT column_name, class_name, count(row_id) AS n_rows,
       count(row_id) / (SELECT nullif(count(*), 0) FROM labeled_abstracts) AS share
FROM (SELECT 'triage_level' AS column_name, unnest({sql.LEVEL_LIST}) AS class_name
      UNION ALL SELECT 'binary_prediction', unnest(['urgent', 'non-urgent']))
LEFT JOIN (SELECT row_id, unnest(['triage_level', 'binary_prediction']) AS column_name,
                  unnest([triage_level, binary_prediction]) AS class_name
           FROM labeled_abstracts) USING (column_name, class_name)
GROUP BY column_name, class_name"""


def confidence_by_level(spark: SparkSession, tables: str) -> DataFrame:
    """Compute summary statistics of teacher confidence per triage level and overall."""
    return inspection.describe_confidence(_read_labeled(spark, tables))


CONFIDENCE_BY_LEVEL_SQL = f"""
WITH scored AS (SELECT triage_level, confidence AS v FROM labeled_abstracts WHERE {sql.is_not_null_or_nan("confidence")})
SELECT triage_level, count(v) AS n_rows, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.1) AS p10, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90, max(v) AS max_value
FROM (SELECT unnest({sql.LEVEL_LIST} || ['all']) AS triage_level)
LEFT JOIN (FROM scored WHERE triage_level <> 'all' UNION ALL SELECT 'all', v FROM scored) USING (triage_level)
GROUP BY triage_level"""


def confidence_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot statistics of teacher confidence per triage level."""
    return inspection.confidence_boxes(_read_labeled(spark, tables))


CONFIDENCE_BOX_STATS_SQL = sql.box_plot_stats(
    f"""SELECT triage_level, confidence AS v FROM labeled_abstracts
        WHERE triage_level IN {sql.LEVELS} AND {sql.is_not_null_or_nan("confidence")}""",
    by="triage_level",
)


def score_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Build histograms of the teacher's urgent score (40 bins) and confidence (20 bins)."""
    return inspection.score_histograms(_read_labeled(spark, tables))


SCORE_HISTOGRAMS_SQL = f"""
WITH scores AS (
    FROM (SELECT unnest(['urgent_score', 'confidence']) AS measure, unnest([40, 20]) AS n_bins,
                 unnest([urgent_score, confidence]) AS v FROM labeled_abstracts)
    WHERE {sql.is_not_null_or_nan("v")}),
bins AS (
    SELECT measure, n_bins, bin, lo + bin * ((hi - lo) / n_bins) AS lower_edge,
           if(bin = n_bins - 1, hi, lo + (bin + 1) * ((hi - lo) / n_bins)) AS upper_edge
    FROM (SELECT measure, n_bins, unnest(range(n_bins))::INT AS bin, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
                 max(v) + if(min(v) = max(v), 0.5, 0) AS hi
          FROM scores GROUP BY measure, n_bins))
SELECT bins.measure, bin, lower_edge, upper_edge, count(v) AS n_rows
FROM bins LEFT JOIN scores
    ON scores.measure = bins.measure AND v >= lower_edge AND (v < upper_edge OR bin = bins.n_bins - 1)
GROUP BY ALL"""


def category_crosstab(spark: SparkSession, tables: str) -> DataFrame:
    """Compute triage level proportions per original condition to help detect teacher bias."""
    return inspection.levels_by_condition(_read_labeled(spark, tables))


CATEGORY_CROSSTAB_SQL = """
SELECT condition_name, count(*) AS n_rows, avg((triage_level = 'normal')::INT) AS share_normal,
       avg((triage_level = 'atenção')::INT) AS share_atencao, avg((triage_level = 'urgente')::INT) AS share_urgente
FROM (SELECT unnest(string_split(original_condition_names, '|')) AS condition_name, triage_level
      FROM labeled_abstracts WHERE triage_level IS NOT NULL)
GROUP BY condition_name"""


def extreme_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 10 and bottom 10 rows by the teacher's urgent score."""
    return inspection.extreme_rows(_read_labeled(spark, tables)).selectExpr(
        "side",
        "place",
        "row_id",
        "medical_abstract",
        "urgent_score",
        "triage_level",
        "was_truncated",
    )


EXTREME_SCORES_SQL = f"""
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY sign * urgent_score, row_id))::INT AS place,
       row_id, medical_abstract, urgent_score, triage_level, was_truncated
FROM (SELECT *, unnest(['highest', 'lowest']) AS side, unnest([-1, 1]) AS sign
      FROM labeled_abstracts WHERE {sql.is_not_null_or_nan("urgent_score")})
QUALIFY place <= 10"""


def most_uncertain(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 15 rows with the lowest teacher confidence."""
    return inspection.least_confident_rows(_read_labeled(spark, tables)).selectExpr(
        "place",
        "row_id",
        "medical_abstract",
        "binary_prediction",
        "confidence",
        "n_tokens",
    )


MOST_UNCERTAIN_SQL = f"""
SELECT (row_number() OVER (ORDER BY confidence, row_id))::INT AS place, row_id, medical_abstract, binary_prediction,
       confidence, n_tokens
FROM labeled_abstracts WHERE {sql.is_not_null_or_nan("confidence")} QUALIFY place <= 15"""


def borderline_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 15 rows in the middle triage level whose urgent score is closest to 0.5."""
    return inspection.borderline_rows(_read_labeled(spark, tables)).selectExpr(
        "place", "row_id", "medical_abstract", "urgent_score", "distance"
    )


BORDERLINE_CASES_SQL = f"""
SELECT (row_number() OVER (ORDER BY abs(urgent_score - 0.5), row_id))::INT AS place, row_id, medical_abstract,
       urgent_score, abs(urgent_score - 0.5) AS distance
FROM labeled_abstracts WHERE triage_level = 'atenção' AND {sql.is_not_null_or_nan("urgent_score")} QUALIFY place <= 15"""


def top_per_level(spark: SparkSession, tables: str) -> DataFrame:
    """Return the five highest-confidence rows for each triage level."""
    return inspection.most_confident_rows(_read_labeled(spark, tables)).selectExpr(
        "triage_level", "place", "row_id", "medical_abstract", "confidence"
    )


TOP_PER_LEVEL_SQL = f"""
SELECT triage_level, (row_number() OVER (PARTITION BY triage_level ORDER BY confidence DESC, row_id))::INT AS place,
       row_id, medical_abstract, confidence
FROM labeled_abstracts WHERE triage_level IN {sql.LEVELS} AND {sql.is_not_null_or_nan("confidence")} QUALIFY place <= 5"""


def score_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all labeled rows by urgent score for plotting the decision curve."""
    return inspection.rank_by_score(_read_labeled(spark, tables))


SCORE_RANK_SQL = f"""
SELECT row_id, row_number() OVER (ORDER BY score NULLS LAST, row_id) - 1 AS row_no, score AS urgent_score, triage_level
FROM (SELECT *, {sql.nan_to_null("urgent_score")} AS score FROM labeled_abstracts)"""


def _read_labeled(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "labeled_abstracts")
