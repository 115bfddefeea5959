"""Data quality reports for a labelled table, and row selections for manual review."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from acuity.functions.scores import CLASS_ALIASES
from acuity.functions.sql import exprs, inline_rows, is_valid_level, is_present, literal
from acuity.functions.text import fingerprint
from acuity.levels import ATTENTION, LEVELS, LEVEL_SUFFIXES
from acuity.operators.frames import materialize_summary, union_all, fill_missing_groups
from acuity.operators.ordering import (
    top_k_per_group,
    top_k_late_materialized,
    with_cumulative_weight,
    sampled_ranges,
)
from acuity.operators.statistics import WHISKER_IQR_MULTIPLIER, describe, histograms
from acuity.sources.scratch import materialize

CLASSES = {"triage_level": LEVELS, "binary_prediction": tuple(CLASS_ALIASES)}
HISTOGRAM_BINS = {"urgent_score": 40, "confidence": 20}

EXPLODE_CONDITION_NAMES = (
    "explode(split(original_condition_names, '[|]')) AS condition_name"
)


def audit_labels(labeled_df: DataFrame) -> DataFrame:
    """Return a single row counting missing scores, null and invalid levels, and null and duplicate texts."""
    violation_predicates = {
        "n_null_texts": "medical_abstract IS NULL",
        "n_missing_urgent": f"NOT {is_present('urgent_score')}",
        "n_missing_nonurgent": f"NOT {is_present('nonurgent_score')}",
        "n_missing_confidence": f"NOT {is_present('confidence')}",
        "n_null_levels": "triage_level IS NULL",
        "n_invalid_levels": f"({is_valid_level('triage_level')}) IS NOT TRUE",
    }
    return (
        labeled_df.groupBy(fingerprint("medical_abstract"))
        .agg(
            *exprs(
                "count(*) AS n_rows",
                *(
                    f"count_if({predicate}) AS {name}"
                    for name, predicate in violation_predicates.items()
                ),
            )
        )
        .selectExpr(
            *(
                f"coalesce(sum({name}), 0) AS {name}"
                for name in ("n_rows", *violation_predicates)
            ),
            "coalesce(sum(n_rows - 1), 0) AS n_repeated_texts",
        )
    )


def class_shares(
    df: DataFrame, classes: Mapping[str, Sequence[str]] = CLASSES
) -> DataFrame:
    """Return the row count and share of all rows for each column and class in `classes`."""
    class_exprs = (
        {
            "column_name": literal(column),
            "class_name": literal(name),
            "n_rows": f"count_if({column} = {literal(name)})",
            "share": f"avg(int({column} <=> {literal(name)}))",
        }
        for column, names in classes.items()
        for name in names
    )
    return df.selectExpr(inline_rows(class_exprs))


def describe_confidence(labeled_df: DataFrame) -> DataFrame:
    """Compute exact statistics of the teacher model's confidence for each level and for `all` rows."""
    groups_expr = f"if({is_valid_level('triage_level')}, array(triage_level, 'all'), array('all'))"
    exploded_df = labeled_df.selectExpr(
        f"explode({groups_expr}) AS triage_level", "confidence"
    )
    percentiles = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
    summary_df = describe(exploded_df, ["triage_level"], "confidence", percentiles)
    return fill_missing_groups(summary_df, "triage_level", [*LEVELS, "all"], ["n_rows"])


def confidence_boxes(labeled_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of confidence per level: exact quartiles and whiskers ending at observed values."""
    scored_df = labeled_df.where(
        f"{is_valid_level('triage_level')} AND {is_present('confidence')}"
    )
    summary_df = describe(
        scored_df, ["triage_level"], "confidence", {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )
    quartiles_df = summary_df.select("triage_level", "n_rows", "q1", "q2", "q3")
    max_whisker_length = f"{WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    return (
        scored_df.join(broadcast(materialize_summary(quartiles_df)), "triage_level")
        .groupBy(*quartiles_df.columns)
        .agg(
            *exprs(
                f"min(least(confidence, q1)) FILTER (WHERE confidence >= q1 - {max_whisker_length}) AS whisker_low",
                f"max(greatest(confidence, q3)) FILTER (WHERE confidence <= q3 + {max_whisker_length}) AS whisker_high",
            )
        )
    )


def score_histograms(labeled_df: DataFrame) -> DataFrame:
    """Compute histograms of the teacher model's urgent score and confidence."""
    return histograms(labeled_df, HISTOGRAM_BINS)


def levels_by_condition(labeled_df: DataFrame) -> DataFrame:
    """Return each level's share within each original condition. A row counts once for each of its conditions."""
    share_exprs = (
        f"avg(int(triage_level = '{level}')) AS share_{suffix}"
        for level, suffix in LEVEL_SUFFIXES.items()
    )
    return (
        labeled_df.where("triage_level IS NOT NULL")
        .selectExpr(EXPLODE_CONDITION_NAMES, "triage_level")
        .groupBy("condition_name")
        .agg(*exprs("count(*) AS n_rows", *share_exprs))
    )


def extreme_rows(labeled_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top and bottom `k` rows by urgent score, tagged with `side` and ranked by `place`."""

    def select_extremes(df: DataFrame) -> DataFrame:
        return union_all(
            top_k_per_group(df, [sort_key, "row_id"], k).selectExpr(
                f"'{side}' AS side", "*"
            )
            for side, sort_key in (
                ("highest", "-urgent_score"),
                ("lowest", "urgent_score"),
            )
        )

    return top_k_late_materialized(
        labeled_df.where(is_present("urgent_score")), "row_id", select_extremes
    )


def least_confident_rows(labeled_df: DataFrame, k: int = 15) -> DataFrame:
    """Return the `k` rows with the lowest teacher confidence."""
    scored_df = labeled_df.where(is_present("confidence"))
    return top_k_late_materialized(
        scored_df, "row_id", lambda df: top_k_per_group(df, ["confidence", "row_id"], k)
    )


def borderline_rows(labeled_df: DataFrame, k: int = 15) -> DataFrame:
    """Return the `k` rows of the `ATTENTION` level whose urgent score is closest to 0.5, with that `distance`."""
    attention_df = labeled_df.where(
        f"triage_level = '{ATTENTION}' AND {is_present('urgent_score')}"
    )
    distance_df = attention_df.selectExpr("*", "abs(urgent_score - 0.5D) AS distance")
    return top_k_late_materialized(
        distance_df, "row_id", lambda df: top_k_per_group(df, ["distance", "row_id"], k)
    )


def most_confident_rows(labeled_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` highest-confidence rows of each level."""
    scored_df = labeled_df.where(
        f"{is_valid_level('triage_level')} AND {is_present('confidence')}"
    )
    return top_k_late_materialized(
        scored_df,
        "row_id",
        lambda df: top_k_per_group(df, ["-confidence", "row_id"], k, ["triage_level"]),
    )


def rank_by_score(labeled_df: DataFrame) -> DataFrame:
    """Assign a 0-based `row_no` by ascending urgent score, with ties broken by `row_id` and missing scores last."""
    scores_df = labeled_df.selectExpr(
        "row_id",
        "triage_level",
        f"NOT {is_present('urgent_score')} AS unscored",
        "nanvl(urgent_score, NULL) AS urgent_score",
    )
    scores_df = materialize(scores_df, "scores")
    sort_cols = ["unscored", "urgent_score", "row_id"]
    ranked_df = with_cumulative_weight(
        scores_df, [], sort_cols, sampled_ranges(scores_df, sort_cols)
    )
    return ranked_df.selectExpr(
        "row_id", "before AS row_no", "urgent_score", "triage_level"
    )
