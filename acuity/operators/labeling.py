"""Pseudo-label texts with a teacher model and evaluate alternative thresholds and length limits."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, octet_length, when

from acuity.functions.scores import class_score, urgency_level
from acuity.functions.sql import Scalar, inline_rows, literal
from acuity.functions.text import SPECIAL_TOKENS, token_count
from acuity.levels import LEVELS, LEVEL_SUFFIXES
from acuity.models.teacher import Teacher, TokenCounter
from acuity.operators.corpus import with_text_key
from acuity.operators.teaching import (
    teacher_answer,
    teacher_scores_and_token_count,
    tokenizer_count,
)
from acuity.settings import LabelingSettings

CANDIDATE_THRESHOLDS = (0.6, 0.65, 0.7, 0.75, 0.8, 0.85)
CANDIDATE_LIMITS = (256, 512)


def with_token_stats(
    texts: DataFrame,
    max_length: int,
    load_tokenizer: Callable[[], TokenCounter] | None = None,
) -> DataFrame:
    """Add the untruncated `n_tokens` and a `was_truncated` flag. Counts word tokens if no tokenizer is given."""
    text_col = "medical_abstract"
    n_tokens = (
        token_count(text_col)
        if load_tokenizer is None
        else tokenizer_count(text_col, load_tokenizer)
    )
    return texts.withColumn("n_tokens", n_tokens).selectExpr(
        "*", f"n_tokens > {max_length} AS was_truncated"
    )


def parse_teacher_responses(responses: DataFrame, threshold: float) -> DataFrame:
    """Parse the `scores` column into `valid`, both class scores, confidence, binary prediction and triage level.

    A response missing either class score is marked invalid, and all other new columns are null.
    """
    class_scores = {
        "urgent": class_score("scores", "urgent"),
        "other": class_score("scores", "non-urgent"),
    }
    level = urgency_level("urgent_score", "nonurgent_score", threshold)
    return (
        responses.withColumns(class_scores)
        .selectExpr(
            "* EXCEPT (urgent, other)",
            "urgent IS NOT NULL AND other IS NOT NULL AS valid",
            "if(valid, urgent, NULL) AS urgent_score",
            "if(valid, other, NULL) AS nonurgent_score",
            "if(valid, greatest(urgent, other), NULL) AS confidence",
            "if(valid, if(urgent >= other, 'urgent', 'non-urgent'), NULL) AS binary_prediction",
        )
        .withColumn("triage_level", when(expr("valid"), level))
    )


def label_texts(
    texts: DataFrame, teacher: Teacher, settings: LabelingSettings
) -> DataFrame:
    """Add token statistics, scores, triage level and run metadata to each text.

    An invalid response fails the job, because it means the teacher is not the expected model.
    """
    raise_error_sql = "raise_error('the teacher did not score both classes: ' || coalesce(to_json(scores), 'null'))"
    return parse_teacher_responses(
        _with_teacher_output(texts, teacher, settings), settings.threshold
    ).selectExpr(
        "* EXCEPT (scores, valid, confidence)",
        f"if(valid OR medical_abstract IS NULL, confidence, {raise_error_sql}) AS confidence",
        *(
            f"{literal(value)} AS {column}"
            for column, value in build_run_metadata(teacher.name, settings).items()
        ),
    )


def build_run_metadata(
    teacher_name: str, settings: LabelingSettings
) -> dict[str, Scalar]:
    """Return the column names and values that record how a row was labelled."""
    return {
        "pseudolabel_model": teacher_name,
        "pseudolabel_threshold": float(settings.threshold),
        "max_length": settings.max_length,
    }


def filter_by_run_metadata(
    labeled: DataFrame, metadata: Mapping[str, Scalar]
) -> DataFrame:
    return labeled.where(
        " AND ".join(
            f"{column} = {literal(value)}" for column, value in metadata.items()
        )
        or "true"
    )


def filter_compatible_rows(
    labeled: DataFrame, teacher_name: str, settings: LabelingSettings
) -> DataFrame:
    """Return the rows labelled with the given teacher, threshold and length limit."""
    return filter_by_run_metadata(labeled, build_run_metadata(teacher_name, settings))


def apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    """Recompute `triage_level` from the stored scores, keeping the old value as `stored_level` and flagging changes."""
    stored_level = (
        col("triage_level")
        if "triage_level" in scored.columns
        else lit(None).cast("string")
    )
    level = urgency_level("urgent_score", "nonurgent_score", threshold)
    updates = {
        "stored_level": stored_level,
        "triage_level": level,
        "changed": ~level.eqNullSafe(stored_level),
    }
    if "pseudolabel_threshold" in scored.columns:
        updates["pseudolabel_threshold"] = lit(float(threshold))
    return scored.withColumns(updates)


def sweep_thresholds(
    scored: DataFrame, thresholds: Sequence[float] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count rows per level at each threshold, in a single scan of the two score columns."""
    level_cols = {
        f"level_{i}": urgency_level("urgent_score", "nonurgent_score", t)
        for i, t in enumerate(thresholds)
    }
    summary_rows = (
        {
            "threshold": literal(float(threshold)),
            **{
                f"n_{suffix}": f"count_if({column} = '{level}')"
                for level, suffix in LEVEL_SUFFIXES.items()
            },
        }
        for column, threshold in zip(level_cols, thresholds)
    )
    return scored.withColumns(level_cols).selectExpr(inline_rows(summary_rows))


def truncation_by_limit(
    df: DataFrame, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """Return the count and share of distinct texts whose word token count exceeds each length limit."""
    # A token and its separator take at least three bytes, so a text this short fits every limit.
    fits_all_limits = octet_length("medical_abstract") <= 3 * (
        min(limits) - SPECIAL_TOKENS
    )
    n_tokens = (
        when(fits_all_limits, 0)
        .otherwise(token_count("medical_abstract"))
        .alias("n_tokens")
    )
    token_counts = (
        with_text_key(df.where("medical_abstract IS NOT NULL"))
        .select("text_key", n_tokens)
        .distinct()
    )
    summary_rows = (
        {
            "max_length": literal(limit),
            "n_texts": "count(*)",
            "n_truncated": f"count_if(n_tokens > {limit})",
            "truncated_share": f"avg(int(n_tokens > {limit}))",
        }
        for limit in limits
    )
    return token_counts.selectExpr(inline_rows(summary_rows))


def compare_length_limits(
    texts: DataFrame,
    teacher: Teacher,
    settings: LabelingSettings,
    limits: tuple[int, int] = CANDIDATE_LIMITS,
) -> DataFrame:
    """Cross-tabulate triage levels at two length limits. Only texts truncated by the shorter limit are rescored."""
    short_limit, long_limit = sorted(limits)
    first_pass = parse_teacher_responses(
        _with_teacher_output(texts, teacher, replace(settings, max_length=short_limit)),
        settings.threshold,
    )
    text_to_rescore = expr("if(was_truncated, medical_abstract, NULL)")
    rescored = teacher_answer(
        text_to_rescore, teacher, replace(settings, max_length=long_limit)
    ).alias("scores")
    second_pass = parse_teacher_responses(
        first_pass.select(expr("triage_level AS at_short"), rescored),
        settings.threshold,
    )
    summary_rows = (
        {
            f"level_{short_limit}": literal(before),
            f"level_{long_limit}": literal(after),
            "n_texts": f"count_if(at_short = '{before}' AND coalesce(triage_level, at_short) = '{after}')",
        }
        for before, after in product(LEVELS, repeat=2)
    )
    return second_pass.selectExpr(inline_rows(summary_rows))


def _with_teacher_output(
    texts: DataFrame, teacher: Teacher, settings: LabelingSettings
) -> DataFrame:
    return texts.withColumn(
        "reading", teacher_scores_and_token_count("medical_abstract", teacher, settings)
    ).selectExpr(
        "* EXCEPT (reading)",
        "reading.*",
        f"reading.n_tokens > {settings.max_length} AS was_truncated",
    )
