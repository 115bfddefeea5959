"""Expressions that map a binary teacher model's raw scores to an urgency level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from acuity.functions.sql import is_present, literal
from acuity.functions.text import WHITE_SPACE
from acuity.levels import ATTENTION, NORMAL, URGENT
from acuity.settings import require_valid_threshold

# Lowercase labels that teacher models use for each of the two classes.
CLASS_ALIASES = {
    "urgent": ("label_1", "1", "urgent"),
    "non-urgent": ("label_0", "0", "non-urgent", "non_urgent", "nonurgent"),
}


def label_matches_class(label: str, class_name: str) -> str:
    """Build a predicate that matches any alias of `class_name`, ignoring case and surrounding whitespace."""
    pattern = rf"(?i)\A[{WHITE_SPACE}]*({'|'.join(CLASS_ALIASES[class_name])})[{WHITE_SPACE}]*\z"
    return f"{label} RLIKE {literal(pattern)}"


def class_score(scores: str, class_name: str) -> Column:
    """Return the score of the last (label, score) entry that matches the class, or null if missing or NaN."""
    matches = (
        f"filter({scores}, entry -> {label_matches_class('entry.label', class_name)})"
    )
    return expr(f"nanvl(try_element_at({matches}, -1).score, NULL)")


def urgency_level(urgent_score: str, nonurgent_score: str, threshold: float) -> Column:
    """Return `URGENT` or `NORMAL` if the corresponding score meets the threshold, and `ATTENTION` otherwise.

    Each score is compared directly with the threshold, because `1 - 0.7` is not `0.3` in floating point.
    A null or NaN score never meets the threshold.
    """
    require_valid_threshold(threshold)

    def meets_threshold(score: str) -> str:
        return f"{is_present(score)} AND {score} >= {literal(float(threshold))}"

    return expr(
        f"CASE WHEN {meets_threshold(urgent_score)} THEN '{URGENT}' "
        f"WHEN {meets_threshold(nonurgent_score)} THEN '{NORMAL}' ELSE '{ATTENTION}' END"
    )
