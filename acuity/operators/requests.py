"""Validate and score prediction requests. A valid payload is a JSON object with a non-blank `text`."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame

from acuity.functions.clock import SECONDS_PER_HOUR, floor_to_step
from acuity.functions.sql import exprs, literal
from acuity.functions.strict_json import as_string, parse_json_object
from acuity.functions.text import strip_whitespace
from acuity.levels import PROBABILITY_COLUMNS
from acuity.models.classifier import Classifier

STATUS_ACCEPTED = HTTPStatus.OK.value
STATUS_REJECTED = HTTPStatus.UNPROCESSABLE_ENTITY.value


def validate_payloads(requests: DataFrame) -> DataFrame:
    """Replace `body` with `status_code`, the rejection `reason`, and the stripped `text` of a valid request."""
    rejection_reason = """CASE
        WHEN NOT is_json THEN 'bad_json'
        WHEN document IS NULL THEN 'not_object'
        WHEN document.text IS NULL THEN 'missing_text'
        WHEN content IS NULL THEN 'not_string'
        WHEN content = '' THEN 'blank_text'
    END"""
    return (
        parse_json_object(requests, "body", {"text": "variant"})
        .selectExpr("*", f"{as_string('document.text')} AS content")
        .withColumn("content", strip_whitespace("content"))
        .selectExpr(
            "* EXCEPT (body, is_json, document, content)",
            f"{rejection_reason} AS reason",
            f"if(reason IS NULL, {STATUS_ACCEPTED}, {STATUS_REJECTED}) AS status_code",
            "nullif(content, '') AS text",
        )
    )


def score_requests(requests: DataFrame, model: Classifier) -> DataFrame:
    """Classify valid requests. Rejected requests keep their `reason` and have null level, probabilities and version."""
    return model.predict(validate_payloads(requests), "text").selectExpr(
        "request_id",
        "ts",
        "status_code",
        "predicted_level AS triage_level",
        *PROBABILITY_COLUMNS,
        f"if(reason IS NULL, {literal(model.version)}, NULL) AS model_version",
        "reason",
    )


def count_hourly_outcomes(responses: DataFrame) -> DataFrame:
    """Count responses by request hour and `outcome`, which is the predicted level or `rejected`."""
    return responses.groupBy(
        *exprs(
            f"{floor_to_step('ts', SECONDS_PER_HOUR)} AS hour_start",
            "coalesce(triage_level, 'rejected') AS outcome",
        )
    ).agg(*exprs("count(*) AS n_requests"))
