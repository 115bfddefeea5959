"""Release quality gate, applied to JSON metric reports or to computed metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from acuity.functions.sql import LEVEL_ARRAY, array, literal, struct
from acuity.functions.strict_json import (
    as_decimal,
    as_number,
    as_string,
    json_object_schema,
    parse_json_object,
)
from acuity.levels import LEVELS, URGENT
from acuity.operators.metrics import HEADLINE_DECIMALS, REPORT_KEYS
from acuity.operators.ordering import top_k_per_group
from acuity.settings import GateSettings


def find_malformed_reports(reports_df: DataFrame) -> DataFrame:
    """Return the rows whose `report` is not a strict JSON object."""
    return (
        parse_json_object(reports_df, "report", {})
        .where("document IS NULL")
        .drop("is_json", "document")
    )


def extract_per_class_metrics(reports_df: DataFrame) -> DataFrame:
    """Return one row per report and `per_class` object. Metrics that are not JSON numbers become null."""
    metric_keys = {**REPORT_KEYS, "support": "support"}
    per_class_schema = f"map<string, {json_object_schema(dict.fromkeys(metric_keys.values(), 'variant'))}>"
    return (
        parse_json_object(
            reports_df,
            "report",
            {"model": "variant", "split": "variant", "per_class": per_class_schema},
        )
        .selectExpr(
            "report_id",
            "explode(document.per_class) AS (class_name, figures)",
            f"{as_string('document.model')} AS model",
            f"{as_string('document.split')} AS split",
        )
        .where("figures IS NOT NULL")
        .selectExpr(
            "* EXCEPT (figures)",
            *(
                f"{as_number(f'figures.`{key}`')} AS {column}"
                for column, key in metric_keys.items()
            ),
        )
    )


def apply_quality_gate(reports_df: DataFrame, settings: GateSettings) -> DataFrame:
    """Replace each JSON `report` with its quality gate result.

    `status` is `approved` or `rejected`, with per-check results in `checks` and failed check names in `failures`.
    A report that cannot be evaluated is `invalid`, with a `reason`. If the gate is disabled, every JSON object
    passes unchecked with status `disabled`.
    """
    reason_expr = f"""CASE
        WHEN NOT is_object THEN 'not_object'
        WHEN NOT {settings.enabled} THEN NULL
        WHEN split IS DISTINCT FROM 'validation' THEN 'wrong_split'
        WHEN f1 IS NULL OR recall IS NULL THEN 'bad_structure'
    END"""
    status_expr = """CASE
        WHEN reason IS NOT NULL THEN 'invalid'
        WHEN checks IS NULL THEN 'disabled'
        WHEN passed THEN 'approved'
        ELSE 'rejected'
    END"""
    checks = {
        "required_classes": struct(
            {
                "expected": LEVEL_ARRAY,
                "observed": "classes",
                "passed": f"size(classes) = {len(LEVELS)}",
            }
        ),
        "macro_f1": _minimum_check("f1", settings.min_macro_f1),
        "urgent_recall": _minimum_check("recall", settings.min_urgent_recall),
    }
    failures_expr = array(
        f"if(NOT checks.{name}.passed, '{name}', NULL)" for name in checks
    )
    return _extract_gate_metrics(reports_df).selectExpr(
        "* EXCEPT (is_object, f1, recall, classes)",
        f"{reason_expr} AS reason",
        f"if(reason IS NULL AND {settings.enabled}, {struct(checks)}, NULL) AS checks",
        f"if(reason IS NULL, array_compact({failures_expr}), NULL) AS failures",
        "reason IS NULL AND size(failures) = 0 AS passed",
        f"{status_expr} AS status",
    )


def choose_release(candidates_df: DataFrame, settings: GateSettings) -> DataFrame:
    """Gate each `model` on its validation metrics and select the approved model with the highest urgent recall."""
    is_approved = "true"
    if settings.enabled:
        # Unlike `round` and `bround`, `format_number` rounds the exact binary value, as Python does for metric reports.
        is_approved = (
            f"double(format_number(macro_f1, {HEADLINE_DECIMALS})) >= {literal(float(settings.min_macro_f1))} "
            f"AND urgent_recall >= {literal(float(settings.min_urgent_recall))}"
        )
    gated_df = candidates_df.selectExpr(
        "model",
        "macro_f1",
        "urgent_recall",
        f"if({is_approved}, 'approved', 'rejected') AS status",
    )
    best_df = top_k_per_group(
        gated_df, ["status != 'approved'", "-urgent_recall", "-macro_f1", "model"], 1
    )
    return gated_df.join(
        best_df.selectExpr("model", "status = 'approved' AS selected"), "model", "left"
    ).fillna(False, ["selected"])


def _extract_gate_metrics(reports_df: DataFrame) -> DataFrame:
    """Replace each `report` with the fields the gate checks. Metrics may be JSON numbers or numeric strings."""
    field_types = {
        "split": "variant",
        "macro_f1": "variant",
        "per_class": json_object_schema(dict.fromkeys(LEVELS, "variant")),
    }
    recall_expr = f"try_variant_get(document.per_class.`{URGENT}`, '$.recall')"
    classes_expr = array(
        f"if(document.per_class.`{level}` IS NULL, NULL, '{level}')"
        for level in sorted(LEVELS)
    )
    return parse_json_object(reports_df, "report", field_types).selectExpr(
        "* EXCEPT (report, is_json, document)",
        "document IS NOT NULL AS is_object",
        f"{as_string('document.split')} AS split",
        f"{as_decimal('document.macro_f1')} AS f1",
        f"{as_decimal(recall_expr)} AS recall",
        f"array_compact({classes_expr}) AS classes",
    )


def _minimum_check(metric_col: str, minimum: float | None) -> str:
    threshold = f"double({literal(minimum)})"
    return struct(
        {
            "value": metric_col,
            "minimum": threshold,
            "passed": f"{metric_col} >= {threshold}",
        }
    )
