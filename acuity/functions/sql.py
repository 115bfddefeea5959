"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from acuity.levels import LEVELS

Scalar = str | bytes | bool | int | float | None

LEVEL_ARRAY = f"array{LEVELS}"


def exprs(*expressions: str) -> list[Column]:
    """Convert `selectExpr`-style SQL strings to columns for `agg`, `groupBy` and `select`."""
    return [expr(expression) for expression in expressions]


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, bytes | bytearray):
        return f"X'{value.hex()}'"
    if isinstance(value, str):
        # Escape the dollar sign too, because Spark applies ${name} variable substitution even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"struct({', '.join(f'{expression} AS {name}' for name, expression in fields.items())})"


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Explode each input row into a fixed set of rows. Over aggregates, this also emits rows with a count of 0."""
    return f"inline({array(map(struct, rows))})"


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    """Build a predicate that checks whether `expression` is one of `values`."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def is_valid_level(expression: str) -> str:
    """Build a predicate that checks whether `expression` exactly matches an urgency level. Null propagates."""
    return is_in(expression, LEVELS)


def is_present(expression: str) -> str:
    """Build a predicate that excludes null and NaN. Spark treats NaN as greater than any other number."""
    return f"({expression} IS NOT NULL AND NOT isnan({expression}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def level_index(expression: str) -> str:
    """Map a level to its index in `LEVELS`, and any other value to null."""
    return f"CASE {expression} {' '.join(f'WHEN {literal(level)} THEN {i}' for i, level in enumerate(LEVELS))} END"
