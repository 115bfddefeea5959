"""Strict JSON parsing into Spark's variant type, and type-checked SQL accessors for variant values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from acuity.functions.sql import struct

DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_json_object(
    df: DataFrame, json_col: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Parse `json_col` strictly and add the `is_json` and `document` columns.

    `is_json` is true if the text is exactly one JSON value. `document` is a struct with the given `field_types` if
    that value is an object, and null otherwise. A field that is missing or cannot be cast to its type is null.
    The `variant` type accepts any value, including JSON `null`.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is wrapped in
    an array followed by its own digest as a sentinel, which is the second element only if the text is a single
    well-formed value.

    The parser's limits on malicious input apply to the entire text. A number of over 1,000 digits, a nesting depth
    of 1,000 or a key of over 50,000 characters therefore makes the text invalid.

    For duplicate keys, the last value is kept. Spark supports this only through a session config, which this
    function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    digest = f"sha2({json_col}, 256)"
    wrapped = f"""concat('[', {json_col}, ', {{"digest": "', {digest}, '"}}]')"""
    items = f"try_variant_get(try_parse_json({wrapped}), '$', 'array<{json_object_schema({**field_types, 'digest': 'string'})}>')"
    is_valid = f"(get(items, 1).digest = {digest}) IS TRUE"
    parsed = struct(
        {"is_json": is_valid, "document": f"if({is_valid}, get(items, 0), NULL)"}
    )
    # Use a generator to parse once per row. Spark would re-evaluate a plain column in every downstream filter.
    return df.selectExpr("*", f"inline(transform(array({items}), items -> {parsed}))")


def json_object_schema(field_types: Mapping[str, str]) -> str:
    """Return the DDL struct type for a JSON object with the given field names and types."""
    return f"struct<{', '.join(f'`{name}`: {data_type}' for name, data_type in field_types.items())}>"


def as_string(variant: str) -> str:
    """Extract a decoded JSON string, or null for any other JSON type."""
    return f"if(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS string), NULL)"


def as_number(variant: str) -> str:
    """Extract a JSON number as a double, or null for any other JSON type."""
    return f"if(schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', try_cast({variant} AS double), NULL)"


def as_decimal(variant: str) -> str:
    """Extract a JSON number or a decimal string as a double, or null for anything else."""
    from_string = f"if({as_string(variant)} RLIKE r'{DECIMAL_PATTERN}', try_cast({variant} AS double), NULL)"
    return f"coalesce({as_number(variant)}, {from_string})"
