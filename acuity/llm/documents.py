"""Helpers for preparing document tables and joining operator results back to their rows.

A table needs `doc_id` (an integer) and `text`. Input columns are nested in one struct so that their names cannot
collide with intermediate columns. Results are keyed by `DOC_KEY_COLUMNS`, the id plus a hash of the text: duplicate
rows share their results, and a row that reuses an id for a different text never gets the other text's positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, length, lit, struct

DOC_KEY_COLUMNS = ["doc_id", "variant"]


def select_key_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the document key, the text and any `extra_columns`. Null text becomes an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long"),
        F.hash(text).alias("variant"),
        text.alias("text"),
        *extra_columns,
    )


def nest_rows(docs: DataFrame) -> DataFrame:
    """Return the document key, with all input columns nested in the struct `row`."""
    return select_key_and_text(docs, struct("*").alias("row")).drop("text")


def join_doc_results(
    rows: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join narrow results to wide rows on the document key, using a shuffle hash join to avoid sorting the text."""
    return rows.join(results.hint("shuffle_hash"), DOC_KEY_COLUMNS, how)


def unnest_with_text(rows: DataFrame, new_text: Column) -> DataFrame:
    """Unnest `row`, replacing the text wherever `new_text` is not null and updating `n_chars` if present."""
    field_types = {field.name: field.dataType for field in rows.schema["row"].dataType}
    row = col("row").withField("text", coalesce("new_text", "row.text"))
    if "n_chars" in field_types:
        row = row.withField(
            "n_chars",
            coalesce(length("new_text").cast(field_types["n_chars"]), "row.n_chars"),
        )
    return (
        rows.select("row", new_text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one (`doc_id`, `good`) row per labelled id. Nulls are ignored, and conflicting labels resolve to good."""
    non_null_labels = labels.select("doc_id", "quality").dropna()
    return non_null_labels.groupBy("doc_id").agg(
        bool_or(col("quality").cast("int") > 0).alias("good")
    )
