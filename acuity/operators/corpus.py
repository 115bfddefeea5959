"""Deduplicate raw corpus rows into one row per distinct text. The stripped text is the corpus's only key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from acuity.functions.sql import exprs
from acuity.functions.text import fingerprint, strip_whitespace
from acuity.operators.frames import broadcast_if_small, union_all


def union_tagged(datasets: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union all datasets, recording each row's dataset name in `tag_col`."""
    return union_all(df.withColumn(tag_col, lit(name)) for name, df in datasets.items())


def with_condition_name(df: DataFrame, conditions_df: DataFrame) -> DataFrame:
    """Add `condition_name`, which is null for a null or unlisted label."""
    return df.join(broadcast_if_small(conditions_df), "condition_label", "left")


def find_unmatched_rows(raw_df: DataFrame, conditions_df: DataFrame) -> DataFrame:
    """Return the rows whose condition label is null or missing from the lookup table, with a `reason` column."""
    return raw_df.join(
        broadcast_if_small(conditions_df), "condition_label", "left_anti"
    ).selectExpr(
        *raw_df.columns,
        "if(condition_label IS NULL, 'null_label', 'unlisted_label') AS reason",
    )


def with_text_key(df: DataFrame) -> DataFrame:
    """Strip each text and add its fingerprint as `text_key`.

    Grouping by this key instead of by the text lets Spark prune the text column from shuffles that do not need it.
    """
    df = df.withColumn("medical_abstract", strip_whitespace("medical_abstract"))
    return df.withColumn("text_key", fingerprint("medical_abstract"))


def distinct_texts(df: DataFrame) -> DataFrame:
    """Return the distinct stripped texts with their `text_key`. Whitespace-only texts become the empty string."""
    keyed_df = with_text_key(df.where("medical_abstract IS NOT NULL"))
    return keyed_df.groupBy("text_key").agg(
        *exprs("any_value(medical_abstract) AS medical_abstract")
    )


def aggregate_provenance(
    raw_df: DataFrame, conditions_df: DataFrame, known_keys_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per stripped text, with its `text_key`, its `conditions` and `sources` sets, and `is_known`.

    Rows without a text or a listed condition are skipped. Duplicates are combined map-side before the shuffle,
    and the sets are bounded by the number of conditions and source files, however often a text repeats.

    `known_keys_df` is unioned into the same aggregation as rows with a null text, which avoids a separate join.
    """
    df = with_text_key(
        raw_df.where("medical_abstract != ''").join(
            broadcast_if_small(conditions_df), "condition_label"
        )
    )
    return (
        (df if known_keys_df is None else union_all([df, known_keys_df]))
        .groupBy("text_key")
        .agg(
            *exprs(
                "any_value(medical_abstract, true) AS medical_abstract",
                "collect_set(struct(condition_label, condition_name)) FILTER (WHERE condition_label IS NOT NULL)"
                " AS conditions",
                "collect_set(source_file) AS sources",
                "bool_or(medical_abstract IS NULL) AS is_known",
                "bool_or(medical_abstract IS NOT NULL) AS in_corpus",
            )
        )
        .where("in_corpus")
        .drop("in_corpus")
    )


def format_provenance(provenance_df: DataFrame) -> DataFrame:
    """Format the sets from `aggregate_provenance` as `|`-delimited strings. Names are ordered by numeric label."""
    return provenance_df.selectExpr(
        "* EXCEPT (conditions, sources)",
        "array_join(CAST(sort_array(conditions.condition_label) AS array<string>), '|') AS original_condition_labels",
        "array_join(sort_array(conditions).condition_name, '|') AS original_condition_names",
        "array_join(sort_array(sources), '|') AS original_splits",
    )


def consolidate(
    raw_df: DataFrame, conditions_df: DataFrame, processed_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate to one row per text, with its `text_key`, condition labels, condition names and source files.

    Texts already in `processed_df` are excluded. Its texts are compared as stored, without stripping.
    """
    known_keys_df = (
        None
        if processed_df is None
        else processed_df.select(fingerprint("medical_abstract").alias("text_key"))
    )
    return format_provenance(
        aggregate_provenance(raw_df, conditions_df, known_keys_df)
        .where("NOT is_known")
        .drop("is_known")
    )
