"""Profile the raw corpus: size, class balance, duplicates and train/test leakage.

Reports that only count texts group by a fingerprint, so the texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, theta_sketch_agg, when, xxhash64

from acuity.functions.sql import exprs
from acuity.functions.text import fingerprint, is_blank, strip_whitespace, word_count
from acuity.levels import SOURCE_FILES
from acuity.operators.corpus import with_condition_name
from acuity.operators.frames import cross_join_single_rows, fill_missing_groups


def profile_source_files(raw: DataFrame, conditions: DataFrame) -> DataFrame:
    """Count rows, distinct texts, nulls (including the joined condition name), blanks and duplicates per file."""
    null_cells = " + ".join(
        f"int({c} IS NULL)"
        for c in ("condition_label", "medical_abstract", "condition_name")
    )
    return (
        with_condition_name(raw, conditions)
        .groupBy("source_file", fingerprint("medical_abstract").alias("text_key"))
        .agg(
            count_if(is_blank("medical_abstract")).alias("n_blank"),
            *exprs(
                "count(*) AS n",
                f"sum({null_cells}) AS n_null",
                "count(DISTINCT condition_label) + max(int(condition_label IS NULL)) AS n_variants",
            ),
        )
        .groupBy("source_file")
        .agg(
            *exprs(
                "sum(n) AS n_rows",
                "count(text_key) AS n_distinct_texts",
                "sum(n_null) AS n_null_cells",
                "sum(n_blank) AS n_blank_texts",
                "sum(n - n_variants) AS n_repeated_rows",
            )
        )
    )


def condition_counts(raw: DataFrame, conditions: DataFrame) -> DataFrame:
    """Count rows per source file for every condition in the lookup table."""
    counts = raw.groupBy("condition_label").agg(
        *exprs(
            *(f"count_if(source_file = '{name}') AS n_{name}" for name in SOURCE_FILES)
        )
    )
    return conditions.join(counts, "condition_label", "left").selectExpr(
        "condition_label",
        "condition_name",
        *(f"coalesce(n_{name}, 0) AS n_{name}" for name in SOURCE_FILES),
    )


def condition_shares(raw: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return `condition_counts` plus each count's share of the file's rows that have a known condition."""
    return condition_counts(raw, conditions).selectExpr(
        "*",
        *(
            f"try_divide(n_{name}, sum(n_{name}) OVER ()) AS {name}_share"
            for name in SOURCE_FILES
        ),
    )


def summarize_class_imbalance(raw: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return the number of conditions, the largest and smallest by train rows, and the ratio of their sizes."""
    train_filter = "FILTER (WHERE n_train > 0)"
    return condition_counts(raw, conditions).selectExpr(
        "count(*) AS n_conditions",
        f"min_by(condition_name, struct(-n_train, condition_name)) {train_filter} AS largest_condition",
        f"min_by(condition_name, struct(n_train, condition_name)) {train_filter} AS smallest_condition",
        f"max(n_train) / min(n_train) {train_filter} AS imbalance_ratio",
    )


def label_multiplicity(raw: DataFrame) -> DataFrame:
    """Count raw texts by their number of distinct condition labels, including zero."""
    return (
        raw.where("medical_abstract IS NOT NULL")
        .groupBy(fingerprint("medical_abstract"))
        .agg(*exprs("count(DISTINCT condition_label) AS n_labels"))
        .groupBy("n_labels")
        .agg(*exprs("count(*) AS n_texts"))
        .selectExpr("*", "n_texts / sum(n_texts) OVER () AS share")
    )


def file_overlap(raw: DataFrame) -> DataFrame:
    """Count the raw texts that appear only in the train file, in both files, and only in the test file."""
    return _aggregate_per_text(raw.where("medical_abstract IS NOT NULL")).selectExpr(
        "stack(3, 'only_train', count_if(n_test = 0), 'both', count_if(n_train > 0 AND n_test > 0),"
        " 'only_test', count_if(n_train = 0)) AS (membership, n_texts)"
    )


def summarize_corpus(raw: DataFrame, conditions: DataFrame) -> DataFrame:
    """Summarize the corpus in one row: size, imbalance, median length, multi-label texts and train/test overlap.

    The texts are scanned once. Per-text counts are aggregated by word count, which also yields the median.
    """
    train_word_count = when(
        F.expr("source_file = 'train'"), word_count("medical_abstract")
    )
    count_exprs = {
        "n_train": "sum(n_train)",
        "n_test": "sum(n_test)",
        "n_texts": "count(text_key)",
        "n_single_label": "count(text_key) FILTER (WHERE least_label = greatest_label)",
        "n_multi_label": "count(text_key) FILTER (WHERE least_label < greatest_label)",
        "n_shared": "count(text_key) FILTER (WHERE n_train > 0 AND n_test > 0)",
    }
    text_stats = (
        _aggregate_per_text(raw, F.max(train_word_count).alias("n_words"))
        .groupBy("n_words")
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in count_exprs.items())))
        .selectExpr(
            "percentile(n_words, 0.5, n_train) AS median_words",
            *(f"coalesce(sum({name}), 0) AS {name}" for name in count_exprs),
        )
    )
    return cross_join_single_rows(
        summarize_class_imbalance(raw, conditions), text_stats
    ).selectExpr("n_train", "n_test", "* EXCEPT (n_train, n_test)")


def estimate_distinct_texts(
    raw: DataFrame, precision_bits: int = 14, n_buckets: int = 1024
) -> DataFrame:
    """Count rows and estimate distinct stripped texts, per source file and overall (`all`).

    A theta sketch retains the smallest hashes it has seen, so its estimate does not depend on row order.
    The default retains 16,384 hashes: exact up to that many texts, with a standard error of 0.8% beyond.
    Per-task sketches are first merged into `n_buckets` buckets, so no single task has to read them all.
    """
    sketch = theta_sketch_agg(
        xxhash64(strip_whitespace("medical_abstract")), precision_bits
    )
    estimates = (
        raw.where("medical_abstract IS NOT NULL")
        .selectExpr("*", f"spark_partition_id() % {n_buckets} AS lane")
        .groupBy("source_file", "lane")
        .agg(sketch.alias("sketch"), *exprs("count(*) AS n"))
        .selectExpr("explode(array(source_file, 'all')) AS source_file", "sketch", "n")
        .groupBy("source_file")
        .agg(
            *exprs(
                "sum(n) AS n_rows",
                f"theta_sketch_estimate(theta_union_agg(sketch, {precision_bits})) AS approx_texts",
            )
        )
    )
    return fill_missing_groups(
        estimates, "source_file", [*SOURCE_FILES, "all"], ["n_rows", "approx_texts"]
    )


def _aggregate_per_text(raw: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute row counts per file, min and max label, and `extra_aggs` for each raw text, including null."""
    return raw.groupBy(fingerprint("medical_abstract").alias("text_key")).agg(
        *exprs(
            *(f"count_if(source_file = '{name}') AS n_{name}" for name in SOURCE_FILES),
            "min(condition_label) AS least_label",
            "max(condition_label) AS greatest_label",
        ),
        *extra_aggs,
    )
