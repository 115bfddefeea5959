"""Text length statistics.

Lengths are integers bounded by the longest text, so each report first aggregates the corpus into a frequency
table of lengths. That table stays small regardless of row count, and exact statistics are computed from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from acuity.functions.sql import exprs
from acuity.functions.text import char_count, token_count, word_count
from acuity.operators.corpus import with_text_key
from acuity.operators.statistics import WHISKER_IQR_MULTIPLIER

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def text_lengths(texts: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Select `keep_cols` plus `n_chars` and `n_words` of the raw text, treating null as empty."""
    return texts.select(
        *keep_cols,
        char_count("medical_abstract").alias("n_chars"),
        word_count("medical_abstract").alias("n_words"),
    )


def describe_lengths(texts: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact percentiles for both length measures."""
    measure_window = "OVER (PARTITION BY measure)"
    # A null placeholder row is not counted, but keeps each measure in the result when the input is empty.
    placeholders = texts.sparkSession.sql("VALUES ('n_chars', NULL), ('n_words', NULL)")
    return (
        _unpivot_lengths(texts, [])
        .union(placeholders)
        .groupBy("measure", "value")
        .agg(*exprs("count(value) AS n"))
        .selectExpr(
            "*",
            f"try_divide(sum(n * value) {measure_window}, sum(n) {measure_window}) AS mean",
        )
        .groupBy("measure")
        .agg(
            *exprs(
                "sum(n) AS n_rows",
                "max(mean) AS mean_value",
                "sqrt(try_divide(sum(n * pow(value - mean, 2)), sum(n) - 1)) AS std_value",
                "double(min(value)) AS min_value",
                *(
                    f"percentile(value, {p}, n) AS {name}"
                    for name, p in PERCENTILES.items()
                ),
                "double(max(value)) AS max_value",
            )
        )
    )


def estimate_lengths(texts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, min, max and nearest-rank percentiles per group and length measure.

    The frequency table serves as the sketch. Unlike a quantile summary, it merges in parallel and is lossless.
    """
    partition_by = f"PARTITION BY {', '.join([*by, 'measure'])}"
    percentiles = (
        f"min(value) FILTER (WHERE so_far >= {p} * total) AS {name}"
        for name, p in PERCENTILES.items()
    )
    return (
        _unpivot_lengths(texts, by)
        .groupBy(*exprs(*by, "measure", "double(value) AS value"))
        .agg(*exprs("count(*) AS n"))
        .selectExpr(
            "*",
            f"sum(n) OVER ({partition_by} ORDER BY value) AS so_far",
            f"sum(n) OVER ({partition_by}) AS total",
        )
        .groupBy(*by, "measure")
        .agg(
            *exprs(
                "sum(n) AS n_rows",
                "min(value) AS min_value",
                *percentiles,
                "max(value) AS max_value",
            )
        )
    )


def word_count_histogram(texts: DataFrame) -> DataFrame:
    """Return the `capped_histogram` of word counts over all rows."""
    return capped_histogram(texts, word_count("medical_abstract"))


def token_count_histogram(df: DataFrame) -> DataFrame:
    """Return the `capped_histogram` of token counts over distinct texts, to show where a length limit truncates."""
    keyed = with_text_key(df.where("medical_abstract IS NOT NULL"))
    token_counts = keyed.select(
        "text_key", token_count("medical_abstract").alias("n_tokens")
    ).distinct()
    return capped_histogram(token_counts, token_counts["n_tokens"])


def capped_histogram(
    df: DataFrame, length: Column, n_bins: int = 45, cap_percent: int = 99
) -> DataFrame:
    """Build an equal-width histogram of `length`, including empty bins, with the long tail capped at a percentile."""
    # A percentile of integers is a multiple of 0.01, so rounding to two places removes floating-point error.
    cap = f"floor(round(percentile(length, {cap_percent / 100}, n) OVER (), 2))"
    return (
        df.groupBy(length.alias("length"))
        .agg(*exprs("count(*) AS n"))
        .selectExpr(f"least(length, {cap}) AS capped", "n")
        .selectExpr(
            "*", "min(capped) OVER () AS shortest", "max(capped) OVER () AS longest"
        )
        .selectExpr(
            "n",
            "shortest - if(shortest = longest, 0.5D, 0D) AS low",
            "greatest(longest - shortest, 1D) AS span",
            f"int(least(floor({n_bins} * (capped - low) / span), {n_bins - 1})) AS own_bin",
        )
        .selectExpr("*", f"explode(sequence(0, {n_bins - 1})) AS bin")
        .groupBy("bin")
        .agg(
            *exprs(
                f"max(low + bin * span / {n_bins}) AS lower_edge",
                f"max(low + (bin + 1) * span / {n_bins}) AS upper_edge",
                "sum(if(bin = own_bin, n, 0)) AS n_rows",
            )
        )
    )


def word_count_box_plot_stats(texts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute word count box plot statistics per group: exact quartiles, and whiskers ending at observed values."""
    return (
        texts.groupBy(*by, word_count("medical_abstract").alias("n_words"))
        .agg(*exprs("count(*) AS n"))
        .selectExpr(
            "*",
            f"percentile(n_words, array(0.25, 0.5, 0.75), n) OVER (PARTITION BY {', '.join(by)}) AS q",
        )
        .selectExpr("*", f"{WHISKER_IQR_MULTIPLIER}D * (q[2] - q[0]) AS reach")
        .groupBy(*by)
        .agg(
            *exprs(
                "sum(n) AS n_rows",
                "max(q[0]) AS q1",
                "max(q[1]) AS q2",
                "max(q[2]) AS q3",
                "min(least(n_words, q[0])) FILTER (WHERE n_words >= q[0] - reach) AS whisker_low",
                "max(greatest(n_words, q[2])) FILTER (WHERE n_words <= q[2] + reach) AS whisker_high",
            )
        )
    )


def _unpivot_lengths(texts: DataFrame, by: Sequence[str]) -> DataFrame:
    return text_lengths(texts, by).unpivot(
        list(by), ["n_chars", "n_words"], "measure", "value"
    )
