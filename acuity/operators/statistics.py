"""Exact summary statistics and histograms.

Spark's exact `percentile` holds every distinct value of a group in the memory of one task. That is safe for
low-cardinality text lengths, so `acuity.operators.lengths` uses it. Scores and timings can all be distinct, so
this module computes their percentiles from a distributed cumulative count instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame

from acuity.functions.sql import exprs, is_present, literal
from acuity.operators.frames import create_literal_df
from acuity.operators.ordering import with_cumulative_weight, sampled_ranges
from acuity.sources.scratch import materialize

# A box plot's whisker extends at most this many interquartile ranges beyond its quartile.
WHISKER_IQR_MULTIPLIER = 1.5


def describe(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    percentiles: Mapping[str, float],
    weight: str = "1L",
    interpolate: bool = True,
) -> DataFrame:
    """Compute `n_rows`, `mean_value`, `std_value`, `min_value`, the named percentiles and `max_value` per group.

    Missing values are ignored. A percentile is taken at index p x (n - 1) of the sorted values. A fractional index
    is interpolated, or rounded down if `interpolate` is false. Each row counts `weight` times, so a weight of -1
    cancels another row with the same value. The input is scanned once; later passes read only the value counts.
    """
    values_df = df.selectExpr(
        *group_cols, f"{value_expr} AS value", f"{weight} AS n"
    ).where(is_present("value"))
    counts_df = materialize(
        values_df.groupBy(*group_cols, "value")
        .agg(*exprs("sum(n) AS n"))
        .where("n > 0"),
        "value-counts",
    )
    ranges = sampled_ranges(counts_df, [*group_cols, "value"])
    ranked_df = with_cumulative_weight(
        counts_df,
        group_cols,
        ["value"],
        ranges,
        "n",
        {"n_rows": "n", "total": "n * value"},
    )
    return ranked_df.groupBy(*group_cols).agg(
        *exprs(
            "coalesce(sum(n), 0) AS n_rows",
            "max(total / n_rows) AS mean_value",
            "sqrt(try_divide(sum(n * pow(value - total / n_rows, 2)), sum(n) - 1)) AS std_value",
            "min(value) AS min_value",
            *(
                f"{_percentile_sql(p, interpolate)} AS {name}"
                for name, p in percentiles.items()
            ),
            "max(value) AS max_value",
        )
    )


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute an equal-width histogram from the min to the max of each column in `bins`, including empty bins.

    Bins include their lower edge and exclude their upper edge, except that the last bin includes the maximum.
    Missing values are ignored, and a column without values has no bins.
    """
    min_max_df = df.selectExpr(
        *(f"array(min(nanvl({c}, NULL)), max(nanvl({c}, NULL))) AS {c}" for c in bins)
    )
    edges = {
        column: _bin_edges(low, high, bins[column])
        for column, (low, high) in min_max_df.first().asDict().items()
        if low is not None
    }
    all_bins_df = create_literal_df(
        df.sparkSession,
        "measure string, bin int, lower_edge double, upper_edge double",
        (
            (column, i, *bounds)
            for column, col_edges in edges.items()
            for i, bounds in enumerate(pairwise(col_edges))
        ),
    )
    stack_args = ", ".join(
        f"'{column}', {_bin_index_sql(column, edges.get(column, []))}"
        for column in bins
    )
    observed_df = df.selectExpr(
        f"stack({len(bins)}, {stack_args}) AS (measure, bin)", "1L AS n"
    ).where("bin >= 0")
    return (
        observed_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy("measure", "bin")
        .agg(
            *exprs(
                "max(lower_edge) AS lower_edge",
                "max(upper_edge) AS upper_edge",
                "count(n) AS n_rows",
            )
        )
    )


def _percentile_sql(p: float, interpolate: bool) -> str:
    """Build a percentile aggregate over ranked value counts. The index is an exact fraction to avoid float error."""
    numerator, denominator = Fraction(str(p)).as_integer_ratio()
    index = f"{numerator} * (n_rows - 1)"
    lower = f"max(value) FILTER (WHERE before * {denominator} <= {index})"
    upper = f"max(value) FILTER (WHERE (before - 1) * {denominator} < {index})"
    return (
        f"{lower} + ({upper} - {lower}) * max({index} % {denominator}) / {denominator}"
        if interpolate
        else lower
    )


def _bin_edges(low: float, high: float, n_bins: int) -> list[float]:
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / n_bins
    return [low + i * width for i in range(n_bins)] + [high]


def _bin_index_sql(column: str, edges: list[float]) -> str:
    """Build SQL that bins by comparing with each edge; dividing by the width misplaces values exactly on an edge."""
    cases = " ".join(
        f"WHEN {column} < {literal(edge)} THEN {i}"
        for i, edge in enumerate(edges[1:-1])
    )
    return (
        f"CASE WHEN NOT {is_present(column)} THEN -1 {cases} ELSE {len(edges) - 2} END"
    )
