"""Dashboard totals and rates from counters scraped from each instance every few seconds.

A series is identified by instance, metric and label set. Its samples are always partitioned by time as well, so a
long-lived series is never sorted by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from acuity.functions.clock import (
    SECONDS_PER_MINUTE,
    floor_div,
    floor_to_step,
    ceil_tick,
    tick_to_timestamp,
)
from acuity.functions.sql import exprs
from acuity.levels import LEVEL_SUFFIXES
from acuity.operators.traffic import IS_ERROR, IS_SHOWN

LABELS = ("method", "endpoint", "status_code", "triage_level")
SERIES_KEY = ("instance", "metric", *LABELS)

TICKS_PER_BLOCK = 4096


def totals_over_time(
    scrapes: DataFrame,
    step_seconds: int = 10,
    stale_seconds: int = 5 * SECONDS_PER_MINUTE,
) -> DataFrame:
    """Compute dashboard totals at every tick from each series' latest sample less than `stale_seconds` old.

    Counter resets are not corrected, so the totals match what the instances report and can decrease.
    """
    metric_filters = {
        "total_requests": "metric = 'requests_total'",
        "error_requests": f"metric = 'requests_total' AND {IS_ERROR}",
        **{
            f"predicted_{suffix}": f"metric = 'predictions_total' AND triage_level = '{level}'"
            for level, suffix in LEVEL_SUFFIXES.items()
        },
        "seconds": "metric = 'duration_seconds_sum'",
        "n_timed": "metric = 'duration_seconds_count'",
    }
    return (
        _resample_to_ticks(scrapes, step_seconds, stale_seconds)
        .groupBy("tick")
        .agg(
            *exprs(
                "count(DISTINCT instance) AS n_instances",
                *(
                    f"sum(if({condition}, reading, 0D)) AS {name}"
                    for name, condition in metric_filters.items()
                ),
            )
        )
        .selectExpr(
            f"{tick_to_timestamp('tick', step_seconds)} AS tick",
            "* EXCEPT (tick, seconds, n_timed)",
            "1000 * try_divide(seconds, n_timed) AS mean_latency_ms",
        )
    )


def request_increases(scrapes: DataFrame) -> DataFrame:
    """Count requests per minute and endpoint from the deltas between each series' samples, without extrapolation.

    Deltas within a minute are summed first. The delta into a minute is then taken from the series' last sample in
    any earlier minute, however old that sample is.
    """
    series_cols = ", ".join(SERIES_KEY)
    lag_within_minute = (
        f"lag(reading) OVER (PARTITION BY {series_cols}, minute_start ORDER BY ts)"
    )
    lag_across_minutes = (
        f"lag(closing) OVER (PARTITION BY {series_cols} ORDER BY minute_start)"
    )
    return (
        scrapes.where(f"metric = 'requests_total' AND {IS_SHOWN}")
        .distinct()
        .selectExpr("*", f"{floor_to_step('ts', SECONDS_PER_MINUTE)} AS minute_start")
        .selectExpr("*", f"{lag_within_minute} AS previous")
        .groupBy(*SERIES_KEY, "minute_start")
        .agg(
            *exprs(
                "min_by(reading, ts) AS opening",
                "max_by(reading, ts) AS closing",
                f"sum({_step('previous', 'reading')}) AS inside",
            )
        )
        .selectExpr("*", f"{lag_across_minutes} AS previous")
        .where("previous IS NOT NULL OR inside IS NOT NULL")
        .groupBy("minute_start", "endpoint")
        .agg(
            *exprs(
                f"sum(coalesce({_step('previous', 'opening')}, 0) + coalesce(inside, 0)) AS increase"
            )
        )
        .selectExpr("*", f"increase / {SECONDS_PER_MINUTE} AS requests_per_second")
    )


def to_metric_samples(scrapes: DataFrame) -> DataFrame:
    """Convert scrapes to the input schema of `newest_samples`, casting labels to strings (empty if null)."""
    labels = (f"coalesce(string({label}), '') AS {label}" for label in LABELS)
    return scrapes.selectExpr("instance", "metric", *labels, "ts AS last_ts", "reading")


def newest_samples(samples: DataFrame) -> DataFrame:
    """Return the latest sample in each series. Pre-aggregating subsets with this function gives the same result."""
    return samples.groupBy(*SERIES_KEY).agg(
        *exprs("max(last_ts) AS last_ts", "max_by(reading, last_ts) AS reading")
    )


def _step(previous: str, current: str) -> str:
    """Build SQL for a counter's increase, treating a decrease as a reset to zero."""
    return f"if({current} < {previous}, {current}, {current} - {previous})"


def _resample_to_ticks(
    scrapes: DataFrame, step_seconds: int, stale_seconds: int
) -> DataFrame:
    """Forward-fill samples to one row per series and tick, omitting ticks where the series is stale.

    A sample is valid from its `first` tick until the next sample or until it `expires`. A sample that may span a
    boundary between blocks of ticks is replicated to both blocks.
    """
    end_tick = scrapes.selectExpr(
        f"coalesce({ceil_tick('max(ts)', step_seconds)}, 0) + 1"
    ).first()[0]
    blocks = f"sequence({floor_div('first', TICKS_PER_BLOCK)}, {floor_div('expires', TICKS_PER_BLOCK)})"
    next_sample_tick = (
        f"lead(first) OVER (PARTITION BY {', '.join(SERIES_KEY)}, block ORDER BY first)"
    )
    return (
        scrapes.groupBy(
            *exprs(*SERIES_KEY, f"{ceil_tick('ts', step_seconds)} AS first")
        )
        .agg(
            *exprs(
                "max_by(reading, ts) AS reading",
                f"least({ceil_tick('max(ts)', step_seconds, stale_seconds)}, {end_tick}L) AS expires",
            )
        )
        .selectExpr("*", f"explode({blocks}) AS block")
        .selectExpr(
            *SERIES_KEY,
            "reading",
            f"greatest(first, block * {TICKS_PER_BLOCK}) AS since",
            f"least({next_sample_tick}, expires, (block + 1) * {TICKS_PER_BLOCK}) AS until",
        )
        .where("since < until")
        .selectExpr(
            *SERIES_KEY, "reading", "explode(sequence(since, until - 1)) AS tick"
        )
    )
