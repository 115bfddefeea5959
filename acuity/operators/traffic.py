"""Service counters, rates and latencies, computed from the request log of all instances.

Traffic is skewed toward one endpoint, so every operator uses map-side aggregation before it shuffles. Windows run
only over the aggregated counts, never over raw requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from acuity.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_to_step,
    ceil_tick,
    tick_to_timestamp,
)
from acuity.functions.sql import (
    array,
    exprs,
    inline_rows,
    is_valid_level,
    is_present,
    literal,
    struct,
)
from acuity.levels import LEVELS
from acuity.operators.frames import create_literal_df
from acuity.operators.ordering import top_k_per_group
from acuity.operators.splitting import LevelCounts
from acuity.operators.statistics import describe

# Scrapes of the metrics endpoint are never counted. Favicon requests are hidden from endpoint panels.
IS_COUNTED = "endpoint != '/metrics'"
IS_SHOWN = "endpoint != '/favicon.ico'"
IS_ERROR = "status_code NOT BETWEEN 200 AND 299"

# Upper bounds of the duration histogram buckets in seconds, in the conventional Prometheus format.
DURATION_BOUNDS = (
    "0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf".split()
)

# Long gaps are forward-filled in chunks of this many ticks to keep array sizes bounded.
MAX_TICKS_PER_ARRAY = 10_000


def count_requests(log_df: DataFrame) -> DataFrame:
    """Count requests per method, endpoint and status code."""
    return (
        log_df.where(IS_COUNTED)
        .groupBy("method", "endpoint", "status_code")
        .agg(*exprs("count(*) AS n_requests"))
    )


def count_durations(log_df: DataFrame) -> DataFrame:
    """Compute the cumulative duration histogram per method and endpoint, with the group's count and sum on each row."""
    return (
        log_df.where(f"{IS_COUNTED} AND {is_present('duration_s')}")
        .groupBy("method", "endpoint")
        .agg(
            *exprs(
                f"{_duration_buckets_sql()} AS buckets",
                "count(*) AS n_requests",
                "sum(duration_s) AS total_seconds",
            )
        )
        .selectExpr(
            "method", "endpoint", "inline(buckets)", "n_requests", "total_seconds"
        )
    )


def service_totals(log_df: DataFrame) -> DataFrame:
    """Aggregate counts and durations by method, endpoint, status and level. All service counters derive from this."""
    return (
        log_df.where(IS_COUNTED)
        .groupBy("method", "endpoint", "status_code", "triage_level")
        .agg(
            *exprs(
                "count(*) AS n_requests",
                f"count_if({is_present('duration_s')}) AS n_timed",
                "sum(nanvl(duration_s, NULL)) AS total_seconds",
                f"{_duration_buckets_sql()} AS buckets",
            )
        )
    )


def compute_counter_values(totals_df: DataFrame) -> DataFrame:
    """Compute the `reading` of each metric series from `service_totals`. Labels that do not apply are empty."""

    def build_series_sql(
        metric: str, label: str, value: str, route: str = "method, endpoint"
    ) -> str:
        return f"struct('{metric}' AS metric, {route}, {label} AS label, double({value}) AS reading)"

    requests = build_series_sql("requests_total", "string(status_code)", "n_requests")
    predictions = build_series_sql(
        "predictions_total",
        "triage_level",
        "n_requests",
        "'' AS method, '' AS endpoint",
    )
    duration_count = build_series_sql("duration_seconds_count", "''", "n_timed")
    duration_sum = build_series_sql("duration_seconds_sum", "''", "total_seconds")
    bucket = build_series_sql(
        "duration_seconds_bucket", "bucket.upper_bound", "bucket.n_at_or_below"
    )
    durations = f"if(n_timed > 0, concat(array({duration_count}, {duration_sum}), transform(buckets, bucket -> {bucket})), array())"
    return (
        totals_df.selectExpr(
            f"inline(concat(array({requests}, {predictions}), {durations}))"
        )
        .where("label IS NOT NULL")
        .groupBy("metric", "method", "endpoint", "label")
        .agg(*exprs("sum(reading) AS reading"))
    )


def compute_panel_values(
    log_df: DataFrame, rate_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Compute the current value of every dashboard series. Rates cover the `rate_seconds` up to the latest request."""
    requests_df = log_df.where(IS_COUNTED)
    latest_micros = requests_df.selectExpr("coalesce(unix_micros(max(ts)), 0)").first()[
        0
    ]
    totals_df = requests_df.groupBy("endpoint", "status_code", "triage_level").agg(
        *exprs(
            "count(*) AS n",
            f"count_if(unix_micros(ts) > {latest_micros - rate_seconds * MICROS_PER_SECOND}L) AS n_recent",
            f"count_if({is_present('duration_s')}) AS n_timed",
            "sum(nanvl(duration_s, NULL)) AS seconds",
        )
    )
    # Maps each panel to its series name (null for requests the panel excludes) and the amount added to that series.
    panels = {
        "total_requests": ("'all'", "n"),
        "mean_latency_ms": ("'all'", "1000 * seconds"),
        "requests_by_endpoint": (f"if({IS_SHOWN}, endpoint, NULL)", "n"),
        "request_rate": (f"if({IS_SHOWN}, endpoint, NULL)", "n_recent"),
        "predictions_by_level": ("triage_level", "n"),
        "errors_by_status": (f"if({IS_ERROR}, string(status_code), NULL)", "n"),
    }
    entries = (
        {"panel": literal(name), "series": series, "amount": n}
        for name, (series, n) in panels.items()
    )
    amounts_df = totals_df.selectExpr(inline_rows(entries), "n_timed")
    defaults_df = create_literal_df(
        log_df.sparkSession,
        "panel string, series string, amount double, n_timed bigint",
        [("total_requests", "all", 0, 0), ("mean_latency_ms", "all", 0, 0)],
    )
    divisor = f"CASE panel WHEN 'mean_latency_ms' THEN sum(n_timed) WHEN 'request_rate' THEN {rate_seconds} ELSE 1 END"
    return (
        amounts_df.where("series IS NOT NULL")
        .union(defaults_df)
        .groupBy("panel", "series")
        .agg(*exprs(f"try_divide(sum(amount), {divisor}) AS reading"))
    )


def windowed_counts(
    log_df: DataFrame, window_seconds: int = SECONDS_PER_MINUTE, slide_seconds: int = 10
) -> DataFrame:
    """Count requests per endpoint in every non-empty sliding window.

    Requests are pre-aggregated per slide interval, so overlapping windows replicate counts instead of log rows.
    """
    if window_seconds % slide_seconds:
        raise ValueError("the window must be a whole number of slides")
    return (
        log_df.where(f"{IS_COUNTED} AND {IS_SHOWN}")
        .groupBy("endpoint", *exprs(f"{floor_to_step('ts', slide_seconds)} AS slide"))
        .count()
        .groupBy(
            window("slide", f"{window_seconds} seconds", f"{slide_seconds} seconds"),
            "endpoint",
        )
        .agg(*exprs("sum(count) AS n_requests"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "endpoint",
            "n_requests",
        )
    )


def with_rate(counts_df: DataFrame) -> DataFrame:
    """Add `requests_per_second` to windowed counts."""
    seconds = "unix_seconds(window_end) - unix_seconds(window_start)"
    return counts_df.selectExpr("*", f"n_requests / ({seconds}) AS requests_per_second")


def endpoint_series(
    log_df: DataFrame,
    step_seconds: int = 5,
    range_seconds: int = 30 * SECONDS_PER_MINUTE,
) -> DataFrame:
    """Return each endpoint's request count since the start of the log, at every tick of the last `range_seconds`."""
    visible_df = log_df.where(f"{IS_COUNTED} AND {IS_SHOWN}")
    last_tick = _get_last_tick(visible_df, step_seconds)
    tick_expr = f"greatest({ceil_tick('ts', step_seconds)}, {last_tick - range_seconds // step_seconds}L)"
    return _running_counts(
        visible_df, "endpoint", tick_expr, last_tick, step_seconds, "n_requests"
    )


def error_series(
    log_df: DataFrame, step_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Return the running count of each error status, at every tick from its first occurrence to the end of the log."""
    requests_df = log_df.where(IS_COUNTED)
    last_tick = _get_last_tick(requests_df, step_seconds)
    tick_expr = ceil_tick("ts", step_seconds)
    return _running_counts(
        requests_df.where(IS_ERROR),
        "status_code",
        tick_expr,
        last_tick,
        step_seconds,
        "n_errors",
    )


def warm_latency(log_df: DataFrame, n_warm_up: int = 10) -> DataFrame:
    """Summarize the latency of each instance's successful predictions, excluding its first `n_warm_up`.

    Warm-up requests are selected with a top-k and subtracted from the counts, so no single task receives all of an
    instance's requests. The 95th percentile is an observed value, not an interpolation.
    """
    successful_df = log_df.where(
        f"method = 'POST' AND endpoint = '/predict' AND status_code = 200 AND {is_present('duration_s')}"
    )
    warm_up_df = top_k_per_group(
        successful_df, ["ts", "duration_s"], n_warm_up, ["instance"]
    )
    weighted_df = successful_df.selectExpr(
        "instance", "duration_s", "1L AS sign"
    ).union(warm_up_df.selectExpr("instance", "duration_s", "-1L"))
    summary_df = describe(
        weighted_df,
        ["instance"],
        "1000 * duration_s",
        {"p95_ms": 0.95},
        weight="sign",
        interpolate=False,
    )
    return summary_df.selectExpr(
        "instance",
        "n_rows AS n_requests",
        "mean_value AS mean_ms",
        "p95_ms",
        "min_value AS min_ms",
        "max_value AS max_ms",
    )


def estimate_hourly_latency(log_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Summarize latency per hour and endpoint: exact count and mean, percentiles with rank error <= n / `accuracy`."""
    percentiles_expr = (
        f"percentile_approx(1000 * duration_s, array(0.5, 0.95), {accuracy})"
    )
    return (
        log_df.where(f"{IS_COUNTED} AND {is_present('duration_s')}")
        .groupBy(
            *exprs(f"{floor_to_step('ts', SECONDS_PER_HOUR)} AS hour_start", "endpoint")
        )
        .agg(
            *exprs(
                "count(*) AS n_requests",
                "avg(1000 * duration_s) AS mean_ms",
                f"{percentiles_expr}[0] AS p50_ms",
                f"{percentiles_expr}[1] AS p95_ms",
            )
        )
    )


def hourly_level_mix(log_df: DataFrame, train_counts: LevelCounts) -> DataFrame:
    """Return each level's share of the predictions served per hour, along with its share of the training rows."""
    level_aggs = (
        {
            "triage_level": literal(level),
            "n_predictions": f"count_if(triage_level = '{level}')",
            "served_share": f"avg(int(triage_level = '{level}'))",
            "train_share": f"try_divide({train_counts[level]}L, {sum(train_counts.values())}L)",
        }
        for level in LEVELS
    )
    return (
        log_df.where(f"{IS_COUNTED} AND {is_valid_level('triage_level')}")
        .groupBy(*exprs(f"{floor_to_step('ts', SECONDS_PER_HOUR)} AS hour_start"))
        .agg(*exprs(f"{array(map(struct, level_aggs))} AS levels"))
        .selectExpr("hour_start", "inline(levels)")
    )


def _duration_buckets_sql() -> str:
    """Build an aggregate that counts durations at or below each bound. NaN exceeds every bound, even infinity."""
    return array(
        struct(
            {
                "upper_bound": literal(bound),
                "n_at_or_below": f"count_if(duration_s <= double('{bound}'))",
            }
        )
        for bound in DURATION_BOUNDS
    )


def _get_last_tick(log_df: DataFrame, step_seconds: int) -> int:
    return log_df.selectExpr(
        f"coalesce({ceil_tick('max(ts)', step_seconds)}, 0)"
    ).first()[0]


def _running_counts(
    rows: DataFrame,
    key: str,
    tick_expr: str,
    last_tick: int,
    step_seconds: int,
    name: str,
) -> DataFrame:
    """Compute running counts per key and tick, forward-filling ticks that have no new rows."""
    over_clause = f"OVER (PARTITION BY {key} ORDER BY first)"
    return (
        rows.groupBy(*exprs(key, f"{tick_expr} AS first"))
        .count()
        .selectExpr(
            key,
            "first",
            f"lead(first, 1, {last_tick + 1}L) {over_clause} - 1 AS last",
            f"sum(count) {over_clause} AS {name}",
        )
        .selectExpr(
            key,
            name,
            "last",
            f"explode(sequence(first, last, {MAX_TICKS_PER_ARRAY})) AS start",
        )
        .selectExpr(
            key,
            name,
            f"explode(sequence(start, least(start + {MAX_TICKS_PER_ARRAY - 1}, last))) AS tick",
        )
        .selectExpr(key, f"{tick_to_timestamp('tick', step_seconds)} AS tick", name)
    )
