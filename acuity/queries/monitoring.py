"""Request validation and dashboard metric queries for the prediction service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acuity.operators import scrapes, traffic
from acuity.operators.requests import validate_payloads
from acuity.operators.splitting import count_levels
from acuity.queries import sql_parts as sql
from acuity.queries.common import read_split
from acuity.sources.tables import read_table

_COUNTED = "(SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM request_log WHERE endpoint <> '/metrics')"
_SHOWN = f"(FROM {_COUNTED} WHERE endpoint <> '/favicon.ico')"
_SCRAPES = "(SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM counter_scrapes)"
_SERIES = "instance, metric, method, endpoint, status_code, triage_level"


def validate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate and validate requests, returning each one's text or rejection reason."""
    requests_df = read_table(spark, tables, "predict_requests").dropDuplicates(
        ["request_id"]
    )
    return validate_payloads(requests_df).selectExpr(
        "request_id", "status_code", "reason", "text"
    )


VALIDATE_REQUESTS_SQL = f"""
WITH parsed AS (
    SELECT *, {sql.strip("member ->> '$'")} AS content
    FROM (SELECT *, {sql.last_json_member("doc", "text")} AS member
          FROM (SELECT DISTINCT request_id, try_cast(body AS JSON) AS doc FROM predict_requests)))
SELECT request_id, if(reason IS NULL, 200, 422) AS status_code, reason, if(reason IS NULL, content, NULL) AS text
FROM (SELECT *, CASE WHEN doc IS NULL THEN 'bad_json' WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
                     WHEN member IS NULL THEN 'missing_text' WHEN json_type(member) <> 'VARCHAR' THEN 'not_string'
                     WHEN content = '' THEN 'blank_text' END AS reason
      FROM parsed)"""


def request_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests by method, endpoint and status code across all instances."""
    return traffic.count_requests(_read_request_log(spark, tables))


REQUEST_COUNTERS_SQL = f"SELECT method, endpoint, status_code, count(*) AS n_requests FROM {_COUNTED} GROUP BY ALL"


def duration_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the cumulative histogram of request durations per method and endpoint."""
    return traffic.count_durations(_read_request_log(spark, tables))


DURATION_HISTOGRAM_SQL = f"""
SELECT method, endpoint, upper_bound, count(*) FILTER (duration_s <= upper_bound::DOUBLE) AS n_at_or_below,
       count(*) AS n_requests, sum(duration_s) AS total_seconds
FROM (SELECT *, unnest(string_split('0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf', ' '))
             AS upper_bound
      FROM {_COUNTED} WHERE {sql.is_not_null_or_nan("duration_s")})
GROUP BY ALL"""


def dashboard_panels(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the current values of the six dashboard panels."""
    return traffic.compute_panel_values(_read_request_log(spark, tables))


DASHBOARD_PANELS_SQL = f"""
WITH counted AS {_COUNTED}, shown AS {_SHOWN}
SELECT 'total_requests' AS panel, 'all' AS series, count(*)::DOUBLE AS reading FROM counted
UNION ALL SELECT 'mean_latency_ms', 'all', 1000 * avg({sql.nan_to_null("duration_s")}) FROM counted
UNION ALL SELECT 'requests_by_endpoint', endpoint, count(*) FROM shown GROUP BY endpoint
UNION ALL SELECT 'request_rate', endpoint,
                 count(*) FILTER (ts > (SELECT max(ts) FROM counted) - INTERVAL 60 SECOND) / 60
          FROM shown GROUP BY endpoint
UNION ALL SELECT 'predictions_by_level', triage_level, count(*) FROM counted WHERE triage_level IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'errors_by_status', status_code::VARCHAR, count(*)
          FROM counted WHERE status_code NOT BETWEEN 200 AND 299 GROUP BY ALL"""


def request_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute requests per second by endpoint over a one-minute window that slides every ten seconds."""
    return traffic.with_rate(traffic.windowed_counts(_read_request_log(spark, tables)))


REQUEST_RATE_SQL = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, endpoint, count(*) AS n_requests,
       count(*) / 60 AS requests_per_second
FROM (SELECT endpoint, {sql.floor_time("ts", 10)} - to_seconds(unnest(range(0, 60, 10))) AS window_start FROM {_SHOWN})
GROUP BY window_start, endpoint"""


def endpoint_counter_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return each endpoint's cumulative request count at five-second intervals for the last 30 minutes."""
    return traffic.endpoint_series(_read_request_log(spark, tables))


ENDPOINT_COUNTER_SERIES_SQL = f"""
WITH ticks AS (
    SELECT {sql.ceil_time("max(ts)", 5)} - to_seconds(5 * unnest(range(361))) AS tick FROM {_SHOWN})
SELECT endpoint, tick, count(*) AS n_requests FROM {_SHOWN} JOIN ticks ON ts <= tick GROUP BY ALL"""


def error_counter_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cumulative error count per status code at one-minute intervals over the whole log."""
    return traffic.error_series(_read_request_log(spark, tables))


ERROR_COUNTER_SERIES_SQL = f"""
WITH ticks AS (
    SELECT unnest(generate_series({sql.floor_time("min(ts)", 60)}, {sql.ceil_time("max(ts)", 60)}, INTERVAL 1 MINUTE))
           AS tick
    FROM {_COUNTED})
SELECT status_code, tick, count(*) AS n_errors
FROM {_COUNTED} JOIN ticks ON ts <= tick WHERE status_code NOT BETWEEN 200 AND 299 GROUP BY ALL"""


def warm_request_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each instance's prediction latency, excluding its first ten predictions as warm-up."""
    return traffic.warm_latency(_read_request_log(spark, tables))


WARM_REQUEST_LATENCY_SQL = f"""
SELECT instance, count(*) AS n_requests, avg(ms) AS mean_ms,
       list(ms ORDER BY ms)[95 * (count(*) - 1) // 100 + 1] AS p95_ms, min(ms) AS min_ms, max(ms) AS max_ms
FROM (SELECT instance, duration_s * 1000 AS ms FROM request_log
      WHERE method = 'POST' AND endpoint = '/predict' AND status_code = 200 AND {sql.is_not_null_or_nan("duration_s")}
      QUALIFY row_number() OVER (PARTITION BY instance ORDER BY ts, duration_s) > 10)
GROUP BY instance"""


def approx_latency_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate median and tail latency per hour and endpoint in a single pass over the log."""
    return traffic.estimate_hourly_latency(_read_request_log(spark, tables))


def served_level_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the hourly distribution of predicted triage levels with the training distribution."""
    return traffic.hourly_level_mix(
        _read_request_log(spark, tables),
        count_levels(read_split(spark, tables, "train")),
    )


SERVED_LEVEL_MIX_SQL = f"""
SELECT hour_start, level AS triage_level, count(*) FILTER (served = level) AS n_predictions,
       avg((served = level)::INT) AS served_share,
       (SELECT avg((triage_level = level)::INT) FROM split_abstracts WHERE split = 'train') AS train_share
FROM (SELECT {sql.floor_time("ts", 3600)} AS hour_start, triage_level AS served, unnest({sql.LEVEL_LIST}) AS level
      FROM {_COUNTED} WHERE triage_level IN {sql.LEVELS})
GROUP BY hour_start, level"""


def dashboard_from_scrapes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a time series of dashboard totals from counters scraped from many short-lived instances."""
    return scrapes.totals_over_time(read_table(spark, tables, "counter_scrapes"))


DASHBOARD_FROM_SCRAPES_SQL = f"""
WITH ticks AS (
    SELECT unnest(generate_series({sql.floor_time("min(ts)", 10)}, {sql.ceil_time("max(ts)", 10)}, INTERVAL 10 SECOND))
           AS tick
    FROM {_SCRAPES}),
latest AS (
    SELECT tick, {_SERIES}, arg_max(reading, ts) AS v
    FROM ticks JOIN {_SCRAPES} ON ts <= tick AND ts > tick - INTERVAL 5 MINUTE GROUP BY ALL)
SELECT tick, count(DISTINCT instance) AS n_instances, sum(if(metric = 'requests_total', v, 0)) AS total_requests,
       sum(if(metric = 'requests_total' AND status_code NOT BETWEEN 200 AND 299, v, 0)) AS error_requests,
       sum(if(metric = 'predictions_total' AND triage_level = 'normal', v, 0)) AS predicted_normal,
       sum(if(metric = 'predictions_total' AND triage_level = 'atenção', v, 0)) AS predicted_atencao,
       sum(if(metric = 'predictions_total' AND triage_level = 'urgente', v, 0)) AS predicted_urgente,
       1000 * sum(if(metric = 'duration_seconds_sum', v, 0))
           / nullif(sum(if(metric = 'duration_seconds_count', v, 0)), 0) AS mean_latency_ms
FROM latest GROUP BY tick"""


def scraped_request_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute requests per second by minute and endpoint from scraped counters, adjusting for counter resets."""
    return scrapes.request_increases(read_table(spark, tables, "counter_scrapes"))


SCRAPED_REQUEST_RATE_SQL = f"""
SELECT {sql.floor_time("ts", 60)} AS minute_start, endpoint,
       sum(if(reading < previous, reading, reading - previous)) AS increase, increase / 60 AS requests_per_second
FROM (SELECT *, lag(reading) OVER (PARTITION BY {_SERIES} ORDER BY ts) AS previous
      FROM {_SCRAPES} WHERE metric = 'requests_total' AND endpoint <> '/favicon.ico')
WHERE previous IS NOT NULL GROUP BY minute_start, endpoint"""


def _read_request_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "request_log")
