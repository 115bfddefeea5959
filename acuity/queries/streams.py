"""Queries that run each streaming job until it has processed all available data in a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acuity.queries import sql_parts as sql
from acuity.queries.common import default_teacher, load_stored_model
from acuity.queries.labeling import LABEL_CORPUS_SQL
from acuity.queries.monitoring import (
    DURATION_HISTOGRAM_SQL,
    REQUEST_COUNTERS_SQL,
    REQUEST_RATE_SQL,
    VALIDATE_REQUESTS_SQL,
)
from acuity.sources.scratch import create_scratch_dir
from acuity.sources.tables import read_table, replay_table, stream_table
from acuity.streaming.labeling import StreamingLabeler
from acuity.streaming.monitoring import (
    LatestMetricSamples,
    RequestRates,
    ServiceCounters,
)
from acuity.streaming.serving import PredictionService


def serve_predictions_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the serving job and return one response per request, even with duplicate or late arrivals."""
    service = PredictionService(
        spark, create_scratch_dir(spark, "serving"), load_stored_model(spark, tables)
    )
    service.start(stream_table(spark, tables, "predict_requests")).awaitTermination()
    return service.read().drop("reason")


SERVE_PREDICTIONS_STREAM_SQL = f"""
WITH checked AS ({VALIDATE_REQUESTS_SQL}),
accepted AS (SELECT request_id AS row_id, text AS medical_abstract FROM checked WHERE status_code = 200)
SELECT request_id, ts, status_code, predicted_level AS triage_level, prob_normal, prob_atencao, prob_urgente,
       if(status_code = 200, 'v2', NULL) AS model_version
FROM checked JOIN (SELECT DISTINCT request_id, make_timestamp(epoch_us(ts)) AS ts FROM predict_requests)
USING (request_id) LEFT JOIN {sql.model_predictions("v2", "accepted")} ON row_id = request_id"""


def stream_prediction_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Run serving and monitoring in one job and return hourly counts of each predicted level and of rejections."""
    service = PredictionService(
        spark, create_scratch_dir(spark, "serving"), load_stored_model(spark, tables)
    )
    service.run(stream_table(spark, tables, "predict_requests"))
    return service.read_outcomes()


STREAM_PREDICTION_COUNTS_SQL = f"""
SELECT {sql.floor_time("ts", 3600)} AS hour_start, if(status_code = 200, triage_level, 'rejected') AS outcome,
       count(*) AS n_requests
FROM ({SERVE_PREDICTIONS_STREAM_SQL}) GROUP BY ALL"""


def stream_service_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally compute the service's request counter, duration histogram and prediction counter."""
    counters = ServiceCounters(spark, create_scratch_dir(spark, "counters"))
    counters.start(stream_table(spark, tables, "request_log")).awaitTermination()
    return counters.read()


STREAM_SERVICE_COUNTERS_SQL = f"""
WITH durations AS ({DURATION_HISTOGRAM_SQL})
SELECT 'requests_total' AS metric, method, endpoint, status_code::VARCHAR AS label, n_requests::DOUBLE AS reading
FROM ({REQUEST_COUNTERS_SQL})
UNION ALL SELECT 'predictions_total', '', '', triage_level, count(*)
          FROM request_log WHERE endpoint <> '/metrics' AND triage_level IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'duration_seconds_bucket', method, endpoint, upper_bound, n_at_or_below FROM durations
UNION ALL SELECT 'duration_seconds_count', method, endpoint, '', n_requests FROM durations WHERE upper_bound = '+Inf'
UNION ALL SELECT 'duration_seconds_sum', method, endpoint, '', total_seconds FROM durations WHERE upper_bound = '+Inf'
"""


def stream_request_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute requests per second by endpoint over sliding one-minute windows, assigning late rows by event time."""
    rates = RequestRates(spark, create_scratch_dir(spark, "rates"))
    rates.start(stream_table(spark, tables, "request_log")).awaitTermination()
    return rates.read()


STREAM_REQUEST_RATE_SQL = REQUEST_RATE_SQL


def stream_latest_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest value of each scraped counter from a stream of out-of-order samples."""
    latest_samples = LatestMetricSamples(spark, create_scratch_dir(spark, "readings"))
    latest_samples.start(
        stream_table(spark, tables, "counter_scrapes")
    ).awaitTermination()
    return latest_samples.read()


STREAM_LATEST_COUNTERS_SQL = """
SELECT instance, metric, coalesce(method, '') AS method, coalesce(endpoint, '') AS endpoint,
       coalesce(status_code::VARCHAR, '') AS status_code, coalesce(triage_level, '') AS triage_level,
       make_timestamp(epoch_us(max(ts))) AS last_ts, arg_max(reading, ts) AS reading
FROM counter_scrapes GROUP BY ALL"""


def stream_label_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the raw corpus in three or more batches, upsert the labels and return the labelled table."""
    folder = create_scratch_dir(spark, "live-labels")
    labeler = StreamingLabeler(
        spark,
        folder,
        read_table(spark, tables, "condition_names"),
        default_teacher(spark, tables),
    )
    labeler.start(
        replay_table(spark, tables, "raw_abstracts", 3, f"{folder}/inbox")
    ).awaitTermination()
    return labeler.read()


STREAM_LABEL_UPSERT_SQL = LABEL_CORPUS_SQL
