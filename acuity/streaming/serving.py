"""Streaming inference: classify incoming requests and write each response exactly once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from acuity.functions.clock import SECONDS_PER_DAY, floor_tick
from acuity.models.classifier import Classifier
from acuity.operators.requests import score_requests, count_hourly_outcomes
from acuity.sources import files
from acuity.sources.tables import read_folders
from acuity.streaming.following import (
    SINK_METADATA_DIR,
    start_parquet_sink,
    await_any_and_stop_all,
    deduplicate_stream,
    start_foreach_batch,
)
from acuity.streaming.live_table import SegmentedTable
from acuity.streaming.monitoring import add_up_requests

RESPONSES_SCHEMA = (
    "request_id bigint, ts timestamp, status_code int, triage_level string, prob_normal double, "
    "prob_atencao double, prob_urgente double, model_version string, reason string, day bigint"
)
OUTCOMES_SCHEMA = "hour_start timestamp, outcome string, n_requests bigint"


class PredictionService:
    """Scores a request stream with at-least-once delivery and maintains hourly outcome counts.

    The state store holds every request ID, so duplicates are dropped however late they arrive. Responses are written
    to Spark's file sink, partitioned by UTC request day. Readers discover files through the sink's metadata log, which
    avoids directory listings and excludes files from failed batches. Set `keep_for` to a retention period such as
    "30d" to expire older entries and bound the size of the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Classifier,
        keep_for: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.model = model
        self.keep_for = keep_for
        self.answers = f"{folder}/answers"
        self.outcomes = SegmentedTable(
            spark, f"{folder}/outcomes/counts", OUTCOMES_SCHEMA, add_up_requests
        )

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the scoring query."""
        responses = score_requests(
            deduplicate_stream(requests, ["request_id"]), self.model
        )
        responses_with_day = responses.withColumn(
            "day", expr(floor_tick("ts", SECONDS_PER_DAY))
        )
        return start_parquet_sink(
            responses_with_day,
            self.answers,
            "day",
            self.folder,
            interval,
            self.keep_for,
        )

    def start_counting(self, interval: str | None = None) -> StreamingQuery:
        """Start counting the outcomes of committed responses. The scoring query must be started first."""
        files.require_path(
            self.spark, f"{self.answers}/{SINK_METADATA_DIR}", "the log of answers"
        )
        responses = self.spark.readStream.schema(RESPONSES_SCHEMA).parquet(self.answers)
        return start_foreach_batch(
            responses, self._count, f"{self.folder}/outcomes", interval
        )

    def run(self, requests: DataFrame, interval: str | None = None) -> None:
        """Run scoring and counting until either stops or, without an `interval`, until available data is processed."""
        scoring_query = self.start(requests, interval)
        try:
            if interval is None:
                scoring_query.awaitTermination()
                self.start_counting().awaitTermination()
            else:
                await_any_and_stop_all([scoring_query, self.start_counting(interval)])
        finally:
            scoring_query.stop()

    def read(self, since: datetime | None = None) -> DataFrame:
        """Return one response per request, with a `reason` if rejected. Filtering by `since` prunes day partitions."""
        is_started = files.exists(self.spark, f"{self.answers}/{SINK_METADATA_DIR}")
        responses = read_folders(
            self.spark, [self.answers] if is_started else [], RESPONSES_SCHEMA
        )
        if since is not None:
            responses = responses.where(
                (col("day") >= int(since.timestamp() // SECONDS_PER_DAY))
                & (col("ts") >= since)
            )
        return responses.drop("day")

    def read_outcomes(self) -> DataFrame:
        return self.outcomes.read()

    def _count(self, responses: DataFrame, batch_id: int) -> None:
        self.outcomes.commit(batch_id, count_hourly_outcomes(responses))
