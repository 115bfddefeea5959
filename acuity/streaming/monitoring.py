"""Streaming counters and request rates, aggregated across all service instances."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, window
from pyspark.sql.streaming import StreamingQuery

from acuity.functions.clock import SECONDS_PER_DAY, SECONDS_PER_MINUTE, floor_tick
from acuity.functions.sql import exprs, is_in
from acuity.operators import scrapes, traffic
from acuity.streaming.following import write_to_noop_sink, start_foreach_batch
from acuity.streaming.live_table import RETENTION_SECONDS, SegmentedTable


class ServiceCounters:
    """Maintains the request counter, duration histogram and prediction counter.

    The on-disk state store holds one running total per label combination, and each batch writes the updated totals.
    Every distinct path adds to the cardinality unless `known_endpoints` is set, which groups the rest as `other`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        known_endpoints: Collection[str] | None = None,
        retention_seconds: float = RETENTION_SECONDS,
    ) -> None:
        schema = (
            "method string, endpoint string, status_code int, triage_level string, n_requests bigint, "
            "n_timed bigint, total_seconds double, buckets array<struct<upper_bound: string, n_at_or_below: bigint>>"
        )
        self.folder = folder
        self.known_endpoints = known_endpoints
        self.totals = SegmentedTable(
            spark,
            f"{folder}/totals",
            schema,
            _get_latest_totals,
            None,
            retention_seconds,
        )

    def start(
        self, request_log: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        if self.known_endpoints is not None:
            endpoint = expr(
                f"if({is_in('endpoint', self.known_endpoints)}, endpoint, 'other')"
            )
            request_log = request_log.where(traffic.IS_COUNTED).withColumn(
                "endpoint", endpoint
            )
        return start_foreach_batch(
            traffic.service_totals(request_log),
            self._store,
            self.folder,
            interval,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        return traffic.compute_counter_values(self.totals.read())

    def _store(self, updated_totals: DataFrame, batch_id: int) -> None:
        if self.totals.has(batch_id):
            write_to_noop_sink(updated_totals)
        else:
            self.totals.commit(batch_id, updated_totals)


class RequestRates:
    """Tracks requests per second per endpoint over a sliding window.

    Each batch writes partial counts per window, which are summed on read. Windows are never finalized, so arbitrarily
    late rows are counted without accumulating streaming state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        retention_seconds: float = RETENTION_SECONDS,
    ) -> None:
        schema = "window_start timestamp, window_end timestamp, endpoint string, n_requests bigint, day bigint"
        self.folder = folder
        self.counts = SegmentedTable(
            spark, f"{folder}/counts", schema, add_up_requests, "day", retention_seconds
        )

    def start(
        self, request_log: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(request_log, self._store, self.folder, interval)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Return rates for all windows, or for those starting at or after `since`, pruning earlier day partitions."""
        counts = self.counts.read()
        if since is not None:
            counts = counts.where(
                (col("day") >= int(since.timestamp() // SECONDS_PER_DAY))
                & (col("window_start") >= since)
            )
        return traffic.with_rate(counts.drop("day"))

    def _store(self, request_log: DataFrame, batch_id: int) -> None:
        day = expr(floor_tick("window_start", SECONDS_PER_DAY))
        self.counts.commit(
            batch_id, traffic.windowed_counts(request_log).withColumn("day", day)
        )


class LatestMetricSamples:
    """Tracks the latest sample of each scraped series. An out-of-order sample never overwrites a newer one."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        retention_seconds: float = RETENTION_SECONDS,
    ) -> None:
        schema = ", ".join(
            [
                *(f"{key} string" for key in scrapes.SERIES_KEY),
                "last_ts timestamp",
                "reading double",
            ]
        )
        self.folder = folder
        self.samples = SegmentedTable(
            spark,
            f"{folder}/samples",
            schema,
            scrapes.newest_samples,
            None,
            retention_seconds,
        )

    def start(
        self, scrapes_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            scrapes.to_metric_samples(scrapes_df), self._store, self.folder, interval
        )

    def read(self) -> DataFrame:
        return self.samples.read()

    def _store(self, samples: DataFrame, batch_id: int) -> None:
        self.samples.commit(batch_id, scrapes.newest_samples(samples))


def compute_finalized_window_rates(
    request_log: DataFrame,
    watermark_delay: str,
    window_seconds: int = SECONDS_PER_MINUTE,
    slide_seconds: int = 10,
) -> DataFrame:
    """Compute request rates as an append-only stream, for sinks that do not support updates, such as alerts.

    Each window is emitted once, when event time is `watermark_delay` past its end. Rows arriving later are dropped;
    use `RequestRates` to include them.
    """
    counts = (
        request_log.where(f"{traffic.IS_COUNTED} AND {traffic.IS_SHOWN}")
        .withWatermark("ts", watermark_delay)
        .groupBy(
            window("ts", f"{window_seconds} seconds", f"{slide_seconds} seconds"),
            "endpoint",
        )
        .count()
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "endpoint",
            "count AS n_requests",
        )
    )
    return traffic.with_rate(counts)


def add_up_requests(counts: DataFrame) -> DataFrame:
    """Merge partial counts by summing `n_requests`, grouped by all other columns."""
    keys = [column for column in counts.columns if column != "n_requests"]
    return counts.groupBy(*keys).agg(*exprs("sum(n_requests) AS n_requests"))


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest totals per key. Every update increases `n_requests`, so the highest count is the latest."""
    return (
        totals.groupBy("method", "endpoint", "status_code", "triage_level")
        .agg(
            *exprs(
                "max_by(struct(n_requests, n_timed, total_seconds, buckets), n_requests) AS newest"
            )
        )
        .selectExpr("* EXCEPT (newest)", "newest.*")
    )
