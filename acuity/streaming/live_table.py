"""Merge-on-read Parquet tables maintained by a streaming query.

Each micro-batch writes its changes to one segment named after the batch ID, and readers merge the segments.
Write cost is therefore proportional to batch size, late rows correct earlier results without any streaming
state, and commits are idempotent when Spark replays a batch after a crash.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from acuity.errors import DataError
from acuity.sources import files
from acuity.sources.tables import read_folders

# To limit the segment count, every 8th batch compacts the last 8 into one segment, every 64th the last 64, and so on.
FOLD_SPANS = (1, 8, 64, 512, 4096)
RETENTION_SECONDS = 3600


@dataclass
class SegmentedTable:
    """A merge-on-read table. `merge` combines rows from multiple segments and must accept its own output.

    Segments superseded by compaction are retained for in-flight readers. They are deleted after `retention_seconds`,
    but only by the run that wrote them.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    partition_by: str | None = None
    retention_seconds: float = RETENTION_SECONDS
    fold_spans: Sequence[int] = field(default_factory=lambda: FOLD_SPANS)
    _expiry: dict[range, float] = field(default_factory=dict, init=False)

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        segments = self._segments()
        return (
            self._merged(self._rows(segments))
            if len(segments) > 1
            else self._rows(segments)
        )

    def has(self, batch_id: int) -> bool:
        """Return True for the last committed batch and False for the next one. Raise `DataError` for any other."""
        n_committed = sum(map(len, self._segments()))
        if batch_id not in (n_committed - 1, n_committed):
            raise DataError(
                f"{self.path} holds {n_committed} batches, so batch {batch_id} is from another stream"
            )
        return batch_id < n_committed

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Commit a batch's changes, skipping replays. The rows in `df` must already be merged within the batch."""
        if self.has(batch_id):
            return
        span = max(span for span in self.fold_spans if (batch_id + 1) % span == 0)
        segment = range(batch_id + 1 - span, batch_id + 1)
        if to_compact := [
            existing for existing in self._segments() if existing.start in segment
        ]:
            df = self._folded(df.unionByName(self._rows(to_compact)))
        self._write(df, segment)
        files.commit(self.spark, self._folder(segment))
        self._expire(segment, to_compact)

    def superseded(self) -> list[str]:
        """List folders superseded by compaction. Those from earlier runs are not deleted automatically."""
        committed_folders = [
            f"{self.path}/{name}"
            for name in files.list_committed_folders(self.spark, self.path)
        ]
        active_folders = set(map(self._folder, self._segments()))
        return [folder for folder in committed_folders if folder not in active_folders]

    def _segments(self) -> list[range]:
        """Return the minimal list of segments covering each batch exactly once, oldest first.

        Segment names follow from the compaction schedule, so probing for them avoids listing a growing directory.
        """
        segments, start = [], 0
        for span in reversed(self.fold_spans):
            while files.is_committed(
                self.spark, self._folder(range(start, start + span))
            ):
                segments.append(range(start, start + span))
                start += span
        return segments

    def _folder(self, segment: range) -> str:
        return f"{self.path}/batches={segment_name(segment)}"

    def _write(self, df: DataFrame, segment: range) -> None:
        df.write.parquet(
            self._folder(segment), mode="overwrite", partitionBy=self.partition_by
        )

    def _rows(self, segments: list[range]) -> DataFrame:
        folders = [self._folder(segment) for segment in segments]
        return read_folders(self.spark, folders, self.schema, basePath=self.path).drop(
            "batches"
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df).selectExpr(*df.columns)

    def _folded(self, df: DataFrame) -> DataFrame:
        return self._merged(df)

    def _expire(self, new_segment: range, superseded: list[range]) -> None:
        now = time.monotonic()
        self._expiry[new_segment] = math.inf
        self._expiry |= {
            segment: now + self.retention_seconds
            for segment in superseded
            if segment in self._expiry
        }
        for segment in [
            segment for segment, expiry in self._expiry.items() if expiry <= now
        ]:
            file_system, hadoop_path = files.resolve_hadoop_path(
                self.spark, self._folder(segment)
            )
            file_system.delete(hadoop_path, True)
            del self._expiry[segment]


def segment_name(segment: range) -> str:
    return f"{segment.start:09d}-{segment[-1]:09d}"
