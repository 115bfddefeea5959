"""Helpers for checkpointed streaming queries and stateful deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from acuity.errors import DataError
from acuity.sources import files

SINK_METADATA_DIR = "_spark_metadata"
POLL_SECONDS = 1

# Keep state on executor disks and checkpoint only each batch's changes. Explicit session settings take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = Lock()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query checkpointed under `folder`. Keep the checkpoint with the tables written there.

    With a trigger `interval` such as "5 seconds", it runs until stopped. Otherwise it processes the available data
    and terminates.
    """
    return _start(
        stream,
        stream.writeStream.foreachBatch(process_batch).outputMode(output_mode),
        folder,
        interval,
    )


def start_parquet_sink(
    stream: DataFrame,
    path: str,
    partition_by: str,
    folder: str,
    interval: str | None,
    retention: str | None = None,
) -> StreamingQuery:
    """Like `start_foreach_batch`, but write to a Parquet sink at `path`, whose log ensures exactly-once output."""
    spark = stream.sparkSession
    # Without the original checkpoint, the sink would treat new batches as replays and skip them.
    if files.children(spark, f"{path}/{SINK_METADATA_DIR}") and not files.exists(
        spark, f"{folder}/progress"
    ):
        raise DataError(
            f"{path} was written by another stream, whose progress is not in {folder}"
        )
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(partition_by)
        .option("path", path)
    )
    return _start(
        stream,
        writer.option("retention", retention) if retention else writer,
        folder,
        interval,
    )


def await_any_and_stop_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for any query to terminate, then stop the others. If that query failed, propagate its exception."""
    try:
        while not any(query.awaitTermination(POLL_SECONDS) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def _start(
    stream: DataFrame, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    conf = stream.sparkSession.conf
    # A query copies the session config on start, so the config can be restored immediately afterwards.
    with _query_start_lock:
        unset_keys = [key for key in STATE_STORE_CONFIG if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, STATE_STORE_CONFIG[key])
        try:
            return writer.option("checkpointLocation", f"{folder}/progress").start()
        finally:
            for key in unset_keys:
                conf.unset(key)


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream on `keys` across its entire history, without a watermark.

    Keys are looked up in the state store, so the cost of a micro-batch is proportional to its own size. Each Arrow
    batch is deduplicated before the shuffle to limit skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def write_to_noop_sink(batch_df: DataFrame) -> None:
    """Evaluate an already committed batch on replay, since the state store only advances when a batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()
