"""A live table registered as bucketed in the Spark catalog, so its segments can be merged without a shuffle."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from acuity.functions.sql import literal, is_in
from acuity.sources import files
from acuity.streaming.live_table import SegmentedTable, segment_name

LAYOUT_FILE = "_buckets.json"


@dataclass(kw_only=True)
class BucketedTable(SegmentedTable):
    """Stores segments as partitions of an external catalog table, bucketed by the `key` that `merge` groups by.

    The folder is the single source of truth, and each session registers it in its catalog on first use. The bucket
    count is persisted with the first batch and overrides `n_buckets` from then on. Each bucket is read by one task.
    """

    key: str
    n_buckets: int

    def __post_init__(self) -> None:
        self.n_buckets = files.read_json_or_empty(
            self.spark, f"{self.path}/{LAYOUT_FILE}"
        ).get("n_buckets", self.n_buckets)

    def by_bucket(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, so grouping by the key and writing need no further shuffle."""
        return df.repartition(self.n_buckets, self.key)

    @cached_property
    def _location(self) -> str:
        """The fully qualified table path. The catalog would resolve a relative path against its warehouse directory."""
        file_system, hadoop_path = files.resolve_hadoop_path(self.spark, self.path)
        return file_system.makeQualified(hadoop_path).toString()

    @cached_property
    def _name(self) -> str:
        table_ddl = (
            f"({self.schema}, batches string) USING parquet PARTITIONED BY (batches) CLUSTERED BY ({self.key}) "
            f"INTO {self.n_buckets} BUCKETS LOCATION {literal(self._location)}"
        )
        table_name = (
            f"default.acuity_live_{hashlib.sha256(table_ddl.encode()).hexdigest()[:16]}"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        return table_name

    def _folded(self, df: DataFrame) -> DataFrame:
        return self._merged(self.by_bucket(df))

    def _write(self, df: DataFrame, segment: range) -> None:
        if segment == range(1):
            files.write_json(
                self.spark, f"{self.path}/{LAYOUT_FILE}", {"n_buckets": self.n_buckets}
            )
        # Bucketed writes require a catalog table. This one is external, so dropping it leaves its files in place.
        staging_table = f"default.acuity_segment_{uuid.uuid4().hex}"
        writer = (
            df.write.format("parquet")
            .bucketBy(self.n_buckets, self.key)
            .mode("overwrite")
        )
        writer.saveAsTable(
            staging_table, path=f"{self._location}/batches={segment_name(segment)}"
        )
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _rows(self, segments: list[range]) -> DataFrame:
        if segments:
            self.spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {' '.join(map(_partition_spec, segments))}"
            )
        return (
            self.spark.table(self._name)
            .where(is_in("batches", map(segment_name, segments)))
            .drop("batches")
        )


def _partition_spec(segment: range) -> str:
    return f"PARTITION (batches = '{segment_name(segment)}')"
