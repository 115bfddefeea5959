"""Intermediate tables in the shared checkpoint directory, which truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from acuity.functions.sql import exprs
from acuity.sources.scratch import scratch, create_scratch_dir


@dataclass(frozen=True)
class TableStore:
    """A new directory of named Parquet tables."""

    folder: str

    @classmethod
    def lasting(cls, spark: SparkSession, purpose: str) -> TableStore:
        """Create a store that persists until the application ends, for tables that back a returned DataFrame."""
        return cls(create_scratch_dir(spark, purpose))

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, purpose: str) -> Iterator[TableStore]:
        """Create a store for tables that are only needed inside the `with` block."""
        with scratch(spark, purpose) as folder:
            yield cls(folder)

    def section(self, name: str) -> TableStore:
        return TableStore(f"{self.folder}/{name}")

    def put(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Materialise `df` as Parquet and return a DataFrame that reads it back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def put_measured(
        self, name: str, df: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `put`, but also return the named aggregates, collected as observed metrics during the write."""
        observation = Observation()
        observed_df = df.observe(
            observation,
            *exprs(*(f"{expr} AS {alias}" for alias, expr in aggregates.items())),
        )
        return self.put(name, observed_df), observation.get
