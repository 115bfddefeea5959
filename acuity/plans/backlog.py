"""Pending texts of a labeling run, written once in random order and read in batches by position range.

Merging the corpus has already hash-partitioned the texts, so they are not shuffled again. Each Spark partition is
sorted by a seeded random key. Partitions are grouped into output directories (`stripe`), each holding one partition
per core, indexed by `lane`. Row positions (`place`) are assigned round-robin across the partitions of one stripe,
then the next. A position range is therefore a random sample of the corpus that uses every core, and the scan skips
to it using Parquet page statistics.

The driver holds one row count per partition, so it can compute ranges of any exact size without running a job.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame

from acuity.functions.sql import exprs
from acuity.operators.sampling import draw

# A range scan reads at most one page of extra rows at either end of each partition.
ROWS_PER_PAGE = 500

# Bit offset of the stripe within `place`, and width of the row number in `monotonically_increasing_id`.
STRIPE_SHIFT = 44
ROW_BITS = 33


class Backlog:
    """A Parquet-backed queue of texts to score. `n_texts` is the number remaining."""

    def __init__(self, pending_df: DataFrame, seed: int, folder: str) -> None:
        """Write the pending rows to a new `folder`. Each row must have a unique `text_key`."""
        spark = pending_df.sparkSession
        self._n_lanes = spark.sparkContext.defaultParallelism
        offset_expr = f"(monotonically_increasing_id() % {1 << ROW_BITS}) * {self._n_lanes} + lane"
        indexed_df = (
            pending_df.selectExpr(
                "*", f"spark_partition_id() div {self._n_lanes} AS stripe"
            )
            .sortWithinPartitions(*exprs("stripe", draw("text_key", seed), "text_key"))
            .selectExpr("*", f"spark_partition_id() % {self._n_lanes} AS lane")
            .selectExpr(
                "*", f"shiftleft(stripe, {STRIPE_SHIFT}) + {offset_expr} AS place"
            )
        )
        indexed_df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(
            folder, partitionBy="stripe"
        )
        self._stored = spark.read.schema(indexed_df.schema).parquet(folder)
        partition_stats = (
            self._stored.groupBy("stripe", "lane")
            .agg(*exprs("min(place) AS first", "count(*) AS size"))
            .toArrow()
        )
        self._firsts = partition_stats["first"].to_numpy()
        self._sizes = partition_stats["size"].to_numpy()
        self._next_place, self.n_texts = 0, int(self._sizes.sum())

    def take(self, batch_size: int) -> DataFrame:
        """Dequeue exactly `batch_size` texts, or all remaining texts if there are fewer."""
        start = self._next_place
        n_taken = min(batch_size, self.n_texts)
        end = bisect_left(
            range(1 << 62),
            self._n_before(start) + n_taken,
            lo=start,
            key=self._n_before,
        )
        self._next_place, self.n_texts = end, self.n_texts - n_taken
        pruned_df = self._stored.where(
            f"stripe BETWEEN {start >> STRIPE_SHIFT} AND {end >> STRIPE_SHIFT}"
        )
        return pruned_df.where(f"place >= {start}L AND place < {end}L").drop(
            "stripe", "lane", "place"
        )

    def _n_before(self, position: int) -> int:
        return int(
            np.clip(-((self._firsts - position) // self._n_lanes), 0, self._sizes).sum()
        )
