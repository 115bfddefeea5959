"""Connected components using partition-aware alternating star operations (Park et al. 2016).

Nodes are hash-partitioned. Each node points to the smallest node of its component in the same partition, and only that
local root points outside the partition. This avoids skew: even the root of a very large component has few edges.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from acuity.llm.arrays import Batches, to_numpy_columns
from acuity.llm.storage import TableStore

EDGES_PER_PARTITION = 500_000

_STAR_EDGE_SCHEMA = "node long, other long, component long"
_CHECKSUM = "sum(CAST(xxhash64(node, other, component) AS decimal(20)))"


def connected_components(
    edges: DataFrame, n_edges: int, store: TableStore
) -> DataFrame:
    """Return each `node` with its `component`, the smallest node reachable from it.

    `edges` has about `n_edges` rows of (`node`, `other`). The smallest node of each component is omitted from the
    result. Iterates until convergence, materializing every iteration in `store`.
    """
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        -(-n_edges // EDGES_PER_PARTITION),
    )
    node_part, other_part = (
        pmod(F.hash(endpoint), lit(n_partitions)) for endpoint in ("node", "other")
    )
    previous_summary = None
    for iteration in count():
        keyed_edges = edges.select(
            "node",
            "other",
            node_part.alias("node_part"),
            other_part.alias("other_part"),
        )
        contracted = keyed_edges.repartitionById(n_partitions, "node_part").mapInArrow(
            _contract_partition, _STAR_EDGE_SCHEMA
        )
        stars, summary = store.put_measured(
            f"pass-{iteration}", contracted, checksum=_CHECKSUM
        )
        if summary == previous_summary:
            return stars.select("node", "component")
        previous_summary = summary
        min_components = stars.groupBy(col("node").alias("other")).agg(
            F.min("component").alias("above")
        )
        cross_edges = stars.where(node_part != other_part).join(
            min_components, "other", "left"
        )
        edges = stars.where(node_part == other_part).select("node", "other")
        edges = edges.union(cross_edges.select("node", coalesce("above", "other")))


def _contract_partition(batches: Batches) -> Batches:
    """Replace the edges of one partition with two-level stars that preserve connectivity."""
    if not (batches := list(filter(len, batches))):
        return
    edges = pa.concat_batches(batches)
    endpoints = np.concatenate(to_numpy_columns(edges, "node", "other"))
    nodes, first_indices, endpoints = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    partitions = np.concatenate(to_numpy_columns(edges, "node_part", "other_part"))[
        first_indices
    ]
    roots = _label_components(len(nodes), *endpoints.reshape(2, -1))
    _, local_roots, group_ids = np.unique(
        roots * (partitions.max() + 1) + partitions,
        return_index=True,
        return_inverse=True,
    )
    node_indices = np.arange(len(nodes))
    parents = np.where(
        local_roots[group_ids] == node_indices, roots, local_roots[group_ids]
    )
    stars = pa.record_batch(
        {"node": nodes, "other": nodes[parents], "component": nodes[roots]}
    )
    yield stars.filter(roots != node_indices)


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    labels = np.arange(n_nodes)
    while not np.array_equal(src_labels := labels[src], dst_labels := labels[dst]):
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
