"""A kd-tree over low-dimensional points, with incremental nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from acuity.llm.arrays import sizes_to_offsets, concat_ranges

LEAF_SIZE = 128

# The number of leaves visited and rows yielded grows by about this factor with each search step.
GROWTH_FACTOR = 8


class KdTree:
    """A complete kd-tree of the given depth, split at the median of the highest-variance axis. Leaves cover all space."""

    def __init__(self, points: np.ndarray, depth: int):
        self.levels = []
        self.low = np.full((1, points.shape[1]), -np.inf)
        self.high = np.full((1, points.shape[1]), np.inf)
        groups = [points]
        for _ in range(depth):
            axes = np.array(
                [group.var(axis=0).argmax() if len(group) else 0 for group in groups]
            )
            nodes = np.arange(len(groups))
            medians = [
                np.median(group[:, axis]) if len(group) else 0.0
                for group, axis in zip(groups, axes)
            ]
            splits = np.clip(medians, self.low[nodes, axes], self.high[nodes, axes])
            self.levels.append((axes, splits))
            self.low, self.high = self.low.repeat(2, axis=0), self.high.repeat(
                2, axis=0
            )
            self.high[2 * nodes, axes] = self.low[2 * nodes + 1, axes] = splits
            right_masks = [
                group[:, axis] > split
                for group, axis, split in zip(groups, axes, splits)
            ]
            groups = [
                child
                for group, is_right in zip(groups, right_masks)
                for child in (group[~is_right], group[is_right])
            ]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        leaves = np.zeros(len(points), np.int64)
        for axes, splits in self.levels:
            leaves = 2 * leaves + (
                points[np.arange(len(points)), axes[leaves]] > splits[leaves]
            )
        return leaves

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        return squared_distances_to_boxes(point, self.low, self.high)


class PointIndex:
    """A nearest-neighbour index that stores points in single precision, grouped by kd-tree leaf."""

    def __init__(self, points: np.ndarray):
        self.tree = KdTree(points, (len(points) // LEAF_SIZE).bit_length())
        leaves = self.tree.leaves_of(points)
        self.order = np.argsort(leaves, kind="stable")
        self.points = points[self.order].astype(np.float32)
        self.squared_norms = _squared_norms(self.points)
        self.sizes = np.bincount(leaves, minlength=len(self.tree.low))
        self.starts = sizes_to_offsets(self.sizes)

    def nearest_first(
        self, query: np.ndarray, get_squared_radius: Callable[[], float]
    ) -> Iterator[np.ndarray]:
        """Yield growing batches of row indices in ascending distance from `query`, up to the search radius.

        `get_squared_radius` is called again before each batch, and its value must never increase. Leaves are visited
        lazily, nearest first: a point is yielded once no unvisited leaf can contain a closer one.
        """
        leaf_distances = self.tree.gaps(query)
        doubled_query = (2 * query).astype(np.float32)
        query_sq_norm = np.float32(query @ query)
        unvisited = np.argsort(leaf_distances)
        n_leaves = GROWTH_FACTOR
        n_rows = LEAF_SIZE
        candidates = np.zeros(0, np.int64)
        distances = np.zeros(0, np.float32)
        while len(unvisited):
            unvisited = unvisited[leaf_distances[unvisited] <= get_squared_radius()]
            leaves = unvisited[:n_leaves]
            unvisited = unvisited[n_leaves:]
            n_leaves = n_leaves * GROWTH_FACTOR
            new_rows = concat_ranges(self.starts[leaves], self.sizes[leaves])
            new_distances = (
                self.squared_norms[new_rows]
                - self.points.take(new_rows, axis=0) @ doubled_query
                + query_sq_norm
            )
            candidates = np.concatenate([candidates, new_rows])
            distances = np.concatenate([distances, new_distances])
            order = np.flatnonzero(distances <= get_squared_radius())
            order = order[np.argsort(distances[order])]
            candidates = candidates[order]
            distances = distances[order]
            next_leaf_distance = (
                leaf_distances[unvisited[0]] if len(unvisited) else np.inf
            )
            while n := np.searchsorted(
                distances[:n_rows],
                min(next_leaf_distance, get_squared_radius()),
                "right",
            ):
                yield self.order[candidates[:n]]
                candidates = candidates[n:]
                distances = distances[n:]
                n_rows = n_rows + GROWTH_FACTOR * n


def squared_distances_to_boxes(
    point: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from a point to each bounding box defined by matching rows of `low` and `high`."""
    return _squared_norms(np.clip(point, low, high) - point)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
