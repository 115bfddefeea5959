"""Approximate maximum inner product search using stable projections (SRS, Sun et al. 2014).

Normalized vectors are projected onto a few Gaussian coordinates, which scales squared distances by a chi-square
variable. A row can only beat a query's current k-th best score if its direction is within a distance that depends on
its norm. The search reads projected neighbours from a kd-tree, nearest first, and scores them on the original vectors.
It stops once any row that could still enter the top k would already have been seen with probability `confidence`, so
each true neighbour is found with at least that probability.

Rows are partitioned into cells. A cell combines a narrow norm range (Yan et al. 2018) with a node of a tree fitted on a
sample of at most 262,144 projections. Each cell has its own norm bounds, so a high-norm vector does not widen the
search in other cells, and low-norm cells are pruned. A query first probes its home cells (those containing its own
direction), then the cells within its stopping radius. Each of the two phases shuffles a row once. A task builds the
rest of the tree for one bounded shard of a cell and streams the queries through it. On unstructured vectors, about half
of all rows are checked.

Edge cases: a row is excluded if its id or vector is null, or if the vector is zero or contains a null or non-finite
value. Shorter vectors are treated as zero-padded. Entries beyond the median length contribute to scores but are not
projected, so one very long vector does not force padding on the others. Rows are deduplicated by id, keeping the
minimum vector. Ties are broken by id. Extra columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, lit, struct, xxhash64

from acuity.functions.sql import exprs
from acuity.llm.arrays import (
    Batches,
    sizes_to_offsets,
    lists_to_ragged,
    matrix_from_binary,
    matrix_to_binary,
    to_numpy_columns,
    concat_ranges,
    slice_batches,
)
from acuity.llm.kd_tree import KdTree, PointIndex, squared_distances_to_boxes
from acuity.llm.storage import TableStore
from acuity.operators.frames import get_parallelism
from acuity.operators.ordering import top_k_per_group

N_PROJECTIONS = 16
CONFIDENCE = 0.95

ROWS_PER_CELL = 8192
MIN_CELLS = 4
MAX_DEPTH = 12
SAMPLES_PER_CELL = 64

# Squared norms are finite doubles, so there are at most 4,200 norm ranges. Queries start in those with the most rows.
RANGES_PER_DOUBLING = 4
HOME_CELL_RANGES = 16

_ROUNDING_TOLERANCE = 1e-5
_PROBE_SCHEMA = (
    "shard int, vec_id long, embedding array<double>, norm double, floor double"
)
_RESULT_SCHEMA = "query_id long, vec_id array<long>, score array<double>"


class VectorBatch(NamedTuple):
    """Vectors padded or truncated to the index width (`heads`), with any remaining entries by row index (`tails`)."""

    heads: np.ndarray
    tails: dict[int, np.ndarray]
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, width: int) -> VectorBatch:
        values, offsets = lists_to_ragged(rows["embedding"])
        values, sizes = values.to_numpy().astype(float, copy=False), np.diff(offsets)
        heads = np.zeros((len(rows), width))
        heads[np.arange(width) < sizes[:, None]] = values[
            concat_ranges(offsets[:-1], np.minimum(sizes, width))
        ]
        tails = {
            row: values[offsets[row] + width : offsets[row + 1]]
            for row in np.flatnonzero(sizes > width)
        }
        return cls(heads, tails, rows["norm"].to_numpy())

    def projected(self, matrix: np.ndarray) -> np.ndarray:
        """Project the normalized vectors. Omitting the tails never increases a distance, so no neighbour is lost."""
        # Avoid matmul: its rounding depends on the batch, and both search phases must agree on a query's cells.
        return np.einsum("ij,jk->ik", self.heads / self.norms[:, None], matrix)


class CellStats(NamedTuple):
    """The projected bounding box, minimum and maximum norm, and shard range of each non-empty cell."""

    low: np.ndarray
    high: np.ndarray
    norms: np.ndarray
    is_home: np.ndarray
    shard_bounds: np.ndarray


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """`rows` holds each valid `vec_id`, `embedding` and `norm` with its `shard`. `matrix` is the projection matrix."""

    rows: DataFrame
    matrix: np.ndarray
    cells: CellStats


def build_index(
    vectors: DataFrame, cell_rows: int = ROWS_PER_CELL, seed: int = 0
) -> VectorIndex:
    """Build a search index from a DataFrame with `vec_id` and `embedding` columns."""
    with TableStore.temporary(vectors.sparkSession, "vectors") as store:
        with_norm_range = _clean_vectors(vectors).selectExpr(
            "*", f"bigint(round({RANGES_PER_DOUBLING} * log2(norm))) AS range"
        )
        median_width = "nvl(percentile_approx(size(embedding), 0.5), 1)"
        valid_vectors, metrics = store.put_measured(
            "usable", with_norm_range, n="count(*)", width=median_width
        )
        matrix = np.random.default_rng(seed).standard_normal(
            (metrics["width"], N_PROJECTIONS)
        )
        shard_rows = max(1, min(cell_rows, metrics["n"] // MIN_CELLS))

        # Each norm range's tree depth depends on its row count. Cells grow with the table and are then sharded.
        norm_ranges, range_sizes = to_numpy_columns(
            valid_vectors.groupBy("range").count().toArrow().sort_by("range"),
            "range",
            "count",
        )
        depths = (
            np.ceil(np.log2(range_sizes / max(shard_rows, metrics["n"] >> MAX_DEPTH)))
            .clip(0, MAX_DEPTH)
            .astype(int)
        )
        tree = _fit_tree(
            valid_vectors, metrics["n"], matrix, int(depths.max(initial=0))
        )
        n_leaves = len(tree.low)
        leaves_per_cell = len(tree.low) >> depths

        @arrow_udf("long")
        def assign_cell(vectors: pa.Array, vector_ranges: pa.Array) -> pa.Array:
            """Return each vector's cell id, which encodes the cell's norm range and first leaf."""
            range_indices = np.searchsorted(norm_ranges, vector_ranges)
            leaves = tree.leaves_of(_project_vectors(vectors, matrix))
            return pa.array(
                range_indices * n_leaves
                + leaves
                - leaves % leaves_per_cell[range_indices]
            )

        with_cell = valid_vectors.withColumn(
            "cell", assign_cell(struct("embedding", "norm"), "range")
        ).drop("range")
        stored = TableStore.lasting(vectors.sparkSession, "vector-index").put(
            "rows", with_cell
        )

    # Safe to collect: there is at most one cell per norm range, plus 2 * 2**MAX_DEPTH more.
    summary = stored.groupBy("cell").agg(
        *exprs("count(*) AS n", "min(norm) AS least", "max(norm) AS most")
    )
    cell_ids, counts, *norm_bounds = to_numpy_columns(
        summary.toArrow().sort_by("cell"), "cell", "n", "least", "most"
    )
    range_indices, first_leaves = np.divmod(cell_ids, n_leaves)
    shard_bounds = sizes_to_offsets(-(-2 * counts // (3 * shard_rows)))
    is_home = np.isin(
        range_indices, np.argsort(-range_sizes, kind="stable")[:HOME_CELL_RANGES]
    )
    cells = CellStats(
        tree.low[first_leaves],
        tree.high[first_leaves + leaves_per_cell[range_indices] - 1],
        np.array(norm_bounds),
        is_home,
        shard_bounds,
    )

    shard_layout = pa.table(
        {
            "cell": cell_ids,
            "first": shard_bounds[:-1],
            "n_shards": np.diff(shard_bounds),
        }
    )
    sharded = stored.join(
        broadcast(vectors.sparkSession.createDataFrame(shard_layout)), "cell"
    ).selectExpr(
        "int(first + pmod(xxhash64(1, vec_id), n_shards)) AS shard",
        "vec_id",
        "embedding",
        "norm",
    )
    return VectorIndex(sharded, matrix, cells)


def search(
    index: VectorIndex, queries: DataFrame, k: int, confidence: float = CONFIDENCE
) -> DataFrame:
    """Return the top `k` neighbours of each query, excluding itself, as `query_id`, `rank`, `vec_id` and `score`.

    `queries` must have `vec_id` and `embedding` columns. With a `confidence` of 1 the search prunes only by norm
    bounds, and is exact.
    """
    if k < 1 or not 0 < confidence <= 1:
        raise ValueError("k must be positive, and confidence above 0 and at most 1")
    searcher = ShardSearcher(
        index.matrix, index.cells, k, chi_square_quantile(confidence, N_PROJECTIONS)
    )
    store = TableStore.lasting(queries.sparkSession, "vector-search")

    valid_queries = store.put(
        "queries",
        _clean_vectors(queries).withColumn(
            "embedding", col("embedding").cast("array<double>")
        ),
    )
    home_probes = valid_queries.withColumn("floor", lit(-math.inf)).mapInArrow(
        searcher.home_visits, _PROBE_SCHEMA
    )
    home_results = store.put(
        "found_at_home", _select_top_k(_probe_shards(index, home_probes, searcher), k)
    )
    score_floors = home_results.where(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    other_probes = (
        valid_queries.join(score_floors, "vec_id", "left")
        .fillna(-math.inf, "floor")
        .mapInArrow(searcher.other_visits, _PROBE_SCHEMA)
    )
    return _select_top_k(
        home_results.drop("rank").unionByName(
            _probe_shards(index, other_probes, searcher)
        ),
        k,
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int, confidence: float = CONFIDENCE
) -> float | None:
    """Return the recall@k of the approximate search, using an exact search as the ground truth."""
    approximate = search(index, queries, k, confidence).selectExpr(
        "query_id", "vec_id", "true AS found"
    )
    compared = search(index, queries, k, confidence=1).join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return compared.selectExpr("try_divide(count(found), count(*))").first()[0]


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile by bisection on the CDF, which is a finite sum for even degrees of freedom."""
    if probability == 1:
        return math.inf
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        tail = math.exp(-middle / 2) * sum(
            (middle / 2) ** i / math.factorial(i) for i in range(degrees // 2)
        )
        low, high = (middle, high) if 1 - tail < probability else (low, middle)
    return high


@dataclass(frozen=True, eq=False)
class ShardSearcher:
    """Routes queries to shards and searches them.

    A probe (or visit) is a query sent to one shard. Its `floor` is the query's k-th best score from other shards.
    """

    matrix: np.ndarray
    cells: CellStats
    k: int
    quantile: float

    def stopping_radius(self, floor: float, norm_bounds: np.ndarray) -> np.ndarray:
        """Return the squared projected distance beyond which the chi-square stopping test holds for a unit query.

        `norm_bounds` holds the minimum and maximum norm of the candidate rows. The result is negative if no row can
        reach `floor`.
        """
        return self.quantile * (
            2 - 2 * floor / norm_bounds[int(floor > 0)] + _ROUNDING_TOLERANCE
        )

    def home_visits(self, batches: Batches) -> Batches:
        return self._visits(batches, at_home=True)

    def other_visits(self, batches: Batches) -> Batches:
        return self._visits(batches, at_home=False)

    def search_shards(self, batches: Batches) -> Batches:
        """Load each shard's index rows, which sort first and have a null `floor`, then stream its probes in batches."""
        for (_, is_probe), shard_batches in groupby(
            _split_by_shard_and_role(batches), _get_shard_and_role
        ):
            if not is_probe:
                shard = _Shard(pa.concat_batches(list(shard_batches)), self)
            else:
                yield from map(shard.answer, slice_batches(shard_batches, "embedding"))

    def _visits(self, batches: Batches, at_home: bool) -> Batches:
        low, high, norm_bounds, is_home, shard_bounds = self.cells
        for batch in slice_batches(
            batches, "embedding", (4 << 20) // (shard_bounds[-1] + 1) + 1
        ):
            queries = VectorBatch.of(batch, len(self.matrix))
            shards_per_query = []
            for point, floor in zip(
                queries.projected(self.matrix),
                batch["floor"].to_numpy() / queries.norms,
            ):
                squared_distances = squared_distances_to_boxes(point, low, high)
                home_mask = is_home & (squared_distances == 0)
                cells = np.flatnonzero(
                    home_mask
                    if at_home
                    else ~home_mask
                    & (squared_distances <= self.stopping_radius(floor, norm_bounds))
                )
                shards_per_query.append(
                    concat_ranges(
                        shard_bounds[cells],
                        shard_bounds[cells + 1] - shard_bounds[cells],
                    )
                )
            probes = batch.take(
                np.repeat(np.arange(len(batch)), [*map(len, shards_per_query)])
            )
            yield probes.add_column(
                0, "shard", pa.array(np.concatenate(shards_per_query), pa.int32())
            )


class _Shard:
    """A subset of one cell's rows, with a kd-tree over their projections."""

    def __init__(self, rows: pa.RecordBatch, searcher: ShardSearcher):
        self.searcher = searcher
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = VectorBatch.of(rows, len(searcher.matrix))
        self.norms = np.array([self.vectors.norms.min(), self.vectors.norms.max()])
        self.index = PointIndex(self.vectors.projected(searcher.matrix))
        # Prefilter in float32, which is precise enough to reject rows more than `rough_error` below the floor.
        self.rough = (self.vectors.heads / self.norms[1]).astype(np.float32)
        self.rough_error = (len(searcher.matrix) + 2) * float(np.finfo(np.float32).eps)

    def answer(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        queries = VectorBatch.of(probes, len(self.searcher.matrix))
        tails = (
            queries.tails.get(row) if self.vectors.tails else None
            for row in range(len(probes))
        )
        points = queries.projected(self.searcher.matrix)
        results = map(
            self._search,
            *to_numpy_columns(probes, "vec_id", "floor", "norm"),
            queries.heads,
            tails,
            points,
        )
        best_ids, scores = zip(*results)
        columns = (
            probes["vec_id"],
            pa.array(best_ids, pa.list_(pa.int64())),
            pa.array(scores, pa.list_(pa.float64())),
        )
        return pa.record_batch(list(columns), ["query_id", "vec_id", "score"])

    def _search(
        self,
        query_id: int,
        floor: float,
        norm: float,
        head: np.ndarray,
        tail: np.ndarray | None,
        point: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score projected neighbours until the stopping test holds, and return the top-k ids and their scores."""
        k = self.searcher.k
        direction = (head / norm).astype(np.float32)
        tolerance = self.rough_error + (
            0 if tail is None else np.linalg.norm(tail) / norm
        )
        best_ids, best_scores = self.ids[:0], np.zeros(0)
        for rows in self.index.nearest_first(
            point, lambda: self.searcher.stopping_radius(floor / norm, self.norms)
        ):
            rows = rows[
                self.rough.take(rows, axis=0) @ direction
                >= floor / norm / self.norms[1] - tolerance
            ]
            if len(rows := rows[self.ids[rows] != query_id]):
                ids = np.concatenate([best_ids, self.ids[rows]])
                scores = np.concatenate([best_scores, self._scores(rows, head, tail)])
                order = np.lexsort((ids, -scores))[:k]
                best_ids, best_scores = ids[order], scores[order]
                floor = max(floor, best_scores[-1]) if len(order) == k else floor
        return best_ids, best_scores

    def _scores(
        self, rows: np.ndarray, head: np.ndarray, tail: np.ndarray | None
    ) -> np.ndarray:
        scores = (self.vectors.heads[rows] * head).sum(axis=1)
        if tail is not None:
            row_tails = (
                self.vectors.tails.get(row, tail[:0])[: len(tail)] for row in rows
            )
            scores += [row_tail @ tail[: len(row_tail)] for row_tail in row_tails]
        return scores


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    norm = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x)))"
    # Wrap the norm in a generator so that Spark does not recompute it for each filter predicate.
    with_norm = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", f"explode(array({norm})) AS norm"
    )
    # This also drops null and NaN elements: a null makes the norm null, and Spark orders NaN above infinity.
    with_norm = with_norm.where(
        "vec_id IS NOT NULL AND norm > 0 AND norm < double('inf')"
    )
    return (
        with_norm.groupBy("vec_id")
        .agg(expr("min(struct(embedding, norm)) AS least"))
        .select("vec_id", "least.*")
    )


def _project_vectors(vectors: pa.StructArray, matrix: np.ndarray) -> np.ndarray:
    return VectorBatch.of(
        pa.RecordBatch.from_struct_array(vectors), len(matrix)
    ).projected(matrix)


def _fit_tree(rows: DataFrame, n_rows: int, matrix: np.ndarray, depth: int) -> KdTree:
    @arrow_udf("binary")
    def project_to_binary(vectors: pa.Array) -> pa.Array:
        return matrix_to_binary(_project_vectors(vectors, matrix))

    n_samples = SAMPLES_PER_CELL << depth
    sample_key = xxhash64("vec_id") / 2.0**64 + 0.5
    oversampled = rows.where(sample_key * n_rows <= 2 * n_samples)
    points = oversampled.select(
        sample_key.alias("draw"), project_to_binary(struct("embedding", "norm"))
    )
    sample = points.orderBy("draw").limit(n_samples).toArrow()[1].combine_chunks()
    return KdTree(
        (
            matrix_from_binary(sample, float)
            if len(sample)
            else np.zeros((0, N_PROJECTIONS))
        ),
        depth,
    )


def _probe_shards(
    index: VectorIndex, probes: DataFrame, searcher: ShardSearcher
) -> DataFrame:
    # Searching is CPU-heavy relative to its input size, so set the task count instead of leaving it to AQE.
    n_tasks = int(
        np.clip(index.cells.shard_bounds[-1], 1, get_parallelism(probes.sparkSession))
    )
    partitioned = index.rows.unionByName(
        probes, allowMissingColumns=True
    ).repartitionById(n_tasks, "shard")
    results = partitioned.sortWithinPartitions("shard", "floor", "vec_id").mapInArrow(
        searcher.search_shards, _RESULT_SCHEMA
    )
    return results.selectExpr("query_id", "inline(arrays_zip(vec_id, score))")


def _split_by_shard_and_role(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        boundaries = (
            np.flatnonzero(np.diff(batch["shard"]) | np.diff(batch["floor"].is_valid()))
            + 1
        )
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _get_shard_and_role(piece: pa.RecordBatch) -> tuple[int, bool]:
    return piece["shard"][0].as_py(), piece["floor"][0].is_valid


def _select_top_k(results: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(results, ["-score", "vec_id"], k, by=["query_id"])
    return ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")
