import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from acuity.llm import queries
from acuity.llm.kd_tree import PointIndex
from acuity.llm.neighbours import (
    ShardSearcher,
    build_index,
    chi_square_quantile,
    measure_recall,
    search,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, records

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def collect_ranked_neighbours(result):
    neighbours_by_query = defaultdict(list)
    for row in sorted(records(result), key=lambda row: row["rank"]):
        neighbours_by_query[row["query_id"]].append((row["vec_id"], row["score"]))
        assert row["rank"] == len(neighbours_by_query[row["query_id"]])
    return neighbours_by_query


def recall(neighbours_by_query, ids, vectors, k):
    """Return recall@k against a brute-force search, after asserting that the scores are exact and sorted."""
    vectors, hits = dict(zip(ids, np.asarray(vectors, float))), 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = {
            vec_id: math.fsum(vectors[vec_id] * vectors[query_id])
            for vec_id in vectors.keys() - {query_id}
        }
        assert len(dict(neighbours)) == k and neighbours == sorted(
            neighbours, key=lambda pair: (-pair[1], pair[0])
        )
        assert all(
            score == pytest.approx(scores[vec_id], abs=1e-12)
            for vec_id, score in neighbours
        )
        hits += len(
            dict(neighbours).keys()
            & sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        )
    return hits / (k * len(neighbours_by_query))


@pytest.mark.parametrize("radius", [0, 0.3, 4, np.inf])
def test_kd_tree_yields_points_within_radius_in_distance_order(radius):
    points = np.random.default_rng(0).standard_normal((5000, 3))
    points[:1500] = points[0]
    distances = np.square(points - 1).sum(axis=1)
    indices = [
        i
        for batch in PointIndex(points).nearest_first(np.ones(3), lambda: radius)
        for i in batch
    ]
    assert sorted(indices) == np.flatnonzero(distances <= radius).tolist()
    assert (np.diff(distances[indices]) >= -1e-5).all()


def test_chi_square_quantiles_match_reference_values():
    cases = [(0.95, 16), (0.5, 2), (0.99, 6)]
    assert [round(chi_square_quantile(*case), 3) for case in cases] == [
        26.296,
        1.386,
        16.812,
    ]


def test_recall_with_unequal_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.standard_normal((1500, 24)) * rng.uniform(0.2, 3, (1500, 1))).astype(
        np.float32
    )
    vectors[::3] = 4 * np.sign(vectors[0])
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, enumerate(vectors.tolist())
    ).repartition(3)
    index = build_index(vectors_df, cell_rows=200)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    actual = collect_ranked_neighbours(search(index, queries_df, k=10))
    assert (
        len(actual) == 75
        and measure_recall(index, queries_df, k=10)
        == recall(actual, range(1500), vectors, 10)
        >= 0.9
    )
    assert [vec_id for vec_id, _ in actual[0]] == list(range(3, 33, 3))


def test_candidate_set_stays_small_with_norm_and_dimension_outliers(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((100, 32)).repeat(
        40, axis=0
    ) + 0.1 * rng.standard_normal((4000, 32))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    vectors[1] *= 10
    high_dim_rows = [(4001, [0.0] * 499_999 + [1.0])]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [*enumerate(vectors.tolist()), *high_dim_rows]
    )
    index = build_index(vectors_df, cell_rows=250)
    actual = collect_ranked_neighbours(
        search(index, vectors_df.where("vec_id % 100 = 0"), k=10)
    )
    assert len(index.matrix) == 32 and recall(actual, range(4000), vectors, 10) >= 0.9

    shard_by_id = dict(index.rows.select("vec_id", "shard").collect())
    cells = (
        np.searchsorted(
            index.cells.shard_bounds, [shard_by_id[i] for i in range(4000)], "right"
        )
        - 1
    )
    searcher = ShardSearcher(
        index.matrix, index.cells, 10, chi_square_quantile(0.95, 16)
    )
    points = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ index.matrix
    for query_id, neighbours in actual.items():
        radii = searcher.stopping_radius(neighbours[-1][1], index.cells.norms)[cells]
        assert (np.square(points - points[query_id]).sum(axis=1) <= radii).mean() < 0.03


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 5]),
        (2, [2, 5]),
        (3, [2]),
        (4, [-1, 0, 7]),
        (4, [9, 9]),
        (11, [0, 0, 3, 1]),
    ]
    invalid_rows = [
        (5, None),
        (6, [0, 0]),
        (7, [1, None]),
        (8, [math.nan, 1]),
        (9, [math.inf, 1]),
    ]
    invalid_rows += [(10, []), (None, [1, 1])]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, valid_rows + invalid_rows)
    )
    actual = collect_ranked_neighbours(
        search(build_index(vectors_df), vectors_df, k=20)
    )
    assert actual.keys() == {1, 2, 3, 4, 11} and actual[1] == [
        (2, 2.0),
        (3, 2.0),
        (11, 0.0),
        (4, -1.0),
    ]
    assert actual[4] == [(11, 21.0), (1, -1.0), (2, -2.0), (3, -2.0)]
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert not records(search(build_index(empty_df), empty_df, k=20))


def test_query_meets_recall_target(spark, tables):
    table = pq.read_table(f"{tables}/embeddings.parquet").to_pydict()
    actual = collect_ranked_neighbours(queries.nearest_neighbours(spark, tables))
    assert actual.keys() == {vec_id for vec_id in table["vec_id"] if vec_id % 20 == 0}
    assert recall(actual, table["vec_id"], table["embedding"], 20) >= 0.9
