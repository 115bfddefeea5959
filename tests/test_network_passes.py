"""Tests for the per-epoch costs of network training: shard reads, floating-point arithmetic and result merging."""

import numpy as np
import pytest

from acuity.functions import vectors
from acuity.functions.terms import SparseRows
from acuity.levels import LEVELS
from acuity.models import network
from acuity.operators.features import learn_vocabulary
from acuity.settings import FeatureSettings, NetworkSettings
from tests.support import make_df

CLASS_COUNTS = dict.fromkeys(LEVELS, 30)


@pytest.fixture(scope="module")
def train(spark):
    rows = [(i, f"word{i % 3} ward{i % 5}", LEVELS[i % 3]) for i in range(90)]
    return make_df(
        spark, "row_id bigint, medical_abstract string, triage_level string", rows
    )


@pytest.fixture(scope="module")
def vocabulary(train):
    return learn_vocabulary(train, 90, (), FeatureSettings())


def test_shards_store_features_as_packed_binary(train, vocabulary):
    shards_df = network._build_shards(train, CLASS_COUNTS, vocabulary, 2, seed=0)
    assert dict(shards_df.dtypes)["features"] == "binary"
    assert [len(row.features) for row in shards_df.collect()] == [3 * 5] * 90


@pytest.mark.parametrize("width", [3, 256, 257, 65_536, 65_537])
def test_packed_vectors_round_trip(width):
    sparse_rows = SparseRows(
        3, np.array([0, 0, 2]), np.array([0, width - 1, 1]), np.array([0.5, 0.25, 1.0])
    )
    expected = [([0, width - 1], [0.5, 0.25]), ([], []), ([1], [1.0])]
    packed = vectors.to_packed(sparse_rows, width)
    for row_slice in (slice(0, 3), slice(1, 3), slice(1, 2), slice(0, 0)):
        assert [
            tuple(row.values())
            for row in vectors.unpack_vectors(packed[row_slice], width).to_pylist()
        ] == expected[row_slice]


def test_unused_term_weights_are_flushed_to_zero_before_underflow(train, vocabulary):
    single_term_df = train.selectExpr(
        "row_id", "'word0' AS medical_abstract", "triage_level"
    )
    replicated_df = single_term_df.selectExpr(
        "explode(sequence(20 * row_id, 20 * row_id + 19)) AS row_id",
        "* EXCEPT (row_id)",
    )
    settings = NetworkSettings(
        batch_size=1, min_shards=1, max_passes=1, early_stopping=False
    )
    weights = abs(
        network.fit_network(
            replicated_df, dict.fromkeys(LEVELS, 600), vocabulary, settings
        )
        .model.layers[0]
        .weights
    )
    assert (weights == 0).any() and not ((0 < weights) & (weights < 1e-12)).any()


@pytest.mark.parametrize(
    ("n_shards", "fan_in"), [(1, 2), (6, 6), (64, 64), (65, 9), (400, 20), (8000, 20)]
)
def test_merge_tree_fan_in_is_balanced_across_levels(n_shards, fan_in):
    assert network._compute_fan_in(n_shards, 1024**2) == fan_in
