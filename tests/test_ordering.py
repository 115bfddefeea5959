"""Tests for ranking, exact percentiles, approximate aggregates and seeded sampling."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from acuity.operators import profiling, sampling
from acuity.operators.ordering import with_cumulative_weight, sampled_ranges
from acuity.operators.statistics import describe, histograms
from acuity.queries import corpus, datasets, labeling, monitoring
from tests.support import make_df, records, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def skewed():
    """Generate rows skewed towards one hot key. A third share one value and the rest are tightly clustered."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot"] * 8 + ["cold", None]),
            0.5 if i % 3 == 0 else 1 - rng.random() * 1e-9,
            i,
        )
        for i in range(6000)
    ]


def test_ranges_stay_small_under_skew_and_ranks_are_exact(spark, skewed):
    df = make_df(spark, "kind string, value double, id int", skewed)
    ranges = sampled_ranges(df, ["kind", "value", "id"])
    assert (
        max(size for _, size in df.groupBy(ranges).count().collect()) < len(skewed) / 20
    )

    expected, group_counts = {}, defaultdict(int)
    for kind, _, row_id in sorted(skewed, key=lambda row: row[1:]):
        expected[row_id] = group_counts[kind]
        group_counts[kind] += 1
    assert (
        dict(
            with_cumulative_weight(df, ["kind"], ["value", "id"], ranges)
            .select("id", "before")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("interpolate", "method"), [(True, "linear"), (False, "lower")]
)
def test_percentiles_match_numpy(spark, skewed, interpolate, method):
    percentiles = {"p0": 0, "p25": 0.25, "p50": 0.5, "p95": 0.95, "p100": 1}
    df = make_df(
        spark,
        "kind string, value double, id int",
        [*skewed, ("single", -3.0, 0), ("none", math.nan, 0)],
    )
    actual = {
        row["kind"]: row
        for row in records(
            describe(df, ["kind"], "value", percentiles, "1L", interpolate)
        )
    }
    assert actual.keys() == {"hot", "cold", "single", None}
    assert (actual["single"]["p50"], actual["single"]["std_value"]) == (-3.0, None)
    for kind in ("hot", "cold", None):
        values = [value for row_kind, value, _ in skewed if row_kind == kind]
        assert actual[kind]["std_value"] == pytest.approx(np.std(values, ddof=1))
        for name, p in percentiles.items():
            assert actual[kind][name] == pytest.approx(
                np.quantile(values, p, method=method), rel=1e-15, abs=0
            )


def test_constant_column_histogram_spans_unit_range(spark):
    df = make_df(spark, "same double, absent double", [(2.0, None), (2.0, math.nan)])
    assert collect_sorted_rows(histograms(df, {"same": 2, "absent": 2})) == [
        ("same", 0, 1.5, 2.0, 0),
        ("same", 1, 2.0, 2.5, 2),
    ]


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    df = spark.range(3000)
    baseline = collect_sorted_rows(sampling.shuffle(df, "id", 42))
    assert sorted(row_no for _, row_no in baseline) == list(range(3000))
    assert (
        collect_sorted_rows(sampling.shuffle(df.repartition(7), "id", 42)) == baseline
    )
    assert collect_sorted_rows(sampling.shuffle(df, "id", 43)) != baseline
    for size in (10, sampling.MAX_TOP_K + 1, 5000):
        assert collect_sorted_rows(sampling.sample(df, "id", size, 42)) == [
            row for row in baseline if row[1] < size
        ]


def test_shuffled_corpus_is_uncorrelated_with_lexical_order_and_length(spark, tables):
    positions = dict(collect_sorted_rows(labeling.seeded_shuffle(spark, tables)))
    assert positions.keys() == set(
        run_sql(tables, labeling.TOKEN_STATS_SQL)["medical_abstract"].to_pylist()
    )
    assert sorted(positions.values()) == list(range(len(positions)))
    for key in (str, len):
        order = [positions[text] for text in sorted(positions, key=key)]
        assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.15


@pytest.mark.parametrize("data", ["tables", "awkward_tables"])
def test_evaluation_splits_are_sampled_independently(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sampled_rows = records(datasets.seeded_sample(spark, data_dir))
    source_rows = records(run_sql(data_dir, "FROM split_abstracts"))
    assert {row["split"] for row in sampled_rows} == {"validation", "test"}
    assert len({row["row_id"] for row in sampled_rows}) == len(sampled_rows)
    for split in ("validation", "test"):
        size = min(200, sum(row["split"] == split for row in source_rows))
        assert sorted(
            row.pop("row_no") for row in sampled_rows if row["split"] == split
        ) == list(range(size))
    assert all(row in source_rows for row in sampled_rows)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    raw_df = spark.range(90_000).selectExpr(
        "if(id < 60000, 'train', 'test') AS source_file", "id % 70000 AS n"
    )
    raw_df = raw_df.selectExpr("source_file", "concat(' text ', n) AS medical_abstract")
    estimates = {
        name: estimate
        for name, _, estimate in profiling.estimate_distinct_texts(raw_df).collect()
    }
    assert estimates == pytest.approx(
        {"train": 60_000, "test": 30_000, "all": 70_000}, rel=0.05
    )
    duplicated_estimates_df = profiling.estimate_distinct_texts(
        raw_df.union(raw_df).repartition(3)
    )
    assert {
        name: estimate for name, _, estimate in duplicated_estimates_df.collect()
    } == estimates


@pytest.mark.parametrize("data", ["awkward_tables", "empty_tables"])
def test_approx_distinct_counts_are_exact_at_low_cardinality(request, spark, data):
    data_dir = request.getfixturevalue(data)
    raw_rows = records(
        run_sql(data_dir, "FROM raw_abstracts WHERE medical_abstract IS NOT NULL")
    )
    expected = []
    for name in ("all", "test", "train"):
        texts = [
            row["medical_abstract"].strip()
            for row in raw_rows
            if name in ("all", row["source_file"])
        ]
        expected.append((name, len(texts), len(set(texts))))
    assert (
        collect_sorted_rows(corpus.approx_distinct_texts(spark, data_dir)) == expected
    )


def is_within_rank_error(estimate, values, p, tolerance):
    values, n = sorted(values), len(values)
    return (
        values[max(math.floor((p - tolerance) * n), 1) - 1]
        <= estimate
        <= values[min(math.ceil((p + tolerance) * n), n) - 1]
    )


@pytest.mark.parametrize("data", ["tables", "awkward_tables"])
def test_approx_length_percentiles_are_within_rank_error(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact_lengths = records(
        run_sql(
            data_dir,
            f"FROM ({corpus.TEXT_LENGTHS_SQL}) JOIN raw_abstracts USING (row_id)",
        )
    )
    actual = records(corpus.approx_length_percentiles(spark, data_dir))
    assert len(actual) == 4
    for row in actual:
        values = [
            record[row["measure"]]
            for record in exact_lengths
            if record["source_file"] == row["source_file"]
        ]
        assert (row["n_rows"], row["min_value"], row["max_value"]) == (
            len(values),
            min(values),
            max(values),
        )
        assert all(
            is_within_rank_error(row[f"p{p:02d}"], values, p / 100, 0.005)
            for p in (5, 50, 95, 99)
        )


@pytest.mark.parametrize("data", ["tables", "awkward_tables"])
def test_approx_latency_percentiles_are_within_rank_error(request, spark, data):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    for row in records(
        run_sql(
            data_dir,
            "FROM request_log WHERE endpoint <> '/metrics' AND duration_s IS NOT NULL",
        )
    ):
        if not math.isnan(row["duration_s"]):
            hour = row["ts"].replace(minute=0, second=0, microsecond=0)
            groups[hour, row["endpoint"]].append(1000 * row["duration_s"])
    actual = records(monitoring.approx_latency_percentiles(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row["hour_start"], row["endpoint"]]
        assert (row["n_requests"], row["mean_ms"]) == (
            len(values),
            pytest.approx(np.mean(values)),
        )
        assert is_within_rank_error(
            row["p50_ms"], values, 0.5, 0.01
        ) and is_within_rank_error(row["p95_ms"], values, 0.95, 0.01)
