"""Test fold assignment, the term count cache shared across fits, and the cross-validation job."""

import json
from collections import Counter

import numpy as np
import pytest

from acuity.errors import DataError
from acuity.levels import LEVELS, PROBABILITY_COLUMNS, URGENT
from acuity.models.network import fit_network, with_unique_key
from acuity.operators import features
from acuity.operators.folds import assign_folds, require_disjoint_folds
from acuity.operators.term_cache import cached_terms
from acuity.plans.cross_validation import run_cross_validation
from acuity.queries.common import read_split, stop_words
from acuity.settings import FeatureSettings, NetworkSettings, Settings
from tests.plain_model import reference_predictions
from tests.support import make_df, records, collect_sorted_rows

MEGABYTE = 1024**2


def test_folds_are_stratified_and_independent_of_row_order(spark):
    rows = [(i, "train", f"text {i}", LEVELS[i % 7 % 3]) for i in range(103)]
    rows += [(1000 + i, "train", f"text {i % 2}", LEVELS[2]) for i in range(500)]
    assigned, reordered, reseeded = (
        collect_sorted_rows(
            assign_folds(
                make_df(spark, "split_abstracts", input_rows).repartition(n_partitions),
                4,
                seed,
            )
        )
        for input_rows, n_partitions, seed in (
            (rows, 1, 42),
            (rows[::-1], 5, 42),
            (rows, 1, 43),
        )
    )
    assert (
        assigned == reordered != reseeded
        and sorted(row[:4] for row in assigned) == rows
    )
    assert len({(text, fold) for _, _, text, _, fold in assigned}) == 103
    sizes = Counter(
        (level, fold) for row_id, *_, level, fold in assigned if row_id < 1000
    )
    assert all(
        np.ptp([sizes[level, fold] for fold in (1, 2, 3, 4)]) <= 1 for level in LEVELS
    )


def test_out_of_fold_predictions_match_reference_model(spark, small_tables, tmp_path):
    train_df = read_split(spark, small_tables, "train")
    stopwords = stop_words(spark, small_tables)
    settings = Settings(features=FeatureSettings(max_features=300))
    predictions_df, report = run_cross_validation(
        train_df, stopwords, str(tmp_path), 3, 7, settings
    )
    texts = dict(train_df.select("row_id", "medical_abstract").collect())
    rows = records(predictions_df)
    assert sorted(row["row_id"] for row in rows) == sorted(texts)
    recalls = []
    for fold in (1, 2, 3):
        held_out = [row for row in rows if row["fold"] == fold]
        train_examples = [
            (texts[row["row_id"]], row["triage_level"])
            for row in rows
            if row["fold"] != fold
        ]
        n_terms, expected = reference_predictions(
            train_examples, [texts[row["row_id"]] for row in held_out], stopwords, 300
        )
        assert [row["n_terms"] for row in held_out] == n_terms
        assert (
            np.abs(
                [[row[name] for name in PROBABILITY_COLUMNS] for row in held_out]
                - expected
            ).max()
            < 0.01
        )
        recalls.append(
            np.mean(
                [
                    row["predicted_level"] == URGENT
                    for row in held_out
                    if row["triage_level"] == URGENT
                ]
            )
        )
    assert [fold["urgent_recall"] for fold in report.folds] == pytest.approx(recalls)
    saved_report = json.loads((tmp_path / "cross_validation.json").read_text())
    assert saved_report["mean"]["urgent_recall"] == pytest.approx(np.mean(recalls))
    assert saved_report["deviation"]["urgent_recall"] == pytest.approx(
        np.std(recalls, ddof=1)
    )


def test_rejects_too_few_folds_single_fold_levels_and_text_leakage(spark, tmp_path):
    df = make_df(
        spark,
        "split_abstracts",
        [(i, "train", f"text {i}", LEVELS[i % 2 if i else 2]) for i in range(20)],
    )
    with pytest.raises(ValueError, match="two folds"):
        run_cross_validation(df, (), str(tmp_path), n_folds=1)
    with pytest.raises(DataError, match="without fold 1 .* levels_valid"):
        run_cross_validation(df, (), str(tmp_path), n_folds=2)
    with pytest.raises(DataError, match="more than one fold"):
        require_disjoint_folds(
            make_df(
                spark, "medical_abstract string, fold int", [("same", 1), ("same", 2)]
            )
        )


def test_shared_term_cache_matches_uncached_features_and_network_weights(
    spark, small_tables
):
    train_df = read_split(spark, small_tables, "train")
    level_counts = dict(train_df.groupBy("triage_level").count().collect())
    n_rows = sum(level_counts.values())
    settings = NetworkSettings(max_passes=1)
    small_vocab, large_vocab = features.fit_vocabularies(
        train_df, n_rows, (), FeatureSettings(), [20, 400]
    )
    assert (
        small_vocab.terms
        == features.learn_vocabulary(
            train_df, n_rows, (), FeatureSettings(max_features=20)
        ).terms
    )
    with cached_terms(
        with_unique_key(train_df), n_rows, [small_vocab, large_vocab]
    ) as cache:
        for vocabulary in (small_vocab, large_vocab):
            uncached_df = features.feature_vectors(
                with_unique_key(train_df), vocabulary
            )
            assert sorted(cache.feature_vectors(vocabulary).collect()) == sorted(
                uncached_df.collect()
            )
        cached_fit = fit_network(
            cache.feature_vectors(large_vocab),
            level_counts,
            large_vocab,
            settings,
            has_features=True,
        )
    assert (
        cached_fit.model.layers[0].weights
        == fit_network(train_df, level_counts, large_vocab, settings)
        .model.layers[0]
        .weights
    ).all()


@pytest.mark.parametrize(
    ("megabytes", "n_cores", "n_parts"),
    [(0, 8, 1), (20, 8, 1), (70, 8, 4), (900, 8, 8), (128_000, 8, 1000)],
)
def test_partition_count_scales_with_feature_bytes(megabytes, n_cores, n_parts):
    assert features.compute_num_partitions(megabytes * MEGABYTE, n_cores) == n_parts
