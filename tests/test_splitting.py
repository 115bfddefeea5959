"""Tests for split sizes, stratification and dataset validation."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acuity.errors import DataError
from acuity.levels import ATTENTION, LEVELS, NORMAL, SPLITS, URGENT
from acuity.operators.datasets import (
    check_datasets,
    validate_datasets,
    require_no_leakage,
)
from acuity.operators.splitting import (
    allocate_proportionally,
    clean_and_deduplicate,
    compute_split_quotas,
)
from acuity.plans.labeling import LabelingFolder
from acuity.plans.splitting import resolve_labeled_input, run_split
from acuity.queries import datasets as queries
from acuity.settings import SplitSettings
from tests.support import make_df, records, collect_sorted_rows, run_sql

SCHEMA = "medical_abstract string, triage_level string"


def get_split_sizes(quotas):
    return [sum(quotas[split].values()) for split in SPLITS]


def test_quotas_for_known_class_distribution():
    quotas = compute_split_quotas(
        {NORMAL: 5002, ATTENTION: 4872, URGENT: 1353}, SplitSettings()
    )
    assert get_split_sizes(quotas) == [7858, 1684, 1685]
    assert quotas["validation"] == {NORMAL: 750, ATTENTION: 731, URGENT: 203}
    assert quotas["test"] == {NORMAL: 751, ATTENTION: 731, URGENT: 203}


def test_split_fractions_are_exact_decimals():
    assert get_split_sizes(
        compute_split_quotas(dict.fromkeys(LEVELS, 100), SplitSettings(0.7, 0.1, 0.2))
    ) == [210, 30, 60]


def test_remainder_ties_are_broken_by_level_sort_order():
    assert allocate_proportionally(4, dict.fromkeys(LEVELS, 5)) == {
        NORMAL: 1,
        ATTENTION: 2,
        URGENT: 1,
    }


@settings(database=None)
@given(st.tuples(*[st.integers(10, 10**12)] * 3))
def test_quotas_cover_all_rows_and_preserve_class_distribution(level_sizes):
    counts = dict(zip(LEVELS, level_sizes))
    total = sum(level_sizes)
    quotas = compute_split_quotas(counts, SplitSettings())
    n_holdout = -(-3 * total // 10)
    assert get_split_sizes(quotas) == [
        total - n_holdout,
        n_holdout // 2,
        n_holdout - n_holdout // 2,
    ]
    for level, count in counts.items():
        assert sum(quota[level] for quota in quotas.values()) == count
        assert all(
            abs(quotas[split][level] - share * count) < 3
            for split, share in zip(SPLITS, (0.7, 0.15, 0.15))
        )


@pytest.mark.parametrize("n_urgent", [1, 3])
def test_rejects_level_with_single_row_at_either_split_stage(n_urgent):
    with pytest.raises(DataError, match=URGENT):
        compute_split_quotas(
            {NORMAL: 50, ATTENTION: 50, URGENT: n_urgent}, SplitSettings()
        )


def test_split_assigns_all_clean_rows_according_to_quotas(spark, tables):
    rows = records(queries.split_dataset(spark, tables))
    clean_rows = records(run_sql(tables, queries.CLEAN_LABELED_SQL))
    quotas = compute_split_quotas(
        Counter(row["triage_level"] for row in clean_rows), SplitSettings()
    )
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(
        tuple(row.values()) for row in clean_rows
    )
    for split, quota in quotas.items():
        split_rows = sorted(
            (row for row in rows if row["split"] == split),
            key=lambda row: row["row_no"],
        )
        assert [row["row_no"] for row in split_rows] == list(range(len(split_rows)))
        assert Counter(row["triage_level"] for row in split_rows) == quota
        head_counts = Counter(row["triage_level"] for row in split_rows[:50])
        assert all(
            abs(head_counts[level] - 50 * quota[level] / len(split_rows)) < 2
            for level in LEVELS
        )


def test_split_depends_on_seed_but_not_row_order_or_duplicates(spark, tmp_path):
    rows = [(f"texto número {i}", LEVELS[i % 7 % 3], i) for i in range(400)]

    def split(name, input_rows, seed):
        labeled_df = make_df(spark, f"{SCHEMA}, extra int", input_rows)
        return run_split(
            labeled_df, f"{tmp_path}/{name}", SplitSettings(0.6, 0.2, 0.2, seed)
        )

    baseline = split("first", rows, 1)
    assert get_split_sizes(baseline.counts) == [240, 80, 80]
    assert "extra" in baseline.rows.columns
    assert {path.name for path in tmp_path.glob("first/split=*")} == {
        f"split={name}" for name in SPLITS
    }
    assert collect_sorted_rows(
        split("reversed", rows[::-1] * 2, 1).rows
    ) == collect_sorted_rows(baseline.rows)
    assert collect_sorted_rows(split("reseeded", rows, 2).rows) != collect_sorted_rows(
        baseline.rows
    )


def test_split_rejects_missing_or_empty_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        resolve_labeled_input(spark, folder=LabelingFolder(str(tmp_path)))
    with pytest.raises(DataError, match="no rows"):
        run_split(make_df(spark, SCHEMA, [(" ", NORMAL)]), f"{tmp_path}/splits")


def test_invalid_rows_are_dropped_before_deduplication(spark):
    rows = [
        (1, "a", "Normal"),
        (3, " a", NORMAL),
        (2, "a\n", URGENT),
        (4, "A", NORMAL),
        (5, "\xa0", NORMAL),
    ]
    clean_df = clean_and_deduplicate(make_df(spark, f"row_id int, {SCHEMA}", rows))
    assert collect_sorted_rows(clean_and_deduplicate(clean_df)) == collect_sorted_rows(
        clean_df
    )
    assert collect_sorted_rows(clean_df.drop("text_key")) == [
        (2, "a", URGENT),
        (4, "A", NORMAL),
    ]


def test_deduplication_without_ids_keeps_first_csv_record_and_rejects_unordered_conflicts(
    spark, tmp_path
):
    filler = "".join(f"case {i},{(NORMAL, URGENT)[i % 2]}\n" for i in range(40))
    (tmp_path / "in.csv").mkdir()
    # b.csv sorts after a.csv but is larger, so Spark reads it first.
    for name, body in {
        "a": "pain,urgente\npain,normal\ncough,urgente\n",
        "b": f"cough,normal\n{filler}",
    }.items():
        (tmp_path / f"in.csv/{name}.csv").write_text(
            f"medical_abstract,triage_level\n{body}"
        )
    labeled_df = resolve_labeled_input(spark, f"{tmp_path}/in.csv")
    split_df = run_split(labeled_df, f"{tmp_path}/splits").rows
    assert split_df.columns == ["medical_abstract", "triage_level", "row_no", "split"]
    assert {
        row.triage_level
        for row in split_df.where("medical_abstract IN ('pain', 'cough')").collect()
    } == {URGENT}
    with pytest.raises(
        DataError, match="2 texts, such as 'cough', have conflicting levels"
    ):
        run_split(
            labeled_df.select("medical_abstract", "triage_level"), f"{tmp_path}/splits"
        )


def test_reports_first_failed_check_per_dataset(spark):
    valid_df = make_df(spark, SCHEMA, [("text", level) for level in LEVELS])
    datasets = {
        "columns_present": valid_df.drop("triage_level"),
        "not_empty": valid_df.limit(0),
        "no_nulls": make_df(spark, SCHEMA, [(None, "other"), (None, None)]),
        "levels_valid": valid_df.where(f"triage_level != '{URGENT}'"),
    }
    failures_df = check_datasets(
        {**datasets, "sound": valid_df}, for_training=[*datasets, "sound"]
    ).where("first_failure")
    assert {
        row.dataset: (row.check_name, row.n_violations) for row in failures_df.collect()
    } == {name: (name, 2 if name == "no_nulls" else 1) for name in datasets}


def test_validation_requires_all_levels_only_for_training(spark):
    datasets = {"rows": make_df(spark, SCHEMA, [("a", NORMAL), ("b", NORMAL)])}
    assert validate_datasets(datasets) == {"rows": {NORMAL: 2, ATTENTION: 0, URGENT: 0}}
    with pytest.raises(DataError, match="levels_valid"):
        validate_datasets(datasets, for_training=["rows"])


def test_leakage_check_rejects_text_shared_across_splits(spark):
    rows = [("a", "train"), ("a", "train"), ("b", "validation"), ("b", "test")]
    with pytest.raises(DataError, match="validation and test"):
        require_no_leakage(
            make_df(spark, "medical_abstract string, split string", rows)
        )
