"""Queries that build and validate the train, validation and test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acuity.levels import EVALUATION_SPLITS, SPLITS
from acuity.operators import datasets, sampling, splitting
from acuity.operators.frames import union_all
from acuity.plans.splitting import run_split
from acuity.queries import sql_parts as sql
from acuity.queries.common import read_split
from acuity.sources.scratch import create_scratch_dir
from acuity.sources.tables import read_with_inferred_schema, read_table

_DATASETS = """(
    FROM (SELECT unnest(['labeled', 'train', 'validation', 'test']) AS dataset)
    LEFT JOIN (SELECT 'labeled' AS dataset, row_id, medical_abstract, triage_level FROM labeled_abstracts
               UNION ALL SELECT split, row_id, medical_abstract, triage_level FROM split_abstracts) USING (dataset))"""


def clean_labeled(spark: SparkSession, tables: str) -> DataFrame:
    """Return the valid rows of the labeled table, deduplicated by text."""
    cleaned = splitting.clean_and_deduplicate(
        read_table(spark, tables, "labeled_abstracts")
    )
    return cleaned.selectExpr("row_id", "medical_abstract", "triage_level")


CLEAN_LABELED_SQL = f"""
SELECT row_id, text AS medical_abstract, triage_level
FROM (SELECT *, {sql.strip("medical_abstract")} AS text FROM labeled_abstracts)
WHERE text <> '' AND triage_level IN {sql.LEVELS} QUALIFY row_id = min(row_id) OVER (PARTITION BY text)"""


def split_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Run the split job to produce stratified, shuffled 70/15/15 splits with no overlapping texts."""
    result = run_split(
        read_table(spark, tables, "labeled_abstracts"),
        f"{create_scratch_dir(spark, 'split')}/splits",
    )
    return result.rows.selectExpr(
        "row_id", "medical_abstract", "triage_level", "split", "row_no"
    )


def check_training_input(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each dataset against its training or evaluation requirements and flag the first failed check."""
    labeled = read_with_inferred_schema(spark, tables, "labeled_abstracts")
    splits = datasets.group_by_split(
        read_with_inferred_schema(spark, tables, "split_abstracts")
    )
    return datasets.check_datasets(
        {"labeled": labeled, **splits}, for_training=["labeled", "train"]
    )


CHECK_TRAINING_INPUT_SQL = f"""
WITH found AS (
    SELECT dataset, [
        0, (count(row_id) = 0)::BIGINT, count(row_id) FILTER (medical_abstract IS NULL OR triage_level IS NULL),
        count(DISTINCT triage_level) FILTER (triage_level NOT IN {sql.LEVELS}) + if(
            dataset IN ('labeled', 'train'), 3 - count(DISTINCT triage_level) FILTER (triage_level IN {sql.LEVELS}), 0)
    ] AS violations
    FROM {_DATASETS} GROUP BY dataset)
SELECT dataset, check_name, n_violations, n_violations = 0 AS passed,
       n_violations > 0 AND n_violations = sum(n_violations) OVER (PARTITION BY dataset ORDER BY i) AS first_failure
FROM (SELECT dataset, unnest(['columns_present', 'not_empty', 'no_nulls', 'levels_valid']) AS check_name,
             unnest(violations) AS n_violations, unnest(range(4)) AS i FROM found)"""


def split_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute row counts and data quality metrics for the labeled table and each split."""
    labeled = read_table(spark, tables, "labeled_abstracts").selectExpr(
        "*", "'labeled' AS dataset"
    )
    splits = read_table(spark, tables, "split_abstracts").withColumnRenamed(
        "split", "dataset"
    )
    return datasets.profile_datasets(union_all([labeled, splits]), ["labeled", *SPLITS])


SPLIT_PROFILE_SQL = f"""
SELECT dataset, count(row_id) AS n_rows,
       count(row_id) FILTER (coalesce({sql.strip("medical_abstract")}, '') = '') AS n_blank_texts,
       count(row_id) - count(triage_level) AS n_null_levels, count(DISTINCT medical_abstract) AS n_distinct_texts,
       count(DISTINCT triage_level) AS n_distinct_levels,
       count(row_id) - count(DISTINCT [medical_abstract]) FILTER (row_id IS NOT NULL) AS n_repeated_texts
FROM {_DATASETS} GROUP BY dataset"""


def split_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row count and proportion of each triage level per split, to verify stratification."""
    return datasets.count_levels_by_split(read_table(spark, tables, "split_abstracts"))


SPLIT_DISTRIBUTION_SQL = f"""
SELECT *, n_train / nullif(sum(n_train) OVER (), 0) AS train_share,
       n_validation / nullif(sum(n_validation) OVER (), 0) AS validation_share,
       n_test / nullif(sum(n_test) OVER (), 0) AS test_share
FROM (SELECT triage_level, count(*) FILTER (split = 'train') AS n_train,
             count(*) FILTER (split = 'validation') AS n_validation, count(*) FILTER (split = 'test') AS n_test
      FROM (SELECT unnest({sql.LEVEL_LIST}) AS triage_level) LEFT JOIN split_abstracts USING (triage_level)
      GROUP BY ALL)"""


def split_leakage(spark: SparkSession, tables: str) -> DataFrame:
    """Count the texts shared by each pair of splits."""
    return datasets.count_split_overlap(read_table(spark, tables, "split_abstracts"))


SPLIT_LEAKAGE_SQL = """
SELECT *, n_shared = 0 AS passed
FROM (SELECT *, (SELECT count(*) FROM (SELECT medical_abstract FROM split_abstracts WHERE split = split_a
                                       INTERSECT SELECT medical_abstract FROM split_abstracts WHERE split = split_b)
                ) AS n_shared
      FROM (VALUES ('train', 'validation'), ('train', 'test'), ('validation', 'test')) pairs(split_a, split_b))"""


def seeded_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Return a deterministic sample of 200 rows from each evaluation split for latency checks."""
    eval_df = datasets.filter_splits(
        read_table(spark, tables, "split_abstracts"), EVALUATION_SPLITS
    )
    sampled = sampling.sample(eval_df, "row_id", size=200, seed=0, by=["split"])
    return sampled.selectExpr(
        "split", "row_no", "row_id", "medical_abstract", "triage_level"
    )


def balanced_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each training row a balanced class weight so that all triage levels have equal total weight."""
    train = read_split(spark, tables, "train")
    weight = datasets.balanced_class_weight(splitting.count_levels(train))
    return train.select("row_id", "triage_level", weight.alias("weight"))


BALANCED_WEIGHTS_SQL = """
SELECT row_id, triage_level,
       count(*) OVER () / (count(DISTINCT triage_level) OVER () * count(*) OVER (PARTITION BY triage_level)) AS weight
FROM split_abstracts WHERE split = 'train'"""
