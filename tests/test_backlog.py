"""Tests for the labelling backlog: exact chunk sizes, a storage layout independent of them, and a single text shuffle."""

from pathlib import Path

import pytest

from acuity.models.teacher import build_lexicon_teacher
from acuity.operators.corpus import consolidate
from acuity.plans.backlog import ROWS_PER_PAGE, Backlog
from acuity.plans.labeling import LabelingFolder, run_labeling
from tests.support import make_df, work_done


def pending(spark, n_texts, n_partitions):
    return spark.range(n_texts, numPartitions=n_partitions).selectExpr(
        "id", "unhex(sha2(string(id), 256)) AS text_key"
    )


def test_take_returns_exact_chunk_sizes_and_each_row_once_with_skewed_partitions(
    spark, tmp_path
):
    texts = pending(spark, 1000, 10).where("id % 100 >= id div 100 * 12")
    backlog = Backlog(texts, 1, f"{tmp_path}/texts")
    collected_ids = []
    for n_requested in (1, 2, 7, 200, 150, 1, 10**9):
        n_remaining = backlog.n_texts
        chunk = [row.id for row in backlog.take(n_requested).collect()]
        assert (
            len(chunk) == min(n_requested, n_remaining) == n_remaining - backlog.n_texts
        )
        collected_ids += chunk
    assert sorted(collected_ids) == sorted(row.id for row in texts.collect())
    assert len(list(Path(tmp_path, "texts").glob("stripe=*"))) == 3


def test_take_skips_earlier_rows_and_uses_all_cores_without_shuffle(spark, tmp_path):
    backlog = Backlog(pending(spark, 80_000, 8), 1, f"{tmp_path}/texts")
    backlog.take(50_300)
    with work_done(spark) as metrics:
        partition_ids = [
            row[0]
            for row in backlog.take(100).selectExpr("spark_partition_id()").collect()
        ]
    assert (len(partition_ids), len(set(partition_ids)), metrics["bytes_shuffled"]) == (
        100,
        4,
        0,
    )
    assert metrics["rows_read"] <= 4 * 2 * ROWS_PER_PAGE


def test_seed_determines_row_order(spark, tmp_path):
    first_chunks = [
        {
            row.id
            for row in Backlog(pending(spark, 1000, 2), seed, f"{tmp_path}/{run}")
            .take(50)
            .collect()
        }
        for run, seed in enumerate((1, 1, 2))
    ]
    assert (
        first_chunks[0] == first_chunks[1]
        and len(first_chunks[0] & first_chunks[2]) < 15
    )


@pytest.mark.parametrize("checkpoint_every", [None, 250])
def test_run_labeling_shuffles_texts_only_for_consolidation(
    spark, tmp_path, checkpoint_every
):
    text_expr = "concat_ws(' ', transform(sequence(1, 40), i -> md5(string(100 * id + i)))) AS medical_abstract"
    raw_df = spark.range(600).selectExpr(
        "'train' AS source_file", "1L AS condition_label", text_expr
    )
    corpus = raw_df, make_df(spark, "condition_names", [(1, "one")])
    with work_done(spark) as consolidation_metrics:
        consolidate(*corpus).write.format("noop").mode("append").save()
    with work_done(spark) as labeling_metrics:
        run_labeling(
            *corpus,
            build_lexicon_teacher({}),
            LabelingFolder(str(tmp_path)),
            checkpoint_every=checkpoint_every,
        )
    assert (
        labeling_metrics["bytes_shuffled"]
        < 1.05 * consolidation_metrics["bytes_shuffled"]
    )
