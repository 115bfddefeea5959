"""Tests for the teacher interface, urgency thresholds, and the labeling job's trial runs, checkpointing and resume."""

import math
import re
from itertools import accumulate

import pytest
from pyspark.errors import AnalysisException

from acuity.errors import DataError
from acuity.functions.scores import urgency_level
from acuity.levels import ATTENTION, NORMAL, URGENT
from acuity.models.teacher import Teacher, build_lexicon_teacher
from acuity.operators.labeling import label_texts, with_token_stats
from acuity.plans.labeling import LabelingFolder, run_labeling, run_relabeling
from acuity.plans.splitting import resolve_labeled_input, run_split
from acuity.queries import labeling as queries
from acuity.settings import LabelingSettings
from acuity.sources.checkpoint import Checkpoint
from tests.awkward_rows import ROWS
from tests.support import (
    TeacherSpy,
    assert_tables_equal,
    make_df,
    records,
    collect_sorted_rows,
    run_sql,
    snapshot_mtimes,
)

TEXTS = sorted(
    f"case {i} is {('severe', 'mild', 'unclear')[i % 3]}" for i in range(120)
)
PENDING_ROWS_SQL = f"FROM ({queries.LABEL_CORPUS_SQL}) SEMI JOIN ({queries.PENDING_TEXTS_SQL}) USING (medical_abstract)"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with a whitespace-padded duplicate of each text, plus two rows with invalid labels."""
    rows = [
        (0, source, 1, pad + text)
        for text in TEXTS
        for source, pad in (("train", ""), ("test", " "))
    ]
    raw_df = make_df(
        spark,
        "raw_abstracts",
        [*rows, (1, "train", None, "no label"), (2, "test", 9, "unlisted")],
    )
    return raw_df, make_df(spark, "condition_names", [(1, "one")])


@pytest.fixture
def folder(tmp_path):
    return LabelingFolder(f"{tmp_path}/labeling")


def collect_sorted_texts(df):
    return sorted(row.medical_abstract for row in df.collect())


@pytest.mark.parametrize(
    ("threshold", "urgent", "nonurgent", "level"),
    [
        (0.7, 0.7, 0.3, URGENT),
        (0.7, 0.3, 0.7, NORMAL),
        (0.7, 0.69, 0.31, ATTENTION),
        (0.7, 0.31, 0.69, ATTENTION),
        (0.7, float("nan"), None, ATTENTION),
        (0.8, 0.75, 0.25, ATTENTION),
        (0.8, 0.85, 0.15, URGENT),
        (1, 0.0, 1.0, NORMAL),
    ],
)
def test_urgency_level_applies_threshold(spark, threshold, urgent, nonurgent, level):
    scores_df = make_df(spark, "urgent double, nonurgent double", [(urgent, nonurgent)])
    assert (
        scores_df.select(urgency_level("urgent", "nonurgent", threshold)).first()[0]
        == level
    )


def test_teacher_loads_once_per_task_and_scores_in_batches(spark, tmp_path):
    spy = TeacherSpy(tmp_path / "spy")
    texts_df = spark.range(2400, numPartitions=2).selectExpr(
        "concat('text ', id) AS medical_abstract"
    )
    assert len(label_texts(texts_df, spy.teacher, LabelingSettings()).collect()) == 2400
    assert (spy.n_loads(), max(map(len, spy.batches())), len(spy.texts())) == (
        2,
        32,
        2400,
    )


def test_custom_tokenizer_overrides_word_tokenizer(spark):
    texts_df = make_df(spark, "medical_abstract string", [("abcd",), ("abcde",)])
    stats_df = with_token_stats(
        texts_df, 4, lambda: lambda batch: [len(text) for text in batch]
    )
    assert collect_sorted_rows(stats_df) == [("abcd", 4, False), ("abcde", 5, True)]


def test_labeling_fails_on_unexpected_teacher_classes(corpus, folder):
    invalid_teacher = Teacher(
        "stranger",
        lambda _: lambda batch: [[{"label": "POSITIVE", "score": 1.0}] for _ in batch],
    )
    with pytest.raises(Exception, match="did not score both classes"):
        run_labeling(*corpus, invalid_teacher, folder)


def test_labeling_scores_each_text_once_and_quarantines_invalid_rows(
    spark, corpus, folder, tmp_path
):
    spy = TeacherSpy(tmp_path / "spy")
    report = run_labeling(
        *corpus, spy.teacher, folder, resume=True, checkpoint_every=60
    )
    assert (
        spy.texts() == collect_sorted_texts(spark.read.parquet(folder.final)) == TEXTS
    )
    assert (report.n_scored, report.truncated_share) == (120, 0)
    assert report.rows_per_level == {NORMAL: 40, ATTENTION: 40, URGENT: 40}
    assert len(Checkpoint.open(spark, folder.checkpoint).chunks()) == 2
    quarantined_df = spark.read.parquet(folder.quarantine).select(
        "medical_abstract", "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [
        ("no label", "null_label"),
        ("unlisted", "unlisted_label"),
    ]

    rerun_report = run_labeling(
        *corpus, spy.teacher, folder, resume=True, checkpoint_every=60
    )
    assert (rerun_report.n_done, rerun_report.n_scored, spy.texts()) == (120, 0, TEXTS)


def test_checkpointed_rows_are_discarded_on_settings_change_or_fresh_run(
    spark, corpus, folder, tmp_path
):
    teacher = TeacherSpy(tmp_path / "spy").teacher
    run_labeling(*corpus, teacher, folder)
    report = run_labeling(
        *corpus, teacher, folder, LabelingSettings(threshold=0.8), resume=True
    )
    assert (report.n_done, report.n_scored, report.rows_per_level[ATTENTION]) == (
        120,
        120,
        120,
    )
    assert run_labeling(*corpus, teacher, folder).n_scored == 120
    assert Checkpoint.open(spark, folder.checkpoint).read().count() == 120


def test_crash_loses_only_uncommitted_chunk(spark, corpus, folder, tmp_path):
    initial_spy = TeacherSpy(tmp_path / "first")
    partial_report = run_labeling(
        *corpus, initial_spy.teacher, folder, checkpoint_every=10, budget_seconds=0
    )
    assert (
        partial_report.n_done
        == len(initial_spy.texts())
        == 120 - partial_report.n_remaining
        == 10
    )
    assert partial_report.output is None
    assert (
        collect_sorted_texts(resolve_labeled_input(spark, folder=folder))
        == initial_spy.texts()
    )

    pending = sorted({*TEXTS} - {*initial_spy.texts()})
    with pytest.raises(Exception, match="broke down"):
        run_labeling(
            *corpus,
            TeacherSpy(tmp_path / "broken", fail_on=pending[0]).teacher,
            folder,
            resume=True,
        )
    checkpoint = Checkpoint.open(spark, folder.checkpoint)
    checkpoint.read().write.parquet(f"{folder.checkpoint}/{checkpoint.next_chunk}")

    resumed_spy = TeacherSpy(tmp_path / "last")
    run_labeling(*corpus, resumed_spy.teacher, folder, resume=True)
    assert resumed_spy.texts() == pending
    assert collect_sorted_texts(resolve_labeled_input(spark, folder=folder)) == TEXTS


def test_crash_with_default_options_preserves_committed_chunks(spark, corpus, folder):
    raw_df = spark.range(5000).selectExpr(
        "'train' AS source_file", "1L AS condition_label", "hex(id) AS medical_abstract"
    )

    def fail_on_commit(progress):
        raise RuntimeError(progress.n_done)

    with pytest.raises(RuntimeError) as exc_info:
        run_labeling(
            raw_df,
            corpus[1],
            build_lexicon_teacher({}),
            folder,
            on_commit=fail_on_commit,
        )
    resumed_report = run_labeling(
        raw_df, corpus[1], build_lexicon_teacher({}), folder, resume=True
    )
    assert (
        resumed_report.n_done == 5000
        and 0 < resumed_report.n_scored == 5000 - exc_info.value.args[0] < 5000
    )


def test_split_of_incomplete_run_uses_only_rows_with_latest_settings(
    spark, corpus, folder, tmp_path
):
    teacher = TeacherSpy(tmp_path / "spy").teacher
    stop_options = {"checkpoint_every": 90, "budget_seconds": 0}
    run_labeling(
        *corpus, teacher, folder, LabelingSettings(threshold=0.9), **stop_options
    )
    run_labeling(
        *corpus,
        teacher,
        folder,
        LabelingSettings(threshold=0.7),
        resume=True,
        **stop_options,
    )
    rows = records(
        run_split(
            resolve_labeled_input(spark, folder=folder), f"{tmp_path}/splits"
        ).rows
    )
    assert len(rows) == 90 and {row["pseudolabel_threshold"] for row in rows} == {0.7}
    assert {row["triage_level"] for row in rows} == {NORMAL, ATTENTION, URGENT}


def test_progress_log_reports_commit_counts_throughput_and_eta(
    spark, tables, empty_tables
):
    n_pending = len(run_sql(tables, queries.PENDING_TEXTS_SQL))
    n_total = len(run_sql(tables, queries.LABEL_CORPUS_RESUME_SQL))
    interval = math.ceil(n_pending / 160) * 32
    commits = records(queries.labeling_progress(spark, tables))
    assert [(row["commit_no"], row["n_new"]) for row in commits] == [
        (commit_no, min(interval, n_pending - offset))
        for commit_no, offset in enumerate(range(0, n_pending, interval), 1)
    ]
    for row, n_scored in zip(commits, accumulate(row["n_new"] for row in commits)):
        assert (row["n_done"], row["n_total"]) == (
            n_total - n_pending + n_scored,
            n_total,
        )
        assert row["texts_per_second"] * row["elapsed_s"] == pytest.approx(n_scored)
        assert row["texts_per_second"] * row["minutes_left"] * 60 == pytest.approx(
            n_pending - n_scored
        )
    assert not records(queries.labeling_progress(spark, empty_tables))


def test_trial_run_respects_limit_and_leaves_main_outputs_unchanged(
    spark, corpus, folder, tmp_path
):
    raw_df, conditions_df = corpus
    run_labeling(
        raw_df.where("medical_abstract LIKE '%mild'"),
        conditions_df,
        TeacherSpy(tmp_path / "a").teacher,
        folder,
    )
    mtimes_before = snapshot_mtimes(folder.root)
    spy = TeacherSpy(tmp_path / "spy")
    report = run_labeling(
        raw_df, conditions_df, spy.teacher, folder, resume=True, limit=7
    )
    assert (report.n_done, report.n_scored, len(spy.texts())) == (47, 7, 7)
    assert not any(text.endswith("mild") for text in spy.texts())
    assert snapshot_mtimes(folder.root) == mtimes_before | snapshot_mtimes(folder.trial)


@pytest.mark.parametrize(
    "options", [{"checkpoint_every": 0}, {"limit": 0}, {"budget_seconds": -1}]
)
def test_rejects_invalid_run_options(corpus, folder, tmp_path, options):
    with pytest.raises(ValueError):
        run_labeling(*corpus, TeacherSpy(tmp_path / "spy").teacher, folder, **options)


def test_relabeling_validates_input_and_never_overwrites(
    spark, awkward_tables, tmp_path
):
    scored_df = spark.read.parquet(f"{awkward_tables}/labeled_abstracts.parquet")
    with pytest.raises(DataError, match="confidence"):
        run_relabeling(scored_df.drop("confidence"), 0.8, f"{tmp_path}/new")
    with pytest.raises(ValueError, match="threshold"):
        run_relabeling(scored_df, 0.5, f"{tmp_path}/new")
    relabeled_df = run_relabeling(scored_df, 0.8, f"{tmp_path}/new")
    assert relabeled_df.columns == [*scored_df.columns, "stored_level", "changed"]
    assert collect_sorted_rows(
        relabeled_df.select("pseudolabel_threshold").distinct()
    ) == [(0.8,)]
    with pytest.raises(AnalysisException, match="already exists"):
        run_relabeling(relabeled_df, 0.9, f"{tmp_path}/new")


def test_pilot_scores_60_distinct_texts_with_pilot_max_length(spark, small_tables):
    pilot_rows = records(queries.teacher_pilot(spark, small_tables))
    token_counts = {
        text: n
        for text, n, _ in collect_sorted_rows(
            run_sql(small_tables, queries.TOKEN_STATS_SQL)
        )
    }
    scores = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            run_sql(small_tables, queries.TEACHER_SCORES_SQL)
        )
    }
    assert sorted(row["row_no"] for row in pilot_rows) == list(range(60))
    assert len({row["medical_abstract"] for row in pilot_rows}) == 60
    for row in pilot_rows:
        assert (row["n_tokens"], row["was_truncated"]) == (
            token_counts[row["medical_abstract"]],
            row["n_tokens"] > 256,
        )
        assert (
            row["was_truncated"]
            or row["urgent_score"] == scores[row["medical_abstract"], "LABEL_1"]
        )


def test_pilot_scores_entire_small_corpus_truncated_to_256_tokens(
    spark, awkward_tables
):
    cue_weights = {word: weight for word, _, weight in ROWS["lexicon"]}
    expected = {}
    for text in {
        row[-1].strip() for row in ROWS["raw_abstracts"] if row[-1] is not None
    }:
        weight_sum = sum(
            cue_weights.get(token, 0)
            for token in re.findall(r"\w\w+", text.lower())[:254]
        )
        expected[text] = (abs(weight_sum) + weight_sum + 20) / (
            2 * abs(weight_sum) + 40
        )
    pilot_df = queries.teacher_pilot(spark, awkward_tables)
    assert sorted(
        pilot_df.select("medical_abstract", "urgent_score").collect()
    ) == sorted(expected.items())


def test_trial_labels_all_pending_texts_when_below_limit(spark, awkward_tables):
    assert_tables_equal(
        queries.label_corpus_trial(spark, awkward_tables).drop("row_no"),
        run_sql(awkward_tables, PENDING_ROWS_SQL),
    )


def test_trial_query_matches_full_job_on_100_pending_texts(spark, tables):
    trial_rows = records(queries.label_corpus_trial(spark, tables))
    pending_by_text = {
        row["medical_abstract"]: row
        for row in records(run_sql(tables, PENDING_ROWS_SQL))
    }
    assert sorted(row.pop("row_no") for row in trial_rows) == list(range(100))
    assert all(
        row == pending_by_text.pop(row["medical_abstract"]) for row in trial_rows
    )


def test_time_budgeted_labeling_produces_full_table_in_two_runs(spark, small_tables):
    labeled = queries.label_corpus_time_budget(spark, small_tables).toArrow()
    assert set(labeled["run_no"].to_pylist()) == {1, 2}
    assert_tables_equal(
        labeled.drop_columns("run_no"), run_sql(small_tables, queries.LABEL_CORPUS_SQL)
    )
