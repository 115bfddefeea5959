"""Test that labelling checkpoint compaction merges chunks and keeps each row exactly once across crashes and restarts."""

from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from acuity.sources import files
from acuity.sources.checkpoint import Checkpoint, ChunkName, get_active_chunks
from acuity.sources.tables import LABELED_TYPES
from tests.support import collect_sorted_rows


@pytest.fixture
def begin(spark, tmp_path):
    """Return a factory that starts a run, by default compacting every two chunks with no retention period."""
    defaults = {"fold_width": 2, "retention_seconds": 0}
    return lambda **options: replace(
        Checkpoint.open(spark, str(tmp_path)), **defaults | options
    )


def commit_each(checkpoint, texts, metadata=None):
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in LABELED_TYPES.items()
        if name != "medical_abstract"
    ]
    for text in texts:
        df = checkpoint.spark.range(0, 1, 1, 1).selectExpr(
            f"'{text}' AS medical_abstract", *null_exprs
        )
        assert checkpoint.commit(df, metadata) == 1


def format_texts_and_runs(df):
    return " ".join(
        f"{text}{run_no}"
        for text, run_no in sorted(
            collect_sorted_rows(df.select("medical_abstract", "run_no"))
        )
    )


@given(
    st.integers(1, 200), st.integers(2, 5), st.sampled_from([0, 99_900]), st.randoms()
)
def test_each_commit_is_read_once_regardless_of_completed_compactions(
    n_commits, width, offset, rng
):
    spans = [
        (last, width**power)
        for last in range(1, n_commits + 1)
        for power in range(4)
        if not last % width**power
    ]
    names = [
        str(ChunkName(1, 1, offset + last, span))
        for last, span in spans
        if span == 1 or rng.random() < 0.7
    ]
    chunks = get_active_chunks(map(ChunkName.parse, sorted(names)))
    commits_read = [
        chunk.chunk_no - offset - i
        for chunk in chunks
        for i in reversed(range(chunk.n_commits))
    ]
    assert commits_read == list(range(1, n_commits + 1))


def test_compaction_merges_chunks_without_modifying_earlier_runs(
    spark, tmp_path, begin
):
    commit_each(begin(), "abcde")
    first_run_chunks = files.children(spark, str(tmp_path))
    assert first_run_chunks == [
        "chunk-00001-00001-00004-00004",
        "chunk-00001-00001-00005",
    ]
    commit_each(begin(), "fg", {"max_length": 256})
    assert files.children(spark, str(tmp_path)) == [
        *first_run_chunks,
        "chunk-00001-00002-00002-00002",
    ]
    assert format_texts_and_runs(begin().read()) == "a1 b1 c1 d1 e1 f2 g2"
    assert begin().newest_stamp() == {"max_length": 256}


def test_read_started_before_compaction_succeeds(begin):
    checkpoint = begin(retention_seconds=3600)
    commit_each(checkpoint, "a")
    snapshot_df = checkpoint.read()
    commit_each(checkpoint, "b")
    assert (
        format_texts_and_runs(snapshot_df),
        format_texts_and_runs(checkpoint.read()),
        len(checkpoint.chunks()),
    ) == ("a1", "a1 b1", 1)


def test_compaction_skips_large_chunks(begin):
    commit_each(begin(max_fold_rows=1), "ab")
    assert len(begin().chunks()) == 2


def test_crash_during_compaction_loses_no_rows(begin, monkeypatch):
    original_commit = files.commit

    def fail_compaction_commit(spark, chunk_dir):
        if ChunkName.parse(chunk_dir.rpartition("/")[2]).n_commits > 1:
            raise OSError("the storage went away")
        original_commit(spark, chunk_dir)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(files, "commit", fail_compaction_commit)
        commit_each(begin(), "ab")
    commit_each(begin(), "c")
    assert format_texts_and_runs(begin().read()) == "a1 b1 c2"
