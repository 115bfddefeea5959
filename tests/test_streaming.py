"""Test that streams match batch results regardless of batching, ordering, duplicates and restarts."""

import random
import shutil
from collections import Counter
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from acuity.errors import DataError
from acuity.functions.terms import Analyzer
from acuity.models import portable
from acuity.models.teacher import build_lexicon_teacher
from acuity.operators.corpus import find_unmatched_rows
from acuity.queries import streams as queries
from acuity.queries.common import (
    default_teacher,
    read_raw_corpus,
    stop_words,
    load_stored_model,
)
from acuity.sources.tables import read_table, replay_table, stream_files
from acuity.streaming.following import (
    STATE_STORE_CONFIG,
    await_any_and_stop_all,
    start_foreach_batch,
)
from acuity.streaming.labeling import StreamingLabeler
from acuity.streaming.live_table import SegmentedTable
from acuity.streaming.monitoring import (
    LatestMetricSamples,
    RequestRates,
    ServiceCounters,
    add_up_requests,
    compute_finalized_window_rates,
)
from acuity.streaming.serving import PredictionService
from tests.support import (
    TeacherSpy,
    make_arrow_table,
    assert_tables_equal,
    at,
    make_df,
    collect_sorted_rows,
    run_sql,
    work_done,
)


@pytest.fixture
def run_roughly(spark, awkward_tables, tmp_path, monkeypatch):
    """Stream a table to a job in three randomly ordered batches, simulating a crash and restart between them.

    Each crash occurs after the output is written but before the checkpoint commit, so Spark replays the batch.
    The second batch also compacts the first batch's segment into its own.
    """
    for module in ("live_table", "labeling"):
        monkeypatch.setattr(f"acuity.streaming.{module}.FOLD_SPANS", (1, 2))

    def run(make_job, table_name, redeliver=False):
        table = pq.read_table(f"{awkward_tables}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        order = random.Random(0).sample(range(len(table)), len(table))
        batches = [
            order[0::3],
            order[1::3],
            order[2::3] + (order[0::3] if redeliver else []),
        ]
        input_dir.mkdir()
        for batch_id, row_indices in enumerate(batches):
            for commit_file in tmp_path.glob(
                f"job/**/progress/commits/*{batch_id - 1}*"
            ):
                commit_file.unlink()
            pq.write_table(table.take(row_indices), input_dir / f"{batch_id}.parquet")
            job = make_job(f"{tmp_path}/job")
            stream_df = stream_files(spark, str(input_dir), table_name)
            if isinstance(job, PredictionService):
                job.run(stream_df)
            else:
                job.start(stream_df).awaitTermination()
        return job

    return run


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        pytest.param(
            ServiceCounters,
            "request_log",
            queries.STREAM_SERVICE_COUNTERS_SQL,
            id="counters",
        ),
        pytest.param(
            RequestRates, "request_log", queries.STREAM_REQUEST_RATE_SQL, id="rates"
        ),
        pytest.param(
            LatestMetricSamples,
            "counter_scrapes",
            queries.STREAM_LATEST_COUNTERS_SQL,
            id="readings",
        ),
    ],
)
def test_monitoring_tables_match_batch_sql(
    spark, awkward_tables, run_roughly, job_type, table, statement
):
    job = run_roughly(
        lambda job_dir: job_type(spark, job_dir),
        table,
        redeliver=job_type is LatestMetricSamples,
    )
    assert_tables_equal(job.read(), run_sql(awkward_tables, statement))


def test_unknown_endpoints_are_counted_as_other(spark, tmp_path):
    log_rows = [
        (at(0), "a", "GET", endpoint, 404)
        for endpoint in ("/health", "/a", "/b", "/metrics")
    ]
    make_df(spark, "request_log", log_rows).write.parquet(f"{tmp_path}/inbox")
    counters = ServiceCounters(spark, f"{tmp_path}/job", known_endpoints=["/health"])
    counters.start(
        stream_files(spark, f"{tmp_path}/inbox", "request_log")
    ).awaitTermination()
    assert collect_sorted_rows(counters.read().select("endpoint", "reading")) == [
        ("/health", 1),
        ("other", 2),
    ]


@pytest.mark.parametrize("max_terms", [1000, 0], ids=["loaded", "joined"])
def test_requests_are_served_and_counted_exactly_once(
    spark, awkward_tables, run_roughly, max_terms
):
    terms_df = read_table(spark, awkward_tables, "model_terms")
    analyzer = Analyzer(stop_words(spark, awkward_tables))
    model = portable.from_table(terms_df, "v2", analyzer, max_terms)
    service = run_roughly(
        lambda job_dir: PredictionService(spark, job_dir, model),
        "predict_requests",
        True,
    )
    assert_tables_equal(
        service.read().drop("reason"),
        run_sql(awkward_tables, queries.SERVE_PREDICTIONS_STREAM_SQL),
    )
    assert_tables_equal(
        service.read_outcomes(),
        run_sql(awkward_tables, queries.STREAM_PREDICTION_COUNTS_SQL),
    )
    expected_reasons = run_sql(awkward_tables, queries.VALIDATE_REQUESTS_SQL).select(
        ["request_id", "reason"]
    )
    assert_tables_equal(service.read().select("request_id", "reason"), expected_reasons)


def test_streaming_labels_match_batch_job(spark, awkward_tables, run_roughly):
    (raw_df, conditions_df), teacher = read_raw_corpus(
        spark, awkward_tables
    ), default_teacher(spark, awkward_tables)
    labeler = run_roughly(
        lambda job_dir: StreamingLabeler(spark, job_dir, conditions_df, teacher),
        "raw_abstracts",
        True,
    )
    assert_tables_equal(
        labeler.read(), run_sql(awkward_tables, queries.STREAM_LABEL_UPSERT_SQL)
    )
    assert_tables_equal(
        labeler.quarantine.read(), find_unmatched_rows(raw_df, conditions_df)
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to the input directory, run the job to completion, and return the number of rows it read."""
    (tmp_path / "inbox").mkdir()
    file_ids = count()

    def run(job, table_name, rows):
        pq.write_table(
            make_arrow_table(table_name, rows),
            tmp_path / f"inbox/{next(file_ids)}.parquet",
        )
        with work_done(spark) as metrics:
            job.start(
                stream_files(spark, f"{tmp_path}/inbox", table_name)
            ).awaitTermination()
        return metrics["rows_read"]

    return run


def test_only_unseen_texts_are_sent_to_teacher(spark, tmp_path, deliver):
    spy = TeacherSpy(tmp_path / "spy")
    conditions_df = make_df(spark, "condition_names", [(2, "two"), (10, "ten")])
    labeler = StreamingLabeler(spark, f"{tmp_path}/job", conditions_df, spy.teacher)
    deliver(labeler, "raw_abstracts", [(1, "train", 10, "old")])
    deliver(labeler, "raw_abstracts", [(2, "test", 2, " old "), (3, "test", 2, "new")])
    assert spy.texts() == ["new", "old"]
    provenance_df = labeler.read().select(
        "medical_abstract", "original_condition_names", "original_splits"
    )
    assert collect_sorted_rows(provenance_df) == [
        ("new", "two", "test"),
        ("old", "two|ten", "test|train"),
    ]


def test_serving_deduplicates_across_all_batches_without_rescanning_history(
    spark, awkward_tables, tmp_path, deliver
):
    service = PredictionService(
        spark, f"{tmp_path}/job", load_stored_model(spark, awkward_tables)
    )
    batches = (
        [(i, at(i), '{"text": "mild"}') for i in (0, *range(50 * n, 50 * n + 50))]
        for n in range(20)
    )
    assert {deliver(service, "predict_requests", rows) for rows in batches} == {51}
    assert sorted(row.request_id for row in service.read().collect()) == list(
        range(1000)
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONFIG)


def test_labeling_scans_stay_bounded_and_reads_avoid_shuffle(spark, tmp_path, deliver):
    labeler = StreamingLabeler(
        spark,
        f"{tmp_path}/job",
        make_df(spark, "condition_names", [(1, "one")]),
        build_lexicon_teacher({}),
    )
    texts = [random.Random(i).randbytes(500).hex() for i in range(1000)]
    batches = (
        [(i, f"file{n}", 1, texts[i]) for i in (0, *range(50 * n, 50 * n + 50))]
        for n in range(20)
    )
    rows_read = [deliver(labeler, "raw_abstracts", rows) for rows in batches]
    assert max(rows_read[2:]) <= rows_read[1]
    with work_done(spark) as metrics:
        splits_by_text = dict(
            labeler.read().select("medical_abstract", "original_splits").collect()
        )
    assert (
        splits_by_text.keys() == set(texts)
        and splits_by_text[texts[0]].count("|") == 19
        and metrics["bytes_shuffled"] == 0
    )


def test_reading_recent_rates_prunes_older_partitions(spark, tmp_path, deliver):
    rates = RequestRates(spark, f"{tmp_path}/job")
    today = 5 * 86_400
    deliver(
        rates,
        "request_log",
        [{"ts": at(100 * i), "endpoint": "/old"} for i in range(500)],
    )
    deliver(
        rates,
        "request_log",
        [{"ts": at(second), "endpoint": "/new"} for second in (0, today + 100)],
    )
    with work_done(spark) as metrics:
        assert [row.endpoint for row in rates.read(since=at(today + 70)).collect()] == [
            "/new"
        ] * 4
    assert metrics["rows_read"] <= 6


def test_run_deletes_only_its_own_superseded_segments_after_retention(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("acuity.streaming.live_table.FOLD_SPANS", (1, 3))
    batch_df = make_df(spark, "n_requests bigint", [(1,)])
    for batch_ids in ([0], [1, 2, 3, 4, 5]):
        table = SegmentedTable(
            spark,
            str(tmp_path),
            "n_requests bigint",
            add_up_requests,
            retention_seconds=0,
        )
        for batch_id in batch_ids:
            table.commit(batch_id, batch_df)
    assert table.superseded() == [
        f"{tmp_path}/batches=000000000-000000000"
    ] and collect_sorted_rows(table.read()) == [(6,)]


def test_reading_recent_responses_skips_older_and_uncommitted_files(
    spark, awkward_tables, tmp_path, deliver
):
    service = PredictionService(
        spark, f"{tmp_path}/job", load_stored_model(spark, awkward_tables)
    )
    today = 5 * 86_400
    assert service.read().isEmpty()
    deliver(service, "predict_requests", [(i, at(300 * i), "{}") for i in range(500)])
    deliver(
        service,
        "predict_requests",
        [(-1, at(0), "{}"), (-2, at(today + 1), "{}"), (-3, at(today + 9), "{}")],
    )
    *_, latest_partition = partitions = sorted(tmp_path.glob("job/answers/day=*"))
    shutil.copy(
        next(latest_partition.glob("part-*")),
        latest_partition / "part-of-a-failed-task.parquet",
    )
    with work_done(spark) as metrics:
        assert [
            row.request_id for row in service.read(since=at(today + 5)).collect()
        ] == [-3]
    assert (metrics["rows_read"], len(partitions), service.read().count()) == (
        2,
        3,
        503,
    )

    shutil.copytree(tmp_path / "job/answers", tmp_path / "other/answers")
    with pytest.raises(DataError, match="another stream"):
        deliver(
            PredictionService(spark, f"{tmp_path}/other", service.model),
            "predict_requests",
            [],
        )


def test_running_service_counts_requests_arriving_after_startup(
    spark, awkward_tables, tmp_path
):
    service = PredictionService(
        spark,
        f"{tmp_path}/job",
        load_stored_model(spark, awkward_tables),
        keep_for="1d",
    )
    make_df(spark, "predict_requests", []).write.parquet(f"{tmp_path}/inbox")
    requests_df = stream_files(spark, f"{tmp_path}/inbox", "predict_requests")
    trigger_interval = "200 milliseconds"
    streams = [
        service.start(requests_df, trigger_interval),
        service.start_counting(trigger_interval),
    ]
    try:
        make_df(spark, "predict_requests", [(1, at(0), "{}")]).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        for stream in streams:
            stream.processAllAvailable()
    finally:
        streams[0].stop()
        await_any_and_stop_all(streams)
    assert (
        collect_sorted_rows(service.read_outcomes().drop("hour_start"))
        == [("rejected", 1)]
        and not streams[1].isActive
    )


def test_compacted_labels_keep_original_bucket_count_when_config_changes(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr("acuity.streaming.labeling.FOLD_SPANS", (1, 2))
    conditions_df = make_df(spark, "condition_names", [(1, "one")])
    for batch_id, n_buckets in enumerate((3, 5, None)):
        for table in spark.catalog.listTables(pattern="acuity_live_*"):
            spark.sql(f"DROP TABLE {table.name}")
        labeler = StreamingLabeler(
            spark,
            f"{tmp_path}/job",
            conditions_df,
            build_lexicon_teacher({}),
            n_buckets=n_buckets,
        )
        deliver(
            labeler,
            "raw_abstracts",
            [(i, f"f{batch_id}", 1, f"text {i}") for i in range(50 * batch_id + 50)],
        )
    with work_done(spark) as metrics:
        split_counts = Counter(row.original_splits for row in labeler.read().collect())
    assert (
        split_counts == {"f0|f1|f2": 50, "f1|f2": 50, "f2": 50}
        and metrics["bytes_shuffled"] == 0
    )
    assert len([*tmp_path.glob("job/texts/batches=000000000-000000001/part-*")]) == 3


def test_compacts_segments_and_ignores_uncommitted_or_replayed_batches(spark, tmp_path):
    schema = "n_requests bigint, day int"
    table = SegmentedTable(
        spark, str(tmp_path), schema, add_up_requests, partition_by="day"
    )
    assert table.read().isEmpty()
    for batch_id in range(9):
        table.commit(
            batch_id,
            make_df(spark, schema, [(1, batch_id % 2)] if batch_id != 3 else []),
        )
    table.commit(8, make_df(spark, schema, [(100, 0)]))
    make_df(spark, schema, [(100, 0)]).write.parquet(
        f"{tmp_path}/batches=000000009-000000009", partitionBy="day"
    )
    assert collect_sorted_rows(table.read()) == [(3, 1), (5, 0)]
    assert (
        len(table.superseded()),
        spark.read.parquet(*table.read().inputFiles()).count(),
    ) == (7, 3)

    table.commit(9, make_df(spark, schema, [(1, 1)]))
    for segment_dir in table.superseded():
        shutil.rmtree(segment_dir)
    assert collect_sorted_rows(table.read()) == [(4, 1), (5, 0)]
    for out_of_order_id in (0, 11):
        with pytest.raises(DataError, match="another stream"):
            table.commit(out_of_order_id, make_df(spark, schema, []))


def test_replay_emits_all_rows_in_at_least_three_batches(
    spark, awkward_tables, tmp_path
):
    read_table(spark, awkward_tables, "raw_abstracts").repartition(4).write.parquet(
        f"{tmp_path}/raw_abstracts.parquet"
    )
    for case, source_dir in (
        ("one-file", awkward_tables),
        ("four-files", str(tmp_path)),
    ):
        batch_sizes = []
        stream_df = replay_table(
            spark, source_dir, "raw_abstracts", 3, f"{tmp_path}/{case}/inbox"
        )
        start_foreach_batch(
            stream_df,
            lambda df, _, sizes=batch_sizes: sizes.append(df.count()),
            f"{tmp_path}/{case}",
        ).awaitTermination()
        assert (
            len(batch_sizes) >= 3
            and sum(batch_sizes)
            == read_table(spark, source_dir, "raw_abstracts").count()
        )
        assert Path(tmp_path, case, "inbox").exists() == (case == "one-file")


def test_emits_only_finalized_windows_exactly_once(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for batch_id, event_seconds in enumerate([(1, 2, 200), (3, 201)]):
        rows = [{"ts": at(second), "endpoint": "/predict"} for second in event_seconds]
        pq.write_table(
            make_arrow_table("request_log", rows),
            tmp_path / f"inbox/{batch_id}.parquet",
        )
        rates_df = compute_finalized_window_rates(
            stream_files(spark, f"{tmp_path}/inbox", "request_log"),
            "30 seconds",
            60,
            60,
        )
        writer = rates_df.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", f"{tmp_path}/progress"
        )
        writer.start(f"{tmp_path}/rates").awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rates").select(
            "n_requests", "requests_per_second"
        )
    ) == [(2, 2 / 60)]
