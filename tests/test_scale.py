"""Tests for cluster scalability: physical query plans and fault tolerance."""

import re

import pytest
from pyspark import TaskContext

from acuity.levels import LEVELS
from acuity.models import network
from acuity.models.teacher import Teacher
from acuity.operators import frames, ordering
from acuity.operators.corpus import with_condition_name
from acuity.operators.features import learn_vocabulary
from acuity.operators.term_cache import cached_terms
from acuity.plans.labeling import LabelingFolder, run_labeling
from acuity.queries.catalog import all_queries
from acuity.queries.common import default_teacher, read_raw_corpus
from acuity.queries.inspection import TOP_PER_LEVEL_SQL, top_per_level
from acuity.queries.labeling import LABEL_CORPUS_SQL
from acuity.settings import FeatureSettings, NetworkSettings
from tests.support import assert_tables_equal, at, make_df, run_sql, work_done


@pytest.fixture
def steps_of(spark, capsys):
    """Yield a function that lists a DataFrame's physical plan nodes, with automatic broadcast joins disabled."""

    def explain(df):
        df.explain("formatted")
        return re.findall(
            r"^\(\d+\) (.*?)\n\n", capsys.readouterr().out, re.MULTILINE | re.DOTALL
        )

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def filter_by_prefix(prefix, nodes):
    return [node for node in nodes if node.startswith(prefix)]


@pytest.mark.parametrize(
    ("n_shuffles", "names"),
    [
        (
            0,
            "corpus_report corpus_profile label_multiplicity train_test_overlap approx_distinct_texts top_bigrams",
        ),
        (
            0,
            "label_audit split_profile split_leakage truncation_summary student_agreement_by_category",
        ),
        (
            1,
            "consolidate_corpus pending_texts clean_labeled seeded_shuffle teacher_scores truncation_effect",
        ),
    ],
)
def test_texts_are_shuffled_only_for_deduplication(
    spark, awkward_tables, steps_of, n_shuffles, names
):
    for name in names.split():
        nodes = steps_of(all_queries()[name](spark, awkward_tables))
        partial_aggregates = [node for node in nodes if "partial_" in node]
        text_aggregates = [
            node
            for node in partial_aggregates
            if re.search(r"(first|min_by)\(medical_abstract#", node)
        ]
        text_exchanges = [
            node
            for node in filter_by_prefix("Exchange", nodes)
            if "medical_abstract" in node
        ]
        assert (len(text_aggregates), text_exchanges) == (n_shuffles, []), name
        assert not filter_by_prefix(
            ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"), nodes
        ), name


@pytest.mark.parametrize(
    "name",
    ["score_corpus", "analyze_terms", "tfidf_weights", "text_lengths", "quality_gate"],
)
def test_row_wise_queries_do_not_shuffle(spark, awkward_tables, steps_of, name):
    assert not filter_by_prefix(
        ("Exchange", "Broadcast"), steps_of(all_queries()[name](spark, awkward_tables))
    )


@pytest.mark.parametrize(
    "name",
    ["score_rank", "threshold_sweep", "confidence_by_level", "condition_distribution"],
)
def test_score_and_label_reports_prune_text_column(
    spark, awkward_tables, steps_of, name
):
    scans = filter_by_prefix(
        "Scan parquet", steps_of(all_queries()[name](spark, awkward_tables))
    )
    assert scans and not any("medical_abstract" in scan for scan in scans)


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, awkward_tables, steps_of, monkeypatch
):
    broadcast_join_df = with_condition_name(*read_raw_corpus(spark, awkward_tables))
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 10)
    shuffle_join_df = with_condition_name(*read_raw_corpus(spark, awkward_tables))
    assert filter_by_prefix("BroadcastExchange", steps_of(broadcast_join_df))
    assert not filter_by_prefix("BroadcastExchange", steps_of(shuffle_join_df))
    assert_tables_equal(shuffle_join_df, broadcast_join_df)


@pytest.mark.parametrize(
    ("name", "table"),
    [("warm_request_latency", "request_log"), ("quality_gate", "metric_reports")],
)
def test_table_is_scanned_at_most_twice(spark, tables_of, name, table):
    sample_rows = {
        "request_log": (at(0), "api", "POST", "/predict", 200, 0.1),
        "metric_reports": (1, "{}"),
    }
    folder = tables_of(**{table: [sample_rows[table]] * 1000})
    with work_done(spark) as metrics:
        all_queries()[name](spark, folder).collect()
    assert 1000 <= metrics["rows_read"] < 2100


def test_top_per_level_is_correct_when_shortlist_limit_is_exceeded(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_SHORTLIST", 3)
    assert_tables_equal(
        top_per_level(spark, awkward_tables), run_sql(awkward_tables, TOP_PER_LEVEL_SQL)
    )


def test_rejects_network_too_large_to_broadcast(spark):
    train_df = make_df(
        spark,
        "medical_abstract string, triage_level string",
        [("ab", level) for level in LEVELS],
    )
    vocabulary = learn_vocabulary(train_df, 3, (), FeatureSettings(max_df=1))
    with pytest.raises(ValueError, match="too large"):
        network.fit_network(
            train_df,
            dict.fromkeys(LEVELS, 1),
            vocabulary,
            NetworkSettings(hidden_units=(10**4, 10**4)),
        )


def test_selecting_only_keys_from_cached_features_skips_term_weighting(spark, steps_of):
    train_df = make_df(
        spark,
        "key bigint, medical_abstract string",
        [(i, f"word{i % 3}") for i in range(9)],
    )
    vocabulary = learn_vocabulary(train_df, 9, (), FeatureSettings())
    with cached_terms(train_df, 9, [vocabulary]) as cache:
        base_plan, feature_plan = (
            steps_of(df.select("key"))
            for df in (cache.rows, cache.feature_vectors(vocabulary))
        )
    assert [node.split()[0] for node in feature_plan] == [
        node.split()[0] for node in base_plan
    ]


def test_labeling_recovers_when_every_first_task_attempt_fails(
    spark, awkward_tables, tmp_path
):
    teacher = default_teacher(spark, awkward_tables)

    def load_model(max_length):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this executor is lost")
        return teacher.load_model(max_length)

    flaky_teacher = Teacher(teacher.name, load_model)
    report = run_labeling(
        *read_raw_corpus(spark, awkward_tables),
        flaky_teacher,
        LabelingFolder(str(tmp_path)),
    )
    assert_tables_equal(
        spark.read.parquet(report.output), run_sql(awkward_tables, LABEL_CORPUS_SQL)
    )


def test_network_training_is_deterministic_after_cache_eviction(spark, monkeypatch):
    rows = [(f"word{i % 3} word{i % 5}", LEVELS[i % 3]) for i in range(90)]
    train_df = make_df(spark, "medical_abstract string, triage_level string", rows)
    vocabulary = learn_vocabulary(train_df, 90, (), FeatureSettings())
    fit_args = (
        train_df,
        dict.fromkeys(LEVELS, 30),
        vocabulary,
        NetworkSettings(max_passes=2, batch_size=5),
    )
    expected = network.fit_network(*fit_args)
    run_pass = network._run_pass

    def run_pass_and_clear_cache(*args):
        result = run_pass(*args)
        spark.catalog.clearCache()
        return result

    monkeypatch.setattr(network, "_run_pass", run_pass_and_clear_cache)
    actual = network.fit_network(*fit_args)
    assert actual.passes == expected.passes
    assert (actual.model.layers[0].weights == expected.model.layers[0].weights).all()
