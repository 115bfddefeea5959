"""Test reports on small tables against hand-computed values, covering ties and boundary cases."""

import math

import pytest

from acuity.levels import ATTENTION, LEVELS, NORMAL, URGENT
from acuity.operators.gate import choose_release
from acuity.queries import corpus, evaluation, inspection, monitoring
from acuity.settings import GateSettings
from tests.support import at, make_df, collect_sorted_rows

CONDITIONS = [(1, "zoster"), (2, "asthma"), (3, "gout"), (4, "unused")]


def abstracts(*rows):
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def make_rows_with_lengths(label, *lengths):
    return [("train", label, "w " * length) for length in lengths]


def prediction(backend, text_id, level, *probabilities, model="m", truth=NORMAL):
    """Build a prediction row. The portable backend lists its probabilities in reverse order."""
    entries = list(zip(LEVELS, probabilities))[:: 1 if backend == "native" else -1]
    return 0, model, backend, text_id, "validation", truth, level, entries


def test_corpus_report_breaks_ties_alphabetically(spark, tables_of):
    train = [(1, "a b"), (1, "c"), (2, "a b"), (2, "d-e f"), (3, None), (9, "g h i j")]
    raw = abstracts(
        *(("train", *row) for row in train), ("test", None, "c"), ("test", None, " c")
    )
    result = corpus.corpus_report(
        spark, tables_of(raw_abstracts=raw, condition_names=CONDITIONS)
    )
    assert collect_sorted_rows(result) == [
        (6, 2, 4, "asthma", "gout", 2.0, 2.0, 5, 3, 1, 1)
    ]


def test_corpus_profile_counts_null_label_twice_and_matching_nulls_as_duplicates(
    spark, tables_of
):
    train = [(None, None), (None, None), (9, "\xa0"), (1, "a"), (1, "a "), (2, "a")]
    raw = abstracts(*(("train", *row) for row in train))
    result = corpus.corpus_profile(
        spark, tables_of(raw_abstracts=raw, condition_names=CONDITIONS)
    )
    assert collect_sorted_rows(result) == [("train", 6, 3, 7, 3, 1)]


def test_word_count_histogram_caps_at_percentile_with_inclusive_last_bin(
    spark, tables_of
):
    # The 99th percentile is 4 + 0.96 x 90 = 90.4, so the cap is 90 and the bin width is 2.
    raw = abstracts(*make_rows_with_lengths(1, 0, 1, 2, 4, 94))
    bins = collect_sorted_rows(
        corpus.word_count_histogram(spark, tables_of(raw_abstracts=raw))
    )
    assert len(bins) == 45
    assert sorted(row for row in bins if row[-1]) == [
        (0, 0, 2, 2),
        (1, 2, 4, 1),
        (2, 4, 6, 1),
        (44, 88, 90, 1),
    ]


def test_box_plot_whiskers_include_fence_values_and_exclude_outliers(spark, tables_of):
    raw = abstracts(
        *make_rows_with_lengths(1, 7, 10, 11, 12, 15),
        *make_rows_with_lengths(2, 6, 10, 11, 12, 16),
    )
    result = corpus.word_count_box_stats(
        spark, tables_of(raw_abstracts=raw, condition_names=CONDITIONS)
    )
    assert collect_sorted_rows(result) == [
        (1, "zoster", 5, 10, 11, 12, 7, 15),
        (2, "asthma", 5, 10, 11, 12, 10, 12),
    ]


def test_top_terms_require_five_documents_and_break_ties_by_code_point(
    spark, tables_of
):
    raw = abstracts(
        *[("train", 1, "Zinc. The follow-up, naïve ab acid")] * 5,
        *[("train", 1, "rare rare rare")] * 4,
    )
    tables_dir = tables_of(
        raw_abstracts=[*raw, (9, "test", 1, "rare rare")], lexicon=[("the", True, 0)]
    )
    assert collect_sorted_rows(corpus.top_words(spark, tables_dir)) == [
        (1, "acid", 5, 5),
        (2, "follow-up", 5, 5),
        (3, "zinc", 5, 5),
    ]
    assert collect_sorted_rows(corpus.top_bigrams(spark, tables_dir)) == [
        (1, "follow-up acid", 5, 5),
        (2, "zinc follow-up", 5, 5),
    ]


def test_category_crosstab_counts_invalid_level_only_in_total(spark, tables_of):
    rows = [
        ("a|b", NORMAL),
        ("a", "Urgente"),
        ("a| b", URGENT),
        ("a", ATTENTION),
        ("a", None),
        (None, NORMAL),
    ]
    labeled = [
        {"original_condition_names": names, "triage_level": level}
        for names, level in rows
    ]
    result = inspection.category_crosstab(spark, tables_of(labeled_abstracts=labeled))
    assert collect_sorted_rows(result) == [
        (" b", 1, 0, 0, 1),
        ("a", 4, 0.25, 0.25, 0.25),
        ("b", 1, 1, 0, 0),
    ]


def test_backend_agreement_matches_by_label_and_measures_only_disagreements(
    spark, tables_of
):
    log = [
        prediction("native", 1, NORMAL, 0.5, 0.375, 0.125),
        prediction("portable", 1, ATTENTION, 0.25, 0.5, 0.25),
    ]
    log += [
        prediction("native", 2, NORMAL, 1, 0, 0),
        prediction("portable", 2, NORMAL, 0.5, 0.25, 0.25),
    ]
    log += [
        prediction("native", 3, NORMAL, 1, 0, 0),
        prediction("portable", 3, URGENT, 0, 0, 2),
    ]
    result = evaluation.backend_agreement(spark, tables_of(model_predictions=log))
    assert collect_sorted_rows(result) == [("m", 2, 1, 0.5, 0.125, 0.125, 0.25)]


def test_prediction_audit_at_tolerance_boundary(spark, tables_of):
    cases = [(NORMAL, 0.5, 0.5, 9e-7), (NORMAL, 0.5, 0.5, 1.1e-6)]
    cases += [(NORMAL, 0.5, 0.5), (None,), (NORMAL, 1, 0, math.nan)]
    log = [prediction("native", text_id, *case) for text_id, case in enumerate(cases)]
    result = evaluation.prediction_audit(spark, tables_of(model_predictions=log))
    assert collect_sorted_rows(result) == [("m", "native", 5, 1, 2, 3, 1)]


def test_select_release_model_approves_minimum_recall_and_breaks_ties_by_name(
    spark, tables_of
):
    log = [
        prediction(
            "native",
            i,
            URGENT if i < n_true_positives else NORMAL,
            model=name,
            truth=URGENT if i < 10 else NORMAL,
        )
        for name, n_true_positives in {"a": 6, "c": 7, "b": 7}.items()
        for i in range(20)
    ]
    result = collect_sorted_rows(
        evaluation.select_release_model(spark, tables_of(model_predictions=log))
    )
    assert [row[2:] for row in result] == [
        (0.6, "rejected", False),
        (0.7, "approved", True),
        (0.7, "approved", False),
    ]
    assert result[1][1] == pytest.approx((14 / 17 + 20 / 23) / 2)


@pytest.mark.parametrize("minimum", [0.7, 0.75, 0.0313])
def test_choose_release_matches_metric_report_rounding(spark, minimum):
    midpoint = float(f"{minimum - 0.00005:.5f}")
    values = [math.nextafter(midpoint, 0), midpoint, math.nextafter(midpoint, 1)]
    candidates_df = make_df(
        spark,
        "model int, macro_f1 double, urgent_recall double",
        zip(range(3), values, [1] * 3),
    )
    statuses = [
        row[3]
        for row in collect_sorted_rows(
            choose_release(candidates_df, GateSettings(min_macro_f1=minimum))
        )
    ]
    assert statuses == [
        "approved" if round(value, 4) >= minimum else "rejected" for value in values
    ]


def test_duration_histogram_upper_bounds_are_inclusive(spark, tables_of):
    log = [
        (at(0), "api", "GET", "/x", 200, seconds)
        for seconds in (0.25, 0.25, 0.5, 16, None, math.nan)
    ]
    buckets = {
        row[2]: row[3:]
        for row in collect_sorted_rows(
            monitoring.duration_histogram(spark, tables_of(request_log=log))
        )
    }
    assert len(buckets) == 15
    assert [buckets[bound] for bound in ("0.1", "0.25", "0.5", "10.0", "+Inf")] == [
        (n, 4, 17) for n in (0, 2, 3, 3, 4)
    ]


def test_dashboard_one_minute_window_excludes_start_time(spark, tables_of):
    requests = [
        (40, "/old", 299, 0.5, None),
        (41, "/new", 200, None, URGENT),
        (41, "/new", 300, 0.25, None),
    ]
    requests += [(100, "/favicon.ico", 404, 0, None), (500, "/metrics", 500, 9, None)]
    log = [(at(second), "api", "GET", *rest) for second, *rest in requests]
    assert {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            monitoring.dashboard_panels(spark, tables_of(request_log=log))
        )
    } == {
        ("total_requests", "all"): 4,
        ("mean_latency_ms", "all"): 250,
        ("requests_by_endpoint", "/old"): 1,
        ("requests_by_endpoint", "/new"): 2,
        ("request_rate", "/old"): 0,
        ("request_rate", "/new"): 2 / 60,
        ("predictions_by_level", URGENT): 1,
        ("errors_by_status", "300"): 1,
        ("errors_by_status", "404"): 1,
    }


def test_json_parser_enforces_documented_limits(spark, tables_of):
    def make_json_members(excess):
        depth = 998 + excess
        return (
            f'"n": 0.{"1" * (999 + excess)}',
            f'"n": {"[" * depth}{"]" * depth}',
            f'"{"n" * (50_000 + excess)}": 1',
        )

    requests = [
        (i, at(0), f'{{"text": "mild", {member}}}')
        for i, member in enumerate([*make_json_members(0), *make_json_members(2)])
    ]
    result = monitoring.validate_requests(
        spark, tables_of(predict_requests=requests)
    ).select("request_id", "reason")
    assert [reason for _, reason in collect_sorted_rows(result)] == [None] * 3 + [
        "bad_json"
    ] * 3
