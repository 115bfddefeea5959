"""Tests for request validation and monitoring, using synthetic cases small enough to verify by hand."""

import pytest

from acuity.operators import scrapes, traffic
from acuity.operators.requests import validate_payloads
from tests.support import at, make_df, collect_sorted_rows

ELAPSED_SECONDS_SQL = f"unix_seconds({{}}) - {int(at(0).timestamp())}"

PAYLOADS = {
    '{"text": " chest pain\\u00a0"}': (200, None, "chest pain"),
    '{"text": 1, "text": "last"}': (200, None, "last"),
    '{"text": "\\u200b"}': (200, None, "\u200b"),
    '{"text": "a",}': (422, "bad_json", None),
    '{"text": "a", "n": NaN}': (422, "bad_json", None),
    '{"text": "a", "n": 01}': (422, "bad_json", None),
    '{"text": "a"} // note': (422, "bad_json", None),
    '{"text": "a"}{"text": "b"}': (422, "bad_json", None),
    '{"text": "\\x41"}': (422, "bad_json", None),
    '["text"]': (422, "not_object", None),
    '{"TEXT": "a"}': (422, "missing_text", None),
    '{"text": null}': (422, "not_string", None),
    '{"text": "\\n\\u001f "}': (422, "blank_text", None),
}


def readings(spark, *samples):
    rows = [
        (at(second), instance, "requests_total", "GET", "/x", 200, None, n)
        for second, instance, n in samples
    ]
    return make_df(spark, "counter_scrapes", rows)


def make_request_log(spark, *requests):
    rows = [
        (at(second), "a", "POST", "/predict", status, duration)
        for second, status, duration in requests
    ]
    return make_df(spark, "request_log", rows)


def test_accepts_only_strict_json_with_non_blank_text(spark):
    requests_df = make_df(
        spark, "sent string, body string", [(body, body) for body in PAYLOADS]
    )
    assert {
        row.sent: (row.status_code, row.reason, row.text)
        for row in validate_payloads(requests_df).collect()
    } == PAYLOADS


def test_sample_is_forward_filled_until_replaced_or_stale(spark):
    samples_df = readings(spark, (0, "a", 5), (11, "b", 7), (19, "b", 2), (61, "a", 1))
    totals_df = scrapes.totals_over_time(samples_df, stale_seconds=30)
    assert collect_sorted_rows(
        totals_df.selectExpr(
            ELAPSED_SECONDS_SQL.format("tick"), "n_instances", "total_requests"
        )
    ) == [
        (0, 1, 5),
        (10, 1, 5),
        (20, 2, 7),
        (30, 1, 2),
        (40, 1, 2),
        (70, 1, 1),
    ]


def test_counter_decrease_is_treated_as_reset(spark):
    samples_df = readings(
        spark,
        (50, "a", 10),
        (50, "a", 10),
        (70, "a", 14),
        (80, "a", 3),
        (600, "a", 3),
        (0, "b", 9),
    )
    increases_df = scrapes.request_increases(samples_df)
    assert collect_sorted_rows(
        increases_df.selectExpr(ELAPSED_SECONDS_SQL.format("minute_start"), "increase")
    ) == [(60, 7), (600, 0)]


def test_warm_latency_excludes_earliest_requests_not_slowest(spark):
    log_df = make_request_log(
        spark,
        (0, 200, 0.9),
        (1, 200, 0.2),
        (1, 200, 0.1),
        (2, 200, 0.9),
        (3, 200, 0.4),
        (0, 500, 0.1),
    )
    assert collect_sorted_rows(traffic.warm_latency(log_df, n_warm_up=2)) == [
        ("a", 3, 500, 400, 200, 900)
    ]


def test_running_total_is_forward_filled_across_long_gaps(spark, monkeypatch):
    monkeypatch.setattr(traffic, "MAX_TICKS_PER_ARRAY", 2)
    series_df = traffic.error_series(
        make_request_log(spark, (1, 500, 0), (60, 500, 0), (121, 500, 0), (400, 200, 0))
    )
    errors_by_tick = dict(
        collect_sorted_rows(
            series_df.selectExpr(ELAPSED_SECONDS_SQL.format("tick"), "n_errors")
        )
    )
    assert errors_by_tick == {60: 2, 120: 2, 180: 3, 240: 3, 300: 3, 360: 3, 420: 3}
    assert series_df.count() == len(errors_by_tick)


def test_request_is_counted_in_every_sliding_window_containing_it(spark):
    counts_df = traffic.windowed_counts(
        make_request_log(spark, (100, 200, 0), (119.9, 200, 0)), window_seconds=20
    )
    assert dict(
        collect_sorted_rows(
            counts_df.selectExpr(
                ELAPSED_SECONDS_SQL.format("window_start"), "n_requests"
            )
        )
    ) == {90: 1, 100: 2, 110: 1}
    with pytest.raises(ValueError, match="whole number"):
        traffic.windowed_counts(make_request_log(spark), window_seconds=25)
