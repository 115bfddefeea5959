"""Small edge-case tables for tests. All texts, requests and reports are synthetic."""

import json
from itertools import cycle, product

from acuity.levels import ATTENTION, LEVELS, NORMAL, URGENT
from tests.support import at

NAN = float("nan")

TEXTS = [
    "Severe acute pain, then a mild follow-up.",
    "  Severe acute pain, then a mild follow-up.\u00a0\x1f",
    "SEVERE ACUTE PAIN, THEN A MILD FOLLOW-UP.",
    "mild mild mild and stable, stable follow-up",
    "severe severe severe severe acute pain",
    "naïve nai\u0308ve x² β_2 follow--up- -pain- a b c",
    'He said "severe", \\"twice\\", a|b,c\\',
    'line one\r\nline two\rline "three"\n',
    "# not a comment\n\n#nor this",
    "要旨 なし 記録 нет данных 📎 𝐚𝐛 ｚｚ",
    "pain " * 509 + "critical",
    "pain " * 510 + "critical",
    "pain " * 253 + "critical harmless harmless",
    *("NA", "nan", "null", '""', '"', "x", "---", "of the and", "\u200b", "pain"),
]
BLANK_TEXTS = [None, "", " ", "\t\n", "\u2003\u3000\x85"]

SCORE_PAIRS = [
    (0.7, 0.3),
    (0.3, 0.7),
    (0.8, 0.8),
    (0.5, 0.5),
    (0.69, 0.31),
    (NAN, 0.9),
    (None, NAN),
    (0.0, 1.0),
]
STORED_LEVELS = [
    URGENT,
    NORMAL,
    "Urgente",
    ATTENTION,
    None,
    ATTENTION,
    "all",
    NORMAL,
    "atenc\u0327a\u0303o",
]
RUN_SETTINGS = [
    *[("teacher-v2", 0.7, 512)] * 3,
    ("teacher-v1", 0.7, 512),
    ("teacher-v2", NAN, 256),
    (None,) * 3,
]


def make_labeled_row(row_id, text, scores, level, condition_names, run_settings):
    return {
        "row_id": row_id,
        "medical_abstract": text,
        "triage_level": level,
        "urgent_score": scores[0],
        "nonurgent_score": scores[1],
        "confidence": scores[1],
        "binary_prediction": ["urgent", "non-urgent", None, ""][row_id % 4],
        "was_truncated": [True, False, None][row_id % 3],
        "original_condition_names": condition_names,
        **dict(
            zip(
                ["pseudolabel_model", "pseudolabel_threshold", "max_length"],
                run_settings,
            )
        ),
    }


def answer(*entries):
    return [entry and dict(zip(["label", "score"], entry)) for entry in entries]


def make_probabilities(*entries):
    return [entry and dict(zip(["label", "probability"], entry)) for entry in entries]


def report(macro_f1=0.75, recall=0.8, levels=LEVELS, **overrides):
    per_class = {
        level: {"precision": 1, "recall": recall, "f1-score": "0.5", "support": 2e3}
        for level in levels
    }
    document = {
        "model": "m",
        "split": "validation",
        "macro_f1": macro_f1,
        "per_class": {**per_class, "accuracy": 0.9},
    }
    return json.dumps(document | overrides)


PROBABILITY_LISTS = [
    make_probabilities((ATTENTION, 0.2), (NORMAL, 0.5), (URGENT, 0.3)),
    make_probabilities((URGENT, 0.45), (NORMAL, 0.4), (ATTENTION, 0.15)),
    make_probabilities((NORMAL, 0.4), (URGENT, 0.4), (ATTENTION, 0.2000005)),
    make_probabilities((NORMAL, 0.5), (NORMAL, 0.2), (URGENT, 0.3)),
    make_probabilities((NORMAL, 0.1), (ATTENTION, 0.1), (URGENT, 0.8)),
    make_probabilities((NORMAL, 0.5), (ATTENTION, NAN), (URGENT, 0.5)),
    make_probabilities((NORMAL, 0.5), (ATTENTION, None), (URGENT, 0.5)),
    make_probabilities((NORMAL, 0.5), None, (URGENT, 0.5)),
    make_probabilities((NORMAL, 0.5), (ATTENTION, 0.2), (URGENT, 0.3), (None, 0.0)),
    make_probabilities(),
    None,
]

REPORTS = [
    report(),
    report(0.7, 0.7),
    report(0.6999, 0.69),
    report("0.75", "7e-1"),
    report("pending"),
    report("NaN"),
    report(True),
    report(1, None),
    report(levels=[URGENT]),
    report(levels=[NORMAL, ATTENTION]),
    report(split="test"),
    report(split=["validation"], model=7),
    report(per_class=[1]),
    report(per_class={NORMAL: None, ATTENTION: 3, URGENT: {"recall": 1}}),
    report(0.1)[:-1] + ', "macro_f1": 0.9}',
    report()[:-2] + ', "urgente": {"recall": 0.9, "recall": 0.1}, "normal": 5}}',
    report() + " trailing",
    report() + report(),
    report()[:40],
    *(None, "", "null", "[]", "{}", "{'split': 'validation'}"),
]

REQUEST_BODIES = [
    *(json.dumps({"text": text}) for text in TEXTS + BLANK_TEXTS),
    '\n {"text" : "mild", "text": " severe \\u00e9 "}\t',
    '{"text": "severe", "text": 5}',
    '{"t\\u0065xt": "mild", "digest": {"a": 1, "a": 2}}',
    '{"ward": {"text": "east"}, "Text": "mild"}',
    *(
        '{"text": 12}',
        '{"text": "12"}',
        '{"text": true}',
        '{"text": ["mild"]}',
        '{"text": {}}',
    ),
    *(
        '{"text": "mild"} x',
        '{"text": "mild"}]',
        '{"text": "mild"}, {"digest": ""}]',
        '{"text": "raw\ttab"}',
    ),
    *(
        '{"text": "mil',
        "{'text': 'mild'}",
        '{text: "mild"}',
        "mild",
        '[{"text": "mild"}',
        "1, 2",
    ),
    *('"mild"', '[{"text": "mild"}]', "null", "12", "{}", "", " ", None),
]

ROUTES = [
    ("POST", "/predict", 200, URGENT),
    ("POST", "/predict", 200, NORMAL),
    ("POST", "/predict", 200, "Normal"),
    ("POST", "/predict", 422, None),
    ("GET", "/metrics", 500, URGENT),
    ("GET", "/metrics/", 307, None),
    ("GET", "/favicon.ico", 404, None),
    ("GET", "/it's ${odd}", 299, None),
]

# Covers samples on and near interval boundaries, a counter reset, a gap of exactly five minutes, a duplicate row and
# a long gap. The samples around second 3,840 cross a boundary between the time blocks that a series is split into.
COUNTER_SAMPLES = [
    (0, 1),
    (5, 2),
    (10, 3),
    (10.000001, 5),
    (59.999, 5),
    (60, 2),
    (360, 4),
    (360, 4),
    (3835, 9),
    (3900, 11),
]
SERIES = [
    ("requests_total", "POST", "/predict", 200, None),
    ("requests_total", "POST", "/predict", 503, None),
    ("requests_total", None, "/health", None, None),
    ("requests_total", "GET", "/favicon.ico", 404, None),
    ("duration_seconds_sum", "POST", "/predict", None, None),
    ("duration_seconds_count", "POST", "/predict", None, None),
    ("predictions_total", None, None, None, ATTENTION),
]

STATIC_TABLES = ("condition_names", "lexicon", "model_terms")

ROWS = {
    "condition_names": [(10, "alpha, other"), (2, "zeta"), (3, "éta"), (7, "unused")],
    "lexicon": [
        *((word, True, 0) for word in ("of", "the", "and")),
        ("then", True, 1),
        *(("severe", False, 4), ("acute", False, 4), ("critical", False, 30)),
        *(("mild", False, -3), ("stable", False, -3), ("harmless", False, -30)),
    ],
    "raw_abstracts": [
        (row_id, source, label, text)
        for row_id, (text, source, label) in enumerate(
            zip(
                (TEXTS + BLANK_TEXTS) * 4,
                cycle(["train", "train", "test"]),
                cycle([2, 10, None, 3, 99]),
            )
        )
    ],
    "teacher_outputs": list(
        enumerate(
            [
                answer(("LABEL_1", 0.7), ("LABEL_0", 0.3)),
                answer((" NonUrgent\u00a0", 0.7), ("1", 0.3)),
                answer(
                    ("urgent", 0.5), ("0", 0.5), ("LABEL_2", 0.9), (None, 0.9), None
                ),
                answer(("urgent", 0.9), ("non_urgent", 0.9)),
                answer(("urgent", NAN), ("non-urgent", 0.2), ("Urgent", 0.8)),
                answer(("urgent", 0.8), ("non-urgent", 0.2), ("1", None)),
                answer(("urgent", 0.8), ("non-urgent", NAN)),
                answer(("urgent", 0.8)),
                answer(),
                None,
            ]
        )
    ),
    "labeled_abstracts": [
        make_labeled_row(1000 - i, *values)
        for i, values in enumerate(
            zip(
                (TEXTS[1::2] + TEXTS[:1] + BLANK_TEXTS) * 3,
                cycle(SCORE_PAIRS),
                cycle(STORED_LEVELS),
                cycle(["zeta|alpha", "zeta", None, "", "zeta| zeta|zeta|"]),
                cycle(RUN_SETTINGS),
            )
        )
    ],
    "split_abstracts": [
        (row_id, split, text.strip(), level)
        for row_id, (text, split, level) in enumerate(
            zip(
                TEXTS * 3,
                cycle(["train", "train", "validation", "train", "test"]),
                cycle(LEVELS),
            )
        )
    ],
    "model_terms": [
        (version, term, idf, *(round(weight * scale, 2) for weight in weights))
        for version, scale in (("v1", 0.1), ("v2", 1.0), ("v2_compact", -0.5))
        for term, idf, *weights in (
            ("", 1.0, 0.5, 0.5, -1.0),
            ("severe", 2.0, -1.0, 0.0, 3.0),
            ("acute pain", 3.5, -0.5, 0.1, 2.0),
            ("pain mild", 1.5, 1.0, 0.3, 0.0),
            ("mild", 1.2, 2.0, 0.0, -2.0),
            ("要旨 なし", 4.0, 0.0, 0.0, 5.0),
        )
    ],
    "model_predictions": [
        (
            prediction_id,
            model,
            backend,
            text_id,
            "test" if text_id % 3 == 0 and model != "b" else "validation",
            *rest,
        )
        for prediction_id, ((model, text_id, backend), *rest) in enumerate(
            zip(
                product("abc", range(12), ["native", "portable"]),
                cycle([NORMAL, NORMAL, ATTENTION, ATTENTION, None]),
                cycle([NORMAL, URGENT, ATTENTION, NORMAL, "atencao", ATTENTION, None]),
                cycle(PROBABILITY_LISTS),
                cycle([1.5, 0.0, NAN, 2.5, None, 1.5, 900.0]),
            )
        )
    ]
    + [
        (100 + i, model, "native", i, "validation", level, level, None, None)
        for i, (model, level) in enumerate(product(["tied y", "tied x"], LEVELS))
    ]
    + [
        (
            200,
            "lonely",
            "portable",
            1,
            "test",
            URGENT,
            URGENT,
            PROBABILITY_LISTS[0],
            0.0,
        )
    ],
    "metric_reports": list(enumerate(REPORTS)),
    "predict_requests": [
        (i, at(i * 600), body)
        for i, body in enumerate(REQUEST_BODIES)
        for _ in range(1 + i % 2)
    ],
    "request_log": [
        (at(second), instance, method, endpoint, status, duration, level)
        for second, instance, (method, endpoint, status, level), duration in zip(
            [0, 0, 9.999999, 10, 60, 3599.5, 3600, 5340, 5340.001, 5395, 5400] * 24,
            cycle(["main", "main", "main", "main", "spare"]),
            cycle(ROUTES),
            cycle([0.005, 0.0051, 0.0, NAN, 10.0, 11.0, 0.25, 0.25, None]),
        )
    ]
    + [
        (at(5401), "spare", "GET", "/favicon.ico", 404, None, None),
        (at(1), "spare", "PUT", "/slow", 200, NAN, None),
    ],
    "counter_scrapes": [
        (at(second + delay), instance, *series, float(value * (1 + i)))
        for instance, delay in (("a", 0), ("b", 3))
        for i, series in enumerate(SERIES)
        for second, value in COUNTER_SAMPLES[i % 3 :]
    ]
    + [(at(90_000.5), "c", "requests_total", "GET", "/once", 200, None, 7.0)],
}
