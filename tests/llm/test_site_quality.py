from collections import Counter

import numpy as np
import pytest

from acuity.llm import queries, site_quality
from acuity.llm.site_quality import (
    SiteExpressions,
    keep_good_documents,
    score_documents,
    site_priors,
)
from tests.llm.corpus import (
    collect_by_id,
    get_executed_plan,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, records

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_recovers_variance_components_of_simulated_hierarchy(spark):
    rng = np.random.default_rng(0)
    site_means = 0.6 + rng.normal(0, 0.15, (200, 1)) + rng.normal(0, 0.05, (200, 5))
    sizes = rng.integers(1, 40, site_means.shape)
    rows = [
        (*site, vote)
        for site, mean in np.ndenumerate(site_means)
        for vote in rng.normal(mean, 0.2, sizes[site])
    ]
    votes = make_df(spark, "h int, p int, vote double", rows).select(
        SiteExpressions("h", "p").column, "vote"
    )
    priors = site_priors(votes)
    estimates = priors.mean, *np.sqrt(
        [priors.between_hosts, priors.between_paths, priors.within_paths]
    )
    assert estimates == pytest.approx((0.6, 0.15, 0.05, 0.2), rel=0.15)


def test_priors_match_leave_one_out_posterior_and_threshold_is_inclusive(
    spark, monkeypatch
):
    rng, fitted_models = np.random.default_rng(1), []
    hosts = rng.integers(0, 8, 200)
    paths = rng.integers(0, 3, 200)
    is_good = rng.random(200) < 0.2 + 0.06 * hosts + 0.3 * (paths == hosts % 3)
    # The low-quality texts are deliberately corrupted.
    texts = [
        generate_text(i, 40).replace(" ", " " if good else "$$ ")
        for i, good in enumerate(is_good)
    ]
    docs = make_df(
        spark,
        "doc_id bigint, text string, h int, p int",
        zip(range(200), texts, hosts, paths),
    )
    labels = make_df(spark, LABELS_SCHEMA, enumerate(is_good.astype(int)))
    for name in ("fit_classifier", "site_priors"):
        original = getattr(site_quality, name)
        monkeypatch.setattr(
            site_quality,
            name,
            lambda *args, original=original: fitted_models.append(original(*args))
            or fitted_models[-1],
        )
    scores = collect_by_id(score_documents(docs, labels, SiteExpressions("h", "p")))

    classifier, hierarchy = fitted_models
    text_probabilities = np.array([scores[i]["text_probability"] for i in range(200)])
    votes = (text_probabilities - classifier.on_bad) / (
        classifier.on_good - classifier.on_bad
    )
    same_host = hosts[:, None] == hosts
    covariance = same_host * (
        hierarchy.between_hosts + (paths[:, None] == paths) * hierarchy.between_paths
    )
    precision = np.linalg.inv(covariance + hierarchy.within_paths * np.eye(200))
    expected_priors = votes - precision @ (votes - votes.mean()) / precision.diagonal()
    assert min(hierarchy.between_hosts, hierarchy.between_paths) > 0
    assert [scores[i]["site_prior"] for i in range(200)] == pytest.approx(
        expected_priors.clip(0.01, 0.99), abs=1e-5
    )

    threshold = sorted(row["probability"] for row in scores.values())[50]
    monkeypatch.setattr(site_quality, "site_priors", lambda _: hierarchy)
    filtered_docs = collect_by_id(
        keep_good_documents(docs, labels, SiteExpressions("h", "p"), threshold)
    )
    assert filtered_docs.keys() == {
        doc_id for doc_id, row in scores.items() if row["probability"] >= threshold
    }


def test_site_priors_resolve_ambiguous_texts_and_sparse_sites_shrink_to_parent(spark):
    # Junk texts are deliberately corrupted. Ambiguous ("doubtful") texts are labelled good and bad equally often.
    transforms = {
        "clean": str,
        "junk": lambda text: text.replace(" ", "$$$ "),
        "doubtful": str.upper,
    }
    kinds_by_site = {
        "good.example/a": ["clean"] * 60,
        "good.example/b": ["clean"] * 60,
        "good.example/spam": ["junk"] * 40,
    }
    kinds_by_site |= {f"good.example/{n}": ["clean"] * 9 for n in range(6)}
    kinds_by_site |= {
        f"bad.example/{n}": ["junk"] * 24 + ["clean"] * 6 for n in range(5)
    }
    kinds_by_site |= {"mixed.example/a": ["doubtful"] * 60}
    rows = [
        (f"http://{site}/page", kind)
        for site, kinds in kinds_by_site.items()
        for kind in kinds
    ]
    labels = [
        (i, int(kind == "clean" or kind == "doubtful" and i % 2))
        for i, (_, kind) in enumerate(rows)
    ]
    eval_sites = [
        "www.good.example/a",
        "good.example/new",
        "new.example/a",
        "bad.example/new",
        "good.example/spam",
    ]
    rows += [(f"https://{site}/x", "doubtful") for site in eval_sites]
    docs = [
        (i, transforms[kind](generate_text(0 if kind == "doubtful" else i, 50)), url)
        for i, (url, kind) in enumerate(rows)
    ]

    docs = make_df(spark, "doc_id bigint, text string, url string", docs)
    scores = collect_by_id(
        score_documents(
            docs, make_df(spark, LABELS_SCHEMA, labels), SiteExpressions.from_url()
        )
    )
    known_path, new_path, new_host, bad_host, bad_path = (
        scores[len(labels) + i]["probability"] for i in range(5)
    )
    assert known_path > new_path > new_host > bad_host > bad_path
    assert (
        known_path > 0.9 and new_host == pytest.approx(0.5, abs=0.1) and bad_path < 0.1
    )


def test_held_out_accuracy_with_limited_training_rows(spark, tables):
    docs, labels = (
        spark.read.parquet(f"{tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scores = collect_by_id(
        score_documents(
            docs,
            labels.where("doc_id % 2 = 0"),
            queries.DOCUMENT_SITES,
            max_training_rows=150,
        )
    )
    held_out = records(labels.where("doc_id % 2 = 1"))
    confusion_matrix = Counter(
        (row["quality"], scores[row["doc_id"]]["probability"] >= 0.5)
        for row in held_out
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 1), (2, 1), (2, 0), (7, 1), (8, 1), (5, 0), (6, 0), (None, 0), (3, None)],
    ],
)
def test_handles_edge_case_rows_with_and_without_labels(spark, labels):
    docs = make_edge_case_documents(spark)
    filtered_docs = keep_good_documents(
        docs, make_df(spark, LABELS_SCHEMA, labels), queries.DOCUMENT_SITES
    )
    assert filtered_docs.dtypes == docs.dtypes and get_executed_plan(
        filtered_docs
    ).count("ArrowEvalPython") == bool(labels)
    assert sorted(map(repr, records(filtered_docs))) == sorted(
        repr(row) for row in records(docs) if (row["text"] or "").strip()
    )


def test_handles_empty_input(spark):
    assert not records(
        keep_good_documents(
            make_empty_documents(spark),
            make_df(spark, LABELS_SCHEMA, [(1, 1)]),
            queries.DOCUMENT_SITES,
        )
    )


def test_query_scores_every_document_and_sets_kept_flag_by_threshold(
    spark, small_tables
):
    scores = collect_by_id(queries.quality_scores(spark, small_tables))
    assert (
        len(scores) == spark.read.parquet(f"{small_tables}/documents.parquet").count()
    )
    assert {(row["kept"], row["probability"] >= 0.5) for row in scores.values()} == {
        (True, True),
        (False, False),
    }
