"""Test that top-k term selection from frequency summaries exactly matches a full count."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from acuity.functions.terms import Analyzer
from acuity.operators import frequent_terms
from acuity.operators.frequent_terms import (
    TermSelection,
    count_all_terms,
    most_frequent_terms,
    find_candidate_terms,
)
from tests.support import make_df, work_done


@pytest.fixture(autouse=True)
def small_summaries(monkeypatch):
    monkeypatch.setattr(frequent_terms, "MAX_COUNTERS", 1000)


def corpus(spark, exponent):
    """Return Zipf-distributed texts and their DataFrame, where the word of rank r has weight `r ** -exponent`."""
    rng, ranks = random.Random(0), range(1, 5000)
    words = rng.choices(
        [f"w{rank}" for rank in ranks], [rank**-exponent for rank in ranks], k=90_000
    )
    texts = [
        " ".join(words[start : start + 30]) for start in range(0, len(words), 30)
    ] + [None, ""]
    return texts, make_df(spark, "medical_abstract string", [(text,) for text in texts])


def brute_force_frequent_terms(texts, selection):
    tokenized = [re.findall(r"\w\w+", text or "") for text in texts]
    terms_by_doc = [[*words, *map(" ".join, pairwise(words))] for words in tokenized]
    total_counts, doc_counts = (
        Counter(term for doc_terms in terms_by_doc for term in container(doc_terms))
        for container in (list, set)
    )
    eligible = [
        term
        for term in total_counts
        if selection.min_rows <= doc_counts[term] <= selection.max_rows
    ]
    top_terms = sorted(eligible, key=lambda term: (-total_counts[term], term))[
        : selection.k
    ]
    return [
        {"term": term, "doc_count": doc_counts[term], "total_count": total_counts[term]}
        for term in top_terms
    ]


def test_overflowing_summaries_find_exact_top_terms_with_less_shuffle(spark):
    (texts, df), selection = corpus(spark, 1), TermSelection(
        40, min_rows=2, max_rows=2000
    )
    with work_done(spark) as summary_metrics:
        top_terms = find_candidate_terms(
            df, Analyzer(), selection.shortlist_size
        ).winners(selection)
    with work_done(spark) as full_count_metrics:
        assert (
            top_terms.to_pylist()
            == count_all_terms(df, Analyzer(), selection).to_pylist()
        )
    assert top_terms.to_pylist() == brute_force_frequent_terms(texts, selection)
    assert summary_metrics["bytes_shuffled"] < full_count_metrics["bytes_shuffled"] / 8


def test_top_terms_are_exact_when_uniform_counts_make_summaries_inconclusive(spark):
    (texts, df), selection = corpus(spark, 0), TermSelection(40)
    candidates = find_candidate_terms(df, Analyzer(), selection.shortlist_size)
    candidate_terms = set(candidates.totals["term"].to_pylist())
    non_candidates = (
        entry
        for entry in brute_force_frequent_terms(texts, TermSelection(1000))
        if entry["term"] not in candidate_terms
    )
    assert (
        candidates.winners(selection) is None
        and next(non_candidates)["total_count"] <= candidates.ceiling
    )
    assert most_frequent_terms(
        df, Analyzer(), selection
    ).to_pylist() == brute_force_frequent_terms(texts, selection)


@pytest.mark.parametrize("texts", [[], [None, "", "-"], ["aa bb aa", "bb"]])
def test_handles_fewer_terms_than_requested(spark, texts):
    df = make_df(spark, "medical_abstract string", [(text,) for text in texts])
    assert most_frequent_terms(
        df, Analyzer(), TermSelection(9)
    ).to_pylist() == brute_force_frequent_terms(texts, TermSelection(9))
