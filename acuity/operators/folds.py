"""Stratified k-fold assignment grouped by text, and per-fold vocabularies fitted on the remaining folds."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from acuity.errors import DataError
from acuity.functions.sql import exprs
from acuity.functions.terms import Analyzer, Vocabulary
from acuity.functions.text import fingerprint
from acuity.operators.features import to_vocabulary, vocabulary_selection, with_idf
from acuity.operators.frequent_terms import (
    TermCandidates,
    merge_term_totals,
    count_all_terms,
    recount_terms,
    find_candidate_terms,
)
from acuity.operators.sampling import shuffle
from acuity.settings import FeatureSettings
from acuity.sources.scratch import materialize

# Salt buckets for the fold assignment join. The rows of one text are spread over at most this many tasks.
N_SALTS = 1024


def assign_folds(df: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Add a 1-based `fold`. All rows of a text share a fold, stratified by the level of the text's lowest `row_id`.

    Each level's texts are randomly ordered and assigned round-robin, so its fold sizes differ by at most one text.
    Only fingerprints are ranked. Full rows are shuffled once, on a salted join key to avoid skew from duplicate texts.
    """
    salted_df = df.withColumns(
        {
            "text_key": fingerprint("medical_abstract"),
            "salt": expr(f"pmod(hash(row_id), {N_SALTS})"),
        }
    )
    agg_exprs = exprs(
        "min_by(triage_level, row_id) AS level", "collect_set(salt) AS salts"
    )
    text_keys_df = materialize(
        salted_df.groupBy("text_key").agg(*agg_exprs), "fold-texts"
    )
    assignments_df = shuffle(text_keys_df, "text_key", seed, ["level"]).selectExpr(
        "text_key", "explode(salts) AS salt", f"int(row_no % {n_folds} + 1) AS fold"
    )
    return salted_df.join(assignments_df.hint("merge"), ["text_key", "salt"]).drop(
        "text_key", "salt"
    )


def require_disjoint_folds(df: DataFrame) -> None:
    """Raise `DataError` if any text appears in more than one fold."""
    overlap_df = df.groupBy(fingerprint("medical_abstract")).agg(
        expr("min(fold) < max(fold) AS is_shared")
    )
    if n_shared := overlap_df.where("is_shared").count():
        raise DataError(f"{n_shared} text(s) are in more than one fold")


def fit_fold_vocabularies(
    df: DataFrame,
    train_row_counts: Mapping[int, int],
    stop_words: tuple[str, ...],
    settings: FeatureSettings,
) -> dict[int, Vocabulary]:
    """Fit a vocabulary for each fold on the `train_row_counts[fold]` rows outside that fold.

    All folds share one candidate set, counted per fold, since a term's count in a subset cannot exceed its total count.
    """
    analyzer = Analyzer(stop_words, settings.ngram_range)
    n_folds = len(train_row_counts)
    selections = {
        fold: vocabulary_selection(n_rows, settings)
        for fold, n_rows in train_row_counts.items()
    }
    n_candidates = (
        max(selection.shortlist_size for selection in selections.values())
        * n_folds
        // (n_folds - 1)
    )
    candidates = find_candidate_terms(df, analyzer, n_candidates)
    fold_totals = recount_terms(
        df, analyzer, candidates.totals["term"].combine_chunks(), col("fold")
    )
    vocabularies = {}
    for fold, selection in selections.items():
        selected_terms = TermCandidates(
            merge_term_totals(fold_totals.filter(pc.field("part") != fold)),
            candidates.ceiling,
        ).winners(selection)
        if selected_terms is None:
            selected_terms = count_all_terms(
                df.where(f"fold != {fold}"), analyzer, selection
            )
        vocabularies[fold] = to_vocabulary(
            with_idf(selected_terms, train_row_counts[fold]), analyzer, settings
        )
    return vocabularies
