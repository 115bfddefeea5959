"""Test that per-task memory for term extraction is bounded by slice size, regardless of Spark's batch size."""

import pyarrow as pa
import pytest

from acuity.functions.terms import Analyzer
from acuity.operators import features, frequent_terms
from acuity.operators.frequent_terms import TEXT, TermSelection
from acuity.settings import FeatureSettings


def test_term_counts_and_weights_are_computed_in_bounded_slices(spark, monkeypatch):
    class SizeCheckingAnalyzer(Analyzer):
        def words(self, texts):
            assert texts.nbytes < 2.5 * 1024**2
            return Analyzer.words(self, texts)

    monkeypatch.setattr(frequent_terms, "MAX_COUNTERS", 100)
    text_expr = f"concat(repeat('persistent cough ', 1000), 'bed', id) AS {TEXT}"
    texts_df = spark.range(0, 300, 1, 1).selectExpr("id", text_expr)
    analyzer = SizeCheckingAnalyzer()
    settings = FeatureSettings(max_df=1, max_features=3)
    terms = ["cough", "persistent", "persistent cough"]
    expected_counts = [
        {"term": term, "doc_count": 300, "total_count": 300_000} for term in terms
    ]

    vocabulary_table = features.build_vocabulary_table(
        texts_df, 300, analyzer, settings
    )
    assert (
        vocabulary_table.drop_columns(["term_index", "idf"]).to_pylist()
        == expected_counts
    )
    assert (
        frequent_terms.count_all_terms(texts_df, analyzer, TermSelection(3)).to_pylist()
        == expected_counts
    )
    assert features.term_counts(texts_df, analyzer).count() == 300 * 6

    vocabulary = features.to_vocabulary(vocabulary_table, analyzer, settings)
    weights = features.term_weights(texts_df, vocabulary).collect()
    assert [(row.id, row.term) for row in weights] == [
        (i, term) for i in range(300) for term in terms
    ]
    assert [row.weight for row in weights] == pytest.approx([3**-0.5] * 900)
    assert [
        row.id for row in features.feature_vectors(texts_df, vocabulary).collect()
    ] == list(range(300))


def test_slice_batches_preserves_whole_texts_and_order(monkeypatch):
    monkeypatch.setattr(frequent_terms, "SLICE_BYTES", 4)
    batch = pa.record_batch({TEXT: ["ab", None, "cd", "a very long text", "", "e"]})
    slices = [
        batch_slice[TEXT].to_pylist()
        for batch_slice in frequent_terms.slice_batches([batch.slice(0, 0), batch])
    ]
    assert slices == [["ab", None, "cd"], ["a very long text"], ["", "e"]]
