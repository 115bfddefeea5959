"""Term counts, vocabulary fitting and TF-IDF features for the `medical_abstract` column.

All per-text computation happens map-side. Only bounded summaries of term totals are shuffled (see `frequent_terms`),
so a term that appears in every text costs one shuffle row per task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, unwrap_udt
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from acuity.errors import DataError
from acuity.functions.terms import Analyzer, SparseRows, Vocabulary
from acuity.functions.vectors import vectors_to_sparse_rows, to_packed, to_vectors
from acuity.operators.frequent_terms import (
    TEXT,
    Batches,
    TermSelection,
    slice_batches,
    most_frequent_terms,
)
from acuity.settings import FeatureSettings

FEATURES = "features"

# Cached size of one sparse entry (weight and index), and the fixed overhead per row.
CELL_BYTES, ROW_BYTES = 12, 24

# Partition size bounds: smaller ones take less time per solver step than a task launch, larger ones strain the heap.
MIN_PART_BYTES = 16 * 1024**2
MAX_PART_BYTES = 128 * 1024**2

# Token pattern for frequency reports: three or more ASCII letters, with hyphens allowed after the first.
CONTENT_WORD_REGEX = r"\b[a-z][a-z-]{2,}\b"


def term_counts(df: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return one row per text and distinct term, with the other input columns, `term` and `term_count`."""

    def count_terms(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield _explode_sparse_entries(
                batch, *analyzer.count(batch[TEXT]), "term_count"
            )

    return df.mapInArrow(
        count_terms,
        _replace_text_in_schema(df, term=StringType(), term_count=LongType()),
    )


def term_weights(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per text and in-vocabulary term, with the other input columns, `term` and its TF-IDF `weight`."""

    def compute_weights(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield _explode_sparse_entries(
                batch, vocabulary.weigh(batch[TEXT]), vocabulary.terms, "weight"
            )

    return df.mapInArrow(
        compute_weights,
        _replace_text_in_schema(df, term=StringType(), weight=DoubleType()),
    )


def feature_vectors(
    df: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Replace the text column with TF-IDF `features`: sparse MLlib vectors, or binary-encoded vectors if `packed`."""
    return vectorize(df, vocabulary.weigh, len(vocabulary), packed)


def vectorize(
    df: DataFrame,
    featurize: Callable[[pa.Array], SparseRows],
    n_features: int,
    packed: bool = False,
) -> DataFrame:
    """Replace the text column with sparse `features` vectors, computed by calling `featurize` on each batch."""
    encode, data_type = (
        (to_packed, BinaryType()) if packed else (to_vectors, VectorUDT())
    )

    def vectorize_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield batch.drop_columns(TEXT).append_column(
                FEATURES, encode(featurize(batch[TEXT]), n_features)
            )

    return df.mapInArrow(
        vectorize_batches, _replace_text_in_schema(df, features=data_type)
    )


def pack_features(df: DataFrame, n_features: int) -> DataFrame:
    """Convert the MLlib vectors in `features` to the packed binary format."""

    @arrow_udf(BinaryType())
    def pack(vectors: pa.Array) -> pa.Array:
        return to_packed(vectors_to_sparse_rows(vectors), n_features)

    return df.withColumn(FEATURES, pack(unwrap_udt(FEATURES)))


def repartition_evenly(df: DataFrame, n_rows: int, n_entries: int) -> DataFrame:
    """Repartition vectors that will be read many times into equal partitions, regardless of the input file layout."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        compute_num_partitions(ROW_BYTES * n_rows + CELL_BYTES * n_entries, n_cores)
    )


def compute_num_partitions(n_bytes: int, n_cores: int) -> int:
    """Return a partition count that targets one per core, subject to the minimum and maximum partition sizes."""
    return max(
        1, min(n_cores, n_bytes // MIN_PART_BYTES), math.ceil(n_bytes / MAX_PART_BYTES)
    )


def top_terms(
    df: DataFrame,
    stop_words: tuple[str, ...],
    n_words: int,
    k: int = 15,
    min_rows: int = 5,
) -> DataFrame:
    """Return the `k` most frequent n-grams of `n_words` content words that appear in at least `min_rows` rows."""
    analyzer = Analyzer(stop_words, (n_words, n_words), CONTENT_WORD_REGEX)
    top_k = most_frequent_terms(df, analyzer, TermSelection(k, min_rows))
    ranks = np.arange(1, len(top_k) + 1, dtype=np.int32)
    columns = {
        "place": ranks,
        "term": top_k["term"],
        "n_occurrences": top_k["total_count"],
        "n_rows": top_k["doc_count"],
    }
    return df.sparkSession.createDataFrame(pa.table(columns))


def vocabulary_selection(n_rows: int, settings: FeatureSettings) -> TermSelection:
    """Build the `TermSelection` that applies `max_features`, `min_df` and `max_df` to a corpus of `n_rows` rows."""
    return TermSelection(
        settings.max_features,
        settings.min_df,
        math.floor(Fraction(str(settings.max_df)) * n_rows),
    )


def with_idf(selected_terms: pa.Table, n_rows: int) -> pa.Table:
    """Sort the selected terms by code point and add `term_index` and `idf`."""
    if not len(selected_terms):
        raise DataError(
            "no term is left for the vocabulary; lower min_df or raise max_df"
        )
    sorted_terms = selected_terms.sort_by("term")
    idf = np.log((1 + n_rows) / (1 + sorted_terms["doc_count"].to_numpy())) + 1
    return sorted_terms.add_column(
        1, "term_index", [np.arange(len(sorted_terms), dtype=np.int32)]
    ).append_column("idf", [idf])


def to_vocabulary(
    table: pa.Table, analyzer: Analyzer, settings: FeatureSettings
) -> Vocabulary:
    terms = table["term"].combine_chunks().cast(pa.string())
    return Vocabulary(analyzer, terms, table["idf"].to_numpy(), settings.sublinear_tf)


def build_vocabulary_table(
    train_df: DataFrame, n_rows: int, analyzer: Analyzer, settings: FeatureSettings
) -> pa.Table:
    """Return the vocabulary with its counts. It has at most `settings.max_features` rows, whatever the input size."""
    return with_idf(
        most_frequent_terms(train_df, analyzer, vocabulary_selection(n_rows, settings)),
        n_rows,
    )


def learn_vocabulary(
    train_df: DataFrame,
    n_rows: int,
    stop_words: tuple[str, ...],
    settings: FeatureSettings,
) -> Vocabulary:
    """Fit the vocabulary on `train_df`, which has `n_rows` rows."""
    return fit_vocabularies(
        train_df, n_rows, stop_words, settings, [settings.max_features]
    )[0]


def fit_vocabularies(
    train_df: DataFrame,
    n_rows: int,
    stop_words: tuple[str, ...],
    settings: FeatureSettings,
    sizes: Sequence[int],
) -> list[Vocabulary]:
    """Fit one vocabulary per `max_features` value in `sizes`, reusing the same term counts."""
    analyzer = Analyzer(stop_words, settings.ngram_range)
    ranked_terms = most_frequent_terms(
        train_df,
        analyzer,
        replace(vocabulary_selection(n_rows, settings), k=max(sizes)),
    )
    return [
        to_vocabulary(with_idf(ranked_terms.slice(0, size), n_rows), analyzer, settings)
        for size in sizes
    ]


def _replace_text_in_schema(df: DataFrame, **new_columns: DataType) -> StructType:
    other_fields = [field for field in df.schema if field.name != TEXT]
    return StructType(
        other_fields
        + [StructField(name, data_type) for name, data_type in new_columns.items()]
    )


def _explode_sparse_entries(
    batch: pa.RecordBatch, entries: SparseRows, terms: pa.Array, value_col: str
) -> pa.RecordBatch:
    other_columns = {
        column: batch[column].take(entries.row)
        for column in batch.schema.names
        if column != TEXT
    }
    return pa.record_batch(
        {**other_columns, "term": terms.take(entries.column), value_col: entries.value}
    )
