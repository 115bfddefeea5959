"""Term counts cached on the executors, so that fits with different vocabularies tokenize the texts only once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, unwrap_udt

from acuity.functions.terms import SparseRows, Vocabulary
from acuity.functions.vectors import vectors_to_sparse_rows, to_vectors
from acuity.operators.features import FEATURES, repartition_evenly, vectorize
from acuity.operators.frames import cached
from acuity.settings import require


@dataclass(frozen=True, eq=False)
class TermCache:
    """Cached `rows` in which each text is replaced by a sparse vector of term frequencies, indexed by `terms`."""

    rows: DataFrame
    terms: pa.Array

    def where(self, condition: str) -> TermCache:
        return replace(self, rows=self.rows.where(condition))

    def feature_vectors(self, vocabulary: Vocabulary) -> DataFrame:
        """Return the rows with TF-IDF `features` for one of the cached vocabularies, without a shuffle.

        A job that reads only the other columns skips both loading the counts and weighting them.
        """
        vocab_indices = (
            pc.index_in(self.terms, vocabulary.terms).fill_null(-1).to_numpy()
        )

        @arrow_udf(VectorUDT())
        def compute_tfidf(vectors: pa.Array) -> pa.Array:
            n_rows, row_idx, col_idx, values = vectors_to_sparse_rows(vectors)
            in_vocab = vocab_indices[col_idx] >= 0
            counts = SparseRows(
                n_rows,
                row_idx[in_vocab],
                vocab_indices[col_idx[in_vocab]],
                values[in_vocab],
            )
            return to_vectors(vocabulary.weigh_counts(counts), len(vocabulary))

        return self.rows.withColumn(FEATURES, compute_tfidf(unwrap_udt(FEATURES)))


@contextmanager
def cached_terms(
    texts: DataFrame, n_rows: int, vocabularies: Sequence[Vocabulary]
) -> Iterator[TermCache]:
    """Count the terms of all the vocabularies in the `n_rows` texts, and cache the counts until the context exits."""
    analyzer = vocabularies[0].analyzer
    require(
        all(other.analyzer == analyzer for other in vocabularies),
        "the vocabularies must share their analyzer",
    )
    terms = (
        pa.concat_arrays([vocabulary.terms for vocabulary in vocabularies])
        .unique()
        .sort()
    )
    counts_df = vectorize(
        texts, lambda batch: analyzer.count(batch, terms)[0], len(terms)
    )
    n_cells = max(vocabulary.n_cells(n_rows) for vocabulary in vocabularies)
    with cached(repartition_evenly(counts_df, n_rows, n_cells)) as cached_df:
        # Materialize the cache eagerly; otherwise concurrent fits would each start populating it.
        cached_df.count()
        yield TermCache(cached_df, terms)
