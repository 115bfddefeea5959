"""Term counts and TF-IDF weights for one Arrow batch of texts.

Spark evaluates lambdas over string arrays one element at a time, which makes bigrams the most expensive
part of training and scoring. This module dictionary-encodes the words once per batch, so that n-grams and counts
can be computed with vectorized integer arithmetic.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Python `re` equivalent of `acuity.functions.text.TOKEN_PATTERN`.
TOKEN_REGEX = r"\w{2,}"


class SparseRows(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, sorted by row and then by column."""

    n_rows: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def offsets(self) -> np.ndarray:
        """Return the CSR row offsets: the start index of each row, followed by the total number of entries."""
        return np.searchsorted(self.row, np.arange(self.n_rows + 1)).astype(np.int32)


@dataclass(frozen=True)
class Analyzer:
    """Extracts terms from texts by lowercasing, tokenizing with `pattern`, removing stop words and building n-grams.

    A match of `pattern` must not span whitespace.
    """

    stop_words: tuple[str, ...] = ()
    ngram_range: tuple[int, int] = (1, 2)
    pattern: str = TOKEN_REGEX

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Tokenize the texts. Return each token's row index and word ID, in text order, and the word dictionary."""
        chunks = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded_chunks = chunks.flatten().dictionary_encode()
        find_tokens = re.compile(self.pattern).findall
        stop_words = frozenset(self.stop_words)
        chunk_words = pa.array(
            [
                [w for w in find_tokens(chunk.lower()) if w not in stop_words]
                for chunk in encoded_chunks.dictionary.to_pylist()
            ],
            pa.list_(pa.string()),
        )
        encoded_words = chunk_words.flatten().dictionary_encode()
        word_ids = pa.ListArray.from_arrays(
            chunk_words.offsets, encoded_words.indices
        ).take(encoded_chunks.indices)
        token_counts = np.diff(word_ids.offsets.take(chunks.offsets))
        return (
            np.repeat(np.arange(len(texts)), token_counts),
            word_ids.flatten().to_numpy(),
            encoded_words.dictionary,
        )

    def word_counts(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.bincount(self.words(texts)[0], minlength=len(texts))

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the row index and term ID of each term occurrence, and the term dictionary."""
        row, word_ids, words = self.words(texts)
        min_n, max_n = self.ngram_range
        starts = np.arange(len(word_ids))
        ngram_ids = word_ids
        ngrams = words
        rows, term_ids, terms = [], [], []
        for n in range(1, max_n + 1):
            if n > 1:
                in_same_row = np.append(row, -1)[starts + n - 1] == row[starts]
                starts = starts[in_same_row]
                pair_keys = (
                    ngram_ids[in_same_row].astype(np.int64) << 32
                    | word_ids[starts + n - 1]
                )
                encoded = pa.array(pair_keys).dictionary_encode()
                prefix_ids, last_word_ids = np.divmod(
                    encoded.dictionary.to_numpy(), 1 << 32
                )
                ngram_ids = encoded.indices.to_numpy()
                ngrams = pc.binary_join_element_wise(
                    ngrams.take(prefix_ids), words.take(last_word_ids), " "
                )
            if n >= min_n:
                rows.append(row[starts])
                term_ids.append(ngram_ids + sum(map(len, terms)))
                terms.append(ngrams)
        return np.concatenate(rows), np.concatenate(term_ids), pa.concat_arrays(terms)

    def count(
        self, texts: pa.Array, vocabulary: pa.Array | None = None
    ) -> tuple[SparseRows, pa.Array]:
        """Return the term count matrix and the term of each column. If given, `vocabulary` defines the columns."""
        row, column, terms = self.occurrences(texts)
        if vocabulary is not None:
            column = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[column]
            in_vocabulary = column >= 0
            row = row[in_vocabulary]
            column = column[in_vocabulary]
            terms = vocabulary
        cell_keys, counts = np.unique(row << 32 | column, return_counts=True)
        return (
            SparseRows(len(texts), cell_keys >> 32, cell_keys & 0xFFFFFFFF, counts),
            terms,
        )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A model's terms and their inverse document frequencies."""

    analyzer: Analyzer
    terms: pa.Array
    idf: np.ndarray
    sublinear_tf: bool = True

    def __len__(self) -> int:
        return len(self.terms)

    def n_cells(self, n_rows: int) -> int:
        """Estimate the number of non-zero weights in `n_rows` texts from each term's document frequency."""
        return round(n_rows * np.exp(1 - self.idf).sum())

    def weigh(self, texts: pa.Array) -> SparseRows:
        """Compute L2-normalized TF-IDF weights. A text with no in-vocabulary terms has no entries."""
        return self.weigh_counts(self.analyzer.count(texts, self.terms)[0])

    def weigh_counts(self, counts: SparseRows) -> SparseRows:
        """Compute L2-normalized TF-IDF weights from precomputed term counts."""
        tfidf = (
            1 + np.log(counts.value) if self.sublinear_tf else counts.value
        ) * self.idf[counts.column]
        norms = np.sqrt(np.bincount(counts.row, tfidf * tfidf, counts.n_rows))
        return counts._replace(value=tfidf / norms[counts.row])
