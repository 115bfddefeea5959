"""Test Spark and Arrow whitespace stripping, tokenization and term counts against a pure Python reference."""

import math
import sys
import unicodedata
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acuity.functions import text
from acuity.functions.sql import literal
from acuity.functions.terms import Analyzer, Vocabulary
from tests.awkward_rows import BLANK_TEXTS, TEXTS
from tests.support import make_df

STOP_WORDS = ("of", "the", "aa")

# Lowercasing turns İ into two code points, and Σ into one of two letters depending on its place in the word.
SAMPLES = [*TEXTS, *filter(None, BLANK_TEXTS), "İSTANBUL İİ ΟΔΟΣ ΟΔΟΣ.Α ΣΑΣ straße ǅx"]


def reference_tokenize(sample):
    runs = groupby(
        sample.lower(),
        lambda char: char == "_" or unicodedata.category(char)[0] in "LN",
    )
    return [
        token for is_word, run in runs if is_word and len(token := "".join(run)) > 1
    ]


def reference_term_counts(sample, ngram_range):
    words = [
        token for token in reference_tokenize(sample or "") if token not in STOP_WORDS
    ]
    ngram_sizes = range(ngram_range[0], ngram_range[1] + 1)
    return Counter(
        " ".join(words[i : i + n])
        for n in ngram_sizes
        for i in range(len(words) - n + 1)
    )


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(text.WHITE_SPACE) == {
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    }


def test_spark_expressions_match_python_reference(spark):
    samples_df = make_df(spark, "sample string", [(sample,) for sample in SAMPLES])
    samples_df = samples_df.withColumn("words", text.tokenize("sample", STOP_WORDS))
    actual_df = samples_df.select(
        "sample",
        text.strip_whitespace("sample"),
        text.tokenize("sample"),
        text.ngrams("words", (1, 3)),
    )
    for sample, stripped, tokens, terms in actual_df.collect():
        assert stripped == sample.strip()
        assert tokens == reference_tokenize(sample)
        assert Counter(terms) == reference_term_counts(sample, (1, 3))
    for sample, n_tokens in samples_df.select(
        "sample", text.token_count("sample")
    ).collect():
        assert n_tokens == len(reference_tokenize(sample)) + 2


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.sampled_from(SAMPLES)
        | st.text("aAbΣİé\u0301_²-. \n\x1f\xa0", max_size=30),
        max_size=8,
    ),
    st.sampled_from([(1, 1), (1, 2), (2, 2), (2, 4)]),
    st.integers(0, 2),
)
def test_batch_term_counts_match_python_reference(samples, ngram_range, offset):
    count_matrix, terms = Analyzer(STOP_WORDS, ngram_range).count(
        pa.array(samples, pa.string())[offset:]
    )
    actual = [Counter() for _ in samples[offset:]]
    for row, column, count in zip(
        count_matrix.row, count_matrix.column, count_matrix.value
    ):
        actual[row][terms[column].as_py()] = count
    assert actual == [
        reference_term_counts(sample, ngram_range) for sample in samples[offset:]
    ]


@pytest.mark.parametrize(
    ("sublinear", "frequency"), [(True, 1 + math.log(3)), (False, 3)]
)
def test_weights_are_l2_normalized_tfidf(sublinear, frequency):
    vocabulary = Vocabulary(
        Analyzer(STOP_WORDS),
        pa.array(["pain", "pain free"]),
        np.array([2.0, 5.0]),
        sublinear,
    )
    tfidf_matrix = vocabulary.weigh(
        pa.array(["unknown", "Pain, pain, pain of the free", None])
    )
    raw_weights = np.array([frequency * 2.0, 5.0])
    assert tfidf_matrix.offsets().tolist() == [0, 0, 2, 2]
    assert tfidf_matrix.value == pytest.approx(
        raw_weights / np.linalg.norm(raw_weights)
    )


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "\\u0041 \\%",
        "a\nb\x1f",
        0.1,
        1e-300,
        -5,
        True,
        None,
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )
