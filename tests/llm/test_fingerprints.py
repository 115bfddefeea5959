from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, expr, struct

from acuity.llm.arrays import GOLDEN_GAMMA, mix64
from acuity.llm.fingerprints import (
    Fingerprinter,
    fingerprint_to_hex,
    extract_phrase_hashes,
)
from acuity.llm.phrases import MAX_PHRASE_SYMBOLS, parse, color_symbols
from tests.llm.corpus import (
    documents,
    replace_random_words,
    get_executed_plan,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, records

TEXTS = st.text("ab\0é😀 ", max_size=120) | st.text(max_size=60)


def parse_levels(text):
    return [
        list(zip(level.name.tolist(), level.start.tolist(), level.end.tolist()))
        for level in parse([text])
    ]


def mixed(value):
    return mix64(np.array([value % 2**64], np.uint64)).item()


def reference_parent_spans(symbols):
    """Compute the next level's spans with a non-vectorized reference implementation."""
    runs = [list(run) for _, run in groupby(symbols, lambda symbol: symbol[0])]
    colors = [
        (
            run[0][0]
            if len(run) == 1
            else mixed(mixed(run[0][0]) + int(GOLDEN_GAMMA) * len(run))
        )
        for run in runs
    ]
    for _ in range(4):
        bits = [
            0,
            *(
                next(bit for bit in range(64) if (a ^ b) >> bit & 1)
                for a, b in pairwise(colors)
            ),
        ]
        colors = [2 * bit + (color >> bit & 1) for bit, color in zip(bits, colors)]
    bounds = [
        0,
        *(
            i
            for i in range(1, len(runs) - 1)
            if colors[i - 1] < colors[i] > colors[i + 1]
        ),
        len(runs),
    ]
    assert max(colors) < 6 and all(
        end - start <= MAX_PHRASE_SYMBOLS for start, end in pairwise(bounds)
    )
    return [
        (runs[start][0][1], runs[end - 1][-1][2]) for start, end in pairwise(bounds)
    ]


def phrase_jaccard_similarity(*texts):
    left, right = (
        Counter(
            phrase_hash
            for level in parse_levels(t)
            for phrase_hash, i, j in level
            if j - i >= 8
        )
        for t in texts
    )
    return (left & right).total() / (left | right).total()


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    fingerprints_df = make_df(spark, "a string, b string", pairs).select(
        *(fingerprinter.fingerprint(name).alias(name) for name in "ab")
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprinter.likeness(col("a"), col("b"))
        ).collect()
    ]


@settings(deadline=None)
@given(TEXTS)
def test_phrase_spans_match_reference_at_every_level(text):
    previous_level = [(ord(char) + 1, i, i + 1) for i, char in enumerate(text)]
    for level in parse_levels(text):
        assert [phrase[1:] for phrase in level] == reference_parent_spans(
            previous_level
        )
        previous_level = level
    assert [phrase[1:] for phrase in previous_level] == [(0, len(text))] * bool(text)


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_phrase_hashes_are_collision_free_and_batch_independent(texts):
    batch_phrases = {
        phrase
        for level in parse(texts)
        for phrase in zip(*(column.tolist() for column in level))
    }
    assert batch_phrases == {
        (i, *phrase)
        for i, text in enumerate(texts)
        for level in parse_levels(text)
        for phrase in level
    }
    passages = {
        (phrase_hash, texts[i][start:end])
        for i, phrase_hash, start, end in batch_phrases
    }
    assert len(dict(passages)) == len(passages)


def test_adjacent_symbols_get_distinct_colors_when_only_high_bits_differ():
    symbols = np.random.default_rng(0).permutation(4096).astype(np.uint64) << 52
    colors = color_symbols(symbols, np.arange(4096) == 0)
    assert colors.max() < 6 and np.diff(colors).all()


@pytest.mark.parametrize("offset", [1, 2, 3, 7, 100, 1001])
def test_interior_phrases_are_shift_invariant(offset):
    passage = generate_text("passage", 3000)
    shifted_levels = parse_levels(
        generate_text("before", 400)[:offset] + passage + generate_text("after", 50)
    )
    for level, shifted_level in zip(parse_levels(passage), shifted_levels):
        assert {
            (phrase_hash, start + offset, end + offset)
            for phrase_hash, start, end in level[8:-4]
        } <= set(shifted_level)


def test_similarity_estimates_phrase_jaccard_and_decreases_with_edit_size(spark):
    text = generate_text("text", 600)
    variants = [
        text,
        f"x{text}",
        text[2000:] + text[:2000],
        replace_random_words(text, 0, 15),
        replace_random_words(text, 0, 90),
        generate_text("new", 600),
    ]
    exact = [phrase_jaccard_similarity(text, variant) for variant in variants]
    pairs = [(text, variant) for variant in variants]
    assert compute_similarities(
        spark, pairs, Fingerprinter(n_signatures=10_000)
    ) == pytest.approx(exact)
    assert compute_similarities(spark, pairs) == pytest.approx(exact, abs=0.15)
    assert (
        exact[0] == 1 and min(exact[1:3]) > 0.85 > exact[3] > exact[4] > 0.03 > exact[5]
    )


def test_matching_phrase_hashes_locate_shared_passage(spark):
    passage = generate_text("passage", 200)
    texts = [
        f"{generate_text(0, 31)} {passage}",
        f"{passage} {generate_text(1, 90)}",
        generate_text(2, 300),
        None,
    ]
    occurrences_df = (
        extract_phrase_hashes(documents(spark, texts))
        .groupBy("name")
        .agg(collect_list(struct("*")).alias("places"))
    )
    groups = [
        row["places"] for row in records(occurrences_df.where("size(places) > 1"))
    ]
    assert groups and all(
        {span["doc_id"] for span in spans} == {0, 1} for spans in groups
    )
    assert all(
        len({texts[span["doc_id"]][span["start"] : span["end"]] for span in spans}) == 1
        for spans in groups
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    hex_col = fingerprint_to_hex(col("print")).alias("print")
    result = docs.withColumn("print", Fingerprinter().fingerprint()).withColumn(
        "print", hex_col
    )
    rows = records(result)
    fingerprints = {(row["text"] or "", row.pop("print")) for row in rows}
    assert rows == records(docs) and "Exchange" not in get_executed_plan(result)
    assert (
        len(fingerprints)
        == len(dict(fingerprints))
        == len(set(dict(fingerprints).values()))
    )
    assert (
        dict(fingerprints)[""] == f"{0:016}:{0:08}"
        and max(map(len, dict(fingerprints).values())) == 17 + 8 * 64
    )
    assert compute_similarities(
        spark, [(None, ""), ("", "a"), ("a" * 10**6, "a" * 10**6), ("ab" * 10**5, "")]
    ) == [1, 0, 1, 0]
    invalid_utf8_col, sanitized_col = (
        Fingerprinter().fingerprint(expr(text)) for text in ("string(X'61FF')", r"'a�'")
    )
    assert spark.range(1).select(invalid_utf8_col == sanitized_col).first()[0]
    empty_df = make_empty_documents(spark)
    assert not records(empty_df.select(Fingerprinter().fingerprint())) and not records(
        extract_phrase_hashes(empty_df)
    )
