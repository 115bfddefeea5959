import json
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from acuity.errors import DataError
from acuity.llm import queries
from acuity.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
    plan_sequences,
)
from acuity.llm.tokens import TextEncoder, vocabulary_path
from tests.llm.corpus import (
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import make_df, records


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return TextEncoder(Path(path).read_text())


def assert_same_ids(encoder, tokenizer, texts):
    ids, bounds = encoder(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def collect_contiguous_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, size = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [
            piece["offset"] for piece in sequence_pieces
        ] == offsets and size <= capacity
    return sequences


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("a's1 \n \u3000\x1c=é"), min_size=1, max_size=4))
def test_fast_encoder_matches_tokenizers_library(encoder, tokenizer, texts):
    assert encoder.ranks
    assert_same_ids(encoder, tokenizer, texts)


def test_encoder_matches_library_for_edge_case_texts_and_other_tokenizers(
    encoder, tokenizer
):
    texts = [
        "plain",
        "a  <|endoftext|>b",
        "x" * 5000,
        "a" + " " * 1_100_000 + "b",
        "",
        "Plain Again",
    ]
    assert_same_ids(encoder, tokenizer, texts)
    word_bpe_config = json.loads(
        Path(vocabulary_path("word_bpe_49k.json")).read_text()
    ) | {"truncation": None, "padding": None}
    assert_same_ids(
        TextEncoder(json.dumps(word_bpe_config)),
        Tokenizer.from_str(json.dumps(word_bpe_config)),
        texts[-2:],
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_sequence_includes_longest_remaining_piece_and_maximizes_fill(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in plan_sequences(remaining, 30):
        for _ in range(repeats):
            *other_lengths, longest = sorted(remaining.elements())
            candidate_sizes = (
                longest + sum(subset)
                for n in range(len(other_lengths) + 1)
                for subset in combinations(other_lengths, n)
            )
            assert pattern <= remaining and longest in pattern
            assert sum(pattern.elements()) == max(
                size for size in candidate_sizes if size <= 30
            )
            remaining = remaining - pattern
    assert not remaining


def test_packing_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    histogram = {
        length: int(1e5 * length * np.exp(-length / 300)) + 1
        for length in range(1, 2049)
    }
    plan = list(plan_sequences(histogram, 2048))
    assert len(plan) < 3 * 2048
    assert sum(repeats for _, repeats in plan) * 2048 < 1.001 * sum(
        length * n for length, n in histogram.items()
    )


def test_edge_case_rows_round_trip_through_packing(spark, path, tokenizer):
    assigned_df = assign_pieces_to_sequences(
        split_into_pieces(make_edge_case_documents(spark), path, 256).selectExpr(
            "*", "1 AS before"
        ),
        256,
    )
    pieces = records(assigned_df)
    sequences = records(assemble_sequences(assigned_df))
    ids_by_sequence = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in sequences
    }
    assert ids_by_sequence.keys() == collect_contiguous_sequences(pieces, 256).keys()

    expected = Counter()
    for doc_id, text, *_ in make_edge_case_rows():
        ids = [*tokenizer.encode(text or "").ids, 0]
        bounds = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        expected.update(
            (doc_id, i, start, *ids[start:end])
            for i, (start, end) in enumerate(pairwise(bounds))
        )
    assert expected == Counter(
        (
            row["doc_id"],
            row["piece"],
            row["start"],
            *ids_by_sequence[row["sequence_id"]][row["offset"] :][: row["length"]],
        )
        for row in pieces
    )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark, path):
    assert not records(
        assign_pieces_to_sequences(split_into_pieces(make_empty_documents(spark), path))
    )
    with pytest.raises(DataError, match="2 pieces"):
        assign_pieces_to_sequences(
            make_df(spark, "length bigint", [(5,), (9,), (None,)]), 8
        )


def test_query_packs_all_tokens_with_minimal_padding(spark, tables, tokenizer):
    docs = pq.read_table(f"{tables}/documents.parquet").to_pydict()
    ids_by_doc = {
        doc_id: [*encoding.ids, 0]
        for doc_id, encoding in zip(
            docs["doc_id"], tokenizer.encode_batch_fast(docs["text"])
        )
    }
    pieces = records(queries.packed_pieces(spark, tables))
    n_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece["length"] for piece in pieces) == n_tokens
    for piece in pieces:
        expected_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4"))
    assert (
        len(collect_contiguous_sequences(pieces, 2048)) <= 1.005 * n_tokens / 2048 + 1
    )
