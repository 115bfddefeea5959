from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from acuity.errors import DataError
from acuity.llm import queries, sentence_pieces
from acuity.llm.piece_model import (
    BYTE,
    SPACE_MARKER,
    NORMAL,
    USER_DEFINED,
    convert_sentencepiece_model,
)
from acuity.llm.sentence_pieces import decode_documents, encode_documents
from acuity.llm.tokens import load_tokenizer, vocabulary_path
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df, records

TEXTS = [
    "",
    " ",
    "a",
    "  two  spaces ",
    "<s>no control</s><unk><0x41>",
    "tab\tand\nline",
    "ﬁne ①",
    "\0🧬𠀀 x",
    "a<sep>b",
]
TEXTS += [" " * n + "x" for n in (14, 15, 16, 17, 33)] + [
    "=" * 37,
    generate_text(0, 200),
]


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def pair(path):
    return load_tokenizer_pair(Path(path).read_bytes())


def load_tokenizer_pair(model_bytes):
    return Tokenizer.from_str(
        convert_sentencepiece_model(model_bytes).definition
    ), SentencePieceProcessor(model_proto=model_bytes)


@settings(deadline=None, max_examples=500)
@given(st.sampled_from(TEXTS) | st.text() | st.text("an =-\n▁é"))
def test_converted_model_matches_native_encoding_and_decoding(pair, text):
    converted, native = pair
    ids = native.encode(text)
    assert converted.encode(text).ids == ids
    assert converted.decode(ids) == (native.decode(ids) if ids else "")


@pytest.mark.parametrize(
    "changes", ["unigram", "unigram nfkc no-bytes", "nfkc no-bytes", "symbol no-prefix"]
)
def test_converted_model_variants_match_native(path, changes):
    model = ModelProto.FromString(Path(path).read_bytes())
    if "unigram" in changes:
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for rank, piece in enumerate(model.pieces):
            piece.score = -(3 + rank**0.2) if piece.type == NORMAL else 0
    if "nfkc" in changes:
        nfkc_model = ModelProto.FromString(
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        )
        model.normalizer_spec.precompiled_charsmap = (
            nfkc_model.normalizer_spec.precompiled_charsmap
        )
        model.normalizer_spec.remove_extra_whitespaces = True
    if "no-bytes" in changes:
        model.trainer_spec.byte_fallback = False
        byte_indices = [
            index for index, piece in enumerate(model.pieces) if piece.type == BYTE
        ]
        del model.pieces[byte_indices[0] : byte_indices[-1] + 1]
    if "symbol" in changes:
        model.pieces.add(piece="<sep>", type=USER_DEFINED)
    model.normalizer_spec.add_dummy_prefix = "no-prefix" not in changes

    converted, native = load_tokenizer_pair(model.SerializeToString())
    for text in TEXTS:
        ids = native.encode(text)
        # Pieces in a run of one repeated character score the same in any order, so floating-point rounding breaks the tie.
        normalize_ids = (
            sorted
            if "unigram" in changes and text.startswith(("    ", "===="))
            else list
        )
        assert normalize_ids(converted.encode(text).ids) == normalize_ids(ids), text
        assert converted.decode(ids) == (native.decode(ids) if ids else ""), text


def test_rejects_invalid_model_file(path):
    for model_bytes in (b"", b"{}", Path(path).read_bytes()[:1001]):
        with pytest.raises(DataError):
            convert_sentencepiece_model(model_bytes)


def test_round_trips_edge_case_rows_and_empty_input(spark, path):
    decoded = records(
        decode_documents(encode_documents(make_edge_case_documents(spark), path), path)
    )
    assert [(row["doc_id"], row["text"]) for row in decoded] == [
        (row[0], row[1] or "") for row in make_edge_case_rows()
    ]
    assert not records(
        decode_documents(encode_documents(make_empty_documents(spark), path), path)
    )


def test_decodes_control_unknown_and_invalid_ids(spark, path, pair):
    word_ids = pair[1].encode("word")
    rows = [
        (0, None),
        (1, []),
        (2, [1, *word_ids, 2]),
        (3, [*word_ids, 0, None, -1, 10**9]),
    ]
    decoded = records(
        decode_documents(make_df(spark, "doc_id bigint, ids array<int>", rows), path)
    )
    assert [row["text"] for row in decoded] == ["", "", "word", "word" + " ⁇ " * 4]


def test_verification_detects_round_trip_failure(spark, path):
    rows = collect_by_id(
        encode_documents(documents(spark, ["a b", "a▁b"]), path, verify=True)
    )
    assert [(rows[i]["parity"], rows[i]["round_trip"]) for i in (0, 1)] == [
        (True, True),
        (True, False),
    ]


def test_encodes_each_distinct_word_once_per_task(spark, path, pair, monkeypatch):
    encoded_chars = spark.sparkContext.accumulator(0)

    class CountingTokenizer:
        def __init__(self, definition, threads):
            self.tokenizer = load_tokenizer(definition, threads)
            self.tokenizer.normalizer = None
            self.model = self.tokenizer.model

        def encode_batch_fast(self, texts, **kwargs):
            encoded_chars.add(sum(map(len, texts)))
            return self.tokenizer.encode_batch_fast(texts, **kwargs)

    monkeypatch.setattr(sentence_pieces, "load_tokenizer", CountingTokenizer)
    texts = [generate_text(seed, 1000) for seed in range(300)]
    rows = collect_by_id(encode_documents(documents(spark, texts, partitions=1), path))
    assert [rows[doc_id]["ids"] for doc_id in range(len(texts))] == pair[1].encode(
        texts
    )
    assert (
        0
        < encoded_chars.value
        <= sum(len(f"{SPACE_MARKER}{word} ") for word in set(" ".join(texts).split()))
    )


@pytest.fixture(scope="module")
def unnormalised(path):
    tokenizer, _ = load_tokenizer_pair(Path(path).read_bytes())
    tokenizer.normalizer = None
    return tokenizer


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXTS) | st.text() | st.text("an =-\n▁é"), min_size=1),
        max_size=4,
    ),
    st.sampled_from([64, 1000, 10**6]),
)
def test_word_encoder_matches_full_text_encoding_within_cache_limit(
    unnormalised, batches, max_bytes
):
    encoder = sentence_pieces.WordEncoder(unnormalised, max_bytes)
    for texts in batches:
        escaped_texts = [text.replace(" ", SPACE_MARKER) for text in texts]
        assert encoder(pa.array(escaped_texts)).to_pylist() == [
            unnormalised.encode(text).ids for text in escaped_texts
        ]
        assert encoder.words.nbytes + encoder.ids.nbytes <= max_bytes


@pytest.mark.parametrize(
    "change",
    ["none", "no-prefix", "phrase", "symbol", "no-bytes", "squeeze", "unigram"],
)
def test_uses_word_level_encoding_only_for_compatible_models(
    spark, path, tmp_path, change
):
    model = ModelProto.FromString(Path(path).read_bytes())
    model.normalizer_spec.add_dummy_prefix = change != "no-prefix"
    model.normalizer_spec.remove_extra_whitespaces = change == "squeeze"
    if change == "phrase":
        model.pieces.add(piece="▁of▁the", type=NORMAL)
    if change == "symbol":
        model.pieces.add(piece="<sep>", type=USER_DEFINED)
    if change == "no-bytes":
        model.trainer_spec.byte_fallback = False
    if change == "unigram":
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    variant_path = tmp_path / "changed.model"
    variant_path.write_bytes(model.SerializeToString())

    converted = convert_sentencepiece_model(variant_path.read_bytes())
    texts = [*TEXTS, "one of the two", "a▁ ▁b ", "語" * 1000]
    assert converted.by_word == (change in ("none", "no-prefix"))
    rows = collect_by_id(encode_documents(documents(spark, texts), str(variant_path)))
    reference_tokenizer = Tokenizer.from_str(converted.definition)
    assert [rows[doc_id]["ids"] for doc_id in range(len(texts))] == [
        reference_tokenizer.encode(text).ids for text in texts
    ]


def test_verification_detects_incorrect_token_ids(spark, path, monkeypatch):
    def make_unknown_token_encoder(tokenizer):
        return lambda texts: pa.array([[0]] * len(texts), pa.list_(pa.int32()))

    monkeypatch.setattr(sentence_pieces, "WordEncoder", make_unknown_token_encoder)
    (row,) = records(encode_documents(documents(spark, ["word"]), path, verify=True))
    assert (row["parity"], row["round_trip"]) == (False, False)


def test_query_verifies_every_document(spark, small_tables):
    rows = records(queries.sentence_piece_ids(spark, small_tables))
    assert rows and all(
        row["parity"] and row["round_trip"] and row["n_tokens"] == len(row["ids"])
        for row in rows
    )
