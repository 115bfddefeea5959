"""Tests for the ONNX teacher, using a tiny synthetic model and subword tokenizer."""

import math

import numpy as np
import pytest

from acuity.errors import DataError
from acuity.models.pretrained import onnx_teacher, load_broadcast_teacher
from acuity.operators.labeling import label_texts
from acuity.queries import labeling as queries
from acuity.settings import LabelingSettings
from tests.support import make_df, records, collect_sorted_rows, run_sql

onnxruntime = pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

# Each subword token's contribution to the urgent logit.
TOKEN_WEIGHTS = {
    "[PAD]": 0,
    "[UNK]": 0,
    "[CLS]": 0,
    "[SEP]": 0,
    "sever": 1.5,
    "##e": 0.5,
    "mild": -1,
}

ONNX_FLOAT, ONNX_INT64 = 1, 7


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def build_embedding_sum_model():
    """Build a serialized ONNX model that sums token embeddings to produce two logits."""

    def encode_value_info(name, elem_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, elem_type)))))
        )

    embeddings = np.array(
        [[0, weight] for weight in TOKEN_WEIGHTS.values()], np.float32
    )
    keepdims_attr = encode_protobuf((1, "keepdims"), (3, 0), (20, 2))
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, "embeddings"), (1, "input_ids"), (2, "vectors"), (4, "Gather")
            ),
        ),
        (
            1,
            encode_protobuf(
                (1, "vectors"),
                (1, "axes"),
                (2, "logits"),
                (4, "ReduceSum"),
                (5, keepdims_attr),
            ),
        ),
        (2, "summing"),
        (
            5,
            encode_protobuf(
                (1, len(TOKEN_WEIGHTS)),
                (1, 2),
                (2, ONNX_FLOAT),
                (8, "embeddings"),
                (9, embeddings.tobytes()),
            ),
        ),
        (
            5,
            encode_protobuf(
                (1, 1), (2, ONNX_INT64), (8, "axes"), (9, np.int64(1).tobytes())
            ),
        ),
        (11, encode_value_info("input_ids", ONNX_INT64)),
        (11, encode_value_info("attention_mask", ONNX_INT64)),
        (12, encode_value_info("logits", ONNX_FLOAT)),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_onnx_teacher_scores_padded_and_truncated_batches(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordPiece({token: i for i, token in enumerate(TOKEN_WEIGHTS)})
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.BertPreTokenizer()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("[SEP]", 3), ("[CLS]", 2)
    )
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    (tmp_path / "model.onnx").write_bytes(build_embedding_sum_model())

    # Map each text to its full token count and its urgent logit after truncation to four subwords.
    cases = {
        "severe": (4, 2),
        "mild mild": (4, -2),
        "": (2, 0),
        "severe severe mild mild": (8, 4),
    }
    texts_df = make_df(
        spark, "medical_abstract string", [(text,) for text in cases]
    ).coalesce(1)
    labeled_rows = label_texts(
        texts_df, onnx_teacher(str(tmp_path), "tiny"), LabelingSettings(max_length=6)
    ).collect()
    assert len(labeled_rows) == len(cases)
    for row in labeled_rows:
        n_tokens, logit = cases[row.medical_abstract]
        assert (row.n_tokens, row.was_truncated, row.pseudolabel_model) == (
            n_tokens,
            n_tokens > 6,
            "tiny",
        )
        assert row.urgent_score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_pretrained_labeling_matches_unbatched_onnx_inference(spark, small_tables):
    teacher_files = dict(
        collect_sorted_rows(run_sql(small_tables, "FROM teacher_files"))
    )
    tokenizer = tokenizers.Tokenizer.from_buffer(teacher_files["tokenizer.json"])
    onnx_session = onnxruntime.InferenceSession(teacher_files["model.onnx"])
    labeled_rows = records(queries.label_corpus_pretrained(spark, small_tables))
    corpus = run_sql(small_tables, queries.CONSOLIDATE_CORPUS_SQL)[
        "medical_abstract"
    ].to_pylist()
    assert sorted(row["medical_abstract"] for row in labeled_rows) == sorted(corpus)
    for row in labeled_rows:
        token_ids = tokenizer.encode(row["medical_abstract"]).ids
        input_ids = np.array([token_ids[:-1][:511] + token_ids[-1:]])
        (logits,) = onnx_session.run(
            None,
            {
                "input_ids": input_ids,
                "attention_mask": input_ids * 0 + 1,
                "token_type_ids": input_ids * 0,
            },
        )[0]
        assert (row["n_tokens"], row["was_truncated"]) == (
            len(token_ids),
            len(token_ids) > 512,
        )
        assert row["urgent_score"] == pytest.approx(
            1 / (1 + math.exp(logits[0] - logits[1])), abs=1e-6
        )
    assert {row["pseudolabel_model"] for row in labeled_rows} == {"teacher-v3"}


def test_broadcast_teacher_rejects_missing_or_oversized_files(spark, monkeypatch):
    files_df = make_df(
        spark, "teacher_files", [("model.onnx", b"12"), ("tokenizer.json", b"34")]
    )
    with pytest.raises(DataError, match="exactly one"):
        load_broadcast_teacher(files_df.limit(1), "half")
    monkeypatch.setattr("acuity.models.pretrained.MAX_SHIPPED_BYTES", 3)
    with pytest.raises(DataError, match="too large"):
        load_broadcast_teacher(files_df, "large")
